"""Find licence notices in texts with an index of rare words and their positions.

Every notice template names the words that few other templates have, and where
they stand in it. A rare word found in a text votes for the place where its
template would start. At each such place the template's rare words are compared,
weighted by their rarity, and its key phrase must stand there word by word.
All of this happens within a row, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that always count, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licence notices, headings and clauses: label, wording, and the phrase that must be present.
NOTICES = [
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("agpl", "gnu affero general public license version 3 19 november 2007", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("apache-2.0", "apache license version 2 0 january 2004", "apache license version 2"),
    ("artistic-2.0", "the artistic license 2 0 copyright c 2000 2006 the perl foundation", "artistic license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions",
     "redistributions of source code"),
    ("bsl-1.0", "boost software license version 1 0 august 17th 2003", "boost software license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc0-1.0", "creative commons cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
    ("epl", "made available under the terms of the eclipse public license v 2 0", "eclipse public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the gnu free documentation license",
     "gnu free documentation license"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "with or without fee"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mpl-2.0", "mozilla public license version 2 0 1 definitions", "mozilla public license version 2"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1", "sil open font license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
     "in no event will the authors be held liable"),
]

# Key phrases that name a licence without the rest of the notice, and their labels when they stand alone.
NAMES = {"apache license": "apache", "mit license": "mit", "mozilla public license": "mpl"}

# No notice has more words, so a place where one would start is never lower than minus this.
_BEFORE = 1000

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rare_word_index(notices=NOTICES, rare_words: int = 4) -> list[dict]:
    """For each notice its rarest words with places and weights, and its key phrase with its place."""
    split = [wording.split() for _, wording, _ in notices]
    spread = Counter(w for words in split for w in set(words))
    index = []
    for (label, wording, phrase), words in zip(notices, split):
        ranked = sorted({w: i for i, w in reversed(list(enumerate(words)))}.items(), key=lambda x: (spread[x[0]], x[1]))
        rare = [(w, at, math.log(1 + len(notices) / spread[w])) for w, at in ranked[:rare_words]]
        key = phrase.split()
        index.append({"label": label, "name": NAMES.get(phrase), "rare": rare, "key": key,
                      "key_at": next(i for i in range(len(words)) if words[i:i + len(key)] == key)})
    return index


def _notice_column(index: list[dict]) -> Column:
    return F.array(*(F.struct(
        F.lit(n["label"]).alias("label"), F.lit(n["name"]).cast("string").alias("name"), F.lit(n["key"]).alias("key"), F.lit(n["key_at"]).alias("key_at"),
        F.array(*(F.struct(F.lit(w).alias("word"), F.lit(at).alias("at"), F.lit(weight).alias("weight"))
                  for w, at, weight in n["rare"])).alias("rare")) for n in index))


def _posting_column(index: list[dict]) -> Column:
    """For each rare word, the notices it occurs in and its place there."""
    postings: dict[str, list[Column]] = {}
    for number, notice in enumerate(index):
        for word, at, _ in notice["rare"]:
            postings.setdefault(word, []).append(F.struct(F.lit(number).alias("notice"), F.lit(at).alias("at")))
    return F.create_map(*(c for word, places in postings.items() for c in (F.lit(word), F.array(*places))))


def _stands_at(words: Column, place: Column, phrase: Column) -> Column:
    return F.when(place >= 0, F.slice(words, place + 1, F.size(phrase)) == phrase).otherwise(False)


def _phrase_places(words: Column) -> Column:
    """``label`` and ``at`` for every place where a fixed phrase stands."""
    phrases = F.array(*(F.struct(F.lit(phrase.split()).alias("words"), F.lit(label).alias("label"))
                        for phrase, label in PHRASES.items()))
    return F.flatten(F.transform(words, lambda word, i: F.transform(
        F.filter(phrases, lambda p: (p["words"][0] == word) & _stands_at(words, i, p["words"])),
        lambda p: F.struct(p["label"].alias("label"), i.alias("at")))))


def _notices_found(words: Column, index: list[dict], least: float) -> Column:
    """``label`` and ``score`` for every place where a notice is recognised."""
    notices, postings = _notice_column(index), _posting_column(index)
    # A vote is one number, as Spark tells numbers apart by hashing, but structs by comparing all pairs.
    votes = F.array_distinct(F.flatten(F.filter(F.transform(words, lambda word, i: F.transform(
        F.try_element_at(postings, word), lambda p: (i - p["at"] + _BEFORE).cast("long") * len(index) + p["notice"])),
        lambda places: places.isNotNull())))

    def judged(vote: Column) -> Column:
        notice, start = notices[(vote % len(index)).cast("int")], (F.floor(vote / len(index)) - _BEFORE).cast("int")
        shared = F.filter(notice["rare"], lambda r: F.get(words, start + r["at"]) == r["word"])

        def weight(of: Column) -> Column:
            return F.aggregate(of, F.lit(0.0), lambda total, r: total + r["weight"])

        return F.struct(notice["label"].alias("label"), notice["name"].alias("name"), F.when(
            _stands_at(words, start + notice["key_at"], notice["key"]), weight(shared) / weight(notice["rare"])).alias("score"))

    found = F.filter(F.transform(votes, judged), lambda f: (f["score"] >= least) | f["score"].isNotNull() & f["name"].isNotNull())
    return F.transform(found, lambda f: F.struct(
        F.when(f["score"] >= least, f["label"]).otherwise(f["name"]).alias("label"), f["score"].alias("score")))


def scan_licences(docs: DataFrame, least_score: float = 0.6, text_col: str = "text") -> DataFrame:
    """``docs`` with the licence phrases and notices of each text.

    Added columns, which replace columns of the same names: ``n_words``;
    ``n_base``, the places of the fixed phrases; ``first_word`` and
    ``last_word``, the least and greatest word number at which one starts;
    ``base_labels`` and ``labels``, without and with those of the notices,
    sorted and joined by commas; ``score``, 1 for a fixed phrase, else the
    weight share of the best notice, 0 without one. A notice counts from
    ``least_score`` on; below it, a licence's bare name still gives the label in
    ``NAMES``. A null text counts as empty.
    """
    index = rare_word_index()
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    own = [c for c in docs.columns if c not in added]
    text = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), _UPPER, _LOWER)
    needed = sorted({phrase.split()[-1] for phrase in PHRASES} | {n["key"][-1] for n in index})
    rows = docs.select(*own, text.alias("__text")).withColumn(
        "__words", F.filter(F.split("__text", _NO_WORD), lambda w: w != ""))
    possible = F.col("__text").rlike("(?<![a-z0-9])(?:" + "|".join(needed) + ")(?![a-z0-9])")
    rows = rows.select(*own, F.size("__words").cast("long").alias("n_words"),
                       F.when(possible, F.col("__words")).otherwise(F.array().cast("array<string>")).alias("__words"))
    rows = rows.select(*own, "n_words", _phrase_places(F.col("__words")).alias("__base"),
                       _notices_found(F.col("__words"), index, least_score).alias("__notices"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base = F.col("__base")
    return rows.select(
        *own, "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["at"]).cast("long").alias("first_word"),
        F.array_max(base["at"]).cast("long").alias("last_word"), joined(base["label"]).alias("base_labels"),
        joined(F.concat(base["label"], F.col("__notices.label"))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(
            F.array_max("__notices.score"), F.lit(0.0)))).alias("score"))


def document_licences(spark, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
