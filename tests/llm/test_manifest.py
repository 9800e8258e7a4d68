"""The tree of hashes against one built in memory."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from alertsmith.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The top of a tree, and the siblings of each leaf's ancestors."""
    beside, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i:i + 8] for i in range(0, len(leaves), 8)]
        for leaf, place in enumerate(at):
            beside[leaf] += [d for i, d in enumerate(runs[place // 8]) if i != place % 8]
            at[leaf] = place // 8
        leaves = [sha("".join(run)) for run in runs]
    return leaves[0], beside


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    # Made-up rows: groups of many sizes, a null and an empty group, a null id, repeated rows.
    rows = [(i, g, f"t{i}") for g, n in (("a", 1), ("b", 8), ("c", 9), ("d", 513), (None, 65), ("", 2), ("é", 64)) for i in range(n)]
    rows += [(None, "c", "x"), (3, "c", "t3"), (3, "c", "t4")] + [(0, f"g{i}", "t") for i in range(70)]
    table = spark.createDataFrame([(*r, "old") for r in rows], "id int, lang string, text string, root string")
    got = merkle.prove(table.withColumn("leaf", F.sha2("text", 256)), "lang", "id", "leaf")
    got = got.withColumn("back", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    groups = {}
    for i, g, t in rows:
        groups.setdefault(g, []).append((i is not None, i or 0, sha(t)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    want = sorted((str(i if known else None), str(g), leaf, trees[g][0], "".join(beside + tops[n]), root) for n, g in enumerate(names)
                  for (known, i, leaf), beside in zip(sorted(groups[g]), trees[g][1]))
    assert want == sorted((str(r["id"]), str(r["lang"]), r["leaf"], r["subroot"], "".join(p["left"] + p["right"] for p in r["proof"]), r["root"]) for r in got)
    assert all(r["back"] == root for r in got)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "ab")], "id int, lang string, leaf string")
    r = merkle.prove(one, "lang", "id", "leaf").first()
    assert (r["proof"], r["subroot"], r["root"]) == ([], "ab", "ab")
    assert merkle.prove(one.where("id > 1"), "lang", "id", "leaf").count() == 0


def test_changed_documents_are_noticed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = merkle.document_manifest(spark, folder).collect()
    assert len(got) == len(docs)
    for r in got:
        d = docs[r["doc_id"]]
        values = [None if d[c] is None else str(d[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")]
        assert r["leaf"] == sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        lower = "".join(c.lower() if c.isascii() else c for c in d["text"] or "")
        changed = zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 and lower != (d["text"] or "")
        assert r["verified"] != changed
