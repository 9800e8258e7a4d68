"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value is split into two numbers. In turn, one of them is shifted by a keyed
hash of the other, modulo the number of values it can take. Such a Feistel
network is a permutation: a card number becomes another valid card number, a
date another date, and equal values get equal pseudonyms in all documents,
however they are written. Only the holder of the key can undo it.

Numbers that don't pass their format's own test stay as they are, but for card
numbers of 16 digits: with a wrong check digit they count as mistyped, and their
pseudonyms are wrong in the same way.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark blanks out settings with "secret" in their names wherever it shows or logs them.
KEY_SETTING = "alertsmith.pseudonym.secret"
ROUNDS = 8

_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_DATE = r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9])"
_HOST = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
_SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])"
_PHONE = (r"(?<![0-9])(?:(?:\+?1[ .-]?)?\([0-9]{3}\)[ .-]?|\+1[ .-]?[0-9]{3}[ .-]?|(?:1[ .-])?[2-9][0-9]{2}[ .-](?=[0-9]{3}[ .-]))"
          r"[2-9][0-9]{2}[ .-]?[0-9]{4}(?![0-9])")
ANY = "|".join((_MAIL, _DATE, _HOST, _SOCIAL, _CARD, _PHONE))

# Dates from 1900 to 2099: 73,049 days, as 17 times 4,297.
_DAY_PARTS = (17, 4297)
_DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd", r"^\d\d\.": "dd.MM.yyyy",
                 r"^(?:1[3-9]|[23]\d)/": "dd/MM/yyyy", r"^\d\d/": "MM/dd/yyyy"}


def session_key(spark: SparkSession) -> str:
    """The key named in the session's settings; a session without one gets a random key of its own."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def _unseen(spark: SparkSession, key: str) -> Column:
    """The key as a column whose value no query plan shows, unlike that of a literal."""
    return spark.createDataFrame([(key,)], "secret string").coalesce(1).scalar()


def _digest(key: Column | str, kind: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string")), 256)


def permuted(key: Column | str, kind: str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """A keyed permutation of the pairs below ``lefts`` and ``rights``, as a struct of ``l`` and ``r``."""

    def shifted(own: Column, other: Column, turn: Column, size: Column) -> Column:
        return (own + F.conv(F.substring(_digest(key, kind, turn, other), 1, 15), 16, 10).cast("long") % size) % size

    def turn(pair: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, F.struct(shifted(pair["l"], pair["r"], i, lefts).alias("l"), pair["r"].alias("r"))
                      ).otherwise(F.struct(pair["l"].alias("l"), shifted(pair["r"], pair["l"], i, rights).alias("r")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)),
                       F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), turn)


def _part(text: Column, start, length) -> Column:
    return F.substring(text, F.lit(start), length if isinstance(length, Column) else F.lit(length)).cast("long")


def _padded(number: Column, width) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _luhn(digits: Column) -> Column:
    """The sum of a card number's digits, every second one from the right doubled."""
    size = F.length(digits)
    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + F.when(
        (size - i) % 2 == 0, _digit(digits, i)).otherwise(_digit(digits, i) * 2 % 10 + F.floor(_digit(digits, i) / 5).cast("int")))


def _digit(digits: Column, at: Column) -> Column:
    return F.substring(digits, at, F.lit(1)).cast("int")


def _card(key: Column | str, digits: Column) -> Column:
    """Another number of the same length whose check digit is as right or wrong as before.

    A wrong check digit is taken for a typing error in a number of 16 digits; others with one give null.
    """
    tail, error = F.length(digits) - 9, _luhn(digits) % 10
    pair = permuted(key, "card", _part(digits, 1, 8), _part(digits, 9, tail), F.lit(10 ** 8), F.pow(F.lit(10), tail).cast("long"))
    body = F.transform(F.array(pair), lambda p: F.concat(_padded(p["l"], 8), _padded(p["r"], tail)))
    whole = F.transform(body, lambda b: F.concat(b, ((10 + error - _luhn(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when((error == 0) | (F.length(digits) == 16), whole[0])


def _phone(key: Column | str, digits: Column) -> Column:
    """Another subscriber of the North American plan; the country code stays."""
    own = F.right(digits, F.lit(10))
    pair = permuted(key, "phone", _part(own, 1, 3), _part(own, 4, 7) - 2_000_000, F.lit(1000), F.lit(8_000_000))
    number = F.transform(F.array(pair), lambda p: F.concat(_padded(p["l"], 3), (p["r"] + 2_000_000).cast("string")))
    return F.concat(F.when(F.length(digits) == 11, F.lit("1")).otherwise(F.lit("")), number[0])


def _social(key: Column | str, digits: Column) -> Column:
    """Another social security number; areas 000, 666 and 900 on, group 00 and serial 0000 don't exist."""
    area, group, serial = _part(digits, 1, 3), _part(digits, 4, 2), _part(digits, 6, 4)
    pair = permuted(key, "social", area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999))
    number = F.transform(F.array(pair), lambda p: F.concat(
        _padded(p["l"] + 1 + (p["l"] >= 665).cast("int"), 3), _padded(F.floor(p["r"] / 9999) + 1, 2), _padded(p["r"] % 9999 + 1, 4)))
    return F.when((area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0), number[0])


def _host(key: Column | str, found: Column) -> Column:
    """Another IPv4 address; null if a part is over 255."""
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    pair = permuted(key, "host", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(1 << 16), F.lit(1 << 16))
    address = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256))
    return F.when(F.forall(parts, lambda p: p <= 255), address[0])


def _date(key: Column | str, found: Column, form: str) -> Column:
    """Another date from 1900 to 2099; null for a day that doesn't exist or lies outside."""
    start, (lefts, rights) = F.lit("1900-01-01").cast("date"), _DAY_PARTS
    day = F.datediff(F.try_to_date(found, form), start)
    pair = permuted(key, "date", F.floor(day / rights), day % rights, F.lit(lefts), F.lit(rights))
    other = F.transform(F.array(pair), lambda p: F.date_format(F.date_add(start, (p["l"] * rights + p["r"]).cast("int")), form))
    return F.when((day >= 0) & (day < lefts * rights), other[0])


def _turned(text: Column, digest: Column) -> Column:
    """Each letter and digit moved on within its kind, as far as the digest says."""
    def moved(char: Column, i: Column) -> Column:
        by = F.conv(F.substring(digest, i % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        out = char
        for low, high, size in (("0", "9", 10), ("A", "Z", 26), ("a", "z", 26)):
            out = F.when(char.between(low, high), F.char((F.ascii(char) - ord(low) + by) % size + ord(low))).otherwise(out)
        return out

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), moved), "")


def _mail(key: Column | str, found: Column) -> Column:
    """Another name of the same length and make-up at the same domain."""
    name = F.substring_index(found, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")

    def turn(pair: Column, i: Column) -> Column:
        return F.struct(pair["r"].alias("l"), _turned(pair["l"], _digest(key, "mail", i, pair["r"])).alias("r"))

    pair = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)),
                       F.struct(F.substring(name, F.lit(1), half).alias("l"),
                                F.substring(name, half + 1, F.length(name)).alias("r")), turn)
    both = F.transform(F.array(pair), lambda p: F.concat(p["l"], p["r"]))
    return F.concat(both[0], F.lit("@"), F.substring_index(found, "@", -1))


def _in_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, in order, by ``digits``; null if those are null."""
    def before(i: Column) -> Column:
        return F.length(F.regexp_replace(F.substring(found, F.lit(1), i), "[^0-9]", ""))

    return F.when(digits.isNotNull(), F.array_join(F.transform(
        F.filter(F.split(found, ""), lambda c: c != ""), lambda c, i: F.when(
            c.between("0", "9"), F.substring(digits, before(i) + 1, F.lit(1))).otherwise(c)), ""))


def pseudonym(key: Column | str, found: Column) -> Column:
    """The pseudonym of one match of ``ANY``, or the match itself if its format's test fails."""
    digits = F.regexp_replace(found, "[^0-9]", "")

    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    out = F.when(found.contains("@"), _mail(key, found))
    for start, form in _DATE_FORMATS.items():
        out = out.when(whole(_DATE) & found.rlike(start), _date(key, found, form))
    out = (out.when(whole(_HOST), _host(key, found))
           .when(whole(_SOCIAL), _in_format(found, _social(key, digits)))
           .when(whole(_CARD), _in_format(found, _card(key, digits)))
           .otherwise(_in_format(found, _phone(key, digits))))
    return F.coalesce(out, found)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in the text replaced, and their number as ``n_replaced``.

    Replaced are card numbers, North American phone
    numbers, US social security numbers, IPv4 addresses, dates from 1900 to 2099
    (with slashes and the year last: month first, or day first if there is no
    such month), and the names in e-mail addresses. All else in the text stays as it is. A null text stays null with
    0 replaced. Other columns stay, but for one called ``n_replaced``. The key
    shows up neither in the plan nor in Spark's event log.
    """
    own = [c for c in docs.columns if c != "n_replaced"]
    text = F.col(text_col).cast("string")
    rows = docs.select(*own, _unseen(docs.sparkSession, key).alias("__key"), F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("__found"))
    rows = rows.withColumn("__new", F.when(F.size("__found") > 0, F.transform("__found", lambda m: pseudonym(F.col("__key"), m))))
    joined = F.array_join(F.flatten(F.zip_with(F.split(text, ANY, -1), F.col("__new"),
                                               lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda x: x))
    return rows.select(*(F.when(F.col("__new").isNotNull(), joined).otherwise(text).alias(c) if c == text_col else F.col(c)
                         for c in own), F.when(F.col("__new").isNotNull(), changed).otherwise(0).cast("long").alias("n_replaced"))


def private_documents(spark, sf_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms."""
    return pseudonymise(spark.read.parquet(f"{sf_dir}/documents.parquet"), session_key(spark))
