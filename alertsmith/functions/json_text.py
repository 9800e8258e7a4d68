"""Reading JSON text strictly: one whole object, or nothing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertsmith.functions.text import let

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def json_object(text: Column, fields: str) -> Column:
    """The ``fields`` of the text if all of it is one JSON object by the letter of the standard, else null.

    ``fields`` lists names and types as in ``struct<...>``. Spark's parser stops
    after the first value, so the text is read as the first of two elements of an
    array. The second holds the text's hash, which the text itself can't bring
    along, so nothing in it can end the array early.
    """
    mark = F.xxhash64(text).cast("string")
    both = F.concat(F.lit("["), text, F.lit(',{"end of text":"'), mark, F.lit('"}]'))
    listed = F.from_json(both, f"array<struct<{fields}{',' if fields else ''}`end of text`:string>>", STRICT)
    return let(listed, lambda a: F.when((F.size(a) == 2) & (F.get(a, F.lit(1))["end of text"] == mark), F.get(a, F.lit(0))))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object by the letter of the standard."""
    return json_object(text, "").isNotNull()


def numbers_as_text(text: Column, keys: tuple[str, ...]) -> Column:
    """JSON text in which the numbers of the given keys are strings, so that a parser keeps them as written."""
    return F.regexp_replace(text, rf'("(?:{"|".join(keys)})"\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])', '$1"$2"')
