"""Telling valid JSON from text that a lenient parser would still accept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def _only_element(value: Column, kind: str) -> Column:
    """``value`` as array of at most one element of ``kind``; null if it is not valid to its end.

    The lambda names the parsed array twice and still has it parsed only once.
    """
    elements = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<{kind}>", _STRICT)
    return F.get(F.filter(F.array(elements), lambda e: F.size(e) == 1), F.lit(0))


def json_object(value: Column, kind: str = "map<string,string>") -> Column:
    """The one JSON object that ``value`` holds, as ``kind``: by default its members as text.

    Null if the text is null, cut off, not an object, or goes on after the object. Members
    that do not fit their type are null.
    """
    return F.get(_only_element(value, kind), F.lit(0))


def is_json(value: Column) -> Column:
    """Whether the text is one valid JSON value of any kind."""
    return _only_element(value, "string").isNotNull()


def parsed_once(parsed: Column) -> Column:
    """A generator of exactly ``parsed``, which the optimizer does not copy into later filters."""
    return F.explode(F.array(parsed))
