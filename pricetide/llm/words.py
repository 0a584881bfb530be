"""Words of a text: runs of characters other than space, tab, LF, VT, FF and CR."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: str | None) -> list[bytes]:
    """The words in UTF-8. ``bytes.split`` cuts at exactly the six ASCII blanks."""
    return text.encode("utf-8").split() if text else []


def words_of(text: Column) -> Column:
    """The words as an array column; null gives an empty array."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.array_remove(F.split(spaced, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, evaluated once however often ``body`` names it.

    The optimizer copies a column's definition to where it is used. Inside a lambda over
    an array that would repeat it for every element; a lambda variable cannot be copied.
    """
    return F.transform(F.array(value), body)[0]
