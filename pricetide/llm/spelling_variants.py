"""Groups of words that differ by a single letter, to trace misspellings to the usual form.

One inserted, deleted or replaced letter leaves at least one half of a word as it was. So
a word contributes its two halves, and another word of the same length or one letter more
contributes the pieces that could match them: at the same place or shifted by one. Common
halves would bring thousands of words together. The half that may have changed is
therefore cut in two again, of which one piece must match as well. Words that meet are
then compared letter by letter.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.storage import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Words counted together before their counts leave a task.
COUNTED_AT_ONCE = 250_000


def _word_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()

    def flush() -> pd.DataFrame:
        found = pd.DataFrame({"word": list(counts), "n": list(counts.values())})
        counts.clear()
        return found

    for part in parts:
        for text in part["text"]:
            counts.update(LETTERS.findall((text or "").translate(LOWER)))
            if len(counts) > COUNTED_AT_ONCE:
                yield flush()
    if counts:
        yield flush()


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the runs of Latin letters in ``text``, with A-Z in lower case."""
    return docs.select("text").mapInPandas(_word_counts, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _pieces(length: Column) -> Column:
    """Hashes of ``word`` without one of its quarters, for each quarter of a word of ``length`` letters.

    What is left is one half and a piece of the other. If ``word`` is a letter longer than
    ``length``, that letter is taken to lie in the missing quarter.
    """
    half = F.floor(length / 2)
    edges = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]

    def rest(quarter: int) -> Column:
        end = length - edges[quarter + 1]
        return F.xxhash64(length, F.lit(quarter), F.substring("word", F.lit(1), edges[quarter]),
                          F.substring("word", F.length("word") - end + 1, end))

    return F.array(*map(rest, range(4)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word, n``) one letter apart, in both directions: ``word, near, near_n``."""
    length = F.length("word").cast("long")
    chunks = words.select("word", "n", F.explode(_pieces(length)).alias("piece"))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(
        F.concat(_pieces(length), _pieces(length - 1))).alias("piece"))
    # Words of equal length meet in both orders; one is enough.
    ordered = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(grams, "piece").where(ordered & (F.levenshtein("word", "near", 1) == 1)).drop(
        "piece").distinct()
    pairs = stored(pairs, "near-words")
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for the rows of ``word, form``: where following the forms ends.

    Each turn doubles the steps looked ahead. A form is several times as frequent as its
    word, so there is no circle.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "last-forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.drop("next").join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), "next"), "last-forms")
        if ahead.where("next is not null").isEmpty():
            return ahead.drop("next")


def group_spellings(docs: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Each word of ``docs`` with the more usual spelling that it may be a variant of.

    Takes words of at least ``min_letters`` letters that occur ``min_count`` times or more.
    Returns ``word, form, root, n, n_near, form_n``. ``n_near`` counts the words one letter
    apart. ``form`` is the most frequent of them (of equally frequent ones the first in
    code-point order), if it occurs at least ``dominance`` times as often as the word; else
    it is null. ``root`` is where following the forms ends, the word itself if it has none.

    Only ``text`` is read. Null and empty texts have no words; repeated rows count again.
    """
    if dominance < 2:
        raise ValueError("a form has to be more frequent than its variants")
    words = stored(count_words(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "word-counts")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= dominance * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "spellings")
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
