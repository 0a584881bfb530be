"""Language identification by known words, then by ever shorter letter sequences.

A word seen in training adds its log frequency in each language. An unseen word is cut
into letter sequences: at each place the longest known one counts, down to single
letters, so new words are judged by their spelling.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.storage import stored, table

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 5
# A model is fitted on about so many documents a language. It keeps so many words and letter
# sequences, of each language an equal number of its most frequent ones, so it always fits
# into a task and no language crowds out another.
SAMPLE = 1_000
WORDS = 200_000
SEQUENCES = 100_000


def _word_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        counts: dict[str, Counter[str]] = defaultdict(Counter)
        for lang, text in zip(part["lang"], part["text"]):
            counts[lang].update(LETTERS.findall(text.lower()))
        yield pd.DataFrame([(lang, word, n) for lang, words in counts.items() for word, n in words.items()],
                           columns=["lang", "unit", "n"])


class LanguageModel:
    """Log frequencies per language of words and letter sequences."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has ``lang, size, unit, n``; size 0 marks whole words."""
        self.languages = sorted(counts["lang"].unique())
        tables = []
        for size in range(LONGEST + 1):
            own = counts[counts["size"] == size].pivot_table(
                index="unit", columns="lang", values="n", aggfunc="sum", fill_value=0)
            own = own.reindex(columns=self.languages, fill_value=0) + 0.5
            tables.append((own.index, np.log(own / own.sum()).to_numpy()))
        (words, self.scores), *spelled = tables
        self.rows = {word: row for row, word in enumerate(words)}
        self.sequences = {unit: scores for units, table in spelled for unit, scores in zip(units, table)}
        self.unseen: dict[str, np.ndarray] = {}

    def _spelled(self, word: str) -> np.ndarray:
        """Scores of an unseen word: at each place, those of the longest known sequence."""
        total = self.unseen.get(word)
        if total is None:
            total, padded = np.zeros(len(self.languages)), f" {word} "
            for start in range(len(padded)):
                for size in range(min(LONGEST, len(padded) - start), 0, -1):
                    found = self.sequences.get(padded[start:start + size])
                    if found is not None:
                        total = total + found
                        break
            if len(self.unseen) < WORDS:
                self.unseen[word] = total
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, tempered by the text's length."""
        words = LETTERS.findall(text.lower()) if text else []
        # The pattern also lets numerals such as fractions through.
        if not self.languages or not any(map(str.isalpha, "".join(words))):
            return UNKNOWN, 0.0
        rows = list(map(self.rows.get, words))
        total = self.scores[[row for row in rows if row is not None]].sum(axis=0)
        for word, row in zip(words, rows):
            if row is None:
                total += self._spelled(word)
        # Neighbouring words are not independent; the root keeps long texts from certainty.
        odds = np.exp((total - total.max()) / math.sqrt(len(words)))
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE) -> LanguageModel:
    """A model of the languages in ``lang`` from the texts in ``text``.

    About ``per_language`` documents of each language are read, or all if there are fewer,
    chosen by a hash of ``doc_id``. Rows without a text or a language are passed over.
    """
    usable = labelled.where("text is not null and lang is not null")
    texts = usable.select("lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)).alias("place"))
    share = usable.groupBy("lang").agg((F.lit(per_language * 1_000_003.0) / F.count("*")).alias("share"))
    # One row per language is sent around, never the texts.
    sample = texts.join(F.broadcast(share), "lang").where(F.col("place") < F.col("share"))
    counts = sample.select("lang", "text").mapInPandas(_word_counts, "lang string, unit string, n long")
    words = stored(counts.groupBy("lang", "unit").agg(F.sum("n").alias("n")), "language-words")

    padded, size = F.concat(F.lit(" "), "unit", F.lit(" ")), F.col("size")
    sequences = (words.select("lang", "n", padded.alias("word"),
                              F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("size"))
                 .where(F.length("word") >= size)
                 .select("lang", "size", "n", F.explode(F.transform(
                     F.sequence(F.lit(1), F.length("word") - size + 1), lambda i: F.substring("word", i, size)))
                     .alias("unit"))
                 .groupBy("lang", "size", "unit").agg(F.sum("n").alias("n")))
    languages = max(1, words.select("lang").distinct().count())

    def most_frequent(units: DataFrame, most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "size", "unit"))
        return units.select("lang", "size", "unit", "n", rank.alias("rank")).where(
            F.col("rank") <= most // languages).drop("rank")

    return LanguageModel(most_frequent(words.withColumn("size", F.lit(0)), WORDS).union(
        most_frequent(sequences, SEQUENCES)).toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to ``docs``, judging the whole ``text``.

    Null texts and texts without a letter give ``und`` and 0. A tie goes to the language
    that sorts first. Columns of these names that are already there are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict("text")).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
