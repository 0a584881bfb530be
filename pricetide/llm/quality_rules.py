"""Text quality from rules that vote, weighed by their estimated accuracy.

No rule is trusted on its own. Each votes good, bad or abstains, and an
expectation-maximisation over the vote patterns estimates how often each rule votes
which way on good and on bad texts. A text's posterior probability of being good then
replaces the demand that all rules pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.storage import stored, table
from pricetide.llm.words import words_of

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GOOD, BAD, ABSTAIN = 1, -1, 0


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows of three that occur twice or more; ``windows`` is sorted."""
    last = F.size(windows)
    repeated = F.filter(windows, lambda w, i: (
        (F.get(windows, i - 1)["hash"] == w["hash"]) | (F.get(windows, i + 1)["hash"] == w["hash"])))
    places = F.sort_array(F.transform(repeated, lambda w: w["place"]))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, p: F.struct(
        (s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"), p.alias("last")))
    return F.when(last > 1, covered["n"]).otherwise(0)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts per row of ``docs``, all 0 for null texts.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in three-word windows that occur
    twice or more), ``n_capitals`` and ``n_distinct`` words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: _without(line, " \t\x0b\x0c\r") > 0)
    split = docs.select("doc_id", text.alias("text")).select("*", words_of(F.col("text")).alias("words"))
    split = split.select("*", lines.alias("lines"), F.size("words").alias("n_words"))
    hashed = split.select("*", F.when(F.col("n_words") > 2, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.col("n_words") - 3), lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"),
            i.alias("place"))))).alias("windows"))
    return hashed.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        _without(F.col("text"), " \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("windows")), F.lit(0)).cast("long").alias("n_repeat_words"),
        (F.length("text") - _without(F.col("text"), CAPITALS)).cast("long").alias("n_capitals"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the measures: clear cases vote, the others abstain."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def vote(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)

    return {
        "few_symbols": vote(F.col("n_symbols") / words, 0.05, 0.25),
        "few_repeated_lines": F.when(F.col("n_dup_lines") == 0, ABSTAIN).otherwise(
            vote(F.col("n_dup_lines") * 20 / words, 0.1, 0.5)),
        "few_repeated_windows": vote(F.col("n_repeat_words") / words, 0.1, 0.3),
        "few_capitals": vote(F.col("n_capitals") / chars, 0.12, 0.4),
        "varied_words": F.when(F.col("n_words") < 2000, vote(1 - F.col("n_distinct") / words, 0.6, 0.8))
                         .otherwise(ABSTAIN),
        "usual_word_length": vote(F.abs(chars / words - 5.5), 2.5, 5.0),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Posterior probability of good for each vote pattern, from the patterns' counts.

    Starts from suspecting every text with a bad vote. Each rule has its own rates of good, bad and
    abstain for good and for bad texts. The patterns number at most 3 ** rules.
    """
    good = {votes: 0.02 if BAD in votes else 0.98 for votes, _ in patterns}
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        weights = {True: sum(n * good[v] for v, n in patterns)}
        weights[False] = total - weights[True]
        rates = {}
        for i in range(len(patterns[0][0])):
            for side in (True, False):
                for vote in (GOOD, BAD, ABSTAIN):
                    share = sum(n * (good[v] if side else 1 - good[v]) for v, n in patterns if v[i] == vote)
                    rates[i, side, vote] = (share + 0.1) / (weights[side] + 0.3)
        odds = math.log((weights[True] + 1) / (weights[False] + 1))
        for votes, _ in patterns:
            logit = odds + sum(math.log(rates[i, True, v] / rates[i, False, v]) for i, v in enumerate(votes))
            good[votes] = 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))
    return good


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures, votes and verdict for each row of ``docs``.

    ``base_failed`` marks texts under 50 words or with more than half of their words in
    repeated windows. The others are ``kept`` if ``quality``, their posterior probability
    of being good, is at least ``least``. Null and empty texts fail the base. A table
    without any other text gives no estimate and keeps nothing.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = rule_votes()
    judged = stored(text_measures(docs).withColumn("base_failed", failed).withColumns(rules), "quality-rules")
    counted = judged.where("not base_failed").groupBy(*rules).count().collect()  # at most 3 ** rules rows
    good = fit_votes([(tuple(row[:-1]), row[-1]) for row in counted])
    schema = ", ".join(f"{rule} int" for rule in rules) + ", quality double"
    posterior = docs.sparkSession.createDataFrame([(*votes, p) for votes, p in good.items()], schema)
    kept = ~F.col("base_failed") & (F.coalesce("quality", F.lit(0.0)) >= least)
    return judged.join(F.broadcast(posterior), list(rules), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "quality", *rules)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures, rule votes and verdict of every document."""
    return judge_quality(table(spark, tables_dir, "documents"))
