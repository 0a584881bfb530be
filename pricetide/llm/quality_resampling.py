"""Choosing documents that read like good ones, by importance resampling.

Two generative models give the probability of hashed words and word pairs: one from
labelled good documents, one from the whole corpus. The log ratio of a document's
probabilities is its importance weight, taken per word and pair: a sum would mostly tell
how long a text is, and with few labels hide what kind it is. Adding Gumbel noise and
keeping the k largest sums draws k documents without replacement in proportion to their
weights.

A few toxic words hardly change that weight, however sure a sign they are. Words and word
pairs that mark texts labelled toxic are therefore looked for apart, and a document with
more of them than clean ones have weighs nothing, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.storage import stored, table

BUCKETS = 1 << 16
# The target model is fitted on at most so many labelled documents.
LABELLED = 20_000
# Share of the labelled good documents whose weight the sample must reach, and share of them
# that must not count as toxic.
RECALL = 0.99
PRIOR = 3.0
# A weight is that of a text with so many words and pairs. Short texts lean towards zero,
# as if they had some more that say nothing.
TYPICAL_LENGTH = 300
NEUTRAL_NGRAMS = 20
# A sign of toxic text is at least so many times as frequent there as in clean text.
TOXIC_RATIO = 3.0
TOXIC_PRIOR = 2.0
WITHOUT_PUNCTUATION = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _ngram_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each word and of each pair of neighbours."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return np.concatenate([hashes, pairs])


def ngram_buckets(text: str | None) -> np.ndarray:
    """The hash bucket of each lower-case word and of each pair of neighbours."""
    words = text.encode("utf-8").lower().split() if text else []
    return (_ngram_hashes(words) >> np.uint64(48)).astype(np.int64)


def spoken_ngrams(text: str | None) -> np.ndarray:
    """Full hashes of the lower-case words and pairs without ASCII punctuation.

    Buckets would not do here: a long text fills so many that it meets any sign by chance.
    """
    words = text.encode("utf-8").lower().translate(WITHOUT_PUNCTUATION).split() if text else []
    return _ngram_hashes(words).view(np.int64)


def _bucket_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, np.int64)
    for part in parts:
        for text in part["text"]:
            np.add.at(counts, ngram_buckets(text), 1)
    filled = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": filled, "n": counts[filled]})


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of every bucket over all of ``text``; a task sends one count a bucket."""
    found = (texts.select("text").mapInPandas(_bucket_counts, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's probability in the target text to that in the raw text.

    Raw counts are scaled to the size of the target first. Both then get the same prior
    count, so a bucket that neither model has seen often says little.
    """
    scale = target.sum() / max(raw.sum(), 1.0)
    return np.log((target + PRIOR) / (raw * scale + PRIOR))


def good_documents(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """Up to ``most`` documents labelled good and not toxic, chosen by a hash of their id."""
    good = (labels.where("doc_id is not null").groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
            .where("quality = 1 and coalesce(toxic, 0) = 0")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id"))
    return docs.join(F.broadcast(good), "doc_id")


def toxic_signs(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> pd.Series:
    """Log ratio of each sign's frequency in toxic to that in clean texts, by ascending hash.

    Up to ``most`` labelled documents of each kind are compared by the number of texts that
    have the word or pair. Equal texts count once, so a much copied one makes no signs.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    kinds = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    texts = docs.join(F.broadcast(kinds[0].union(kinds[1])), "doc_id").groupBy("digest").agg(
        F.first("text").alias("text"), F.max("toxic").cast("long").alias("toxic"))

    @F.pandas_udf("array<long>")
    def distinct_ngrams(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(spoken_ngrams(t)) for t in texts], dtype=object)

    texts = stored(texts.select("toxic", distinct_ngrams("text").alias("ngrams")), "quality-toxic")
    n_toxic, n_clean = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not n_toxic or not n_clean:
        return pd.Series(dtype=float, index=pd.Index([], dtype=np.int64))
    ratio = (F.sum("toxic") + TOXIC_PRIOR) / (F.sum(1 - F.col("toxic")) * (n_toxic / n_clean) + TOXIC_PRIOR)
    signs = (texts.select("toxic", F.explode("ngrams").alias("ngram")).groupBy("ngram")
             .agg(ratio.alias("ratio")).where(F.col("ratio") >= TOXIC_RATIO).toPandas())
    return np.log(signs.set_index("ngram")["ratio"]).sort_index()


def judge_text(spark: SparkSession, per_bucket: np.ndarray, signs: pd.Series) -> Column:
    """A struct of two measures of ``text``, both 0 without words.

    ``log_ratio`` is that of its probabilities under the two models, scaled to a text of
    typical length, ``toxicity`` the sum over the different ``signs`` in it.
    """
    model = spark.sparkContext.broadcast((per_bucket, signs.index.to_numpy(np.int64), signs.to_numpy(float)))

    @F.pandas_udf("log_ratio double, toxicity double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        ratios, ngrams, strengths = model.value

        def toxicity(text: str | None) -> float:
            if not len(ngrams):
                return 0.0
            own = spoken_ngrams(text)
            places = np.minimum(np.searchsorted(ngrams, own), len(ngrams) - 1)
            return float(strengths[np.unique(places[ngrams[places] == own])].sum())

        def log_ratio(text: str | None) -> float:
            own = ratios[ngram_buckets(text)]
            return float(own.sum()) * TYPICAL_LENGTH / (len(own) + NEUTRAL_NGRAMS)

        return pd.DataFrame({"log_ratio": [log_ratio(t) for t in texts],
                             "toxicity": [toxicity(t) for t in texts]}, dtype=float)

    return judge("text")


def sampling_key(weight: Column, digest: Column, seed: int) -> Column:
    """Weight plus standard Gumbel noise that a hash of the document's id and text decides."""
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id", digest), F.lit(1 << 40))
    return weight - F.log(-F.log((place + 0.5) / float(1 << 40)))


def largest_threshold(keys: DataFrame, k: int, bins: int = 1000) -> float:
    """The k-th largest value of the only column, found by counting in ever finer bins.

    Only bin counts reach the driver. Equal values at the threshold all pass.
    """
    column = keys.columns[0]
    low, high = keys.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    while low < high:
        width = (high - low) / bins
        if low + width <= low or high - width >= high:
            break
        within = keys.where(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = within.groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        above = keys.where(F.col(column) > high).count()
        for row in sorted(found.collect(), key=lambda r: -r["bin"]):
            above += row["n"]
            if above >= k:
                low, high = row["low"], row["high"]
                break
        else:
            return low
    return low


def resample_by_quality(docs: DataFrame, labels: DataFrame, seed: int = 11, columns: list[str] | None = None) -> DataFrame:
    """Scores every document and draws those that read like good ones.

    Returns the ``columns`` of ``docs``, by default ``doc_id``, and a struct ``drawn`` with
    ``digest`` (of the text), ``log_weight, sampling_key`` and ``kept``. Every text is read
    once to count and once to score; what is returned is stored with its score, so ask for
    the text only where it is needed afterwards.

    Half of the labelled documents fit the models. Of the good ones in the other half, all
    but a few show less toxicity than the level from which a document weighs nothing (a
    ``log_weight`` of minus infinity). k is the number of documents that weigh as much as
    all but a few of these good ones. Null and empty texts weigh 0. Equal rows get equal
    noise and stay or go together. Without a labelled good document nothing can be judged
    and all stay.
    """
    columns = columns or ["doc_id"]
    texts = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    fitted = F.xxhash64(F.lit(seed), "doc_id") % 2 == 0
    target = ngram_counts(good_documents(texts, labels).where(fitted))
    signs = toxic_signs(texts.where(fitted), labels)
    judged = judge_text(docs.sparkSession, log_ratios(target, ngram_counts(texts)), signs)
    # The documents' own columns sit in a struct, where their names clash with nothing.
    stored_docs = stored(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("own"), "doc_id", F.md5("text").alias("digest"),
        judged.alias("judged")), "quality-weights")
    scores = stored_docs.select("doc_id", "judged")

    def all_but_few(measure: str, share: float) -> float | None:
        return good_documents(scores, labels).where(~fitted).agg(F.percentile(measure, F.lit(share))).first()[0]

    level, least = all_but_few("judged.toxicity", RECALL), all_but_few("judged.log_ratio", 1 - RECALL)
    if least is None:
        level, threshold = float("inf"), float("-inf")
    weight = F.when(F.col("judged.toxicity") > level, float("-inf")).otherwise(F.col("judged.log_ratio"))
    weighed = stored_docs.withColumn("log_weight", weight).withColumn(
        "sampling_key", sampling_key(F.col("log_weight"), F.col("digest"), seed))
    if least is not None:
        k = weighed.where(F.col("log_weight") >= least).count()
        threshold = largest_threshold(weighed.where(F.col("log_weight") > float("-inf")).select("sampling_key"), k)
    return weighed.select("own.*", F.struct(
        "digest", "log_weight", "sampling_key", (F.col("sampling_key") >= threshold).alias("kept")).alias("drawn"))


def keep_drawn(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`resample_by_quality` draws, with all their columns."""
    scored = resample_by_quality(docs, labels, columns=docs.columns)
    return scored.toDF(*(f"c{i}" for i in range(len(docs.columns))), "drawn").where("drawn.kept").drop("drawn").toDF(*docs.columns)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document and whether the quality sample keeps it."""
    scores = resample_by_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return scores.select("doc_id", "drawn.kept", "drawn.log_weight", "drawn.sampling_key")
