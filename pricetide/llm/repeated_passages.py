"""Removing passages that an earlier document already holds.

A passage is a window of consecutive words. Hashing every window of every document
would shuffle a row per word. Instead, shorter windows are hashed, and only where the
position modulo a period lies in a difference cover: a set of residues whose
differences give every residue. Wherever a long passage stands in two documents, the
cover then marks a pair of positions in it that match each other, so both documents
have the same hash there. Only around such shared anchors are full windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.storage import stored, table
from pricetide.llm.words import split_words

# Residues modulo 31 whose pairwise differences are all residues.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
JUDGED = ("doc_id long, n_words long, n_removed long, kept_sha256 string, text string, starts array<int>")
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
# Frequent hashes are looked for in this share of the documents, and at most so many are spread.
SAMPLE = 0.01
FREQUENT = 10_000
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class WindowHashes:
    """Hashes of windows of one text, from sums of word hashes times powers of a factor."""

    def __init__(self, words: list[bytes], factor: int):
        values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.up = _powers(factor, len(words) + 1)
        self.down = _powers(pow(factor, -1, 1 << 64), len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.up[:-1])])

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        mixed = (self.sums[starts + width] - self.sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(32)
        return (mixed * np.uint64(FACTORS[0])).view(np.int64)


_power_tables: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64, kept for the next text."""
    if len(_power_tables.get(factor, ())) < n:
        powers = np.full(max(1 << 15, 2 * n), factor, np.uint64)
        powers[0] = 1
        _power_tables[factor] = np.cumprod(powers)
    return _power_tables[factor][:n]


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """Columns ``anchor, doc_id, position``: hashes at the covered positions of each text."""
    width = window - PERIOD + 1

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = split_words(text.as_py())
                if len(words) < window:
                    continue
                starts = np.arange(len(words) - width + 1)
                starts = starts[np.isin(starts % PERIOD, COVER)]
                yield pa.RecordBatch.from_pydict({
                    "anchor": WindowHashes(words, FACTORS[0]).at(starts, width),
                    "doc_id": np.full(len(starts), doc_id),
                    "position": starts.astype(np.int32)})

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        hashed, "anchor long, doc_id long, position int")


def _frequent(sampled: DataFrame, keys: list[str]) -> DataFrame:
    """The most frequent ``keys`` of a sample, few enough to broadcast.

    They only decide how rows are spread over tasks. Every other key then has few rows
    of the whole, and results are the same whichever keys are found here.
    """
    return (sampled.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 2")
            .orderBy(F.desc("n"), *keys).limit(FREQUENT).select(*keys, F.lit(True).alias("frequent")))


def _shared(anchors: DataFrame, frequent: DataFrame) -> DataFrame:
    """The anchors whose hash occurs in more than one document.

    Rows of a frequent hash are spread by document and kept without proof, as are the
    first and last hash of a batch, which may go on in the next one. That costs a few
    needless comparisons and no result.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, doc = batch["anchor"].to_numpy(), batch["doc_id"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            ends = np.concatenate([starts[1:], [len(anchor)]]) - 1
            several = doc[starts] != doc[ends]
            several[[0, -1]] = True
            several |= batch["spread"].is_valid().to_numpy(zero_copy_only=False)[starts]
            yield batch.filter(pa.array(np.repeat(several, ends - starts + 1))).select(["doc_id", "position"])

    spread = anchors.join(F.broadcast(frequent), "anchor", "left").select(
        "anchor", "doc_id", "position", F.when(F.col("frequent"), F.col("doc_id")).alias("spread"))
    return (spread.repartition("anchor", "spread").sortWithinPartitions("anchor", "doc_id")
            .mapInArrow(keep, "doc_id long, position int"))


def _repeated(windows: DataFrame, frequent: DataFrame) -> DataFrame:
    """Columns ``doc_id, start``: the windows that a document with a smaller id also has.

    The documents of a frequent window are dealt into slots. All but the first document
    of a slot repeat that one; the firsts of all slots are then compared once more.
    """
    slots = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = windows.join(F.broadcast(frequent), ["first", "second"], "left").withColumn(
        "slot", F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(slots))))

    def has_earlier(*keys: str) -> Column:
        so_far = Window.partitionBy(*keys).orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.col("doc_id") > F.min("doc_id").over(so_far)

    judged = dealt.withColumn("repeated", has_earlier("first", "second", "slot")).where("repeated or frequent")
    open_keys = [F.when(~F.col("repeated"), F.col(key)).alias(key) for key in ("first", "second")]
    judged = stored(judged.select("doc_id", "start", "repeated", *open_keys), "repeated-windows")
    # One row per document, however often it repeats the window itself.
    firsts = judged.where("not repeated").groupBy("first", "second", "doc_id").agg(F.collect_list("start").alias("starts"))
    late = firsts.withColumn("repeated", has_earlier("first", "second")).where("repeated")
    return judged.where("repeated").select("doc_id", "start").union(late.select("doc_id", F.explode("starts")))


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each document without the passages that a document with a smaller id also holds.

    A word goes if it lies in a window of ``window`` words whose sequence also starts in a
    document with a smaller ``doc_id``; windows are judged on the texts as they came in.
    Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text``. ``kept_text`` is null
    where nothing was removed, else the kept words joined by single spaces; the digest is
    of the kept words so joined. Null and empty texts have no words. Rows with a null
    ``doc_id`` have no place in the order and stay whole. Rows that share a ``doc_id``
    should share their text: they come out one by one, but a place repeated in one of
    them counts as repeated in all.
    """
    if window < PERIOD + 8:
        raise ValueError(f"window must be at least {PERIOD + 8} words")
    texts = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    frequent = _frequent(_anchors(docs.sample(SAMPLE, seed=1), window), ["anchor"])
    anchors = _shared(_anchors(docs, window), frequent).groupBy("doc_id").agg(F.collect_set("position").alias("anchors"))
    spots = anchors.join(_later_copies(texts), "doc_id", "full")
    judged = texts.join(spots, "doc_id", "left").select(
        "doc_id", "text", "anchors", F.coalesce(F.array_contains("copies", F.col("digest")), F.lit(False)).alias("copy"))
    judged = stored(judged.mapInPandas(partial(_candidates, window=window), JUDGED), "repeated-passages")

    open_cases = judged.where("starts is not null").select("doc_id", "text", "starts")

    def windows(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(partial(_window_hashes, window=window), "first long, second long, doc_id long, start int")

    frequent = _frequent(windows(open_cases.sample(SAMPLE, seed=1)), ["first", "second"])
    repeated = _repeated(windows(open_cases), frequent).groupBy("doc_id").agg(F.collect_set("start").alias("repeated"))
    cut = open_cases.join(repeated, "doc_id", "left").mapInPandas(
        partial(_cut, window=window), RESULT)
    return judged.where("starts is null").select(
        "doc_id", "n_words", "n_removed", "kept_sha256", F.col("text").alias("kept_text")).union(cut)


def _later_copies(texts: DataFrame) -> DataFrame:
    """Per document, the digests of its texts that a smaller id holds word for word.

    All windows of such a text are repeated, so none has to be compared.
    """
    same = texts.select("doc_id", "digest").where("digest is not null and doc_id is not null")
    firsts = same.groupBy("digest").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    return (same.join(firsts.where("earliest < latest"), "digest").where("doc_id > earliest")
            .groupBy("doc_id").agg(F.collect_set("digest").alias("copies")))


def _candidates(parts: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Finishes texts without a shared anchor; for the others, lists the windows around anchors."""
    for part in parts:
        rows = []
        for doc_id, text, anchors, copy in part.itertuples(index=False):
            words = split_words(text)
            if copy and len(words) >= window:
                rows.append((doc_id, len(words), len(words), _sha256([]), "", None))
                continue
            starts = np.empty(0, np.int64)
            if anchors is not None and not copy and len(words) >= window:
                around = np.asarray(anchors)[:, None] - np.arange(PERIOD)
                starts = np.unique(around[(around >= 0) & (around <= len(words) - window)])
            if len(starts):
                rows.append((doc_id, len(words), None, None, text, starts))
            else:
                rows.append((doc_id, len(words), 0, _sha256(words), None, None))
        result = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "text", "starts"])
        yield result.astype({"doc_id": "Int64", "n_removed": "Int64"})


def _window_hashes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """A row per candidate window with 128 bits of hash, enough to stand for the words."""
    for batch in batches:
        for doc_id, text, starts in zip(*(batch[c] for c in ("doc_id", "text", "starts"))):
            words, starts = split_words(text.as_py()), starts.values.to_numpy()
            first, second = (WindowHashes(words, f).at(starts, window) for f in FACTORS)
            yield pa.RecordBatch.from_pydict({
                "first": first, "second": second,
                "doc_id": np.full(len(starts), doc_id.as_py()), "start": starts})


def _cut(parts: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Drops the words that the repeated windows cover."""
    for part in parts:
        rows = []
        for doc_id, text, judged, repeated in part.itertuples(index=False):
            words = split_words(text)
            edges = np.zeros(len(words) + 1, np.int64)
            if repeated is not None:
                starts = np.intersect1d(repeated, judged)  # another row may share the doc_id
                edges[starts] += 1
                edges[starts + window] -= 1
            kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            rows.append((doc_id, len(words), len(words) - len(kept), _sha256(kept),
                         b" ".join(kept).decode("utf-8") if len(kept) < len(words) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after removing 50-word passages seen in earlier ones."""
    return remove_repeated_passages(table(spark, tables_dir, "documents")).drop("kept_text")
