"""Groups of near-identical documents by SimHash fingerprints.

Fingerprints are compared through an embedding of bit counts. The 64 bits form 32
segments of two; the vector of a fingerprint's 32 segment counts has a Manhattan
distance to any other that never exceeds the number of differing bits. A range join on
a grid over these vectors therefore finds every pair in reach, and the exact number of
differing bits decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.components import connected_components
from pricetide.llm.storage import stored, table

SEED = 42
LOW_BITS = 0x5555555555555555
# Fingerprints compared at once in one cell; a fuller cell is split into pairs of blocks.
BLOCK = 2048


def simhash(text: str | None, shingle_words: int) -> int:
    """Bit i is set if more than half of the shingles' hashes have it; 0 without words."""
    words = text.encode("utf-8").lower().split() if text else []  # bytes: only A-Z change
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return compute(text)


def segment_counts(bits: Column) -> Column:
    """The 32 segment counts in one long: 0, 1 and 2 are written 00, 01 and 11.

    Written so, the Manhattan distance of two vectors is the number of differing bits.
    """
    high = F.shiftrightunsigned(bits, 1)
    some = bits.bitwiseOR(high).bitwiseAND(F.lit(LOW_BITS))
    both = bits.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grid_masks(max_distance: int, free_groups: int) -> list[int]:
    """Masks of the axes that span each grid.

    The 32 axes form ``max_distance + free_groups`` groups. Two vectors within the
    distance differ in at most ``max_distance`` groups, so they share the cell that
    some ``free_groups`` of them span.
    """
    groups = [int(sum(3 << (2 * int(i)) for i in part))
              for part in np.array_split(np.arange(32), max_distance + free_groups)]
    masks = [sum(chosen) for chosen in combinations(groups, free_groups)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(values: np.ndarray, counts: np.ndarray, max_distance: int) -> tuple[list, list]:
    """Links that connect all values which reach each other in steps of ``max_distance``.

    At most one link per value comes out, however many pairs are close.
    """
    parents, children = [], []
    left = np.arange(len(values))
    while left.size > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and left.size:
            at = waiting.pop()
            near = np.flatnonzero(np.bitwise_count(counts[left] ^ counts[at]) <= max_distance)
            near = near[np.bitwise_count(values[left[near]] ^ values[at]) <= max_distance]
            if near.size:
                found = left[near]
                left = np.delete(left, near)
                parents += [values[at]] * len(found)
                children += list(values[found])
                waiting += list(found)
    return parents, children


def near_links(prints: DataFrame, max_distance: int, free_groups: int = 3) -> DataFrame:
    """Links ``a, b`` that connect the distinct longs of ``fingerprint`` within reach.

    Cells that hold many fingerprints are cut into blocks, and each pair of blocks is
    compared in a task of its own, so no cell has to fit into one task.
    """
    masks = _grid_masks(max_distance, free_groups)
    counts = segment_counts(F.col("fingerprint"))
    cells = prints.select("fingerprint", counts.alias("counts")).select(
        "fingerprint", "counts",
        F.posexplode(F.array(*(F.col("counts").bitwiseAND(F.lit(m)) for m in masks))).alias("grid", "cell"))
    full = cells.groupBy("grid", "cell").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    others = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), blocks - 1), own))
    keys = ["grid", "cell", "low", "high"]
    paired = (cells.join(full, ["grid", "cell"])
              .select("grid", "cell", "fingerprint", "counts", own.alias("own"), F.explode(others).alias("other"))
              .select("grid", "cell", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "fingerprint", "counts"))

    def link(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for part in parts:
            part = part if kept is None else pd.concat([kept, part], ignore_index=True)
            starts = np.flatnonzero((part[keys] != part[keys].shift()).any(axis=1).to_numpy())
            kept = part.iloc[starts[-1]:] if len(starts) else None
            yield _links(part, starts)
        if kept is not None:
            yield _links(kept, np.array([0, len(kept)]))

    def _links(part: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        values = part["fingerprint"].to_numpy().view(np.uint64)
        vectors = part["counts"].to_numpy().view(np.uint64)
        a, b = [], []
        for start, end in zip(starts[:-1], starts[1:]):
            parents, children = spanning_links(values[start:end], vectors[start:end], max_distance)
            a += parents
            b += children
        return pd.DataFrame({"a": np.array(a, np.uint64).view(np.int64),
                             "b": np.array(b, np.uint64).view(np.int64)})

    return (paired.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(link, "a long, b long").distinct())


def _placed(docs: DataFrame, shingle_words: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Each row's fingerprint, and each distinct fingerprint's smallest id and group."""
    prints = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints, placed.join(named, "root").select("fingerprint", "component_id")


def group_by_simhash(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Near-identical documents grouped by the bits in which their fingerprints differ.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` among all documents reachable over links of at most ``max_distance`` bits.
    One row comes out per row of ``docs``. Texts that are null or hold no word have
    fingerprint zero and link like any other. A null ``doc_id`` keeps its row and never
    names a component unless the whole component has no id. Other columns are not read.
    """
    prints, component = _placed(docs, shingle_words, max_distance)
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of their group, with all columns.

    Of rows that share that id one stays. A group without any id keeps one row per
    fingerprint.
    """
    _, component = _placed(docs, shingle_words, max_distance)
    named = component.where("component_id is not null").select("component_id").distinct()
    kept = docs.join(named, docs["doc_id"] == named["component_id"], "left_semi").dropDuplicates(["doc_id"])
    nameless = component.where("component_id is null").select(F.col("fingerprint").alias("_print"))
    rest = docs.where("doc_id is null").withColumn("_own_print", fingerprint("text", shingle_words))
    rest = rest.join(nameless, F.col("_own_print") == F.col("_print"), "left_semi").dropDuplicates(["_own_print"])
    return kept.union(rest.drop("_own_print"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash group of every document: three-word shingles, at most three bits apart."""
    return group_by_simhash(table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
