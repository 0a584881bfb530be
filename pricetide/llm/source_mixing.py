"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. Multiples of the golden ratio, taken modulo one, fall
into the sources' cumulative target shares and so give each slot a source; every
stretch of the sequence holds the sources near their shares. The r-th slot of a source
takes the r-th block of equally many words from that source's shuffled documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.storage import stored, table
from pricetide.llm.words import words_of

GOLDEN = 0.6180339887498949
MAX_REPEATS = 3
# Slots are ranked within stretches of this many, then across them.
STRETCH = 1 << 16


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_no, source_size, target``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... A target stops at
    ``max_repeats`` times the source's size, and the others share the excess by weight.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(ordered))
               .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
               .withColumn("most", F.col("source_size") * max_repeats))
    # Sources fill up in the order of most / weight. The level that the rest would reach
    # if all before were full is highest at the first source that does not fill up.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return (sources.withColumn("level", rest / weights)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_no", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _with_start(df: DataFrame, coarse: str, fine: list, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all earlier rows of the same ``source_no``.

    Rows are ordered by ``coarse``, then ``fine``. Sums are taken within a coarse step and
    carried over from the steps' totals, so a large source is summed by many tasks.
    """
    key = ["source_no", coarse]
    steps = df.groupBy(*key).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy("source_no").orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(*key, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*key).orderBy(*fine).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(steps, key)
            .withColumn(name, F.col("_carried") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_carried"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The source of each slot and its rank there: ``slot, source_no, block``.

    Each source owns a stretch of the unit interval. The interval is cut into as many bins as
    there are sources, and a slot is compared only with the sources of its bin.
    """
    wanted = targets.where("target > 0")
    bins, words = wanted.agg(F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    ordered = Window.orderBy("source_no")
    shares = (wanted.select("source_no", (F.sum("target").over(ordered) / words).alias("upto"))
              .select("source_no", F.coalesce(F.lag("upto").over(ordered), F.lit(0.0)).alias("from"),
                      # Rounding must not leave a gap at the end.
                      F.when(F.lead("upto").over(ordered).isNull(), 1.0).otherwise(F.col("upto")).alias("upto")))
    placed = shares.select("*", F.explode(F.sequence(F.floor(F.col("from") * bins), F.floor(F.col("upto") * bins))).alias("bin"))

    point = (F.col("slot") + 0.5) * GOLDEN
    slots = targets.sparkSession.range(math.ceil(words / block_words)).withColumnRenamed("id", "slot")
    slots = slots.select("slot", F.floor(F.col("slot") / STRETCH).alias("stretch"), (point - F.floor(point)).alias("point"))
    hit = slots.withColumn("bin", F.floor(F.col("point") * bins)).join(placed, "bin").where(
        (F.col("from") <= F.col("point")) & (F.col("point") < F.col("upto")))
    return _with_start(hit.select("slot", "stretch", "source_no"),
                       "stretch", ["slot"], F.lit(1), "block").drop("stretch")


def mix_sources(docs: DataFrame, block_words: int = 1024, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A training mix of all documents: ``(sizes, mix)``.

    ``sizes`` has one row per document row: ``row_id, doc_id, source, size`` (words),
    ``source_size`` and ``target``. ``mix`` has the pieces in training order: ``slot,
    row_id, first_word, n_words, repeat`` (0 for the first pass over a source).

    Every source gives its rounded target. Where the schedule's last slot comes before a
    source's last blocks, these have a null slot and follow at the end. Null and empty texts have size 0 and no piece; a null source is a
    source of its own. The order is a hash of ``doc_id`` and size, so reruns agree.
    """
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    sizes = stored(docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", source.alias("source"),
        F.size(words_of(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes), "mix-targets")
    sizes = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.*", "source_no", "source_size", "target")

    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    shuffled = sizes.where("size > 0").withColumn("order", order).withColumn(
        "part", F.shiftright("order", 52))
    placed = _with_start(shuffled, "part", ["order", "row_id"], F.col("size"), "start")
    quota = F.round("target").cast("long")
    passes = placed.withColumn("quota", quota).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))).alias("repeat"))
    begin = F.col("start") + F.col("repeat") * F.col("source_size")
    pieces = (passes.withColumn("begin", begin)
              .withColumn("end", F.least(begin + F.col("size"), "quota")).where("begin < end")
              .select("*", F.explode(F.sequence(F.floor(F.col("begin") / block_words),
                                                F.floor((F.col("end") - 1) / block_words))).alias("block"))
              .withColumn("from", F.greatest("begin", F.col("block") * block_words))
              .withColumn("upto", F.least("end", (F.col("block") + 1) * block_words)))
    slots = schedule(targets, block_words)
    mix = pieces.join(slots, ["source_no", "block"], "left").select(
        "slot", "row_id", (F.col("from") - F.col("begin")).alias("first_word"),
        (F.col("upto") - F.col("from")).alias("n_words"), "repeat")
    return sizes.drop("source_no"), mix


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    sizes, mix = mix_sources(table(spark, tables_dir, "documents"))
    taken = mix.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"),
        "source")
