"""Exactly-once micro-batch sinks built on ``foreachBatch``.

``foreachBatch`` is at-least-once: after a failure the last batch runs again with the
same ``batch_id``. Every writer here stores a batch's output under
``<table>/batch_id=<id>`` and overwrites that folder, so a replayed batch replaces
its earlier output instead of adding to it. Readers see the union of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """One distributed write of a batch's rows; a replay of ``batch_id`` replaces it."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def microbatch_sink(
    stream: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Starts ``stream``, handing each micro-batch to ``writer`` until stopped.

    Progress is checkpointed at ``checkpoint``; a restart on the same checkpoint
    resumes after the last committed batch. ``trigger`` defaults to processing all
    available data and stopping (``availableNow``).
    """
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.outputMode(output_mode).trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    return w.start()


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches of a micro-batch table, with the ``batch_id`` column."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(table)


def read_batched_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of every batch of a micro-batch table, without the batch column."""
    return read_batches(spark, table, schema).drop("batch_id")


def read_latest_versions(
    spark: SparkSession, table: str, schema: T.StructType, keys: list[str]
) -> DataFrame:
    """For a table of updated rows per batch, the latest version of each key."""
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = read_batches(spark, table, schema).groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_completion(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
