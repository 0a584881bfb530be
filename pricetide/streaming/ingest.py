"""Streaming ingest of the bar and snapshot topics into typed tables.

Both streams read their topic from the earliest offset, parse each payload once,
and hand every micro-batch to an exactly-once writer that lands decoded records and bad
payloads (with their reason) side by side in one pass. There is no state: a late or repeated message is decoded and appended like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions import bar_payloads, snapshot_payloads
from pricetide.schemas import BAR_SCHEMA, SNAPSHOT_MESSAGE_SCHEMA, TOPIC_RECORD_SCHEMA
from pricetide.sources.checked import checked_rows, write_checked
from pricetide.sources.topics import Topic, kafka_records, read_topic
from pricetide.streaming.sinks import BatchWriter, batch_folder, microbatch_sink, write_batch

BAR_RECORD_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType())] + BAR_SCHEMA.fields)

def decoded_bar_stream(spark: SparkSession, source: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bar topic as a stream of parsed messages with their validation status."""
    return bar_payloads.with_bar_payload(
        read_topic(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    )


def _bar_rows(batch: DataFrame) -> DataFrame:
    return checked_rows(batch, bar_payloads.bar_fields(F.col("_payload"), F.col("msg_key")))


def _snapshot_rows(batch: DataFrame) -> DataFrame:
    return checked_rows(batch, snapshot_payloads.snapshot_record(F.col("_snap"), include_hourly=True))


def checked_writer(rows: Callable[[DataFrame], DataFrame], table: str) -> BatchWriter:
    """A batch writer landing good and bad messages of a batch in one pass; a replay of a
    batch replaces what it wrote before."""
    return lambda batch, batch_id: write_checked(rows(batch), batch_folder(table, batch_id))


def _checked(writer, on_error: str):
    """``on_error='fail'`` stops the stream at the first batch holding a bad message,
    as a consumer without quarantine would; 'quarantine' (the default) writes on."""
    if on_error == "quarantine":
        return writer
    if on_error != "fail":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")

    def write(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.col("status") != "ok").select("msg_id", "status").limit(1).collect()
        if bad:
            raise ValueError(f"message {bad[0].msg_id} is {bad[0].status} (batch {batch_id})")
        writer(batch, batch_id)

    return write


def bar_ingest_stream(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    on_error: str = "quarantine",
) -> StreamingQuery:
    """Decodes every bar message into the checked table ``table`` (see ``sources.checked``)."""
    stream = decoded_bar_stream(spark, source, max_files_per_trigger)
    return microbatch_sink(stream, _checked(checked_writer(_bar_rows, table), on_error), checkpoint, trigger)


def bar_microbatch_sink(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The decoded bar stream handed batch by batch to an idempotent batch writer."""
    bars = decoded_bar_stream(spark, source, max_files_per_trigger).where(F.col("status") == bar_payloads.OK)
    decoded = bars.select("msg_id", *bar_payloads.bar_fields(F.col("_payload"), F.col("msg_key")))
    return microbatch_sink(
        decoded, lambda batch, batch_id: write_batch(batch, table, batch_id), checkpoint, trigger
    )


def snapshot_ingest_stream(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    on_error: str = "quarantine",
) -> StreamingQuery:
    """Flattens every snapshot response into the checked table ``table``."""
    messages = read_topic(
        spark, source, streaming=True, schema=SNAPSHOT_MESSAGE_SCHEMA,
        max_files_per_trigger=max_files_per_trigger,
    )
    stream = snapshot_payloads.with_snapshot_payload(messages)
    return microbatch_sink(stream, _checked(checked_writer(_snapshot_rows, table), on_error), checkpoint, trigger)


def topic_subscribe(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Subscribes to a topic from the earliest offset and lands its records.

    The records go through Spark's file sink, whose commit log keeps each record
    exactly once across restarts; consumed offsets live in ``checkpoint``.
    """
    records = kafka_records(
        read_topic(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    )
    w = (
        records.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return w.start()


def read_landed_records(spark: SparkSession, table: str) -> DataFrame:
    """The records a subscription landed, in the Kafka record layout."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table)

