"""Spans in which an asset was not polled, from the snapshot stream.

Time is cut into slots as long as the shortest outage. Two polls in one slot are closer
than that, so a slot's first and last poll are all that counts. Each micro-batch stores
these pairs; pairs of the same slot merge, whichever batch they came with. Late rows
therefore shorten, split or remove an outage without any state in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions.dates import utc_timestamp
from pricetide.functions.snapshot_payloads import OK, with_snapshot_payload
from pricetide.schemas import SNAPSHOT_MESSAGE_SCHEMA
from pricetide.sources.topics import Topic, read_topic
from pricetide.streaming.sinks import microbatch_sink, read_batched_table, write_batch

GAP_SECONDS = 3 * 3600
SPAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("first_poll", T.TimestampType()),
        T.StructField("last_poll", T.TimestampType()),
    ]
)


def watch_polls(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    gap_seconds: int = GAP_SECONDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps the first and last poll of each asset and slot in ``table``, from all ok snapshots."""
    messages = read_topic(
        spark, source, streaming=True, schema=SNAPSHOT_MESSAGE_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    polls = with_snapshot_payload(messages).where(F.col("status") == OK).select(
        F.col("_snap.data.Asset.id").alias("id"), utc_timestamp(F.col("_snap.status.timestamp")).alias("poll")
    ).where(F.col("poll").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        slot = F.floor(F.unix_micros("poll") / (gap_seconds * 1_000_000))
        spans = batch.groupBy("id", slot.alias("slot")).agg(
            F.min("poll").alias("first_poll"), F.max("poll").alias("last_poll"))
        write_batch(spans, table, batch_id)

    return microbatch_sink(polls, write, checkpoint, trigger)


def polling_outages(spark: SparkSession, table: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The outages that the polls in ``table`` leave: ``id, outage_start, outage_end``.

    An outage lies between two polls more than ``gap_seconds`` apart. If an asset's last poll
    is that far behind the latest poll of any asset, its outage is still open and has a null
    end. ``gap_seconds`` must be the one that the stream was started with.
    """
    spans = read_batched_table(spark, table, SPAN_SCHEMA)
    latest = spans.agg(F.max("last_poll").alias("latest")).first().latest
    merged = spans.groupBy("id", "slot").agg(F.min("first_poll").alias("first_poll"), F.max("last_poll").alias("last_poll"))
    following = F.lead("first_poll").over(Window.partitionBy("id").orderBy("slot"))
    upto = F.coalesce(following, F.lit(latest).cast("timestamp"))
    long = F.unix_micros(upto) - F.unix_micros("last_poll") > gap_seconds * 1_000_000
    return merged.select("id", F.col("last_poll").alias("outage_start"), following.alias("outage_end"), long.alias("long")).where(
        "long").drop("long")
