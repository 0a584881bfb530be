"""Live dashboard streams over market snapshots: hourly price buckets and anomaly flags.

Both count each ok snapshot with a USD price once per (asset id, poll timestamp),
since resent payloads repeat that pair, and both accept rows however late: there is
no watermark, so late rows are placed by their timestamp and never dropped.

Each micro-batch adds its prices to a history partitioned by UTC day and then reads
only the days it needs, so the streams hold no state that grows:

* Buckets: every bucket with a new price is computed again from its day. The table's
  latest version of each bucket is the result.
* Anomaly flags need the preceding snapshots of each asset in timestamp order. A new
  price changes its own score and those of the ``lookback`` prices after it, so only
  these are scored again. Long series are cut into chunks that several tasks share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions import snapshot_payloads
from pricetide.functions.dates import utc_date, utc_timestamp
from pricetide.operators.dashboard import rolling_zscore
from pricetide.schemas import SNAPSHOT_MESSAGE_SCHEMA
from pricetide.sources.topics import Topic, read_topic
from pricetide.streaming.sinks import batch_folder, microbatch_sink, read_latest_versions, write_batch

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("price_usd", T.DoubleType()),
    ]
)
BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("first_price", T.DoubleType()),
        T.StructField("last_price", T.DoubleType()),
    ]
)
SCORE_SCHEMA = T.StructType(
    PRICE_SCHEMA.fields
    + [T.StructField("z", T.DoubleType()), T.StructField("is_anomaly", T.BooleanType())]
)
DAY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("prices", T.LongType()),
        T.StructField("changed_by", T.LongType()),
    ]
)


def snapshot_prices(messages: DataFrame) -> DataFrame:
    """(id, timestamp, price_usd) of every ok snapshot that has a USD price."""
    parsed = snapshot_payloads.with_snapshot_payload(messages).where(
        F.col("status") == snapshot_payloads.OK
    )
    rec = parsed.select(
        F.col("_snap.data.Asset.id").alias("id"),
        utc_timestamp(F.col("_snap.status.timestamp")).alias("timestamp"),
        F.nanvl(F.col("_snap.data.market_data.price_usd"), F.lit(None).cast("double")).alias("price_usd"),
    )
    return rec.where(F.col("price_usd").isNotNull() & F.col("timestamp").isNotNull())


def daily_bars(snapshots: DataFrame) -> DataFrame:
    """Daily bars per asset from snapshot records (UTC days).

    ``snapshots`` holds ``id``, ``timestamp``, ``price_usd`` and
    ``volume_last_24_hours``, one row per distinct (id, timestamp). Open and close are
    the first and last USD price of the day, high and low its extremes, and volume
    the 24-hour volume at the day's last snapshot that reports one.
    """
    p, t = F.col("price_usd"), F.col("timestamp")
    v = F.col("volume_last_24_hours")
    priced = snapshots.where(p.isNotNull() & t.isNotNull())
    return priced.groupBy("id", utc_date(t).alias("date")).agg(
        F.min_by(p, t).alias("open"),
        F.max(p).alias("high"),
        F.min(p).alias("low"),
        F.max_by(p, t).alias("close"),
        F.max_by(v, F.when(v.isNotNull(), t)).alias("volume"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def price_buckets(prices: DataFrame, interval: str = "1 hour", *more: Column) -> DataFrame:
    """Count, mean, min, max, first and last price per asset and time bucket, and ``more`` aggregates."""
    p, t = F.col("price_usd"), F.col("timestamp")
    agg = prices.groupBy("id", F.window(t, interval).alias("_w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_price"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        F.min_by(p, t).alias("first_price"),
        F.max_by(p, t).alias("last_price"),
        *more,
    )
    return agg.select("id", F.col("_w.start").alias("bucket_start"), *agg.columns[2:])


def store_prices(batch: DataFrame, prices_table: str, batch_id: int) -> list[date]:
    """Adds a batch to the price history and returns the UTC days that it touches."""
    folder = batch_folder(prices_table, batch_id)
    rows = batch.select(*PRICE_SCHEMA.fieldNames(), utc_date(F.col("timestamp")).alias("day"))
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(folder)
    schema = T.StructType(PRICE_SCHEMA.fields + [T.StructField("day", T.DateType())])
    written = batch.sparkSession.read.schema(schema).parquet(folder)
    return [row.day for row in written.select("day").distinct().collect()]


def prices_of_days(spark: SparkSession, prices_table: str, days: list[date], batch_id: int) -> DataFrame:
    """The history's prices of ``days``, each (id, timestamp) once.

    ``is_new`` tells those that no batch before ``batch_id`` had.
    """
    schema = T.StructType(
        PRICE_SCHEMA.fields
        + [T.StructField("batch_id", T.LongType()), T.StructField("day", T.DateType())]
    )
    stored = spark.read.schema(schema).parquet(prices_table).where(F.col("day").isin(days))
    return stored.groupBy("id", "day", "timestamp").agg(
        F.min("price_usd").alias("price_usd"), (F.min("batch_id") == batch_id).alias("is_new")
    )


def live_price_buckets(
    spark: SparkSession,
    source: Topic,
    table: str,
    checkpoint: str,
    interval: str = "1 hour",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintains per-asset price buckets from the snapshot stream into ``table``.

    The price history sits beside it (``<table>_prices``). ``interval`` must divide a day.
    """
    messages = read_topic(
        spark, source, streaming=True, schema=SNAPSHOT_MESSAGE_SCHEMA,
        max_files_per_trigger=max_files_per_trigger,
    )
    prices_table = table.rstrip("/") + "_prices"

    def write(batch: DataFrame, batch_id: int) -> None:
        days = store_prices(batch, prices_table, batch_id)
        prices = prices_of_days(spark, prices_table, days, batch_id)
        buckets = price_buckets(prices, interval, F.max("is_new").alias("changed"))
        write_batch(buckets.where("changed").drop("changed"), table, batch_id)

    return microbatch_sink(snapshot_prices(messages), write, checkpoint, trigger)


def days_to_score(days: DataFrame, batch_id: int, lookback: int) -> DataFrame:
    """The days whose prices ``batch_id`` rescores or needs as context, of ``DAY_SCHEMA`` rows.

    Adds ``first``, the number of the asset's prices before the day. A day counts if
    fewer than ``lookback`` prices lie between it and a day that the batch changed.
    """
    by_day = Window.partitionBy("id").orderBy("day")
    past = by_day.rowsBetween(Window.unboundedPreceding, 0)
    ahead = by_day.rowsBetween(0, Window.unboundedFollowing)
    changed = F.col("changed_by") == batch_id
    placed = days.withColumn("end", F.sum("prices").over(past)).withColumn("first", F.col("end") - F.col("prices"))
    since = F.col("first") - F.max(F.when(changed, F.col("end"))).over(past)
    until = F.min(F.when(changed, F.col("first"))).over(ahead) - F.col("end")
    near = placed.withColumn("gap", F.least(since, until))
    return near.where(F.col("gap") < lookback).select("id", "day", "first")


def score_in_chunks(prices: DataFrame, lookback: int, threshold: float, chunk_rows: int) -> DataFrame:
    """z-scores of the new prices and of the ``lookback`` prices after each.

    ``prices`` are those of :func:`days_to_score`, with ``first`` and ``is_new``. Every
    ``chunk_rows`` prices of an asset form a chunk, which also gets the ``lookback``
    prices before it, so no task sorts a whole series.
    """
    in_day = Window.partitionBy("id", "day").orderBy("timestamp")
    place = F.col("first") + F.row_number().over(in_day) - 1
    own = F.floor(F.col("place") / chunk_rows)
    last = F.floor((F.col("place") + lookback) / chunk_rows)
    chunks = prices.withColumn("place", place).withColumn("chunk", F.explode(F.sequence(own, last)))
    reach = Window.partitionBy("id", "chunk").orderBy("timestamp").rowsBetween(-lookback, 0)
    marked = chunks.withColumn("changed", F.max("is_new").over(reach))
    scored = rolling_zscore(marked, "price_usd", "timestamp", ["id", "chunk"], lookback, threshold)
    return scored.where(F.col("changed") & (F.col("chunk") == own)).select(*SCORE_SCHEMA.fieldNames())


def live_price_anomalies(
    spark: SparkSession,
    source: Topic,
    prices_table: str,
    scores_table: str,
    checkpoint: str,
    lookback: int = 30,
    threshold: float = 3.0,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    chunk_rows: int = 100_000,
) -> StreamingQuery:
    """Maintains z-score anomaly flags of every snapshot price into ``scores_table``.

    New prices are appended to ``prices_table``. A small table beside it
    (``<prices_table>_days``) counts each asset's prices by day, which tells the days
    that hold the context of a new price however far back they lie.
    """
    messages = read_topic(
        spark, source, streaming=True, schema=SNAPSHOT_MESSAGE_SCHEMA,
        max_files_per_trigger=max_files_per_trigger,
    )
    days_table = prices_table.rstrip("/") + "_days"

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = prices_of_days(spark, prices_table, store_prices(batch, prices_table, batch_id), batch_id)
        counts = touched.groupBy("id", "day").agg(F.count("*").alias("prices"), F.max("is_new").alias("changed"))
        changed = counts.where("changed").select("id", "day", "prices", F.lit(batch_id).cast("long").alias("changed_by"))
        write_batch(changed, days_table, batch_id)
        needed = days_to_score(
            read_latest_versions(spark, days_table, DAY_SCHEMA, ["id", "day"]), batch_id, lookback
        )
        days = [row.day for row in needed.select("day").distinct().collect()]
        prices = prices_of_days(spark, prices_table, days, batch_id).join(needed, ["id", "day"])
        write_batch(score_in_chunks(prices, lookback, threshold, chunk_rows), scores_table, batch_id)

    return microbatch_sink(snapshot_prices(messages), write, checkpoint, trigger)
