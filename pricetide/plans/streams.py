"""Topic, serving-table and streaming jobs over the archived topics and the history.

The archived topic tables stand in for the brokers: each job streams the archive
from its first record with ``availableNow`` and returns the table the stream wrote.
The same functions run against Kafka by passing a Kafka :class:`Topic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions import bar_payloads, snapshot_payloads
from pricetide.plans.messages import BAR_DECODE_SQL, BAR_PAYLOAD_SQL, SNAPSHOT_HISTORY_LOAD_SQL
from pricetide.plans.messages import SNAPSHOT_PAYLOAD_SQL
from pricetide.plans.tables import bar_messages, bars, snapshot_messages, table_path, with_bars
from pricetide.schemas import BAR_COLUMNS, BAR_SCHEMA, SNAPSHOT_RECORD_SCHEMA
from pricetide.sources import serving
from pricetide.sources.checked import read_records
from pricetide.sources.topics import Topic, publish, read_published, snapshot_scan as scan_snapshots
from pricetide.streaming import downloads, ingest, live, serving_bars
from pricetide.streaming.sinks import read_batched_table, read_latest_versions, run_to_completion
from pricetide.workspace import run_folder

BAR_TOPIC = "market.bars.daily"
SNAPSHOT_TOPIC = "market.snapshots"
# Archive files a micro-batch reads at most, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000
# Partitions of the topic that the history is published to.
BACKFILL_PARTITIONS = 12


def bar_topic(tables_dir: str) -> Topic:
    return Topic(BAR_TOPIC, path=table_path(tables_dir, "bar_messages"))


def snapshot_topic(tables_dir: str) -> Topic:
    return Topic(SNAPSHOT_TOPIC, path=table_path(tables_dir, "snapshot_messages"))


def bar_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the bar topic into the bars table, bad messages beside it with their reason."""
    f = run_folder(spark, "bar_ingest_stream")
    q = ingest.bar_ingest_stream(
        spark, bar_topic(tables_dir), f"{f}/bars", f"{f}/checkpoint", max_files_per_trigger=FILES_PER_BATCH
    )
    run_to_completion(q)
    return read_records(spark, f"{f}/bars", ingest.BAR_RECORD_SCHEMA)


BAR_INGEST_STREAM_SQL = BAR_DECODE_SQL


def microbatch_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded bar stream written batch by batch by an idempotent batch writer."""
    f = run_folder(spark, "microbatch_sink")
    q = ingest.bar_microbatch_sink(
        spark, bar_topic(tables_dir), f"{f}/bars", f"{f}/checkpoint", max_files_per_trigger=FILES_PER_BATCH
    )
    run_to_completion(q)
    return read_batched_table(spark, f"{f}/bars", ingest.BAR_RECORD_SCHEMA)


MICROBATCH_SINK_SQL = BAR_DECODE_SQL


def snapshot_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the snapshot topic into the snapshots table, bad ones beside it with their reason."""
    f = run_folder(spark, "snapshot_ingest_stream")
    q = ingest.snapshot_ingest_stream(
        spark, snapshot_topic(tables_dir), f"{f}/snapshots", f"{f}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    run_to_completion(q)
    return read_records(spark, f"{f}/snapshots", SNAPSHOT_RECORD_SCHEMA)


SNAPSHOT_INGEST_STREAM_SQL = SNAPSHOT_HISTORY_LOAD_SQL


def topic_subscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the bar topic, consumed from the earliest offset and landed."""
    f = run_folder(spark, "topic_subscribe")
    q = ingest.topic_subscribe(spark, bar_topic(tables_dir), f"{f}/records", f"{f}/checkpoint")
    run_to_completion(q)
    return ingest.read_landed_records(spark, f"{f}/records")


TOPIC_SUBSCRIBE_SQL = """
SELECT topic, kafka_partition AS partition, kafka_offset AS "offset", msg_key AS key, value,
       published_at AS "timestamp"
FROM bar_messages
"""


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed snapshot response, byte for byte, with its msg_id."""
    return scan_snapshots(spark, table_path(tables_dir, "snapshot_messages"))


SNAPSHOT_SCAN_SQL = "SELECT msg_id, value FROM snapshot_messages"


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every snapshot payload as a keyless message and reads the topic back."""
    topic = Topic(SNAPSHOT_TOPIC, path=f"{run_folder(spark, 'topic_publish')}/topic")
    publish(snapshot_messages(spark, tables_dir), topic)
    return read_published(spark, topic).select("key", "value")


TOPIC_PUBLISH_SQL = "SELECT CAST(NULL AS VARCHAR) AS key, value FROM snapshot_messages"


def backfill_messages(bars_df: DataFrame, partitions: int) -> DataFrame:
    """One encoded message per bar, numbered per symbol in date order, sorted for sending.

    ``partitions`` is the number of partitions the topic has. Rows of one symbol share a
    topic partition (``partition``) and are sorted by date
    within their Spark partition, so each symbol's messages are sent in date order.
    """
    encoded = bar_payloads.bar_encode(bars_df)
    seq = F.row_number().over(Window.partitionBy("symbol").orderBy("date")).cast("bigint")
    msgs = encoded.select(
        "symbol", "date", seq.alias("seq"), F.decode("payload", "UTF-8").alias("value"),
        F.pmod(F.hash("symbol"), F.lit(partitions)).alias("partition"),
    )
    return msgs.repartition(partitions, "partition").sortWithinPartitions("symbol", "seq")


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the landed history as one bar message per row, in date order per symbol."""
    topic = Topic(BAR_TOPIC, path=f"{run_folder(spark, 'history_backfill')}/topic")
    msgs = backfill_messages(bars(spark, tables_dir), BACKFILL_PARTITIONS)
    publish(msgs, topic, partition_col="partition", extra_cols=("symbol", "date", "seq"))
    return read_published(spark, topic).select("symbol", "date", "seq", "value")


def index_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends decoded bars to an empty serving table: first those published before
    2023-01-17, then the rest; repeated records stay."""
    target = f"{run_folder(spark, 'index_append')}/serving"
    messages = bar_messages(spark, tables_dir)
    early = F.col("published_at") < F.lit("2023-01-17").cast("timestamp_ntz")
    for part in (messages.where(early), messages.where(~early)):
        serving.index_append(bar_payloads.bar_decode(part).drop("msg_id"), target)
    return serving.read_serving(spark, target)


INDEX_APPEND_SQL = (
    "WITH " + BAR_PAYLOAD_SQL.strip()
    + "\nSELECT symbol, date, open, high, low, close, adj_close, volume FROM bp WHERE status = 'ok'"
)


def index_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the serving table from the canonical bars."""
    target = f"{run_folder(spark, 'index_rebuild')}/serving"
    serving.index_rebuild(bars(spark, tables_dir).select(*BAR_COLUMNS), target)
    return serving.read_serving(spark, target, BAR_SCHEMA)


INDEX_REBUILD_SQL = with_bars("SELECT * FROM bars")


def live_price_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly USD price buckets per asset, maintained from the snapshot stream."""
    f = run_folder(spark, "live_price_buckets")
    q = live.live_price_buckets(
        spark, snapshot_topic(tables_dir), f"{f}/buckets", f"{f}/checkpoint", max_files_per_trigger=FILES_PER_BATCH
    )
    run_to_completion(q)
    return read_latest_versions(spark, f"{f}/buckets", live.BUCKET_SCHEMA, ["id", "bucket_start"])


_UNIQUE_PRICES_SQL = """
prices AS (
  SELECT DISTINCT json_extract_string(doc, '$.data.Asset.id') AS id,
         timezone('UTC', try_cast(json_extract_string(doc, '$.status.timestamp') AS TIMESTAMPTZ))
           AS "timestamp",
         CASE WHEN json_type(doc, '$.data.market_data.price_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(doc, '$.data.market_data.price_usd') AS DOUBLE) END
           AS price_usd
  FROM sp WHERE status = 'ok'
),
unique_prices AS (
  SELECT * FROM prices WHERE price_usd IS NOT NULL AND "timestamp" IS NOT NULL
)
"""

LIVE_PRICE_BUCKETS_SQL = (
    "WITH " + SNAPSHOT_PAYLOAD_SQL.strip() + ",\n" + _UNIQUE_PRICES_SQL.strip()
    + """
SELECT id, date_trunc('hour', "timestamp") AS bucket_start, count(*) AS n,
       avg(price_usd) AS mean_price, min(price_usd) AS min_price, max(price_usd) AS max_price,
       arg_min(price_usd, "timestamp") AS first_price, arg_max(price_usd, "timestamp") AS last_price
FROM unique_prices GROUP BY ALL
"""
)


def live_price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score anomaly flags of every snapshot price, maintained from the stream."""
    f = run_folder(spark, "live_price_anomalies")
    q = live.live_price_anomalies(
        spark, snapshot_topic(tables_dir), f"{f}/prices", f"{f}/scores", f"{f}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    run_to_completion(q)
    return read_latest_versions(spark, f"{f}/scores", live.SCORE_SCHEMA, ["id", "timestamp"])


LIVE_PRICE_ANOMALIES_SQL = (
    "WITH " + SNAPSHOT_PAYLOAD_SQL.strip() + ",\n" + _UNIQUE_PRICES_SQL.strip()
    + """,
framed AS (
  SELECT id, "timestamp", price_usd,
         count(*) OVER w AS rows_before, count(price_usd) OVER w AS vals,
         avg(price_usd) OVER w AS mean, stddev_samp(price_usd) OVER w AS std
  FROM unique_prices
  WINDOW w AS (PARTITION BY id ORDER BY "timestamp" ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
scored AS (
  SELECT id, "timestamp", price_usd,
         CASE WHEN rows_before >= 30 AND vals >= 2 AND std <> 0 THEN (price_usd - mean) / std END AS z
  FROM framed
)
SELECT id, "timestamp", price_usd, z, coalesce(abs(z) > 3.0, false) AS is_anomaly FROM scored
"""
)


def snapshot_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily open, high, low, close and 24-hour volume per asset from the snapshots,
    each resent (asset, poll time) pair counted once."""
    records = scan_snapshots(spark, table_path(tables_dir, "snapshot_messages"))
    flat = snapshot_payloads.snapshot_flatten(records)
    unique = flat.groupBy("id", "timestamp").agg(
        F.min_by(F.struct("price_usd", "volume_last_24_hours"), "msg_id").alias("_s")
    ).select("id", "timestamp", "_s.price_usd", "_s.volume_last_24_hours")
    return live.daily_bars(unique)


SNAPSHOT_DAILY_BARS_SQL = (
    "WITH " + SNAPSHOT_PAYLOAD_SQL.strip()
    + """,
rec AS (
  SELECT msg_id, json_extract_string(doc, '$.data.Asset.id') AS id,
         timezone('UTC', try_cast(json_extract_string(doc, '$.status.timestamp') AS TIMESTAMPTZ))
           AS ts,
         CASE WHEN json_type(doc, '$.data.market_data.price_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(doc, '$.data.market_data.price_usd') AS DOUBLE) END
           AS price_usd,
         CASE WHEN json_type(doc, '$.data.market_data.volume_last_24_hours') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN try_cast(json_extract_string(doc, '$.data.market_data.volume_last_24_hours') AS DOUBLE) END
           AS volume
  FROM sp WHERE status = 'ok'
),
uniq AS (
  SELECT id, ts, arg_min(price_usd, msg_id) AS price_usd, arg_min(volume, msg_id) AS volume
  FROM rec GROUP BY id, ts
)
SELECT id, CAST(ts AS DATE) AS date, arg_min(price_usd, ts) AS open, max(price_usd) AS high,
       min(price_usd) AS low, arg_max(price_usd, ts) AS close,
       arg_max(volume, ts) FILTER (WHERE volume IS NOT NULL) AS volume, count(*) AS snapshots
FROM uniq WHERE price_usd IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""
)


def serving_bars_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table of current bars: landed history first, then every new, late or
    restated bar of the stream."""
    f = run_folder(spark, "serving_bars_stream")
    serving_bars.load_history(bars(spark, tables_dir), f"{f}/serving")
    q = serving_bars.serve_bars(
        spark, bar_topic(tables_dir), f"{f}/serving", f"{f}/landing", f"{f}/checkpoint",
        max_files_per_trigger=FILES_PER_BATCH,
    )
    run_to_completion(q)
    return serving_bars.current_bars(spark, f"{f}/serving")


SERVING_BARS_STREAM_SQL = with_bars(
    BAR_PAYLOAD_SQL.strip()
    + """,
feed AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume FROM bp
  WHERE status = 'ok' AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date
                             ORDER BY published_at DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT *, 'feed' AS source FROM feed
UNION ALL
SELECT *, 'history' AS source FROM bars WHERE (symbol, date) NOT IN (SELECT (symbol, date) FROM feed)
"""
)


def download_refresh_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """What each landed download changed in the serving bars; only new downloads are read.

    ``target`` is the lasting folder of the bars, the monthly report and the progress. Pass the
    same one every day. Without it the run starts from nothing in a folder of its own.
    """
    target = (target or run_folder(spark, "download_refresh_job")).rstrip("/")
    run_to_completion(downloads.refresh_from_downloads(spark, table_path(tables_dir, "daily_bars"), target))
    return downloads.download_changes(spark, target)


DOWNLOAD_REFRESH_JOB_SQL = with_bars(
    """
loaded AS (SELECT DISTINCT * FROM landed),
compared AS (
  SELECT symbol, source_file, lag(source_file) OVER w IS NULL AS first,
         row(open, high, low, close, adj_close, volume)
           IS NOT DISTINCT FROM lag(row(open, high, low, close, adj_close, volume)) OVER w AS same
  FROM loaded WINDOW w AS (PARTITION BY symbol, date ORDER BY source_file)
)
SELECT symbol, source_file, count(*) FILTER (WHERE first) AS added,
       count(*) FILTER (WHERE NOT first AND NOT same) AS changed,
       count(*) FILTER (WHERE NOT first AND same) AS unchanged
FROM compared GROUP BY ALL
"""
)
