"""One table of current daily bars, fed by the landed history and the bar stream.

The table is a folder of bar versions, one sub-folder per micro-batch, in any Spark file
format. The stream only ever adds versions, so nothing that readers use is rewritten and a
replayed batch replaces its own folder. Of each (symbol, date), readers see the version
published last, in whatever order the versions arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions import bar_payloads
from pricetide.schemas import BAR_SCHEMA, PRICE_COLUMNS
from pricetide.sources.checked import checked_rows, read_records, write_checked
from pricetide.sources.topics import Topic
from pricetide.streaming.ingest import decoded_bar_stream
from pricetide.streaming.sinks import batch_folder, microbatch_sink

# The landed history is stored as the batch before the stream's first.
HISTORY_BATCH = -1
VERSION_SCHEMA = T.StructType(
    [
        *BAR_SCHEMA.fields,
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)
_ORDER = ["published_at", "kafka_partition", "kafka_offset"]


def _latest(versions: DataFrame) -> DataFrame:
    """The last published version of each bar, whole; history has no publishing time and
    comes before everything."""
    newest = F.max_by(F.struct(*PRICE_COLUMNS, *_ORDER), F.struct(*_ORDER))
    return versions.groupBy("symbol", "date").agg(newest.alias("_v")).select("symbol", "date", "_v.*")


def _write(versions: DataFrame, target: str, batch_id: int, fmt: str) -> None:
    versions.to(VERSION_SCHEMA).write.format(fmt).mode("overwrite").save(batch_folder(target, batch_id))


def load_history(bars: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Puts the landed history (one bar per symbol and date) into the table, replacing the
    history it held; bars from the stream stay."""
    _write(bars, target, HISTORY_BATCH, fmt)


def serve_bars(
    spark: SparkSession,
    source: Topic,
    target: str,
    landing: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams every new, late or restated bar of a topic into the table at ``target``.

    Each batch is first landed in the checked table ``landing``, which also keeps the
    messages that are no bars, with their reason. Bars without a date are only landed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fields = bar_payloads.bar_fields(F.col("_payload"), F.col("msg_key"))
        landed = batch_folder(landing, batch_id)
        write_checked(checked_rows(batch, [*fields, *map(F.col, _ORDER)]), landed)
        bars = read_records(spark, landed, VERSION_SCHEMA)
        _write(_latest(bars.where(F.col("date").isNotNull())), target, batch_id, fmt)

    return microbatch_sink(decoded_bar_stream(spark, source, max_files_per_trigger), write, checkpoint, trigger)


def current_bars(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The table's current bars and whether the 'feed' or the 'history' gave each."""
    versions = spark.read.schema(VERSION_SCHEMA).format(fmt).load(target).select(*VERSION_SCHEMA.fieldNames())
    origin = F.when(F.col("published_at").isNull(), "history").otherwise("feed")
    return _latest(versions).select(*BAR_SCHEMA.fieldNames(), origin.alias("source"))
