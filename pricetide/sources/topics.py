"""Message topics as sources and sinks: Kafka on a cluster, archived folders offline.

A :class:`Topic` names where messages live. With ``format='kafka'`` it is a topic on
brokers, read and written with Spark's Kafka connector (not bundled here; add the
``spark-sql-kafka`` package to the session). Otherwise it is an archive folder (or
one file) of records in the archive layout::

    msg_id, topic, kafka_partition, kafka_offset, [msg_key,] value, published_at

Readers always return the archive layout, so the decoders downstream do not care
where the messages came from. Kafka records get ``msg_id = partition << 40 | offset``,
unique within a topic.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.functions.dates import utc_wall_time
from pricetide.schemas import BAR_MESSAGE_SCHEMA, SNAPSHOT_MESSAGE_SCHEMA


# By default a file stream ignores files a week older than the newest one it has seen, so
# files that land late would be lost. No archive is older than this.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Topic:
    name: str
    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _offline_location(spark: SparkSession, topic: Topic) -> tuple[str, dict]:
    """Folder to read plus options; a single archive file is read through its folder."""
    if topic.path is None:
        raise ValueError(f"offline topic {topic.name!r} needs a path")
    if _is_file(spark, topic.path):
        folder, name = os.path.split(topic.path.rstrip("/"))
        return folder, {"pathGlobFilter": name}
    return topic.path, {}


def _from_kafka(records: DataFrame, schema: T.StructType) -> DataFrame:
    cols = {
        "msg_id": F.shiftleft(F.col("partition").cast("long"), 40).bitwiseOR(F.col("offset")),
        "topic": F.col("topic"),
        "kafka_partition": F.col("partition"),
        "kafka_offset": F.col("offset"),
        "msg_key": F.col("key").cast("string"),
        "value": F.col("value").cast("string"),
        "published_at": F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz")),
    }
    return records.select(*[cols[f.name].alias(f.name) for f in schema.fields])


def read_topic(
    spark: SparkSession,
    topic: Topic,
    streaming: bool = True,
    schema: T.StructType = BAR_MESSAGE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic's records in the archive layout, as a stream (from the earliest offset)
    or as a bounded batch read.

    ``max_files_per_trigger`` bounds each micro-batch of an archive folder. For a Kafka
    topic, set ``maxOffsetsPerTrigger`` among the topic's options instead.
    Bounded batches keep the per-key work of stateful and windowed streams bounded
    even when one key holds a large share of a backlog.
    """
    if topic.is_kafka:
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").option("subscribe", topic.name)
        reader = reader.option("startingOffsets", "earliest")
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _from_kafka(reader.load(), schema)
    folder, opts = _offline_location(spark, topic)
    reader = (spark.readStream if streaming else spark.read).schema(schema).format(topic.format)
    for k, v in {**opts, **topic.options}.items():
        reader = reader.option(k, v)
    if streaming:
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def message_payload(records: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """The payload of each record as UTF-8 text, the record metadata dropped."""
    return records.select(id_col, F.col("value").cast("string").alias("value"))


def kafka_records(messages: DataFrame) -> DataFrame:
    """Archive-layout records in the Kafka record layout, values unchanged."""
    key = F.col("msg_key") if "msg_key" in messages.columns else F.lit(None).cast("string")
    return messages.select(
        "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        key.alias("key"),
        F.col("value").cast("string").alias("value"),
        utc_wall_time(F.col("published_at")).alias("timestamp"),
    )


def publish(
    df: DataFrame,
    topic: Topic,
    value_col: str = "value",
    key_col: str | None = None,
    partition_col: str | None = None,
    extra_cols: tuple[str, ...] = (),
) -> None:
    """Sends each row's value as one message; the key is null unless ``key_col``.

    ``partition_col`` pins rows to a topic partition, which keeps the order of one
    series' messages without setting a key. Offline, the messages are appended to the
    topic folder as Parquet (byte-exact values), with ``extra_cols`` kept alongside.
    """
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    cols = [key.alias("key"), F.col(value_col).cast("string").alias("value")]
    if partition_col:
        cols.append(F.col(partition_col).cast("int").alias("partition"))
    if topic.is_kafka:
        writer = df.select(*cols).write.format("kafka").option("topic", topic.name)
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if topic.path is None:
        raise ValueError(f"offline topic {topic.name!r} needs a path")
    out = df.select(*extra_cols, *cols)
    out.write.mode("append").format(topic.format).save(topic.path)


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """The messages an offline topic folder holds, as written by :func:`publish`."""
    return spark.read.format(topic.format).load(topic.path)


def snapshot_scan(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False) -> DataFrame:
    """Landed raw snapshot responses, unchanged: ``msg_id`` and the payload text.

    ``fmt='parquet'`` reads an archive of records; ``fmt='text'`` reads one response
    per file (``wholetext``), numbering files by name. Nothing is parsed or dropped.
    """
    if fmt == "text":
        reader = (spark.readStream if streaming else spark.read).option("wholetext", "true")
        reader = reader.option("maxFileAge", MAX_FILE_AGE) if streaming else reader
        raw = reader.text(path).withColumn("_file", F.input_file_name())
        return raw.select(F.xxhash64("_file").alias("msg_id"), F.col("value"))
    topic = Topic("snapshots", format=fmt, path=path)
    return read_topic(spark, topic, streaming=streaming, schema=SNAPSHOT_MESSAGE_SCHEMA).select(
        "msg_id", "value"
    )
