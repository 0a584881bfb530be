"""Tables of checked messages: the records of the good ones beside the rejected ones.

Both kinds are written in one pass over the messages, partitioned by ``status``. A reader
of either kind touches only its own files. A table may also be partitioned by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OK = "ok"
_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def checked_rows(parsed: DataFrame, fields: list[Column]) -> DataFrame:
    """One row per message: ``fields`` if its ``status`` is ok, else its raw ``value``."""
    ok = F.col("status") == OK
    rows = parsed.select(
        "msg_id", F.when(ok, F.struct(*fields)).alias("_record"), F.when(~ok, F.col("value")).alias("value"), "status"
    )
    return rows.select("msg_id", "_record.*", "value", "status")


def write_checked(rows: DataFrame, folder: str) -> None:
    """Writes the rows of :func:`checked_rows`, replacing what ``folder`` held."""
    rows.write.mode("overwrite").partitionBy("status").parquet(folder)


def read_records(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The ok records of a checked table, with the columns of ``schema``."""
    full = T.StructType([*schema.fields, _REJECT_SCHEMA["status"]])
    return spark.read.schema(full).parquet(table).where(F.col("status") == OK).select(*schema.fieldNames())


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """``msg_id``, raw ``value`` and ``reason`` of the rejected messages of a checked table."""
    rows = spark.read.schema(_REJECT_SCHEMA).parquet(table).where(F.col("status") != OK)
    return rows.select("msg_id", "value", F.col("status").alias("reason"))
