"""The serving table that dashboards read: append decoded records, or rebuild it.

The default target is a Parquet folder. Any other Spark data source can serve, for
example a search index through its connector (``fmt='org.elasticsearch.spark.sql'``
with the connector's options); that connector is not bundled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricetide.schemas import BAR_SCHEMA


def _writer(df: DataFrame, fmt: str, options: dict | None):
    w = df.write.format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def index_append(
    df: DataFrame,
    target: str,
    schema: T.StructType = BAR_SCHEMA,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Appends records under the declared schema; no document id, so repeats stay.

    ``DataFrame.to`` orders the columns as declared, fills none in, and widens a
    column only when that is safe (an integer to a double); any other type mismatch,
    such as a date held as text, fails the write instead of landing mistyped rows.
    """
    _writer(df.to(schema), fmt, options).mode("append").save(target)


def index_rebuild(
    df: DataFrame,
    target: str,
    schema: T.StructType = BAR_SCHEMA,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Replaces whatever ``target`` holds (or creates it) with ``df`` under ``schema``.

    Only an explicit call replaces data; appends never do.
    """
    _writer(df.to(schema), fmt, options).mode("overwrite").save(target)


def read_serving(spark: SparkSession, target: str, schema: T.StructType = BAR_SCHEMA,
                 fmt: str = "parquet") -> DataFrame:
    """Reads the serving table back with the declared schema."""
    return spark.read.schema(schema).format(fmt).load(target)
