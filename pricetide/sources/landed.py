"""Landed daily history files: typed reads, cleaning and the canonical bar table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.schemas import BAR_COLUMNS, LANDED_BAR_SCHEMA, PRICE_COLUMNS


def read_landed_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed history files (Parquet, CSV or JSON) with the declared schema.

    Nothing is inferred: a CSV download gets the same column types as Parquet.
    """
    reader = spark.read.schema(LANDED_BAR_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so aggregates skip it the way missing values are skipped."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def clean_bars(landed: DataFrame) -> DataFrame:
    """Landed rows with NaN prices read as null; repeats and source_file kept."""
    return landed.select(
        "symbol",
        "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "source_file",
    )


def latest_bars(landed: DataFrame, count_copies: bool = False) -> DataFrame:
    """One bar per (symbol, date): the row of the latest download wins.

    Later downloads restate the last days of earlier ones, and some files were loaded
    twice, so whole rows repeat. Rows that agree in symbol, date and source_file are
    copies, so taking each price with its own ``max_by`` on ``source_file`` picks one
    consistent row; and because each price is a separate aggregate, the optimizer
    drops the ones a query does not use and the scan reads only the columns needed.
    The grouping combines copies map-side before the shuffle, so a key with very many
    copies never lands whole in one task. With ``count_copies`` a ``landed_rows``
    column tells how many landed rows stood behind each bar.
    """
    cleaned = clean_bars(landed)
    aggs = [F.max_by(c, "source_file").alias(c) for c in PRICE_COLUMNS]
    if count_copies:
        aggs.append(F.count(F.lit(1)).alias("landed_rows"))
    return cleaned.groupBy("symbol", "date").agg(*aggs)


def history_scan(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    symbols: Iterable[str] | None = None,
    start: dt.date | str | None = dt.date(2014, 9, 17),
    end: dt.date | str | None = dt.date(2023, 1, 10),
) -> DataFrame:
    """Daily bars for chosen symbols and a date range ``[start, end)``.

    The symbol and date predicates compare bare columns with literals, so they reach
    the Parquet scan as pushed filters before the latest-download selection.
    """
    landed = read_landed_bars(spark, path, fmt)
    if symbols is not None:
        landed = landed.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        landed = landed.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        landed = landed.where(F.col("date") < F.lit(end).cast("date"))
    return latest_bars(landed).select(*BAR_COLUMNS)
