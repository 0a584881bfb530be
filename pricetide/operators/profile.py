"""Table and per-series profiles: shape, column info, summaries, missing values.

Summaries compute every column's statistics in one grouped aggregation and then
unpivot the wide row, rather than unpivoting first and multiplying the rows that
travel through the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.schemas import PRICE_COLUMNS


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if dict(df.dtypes)[name] in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, name, type and number of present values.

    A value is present when it is neither null nor NaN.
    """
    counts = df.agg(
        *[F.count_if(~_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").cast("bigint").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(rows))


def _summary(df: DataFrame, keys: Sequence[str], columns: Sequence[str], quartiles) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"_count{i}"),
            F.avg(v).alias(f"_mean{i}"),
            F.stddev_samp(v).alias(f"_std{i}"),
            F.min(v).alias(f"_min{i}"),
            quartiles(v).alias(f"_q{i}"),
            F.max(v).alias(f"_max{i}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"_count{i}").alias("count"),
                F.col(f"_mean{i}").alias("mean"),
                F.col(f"_std{i}").alias("std"),
                F.col(f"_min{i}").alias("min"),
                F.col(f"_q{i}")[0].alias("q25"),
                F.col(f"_q{i}")[1].alias("q50"),
                F.col(f"_q{i}")[2].alias("q75"),
                F.col(f"_max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(*keys, F.inline(rows))


def _quartile_levels() -> Column:
    return F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))


def describe_numeric(
    df: DataFrame, keys: Sequence[str] = ("symbol",), columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per series and column.

    Quartiles interpolate linearly at rank p(count-1), as pandas does. The exact
    percentile keeps every distinct value of a group in memory, which a daily series
    bounds by its number of days; use :func:`describe_numeric_approx` otherwise.
    """
    return _summary(df, keys, columns, lambda v: F.percentile(v, _quartile_levels()))


def describe_numeric_approx(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    columns: Sequence[str] = PRICE_COLUMNS,
    accuracy: int = 10000,
) -> DataFrame:
    """The same summary with quartiles from a bounded-memory sketch.

    Each quartile is a value of the column whose rank is within count/accuracy of the
    exact rank; count, mean, std, min and max stay exact.
    """
    return _summary(
        df, keys, columns, lambda v: F.percentile_approx(v, _quartile_levels(), accuracy)
    )


def null_audit(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Missing (null or NaN) cells over all columns per series; nothing is changed."""
    missing = sum(
        (F.count_if(_is_missing(df, c)) for c in df.columns), F.lit(0).cast("bigint")
    )
    return df.groupBy(*keys).agg(missing.alias("missing_cells")).withColumn(
        "has_missing", F.col("missing_cells") > 0
    )


def date_span(df: DataFrame, keys: Sequence[str] = ("symbol",), date_col: str = "date") -> DataFrame:
    """First and last date of each series."""
    return df.groupBy(*keys).agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
    )


def series_profile(
    bars_with_copies: DataFrame, after: dt.date | str = dt.date(2021, 12, 31)
) -> DataFrame:
    """One profile row per series: landed rows, bars, span, gaps in close, modelling rows.

    Takes canonical bars carrying ``landed_rows`` (the landed rows behind each bar),
    so the whole profile is one aggregation over the already de-duplicated table.
    """
    b = bars_with_copies
    cells = [c for c in b.columns if c not in ("landed_rows",)]
    missing = sum((F.count_if(_is_missing(b, c)) for c in cells), F.lit(0).cast("bigint"))
    return b.groupBy("symbol").agg(
        F.sum("landed_rows").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        missing.alias("missing_cells"),
        F.count_if(F.col("date") > F.lit(after).cast("date")).alias("modelling_rows"),
    )
