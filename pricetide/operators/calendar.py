"""Calendar summaries of daily bars: month labels, twelve-month grids, seasonal means.

The grids follow one plan: a single grouped aggregation per (series, year) computes
every month's measure at once with conditional aggregates, then one ``inline`` turns
the wide row into exactly twelve rows. That is one shuffle with map-side partial
aggregation, and no join back to a calendar table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = range(1, 13)


def month_name(month: Column) -> Column:
    """Full English month name ('September') of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def month_label(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Adds year, month (1-12) and the full month name of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d).cast("int"),
            "month": F.month(d).cast("int"),
            "month_name": F.date_format(d, "MMMM"),
        }
    )


# A measure of a month grid: output name, aggregate function and input column.
Measure = tuple[str, Callable[[Column], Column], str]


def month_grid(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
    date_col: str = "date",
    by_year: bool = True,
) -> DataFrame:
    """Twelve rows per group of ``keys`` (and year), months without rows left null.

    Every aggregate must skip nulls (avg, max, min, sum, count of a column), because
    rows of other months are masked to null before aggregating.
    """
    d = F.col(date_col)
    group = [*keys, F.year(d).cast("int").alias("year")] if by_year else list(keys)
    month = F.month(d)
    wide = df.groupBy(*group).agg(
        *[
            fn(F.when(month == m, F.col(src))).alias(f"_{name}_{m}")
            for m in MONTHS
            for name, fn, src in measures
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("month"),
                F.lit(dt.date(2000, m, 1).strftime("%B")).alias("month_name"),
                *[F.col(f"_{name}_{m}").alias(name) for name, _, _ in measures],
            )
            for m in MONTHS
        ]
    )
    out_keys = [*keys, "year"] if by_year else list(keys)
    return wide.select(*out_keys, F.inline(rows))


def month_reindex(monthly: DataFrame, keys: Sequence[str], month_col: str = "month") -> DataFrame:
    """Expands any monthly table to exactly twelve rows per group of ``keys``.

    Months absent from ``monthly`` get null measures. Each group holds at most twelve
    entries, so collecting them per group is bounded whatever the table size.
    """
    measures = [c for c in monthly.columns if c not in (*keys, month_col, "month_name")]
    packed = monthly.groupBy(*keys).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col(month_col), F.struct(*measures)))
        ).alias("_by_month")
    )
    grid = packed.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(12))).alias(month_col), "_by_month"
    )
    found = F.try_element_at(F.col("_by_month"), F.col(month_col))
    return grid.select(
        *keys,
        F.col(month_col).cast("int").alias(month_col),
        month_name(F.col(month_col)).alias("month_name"),
        *[found[m].alias(m) for m in measures],
    )


def monthly_day_counts(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Number of bars per series, year and month, for the months that have any."""
    labelled = month_label(bars)
    return labelled.groupBy(*keys, "year", "month").agg(F.count(F.lit(1)).alias("days"))


def monthly_open_close(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Mean open and mean close in each month of each year; twelve rows per year."""
    return month_grid(
        bars, keys, [("mean_open", F.avg, "open"), ("mean_close", F.avg, "close")]
    )


def monthly_high_low(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Highest high and lowest low in each month of each year; twelve rows per year."""
    return month_grid(
        bars, keys, [("max_high", F.max, "high"), ("min_low", F.min, "low")]
    )


def yearly_month_report(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Monthly mean open and close with monthly high and low, all years at once."""
    return month_grid(
        bars,
        keys,
        [
            ("mean_open", F.avg, "open"),
            ("mean_close", F.avg, "close"),
            ("max_high", F.max, "high"),
            ("min_low", F.min, "low"),
        ],
    )


def seasonal_open_close(
    bars: DataFrame,
    start: dt.date | str | None = dt.date(2014, 9, 17),
    end: dt.date | str | None = dt.date(2022, 12, 30),
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Mean open and close per calendar month pooled across the years of a period.

    The mean is over days, not over monthly means. Both bounds are inclusive.
    """
    d = F.col("date")
    if start is not None:
        bars = bars.where(d >= F.lit(start).cast("date"))
    if end is not None:
        bars = bars.where(d <= F.lit(end).cast("date"))
    return month_grid(
        bars,
        keys,
        [("mean_open", F.avg, "open"), ("mean_close", F.avg, "close")],
        by_year=False,
    )


def time_bucket_summary(
    bars: DataFrame,
    interval: str = "month",
    keys: Sequence[str] = ("symbol",),
    value_col: str = "close",
    time_col: str = "date",
) -> DataFrame:
    """Count, mean, min, max, first and last value per series and time bucket.

    ``interval`` is a ``date_trunc`` unit ('month', 'week', 'day', 'hour', ...).
    First and last are the non-null values at the earliest and latest time.
    """
    v = F.col(value_col)
    t = F.col(time_col)
    bucket = F.date_trunc(interval, t)
    if dict(bars.dtypes)[time_col] == "date":
        bucket = bucket.cast("date")
    present = F.when(v.isNotNull(), t)
    return bars.groupBy(*keys, bucket.alias("bucket_start")).agg(
        F.count(v).alias("n"),
        F.avg(v).alias(f"mean_{value_col}"),
        F.min(v).alias(f"min_{value_col}"),
        F.max(v).alias(f"max_{value_col}"),
        F.min_by(v, present).alias(f"first_{value_col}"),
        F.max_by(v, present).alias(f"last_{value_col}"),
    )
