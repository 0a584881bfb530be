"""Row selections over ordered series: date ranges, projections, positions, head and tail.

Ordered operators take ``keys`` (the series) and ``order`` (the time column), which
must be unique together. Positions count rows, not calendar days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The last day before the modelling period of the forecasting jobs.
MODELLING_CUTOFF = dt.date(2021, 12, 31)


def date_range_filter(
    df: DataFrame,
    start: dt.date | str | None,
    end: dt.date | str | None,
    inclusive: str = "left",
    date_col: str = "date",
) -> DataFrame:
    """Rows with ``start <= date < end``; ``inclusive='both'`` makes ``end`` inclusive.

    The predicate compares the bare column with literals, so it reaches the scan.
    """
    if inclusive not in ("left", "both"):
        raise ValueError(f"inclusive must be 'left' or 'both', not {inclusive!r}")
    d = F.col(date_col)
    if start is not None:
        df = df.where(d >= F.lit(start).cast("date"))
    if end is not None:
        bound = F.lit(end).cast("date")
        df = df.where(d <= bound if inclusive == "both" else d < bound)
    return df


def ohlc_series(df: DataFrame) -> DataFrame:
    """The open, high, low and close lines: adjusted close and volume dropped."""
    return df.drop("adj_close", "volume", "source_file")


def close_series(
    df: DataFrame,
    after: dt.date | str | None = MODELLING_CUTOFF,
    keys: Sequence[str] = ("symbol",),
    date_col: str = "date",
) -> DataFrame:
    """Date and close per series, strictly after ``after`` (no cutoff when None)."""
    out = df.select(*keys, date_col, "close")
    if after is not None:
        out = out.where(F.col(date_col) > F.lit(after).cast("date"))
    return out


def _series_window(keys: Sequence[str], order: str, descending: bool = False):
    o = F.col(order).desc() if descending else F.col(order).asc()
    return Window.partitionBy(*keys).orderBy(o)


def rows_by_position(
    df: DataFrame,
    rownums: Iterable[int],
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
) -> DataFrame:
    """Rows whose 0-based position within their series is in ``rownums``."""
    wanted = sorted({int(r) for r in rownums})
    if not wanted:
        raise ValueError("rownums must name at least one position")
    pos = (F.row_number().over(_series_window(keys, order)) - 1).cast("bigint")
    return df.withColumn("position", pos).where(F.col("position").isin(wanted))


def series_head(
    df: DataFrame, n: int = 5, keys: Sequence[str] = ("symbol",), order: str = "date"
) -> DataFrame:
    """The ``n`` earliest rows of each series, ranked from 1.

    ``row_number() <= n`` lets Spark keep only ``n`` rows per series on each map task
    before the shuffle, so a long series never travels whole.
    """
    rank = F.row_number().over(_series_window(keys, order))
    return df.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)


def series_tail(
    df: DataFrame, n: int = 5, keys: Sequence[str] = ("symbol",), order: str = "date"
) -> DataFrame:
    """The ``n`` latest rows of each series, rank 1 being the latest."""
    rank = F.row_number().over(_series_window(keys, order, descending=True))
    return df.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)


def series_gaps(df: DataFrame, keys: Sequence[str] = ("symbol",), date_col: str = "date") -> DataFrame:
    """Calendar gaps inside each daily series: first and last missing day and their count.

    Windows over a series count rows, not days, so a gap silently joins the days on
    either side of it; this lists where that happens.
    """
    d = F.col(date_col)
    previous = F.lag(d).over(Window.partitionBy(*keys).orderBy(d))
    steps = df.select(*keys, d.alias("_d"), previous.alias("_prev"))
    gaps = steps.where(F.datediff("_d", "_prev") > 1)
    return gaps.select(
        *keys,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("_d", 1).alias("gap_end"),
        (F.datediff("_d", "_prev") - 1).cast("int").alias("missing_days"),
    )
