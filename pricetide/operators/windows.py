"""The modelling series, its chronological split, sliding windows and forecast seed.

Everything here runs over one hash partitioning by series: positions, counts and the
fitted scaler are window aggregates of the same per-series partition, and the
per-split windows reuse it (a (series, split) clustering is satisfied by a series
partitioning), so the whole preparation costs one shuffle. After de-duplication a
daily series holds at most one row per calendar day, which bounds every partition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.scaling import scale_value
from pricetide.operators.series import MODELLING_CUTOFF

TIME_STEP = 15
TRAIN_FRACTION = 0.6


def modelling_series(
    bars: DataFrame,
    after: dt.date | str | None = MODELLING_CUTOFF,
    train_fraction: float = TRAIN_FRACTION,
    fit_on: str = "all",
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
) -> DataFrame:
    """The per-series modelling table: position, size, split, scaler and scaled close.

    Rows strictly after ``after`` are numbered from 0 by ``order``; the first
    ``floor(train_fraction * n)`` are 'train', the rest 'test'. The scaler is the
    min and max of the non-null closes over all rows (``fit_on='all'``, which lets
    test values into the fit) or over the train rows only (``fit_on='train'``).
    Rows with a null close keep their place and count in ``n``.
    """
    if fit_on not in ("all", "train"):
        raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
    df = bars.select(*keys, order, "close")
    if after is not None:
        df = df.where(F.col(order) > F.lit(after).cast("date"))
    ordered = Window.partitionBy(*keys).orderBy(order)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = df.withColumns(
        {
            "idx": (F.row_number().over(ordered) - 1).cast("bigint"),
            "n": F.count(F.lit(1)).over(whole),
        }
    )
    # Decimal arithmetic keeps floor(fraction * n) exact for any fraction.
    fraction = F.lit(Decimal(repr(train_fraction)))
    train_rows = F.floor(F.col("n") * fraction).cast("bigint")
    df = df.withColumn(
        "split", F.when(F.col("idx") < train_rows, F.lit("train")).otherwise(F.lit("test"))
    )
    fitted = F.col("close") if fit_on == "all" else F.when(F.col("split") == "train", F.col("close"))
    df = df.withColumns(
        {"data_min": F.min(fitted).over(whole), "data_max": F.max(fitted).over(whole)}
    )
    return df.withColumn(
        "scaled", scale_value(F.col("close"), F.col("data_min"), F.col("data_max"))
    )


def chronological_split(series: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Position, size and split of every modelling row."""
    return series.select(*keys, "date", "idx", "n", "split")


def sliding_windows(
    series: DataFrame,
    time_step: int = TIME_STEP,
    drop_last: bool = True,
    value_col: str = "scaled",
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Training samples per series and split: the ``time_step`` previous values, oldest
    first, as features and the current value as label.

    Within a split of ``m`` rows, labels sit at split positions ``time_step`` to
    ``m - 2``; the last row is left out unless ``drop_last`` is False. A window
    holding a null value (features or label) is dropped: ``collect_list`` skips
    nulls, so such a window comes out short.
    """
    split_window = Window.partitionBy(*keys, "split").orderBy("idx")
    whole = split_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    v = F.col(value_col)
    w = series.withColumns(
        {
            "_j": F.row_number().over(split_window) - 1,
            "_m": F.count(F.lit(1)).over(whole),
            "features": F.collect_list(v).over(split_window.rowsBetween(-time_step, -1)),
        }
    )
    last = F.col("_m") - (2 if drop_last else 1)
    return w.where(
        (F.col("_j") >= time_step)
        & (F.col("_j") <= last)
        & (F.size("features") == time_step)
        & v.isNotNull()
    ).select(*keys, "split", "idx", "date", "features", v.alias("label"), "data_min", "data_max")


def forecast_seed(
    series: DataFrame, time_step: int = TIME_STEP, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """The last ``time_step`` scaled values of each series, oldest first, nulls in place.

    This includes the final row, which the training windows leave out. Series shorter
    than ``time_step`` give no row.
    """
    ordered = Window.partitionBy(*keys).orderBy("idx")
    tail = F.collect_list(F.struct(F.col("scaled").alias("v"))).over(
        ordered.rowsBetween(-(time_step - 1), 0)
    )
    return (
        series.withColumn("_tail", tail)
        .where((F.col("idx") == F.col("n") - 1) & (F.col("n") >= time_step))
        .select(
            *keys,
            F.col("idx").alias("last_idx"),
            F.col("date").alias("last_date"),
            F.transform("_tail", lambda x: x["v"]).alias("seed"),
            "data_min",
            "data_max",
        )
    )
