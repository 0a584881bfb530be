"""Per-series min-max scaling, fitted and applied with column arithmetic.

A constant series has a zero range; it is treated as a range of 1 both ways, so the
series scales to 0 and maps back to its own value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_range(data_min: Column, data_max: Column) -> Column:
    """``max - min``, with a zero range counting as 1."""
    r = data_max - data_min
    return F.when(r == 0, F.lit(1.0)).otherwise(r)


def scale_value(x: Column, data_min: Column, data_max: Column) -> Column:
    return (x - data_min) / safe_range(data_min, data_max)


def unscale_value(v: Column, data_min: Column, data_max: Column) -> Column:
    return v * safe_range(data_min, data_max) + data_min


def minmax_fit(df: DataFrame, keys: Sequence[str] = ("symbol",), value_col: str = "close") -> DataFrame:
    """Minimum and maximum of ``value_col`` per series, for series with any value."""
    v = F.col(value_col)
    return (
        df.where(v.isNotNull())
        .groupBy(*keys)
        .agg(F.min(v).alias("data_min"), F.max(v).alias("data_max"))
    )


def _with_scaler(df: DataFrame, scaler: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    if scaler is None:
        missing = {"data_min", "data_max"} - set(df.columns)
        if missing:
            raise ValueError(f"no scaler given and columns {sorted(missing)} are absent")
        return df
    return df.join(scaler.select(*keys, "data_min", "data_max"), list(keys), "inner")


def minmax_scale(
    df: DataFrame,
    scaler: DataFrame | None = None,
    keys: Sequence[str] = ("symbol",),
    value_col: str = "close",
    out_col: str = "scaled",
) -> DataFrame:
    """Adds ``(x - min) / (max - min)`` per series.

    ``scaler`` is a table from :func:`minmax_fit`; without it ``df`` must carry
    ``data_min`` and ``data_max`` already (as the modelling series does).
    """
    s = _with_scaler(df, scaler, keys)
    return s.withColumn(out_col, scale_value(F.col(value_col), F.col("data_min"), F.col("data_max")))


def minmax_inverse(
    df: DataFrame,
    cols: Sequence[str] | dict[str, str],
    scaler: DataFrame | None = None,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Maps scaled columns back to price units, ``v * (max - min) + min``, unclipped.

    ``cols`` lists columns to replace, or maps each scaled column to an output name.
    """
    mapping = dict(cols) if isinstance(cols, dict) else {c: c for c in cols}
    s = _with_scaler(df, scaler, keys)
    lo, hi = F.col("data_min"), F.col("data_max")
    return s.withColumns({out: unscale_value(F.col(src), lo, hi) for src, out in mapping.items()})
