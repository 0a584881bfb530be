"""Dashboard analytics over price series: rolling z-score anomalies and a trend forecast.

Both work per series over a bounded slice (the preceding ``lookback`` rows, or the
last ``lookback`` rows), so the work per series stays constant as history grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_zscore(
    df: DataFrame,
    value_col: str,
    order: str,
    keys: Sequence[str],
    lookback: int = 30,
    threshold: float = 3.0,
) -> DataFrame:
    """z-score of each value against the mean and sample std of the preceding rows.

    The frame is the ``lookback`` rows before each row within its series; rows with a
    null value count as rows but not as values. The score is null during warm-up
    (fewer than ``lookback`` preceding rows), with fewer than two values, or when the
    spread is 0; ``is_anomaly`` is ``|z| > threshold`` and false when z is null.
    """
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(-lookback, -1)
    v = F.col(value_col)
    scored = df.withColumns(
        {
            "_rows": F.count(F.lit(1)).over(frame),
            "_vals": F.count(v).over(frame),
            "_mean": F.avg(v).over(frame),
            "_std": F.stddev_samp(v).over(frame),
        }
    )
    ready = (F.col("_rows") >= lookback) & (F.col("_vals") >= 2) & (F.col("_std") != 0)
    z = F.when(ready, (v - F.col("_mean")) / F.col("_std"))
    return scored.withColumn("z", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False))
    ).drop("_rows", "_vals", "_mean", "_std")


def price_anomalies(
    bars: DataFrame,
    lookback: int = 30,
    threshold: float = 3.0,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Flags unusual daily closes by z-score against the preceding bars of the series."""
    scored = rolling_zscore(
        bars.select(*keys, "date", "close"), "close", "date", keys, lookback, threshold
    )
    return scored.where(F.col("close").isNotNull())


def trend_forecast(
    bars: DataFrame,
    horizon: int = 14,
    lookback: int = 90,
    keys: Sequence[str] = ("symbol",),
    min_points: int = 3,
) -> DataFrame:
    """Linear-trend forecast for the next ``horizon`` days with a two-sigma band.

    Fits ``close = a + b·x`` by least squares over the last ``lookback`` bars with a
    close, ``x`` being days since the first of them; ``s`` is the residual standard
    error ``sqrt(SSR / (m - 2))``. Step k is dated ``last date + k`` days. Series with
    fewer than ``min_points`` closes give no forecast.
    """
    present = bars.where(F.col("close").isNotNull()).select(*keys, "date", "close")
    latest_first = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    recent = present.withColumn("_r", F.row_number().over(latest_first)).where(
        F.col("_r") <= lookback
    )
    start = F.min("date").over(Window.partitionBy(*keys))
    points = recent.withColumn("_x", F.datediff("date", start).cast("double")).withColumn(
        "_start", start
    )
    y, x = F.col("close"), F.col("_x")
    fit = points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_m"),
        F.first("_start").alias("_start"),
        F.max("date").alias("_last"),
        F.regr_slope(y, x).alias("_b"),
        F.regr_intercept(y, x).alias("_a"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_sxx(y, x).alias("_sxx"),
    ).where(F.col("_m") >= min_points)
    ssr = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    fit = fit.withColumn("_s", F.sqrt(ssr / (F.col("_m") - 2)))
    steps = fit.select(
        *keys, "_a", "_b", "_s", "_start", "_last",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    date = F.date_add("_last", F.col("step"))
    prediction = F.col("_a") + F.col("_b") * F.datediff(date, "_start").cast("double")
    return steps.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        date.alias("date"),
        prediction.alias("prediction"),
        (prediction - 2 * F.col("_s")).alias("lower"),
        (prediction + 2 * F.col("_s")).alias("upper"),
    )


def forecast_backtest(
    forecast: DataFrame, actual: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Each forecast step next to the close that later arrived for its date.

    ``forecast`` holds ``step``, ``date``, ``prediction``, ``lower`` and ``upper``;
    ``actual`` holds ``date`` and ``close``. Steps without an arrived close are left
    out. ``error`` is actual minus prediction, and ``inside_band`` tells whether the
    actual close fell within the band.
    """
    arrived = actual.where(F.col("close").isNotNull()).select(
        *keys, "date", F.col("close").alias("actual_close")
    )
    both = forecast.join(arrived, [*keys, "date"], "inner")
    return both.select(
        *keys, "step", "date", "prediction", "lower", "upper", "actual_close",
        (F.col("actual_close") - F.col("prediction")).alias("error"),
        F.col("actual_close").between(F.col("lower"), F.col("upper")).alias("inside_band"),
    )


def trend_accuracy(
    bars: DataFrame,
    horizon: int = 14,
    lookback: int = 90,
    keys: Sequence[str] = ("symbol",),
    min_points: int = 3,
) -> DataFrame:
    """How far :func:`trend_forecast` could be trusted at each step, over the whole history.

    Every day with a close and enough closes before it is an origin: the trend is fitted
    as if that day were the last, and each later close within ``horizon`` days is compared
    with it. Returns per series and ``step`` the number of comparisons ``n``, the mean
    error ``mae``, that of repeating the origin's close ``naive_mae``, and the share of
    errors within two residual standard errors, ``in_band``. Errors below a billionth of
    the close are rounding and count as 0.

    The fits and the closes ahead are window frames over one sorted partitioning by
    series, so the history is shuffled once and never joined with itself.
    """
    x, y = F.col("_day").cast("double"), F.col("close")
    series = Window.partitionBy(*keys).orderBy("_day")
    fitted = series.rowsBetween(1 - lookback, 0)
    origins = (
        bars.where(y.isNotNull())
        .select(*keys, F.unix_date("date").alias("_day"), "close")
        .select(
            *keys, "_day", "close",
            F.count(F.lit(1)).over(fitted).alias("_m"),
            F.avg(x).over(fitted).alias("_x"),
            F.avg(y).over(fitted).alias("_y"),
            F.var_pop(x).over(fitted).alias("_xx"),
            F.var_pop(y).over(fitted).alias("_yy"),
            F.covar_pop(x, y).over(fitted).alias("_xy"),
            F.collect_list(F.struct("_day", "close")).over(series.rangeBetween(1, horizon)).alias("_ahead"),
        )
        .where(F.col("_m") >= min_points)
    )
    slope = F.col("_xy") / F.col("_xx")
    ssr = F.greatest(F.col("_m") * (F.col("_yy") - slope * F.col("_xy")), F.lit(0.0))
    compared = origins.withColumns({"_b": slope, "_s": F.sqrt(ssr / (F.col("_m") - 2))}).select(
        *keys, "_day", "close", "_x", "_y", "_b", "_s", F.explode("_ahead").alias("_later")
    )
    later = F.col("_later.close")
    gap = F.abs(later - (F.col("_y") + F.col("_b") * (F.col("_later._day") - F.col("_x"))))
    errors = compared.select(
        *keys,
        (F.col("_later._day") - F.col("_day")).alias("step"),
        F.when(gap < 1e-9 * F.abs(later), F.lit(0.0)).otherwise(gap).alias("_error"),
        F.abs(later - F.col("close")).alias("_naive"),
        "_s",
    )
    return errors.groupBy(*keys, "step").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_error").alias("mae"),
        F.avg("_naive").alias("naive_mae"),
        F.avg((F.col("_error") <= 2 * F.col("_s")).cast("double")).alias("in_band"),
    )
