"""Hold-out regression metrics per series and split, in one grouped aggregation.

The formulas are the usual regression scores: mean squared, root mean squared and
mean absolute error, explained variance, R² and the mean gamma and Poisson
deviances. With a constant label, explained variance and R² are 1 when their
numerator is 0 and 0 otherwise; a deviance is null for the whole group when any
row lies outside its domain, instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = [
    "mse",
    "rmse",
    "mae",
    "explained_variance",
    "r2",
    "gamma_deviance",
    "poisson_deviance",
]


def regression_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = ("symbol", "split"),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """``n`` and the seven metrics per group of ``keys``; rows with a null label or
    prediction are not scored."""
    y, p = F.col(label), F.col(prediction)
    scored = predictions.where(y.isNotNull() & p.isNotNull())
    e = y - p
    gamma_ok = (y > 0) & (p > 0)
    poisson_ok = (y >= 0) & (p > 0)
    gamma_term = F.when(gamma_ok, 2 * (F.log(p / y) + y / p - 1))
    poisson_log = F.when(y == 0, F.lit(0.0)).otherwise(y * F.log(y / p))
    poisson_term = F.when(poisson_ok, 2 * (poisson_log - y + p))
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(e).alias("_var_e"),
        F.var_pop(y).alias("_var_y"),
        F.avg(gamma_term).alias("_gamma"),
        F.bool_and(gamma_ok).alias("_gamma_ok"),
        F.avg(poisson_term).alias("_poisson"),
        F.bool_and(poisson_ok).alias("_poisson_ok"),
    )
    var_y, var_e, mse = F.col("_var_y"), F.col("_var_e"), F.col("mse")

    def score(numerator):
        return (
            F.when(var_y == 0, F.when(numerator == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(1 - numerator / var_y)
        )

    return agg.select(
        *keys,
        "n",
        "mse",
        F.sqrt(mse).alias("rmse"),
        "mae",
        score(var_e).alias("explained_variance"),
        score(mse).alias("r2"),
        F.when(F.col("_gamma_ok"), F.col("_gamma")).alias("gamma_deviance"),
        F.when(F.col("_poisson_ok"), F.col("_poisson")).alias("poisson_deviance"),
    )


def metric(predictions: DataFrame, name: str, keys: Sequence[str] = ("symbol", "split"), **kw) -> DataFrame:
    """One metric per group: ``keys``, ``n`` and the named metric."""
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; choose from {METRICS}")
    return regression_metrics(predictions, keys, **kw).select(*keys, "n", name)
