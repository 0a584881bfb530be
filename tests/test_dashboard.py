import datetime as dt

import pytest
from support import assert_matches_sql, tables_dir

from pricetide.operators import dashboard
from pricetide.plans import dashboard as jobs

CASES = [
    (jobs.price_anomalies, jobs.PRICE_ANOMALIES_SQL, ["symbol", "date"]),
    (jobs.trend_forecast, jobs.TREND_FORECAST_SQL, ["symbol", "step"]),
    (jobs.forecast_accuracy_history, jobs.FORECAST_ACCURACY_HISTORY_SQL, ["symbol", "step"]),
    (jobs.forecast_backtest, jobs.FORECAST_BACKTEST_SQL, ["symbol", "step"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder, key=key, rtol=1e-7, atol=1e-7)


def _bars(spark, closes):
    start = dt.date(2022, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, close double")


def test_planted_spike_is_flagged(spark):
    closes = [100.0 + (i % 5) for i in range(60)]
    closes[45] = 140.0
    out = {r.date.day + 31 * (r.date.month - 1): r for r in dashboard.price_anomalies(_bars(spark, closes)).collect()}
    flagged = [r for r in out.values() if r.is_anomaly]
    assert len(flagged) == 1 and flagged[0].close == 140.0
    assert all(r.z is None for r in out.values() if r.date < dt.date(2022, 1, 31))


def test_flat_series_has_null_scores(spark):
    out = dashboard.price_anomalies(_bars(spark, [1.0] * 40)).collect()
    assert all(r.z is None and not r.is_anomaly for r in out)


def test_trend_of_a_line_is_exact(spark):
    out = dashboard.trend_forecast(_bars(spark, [10.0 + 2 * i for i in range(100)])).orderBy("step").collect()
    assert len(out) == 14
    assert out[0].prediction == pytest.approx(10.0 + 2 * 100)
    assert out[0].upper == pytest.approx(out[0].prediction, abs=1e-6)
