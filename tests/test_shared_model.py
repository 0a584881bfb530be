"""The model shared by all series against a plain least-squares fit."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from support import duckdb_rows, tables_dir

from pricetide.plans import forecasting
from pricetide.plans.tables import with_bars
from pricetide.workspace import run_folder


def plain_forecast(folder):
    _, rows = duckdb_rows(with_bars("SELECT symbol, date, close FROM bars WHERE date > DATE '2021-12-31' ORDER BY ALL"), folder)
    series = defaultdict(list)
    for symbol, date, close in rows:
        series[symbol].append((date, math.nan if close is None else close))
    features, labels, scaled = [], [], {}
    for symbol, bars in series.items():
        closes = np.array([c for _, c in bars])
        if np.isnan(closes).all():
            continue
        low, width = np.nanmin(closes), np.nanmax(closes) - np.nanmin(closes) or 1.0
        values = (closes - low) / width
        scaled[symbol] = (values, low, width, bars[-1][0])
        for j in range(15, math.floor(0.6 * len(values)) - 1):
            if not np.isnan(values[j - 15:j + 1]).any():
                features.append([1.0, *values[j - 15:j]])
                labels.append(values[j])
    x, penalty = np.array(features), np.diag([0.0] + [1.0] * 15)
    model = np.linalg.solve(x.T @ x + penalty, x.T @ np.array(labels))
    found = {}
    for symbol, (values, low, width, last) in scaled.items():
        recent = list(values[-15:])
        if len(recent) == 15 and not np.isnan(recent).any():
            for step in range(1, 8):
                recent.append(model[0] + np.dot(model[1:], recent[-15:]))
                found[symbol, step] = (last + dt.timedelta(days=step), recent[-1] * width + low)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_matches_a_plain_fit(spark, scale):
    folder = tables_dir(scale)
    tables = forecasting.run_shared_model(spark, folder, run_folder(spark, "test_shared_model"))
    found = {(r.symbol, r.step): (r.date, r.predicted_close) for r in tables["forecast"].collect()}
    expected = plain_forecast(folder)
    assert found.keys() == expected.keys() and len(found) >= 7
    for key, (date, close) in expected.items():
        assert found[key][0] == date and found[key][1] == pytest.approx(close, rel=1e-6)
    scores = tables["metrics"].collect()
    assert {r.split for r in scores} == {"train", "test"} and all(r.mse >= 0 for r in scores)


def test_without_windows_there_is_no_forecast(spark, tmp_path):
    spark.sql("select 'A-USD' symbol, date'2022-05-01' date, 1D open, 1D high, 1D low, 1D close, 1D adj_close, 1D volume, "
              "'f' source_file").write.parquet(str(tmp_path / "daily_bars.parquet"))
    assert forecasting.shared_model_forecast_job(spark, str(tmp_path)).count() == 0
