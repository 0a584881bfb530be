import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from support import tables_dir

from pricetide.operators import lstm, windows
from pricetide.plans import forecasting, modelling
from pricetide.workspace import run_folder


@pytest.fixture(scope="module")
def pipeline(spark):
    folder = run_folder(spark, "test_pipeline")
    return forecasting.run_forecast_pipeline(spark, tables_dir("sf0.01"), folder, epochs=3)


def test_one_model_row_per_symbol(spark, pipeline):
    models = pipeline["models"].collect()
    symbols = {r.symbol for r in pipeline["series"].select("symbol").distinct().collect()}
    assert {r.symbol for r in models} == symbols and len(models) == len(symbols)
    for r in models:
        if r.status == "ok":
            assert (len(r.kernel), len(r.recurrent), len(r.bias), len(r.dense)) == (40, 400, 40, 10)
            assert len(r.loss) == len(r.val_loss) == 3
            assert all(math.isfinite(v) for v in r.kernel + r.recurrent + r.loss)
        else:
            assert r.status in ("too_short", "diverged")


def test_short_series_are_reported_not_failed(spark):
    rows = [("LONG", dt.date(2022, 1, 1) + dt.timedelta(days=i), 1.0 + (i % 7)) for i in range(60)]
    rows += [("SHORT", dt.date(2022, 1, 1) + dt.timedelta(days=i), 2.0 + i) for i in range(20)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double")
    s = windows.modelling_series(bars)
    models = lstm.lstm_fit(windows.sliding_windows(s), series_keys=s, epochs=2).collect()
    status = {r.symbol: r.status for r in models}
    assert status == {"LONG": "ok", "SHORT": "too_short"}
    assert [r.kernel for r in models if r.symbol == "SHORT"] == [None]


def test_loss_history_has_one_row_per_epoch(pipeline):
    ok = pipeline["models"].where("status = 'ok'").count()
    history = pipeline["loss_history"]
    assert history.count() == 3 * ok
    assert history.where("loss < 0 OR val_loss < 0 OR isnan(loss)").count() == 0
    assert sorted({r.epoch for r in history.collect()}) == [0, 1, 2]


def test_forecast_rows_and_dates(pipeline):
    f = pipeline["forecast"]
    seeds = windows.forecast_seed(pipeline["series"]).where(~F.exists("seed", lambda x: x.isNull()))
    ok = pipeline["models"].where("status = 'ok'").select("symbol")
    expected = seeds.join(ok, "symbol").count()
    assert f.count() == 7 * expected
    bad = f.join(seeds.select("symbol", "last_date"), "symbol").where(
        F.col("date") != F.date_add("last_date", F.col("step"))
    )
    assert bad.count() == 0
    assert f.where(F.isnan("predicted_close") | F.col("predicted_close").isNull()).count() == 0


def test_pipeline_writes_every_stage(pipeline):
    for name in ["scaler", "windows", "models", "loss_history", "predictions", "metrics", "overlay",
                 "forecast", "status"]:
        assert pipeline[name].count() > 0, name
    metrics = pipeline["metrics"].collect()
    assert {r.split for r in metrics} <= {"train", "test"}
    assert all(r.mse >= 0 and r.rmse == pytest.approx(math.sqrt(r.mse)) for r in metrics)


def test_predictions_cover_every_window_of_ok_models(pipeline):
    ok = pipeline["models"].where("status = 'ok'").select("symbol")
    expected = pipeline["windows"].join(ok, "symbol").count()
    assert pipeline["predictions"].count() == expected


def test_training_does_not_depend_on_partitioning(spark):
    folder = tables_dir("sf0.001")
    s = modelling.modelling_series(spark, folder)
    w = windows.sliding_windows(s)
    a = {r.symbol: r.recurrent for r in lstm.lstm_fit(w, series_keys=s, epochs=2).collect()}
    b = {r.symbol: r.recurrent for r in lstm.lstm_fit(w.repartition(3), series_keys=s, epochs=2).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], rel=1e-9)


def test_held_out_accuracy_beats_the_mean(spark):
    # Full training (10 units, 200 epochs): the test split is never seen by the fit.
    folder = run_folder(spark, "test_held_out")
    t = forecasting.run_forecast_pipeline(spark, tables_dir("sf0.01"), folder)
    # R² over a handful of windows says little, so only well-sized hold-outs are judged.
    rows = t["metrics"].where("split = 'test' AND n >= 30").collect()
    assert len(rows) >= 2
    for r in rows:
        assert r.r2 > 0.3, (r.symbol, r.r2)


def test_lstm_backtest_scores_arrived_days(spark):
    out = forecasting.lstm_backtest(spark, tables_dir("sf0.01")).collect()
    assert out and all(1 <= r.step <= 7 and math.isfinite(r.error) for r in out)
    assert all(r.date > dt.date(2023, 1, 9) for r in out)
