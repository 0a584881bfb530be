import datetime as dt
import tempfile

import pytest
from support import assert_matches_sql, tables_dir

from pricetide.operators import calendar
from pricetide.plans import exploration

CASES = [
    (exploration.monthly_open_close, exploration.MONTHLY_OPEN_CLOSE_SQL, ["symbol", "year", "month"]),
    (exploration.monthly_high_low, exploration.MONTHLY_HIGH_LOW_SQL, ["symbol", "year", "month"]),
    (exploration.yearly_month_report, exploration.YEARLY_MONTH_REPORT_SQL, ["symbol", "year", "month"]),
    (exploration.month_reindex, exploration.MONTH_REINDEX_SQL, ["symbol", "year", "month"]),
    (exploration.month_label, exploration.MONTH_LABEL_SQL, ["symbol", "date"]),
    (exploration.seasonal_open_close, exploration.SEASONAL_OPEN_CLOSE_SQL, ["symbol", "month"]),
    (exploration.time_bucket_summary, exploration.TIME_BUCKET_SUMMARY_SQL, ["symbol", "bucket_start"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder, key=key)


def _bars(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, date date, open double, high double, low double, close double"
    )


def test_months_without_data_are_null(spark):
    rows = [("A", dt.date(2014, m, 5), 1.0, 2.0, 0.5, 1.5) for m in (9, 10, 11, 12)]
    out = calendar.monthly_open_close(_bars(spark, rows)).orderBy("month").collect()
    assert [r.month for r in out] == list(range(1, 13))
    assert all(r.mean_open is None for r in out[:8])
    assert out[8].month_name == "September" and out[8].mean_close == 1.5


def test_seasonal_mean_is_over_days(spark):
    rows = [
        ("A", dt.date(2015, 1, 2), 10.0, 0.0, 0.0, 0.0),
        ("A", dt.date(2016, 1, 2), 20.0, 0.0, 0.0, 0.0),
        ("A", dt.date(2016, 1, 3), 30.0, 0.0, 0.0, 0.0),
    ]
    out = calendar.seasonal_open_close(_bars(spark, rows)).where("month = 1").collect()
    assert out[0].mean_open == 20.0


def test_month_reindex_keeps_twelve_rows(spark):
    monthly = spark.createDataFrame([("A", 2020, 3, 7)], "symbol string, year int, month int, days bigint")
    out = calendar.month_reindex(monthly, ["symbol", "year"]).orderBy("month").collect()
    assert len(out) == 12 and out[2].days == 7 and out[0].days is None


def test_local_session_without_shared_folder_gets_a_private_one(spark, monkeypatch):
    from pricetide import workspace

    real_get = spark.conf.get

    def without_checkpoint_dir(key, *default):
        if key == workspace.CHECKPOINT_CONF:
            return None
        return real_get(key, *default)

    monkeypatch.setattr(spark.conf, "get", without_checkpoint_dir)
    monkeypatch.setattr(spark.sparkContext, "getConf", lambda: type("C", (), {"get": lambda self, k, d=None: d})())
    first, second = workspace.shared_root(spark), workspace.shared_root(spark)
    assert first == second and first.startswith(tempfile.gettempdir())
    assert workspace.run_folder(spark, "x") != workspace.run_folder(spark, "x")
