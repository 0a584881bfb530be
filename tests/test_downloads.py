"""Refreshing the serving bars from new downloads, in one run or many."""

import os

import pytest
from pyspark.sql import functions as F
from support import assert_matches_sql, tables_dir

from pricetide.plans import exploration, streams
from pricetide.plans.tables import bars, landed_bars
from pricetide.streaming import downloads


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_match_sql(spark, scale):
    folder = tables_dir(scale)
    assert_matches_sql(streams.download_refresh_job(spark, folder), streams.DOWNLOAD_REFRESH_JOB_SQL, folder,
                       key=["symbol", "source_file"])


def test_daily_runs_give_what_one_run_gives(spark, tmp_path):
    folder, target = tables_dir("sf0.01"), str(tmp_path / "served")
    landed = landed_bars(spark, folder)
    files = sorted(r[0] for r in landed.select("source_file").distinct().collect())
    tables = tmp_path / "tables"

    def run(rows):
        if rows is not None:
            rows.coalesce(1).write.mode("append").parquet(str(tables / "daily_bars.parquet"))
        return streams.download_refresh_job(spark, str(tables), target)

    half = len(files) // 2
    run(landed.where(F.col("source_file").isin(files[:half])))
    # A download that was taken before lands once more beside the new ones.
    run(landed.where(F.col("source_file").isin(files[half:] + files[:1])))
    before = {name: len(os.listdir(tmp_path / "served" / name)) for name in ("bars", "months", "downloads")}
    changes = run(None)
    assert before == {name: len(os.listdir(tmp_path / "served" / name)) for name in before}
    assert same(changes, streams.download_refresh_job(spark, folder))
    assert same(downloads.served_bars(spark, target), bars(spark, folder))
    report = exploration.yearly_month_report(spark, folder)
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in report.dtypes]
    assert same(downloads.served_months(spark, target).select(*rounded), report.select(*rounded))
    added = changes.groupBy("symbol").agg(F.sum("added").alias("n"))
    assert same(added, bars(spark, folder).groupBy("symbol").agg(F.count("*").alias("n")))
