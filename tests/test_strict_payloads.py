"""Payloads made up for these tests, with answers worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pricetide.functions.snapshot_payloads import (
    snapshot_flatten, snapshot_presence_status, snapshot_quarantine, with_snapshot_payload,
)
from pricetide.sources.topics import Topic, kafka_records, read_topic

BAR = '{"Date":"2022-01-03","Open":1,"High":2,"Low":1,"Close":2,"Adj Close":2,"Volume":5}'


@pytest.mark.parametrize("value, status", [
    ('{"status":{"timestamp":"t"},"data":{"Asset":{"id":"a"}}}', "ok"),
    ('{"status":{"timestamp":"t","error_code":7},"data":{"Asset":{"id":"a"}}}', "ok"),
    ('{"status":{"timestamp":"t","error_code":null}}', "error_response"),
    ('{"status":{"timestamp":"t"},"data":{"Asset":', "malformed"),
    ('{"status":{"timestamp":"t"},"data":{"Asset":{"id":"a"},"market_data":{"price_usd":tru}}}', "malformed"),
    ('{"status":"x"}', "missing_field"),
    ("{}", "missing_field"),
    ("[1]", "missing_field"),
    ("3", "missing_field"),
    ("null", "missing_field"),
    ('"x"', "missing_field"),
    ("x", "malformed"),
    ("", "malformed"),
    (" ", "malformed"),
    ("1 2", "malformed"),
    ("1,2", "malformed"),
    (None, "malformed"),
])
def test_snapshot_status(spark, value, status):
    df = spark.createDataFrame([(value,)], "value string")
    assert with_snapshot_payload(df).first()["status"] == status


@pytest.mark.parametrize("value, status", [
    ('{"status":{"timestamp":null},"data":{"Asset":{"id":null},"market_data":null}}', "ok"),
    ('{"status":{"timestamp":"t"},"data":{"Asset":{"id":"a"}}}', "missing_field"),
    ('{"status":{"timestamp":"t"},"data":{"asset":{"id":"a"},"market_data":{}}}', "missing_field"),
    ('{"status":{"timestamp":"t"},"data":{"Asset":{"name":"id"},"market_data":{}}}', "missing_field"),
    ('{"status":{"error_code":1}}', "missing_field"),
    ("[1]", "malformed"), ("null", "malformed"), ('{"status":', "malformed"), (None, "malformed"),
])
def test_snapshot_keys_may_hold_null(spark, value, status):
    df = spark.createDataFrame([(value,)], "value string")
    assert snapshot_presence_status(df).first()["status"] == status


def test_each_snapshot_is_parsed_at_most_twice(spark):
    df = spark.createDataFrame([("{}", 1)], "value string, msg_id long")
    for result in (snapshot_flatten(df), snapshot_quarantine(df), snapshot_presence_status(df)):
        optimized = result._jdf.queryExecution().optimizedPlan().toString()
        assert 1 <= optimized.count("from_json") <= 2


def test_publishing_time_does_not_follow_the_session_zone(spark):
    row = spark.sql("select 't' topic, 0 kafka_partition, 0L kafka_offset, 'v' value, "
                    "timestamp_ntz'2023-01-10 12:00:00' published_at")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = kafka_records(row).select(F.unix_seconds("timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == int(dt.datetime(2023, 1, 10, 12, tzinfo=dt.timezone.utc).timestamp())


def test_file_stream_reads_files_that_land_late(spark, tmp_path):
    columns = ("cast({0} as bigint) msg_id, 't' topic, 0 kafka_partition, cast({0} as bigint) kafka_offset, "
               "cast(null as string) msg_key, 'v' value, timestamp_ntz'2023-01-10 12:00:00' published_at")
    folder, seen = str(tmp_path / "topic"), str(tmp_path / "seen")

    def run():
        stream = read_topic(spark, Topic("t", path=folder)).writeStream.format("parquet").option(
            "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(seen)
        stream.awaitTermination()
        return spark.read.parquet(seen).count()

    spark.sql("select " + columns.format(1)).write.parquet(folder)
    assert run() == 1
    before = set(os.listdir(folder))
    spark.sql("select " + columns.format(2)).write.mode("append").parquet(folder)
    ten_days_ago = dt.datetime.now().timestamp() - 864_000
    for name in set(os.listdir(folder)) - before:
        os.utime(os.path.join(folder, name), (ten_days_ago, ten_days_ago))
    assert run() == 2
