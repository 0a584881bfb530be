import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from support import assert_matches_sql, tables_dir
from pricetide.plans import streams
from pricetide.schemas import SNAPSHOT_MESSAGE_SCHEMA
from pricetide.sources.checked import read_records
from pricetide.sources.topics import Topic
from pricetide.streaming import ingest, live
from pricetide.streaming.sinks import read_latest_versions, run_to_completion

CASES = [
    (streams.bar_ingest_stream, streams.BAR_INGEST_STREAM_SQL, ["msg_id"]),
    (streams.microbatch_sink, streams.MICROBATCH_SINK_SQL, ["msg_id"]),
    (streams.snapshot_ingest_stream, streams.SNAPSHOT_INGEST_STREAM_SQL, ["msg_id"]),
    (streams.topic_subscribe, streams.TOPIC_SUBSCRIBE_SQL, ["topic", "partition", "offset"]),
    (streams.snapshot_scan, streams.SNAPSHOT_SCAN_SQL, ["msg_id"]),
    (streams.topic_publish, streams.TOPIC_PUBLISH_SQL, None),
    (streams.index_append, streams.INDEX_APPEND_SQL, None),
    (streams.index_rebuild, streams.INDEX_REBUILD_SQL, ["symbol", "date"]),
    (streams.live_price_buckets, streams.LIVE_PRICE_BUCKETS_SQL, ["id", "bucket_start"]),
    (streams.live_price_anomalies, streams.LIVE_PRICE_ANOMALIES_SQL, ["id", "timestamp"]),
    (streams.serving_bars_stream, streams.SERVING_BARS_STREAM_SQL, ["symbol", "date"]),
    (streams.snapshot_daily_bars, streams.SNAPSHOT_DAILY_BARS_SQL, ["id", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, key, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder, key=key, rtol=1e-7, atol=1e-9)


def _split_archive(spark, table, schema, parts):
    """Copies an archive table into ``parts`` files, in msg_id order, under a new folder."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.schema(schema).parquet(os.path.join(tables_dir("sf0.01"), f"{table}.parquet"))
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("msg_id")))
    folders = []
    for p in range(1, parts + 1):
        path = os.path.join(out, f"part{p}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        folders.append(path)
    return out, folders


def _stage(src_folder, dest, name):
    os.makedirs(dest, exist_ok=True)
    for f in os.listdir(src_folder):
        if f.endswith(".parquet"):
            os.link(os.path.join(src_folder, f), os.path.join(dest, f"{name}-{f}"))


def test_live_buckets_match_batch_with_late_rows_and_restart(spark):
    root, parts = _split_archive(spark, "snapshot_messages", SNAPSHOT_MESSAGE_SCHEMA, 3)
    topic_dir = os.path.join(root, "topic")
    # Stage the last part first, so the earlier parts arrive late.
    _stage(parts[2], topic_dir, "p2")
    topic = Topic("snaps", path=topic_dir)
    out = os.path.join(root, "out")
    run_to_completion(live.live_price_buckets(spark, topic, f"{out}/b", f"{out}/ck"))
    _stage(parts[0], topic_dir, "p0")
    _stage(parts[1], topic_dir, "p1")
    run_to_completion(live.live_price_buckets(spark, topic, f"{out}/b", f"{out}/ck", max_files_per_trigger=1))
    got = read_latest_versions(spark, f"{out}/b", live.BUCKET_SCHEMA, ["id", "bucket_start"])
    assert_matches_sql(got, streams.LIVE_PRICE_BUCKETS_SQL, tables_dir("sf0.01"), key=["id", "bucket_start"], rtol=1e-9)

    # Small chunks cut every series, also within the rows that one score looks back on.
    for rows in (100_000, 50, 7):
        a_out = os.path.join(root, f"anom{rows}")
        run_to_completion(live.live_price_anomalies(spark, topic, f"{a_out}/p", f"{a_out}/s", f"{a_out}/ck",
                                                    max_files_per_trigger=1, chunk_rows=rows))
        got = read_latest_versions(spark, f"{a_out}/s", live.SCORE_SCHEMA, ["id", "timestamp"])
        assert_matches_sql(got, streams.LIVE_PRICE_ANOMALIES_SQL, tables_dir("sf0.01"),
                           key=["id", "timestamp"], rtol=1e-7, atol=1e-9)


def test_live_anomalies_in_order_batches_need_old_days(spark):
    root, parts = _split_archive(spark, "snapshot_messages", SNAPSHOT_MESSAGE_SCHEMA, 4)
    topic_dir = os.path.join(root, "topic")
    for i, p in enumerate(parts):
        _stage(p, topic_dir, f"p{i}")
    out = os.path.join(root, "anom")
    run_to_completion(live.live_price_anomalies(spark, Topic("snaps", path=topic_dir), f"{out}/p", f"{out}/s",
                                                f"{out}/ck", max_files_per_trigger=1))
    got = read_latest_versions(spark, f"{out}/s", live.SCORE_SCHEMA, ["id", "timestamp"])
    assert_matches_sql(got, streams.LIVE_PRICE_ANOMALIES_SQL, tables_dir("sf0.01"),
                       key=["id", "timestamp"], rtol=1e-7, atol=1e-9)


def test_fail_mode_stops_on_a_bad_message(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic = streams.bar_topic(tables_dir("sf0.01"))
    q = ingest.bar_ingest_stream(spark, topic, f"{out}/b", f"{out}/ck", on_error="fail")
    with pytest.raises(Exception):
        run_to_completion(q)


def test_conform_orders_types_and_fills(spark):
    from pricetide.schemas import BAR_SCHEMA, conform

    df = spark.createDataFrame([("2022-01-02", "A", "1.5", "x")], "date string, symbol string, open string, junk string")
    out = conform(df, BAR_SCHEMA)
    assert out.columns == [f.name for f in BAR_SCHEMA.fields]
    r = out.collect()[0]
    assert str(r.date) == "2022-01-02" and r.open == 1.5 and r.close is None
