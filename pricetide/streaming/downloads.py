"""Serving bars and monthly report kept up to date from newly landed downloads only.

A download is all rows of one (symbol, source_file). Landed files are read as a stream that
remembers which ones it has seen, so a daily run reads only what is new. Everything lives
below one target folder: the bars, the monthly report, what each download changed, and the
stream's checkpoint. Each run adds rows in a folder of its own, and a run that is repeated
after a failure replaces that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricetide.operators.calendar import yearly_month_report
from pricetide.schemas import BAR_COLUMNS, LANDED_BAR_SCHEMA, PRICE_COLUMNS
from pricetide.sources.landed import clean_bars
from pricetide.sources.topics import Topic, read_topic
from pricetide.streaming.sinks import microbatch_sink, read_batched_table, read_batches, read_latest_versions, write_batch

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("added", T.LongType()),
        T.StructField("changed", T.LongType()),
        T.StructField("unchanged", T.LongType()),
    ]
)
MONTH_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        *(T.StructField(c, T.DoubleType()) for c in ("mean_open", "mean_close", "max_high", "min_low")),
    ]
)


def _served(spark: SparkSession, target: str, runs: int | None = None) -> DataFrame:
    """The current bars with the download they came from, as the first ``runs`` runs left them."""
    if runs == 0:
        return spark.createDataFrame([], LANDED_BAR_SCHEMA)
    versions = read_batches(spark, f"{target}/bars", LANDED_BAR_SCHEMA)
    if runs is not None:
        versions = versions.where(F.col("batch_id") < runs)
    newest = F.max_by(F.struct(*PRICE_COLUMNS, "source_file"), "source_file")
    return versions.groupBy("symbol", "date").agg(newest.alias("bar")).select("symbol", "date", "bar.*")


def served_bars(spark: SparkSession, target: str) -> DataFrame:
    """One bar per (symbol, date), whole from the latest download that has it."""
    return _served(spark, target).select(*BAR_COLUMNS)


def served_months(spark: SparkSession, target: str) -> DataFrame:
    """The monthly report over :func:`served_bars`."""
    return read_latest_versions(spark, f"{target}/months", MONTH_SCHEMA, ["symbol", "year", "month"])


def download_changes(spark: SparkSession, target: str) -> DataFrame:
    """Per download the number of dates that it ``added``, ``changed`` or left ``unchanged``."""
    return read_batched_table(spark, f"{target}/downloads", CHANGE_SCHEMA)


def count_changes(downloads: DataFrame, served: DataFrame) -> DataFrame:
    """Compares each row of ``downloads`` with the same date's bar before it.

    That is the bar of the next smaller ``source_file``, or the one in ``served``. Two nulls
    are equal.
    """
    both = downloads.withColumn("new", F.lit(True)).unionByName(served.withColumn("new", F.lit(False)))
    bar = Window.partitionBy("symbol", "date").orderBy("source_file")
    prices = F.struct(*PRICE_COLUMNS)
    first = F.lag("source_file").over(bar).isNull()
    compared = both.select("symbol", "source_file", "new", first.alias("first"), prices.eqNullSafe(F.lag(prices).over(bar)).alias("same"))
    return compared.where("new").groupBy("symbol", "source_file").agg(
        F.count_if("first").alias("added"), F.count_if(~F.col("first") & ~F.col("same")).alias("changed"),
        F.count_if(~F.col("first") & F.col("same")).alias("unchanged"))


def refresh_from_downloads(spark: SparkSession, landed_folder: str, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Takes the downloads that landed since the last run into the tables below ``target``.

    Dates new to a symbol are added, and dates already there are replaced whole, nulls
    included. Rows loaded twice count once, and a download loaded again later is passed over.
    A download has to land as a whole before a run. Without news nothing is written.
    """

    def refresh(batch: DataFrame, run: int) -> None:
        downloads = clean_bars(batch).dropDuplicates(["symbol", "date", "source_file"])
        if run:
            taken = read_batches(spark, f"{target}/downloads", CHANGE_SCHEMA).where(F.col("batch_id") < run)
            downloads = downloads.join(taken, ["symbol", "source_file"], "left_anti")
        newest = F.max_by(F.struct(*PRICE_COLUMNS, "source_file"), "source_file")
        write_batch(downloads.groupBy("symbol", "date").agg(newest.alias("bar")).select("symbol", "date", "bar.*"),
                    f"{target}/bars", run)

        # The years that this run touched are summarised again, from all of their bars.
        year = F.year("date").alias("year")
        written = read_batches(spark, f"{target}/bars", LANDED_BAR_SCHEMA).where(F.col("batch_id") == run)
        touched = written.select("symbol", year).distinct()
        bars = _served(spark, target, run + 1).withColumn("year", year).join(touched, ["symbol", "year"], "left_semi")
        write_batch(yearly_month_report(bars.select(*BAR_COLUMNS)), f"{target}/months", run)

        before = _served(spark, target, run).join(written.select("symbol", "date"), ["symbol", "date"], "left_semi")
        write_batch(count_changes(downloads, before.select(*downloads.columns)), f"{target}/downloads", run)

    landed = read_topic(spark, Topic("downloads", path=landed_folder), schema=LANDED_BAR_SCHEMA)
    return microbatch_sink(landed, refresh, f"{target}/checkpoint", trigger)
