"""Table locations and typed readers for the jobs in this package.

A tables folder holds one Parquet dataset per input table (``<name>.parquet``). Jobs
take that folder as an argument and name no location of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.schemas import BAR_MESSAGE_SCHEMA, SNAPSHOT_MESSAGE_SCHEMA
from pricetide.sources.landed import latest_bars, read_landed_bars


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """daily_bars as landed: repeats included, NaN untouched."""
    return read_landed_bars(spark, table_path(tables_dir, "daily_bars"))


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical bar table: NaN as null, one row per (symbol, date)."""
    return latest_bars(landed_bars(spark, tables_dir))


def bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(BAR_MESSAGE_SCHEMA).parquet(table_path(tables_dir, "bar_messages"))


def snapshot_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_MESSAGE_SCHEMA).parquet(
        table_path(tables_dir, "snapshot_messages")
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Writes ``df`` as Parquet and returns the table read back from the files."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def nan_null_sql(col: str) -> str:
    """SQL for a double column with NaN read as null.

    The test is on the value's text: DuckDB folds ``isnan`` over Parquet columns to
    false from column statistics that leave NaN out.
    """
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {col} END"


# Canonical bars for the SQL statements that state what the jobs return: NaN read as
# null, and per (symbol, date) only the row of the greatest source_file.
BARS_SQL = f"""
landed AS (
  SELECT symbol, date,
         {nan_null_sql('open')} AS open,
         {nan_null_sql('high')} AS high,
         {nan_null_sql('low')} AS low,
         {nan_null_sql('close')} AS close,
         {nan_null_sql('adj_close')} AS adj_close,
         {nan_null_sql('volume')} AS volume,
         source_file
  FROM daily_bars
),
bars AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY source_file DESC) AS rn
        FROM landed)
  WHERE rn = 1
)
"""


def with_bars(sql: str) -> str:
    """Prefixes a statement over ``bars`` with the canonical bars definition.

    ``sql`` is either a SELECT or further CTE definitions followed by a SELECT.
    """
    body = sql.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return "WITH " + BARS_SQL.strip() + joiner + body
