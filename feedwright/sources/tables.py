"""Readers for the stored tables a deployment keeps as Parquet.

Each reader selects only the columns it names, so the scan's ReadSchema is
pruned and later filters push down into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_FILE_COLUMNS = ("file_id", "batch_id", "file_path", "received_at", "header_line")
FEED_LINE_COLUMNS = (
    "file_id",
    "line_no",
    "lead",
    "marker",
    "customer_name",
    "customer_id",
    "open_date",
    "last_consulted_date",
    "vaccination_id",
    "dr_name",
    "state",
    "country",
    "dob",
    "is_active",
    "extra",
)
STAGING_COLUMNS = (
    "id",
    "batch_id",
    "customer_name",
    "customer_id",
    "open_date",
    "last_consulted_date",
    "vaccination_id",
    "dr_name",
    "state",
    "country",
    "dob",
    "is_active",
    "processed",
)
CURRENT_COLUMNS = ("customer_id", "customer_name", "country", "last_consulted_date")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivered file: ids, landing path, arrival time, header line."""
    return read_table(spark, base_dir, "feed_files", FEED_FILE_COLUMNS)


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per data line of a delivered file, cells as delivered."""
    return read_table(spark, base_dir, "feed_lines", FEED_LINE_COLUMNS)


def staging_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records staged by earlier runs, with their processed flag."""
    return read_table(spark, base_dir, "staging_rows", STAGING_COLUMNS)


def current_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored per-customer summary."""
    return read_table(spark, base_dir, "current_country", CURRENT_COLUMNS)
