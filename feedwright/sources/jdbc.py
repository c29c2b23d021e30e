"""Relational-database export and import through Spark's JDBC source.

The caller supplies the URL, credentials and driver; nothing here names a
database. Writes go in batches of ``batch_size`` rows from every task; the
staging read is split on ``id`` into ``partitions`` ranges so that it runs in
parallel instead of through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append", batch_size: int = 10_000) -> None:
    """Write a DataFrame into a database table."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def export_tables(staging: DataFrame, country_rows: DataFrame, current: DataFrame, url: str, properties: dict, prefix: str = "") -> None:
    """Write staging, every country table and the summary table.

    Country tables are written one per name, each selected by partition
    pruning from the country-row dataset.
    """
    write_table(staging, url, f"{prefix}staging", properties, mode="overwrite")
    names = [r.country_table for r in country_rows.select("country_table").distinct().collect()]
    for name in sorted(names):
        rows = country_rows.where(F.col("country_table") == name).drop("country_table")
        write_table(rows, url, f"{prefix}{name}", properties, mode="overwrite")
    write_table(current, url, f"{prefix}current_country", properties, mode="overwrite")


def read_staging(spark: SparkSession, url: str, properties: dict, table: str = "staging", partitions: int = 16) -> DataFrame:
    """Read the staging table back, split into ``partitions`` id ranges."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties)
        .collect()[0]
    )
    if bounds.lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds.lo),
        upperBound=int(bounds.hi) + 1,
        numPartitions=partitions,
        properties=properties,
    )
