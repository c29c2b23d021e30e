"""Fan-out of staged records to per-country tables, with age and recency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.config import BUSINESS_COLUMNS, COUNTRY_NAMES, DEFAULT_AS_OF
from feedwright.functions.cells import rtrim_spaces
from feedwright.functions.countries import country_name, country_table, is_routable
from feedwright.functions.dates import age_years, days_since
from feedwright.operators.staging import trim_padded

COUNTRY_ROW_COLUMNS = (
    ("id", "batch_id", "country_table")
    + BUSINESS_COLUMNS
    + ("age", "days_since_last_consulted")
)


def pending(staging: DataFrame) -> DataFrame:
    """Staging rows not yet processed, whatever their id."""
    return staging.where(~F.col("processed"))


def with_age_and_recency(rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``age`` and ``days_since_last_consulted`` at the as-of date."""
    return rows.withColumns(
        {
            "age": age_years(F.col("dob"), as_of),
            "days_since_last_consulted": days_since(F.col("last_consulted_date"), as_of).cast("int"),
        }
    )


def route_rows(rows: DataFrame, as_of=DEFAULT_AS_OF, names=COUNTRY_NAMES) -> DataFrame:
    """Country rows: every row whose code routes, with its table, age and recency.

    The lookup is a literal map access inside the projection, so routing is a
    single narrow stage over the input.
    """
    routed = rows.withColumn("country_table", country_table(F.col("country"), names)).where(
        F.col("country_table").isNotNull()
    )
    return with_age_and_recency(trim_padded(routed), as_of).select(*COUNTRY_ROW_COLUMNS)


def unrouted_rows(rows: DataFrame, names=COUNTRY_NAMES) -> DataFrame:
    """Rows that reach no country table, with the reason."""
    return rows.where(~is_routable(F.col("country"), names)).select(
        "id",
        "batch_id",
        "customer_id",
        rtrim_spaces(F.col("country")).alias("country"),
        F.when(F.col("country").isNull(), F.lit("null_country"))
        .otherwise(F.lit("unknown_country"))
        .alias("reason"),
    )


def country_tables_per_batch(clean: DataFrame, names=COUNTRY_NAMES) -> DataFrame:
    """Country tables each batch needs, from the codes of its clean records."""
    return (
        clean.select("batch_id", country_table(F.col("country"), names).alias("country_table"))
        .where(F.col("country_table").isNotNull())
        .distinct()
    )


def country_name_lookup(staging: DataFrame, names=COUNTRY_NAMES) -> DataFrame:
    """Each distinct stored code with its country name, table and row count."""
    return (
        staging.groupBy("country")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "country",
            country_name(F.col("country"), names).alias("country_name"),
            country_table(F.col("country"), names).alias("country_table"),
            "rows",
        )
    )


def age_and_recency(staging: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age and days since consultation for every staged record."""
    return with_age_and_recency(staging, as_of).select("id", "customer_id", "age", "days_since_last_consulted")
