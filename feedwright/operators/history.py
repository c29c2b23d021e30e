"""Reports over the consultation history held in staging and the country tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.config import BUSINESS_COLUMNS
from feedwright.functions.cells import rtrim_spaces
from feedwright.functions.countries import country_table
from feedwright.functions.dates import days_since


def monthly_consultations_by_country(country_rows: DataFrame) -> DataFrame:
    """Consultations and distinct customers per country table and calendar month."""
    return (
        country_rows.where(F.col("last_consulted_date").isNotNull())
        .withColumn("month", F.trunc("last_consulted_date", "month"))
        .groupBy("country_table", "month")
        .agg(F.count(F.lit(1)).alias("consultations"), F.count_distinct("customer_id").alias("customers"))
    )


def age_band_counts(country_rows: DataFrame) -> DataFrame:
    """Rows per country table and ten-year age band (NULL band for unknown age)."""
    band = (F.floor(F.col("age") / F.lit(10)) * 10).cast("int")
    return country_rows.groupBy("country_table", band.alias("age_band")).agg(F.count(F.lit(1)).alias("rows"))


def overdue_customers(current: DataFrame, as_of) -> DataFrame:
    """Customers whose latest consultation lies more than a year before ``as_of``."""
    return (
        current.withColumn("days_since", days_since(F.col("last_consulted_date"), as_of).cast("int"))
        .where(F.col("days_since") > 365)
        .select("customer_id", "customer_name", "country", "last_consulted_date", "days_since")
    )


def doctor_monthly_workload(staging: DataFrame) -> DataFrame:
    """Consultations and distinct customers per doctor and month."""
    return (
        staging.where(F.col("last_consulted_date").isNotNull())
        .groupBy("dr_name", F.trunc("last_consulted_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("consultations"), F.count_distinct("customer_id").alias("customers"))
    )


def top_doctors_per_country(country_rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` doctors with most routed records per country table.

    Counts are aggregated first (one row per table and doctor), so the ranking
    window only sees the small aggregate.
    """
    counts = (
        country_rows.where(F.col("dr_name").isNotNull())
        .groupBy("country_table", "dr_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("country_table").orderBy(F.col("records").desc(), F.col("dr_name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country_table", "rank", "dr_name", "records")
    )


def vaccination_mix(country_rows: DataFrame) -> DataFrame:
    """Share of each vaccination code among each country table's rows."""
    counts = country_rows.groupBy("country_table", "vaccination_id").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("country_table").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, "country_table").select(
        "country_table", "vaccination_id", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def recent_consultations(staging: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's ``k`` most recent consultations (ties: later arrival first).

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a customer with many rows sends only ``k`` per task.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("last_consulted_date").desc(), F.col("id").desc())
    return (
        staging.where(F.col("last_consulted_date").isNotNull())
        .select("customer_id", "id", "last_consulted_date", "country", F.row_number().over(w).alias("rn"))
        .where(F.col("rn") <= k)
        .select("customer_id", "rn", "id", "last_consulted_date", rtrim_spaces(F.col("country")).alias("country"))
    )


def consultation_gaps(staging: DataFrame) -> DataFrame:
    """Distinct consultation days per customer and the gaps between them.

    Days are made distinct first (a partial aggregation), so the gap window
    runs over one row per customer and day.
    """
    days = staging.where(F.col("last_consulted_date").isNotNull()).select(
        "customer_id", F.col("last_consulted_date").alias("d")
    ).distinct()
    w = Window.partitionBy("customer_id").orderBy("d")
    gaps = days.withColumn("gap", F.datediff(F.col("d"), F.lag("d").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
            F.max("gap").alias("max_gap_days"),
        )
        .where(F.col("visits") >= 2)
        .select(
            "customer_id",
            "visits",
            "first_date",
            "last_date",
            (F.datediff("last_date", "first_date") / (F.col("visits") - 1)).cast("double").alias("mean_gap_days"),
            F.col("max_gap_days").cast("int").alias("max_gap_days"),
        )
    )


def name_variants(staging: DataFrame) -> DataFrame:
    """Customer ids recorded under at least two distinct names."""
    per_name = staging.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("names"), F.sum("_n").alias("records"))
        .where(F.col("names") >= 2)
    )


def top_customers_by_records(staging: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with most staged rows, with their share of all rows.

    Counting is a partial aggregation; the global top-k keeps ``k`` rows per
    task before the single final merge.
    """
    counts = staging.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    total = staging.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    top = counts.orderBy(F.col("records").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("customer_id").asc())
    return top.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        F.row_number().over(w).alias("rank"),
        "customer_id",
        "records",
        (F.col("records") / F.col("_total")).alias("share"),
    )


def country_history_periods(staging: DataFrame) -> DataFrame:
    """Each customer's periods of consecutive records (by date, then id) with one country.

    Runs are numbered block by block (:func:`~feedwright.operators.ordered.runs_by_date`),
    so no task holds all rows of a customer; a period's end is the next
    period's start, found by an equi-join on the period number.
    """
    from feedwright.operators.ordered import runs_by_date

    rows = staging.where(
        F.col("last_consulted_date").isNotNull() & F.col("country").isNotNull()
    ).select("customer_id", "id", "last_consulted_date", rtrim_spaces(F.col("country")).alias("country"))
    numbered = runs_by_date(rows, "customer_id", "last_consulted_date", "id", "country")
    periods = numbered.groupBy("customer_id", F.col("run_no").alias("period_no")).agg(
        F.any_value("country").alias("country"),
        F.min("last_consulted_date").alias("valid_from"),
        F.count(F.lit(1)).alias("records"),
    )
    following = periods.select(
        "customer_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to")
    )
    return periods.join(following, ["customer_id", "period_no"], "left").select(
        "customer_id", "period_no", "country", "valid_from", "valid_to", "records"
    )


def customer_profile(staging: DataFrame, rebuilt_current: DataFrame) -> DataFrame:
    """One row per customer: records, consultation range, tables reached, current country."""
    per_customer = staging.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("last_consulted_date").alias("first_consulted"),
        F.max("last_consulted_date").alias("last_consulted"),
        F.count_distinct(country_table(F.col("country"))).alias("country_tables"),
        F.min("open_date").alias("first_open_date"),
    )
    current = rebuilt_current.select("customer_id", F.col("country").alias("current_country"))
    return per_customer.join(current, "customer_id", "left").select(
        "customer_id",
        "records",
        "first_consulted",
        "last_consulted",
        "country_tables",
        "current_country",
        "first_open_date",
    )


def customers_without_country(staging: DataFrame) -> DataFrame:
    """Customers none of whose rows routes to a country table."""
    return (
        staging.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(country_table(F.col("country"))).alias("_routed"),
            F.count("country").alias("_codes"),
        )
        .where(F.col("_routed") == 0)
        .select("customer_id", "records", (F.col("_codes") > 0).alias("has_code"))
    )


def customers_in_several_countries(country_rows: DataFrame) -> DataFrame:
    """Customers whose routed rows sit in at least two country tables."""
    per_table = country_rows.groupBy("customer_id", "country_table").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_table.groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("country_table")).alias("country_tables"), F.sum("_n").alias("records"))
        .where(F.size("country_tables") >= 2)
    )


def latest_date_ties(staging: DataFrame) -> DataFrame:
    """Customers whose latest consultation day names two or more countries."""
    rows = staging.where(
        F.col("last_consulted_date").isNotNull() & F.col("country").isNotNull()
    ).select("customer_id", "id", "last_consulted_date", rtrim_spaces(F.col("country")).alias("country"))
    latest = rows.groupBy("customer_id").agg(F.max("last_consulted_date").alias("last_consulted_date"))
    on_latest = rows.join(latest, ["customer_id", "last_consulted_date"], "left_semi")
    per_country = on_latest.groupBy("customer_id", "last_consulted_date", "country").agg(
        F.count(F.lit(1)).alias("_n"), F.max("id").alias("_max_id")
    )
    return (
        per_country.groupBy("customer_id", "last_consulted_date")
        .agg(
            F.sort_array(F.collect_list("country")).alias("countries"),
            F.sum("_n").alias("rows"),
            F.max(F.struct("_max_id", "country")).alias("_w"),
        )
        .where(F.size("countries") >= 2)
        .select("customer_id", "last_consulted_date", "countries", "rows", F.col("_w.country").alias("winner"))
    )


def staging_duplicates(staging: DataFrame) -> DataFrame:
    """Groups of staged rows equal in all ten business columns (NULL equals NULL)."""
    per_batch = staging.groupBy(*BUSINESS_COLUMNS, "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("_min_id")
    )
    return (
        per_batch.groupBy(*BUSINESS_COLUMNS)
        .agg(
            F.min("_min_id").alias("min_id"),
            F.sum("_n").alias("copies"),
            F.sort_array(F.collect_list("batch_id")).alias("batch_ids"),
        )
        .where(F.col("copies") >= 2)
        .select("min_id", "copies", "batch_ids")
    )


def dedupe_staging(staging: DataFrame) -> DataFrame:
    """One row per distinct business record: the copy with the smallest id."""
    first = staging.groupBy(*BUSINESS_COLUMNS).agg(F.min(F.struct("id", "batch_id")).alias("_f"))
    return first.select(F.col("_f.id").alias("id"), F.col("_f.batch_id").alias("batch_id"), *BUSINESS_COLUMNS)


def id_variants(staging: DataFrame) -> DataFrame:
    """Canonical ids (spaces stripped, leading zeros removed) written in several ways."""
    canonical = F.regexp_replace(F.regexp_replace(F.col("customer_id"), r"^ +| +$", ""), r"^0+", "")
    per_text = staging.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_text.groupBy(canonical.alias("canonical_id"))
        .agg(F.sort_array(F.collect_list("customer_id")).alias("variants"), F.sum("_n").alias("records"))
        .where(F.size("variants") >= 2)
    )


def monthly_country_census(staging: DataFrame) -> DataFrame:
    """How many customers each country has at the end of a month, and who came and went.

    A customer lives in the country of the latest consultation up to then, ties going
    to the later arrival. Only months in which a country gains or loses someone have
    a row; ``residents`` runs on in between. Each customer is reduced to the months
    with a consultation and then to the moves among them, so months are never filled
    in per customer.
    """
    dated = staging.where(F.col("last_consulted_date").isNotNull() & F.col("country").isNotNull()).select(
        "customer_id", F.trunc("last_consulted_date", "month").alias("month"),
        F.struct("last_consulted_date", "id", rtrim_spaces(F.col("country")).alias("country")).alias("seen"),
    )
    last = dated.groupBy("customer_id", "month").agg(F.max("seen")["country"].alias("country"))
    before = F.lag("country").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = last.withColumn("before", before).where("before IS NULL OR before != country")
    event = lambda country, new, came, left: F.struct(
        F.col(country).alias("country"), *(F.lit(n).cast("long").alias(c) for c, n in (("new", new), ("came", came), ("gone", left)))
    )
    events = F.when(F.col("before").isNull(), F.array(event("country", 1, 0, 0))).otherwise(
        F.array(event("country", 0, 1, 0), event("before", 0, 0, 1))
    )
    counts = moves.select("month", F.explode(events).alias("e")).groupBy("month", "e.country").agg(
        F.sum("e.new").alias("new_customers"), F.sum("e.came").alias("moved_in"), F.sum("e.gone").alias("moved_out")
    )
    so_far = Window.partitionBy("country").orderBy("month")
    change = F.col("new_customers") + F.col("moved_in") - F.col("moved_out")
    return counts.select("month", "country", "new_customers", "moved_in", "moved_out", F.sum(change).over(so_far).alias("residents"))
