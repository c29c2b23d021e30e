"""Ready-to-run jobs over a folder of stored tables.

Every function takes a ``SparkSession`` and the folder holding the Parquet
tables (``feed_files``, ``feed_lines``, ``staging_rows``, ``current_country``)
and returns a DataFrame. Jobs that keep state write it under the session's
``spark.checkpoint.dir`` in a fresh folder per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import BUSINESS_COLUMNS, DEFAULT_AS_OF
from feedwright.operators import cleaning, current, headers, history, incremental, routing, staging
from feedwright.plans import changes, corrections, load
from feedwright.plans.store import MERGED, FeedStore
from feedwright.session import new_work_dir
from feedwright.sources import tables


def _feed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return tables.feed_files(spark, base), tables.feed_lines(spark, base)


def _staging(spark: SparkSession, base: str) -> DataFrame:
    return tables.staging_rows(spark, base)


def _store(spark: SparkSession, base: str, purpose: str, countries: tuple[str, ...] | None = None) -> FeedStore:
    return FeedStore(
        spark,
        new_work_dir(spark, purpose),
        base_staging=tables.staging_rows(spark, base),
        base_current=tables.current_country(spark, base),
        countries=countries,
    )


# -- feed files: headers, cleaning, rejects ---------------------------------------


def validate_feed_headers(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: envelope present and header exactly as required."""
    return headers.validate_feed_headers(tables.feed_files(spark, base))


def malformed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines whose cell count differs from their file's header."""
    return headers.malformed_lines(*_feed(spark, base))


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_records(*_feed(spark, base))


def clean_feed_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed clean records of readable files.

    They are written as a table, and from there as one delimited file per feed file
    and as a list of the country codes in them.
    """
    from feedwright.sources import text_feed

    out = new_work_dir(spark, "clean")
    _clean(spark, base).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    text_feed.write_clean_feed(records, f"{out}/files")
    records.select("country").distinct().write.parquet(f"{out}/countries")
    return records


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every line that is not a clean record, with the first rule it fails, from the quarantine table written here."""
    out = f"{new_work_dir(spark, 'rejects')}/quarantine"
    rejected = cleaning.rejects(*_feed(spark, base))
    rejected.write.parquet(out)
    return spark.read.schema(rejected.schema).parquet(out)


def feed_quality_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per file: lines, clean records and rejects by reason."""
    return cleaning.quality_by_file(*_feed(spark, base))


def unparseable_dates(spark: SparkSession, base: str) -> DataFrame:
    """Per readable file: date cells that hold a value yet fail to parse."""
    return cleaning.unparseable_dates(*_feed(spark, base))


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per batch and column: clean records with the column NULL."""
    return cleaning.column_null_profile(_clean(spark, base))


def distinct_countries_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Distinct country codes per batch among clean records, NULL included."""
    return cleaning.distinct_countries_per_batch(_clean(spark, base))


def implausible_dates(spark: SparkSession, base: str) -> DataFrame:
    """Clean records with dates contradicting each other or the arrival day."""
    files, lines = _feed(spark, base)
    return cleaning.implausible_dates(files, cleaning.clean_records(files, lines))


def batch_width_check(spark: SparkSession, base: str) -> DataFrame:
    """Per feed batch: whether it may be staged."""
    files, lines = _feed(spark, base)
    status = headers.file_status(files, lines)
    blocks = staging.staging_blocks(cleaning.classify_lines(files, lines, status=status))
    return staging.verdict_from_blocks(status, blocks).drop("country_tables")


def country_table_names(spark: SparkSession, base: str) -> DataFrame:
    """Country tables each feed batch needs; those that do not exist yet are created."""
    store = _store(spark, base, "country-tables")
    needed = routing.country_tables_per_batch(_clean(spark, base))
    store.ensure_country_tables([r.country_table for r in needed.select("country_table").distinct().collect()])
    return needed


def _staged_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    files, lines = _feed(spark, base)
    status = headers.file_status(files, lines)
    classified = cleaning.classify_lines(files, lines, status=status)
    blocks = staging.staging_blocks(classified)
    verdict = staging.verdict_from_blocks(status, blocks)
    max_id = _staging(spark, base).agg(F.max("id")).collect()[0][0] or 0
    return staging.stage_classified(classified, blocks, verdict, int(max_id))


def assign_arrival_ids(spark: SparkSession, base: str) -> DataFrame:
    """Arrival ids of newly staged feed rows, continuing the staging sequence."""
    return _staged_feed_rows(spark, base).select("file_id", "line_no", "batch_id", "id")


def stage_feed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Stage every feed batch into a fresh store and return the staged rows."""
    store = _store(spark, base, "stage")
    files, lines = _feed(spark, base)
    load.stage_batches(store, files, lines, load.new_feed_batches(store, files))
    return store.staged().drop("processed").select(*staging.STAGED_COLUMNS)


def batch_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per feed batch: delivered lines to clean, rejected, staged, routable, unroutable."""
    files, lines = _feed(spark, base)
    status = headers.file_status(files, lines)
    classified = cleaning.classify_lines(files, lines, status=status)
    clean = classified.where(F.col("reason").isNull())
    widths = staging.batch_width_check(status, clean).select("batch_id", "stageable")
    # Lines are counted before they meet the verdict on their batch: one row per batch is shuffled, not the lines.
    counts = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
        F.count_if(F.col("reason").isNull() & routing.is_routable(F.col("country"))).alias("routable"),
    )
    per_batch = counts.join(widths, "batch_id", "left").select(
        "batch_id",
        "lines",
        "clean_rows",
        "rejected_lines",
        F.when(F.col("stageable"), F.col("clean_rows")).alias("staged_rows"),
        F.when(F.col("stageable"), F.col("routable")).alias("routable_rows"),
    )
    zeros = {c: 0 for c in ("lines", "clean_rows", "rejected_lines", "staged_rows", "routable_rows")}
    return (
        files.select("batch_id")
        .distinct()
        .join(per_batch, "batch_id", "left")
        .na.fill(zeros)
        .withColumn("unroutable_rows", F.col("staged_rows") - F.col("routable_rows"))
    )


# -- staging: pending rows, routing, current country -----------------------------


def processed_high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    return incremental.high_water_mark(_staging(spark, base))


def select_pending(spark: SparkSession, base: str) -> DataFrame:
    return incremental.select_pending(_staging(spark, base))


def pending_below_mark(spark: SparkSession, base: str) -> DataFrame:
    return incremental.pending_below_mark(_staging(spark, base))


def batch_summary(spark: SparkSession, base: str) -> DataFrame:
    return incremental.batch_summary(_staging(spark, base))


def route_pending_rows(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Country rows of the unprocessed staging rows, written so that each country table can be read alone."""
    out = f"{new_work_dir(spark, 'route')}/country_rows"
    routed = routing.route_rows(routing.pending(_staging(spark, base)), as_of)
    routed.hint("rebalance", "country_table").write.partitionBy("country_table").parquet(out)
    return spark.read.schema(routed.schema).parquet(out).select(*routed.columns)


def unrouted_pending_rows(spark: SparkSession, base: str) -> DataFrame:
    return routing.unrouted_rows(routing.pending(_staging(spark, base)))


def rebuild_country_tables_rows(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Country rows of every staging row, processed or not (lazy; nothing written)."""
    return routing.route_rows(_staging(spark, base), as_of)


def rebuild_country_tables(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Backfill: rewrite every country table from the whole staging table."""
    store = _store(spark, base, "rebuild")
    corrections.rebuild_country_tables(store, as_of)
    return store.country_rows()


def country_name_lookup(spark: SparkSession, base: str) -> DataFrame:
    return routing.country_name_lookup(_staging(spark, base))


def customer_age_and_recency(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return routing.age_and_recency(_staging(spark, base), as_of)


def _pending_rankable(spark: SparkSession, base: str) -> DataFrame:
    return current.rankable(routing.pending(_staging(spark, base)))


def rank_consultations(spark: SparkSession, base: str) -> DataFrame:
    return current.rank_consultations(_pending_rankable(spark, base))


def latest_per_customer(spark: SparkSession, base: str) -> DataFrame:
    return current.latest_per_customer(_pending_rankable(spark, base))


def _merged_current(spark: SparkSession, base: str) -> DataFrame:
    latest = current.latest_per_customer(_pending_rankable(spark, base))
    return current.upsert_overwrite(tables.current_country(spark, base), latest)


def upsert_current_country(spark: SparkSession, base: str) -> DataFrame:
    """Overwrite-policy merge of the pending latest rows into the stored summary, which is replaced as a whole."""
    store = _store(spark, base, "upsert")
    store.ensure_tables()
    store.record(MERGED, [(None, None)], snapshot=store.write_snapshot(_merged_current(spark, base)))
    return store.current()


def current_country_newest(spark: SparkSession, base: str) -> DataFrame:
    """Newest-policy merge: a stored row changes only for an at-least-as-recent record."""
    latest = current.latest_per_customer(_pending_rankable(spark, base))
    return current.upsert_newest(tables.current_country(spark, base), latest)


def rebuild_current_country(spark: SparkSession, base: str) -> DataFrame:
    """Current country of every customer from the full staging history."""
    return current.latest_per_customer(current.rankable(_staging(spark, base)))


def country_moves(spark: SparkSession, base: str) -> DataFrame:
    return current.country_moves(tables.current_country(spark, base), _merged_current(spark, base))


def policy_divergence(spark: SparkSession, base: str) -> DataFrame:
    return current.policy_divergence(_merged_current(spark, base), current_country_newest(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return current.late_arrivals(_pending_rankable(spark, base), tables.current_country(spark, base))


def current_country_drift(spark: SparkSession, base: str) -> DataFrame:
    return current.drift(tables.current_country(spark, base), rebuild_current_country(spark, base))


def customers_per_current_country(spark: SparkSession, base: str) -> DataFrame:
    """Customers per stored current country, with the country name."""
    return (
        tables.current_country(spark, base)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("country", routing.country_name(F.col("country")).alias("country_name"), "customers")
    )


# -- history reports ---------------------------------------------------------------


def monthly_consultations_by_country(spark: SparkSession, base: str) -> DataFrame:
    return history.monthly_consultations_by_country(rebuild_country_tables_rows(spark, base))


def age_band_counts(spark: SparkSession, base: str) -> DataFrame:
    return history.age_band_counts(rebuild_country_tables_rows(spark, base))


def overdue_customers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history.overdue_customers(rebuild_current_country(spark, base), as_of)


def doctor_monthly_workload(spark: SparkSession, base: str) -> DataFrame:
    return history.doctor_monthly_workload(_staging(spark, base))


def top_doctors_per_country(spark: SparkSession, base: str) -> DataFrame:
    return history.top_doctors_per_country(rebuild_country_tables_rows(spark, base))


def vaccination_mix(spark: SparkSession, base: str) -> DataFrame:
    return history.vaccination_mix(rebuild_country_tables_rows(spark, base))


def recent_consultations_per_customer(spark: SparkSession, base: str) -> DataFrame:
    return history.recent_consultations(_staging(spark, base))


def consultation_gaps(spark: SparkSession, base: str) -> DataFrame:
    return history.consultation_gaps(_staging(spark, base))


def name_variants(spark: SparkSession, base: str) -> DataFrame:
    return history.name_variants(_staging(spark, base))


def top_customers_by_records(spark: SparkSession, base: str) -> DataFrame:
    return history.top_customers_by_records(_staging(spark, base))


def country_history_periods(spark: SparkSession, base: str) -> DataFrame:
    return history.country_history_periods(_staging(spark, base))


def customer_profile(spark: SparkSession, base: str) -> DataFrame:
    return history.customer_profile(_staging(spark, base), rebuild_current_country(spark, base))


def customers_without_country(spark: SparkSession, base: str) -> DataFrame:
    return history.customers_without_country(_staging(spark, base))


def customers_in_several_countries(spark: SparkSession, base: str) -> DataFrame:
    return history.customers_in_several_countries(rebuild_country_tables_rows(spark, base))


def latest_date_ties(spark: SparkSession, base: str) -> DataFrame:
    return history.latest_date_ties(_staging(spark, base))


def staging_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return history.staging_duplicates(_staging(spark, base))


def dedupe_staging(spark: SparkSession, base: str) -> DataFrame:
    """Write the deduplicated staging table and return it read back."""
    out = f"{new_work_dir(spark, 'dedupe')}/staging"
    history.dedupe_staging(_staging(spark, base)).write.partitionBy("batch_id").parquet(out)
    return spark.read.parquet(out).select(
        "id", "batch_id", *[c for c in tables.STAGING_COLUMNS if c not in ("id", "batch_id", "processed")]
    )


def id_variants(spark: SparkSession, base: str) -> DataFrame:
    return history.id_variants(_staging(spark, base))


# -- stateful loads ----------------------------------------------------------------


def run_feed_load(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run every feed batch through staging and loading; return the final summary."""
    store = _store(spark, base, "feed-load")
    files, lines = _feed(spark, base)
    load.run_feed(store, files, lines, as_of)
    return store.current()


def load_pending_batches(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the stored pending rows; return the country rows written."""
    store = _store(spark, base, "load-pending")
    load.load_pending(store, as_of)
    return store.country_rows()


def replay_feed_batch(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the whole load twice on one store; count staged and routed rows per batch."""
    store = _store(spark, base, "replay")
    files, lines = _feed(spark, base)
    load.run_feed(store, files, lines, as_of)
    load.run_feed(store, files, lines, as_of)
    return load.batch_counts(store, files)


def resume_after_stop(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stop a load after its writes but before marking rows processed, then rerun it."""
    store = _store(spark, base, "resume")
    store.ensure_tables()
    stopped = load.LoadRun(store, as_of)
    stopped.write_summary()
    stopped.write_country_rows()
    load.load_pending(store, as_of)
    return store.country_rows()


# -- deliveries ----------------------------------------------------------------------


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import deliveries

    return deliveries.redelivered_files(*_feed(spark, base))


def duplicate_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import deliveries

    return deliveries.duplicate_feed_lines(tables.feed_lines(spark, base))


def daily_feed_arrivals(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import deliveries

    return deliveries.daily_feed_arrivals(*_feed(spark, base))


# -- identities, sketches and models --------------------------------------------------


def identity_resolution(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import identity

    return identity.identity_resolution(_staging(spark, base))


def approx_distinct_customers_by_country(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import sketches

    return sketches.approx_distinct_customers(rebuild_country_tables_rows(spark, base))


def approx_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import sketches

    return sketches.approx_age_quantiles(rebuild_country_tables_rows(spark, base))


def approx_heavy_customers(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import sketches

    return sketches.heavy_hitters(tables.feed_lines(spark, base).select("customer_id"), "customer_id")


def predict_inactive(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import models

    return models.predict_inactive(_staging(spark, base))


def forecast_weekly_consultations(spark: SparkSession, base: str) -> DataFrame:
    from feedwright.operators import models

    return models.forecast_weekly(rebuild_country_tables_rows(spark, base))


def write_clean_feed_files(spark: SparkSession, base: str) -> DataFrame:
    """Write each readable file's clean rows as a delimited file; return them read back."""
    from feedwright.sources import text_feed

    files, lines = _feed(spark, base)
    status = headers.file_status(files, lines)
    clean = cleaning.classify_lines(files, lines, status=status).where(F.col("reason").isNull())
    out = new_work_dir(spark, "clean-files")
    text_feed.write_clean_feed(clean, out, status.where("readable").select("file_id"))
    return text_feed.read_clean_feed(spark, out)


# -- corrections and other forms of the load ---------------------------------------------


def withdraw_feed_batch(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, batch: int | None = None) -> DataFrame:
    """Run the whole feed load, take one batch back out, and return the summary without it.

    By default the last batch that staged a row goes; without one, nothing is withdrawn.
    """
    store = _store(spark, base, "withdraw")
    load.run_feed(store, *_feed(spark, base), as_of)
    if batch is None:
        batch = store.staged().agg(F.max("batch_id")).first()[0]
    if batch is not None:
        corrections.withdraw_batch(store, batch)
    return store.current()


def salvage_rejected_batches(spark: SparkSession, base: str) -> DataFrame:
    """Stage the feed, then the good lines of rejected batches; returns what became of each of their lines."""
    store = _store(spark, base, "salvage")
    files, lines = _feed(spark, base)
    load.stage_batches(store, files, lines, load.new_feed_batches(store, files))
    return corrections.salvage_rejected(store, files, lines)


def strict_feed_load(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the feed load up to the first bad batch and report on all batches."""
    store = _store(spark, base, "strict")
    files, lines = _feed(spark, base)
    try:
        corrections.run_feed_strict(store, files, lines, as_of)
        stopped = None
    except corrections.BadBatch as bad:
        stopped = bad
    return corrections.strict_report(store, files, stopped)


def load_allowed_countries(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, allowed=("USA", "AU", "PHL", "CAN", "IND"), opened: str = "UK"
) -> DataFrame:
    """Run the feed load with tables for the allowed countries only, then open one more; returns all country rows."""
    store = _store(spark, base, "allowed", countries=tuple(allowed))
    load.run_feed(store, *_feed(spark, base), as_of)
    corrections.open_country(store, opened, as_of)
    return store.country_rows()


def replace_redelivered_files(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the feed load, then let each path's last delivery replace earlier ones; returns the country rows that remain."""
    store = _store(spark, base, "replace")
    files, lines = _feed(spark, base)
    load.run_feed(store, files, lines, as_of)
    corrections.replace_redelivered(store, files)
    return store.country_rows()


def publish_country_changes(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the feed load and publish what each of its runs changed in the summary."""
    store = _store(spark, base, "publish")
    load.run_feed(store, *_feed(spark, base), as_of)
    changes.publish_changes(store)
    return changes.published_changes(store)


def repair_feed_headers(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the files whose header could be put right, with every cell under its own column.

    The repaired files are written as text, ready to be loaded, beside a list of all
    files with a wrong header and of what keeps the others from being repaired.
    """
    from feedwright.operators import repair

    out = new_work_dir(spark, "repair")
    files, lines = _feed(spark, base)
    repair.plan_repairs(files, lines).write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    repaired = repair.repair_lines(lines, judged)
    repair.write_repaired(repaired, judged, f"{out}/files")
    return repaired.drop("batch_id")


def feed_drift_by_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per feed batch and code column: how far the clean records stray from staged history."""
    from feedwright.operators import drift

    return drift.feed_drift(_clean(spark, base), _staging(spark, base))


def release_anonymous_records(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The country tables as records that name nobody, written as a table of their own."""
    from feedwright.operators import identity, release

    out = new_work_dir(spark, "release")
    identity.identity_resolution(_staging(spark, base)).write.parquet(f"{out}/clusters")
    released = release.anonymous_records(rebuild_country_tables_rows(spark, base), spark.read.parquet(f"{out}/clusters"), k)
    released.write.parquet(f"{out}/records")
    return spark.read.schema(released.schema).parquet(f"{out}/records")


def monthly_country_census(spark: SparkSession, base: str) -> DataFrame:
    """Per month and country: customers gained as new, moved in, moved out, and living there."""
    return history.monthly_country_census(_staging(spark, base))


def customer_master_records(spark: SparkSession, base: str) -> DataFrame:
    """One record per person; the table from customer ids to persons is written beside the job's state."""
    from feedwright.operators import identity

    path = f"{new_work_dir(spark, 'master')}/clusters"
    identity.identity_resolution(_staging(spark, base)).write.parquet(path)
    return identity.master_records(_staging(spark, base), spark.read.parquet(path))


def database_load_files(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Export staging, country tables and summary for a database's bulk load; returns the files read back."""
    from feedwright.sources import database_files

    out = new_work_dir(spark, "database-files")
    rows = rebuild_country_tables_rows(spark, base, as_of)
    database_files.write_load_files(_staging(spark, base), rows, tables.current_country(spark, base), out)
    names = ["batch_id", *BUSINESS_COLUMNS, "processed", "age", "days_since_last_consulted"]
    kinds = {f.name: f.dataType for f in [*_staging(spark, base).schema, *rows.schema]}
    back = None
    for name, table in database_files.read_load_files(spark, out).items():
        columns = [(F.col(c) if c in table.columns else F.lit(None)).cast(kinds[c]).alias(c) for c in names]
        key = F.col("id" if "id" in table.columns else "customer_id").cast("string").alias("row_key")
        part = table.select(F.lit(name).alias("table_name"), key, *columns)
        back = part if back is None else back.unionByName(part)
    return back


def load_ledger(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the whole feed load, then report per batch what was staged and loaded, and when."""
    store = _store(spark, base, "ledger")
    files, lines = _feed(spark, base)
    load.run_feed(store, files, lines, as_of)
    return load.ledger_report(store)
