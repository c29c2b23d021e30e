"""Changes to what a store has already loaded: withdrawals, replaced files, salvage, opened countries, rebuilds.

Each is recorded in the ledger as one finished step, so a stop before it changes
nothing and a second call adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.config import BUSINESS_COLUMNS, COUNTRY_NAMES, DEFAULT_AS_OF
from feedwright.functions.countries import table_names
from feedwright.operators.cleaning import reject_reason, text_cells, typed_dates
from feedwright.operators.headers import file_status, header_ok
from feedwright.operators.routing import route_rows
from feedwright.operators.staging import assign_arrival_ids, line_blocks, readable_blocks, trim_padded, verdict_from_blocks, width_violation
from feedwright.plans.load import load_pending, merge_pending, new_feed_batches, past_loads, run_feed
from feedwright.plans.store import OPENED, REBUILT, REJECTED, REPLACED, SALVAGED, STAGED, WITHDRAWN, FeedStore
from feedwright.session import exists, join_path


def replay_loads(store: FeedStore, changed: set[int], rows: DataFrame, gone: set[int]) -> str | None:
    """Merge ``rows`` into the summary again, load by load; returns the new snapshot, None if there was no load.

    Starts from the summary before the first load that followed the staging of a
    batch in ``changed``, which must name the batches of all earlier corrections too:
    later snapshots still hold what these took out.
    """
    staged = min(r.seq for r in store.entries() if r.kind == STAGED and r.batch_id in changed)
    loads = [load for load in past_loads(store, gone) if load.seq > staged]
    if not loads:
        return None
    summary = store.current(before=loads[0].seq)
    for load in loads:
        merged = merge_pending(summary, rows.where(F.col("batch_id").isin(load.batches)), load.policy, load.run_key())
        name = store.write_snapshot(merged)
        summary = store.spark.read.parquet(join_path(store.current_dir, name))
    return name


def withdraw_batch(store: FeedStore, batch_id: int) -> None:
    """Take a batch that this store staged back out, as if it had never been delivered.

    Its rows leave staging and the country tables. The summary is worked out again
    from the snapshot before the load that took the batch: that load and all later
    ones are merged once more without it. The batch stays known as staged, so the
    next load of the feed does not bring it back. Files that the batch had replaced
    stay replaced.
    """
    if batch_id in store.batches(WITHDRAWN):
        return
    if batch_id not in store.batches(STAGED):
        raise ValueError(f"batch {batch_id} was not staged by this store")
    gone = store.batches(WITHDRAWN) | {batch_id}
    rows = store.staging().where(~F.col("batch_id").isin(sorted(gone)))
    # A rejected batch has no rows, yet its run decides when earlier rows were loaded.
    name = replay_loads(store, gone | store.batches(REPLACED), rows, gone)
    store.record(WITHDRAWN, [(batch_id, None)], snapshot=name)


def replace_redelivered(store: FeedStore, files: DataFrame) -> None:
    """Let the last delivery under a path stand for all earlier ones, whatever their lines.

    Only files of batches that were staged count as deliveries; the last is that with
    the largest batch and file id. Rows of replaced files leave staging and the
    country tables, and the summary is merged again without them. All other rows keep
    their ids. The store's ``replaced_files`` table says what replaced what.
    """
    counted = sorted(store.batches(STAGED) - store.batches(REJECTED) - store.batches(WITHDRAWN))
    sent = files.where(F.col("batch_id").isin(counted)).select("file_path", "file_id", "batch_id")
    last = sent.groupBy("file_path").agg(F.max(F.struct("batch_id", "file_id"))["file_id"].alias("replaced_by"))
    replaced = sent.join(last, "file_path").where("file_id != replaced_by").join(store.replaced_files(), "file_id", "left_anti")
    attempt = store.new_attempt()
    store.write_replaced_files(replaced, attempt)
    new = store.replaced_files([attempt])
    batches = {r.batch_id for r in new.select("batch_id").distinct().collect()}
    if batches:
        gone = store.batches(WITHDRAWN)
        rows = store.staging().join(new.select("file_id"), "file_id", "left_anti")
        name = replay_loads(store, batches | gone | store.batches(REPLACED), rows, gone)
        store.record(REPLACED, [(b, None) for b in sorted(batches)], snapshot=name, attempt=attempt)


# -- rejected batches ------------------------------------------------------------------

SALVAGE_SCHEMA = "file_id long, line_no long, batch_id long, outcome string"


def quarantine_dir(store: FeedStore) -> str:
    return join_path(store.root, "quarantine")


def judge_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line on its own, whatever the rest of its file is like: typed cells and ``outcome``.

    The outcome is the first fault that applies, or ``salvaged``.
    """
    heads = files.select("file_id", "batch_id", header_ok(F.col("header_line")).alias("header_ok"))
    cells = text_cells(lines.select("file_id", "line_no", "extra", *BUSINESS_COLUMNS)).join(heads, "file_id")
    outcome = F.when(~F.col("header_ok"), "wrong_header").when(F.col("extra").isNotNull(), "extra_cells")
    fault = F.coalesce(outcome, reject_reason(F.lit(True)), F.when(width_violation(), "too_wide"), F.lit("salvaged"))
    return typed_dates(cells.withColumn("outcome", fault)).drop("extra", "header_ok")


def salvage_rejected(store: FeedStore, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Stage the good lines of batches that were rejected whole, and put the others in quarantine.

    Salvaged lines get the next arrival ids and wait to be loaded. Returns one row
    per line of every batch salvaged so far, with its outcome.
    """
    status = file_status(files, lines)
    verdict = verdict_from_blocks(status, readable_blocks(line_blocks(lines), status))
    rejected = {r.batch_id for r in verdict.where("NOT stageable").select("batch_id").collect()}
    todo = sorted((rejected & store.batches(STAGED)) - store.batches(SALVAGED) - store.batches(WITHDRAWN))
    if todo:
        attempt = store.new_attempt()
        judged = judge_lines(files.where(F.col("batch_id").isin(todo)), lines)
        good = trim_padded(judged.where("outcome = 'salvaged'"))
        store.write_staged(assign_arrival_ids(good, store.max_staged_id()).withColumn("processed", F.lit(False)), attempt)
        bad = judged.where("outcome != 'salvaged'").select("file_id", "line_no", "batch_id", "outcome")
        bad.write.parquet(join_path(quarantine_dir(store), attempt))
        store.record(SALVAGED, [(b, None) for b in todo], attempt=attempt)
    return salvage_report(store)


def salvage_report(store: FeedStore) -> DataFrame:
    """Outcome of every line of the salvaged batches, from staging and the quarantine table."""
    batches = sorted(store.batches(SALVAGED))
    good = store.staged().where(F.col("batch_id").isin(batches)).select("file_id", "line_no", "batch_id", F.lit("salvaged").alias("outcome"))
    folders = [join_path(quarantine_dir(store), a) for a in store.committed(SALVAGED)]
    folders = [f for f in folders if exists(store.spark, f)]
    return good.unionByName(store.spark.read.schema(SALVAGE_SCHEMA).parquet(*folders)) if folders else good


# -- country tables --------------------------------------------------------------------


def open_country(store: FeedStore, code: str, as_of=DEFAULT_AS_OF) -> None:
    """Create one more country table and fill it from everything in staging that was loaded.

    Rows still pending reach the table with their own load. Other tables stay as they
    are; a country that already has a table is left alone.
    """
    if code not in COUNTRY_NAMES:
        raise ValueError(f"unknown country code {code!r}")
    if code in store.country_names():
        return
    names = {code: COUNTRY_NAMES[code]}
    attempt = store.new_attempt()
    store.ensure_country_tables(table_names(names))
    store.write_country_rows(route_rows(store.staging().where("processed"), as_of, names), attempt)
    store.record(OPENED, [(None, None)], as_of=as_of, attempt=attempt, country=code)


def rebuild_country_tables(store: FeedStore, as_of=DEFAULT_AS_OF) -> None:
    """Write every country table anew from all of staging; the new rows replace the old ones at once."""
    store.ensure_tables()
    attempt = store.new_attempt()
    store.write_country_rows(route_rows(store.staging(), as_of, store.country_names()), attempt)
    store.record(REBUILT, [(None, None)], as_of=as_of, attempt=attempt)


# -- strict loads ----------------------------------------------------------------------


@dataclass
class BadBatch(Exception):
    """A strict load met a batch it may not stage."""

    batch_id: int
    file_id: int
    fault: str

    def __str__(self) -> str:
        what = {"invalid_header": "Invalid header", "extra_cells": "Lines with extra cells", "too_wide": "Values wider than declared"}
        return f"{what[self.fault]} in file {self.file_id} of batch {self.batch_id}"


def faulty_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``batch_id, file_id, fault`` of every file that keeps its batch from being staged."""
    status = file_status(files, lines)
    wide = line_blocks(lines).groupBy("file_id").agg(F.sum("width_violations").alias("wide"))
    fault = F.when(~F.col("header_ok"), "invalid_header").when(~F.col("readable"), "extra_cells").when(F.col("wide") > 0, "too_wide")
    return status.join(wide, "file_id", "left").select("batch_id", "file_id", fault.alias("fault")).where("fault IS NOT NULL")


def run_feed_strict(store: FeedStore, files: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF) -> None:
    """Run the feed's new batches in ascending order up to the first bad one, then raise :class:`BadBatch`.

    Everything before it is loaded completely; it and all later batches are untouched.
    """
    new = new_feed_batches(store, files)
    bad = faulty_files(files.where(F.col("batch_id").isin(new)), lines).orderBy("batch_id", "file_id").first() if new else None
    good = [b for b in new if bad is None or b < bad.batch_id]
    if good:
        run_feed(store, files, lines, as_of, batch_ids=good)
    elif bad is None:
        load_pending(store, as_of)
    if bad is not None:
        raise BadBatch(bad.batch_id, bad.file_id, bad.fault)


def strict_report(store: FeedStore, files: DataFrame, stopped: BadBatch | None) -> DataFrame:
    """What became of each batch of a strict load that ended with ``stopped``."""
    counts = store.staged().groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    at, bad_file, fault = (stopped.batch_id, stopped.file_id, stopped.fault) if stopped else (None, None, None)
    failed = F.coalesce(F.col("batch_id") == F.lit(at).cast("long"), F.lit(False))
    status = F.when(failed, "failed").when(F.col("batch_id") > F.lit(at).cast("long"), "not_run").otherwise("loaded")
    return files.select("batch_id").distinct().join(counts, "batch_id", "left").select(
        "batch_id", status.alias("status"), F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
        F.when(failed, F.lit(bad_file)).cast("long").alias("bad_file_id"), F.when(failed, F.lit(fault)).alias("fault"),
    )
