"""Batch jobs: stage feed batches, load pending rows, run the whole feed.

A run of the feed load handles one feed batch: stage it, then load
every pending staging row (upsert the summary, route to country tables, mark
processed). Running k batches one after another only differs from one pass
over all of them in the summary upsert, where a later run overrides an earlier
one. :func:`run_feed` therefore handles any number of new batches in one pass
and ranks each customer's candidates by run first, which gives exactly the
state k sequential runs leave, with one scan and one shuffle per step instead
of k.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.config import DEFAULT_AS_OF
from feedwright.functions.countries import table_names
from feedwright.operators.cleaning import classify_lines
from feedwright.operators.current import latest_per_customer, rankable, upsert
from feedwright.operators.headers import header_facts
from feedwright.operators.routing import route_rows
from feedwright.operators.staging import BLOCK, line_blocks, number_staged, plan_staging
from feedwright.plans.store import LOADED, REJECTED, STAGED, FeedStore
from feedwright.session import join_path, small_table
from feedwright.sources.text_feed import read_feed_folder

FILE_ID_SCHEMA = T.StructType([T.StructField("file_id", T.LongType())])
STATUS_SCHEMA = T.StructType([*FILE_ID_SCHEMA, T.StructField("batch_id", T.LongType()), T.StructField("readable", T.BooleanType())])
OFFSET_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("batch_id", "file_id", BLOCK, "_seq_off")])


def new_feed_batches(store: FeedStore, files: DataFrame) -> list[int]:
    """Feed batch ids not yet staged by this store, ascending (one id per batch)."""
    done = store.batches(STAGED)
    ids = [r.batch_id for r in files.select("batch_id").distinct().collect()]
    return sorted(b for b in ids if b not in done)


def stage_batches(store: FeedStore, files: DataFrame, lines: DataFrame, batch_ids: list[int]) -> DataFrame:
    """Validate and stage the given feed batches; returns their staged rows.

    A batch with an unreadable file or an over-wide clean row stages nothing.
    Staged rows get dense arrival ids after the largest id in staging. The
    batches are then recorded as staged, so a rerun skips them.
    """
    store.ensure_tables()
    if not batch_ids:
        return store.staged().limit(0)
    files = files.where(F.col("batch_id").isin(batch_ids))
    delivered = header_facts(files).collect()
    # Pass 1: one scan gives readability, the batch verdict and the id blocks.
    known = small_table(store.spark, [(f.file_id,) for f in delivered], FILE_ID_SCHEMA)
    plan = plan_staging(delivered, line_blocks(lines.join(F.broadcast(known), "file_id", "left_semi")).collect())
    # Pass 2: classify again and number the staged rows. Batches that may not be staged are left out of the
    # file table, not named in a filter: the code for cleaning stays the same from load to load and is compiled once.
    start = store.max_staged_id(exclude=batch_ids)
    attempt = store.new_attempt()
    status = small_table(store.spark, plan.files, STATUS_SCHEMA)
    offsets = small_table(store.spark, plan.offsets, OFFSET_SCHEMA)
    staged = number_staged(classify_lines(files, lines, status=status), F.broadcast(offsets), start)
    store.write_staged(staged.withColumn("processed", F.lit(False)), attempt)
    store.ensure_country_tables(sorted(plan.country_tables & set(table_names(store.country_names()))))
    store.record(REJECTED, [(b, None) for b in plan.rejected])
    store.record(STAGED, [(b, plan.clean_rows.get(b, 0)) for b in batch_ids], attempt=attempt)
    return store.staged().where(F.col("batch_id").isin(batch_ids))


def merge_pending(current: DataFrame, pending: DataFrame, policy: str, run_key: Column | None) -> DataFrame:
    """The summary after ``pending`` rows are merged into it, in the order of their runs if there are several."""
    order = [F.col("last_consulted_date"), F.col("id")]
    if run_key is not None:
        order = [run_key, *order] if policy == "overwrite" else [order[0], run_key, order[1]]
    return upsert(current, latest_per_customer(rankable(pending), order), policy)


class LoadRun:
    """One load of every pending staging row, in three ordered steps.

    1. :meth:`write_summary` writes the upserted summary as a new snapshot.
    2. :meth:`write_country_rows` writes the routed rows per table
       as a new attempt, invisible until step 3.
    3. :meth:`mark_processed` appends one ledger file naming the loaded batches,
       the snapshot and the attempt; only then do the rows count as processed.

    A stop before step 3 leaves every row pending and its writes unnamed;
    rerunning writes a new attempt, so no row is ever routed twice.
    """

    def __init__(self, store: FeedStore, as_of=DEFAULT_AS_OF, policy: str = "overwrite", per_batch_runs: bool = False):
        self.store = store
        self.as_of = as_of
        self.policy = policy
        kinds = store.pending().select("batch_id", F.col("file_id").isNotNull().alias("fed")).distinct().collect()
        self.pending = store.pending(base=not all(r.fed for r in kinds))
        self.batch_ids = sorted({r.batch_id for r in kinds})
        fed = sorted({r.batch_id for r in kinds if r.fed})
        # A rejected batch stages nothing, yet its run loads what was pending before it.
        runs = store.batches(STAGED) - store.batches(LOADED)
        self.run_key = None
        if per_batch_runs:
            only_fed = bool(kinds) and all(r.fed for r in kinds)
            self.run_key = F.col("batch_id") if only_fed else run_key_for(fed, min(runs, default=None))
        self.snapshot: str | None = None
        self.attempt = store.new_attempt()

    def merged_summary(self) -> DataFrame:
        return merge_pending(self.store.current(), self.pending, self.policy, self.run_key)

    def write_summary(self) -> str:
        self.snapshot = self.store.write_snapshot(self.merged_summary())
        return self.snapshot

    def routed(self) -> DataFrame:
        return route_rows(self.pending, self.as_of, self.store.country_names())

    def write_country_rows(self) -> None:
        if self.batch_ids:
            self.store.write_country_rows(self.routed(), self.attempt)

    def mark_processed(self) -> None:
        if self.snapshot is None:
            raise RuntimeError("the summary snapshot must be written before rows are marked processed")
        self.store.record(
            LOADED, [(b, None) for b in self.batch_ids], snapshot=self.snapshot, as_of=self.as_of, attempt=self.attempt,
            policy=self.policy, by_batch=self.run_key is not None,
        )

    def run(self) -> None:
        if not self.batch_ids:
            return
        self.write_summary()
        self.write_country_rows()
        self.mark_processed()


def load_pending(
    store: FeedStore, as_of=DEFAULT_AS_OF, policy: str = "overwrite", per_batch_runs: bool = False
) -> LoadRun:
    """Load every pending staging row (upsert, route, mark) and return the finished run.

    With ``per_batch_runs`` the pending feed batches are merged as if each had
    been loaded in its own run, in ascending batch order (rows pending from
    before any feed batch go with the first one); otherwise all pending rows
    form one run.
    """
    store.ensure_tables()
    run = LoadRun(store, as_of, policy, per_batch_runs)
    run.run()
    return run


def run_key_for(feed_batches: list[int], first: int | None = None) -> Column:
    """Rank key of the run that loads a row when ``feed_batches`` load one after another.

    Rows of an earlier, non-feed batch load in the ``first`` run, by default that
    of the first feed batch with rows; each feed batch's rows load in its own.
    """
    if not feed_batches:
        return F.lit(first or 0).cast("long")
    first = min(feed_batches) if first is None else min(first, *feed_batches)
    return F.when(F.col("batch_id").isin(feed_batches), F.col("batch_id")).otherwise(F.lit(first)).cast("long")


@dataclass(frozen=True)
class PastLoad:
    """A finished load: the batches whose rows it took, and the runs it stood for."""

    seq: int
    batches: list[int]
    feed_batches: list[int]
    #: The run that rows from before the feed went with.
    first: int | None
    policy: str
    by_batch: bool

    def run_key(self) -> Column | None:
        return run_key_for(self.feed_batches, self.first) if self.by_batch else None

    def run_batch(self) -> Column:
        """The feed batch whose run loaded a row."""
        return self.run_key() if self.by_batch else F.lit(self.first).cast("long")


def past_loads(store: FeedStore, gone: set[int] = frozenset()) -> list[PastLoad]:
    """All loads of a store in order, as they would have been without the batches in ``gone``."""
    found = []
    for seq in sorted({r.seq for r in store.entries() if r.kind == LOADED}):
        entries = [r for r in store.entries() if r.kind == LOADED and r.seq == seq]
        staged = [r for r in store.entries() if r.kind == STAGED and r.seq < seq and r.batch_id not in gone]
        known, taken = {r.batch_id for r in staged}, {r.batch_id for r in entries} - gone
        if entries[0].by_batch:
            first = min(known - {r.batch_id for r in store.entries() if r.kind == LOADED and r.seq < seq}, default=None)
        else:  # one run, that of the batch staged just before
            first = max(staged, key=lambda r: (r.seq, r.batch_id)).batch_id if staged else None
        found.append(PastLoad(seq, sorted(taken), sorted(taken & known), first, entries[0].policy, bool(entries[0].by_batch)))
    return found


def run_feed(
    store: FeedStore,
    files: DataFrame,
    lines: DataFrame,
    as_of=DEFAULT_AS_OF,
    policy: str = "overwrite",
    batch_ids: list[int] | None = None,
) -> LoadRun:
    """Stage every new feed batch and load, equal to one run per batch in ascending order."""
    new = new_feed_batches(store, files) if batch_ids is None else sorted(batch_ids)
    stage_batches(store, files, lines, new)
    return load_pending(store, as_of, policy, per_batch_runs=True)


def run_text_feed(store: FeedStore, folder: str, as_of=DEFAULT_AS_OF, policy: str = "overwrite") -> LoadRun:
    """Load a folder of delivered text files, one folder per batch and file (see :func:`read_feed_folder`).

    The files are parsed once, into the store's ``parsed`` folder.
    """
    files, lines = read_feed_folder(store.spark, folder)
    parsed = join_path(store.root, "parsed", store.new_attempt())
    for name, table in (("files", files), ("lines", lines)):
        table.write.parquet(join_path(parsed, name))
    return run_feed(store, *(store.spark.read.parquet(join_path(parsed, name)) for name in ("files", "lines")), as_of, policy)


def run_feed_per_batch(
    store: FeedStore, files: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF, policy: str = "overwrite"
) -> None:
    """The literal form: one stage-and-load run per new batch, in ascending order."""
    for batch in new_feed_batches(store, files):
        stage_batches(store, files, lines, [batch])
        load_pending(store, as_of, policy)


def batch_counts(store: FeedStore, files: DataFrame) -> DataFrame:
    """Per batch in staging or the feed: staged rows and routed country rows.

    Rows the base table already marked processed were routed by loads before
    this store existed; they count by the routing rule, as those loads applied it.
    """
    from feedwright.functions.countries import is_routable

    staged = store.staging().groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    routed = store.country_rows().select("batch_id")
    if store.base_staging is not None:
        earlier = store.base_staging.where(
            F.coalesce(F.col("processed"), F.lit(False)) & is_routable(F.col("country"))
        ).select("batch_id")
        routed = routed.unionByName(earlier)
    routed = routed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("routed_rows"))
    batches = store.staging().select("batch_id").unionByName(files.select("batch_id")).distinct()
    return (
        batches.join(staged, "batch_id", "left")
        .join(routed, "batch_id", "left")
        .na.fill({"staged_rows": 0, "routed_rows": 0})
        .select("batch_id", "staged_rows", "routed_rows")
    )


def ledger_report(store: FeedStore) -> DataFrame:
    """Per batch the store knows of: rows staged, whether it loaded, and in which load.

    ``staged_rows`` is NULL for batches staged before this store existed;
    ``snapshot`` names the summary snapshot the batch's load wrote.
    """
    ledger = store.ledger()
    staged = ledger.where(F.col("kind") == STAGED).groupBy("batch_id").agg(F.max("rows").alias("staged_rows"))
    loaded = (
        ledger.where(F.col("kind") == LOADED)
        .groupBy("batch_id")
        .agg(
            F.max_by("snapshot", "seq").alias("snapshot"),
            F.max_by("as_of", "seq").alias("as_of"),
            F.timestamp_micros(F.floor(F.max("seq") / 1000)).alias("loaded_at"),
            F.count(F.lit(1)).alias("loads"),
        )
    )
    return (
        staged.join(loaded, "batch_id", "full")
        .select(
            "batch_id",
            "staged_rows",
            F.col("snapshot").isNotNull().alias("loaded"),
            F.coalesce(F.col("loads"), F.lit(0)).alias("loads"),
            "loaded_at",
            "as_of",
            "snapshot",
        )
    )
