"""The table store a feed load keeps its state in.

Layout under one root folder (any Hadoop file system):

``staging/attempt=A/``                         staged records
``country_rows/country_table=T/attempt=A/``    routed records; one folder per country table
``current_country/v=<id>/``                    immutable snapshots of the summary table
``ledger/``                                    one small Parquet file per finished step

Batches are a column, not folders: the number of files grows with the rows of a
load, not with the number of batches in it.

Nothing is ever deleted or overwritten. Every write goes to a fresh attempt
folder and becomes visible only once a ledger entry names that attempt, so an
interrupted write is ignored and a rerun adds a new attempt instead of
duplicating rows. The store may sit on top of base tables kept elsewhere (the
staging table and summary as earlier runs left them); they are read, never
written. Parquet has no in-place update, so the "processed" flag is derived: a
row is processed when its base flag says so or its batch has a ``loaded``
ledger entry. A withdrawn batch keeps its folders, which no reader looks at. The summary table is replaced by writing a new snapshot and then
naming it in the ledger, so a reader never sees a half-written table.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.config import BUSINESS_COLUMNS, COUNTRY_NAMES
from feedwright.operators.current import CURRENT_COLUMNS
from feedwright.session import exists, join_path, mkdirs, small_table

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("open_date", T.DateType()),
        T.StructField("last_consulted_date", T.DateType()),
        T.StructField("vaccination_id", T.StringType()),
        T.StructField("dr_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("is_active", T.StringType()),
        T.StructField("processed", T.BooleanType()),
    ]
)

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("last_consulted_date", T.DateType()),
    ]
)

COUNTRY_ROW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("country_table", T.StringType()),
    ]
    + [f for f in STAGING_SCHEMA.fields if f.name in BUSINESS_COLUMNS]
    + [T.StructField("age", T.IntegerType()), T.StructField("days_since_last_consulted", T.IntegerType())]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("policy", T.StringType()),
        T.StructField("by_batch", T.BooleanType()),
        T.StructField("country", T.StringType()),
    ]
)

ATTEMPT = T.StructField("attempt", T.StringType())

REPLACED_SCHEMA = "file_id long, batch_id long, file_path string, replaced_by long"

STAGED = "staged"
LOADED = "loaded"
#: A batch that staged nothing because of a file or value at fault.
REJECTED = "rejected"
#: A batch taken back out after it was loaded.
WITHDRAWN = "withdrawn"
#: Lines of a rejected batch that were staged after all.
SALVAGED = "salvaged"
#: A country whose table was created later and filled from all of staging.
OPENED = "opened"
#: All country tables written anew.
REBUILT = "rebuilt"
#: Batches with files that a later delivery under the same path replaced.
REPLACED = "replaced"
#: Changes of the summary made known to systems that hold a copy.
PUBLISHED = "published"
#: The summary replaced on its own.
MERGED = "merged"


class FeedStore:
    """Staging, country tables, summary snapshots and ledger under one root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_staging: DataFrame | None = None,
        base_current: DataFrame | None = None,
        countries: tuple[str, ...] | None = None,
    ):
        """``countries``: codes that get a table; all known ones by default. See :meth:`country_names`."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_staging = base_staging
        self.base_current = base_current
        self._countries = countries
        self._entries: list | None = None

    # -- paths -------------------------------------------------------------
    @property
    def staging_dir(self) -> str:
        return join_path(self.root, "staging")

    @property
    def country_dir(self) -> str:
        return join_path(self.root, "country_rows")

    @property
    def current_dir(self) -> str:
        return join_path(self.root, "current_country")

    @property
    def ledger_dir(self) -> str:
        return join_path(self.root, "ledger")

    def country_table_dir(self, table: str) -> str:
        return join_path(self.country_dir, f"country_table={table}")

    # -- creation (idempotent) ----------------------------------------------
    def ensure_tables(self) -> None:
        """Create the staging, country-row, summary and ledger folders when absent.

        Every read names its schema, so an empty folder is an empty table.
        """
        for path in (self.staging_dir, self.country_dir, self.current_dir, self.ledger_dir):
            mkdirs(self.spark, path)

    def ensure_country_tables(self, tables: list[str]) -> None:
        """Create the folder of each named country table; existing rows stay."""
        for table in tables:
            mkdirs(self.spark, self.country_table_dir(table))

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # -- ledger --------------------------------------------------------------
    def ledger(self) -> DataFrame:
        if not exists(self.spark, self.ledger_dir):
            return self._empty(LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_dir)

    def entries(self) -> list:
        """The ledger's rows, read once and refreshed after each append by this store.

        The ledger holds one row per batch and step, so it is small enough to
        keep on the driver; a store assumes it is the ledger's only writer.
        """
        if self._entries is None:
            self._entries = self.ledger().collect()
        return self._entries

    def batches(self, kind: str) -> set[int]:
        """Batch ids with a ledger entry of this kind."""
        return {r.batch_id for r in self.entries() if r.kind == kind}

    def country_names(self) -> dict[str, str]:
        """Codes and names of the countries that have a table, those opened later included."""
        if self._countries is None:
            return dict(COUNTRY_NAMES)
        opened = {r.country for r in self.entries() if r.kind == OPENED}
        return {code: name for code, name in COUNTRY_NAMES.items() if code in self._countries or code in opened}

    def record(
        self, kind: str, entries: list[tuple[int | None, int | None]], snapshot=None, as_of=None, attempt: str | None = None,
        policy: str | None = None, by_batch: bool | None = None, country: str | None = None,
    ) -> None:
        """Append one ledger file holding all entries of one finished step."""
        if not entries:
            return
        seq = time.time_ns()
        if isinstance(as_of, str):
            as_of = _dt.date.fromisoformat(as_of)
        rest = (snapshot, as_of, attempt, policy, by_batch, country)
        rows = [(seq, kind, *(None if n is None else int(n) for n in entry), *rest) for entry in entries]
        small_table(self.spark, rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.ledger_dir)
        self._entries = None

    @staticmethod
    def new_attempt() -> str:
        """A fresh attempt name; names sort in creation order."""
        return f"t{time.time_ns():020d}{uuid.uuid4().hex[:6]}"

    def committed(self, *kinds: str) -> list[str]:
        """Attempts named by ledger entries of these kinds (small: one per step)."""
        return sorted({r.attempt for r in self.entries() if r.kind in kinds and r.attempt is not None})

    def _country_rows(self, path: str, schema: T.StructType) -> DataFrame:
        """Country rows of all finished steps; the last rebuild stands for everything before it."""
        rebuilt = max((r for r in self.entries() if r.kind == REBUILT), key=lambda r: r.seq, default=None)
        since = [r for r in self.entries() if r.kind in (LOADED, OPENED) and (rebuilt is None or r.seq > rebuilt.seq)]
        attempts = sorted({r.attempt for r in since if r.attempt is not None} | ({rebuilt.attempt} if rebuilt else set()))
        rows = self._committed_rows(path, T.StructType([*schema.fields, ATTEMPT]), attempts)
        if rebuilt is not None:
            # The rebuild also took rows that were still pending; their own load replaces them.
            later = sorted({r.batch_id for r in since if r.kind == LOADED})
            rows = rows.where((F.col("attempt") != rebuilt.attempt) | ~F.col("batch_id").isin(later)) if later else rows
        if self.committed(REPLACED):
            replaced = self.staged(withdrawn=True).join(self.replaced_files(), "file_id", "left_semi")
            rows = rows.join(replaced.select("id"), "id", "left_anti")
        return rows.select(*schema.names)

    # -- reads ---------------------------------------------------------------
    def _committed_rows(self, path: str, schema: T.StructType, attempts: list[str], withdrawn: bool = False) -> DataFrame:
        if not attempts or not exists(self.spark, path):
            return self._empty(schema)
        full = schema if ATTEMPT.name in schema.names else T.StructType([*schema.fields, ATTEMPT])
        # The attempt is a partition column: the filter prunes folders, not rows.
        rows = self.spark.read.schema(full).parquet(path).where(F.col("attempt").isin(attempts))
        if not withdrawn:
            rows = self._without_withdrawn(rows)
        return rows.select(*schema.names)

    def _without_withdrawn(self, rows: DataFrame) -> DataFrame:
        gone = sorted(self.batches(WITHDRAWN))
        return rows.where(~F.col("batch_id").isin(gone)) if gone else rows

    def staged(self, withdrawn: bool = False, attempts: list[str] | None = None) -> DataFrame:
        """Rows this store staged (not the base table), from committed attempts only, or from some of them.

        With ``withdrawn`` also those of withdrawn batches and replaced files.
        """
        attempts = self.committed(STAGED, SALVAGED) if attempts is None else attempts
        rows = self._committed_rows(self.staging_dir, STAGING_SCHEMA, attempts, withdrawn)
        if withdrawn or not self.committed(REPLACED):
            return rows
        return rows.join(self.replaced_files(), "file_id", "left_anti").select(*STAGING_SCHEMA.names)

    def replaced_files(self, attempts: list[str] | None = None) -> DataFrame:
        """Files whose rows no longer count, with the delivery that replaced each; by default all the ledger names."""
        folders = [join_path(self.root, "replaced_files", a) for a in (self.committed(REPLACED) if attempts is None else attempts)]
        return self.spark.read.schema(REPLACED_SCHEMA).parquet(*folders) if folders else self._empty(REPLACED_SCHEMA)

    def pending_attempts(self) -> list[str]:
        """Attempts that may hold rows no load has taken yet."""
        loaded = self.batches(LOADED)
        return sorted({r.attempt for r in self.entries() if r.kind in (STAGED, SALVAGED) and r.rows != 0 and r.batch_id not in loaded})

    def pending(self, base: bool = True) -> DataFrame:
        """Staging rows that no load has taken yet; what earlier loads took is not read again.

        Without ``base`` only rows that this store staged.
        """
        return self.staging(self.pending_attempts(), base).where(~F.col("processed"))

    def staging(self, attempts: list[str] | None = None, base: bool = True) -> DataFrame:
        """The whole staging table, base rows first, with the derived processed flag.

        ``attempts`` limits the rows this store staged, ``base`` says whether to include the base table.
        """
        own = self.staged(attempts=attempts)
        from_base = base and self.base_staging is not None
        if from_base:
            base = self.base_staging.select(
                "id",
                "batch_id",
                F.lit(None).cast("long").alias("file_id"),
                F.lit(None).cast("long").alias("line_no"),
                *BUSINESS_COLUMNS,
                F.coalesce(F.col("processed"), F.lit(False)).alias("processed"),
            )
            own = base.unionByName(own)
        loaded = self.batches(LOADED)
        if attempts is not None and not from_base:
            # Naming only what can be there keeps the plan of one load like that of the next, so its code is compiled once.
            loaded &= {r.batch_id for r in self.entries() if r.kind in (STAGED, SALVAGED) and r.attempt in attempts}
        loaded = sorted(loaded)
        if loaded:
            own = own.withColumn("processed", F.col("processed") | F.col("batch_id").isin(loaded))
        return own

    def max_staged_id(self, exclude: list[int] | None = None) -> int:
        """Largest arrival id ever given out (0 for none), ignoring the ``exclude`` batches.

        Excluding the batches about to be (re)staged makes a repeated staging of
        an interrupted batch give the same ids again.
        """
        rows = self.staged(withdrawn=True).select("id", "batch_id")
        if self.base_staging is not None:
            rows = rows.unionByName(self.base_staging.select("id", "batch_id"))
        if exclude:
            rows = rows.where(~F.col("batch_id").isin(exclude))
        row = rows.agg(F.max("id").alias("m")).collect()[0]
        return int(row.m or 0)

    def snapshot_name(self, before: int | None = None) -> str | None:
        """The newest snapshot the ledger names, or the newest from before an entry's ``seq``."""
        named = [r for r in self.entries() if r.snapshot is not None and (before is None or r.seq < before)]
        return max(named, key=lambda r: r.seq).snapshot if named else None

    def current(self, before: int | None = None) -> DataFrame:
        """The summary table as the last finished step left it, or as it was before an entry's ``seq``."""
        name = self.snapshot_name(before)
        if name is not None:
            return self.spark.read.schema(CURRENT_SCHEMA).parquet(join_path(self.current_dir, name))
        if self.base_current is not None:
            return self.base_current.select(*CURRENT_COLUMNS)
        return self._empty(CURRENT_SCHEMA)

    def country_rows(self) -> DataFrame:
        """All country tables' rows from committed loads."""
        return self._country_rows(self.country_dir, COUNTRY_ROW_SCHEMA)

    def country_table(self, table: str) -> DataFrame:
        """One country table read on its own from its folder."""
        schema = T.StructType([f for f in COUNTRY_ROW_SCHEMA.fields if f.name != "country_table"])
        return self._country_rows(self.country_table_dir(table), schema)

    # -- writes --------------------------------------------------------------
    def write_staged(self, rows: DataFrame, attempt: str) -> None:
        """Write staged batches as a new attempt; visible once a ``staged`` entry names it."""
        rows.select(*STAGING_SCHEMA.names).write.parquet(join_path(self.staging_dir, f"attempt={attempt}"))

    def write_replaced_files(self, files: DataFrame, attempt: str) -> None:
        """Write the files that a step replaces; they count once a ``replaced`` entry names the attempt."""
        files.select("file_id", "batch_id", "file_path", "replaced_by").write.parquet(join_path(self.root, "replaced_files", attempt))

    def write_country_rows(self, rows: DataFrame, attempt: str) -> None:
        """Write routed rows per table as a new attempt; a rerun never adds rows.

        Rows become visible once a ``loaded`` entry names the attempt. Each task writes
        its own rows of every table, so nothing is shuffled and a large country is
        written by many tasks.
        """
        (
            rows.select(*COUNTRY_ROW_SCHEMA.names)
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("country_table", "attempt")
            .parquet(self.country_dir)
        )

    def write_snapshot(self, current: DataFrame) -> str:
        """Write a new summary snapshot; it becomes visible once a ledger entry names it."""
        name = f"v={time.time_ns()}-{uuid.uuid4().hex[:8]}"
        current.select(*CURRENT_COLUMNS).write.parquet(join_path(self.current_dir, name))
        return name
