"""What each run of the load changes in the summary, published for systems that hold a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.cells import rtrim_spaces
from feedwright.operators.current import rankable
from feedwright.plans.load import PastLoad, past_loads
from feedwright.plans.store import PUBLISHED, FeedStore
from feedwright.session import exists, join_path

CHANGE_SCHEMA = (
    "customer_id string, change string, customer_name string, country string, last_consulted_date date, "
    "old_country string, batch_id long, attempt string"
)


def changes_dir(store: FeedStore) -> str:
    return join_path(store.root, "changes")


def summary_changes(stored: DataFrame, pending: DataFrame, load: PastLoad) -> DataFrame:
    """The rows of the summary that each run of a load changed, by the run's batch.

    Rows are reduced to one per customer and run first. A customer's states then
    follow each other, the stored row first.
    """
    seen = F.max(F.struct("last_consulted_date", "id", "customer_name", rtrim_spaces(F.col("country")).alias("country"))).alias("seen")
    runs = rankable(pending).groupBy("customer_id", load.run_batch().alias("batch_id")).agg(seen)
    values = ("customer_name", "country", "last_consulted_date")
    known = stored.select("customer_id", F.lit(None).cast("long").alias("batch_id"), *values)
    states = known.unionByName(runs.select("customer_id", "batch_id", *[F.col(f"seen.{c}").alias(c) for c in values]))
    in_order = Window.partitionBy("customer_id").orderBy(F.col("batch_id").asc_nulls_first())
    after = F.struct("last_consulted_date", "batch_id", *values[:2])
    if load.policy == "newest":  # the latest date so far stays; on a tie the later run wins
        after = F.max(after).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = states.select("customer_id", "batch_id", after.alias("after"))
    before = F.lag("after").over(in_order)
    steps = steps.withColumn("before", before).where("batch_id IS NOT NULL")
    equal = [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in values]
    changed = F.col("before").isNull() | ~(equal[0] & equal[1] & equal[2])
    return steps.where(changed).select(
        "batch_id", "customer_id", F.when(F.col("before").isNull(), "new").otherwise("changed").alias("change"),
        *[F.col(f"after.{c}").alias(c) for c in values], F.col("before.country").alias("old_country"),
    )


def publish_changes(store: FeedStore) -> None:
    """Publish the changes of all loads that finished since the last call, each once.

    The changes of a batch lie in a folder of their own and count once the ledger names
    them, so a stop leaves nothing half published. Applied in ascending ``batch_id``
    they turn a copy of the summary into the present one. Corrections such as a
    withdrawal are not published: a copy has to be taken anew after one.
    """
    published = max((r.seq for r in store.entries() if r.kind == PUBLISHED), default=0)
    loads = [load for load in past_loads(store) if load.seq > published]
    attempt = store.new_attempt()
    for load in loads:
        pending = store.staging().where(F.col("batch_id").isin(load.batches))
        changes = summary_changes(store.current(before=load.seq), pending, load)
        # Dealt by batch, or every task would write a file for each batch.
        changes = changes.withColumn("attempt", F.lit(attempt)).hint("rebalance", "batch_id")
        changes.write.mode("append").partitionBy("batch_id", "attempt").parquet(changes_dir(store))
    if loads:
        store.record(PUBLISHED, [(None, None)], attempt=attempt)


def published_changes(store: FeedStore) -> DataFrame:
    """All changes published so far; a filter on ``batch_id`` reads those of one run alone."""
    attempts = store.committed(PUBLISHED)
    columns = ["batch_id", "customer_id", "change", "customer_name", "country", "last_consulted_date", "old_country"]
    if not attempts or not exists(store.spark, changes_dir(store)):
        return store.spark.createDataFrame([], CHANGE_SCHEMA).select(*columns)
    rows = store.spark.read.schema(CHANGE_SCHEMA).parquet(changes_dir(store))
    return rows.where(F.col("attempt").isin(attempts)).select(*columns)
