"""Stateful loads on an invented store: run order, replay, recovery, processed flags."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from feedwright.plans import load
from feedwright.plans.store import FeedStore
from tests.conftest import LOWER_HEADER, d, feed, line, staging

AS_OF = "2026-07-01"


def base_tables(spark):
    base = staging(
        spark,
        [
            (100, 1, "Old", "Y1", d("2020-01-01"), d("2021-01-01"), "V1   ", None, "S1   ", "USA  ", d("1980-01-01"), "A", True),
            (200, 2, "Yan", "Y1", d("2020-01-01"), d("2025-01-01"), "V1   ", None, "S1   ", "CAN  ", d("1980-01-01"), "A", False),
            (201, 2, "Zed", "Z1", d("2020-01-01"), d("2022-01-01"), None, None, None, "NYC  ", None, " ", False),
        ],
    )
    cur = spark.createDataFrame(
        [("Y1", "Old", "USA", d("2021-01-01")), ("W1", "Wu", "IND", d("2020-01-01"))],
        "customer_id string, customer_name string, country string, last_consulted_date date",
    )
    return base, cur


def feed_tables(spark):
    return feed(
        spark,
        [(1, 10), (2, 11, "in/bad.txt", LOWER_HEADER), (3, 12), (4, 12)],
        [
            line(1, 2, "Xi", "X1", last="20240501", country="AU"),
            line(1, 3, "Yan", "Y1", last="20240101", country="IND"),
            line(1, 4, "Xi", "X1", last="20240501", country="PHL"),
            line(2, 2, "Bad", "B1"),
            line(3, 2, "Xi", "X1", last="20230101", country=" DEU\t"),
            line(4, 2, "Vi", "V1", last=None, country="UK"),
        ],
    )


def fresh_store(spark, tmp_path, with_base=True):
    base, cur = base_tables(spark)
    root = str(tmp_path / f"store-{uuid.uuid4().hex[:6]}")
    return FeedStore(spark, root, base if with_base else None, cur)


def current_of(store):
    return {r.customer_id: (r.country, r.last_consulted_date) for r in store.current().collect()}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = fresh_store(spark, tmp_path_factory.mktemp("load"))
    files, lines = feed_tables(spark)
    load.run_feed(store, files, lines, AS_OF)
    return store


def test_runs_apply_in_batch_order(loaded):
    got = current_of(loaded)
    # Batch 12 runs after batch 10, so its older record overwrites (overwrite policy).
    assert got["X1"] == (" DEU\t", d("2023-01-01"))
    # Stored pending rows load with the first feed batch: the latest date wins there.
    assert got["Y1"] == ("CAN", d("2025-01-01"))
    assert got["Z1"] == ("NYC", d("2022-01-01"))
    assert got["W1"] == ("IND", d("2020-01-01"))
    assert "V1" not in got


def test_arrival_ids_and_rejected_batch(loaded):
    staged = {(r.file_id, r.line_no): (r.id, r.batch_id) for r in loaded.staged().collect()}
    assert staged == {(1, 2): (202, 10), (1, 3): (203, 10), (1, 4): (204, 10), (3, 2): (205, 12), (4, 2): (206, 12)}


def test_country_rows_and_processed(loaded):
    rows = {r.id: (r.country_table, r.country, r.age, r.days_since_last_consulted) for r in loaded.country_rows().collect()}
    assert rows[200] == ("table_canada", "CAN", 46, 546)
    assert rows[205][0:2] == ("table_germany", " DEU\t")
    assert rows[206] == ("table_united_kingdom", "UK", 46, None)
    assert 201 not in rows and 100 not in rows
    assert loaded.staging().where(~F.col("processed")).count() == 0


def test_sequential_runs_give_the_same_state(spark, tmp_path, loaded):
    store = fresh_store(spark, tmp_path)
    files, lines = feed_tables(spark)
    load.run_feed_per_batch(store, files, lines, AS_OF)
    assert current_of(store) == current_of(loaded)
    assert sorted(map(tuple, store.country_rows().collect())) == sorted(map(tuple, loaded.country_rows().collect()))


def test_replay_adds_nothing(spark, tmp_path):
    store = fresh_store(spark, tmp_path)
    files, lines = feed_tables(spark)
    load.run_feed(store, files, lines, AS_OF)
    before = sorted(map(tuple, load.batch_counts(store, files).collect()))
    snapshot = current_of(store)
    load.run_feed(store, files, lines, AS_OF)
    assert sorted(map(tuple, load.batch_counts(store, files).collect())) == before
    assert current_of(store) == snapshot
    assert dict((b, (s, r)) for b, s, r in before)[11] == (0, 0)


def test_resume_after_stop_routes_each_row_once(spark, tmp_path):
    store = fresh_store(spark, tmp_path)
    store.ensure_tables()
    stopped = load.LoadRun(store, AS_OF)
    stopped.write_summary()
    stopped.write_country_rows()
    assert store.staging().where(~F.col("processed")).count() == 2
    load.load_pending(store, AS_OF)
    ids = [r.id for r in store.country_rows().collect()]
    assert sorted(ids) == [200]
    assert current_of(store)["Y1"] == ("CAN", d("2025-01-01"))
    assert load.load_pending(store, AS_OF).batch_ids == []


def test_empty_feed_still_loads_pending_rows(spark, tmp_path):
    store = fresh_store(spark, tmp_path)
    files, lines = feed_tables(spark)
    load.run_feed(store, files.limit(0), lines.limit(0), AS_OF)
    assert current_of(store)["Y1"] == ("CAN", d("2025-01-01"))


def test_ledger_report(loaded):
    from feedwright.plans.load import ledger_report

    got = {r.batch_id: (r.staged_rows, r.loaded, r.loads) for r in ledger_report(loaded).collect()}
    assert got == {2: (None, True, 1), 10: (3, True, 1), 11: (0, False, 0), 12: (2, True, 1)}


def test_rejected_first_batch_still_loads_what_was_pending(spark, tmp_path):
    """The first batch has a line with a missing cell and one too many: it stages nothing, but its run loads."""
    files, lines = feed(
        spark, [(1, 10), (2, 11)],
        [line(1, 2, "Ann", "1", vacc=None, extra="x"), line(2, 2, "Ann", "1", last="20230101", country="CAN")],
    )
    base = staging(spark, [(1, 5, "Ann", "1", d("2020-01-01"), d("2024-06-01"), "VX1", "Doc", "ON", "IND", None, "A", False)])
    at_once, one_by_one = FeedStore(spark, str(tmp_path / "a"), base), FeedStore(spark, str(tmp_path / "b"), base)
    load.run_feed(at_once, files, lines, AS_OF)
    load.run_feed_per_batch(one_by_one, files, lines, AS_OF)
    assert [r.country for r in one_by_one.current().collect()] == ["CAN"]
    assert at_once.current().collect() == one_by_one.current().collect()


def test_files_written_do_not_grow_with_the_batches(spark, tmp_path):
    """Twelve batches of one line in one load: a file per table and task, not per batch."""
    many = range(1, 13)
    files, lines = feed(spark, [(n, n) for n in many], [line(n, 2, "Ann", f"A{n}", country="USA") for n in many])
    store = FeedStore(spark, str(tmp_path / "store"))
    load.run_feed(store, files.coalesce(1), lines.coalesce(1), AS_OF)
    assert {r.batch_id for r in store.country_table("table_united_states").collect()} == set(many)
    for folder in ("staging", "country_rows"):
        assert len(list((tmp_path / "store" / folder).rglob("*.parquet"))) <= spark.sparkContext.defaultParallelism


def test_a_load_reads_only_what_earlier_loads_left(spark, tmp_path):
    files, lines = feed_tables(spark)
    base, cur = base_tables(spark)
    store = FeedStore(spark, str(tmp_path / "store"), base, cur)
    first, *later = load.new_feed_batches(store, files)
    load.stage_batches(store, files, lines, [first])
    load.load_pending(store, AS_OF, per_batch_runs=True)
    assert store.pending_attempts() == [] and store.pending().isEmpty()
    load.stage_batches(store, files, lines, later)
    assert len(store.pending_attempts()) == 1
    run = load.LoadRun(store, AS_OF, per_batch_runs=True)
    assert sorted(map(tuple, run.pending.collect())) == sorted(map(tuple, store.staging().where("NOT processed").collect()))


def test_loads_of_new_batches_are_planned_alike(spark, tmp_path):
    """A plan that names the batches loaded before differs from load to load, so its code would be compiled each time."""
    store = fresh_store(spark, tmp_path)
    files, lines = feed_tables(spark)
    load.run_feed(store, files, lines, AS_OF, batch_ids=[10])
    load.stage_batches(store, files, lines, [12])
    run = load.LoadRun(store, AS_OF, per_batch_runs=True)
    assert run.batch_ids == [12] and run.pending.count() == 2
    plan = run.merged_summary()._jdf.queryExecution().optimizedPlan().toString()
    assert "10" not in [word.strip("(),") for word in plan.split()] and "batch_id" in plan
