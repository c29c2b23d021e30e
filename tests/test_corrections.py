"""Withdrawals, salvage, allow-lists, strict loads and rebuilds on invented stores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedwright.plans import changes, corrections, load
from feedwright.plans.store import FeedStore
from tests.conftest import LOWER_HEADER, feed, line
from tests.test_load import AS_OF, base_tables, current_of, feed_tables, fresh_store


@pytest.mark.parametrize("batch", [10, 11, 12])
def test_withdrawn_batch_leaves_no_trace(spark, tmp_path, batch):
    files, lines = feed_tables(spark)
    store, without = fresh_store(spark, tmp_path), fresh_store(spark, tmp_path)
    load.run_feed(store, files, lines, AS_OF)
    ids = {r.id for r in store.staged().where(F.col("batch_id") != batch).collect()}
    other = files.where(F.col("batch_id") != batch)
    load.run_feed(without, other, lines.join(other, "file_id", "left_semi"), AS_OF)
    for _ in range(2):
        corrections.withdraw_batch(store, batch)
        assert current_of(store) == current_of(without)
        assert {r.id for r in store.staged().collect()} == ids
        assert store.country_rows().where(F.col("batch_id") == batch).isEmpty()
    load.run_feed(store, files, lines, AS_OF)
    assert current_of(store) == current_of(without) and {r.id for r in store.staged().collect()} == ids
    assert store.max_staged_id() == 206  # ids of withdrawn rows are not given out again


def test_withdrawal_after_several_loads(spark, tmp_path):
    files, lines = feed_tables(spark)
    store, without = fresh_store(spark, tmp_path), fresh_store(spark, tmp_path)
    load.run_feed_per_batch(store, files, lines, AS_OF)
    corrections.withdraw_batch(store, 10)
    load.run_feed_per_batch(without, files.where("batch_id != 10"), lines.where("file_id != 1"), AS_OF)
    assert current_of(store) == current_of(without)
    with pytest.raises(ValueError):
        corrections.withdraw_batch(store, 99)


def test_salvage_splits_rejected_batches(spark, tmp_path):
    """The faults in these lines are made up for the test."""
    files, lines = feed(
        spark, [(1, 10), (2, 11), (3, 11, "in/lower.txt", LOWER_HEADER), (4, 12)],
        [
            line(1, 2, "Good", "1"), line(2, 2, "Ann", "2", state="ON   "), line(2, 3, "Bob", "3", extra=""), line(2, 4, None, "4"),
            line(2, 5, "Cy", "5" * 19), line(2, 6, "Di", "6", open_date="256"), line(2, 7, "Ed", "7", state="TOOLONG"),
            line(2, 8, "Flo", "8"), line(3, 2, "Gus", "9"), line(4, 2, "Hal", "10"),
        ],
    )
    store = fresh_store(spark, tmp_path)
    load.stage_batches(store, files, lines, [10, 11, 12])
    want = {
        (2, 2): "salvaged", (2, 3): "extra_cells", (2, 4): "missing_mandatory", (2, 5): "id_too_long", (2, 6): "bad_open_date",
        (2, 7): "too_wide", (2, 8): "salvaged", (3, 2): "wrong_header",
    }
    for _ in range(2):
        assert {(r.file_id, r.line_no): r.outcome for r in corrections.salvage_rejected(store, files, lines).collect()} == want
        staged = {(r.file_id, r.line_no): (r.id, r.state, r.processed) for r in store.staging().where("file_id IS NOT NULL").collect()}
        assert staged == {(1, 2): (202, "ON", False), (4, 2): (203, "ON", False), (2, 2): (204, "ON", False), (2, 8): (205, "ON", False)}


def test_country_opened_later_is_filled_once(spark, tmp_path):
    files, lines = feed_tables(spark)
    base, cur = base_tables(spark)
    store, everywhere = FeedStore(spark, str(tmp_path / "s"), base, cur, countries=("CAN", "AU")), fresh_store(spark, tmp_path)
    load.run_feed(store, files, lines, AS_OF)
    load.run_feed(everywhere, files, lines, AS_OF)
    assert current_of(store) == current_of(everywhere)
    assert {(r.id, r.country_table) for r in store.country_rows().collect()} == {(200, "table_canada"), (202, "table_australia")}
    for _ in range(2):
        corrections.open_country(store, "USA", AS_OF)
        rows = {(r.id, r.country_table) for r in store.country_rows().collect()}
        assert rows == {(200, "table_canada"), (202, "table_australia"), (100, "table_united_states")}
        assert store.country_rows().count() == 3
    assert [r.id for r in store.country_table("table_united_states").collect()] == [100]


def test_rebuild_replaces_earlier_rows(spark, tmp_path):
    files, lines = feed_tables(spark)
    store = fresh_store(spark, tmp_path)
    corrections.rebuild_country_tables(store, AS_OF)
    assert sorted(r.id for r in store.country_rows().collect()) == [100, 200]
    load.run_feed(store, files, lines, AS_OF)  # loads 200, which was pending at the rebuild
    after_load = sorted(r.id for r in store.country_rows().collect())
    assert after_load == [100, 200, 202, 203, 204, 205, 206]
    corrections.rebuild_country_tables(store, AS_OF)
    assert sorted(r.id for r in store.country_rows().collect()) == after_load


def test_strict_load_stops_at_the_first_bad_batch(spark, tmp_path):
    files, lines = feed_tables(spark)
    store, before = fresh_store(spark, tmp_path), fresh_store(spark, tmp_path)
    with pytest.raises(corrections.BadBatch, match="Invalid header in file 2") as stop:
        corrections.run_feed_strict(store, files, lines, AS_OF)
    load.run_feed(before, files.where("batch_id = 10"), lines.where("file_id = 1"), AS_OF)
    assert current_of(store) == current_of(before)
    report = corrections.strict_report(store, files, stop.value).orderBy("batch_id").collect()
    assert list(map(tuple, report)) == [(10, "loaded", 3, None, None), (11, "failed", 0, 2, "invalid_header"), (12, "not_run", 0, None, None)]
    fine = files.where("batch_id != 11")
    corrections.run_feed_strict(store, fine, lines, AS_OF)
    assert {r.status for r in corrections.strict_report(store, fine, None).collect()} == {"loaded"}


def test_second_withdrawal_keeps_the_first(spark, tmp_path):
    files, lines = feed_tables(spark)
    store, without = fresh_store(spark, tmp_path), fresh_store(spark, tmp_path)
    load.run_feed_per_batch(store, files, lines, AS_OF)
    for batch in (10, 12):
        corrections.withdraw_batch(store, batch)
    load.run_feed_per_batch(without, files.where("batch_id = 11"), lines.where("file_id = 2"), AS_OF)
    assert current_of(store) == current_of(without)


@pytest.mark.parametrize("run", [load.run_feed, load.run_feed_per_batch])
def test_last_delivery_replaces_earlier_ones(spark, tmp_path, run):
    files, lines = feed(
        spark,
        # The delivery in batch 12 is in lower case, so that batch is rejected and replaces nothing.
        [(1, 10, "in/a.txt"), (2, 10, "in/b.txt"), (3, 11, "in/a.txt"), (4, 12, "in/b.txt", LOWER_HEADER), (5, 13, "in/a.txt")],
        [
            line(1, 2, "Xi", "X1", country="AU"), line(1, 3, "Yan", "Y1", last="20260101", country="IND"), line(2, 2, "Bo", "B1", country="UK"),
            line(3, 2, "Xi", "X1", last="20230101", country="PHL"), line(4, 2, "Bo", "B1"), line(5, 2, "Vi", "V1", country="CAN"), line(5, 3, "Vi", "V1", country="CAN"),
        ],
    )
    store, without = fresh_store(spark, tmp_path), fresh_store(spark, tmp_path)
    run(store, files, lines, AS_OF)
    run(without, files, lines.where("file_id NOT IN (1, 3)"), AS_OF)
    for _ in range(2):
        corrections.replace_redelivered(store, files)
        assert current_of(store) == current_of(without)
        assert {(r.id, r.file_id) for r in store.staged().collect()} == {(204, 2), (206, 5), (207, 5)}
        assert sorted(r.id for r in store.country_rows().collect()) == [200, 204, 206, 207]
        assert {(r.file_id, r.replaced_by) for r in store.replaced_files().collect()} == {(1, 5), (3, 5)}
        run(store, files, lines, AS_OF)
    corrections.withdraw_batch(store, 10)
    assert "B1" not in current_of(store) and "V1" in current_of(store) and "X1" not in current_of(store)


@pytest.mark.parametrize("policy", ["overwrite", "newest"])
@pytest.mark.parametrize("run", [load.run_feed, load.run_feed_per_batch])
def test_published_changes_lead_to_the_summary(spark, tmp_path, run, policy):
    files, lines = feed_tables(spark)
    store = fresh_store(spark, tmp_path)
    copy = current_of(store)
    run(store, files, lines, AS_OF, policy)
    for _ in range(2):
        changes.publish_changes(store)
    rows = changes.published_changes(store).orderBy("batch_id", "customer_id").collect()
    assert len({(r.batch_id, r.customer_id) for r in rows}) == len(rows)
    for r in rows:
        assert (r.change == "new") == (r.customer_id not in copy) and r.old_country == copy.get(r.customer_id, (None,))[0]
        copy[r.customer_id] = (r.country, r.last_consulted_date)
    assert copy == current_of(store)
    want = {(10, "X1", "new"), (10, "Y1", "changed"), (10, "Z1", "new")} | ({(12, "X1", "changed")} if policy == "overwrite" else set())
    assert {(r.batch_id, r.customer_id, r.change) for r in rows} == want
