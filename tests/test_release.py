"""Anonymous records, drift of codes and repaired headers on invented rows."""

from __future__ import annotations

import pytest

from feedwright.operators import repair
from feedwright.operators.drift import feed_drift
from feedwright.operators.headers import header_ok
from feedwright.operators.release import anonymous_records
from feedwright.sources.text_feed import read_feed_folder
from tests.conftest import HEADER, LOWER_HEADER, PLAIN_HEADER, feed, line


def test_records_lose_what_makes_them_stand_out(spark):
    row = lambda who, table, state, born: (who, table, state, born, "2024-05-01", "V1")
    rows = [
        row("a", "t1", "S1", "1981-01-01"), row("b", "t1", "S1", "1989-12-31"), row("b", "t1", "S1", "1985-01-01"),
        row("c", "t1", None, "1981-01-01"), row("d", "t1", "S3", "1982-01-01"),
        row("e", "t1", "S1", "1990-01-01"), row("f", "t1", "S1", None),
        # One person under two ids.
        row("g", "t2", "S1", "1981-01-01"), row("g2", "t2", "S1", "1981-01-01"),
    ]
    cols = "customer_id string, country_table string, state string, dob string, last_consulted_date string, vaccination_id string"
    table = spark.createDataFrame(rows, cols).selectExpr("* EXCEPT (dob, last_consulted_date)", "date(dob) AS dob", "date(last_consulted_date) AS last_consulted_date")
    clusters = spark.createDataFrame([(i, i[0]) for i in ("a", "b", "c", "d", "e", "f", "g", "g2")], "customer_id string, cluster_id string")
    got = sorted(map(tuple, anonymous_records(table, clusters, k=2).collect()), key=str)
    rest = (2024, "V1")
    assert got == sorted([("t1", "S1", 1980, *rest)] * 3 + [("t1", None, 1980, *rest)] * 2 + [("t1", None, None, *rest)] * 2, key=str)
    assert anonymous_records(table.limit(0), clusters).isEmpty()


def test_drift_compares_shares_of_values(spark):
    cols = "vaccination_id string, dr_name string, state string, country string, is_active string"
    past = spark.createDataFrame([("V1  ", "A", None, "USA", "A"), ("V1", "B", "", "USA", "A")], cols)
    rows = [(7, "V1", "A", "", "CAN", "A"), (7, "V1", "C", "", "CAN ", "A"), (8, "V1", "A", None, "USA", "I")]
    clean = spark.createDataFrame(rows, "batch_id long, " + cols)
    want = {
        (7, "vaccination_id"): (2, 0.0, 0), (7, "dr_name"): (2, 0.5, 1), (7, "state"): (2, 0.5, 0), (7, "country"): (2, 1.0, 2),
        (7, "is_active"): (2, 0.0, 0), (8, "vaccination_id"): (1, 0.0, 0), (8, "dr_name"): (1, 0.5, 0), (8, "state"): (1, 0.5, 0),
        (8, "country"): (1, 0.0, 0), (8, "is_active"): (1, 1.0, 1),
    }
    for often in (past, past.unionByName(past).unionByName(past)):
        assert {(r[0], r[1]): tuple(r)[2:] for r in feed_drift(clean, often).collect()} == want
    unknown = feed_drift(clean, past.limit(0)).collect()
    assert len(unknown) == 10 and all(r.distance is None and r.unseen_records == r.records for r in unknown)


@pytest.fixture
def wrong_headers(spark):
    names = PLAIN_HEADER.split("|")
    swapped = "|H|" + "|".join([names[1], names[0], *names[2:]])
    longer = "|".join(["Site", *names[:-1], " is_ACTIVE "])
    files = [
        (1, 5), (2, 5, "a", LOWER_HEADER), (3, 5, "b", swapped), (4, 6, "c", longer), (5, 6, "d", LOWER_HEADER),
        (6, 6, "e", HEADER.replace("State", "Country")), (7, 6, "f", None), (8, 6, "g", LOWER_HEADER),
    ]
    lines = [
        line(1, 2, "Fine", "1"), line(2, 2, '"Low|er"', "2", state=None, active=None), line(3, 2, "30", "Swap"), line(5, 2, "Wide", "5", extra="x"),
        # With a name before the others every cell stands one further on.
        line(4, 2, "north", "Ann", "40", "20200101", "20240101", "VX1", "Doc", "ON", "USA", "01011980", None, None, "A"), line(6, 2, "Two", "6"),
    ]
    files, lines = feed(spark, [f for f in files if f[-1] is not None], lines)
    empty = spark.createDataFrame([(7, 6, "f", None, None)], files.schema)
    return files.unionByName(empty), lines


def test_headers_are_repaired_where_names_allow(spark, tmp_path, wrong_headers):
    files, lines = wrong_headers
    plan = repair.plan_repairs(files, lines)
    assert {r.file_id: r.fault for r in plan.collect()} == {2: None, 3: None, 4: None, 5: "extra_cells", 6: "columns", 7: "no_header", 8: None}
    fixed = repair.repair_lines(lines, plan)
    got = {r.file_id: (r.customer_name, r.customer_id, r.state, r.dob, r.is_active) for r in fixed.collect()}
    assert got == {
        2: ('"Low|er"', "2", None, "01011980", None), 3: ("Swap", "30", "ON", "01011980", "A"), 4: ("Ann", "40", "ON", "01011980", "A"),
    }
    repair.write_repaired(fixed, plan, str(tmp_path / "out"))
    heads, again = read_feed_folder(spark, str(tmp_path / "out"))
    assert {r.file_id: r.ok for r in heads.select("file_id", header_ok(heads.header_line).alias("ok")).collect()} == {2: True, 3: True, 4: True, 8: True}
    assert {(r.file_id, r.line_no, r.customer_id, r.state) for r in again.collect()} == {(2, 2, "2", ""), (3, 2, "30", "ON"), (4, 2, "40", "ON")}
