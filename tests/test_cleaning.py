"""Header checks, line shapes and the cleaning rules on a small invented feed."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from feedwright.operators import cleaning, headers, staging
from tests.conftest import HEADER, PLAIN_HEADER, feed, line

LOWER = HEADER.lower().replace("|h|", "|H|")
SWAPPED = HEADER.replace("Open_Date|Last_Consulted_Date", "Last_Consulted_Date|Open_Date")
EXTRA_NAME = HEADER + "|Notes"


@pytest.fixture(scope="module")
def small_feed(spark):
    files = [
        (1, 10, "in/a.txt", HEADER),
        (2, 10, "in/b.txt", PLAIN_HEADER),
        (3, 11, "in/c.txt", LOWER),
        (4, 11, "in/d.txt", HEADER),
        (5, 12, "in/e.txt", HEADER),
        (6, 13, "in/f.txt", None),
        (7, 14, "in/g.txt", SWAPPED),
        (8, 15, "in/h.txt", EXTRA_NAME),
    ]
    lines = [
        line(1, 2, "Rowan", "004217"),
        line(1, 3, "None", "004218"),
        line(1, 4, "Ada", "123456789012345678"),
        line(1, 5, "Ada", "1234567890123456789"),
        line(1, 6, "Bo", "42", open_date="2024022"),
        line(1, 7, '"Smith|Jones"', "43", dr='"Dr ""Q"""', vacc="NA", state="N/A"),
        line(1, 8, "Cy", "44", dob=None, active=None),
        line(1, 9, "   ", "45", last="invalid", dob="29022023xx"),
        line(1, 10, "Di", None, open_date="NULL"),
        line(2, 2, "Eve", "46", lead=None, marker=None),
        line(3, 2, "Fay", "47"),
        line(4, 2, "Gus", "48"),
        line(4, 3, "Hal", "49", extra="x"),
        line(7, 2, "Ivy", "50"),
        line(8, 2, "Jo", "51"),
    ]
    return feed(spark, files, lines)


def test_header_verdicts(spark, small_feed):
    files, _ = small_feed
    got = {r.file_id: (r.has_envelope, r.header_ok) for r in headers.validate_feed_headers(files).collect()}
    assert got == {
        1: (True, True),
        2: (False, True),
        3: (True, False),
        4: (True, True),
        5: (True, True),
        6: (False, False),
        7: (True, False),
        8: (True, False),
    }


def test_readable_files(spark, small_feed):
    status = {r.file_id: r.readable for r in headers.file_status(*small_feed).collect()}
    assert status == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False}


def test_malformed_lines(spark, small_feed):
    got = {(r.file_id, r.line_no): (r.cells, r.expected, r.is_long) for r in headers.malformed_lines(*small_feed).collect()}
    # A NULL cell counts as missing: line (1, 10) lacks its id cell.
    assert got == {(1, 8): (10, 12, False), (1, 10): (11, 12, False), (4, 3): (13, 12, True), (8, 2): (12, 13, False)}


def test_clean_records_and_types(spark, small_feed):
    rows = {(r.file_id, r.line_no): r for r in cleaning.clean_records(*small_feed).collect()}
    assert sorted(rows) == [(1, 2), (1, 4), (1, 7), (1, 8), (1, 9), (2, 2)]
    quoted = rows[(1, 7)]
    assert quoted.customer_name == "Smith|Jones" and quoted.dr_name == 'Dr "Q"'
    assert quoted.vaccination_id is None and quoted.state is None
    assert rows[(1, 2)].open_date == dt.date(2020, 1, 1) and rows[(1, 2)].dob == dt.date(1980, 1, 1)
    assert rows[(1, 8)].dob is None and rows[(1, 8)].is_active is None
    blank = rows[(1, 9)]
    assert blank.customer_name == "   " and blank.last_consulted_date is None and blank.dob is None
    assert rows[(1, 4)].customer_id == "123456789012345678"
    assert rows[(2, 2)].batch_id == 10


def test_rejects_first_reason_and_law(spark, small_feed):
    files, lines = small_feed
    rej = {(r.file_id, r.line_no): r.reason for r in cleaning.rejects(files, lines).collect()}
    assert rej == {
        (1, 3): "missing_mandatory",
        (1, 5): "id_too_long",
        (1, 6): "bad_open_date",
        (1, 10): "missing_mandatory",
        (3, 2): "unreadable_file",
        (4, 2): "unreadable_file",
        (4, 3): "unreadable_file",
        (7, 2): "unreadable_file",
        (8, 2): "unreadable_file",
    }
    clean = {(r.file_id, r.line_no) for r in cleaning.clean_records(files, lines).collect()}
    every = {(r.file_id, r.line_no) for r in lines.collect()}
    assert clean | set(rej) == every and not clean & set(rej)


def test_quality_by_file_adds_up(spark, small_feed):
    for r in cleaning.quality_by_file(*small_feed).collect():
        assert r.lines == r.clean_rows + r.unreadable_file + r.missing_mandatory + r.id_too_long + r.bad_open_date
    got = {r.file_id: (r.lines, r.clean_rows) for r in cleaning.quality_by_file(*small_feed).collect()}
    assert got[5] == (0, 0) and got[6] == (0, 0) and got[1] == (9, 5)


def test_width_check_per_batch(spark, small_feed):
    files, lines = small_feed
    status = headers.file_status(files, lines)
    blocks = staging.staging_blocks(cleaning.classify_lines(files, lines, status=status))
    got = {r.batch_id: (r.files, r.unreadable_files, r.clean_rows, r.stageable) for r in staging.verdict_from_blocks(status, blocks).collect()}
    assert got == {
        10: (2, 0, 6, True),
        11: (2, 2, 0, False),
        12: (1, 0, 0, True),
        13: (1, 1, 0, False),
        14: (1, 1, 0, False),
        15: (1, 1, 0, False),
    }


def test_over_wide_value_rejects_the_batch(spark):
    files, lines = feed(
        spark,
        [(1, 20), (2, 20), (3, 21)],
        [
            line(1, 2, "Ok", "1"),
            line(2, 2, "Wide", "2", state="ONTAR"),
            line(2, 3, "Wider", "3", state="ONTARI"),
            line(3, 2, "Pad", "4", state="ON    ", active="A  "),
        ],
    )
    status = headers.file_status(files, lines)
    blocks = staging.staging_blocks(cleaning.classify_lines(files, lines, status=status))
    got = {r.batch_id: (r.width_violations, r.stageable) for r in staging.verdict_from_blocks(status, blocks).collect()}
    assert got == {20: (1, False), 21: (0, True)}


def test_lines_are_cleaned_without_being_shuffled(spark, small_feed):
    """Also when the tables are too large for Spark to choose a broadcast by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (cleaning.clean_records(*small_feed), cleaning.rejects(*small_feed)):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin [file_id" in plan
            assert plan.count("SortMergeJoin") <= 1  # files with their widest line
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_code_for_cleaning_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM only interprets methods of more than 8,000 bytes."""
    _, lines = feed(spark, [(1, 10)], [line(1, 2, "Ann", "A1")])
    cleaning.typed_dates(cleaning.text_cells(lines)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_reconciliation_shuffles_no_lines(spark, tmp_path):
    """The verdict on a batch meets the batch's counts; joined with the lines, all of them would be shuffled."""
    from feedwright.jobs import batch_reconciliation

    files, lines = feed(spark, [(1, 10), (2, 11)], [line(1, 2, "Ann", "A1"), line(1, 3, None, "A2"), line(2, 2, "Bo", "B1", vacc="much too wide")])
    files.write.parquet(str(tmp_path / "feed_files.parquet"))
    lines.write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = batch_reconciliation(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [(10, 2, 1, 1, 1, 1, 0), (11, 1, 1, 0, 0, 0, 0)]
    plan = got._jdf.queryExecution().optimizedPlan().toString().splitlines()
    counted = next(n for n, row in enumerate(plan) if "Aggregate" in row and "AS lines#" in row)
    # Both joins on the batch stand above the step that counts the lines.
    assert len([row for row in plan[:counted] if re.search(r"Join LeftOuter, \(batch_id", row)]) == 2


def test_code_for_staging_a_line_is_short_enough_to_be_compiled(spark, small_feed, tmp_path, capsys):
    """The JVM runs methods of more than 8,000 bytes uncompiled, many times slower."""
    files, lines = small_feed
    lines.write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    status = headers.file_status(files, lines).select("file_id", "batch_id", "readable").limit(3)
    offsets = spark.range(1).select(*[F.col("id").alias(c) for c in ("batch_id", "file_id", staging.BLOCK, "_seq_off")])
    known = F.broadcast(files.select("file_id"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staging.line_blocks(lines.join(known, "file_id", "left_semi")).explain("codegen")
        staging.number_staged(cleaning.classify_lines(files, lines, status=status), F.broadcast(offsets), 0).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_plan_for_staging_equals_the_queries(spark, small_feed):
    files, lines = small_feed
    status = headers.file_status(files, lines)
    blocks = staging.staging_blocks(cleaning.classify_lines(files, lines, status=status))
    verdict = staging.verdict_from_blocks(status, blocks).collect()
    plan = staging.plan_staging(headers.header_facts(files).collect(), staging.line_blocks(lines).collect())
    assert plan.rejected == sorted(r.batch_id for r in verdict if not r.stageable)
    assert plan.clean_rows == {r.batch_id: r.clean_rows for r in verdict if r.stageable}
    assert plan.country_tables == {t for r in verdict if r.stageable for t in r.country_tables or []}
