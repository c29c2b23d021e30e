"""Pipe-delimited files: line positions across file splits, quoting, round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedwright.sources import text_feed
from tests.conftest import HEADER, PLAIN_HEADER


def write(path, header, body):
    path.write_text("\n".join([header, *body]) + "\n", encoding="utf-8")


def test_positions_survive_many_splits(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    body = [f"|D|Name {i}|{i:06d}|20200101|20240101|V1|Doc|ON|USA|01011980|A" for i in range(2, 4001)]
    write(folder / "big.txt", HEADER, body)
    write(folder / "small.txt", PLAIN_HEADER, ['"Q|R"|7|20200101||||||| ', "Solo|8|20200101|20240101"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        files, lines = text_feed.read_feed_text(spark, str(folder))
        got = {
            (r.file_path.rsplit("/", 1)[1], r.line_no): (r.customer_name, r.customer_id, r.lead, r.extra)
            for r in lines.collect()
        }
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 4001
    assert all(got[("big.txt", n)][:3] == (f"Name {n}", f"{n:06d}", "") for n in range(2, 4001))
    assert got[("small.txt", 2)] == ('"Q|R"', "7", None, None)
    assert got[("small.txt", 3)] == ("Solo", "8", None, None)
    headers = {r.file_path.rsplit("/", 1)[1]: r.header_line for r in files.collect()}
    assert headers == {"big.txt": HEADER, "small.txt": PLAIN_HEADER}


def test_reader_skips_unreadable_files_and_cleans_cells(spark, tmp_path):
    folder = tmp_path / "mixed"
    folder.mkdir()
    write(folder / "ok.txt", HEADER, ['|D|"A ""B"""|1|20200101|NA||||||', "|D|C|2|20200101|20240101|V|D|S|USA|01011980|A|extra"])
    write(folder / "good.txt", HEADER, ["|D|E|3|20200101|20240101|V|D|S|USA|01011980|A"])
    write(folder / "lower.txt", HEADER.lower(), ["|d|F|4|20200101|20240101|V|D|S|USA|01011980|A"])
    got = {(r.file_path.rsplit("/", 1)[1], r.line_no): r for r in text_feed.read_feed_files(spark, str(folder)).collect()}
    assert set(got) == {("good.txt", 2)}
    assert got[("good.txt", 2)].customer_name == "E"


def test_clean_files_round_trip(spark, tmp_path):
    clean = spark.createDataFrame(
        [
            (1, 2, "A|B", "01", dt.date(2020, 1, 2), None, ' "q" ', "Dr", "ON", "USA", None, "A"),
            (1, 3, "  padded  ", "02", dt.date(2020, 1, 3), dt.date(2024, 2, 29), None, None, None, None, None, None),
            (2, 5, "Ünïcode", "03", dt.date(2021, 5, 6), None, None, None, None, "AU", dt.date(1999, 9, 9), "I"),
        ],
        "file_id long, line_no long, customer_name string, customer_id string, open_date date, "
        "last_consulted_date date, vaccination_id string, dr_name string, state string, country string, dob date, "
        "is_active string",
    )
    out = str(tmp_path / "clean")
    text_feed.write_clean_feed(clean, out, spark.createDataFrame([(1,), (2,), (3,)], "file_id long"))
    back = {(r.file_id, r.row_no): r for r in text_feed.read_clean_feed(spark, out).collect()}
    assert set(back) == {(1, 1), (1, 2), (2, 1)}
    assert back[(1, 1)].customer_name == "A|B" and back[(1, 1)].vaccination_id == ' "q" '
    assert back[(1, 2)].customer_name == "  padded  " and back[(1, 2)].last_consulted_date == "2024-02-29"
    assert back[(2, 1)].customer_name == "Ünïcode" and back[(2, 1)].dob == "1999-09-09"
    header_only = spark.read.text(f"{text_feed.latest_version(spark, out)}/file_id=3").collect()
    assert [r.value for r in header_only][0].startswith("Customer_Name|Customer_Id")
    # A second write adds a newer version; readers see only that one.
    text_feed.write_clean_feed(clean.where("file_id = 2"), out)
    assert {(r.file_id, r.row_no) for r in text_feed.read_clean_feed(spark, out).collect()} == {(2, 1)}


def test_only_a_leading_quote_makes_a_quoted_cell(spark):
    """The lines are made up for the test."""
    lines = {
        'a|5" pipe|b': ["a", '5" pipe', "b"],
        '|D|"x|""y"""|z': ["", "D", '"x|""y"""', "z"],
        '"open|b"c|': ['"open', 'b"c', ""],
        "": [""],
        "||": ["", "", ""],
        '"a"b|c': ['"a"b', "c"],
    }
    rows = spark.createDataFrame([(t,) for t in lines], "line string").select("line", text_feed.split_cells(F.col("line")).alias("cells"))
    assert {r.line: r.cells for r in rows.collect()} == lines


def test_text_folder_loads_like_the_stored_feed(spark, tmp_path):
    """Batch 11 holds an empty file, which rejects it."""
    from feedwright.plans import load
    from feedwright.plans.store import FeedStore

    def put(batch, file, text):
        folder = tmp_path / "feed" / f"batch_id={batch}" / f"file_id={file}"
        folder.mkdir(parents=True)
        (folder / "delivery.txt").write_text(text, encoding="utf-8")

    put(10, 1, HEADER + '\n|D|Ann 5" Lee|01|20200101|20240101|V1|Doc|ON|USA|01011980|A\n\n|D|"Bo|b"|02|20200101|20240102|V1|Doc|ON|CAN\n')
    put(11, 2, PLAIN_HEADER + "\nCy|03|20200101|20240103|V1|Doc|ON|USA|01011980|A\n")
    put(11, 3, "")
    put(12, 4, PLAIN_HEADER + "\nDi|01|20200101|20230101|V1|Doc|ON|AU|01011980|A\n")
    store = FeedStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        load.run_text_feed(store, str(tmp_path / "feed"), "2026-07-01")
        staged = {(r.batch_id, r.file_id, r.line_no): (r.id, r.customer_name) for r in store.staged().collect()}
        assert staged == {(10, 1, 2): (1, 'Ann 5" Lee'), (10, 1, 4): (2, "Bo|b"), (12, 4, 2): (3, "Di")}
        assert {r.customer_id: r.country for r in store.current().collect()} == {"01": "AU", "02": "CAN"}


def test_lines_are_read_without_being_shuffled(spark, tmp_path):
    """Also when the files are too large for Spark to choose a broadcast by itself."""
    (tmp_path / "a.txt").write_text(HEADER + "\n|D|Ann|01|20200101|20240101|V1|Doc|ON|USA|01011980|A\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = text_feed.read_feed_files(spark, str(tmp_path / "a.txt"))
        assert [r.customer_id for r in records.collect()] == ["01"]
        plan = records._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("strategy=broadcast") >= 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
