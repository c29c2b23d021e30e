"""The audit finds exactly the records that were damaged on purpose for the test."""

from pyspark.sql import functions as F

from feedwright.llm import fixity


def test_damage_is_located(spark):
    rows = [(f"a{i % 3}", i * 300_000, bytes([i]) * 20) for i in range(90)] + [("a0", 5, None)]
    table = spark.createDataFrame(rows, "archive string, offset long, record binary")
    ours = fixity.hash_tree(table)
    assert fixity.damaged_records(ours, fixity.hash_tree(table)).isEmpty()
    spoilt = table.where("offset != 600000").withColumn("record", F.when(F.col("offset") == 900_000, b"?").otherwise(F.col("record")))
    extra = spark.createDataFrame([("a1", 7, b"new")], table.schema)
    found = fixity.damaged_records(ours, fixity.hash_tree(spoilt.unionByName(extra))).collect()
    assert sorted(map(tuple, found)) == [("a0", 900_000, "altered"), ("a1", 7, "unexpected"), ("a2", 600_000, "missing")]


def test_moved_records_are_intact(spark):
    """The records are made up, and damaged on purpose for the test."""
    records = [b"same" * 50_000 if i % 5 == 0 else bytes([i]) * (70_000 + 997 * i) for i in range(60)]
    damage = {3: "altered", 11: "missing", 12: "altered", 30: "missing", 41: "altered", 42: "missing", 59: "missing"}
    tables, offsets = [], []
    for damaged in (False, True):
        rows, end = [], 0
        for i, record in enumerate(records):
            if not damaged:
                offsets.append(end)
            elif i in damage:
                record = record[:-1] + b"?" if damage[i] == "altered" else b""
            if record:
                rows.append(("a", end, record))
            end += len(record)
        tables.append(fixity.hash_tree(spark.createDataFrame(rows, "archive string, offset long, record binary")))
    found = fixity.damaged_records(*tables).collect()
    assert sorted(map(tuple, found)) == [("a", offsets[i], kind) for i, kind in damage.items()]


def test_damage_without_archive_or_offset(spark):
    """The records are made up, and damaged on purpose for the test."""
    schema = "archive string, offset long, record binary"
    ours = [(None, 5_000_000, b"a"), (None, 7, b"b"), ("x", None, b"c"), ("x", 3, b"d"), ("y", None, b"e"), (None, None, b"f")]
    theirs = [(None, 5_000_000, b"?"), (None, 7, b"b"), ("x", None, b"?"), ("x", 3, b"d"), (None, None, b"f")]
    found = fixity.damaged_records(*(fixity.hash_tree(spark.createDataFrame(rows, schema)) for rows in (ours, theirs))).collect()
    assert set(map(tuple, found)) == {(None, 5_000_000, "altered"), ("x", None, "altered"), ("y", None, "missing")} and len(found) == 3


def test_empty_archives(spark):
    none = fixity.hash_tree(spark.createDataFrame([], "archive string, offset long, record binary"))
    assert fixity.damaged_records(none, none).isEmpty()
