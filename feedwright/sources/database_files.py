"""Delimited files that a relational database can bulk-load, with a definition for each table.

Cells are separated by pipes and quoted where needed. A NULL is an empty cell and an
empty text a quoted one, as in the CSV format of common databases. Each export is a
version folder of its own, which counts once all of it is there.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedwright.plans.store import FeedStore
from feedwright.session import exists, join_path, list_dir

#: What an empty cell reads as before it becomes NULL; no other text may equal it.
_NULL = "\x00NULL\x00"
_FORMAT = {
    "sep": "|", "header": True, "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "date": "DATE", "boolean": "BOOLEAN", "string": "TEXT"}


def table_definition(name: str, schema: T.StructType) -> str:
    """The SQL statement that creates a table for the files, columns in their order."""
    columns = ", ".join(f"{f.name} {_SQL_TYPES[f.dataType.simpleString()]}" for f in schema)
    return f"CREATE TABLE {name} ({columns});"


def write_load_files(staging: DataFrame, country_rows: DataFrame, current: DataFrame, out_dir: str) -> str:
    """Write staging, every country table and the summary; returns the new version folder.

    Country tables are written in one pass, each into a folder of its own. The
    definitions come last: a version without them is not complete.
    """
    version = join_path(out_dir, FeedStore.new_attempt())
    tables = []
    for name, rows in (("staging", staging), ("current_country", current)):
        rows.write.options(nullValue="", **_FORMAT).csv(join_path(version, name))
        tables.append((name, name, rows.schema))
    country_rows.write.partitionBy("country_table").options(nullValue="", **_FORMAT).csv(join_path(version, "countries"))
    schema = country_rows.drop("country_table").schema
    for folder in list_dir(staging.sparkSession, join_path(version, "countries")):
        if folder.startswith("country_table="):
            tables.append((folder.removeprefix("country_table="), f"countries/{folder}", schema))
    definitions = [(name, folder, table_definition(name, schema), schema.json()) for name, folder, schema in tables]
    kind = "table_name string, folder string, definition string, schema string"
    staging.sparkSession.createDataFrame(definitions, kind).coalesce(1).write.json(join_path(version, "definitions"))
    return version


def read_load_files(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Every table of the newest complete export, by name."""
    done = [v for v in list_dir(spark, out_dir) if exists(spark, join_path(out_dir, v, "definitions", "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no complete export under {out_dir}")
    version = join_path(out_dir, max(done))
    reader = lambda schema: spark.read.schema(schema).options(nullValue=_NULL, emptyValue="", multiLine=True, **_FORMAT)
    return {
        r.table_name: reader(T.StructType.fromJson(json.loads(r.schema))).csv(join_path(version, r.folder))
        for r in spark.read.json(join_path(version, "definitions")).collect()
    }
