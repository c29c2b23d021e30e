"""Pipe-delimited feed files: read them into the line/cell model, write clean files.

Reading uses Spark's CSV source with an all-text schema, so quoting, doubled
quotes and splitting of large files are Spark's own. Each row's position in its
file is recovered without a per-file sort: rows of one file split keep their
scan order, so the position is the split's offset (a running total over the
per-split row counts, one row per split) plus the row's distance from the
split's first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.config import BUSINESS_COLUMNS, NULL_WORDS, REQUIRED_HEADER
from feedwright.session import find_files
from feedwright.sources.tables import FEED_LINE_COLUMNS


def _csv(spark: SparkSession, paths, header: bool, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", "|")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )


def with_positions(raw: DataFrame, name: str = "row_no") -> DataFrame:
    """Add the file path and the 1-based position of each row within its file.

    ``raw`` must come straight from a file scan (no shuffle in between). The
    offsets, one row per split, are broadcast.
    """
    scanned = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = scanned.groupBy("_path", "_split").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_split", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        scanned.join(F.broadcast(offsets), ["_path", "_split"])
        .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first") + 1)
        .withColumnRenamed("_path", "file_path")
        .drop("_split", "_mono", "_first", "_offset")
    )


#: A cell with the pipe before it. Only a cell that starts with a quote is quoted, up to a quote before a pipe or the end.
_CELL = r'\|("[^"]*+(?:""[^"]*+)*+"(?=\||\z)|[^|]*+)'


def split_cells(line: Column) -> Column:
    """The cells of a line exactly as written; pipes within quoted cells do not split."""
    return F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(_CELL), F.lit(1))


def read_feed_text(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Read feed files into the delivered-feed model, cells exactly as written.

    Returns ``(files, lines)``: ``files`` has one row per non-empty file
    (``file_path``, ``header_line`` verbatim); ``lines`` has one row per data
    line (``file_path``, ``line_no`` with the header as line 1, ``lead``,
    ``marker``, the ten named cells, ``extra``) in the layout of the stored
    feed tables. A header that starts with an empty cell, an ``H`` or both
    announces these envelope cells for all lines. Cells a line does not have are
    NULL.
    """
    rows = with_positions(spark.read.option("lineSep", "\n").text(paths), "line_no")
    head = rows.where(F.col("line_no") == 1).select("file_path", F.col("value").alias("header_line"))
    has_lead = F.col("header_line").startswith("|")
    has_marker = F.split(F.col("header_line"), r"\|", -1)[has_lead.cast("int")] == "H"
    envelope = head.select("file_path", has_lead.cast("int").alias("_lead"), F.coalesce(has_marker, F.lit(False)).cast("int").alias("_marker"))
    data = rows.where(F.col("line_no") > 1).withColumn("_cells", split_cells(F.col("value"))).join(F.broadcast(envelope), "file_path")
    first = F.col("_lead") + F.col("_marker")
    beyond = first + len(BUSINESS_COLUMNS)
    rest = F.slice("_cells", beyond + 1, F.greatest(F.size("_cells") - beyond, F.lit(1)))
    lines = data.select(
        "file_path",
        "line_no",
        F.when(F.col("_lead") == 1, F.get("_cells", F.lit(0))).alias("lead"),
        F.when(F.col("_marker") == 1, F.get("_cells", F.col("_lead"))).alias("marker"),
        *[F.get("_cells", first + i).alias(name) for i, name in enumerate(BUSINESS_COLUMNS)],
        F.when(F.size("_cells") > beyond, F.array_join(rest, "|")).alias("extra"),
    )
    return head, lines


def landed_files(spark: SparkSession, folder: str) -> dict[int, tuple[str, float, int]]:
    """Path, time of arrival and size of every text file below ``batch_id=<id>/file_id=<id>/``, by file id."""
    found = find_files(spark, f"{folder.rstrip('/')}/batch_id=*/file_id=*/*")
    # Spark's file sources leave out empty files and names that start like these.
    return {int(f[0].rsplit("file_id=", 1)[1].split("/")[0]): f for f in found if not f[0].rsplit("/", 1)[1].startswith(("_", "."))}


def read_feed_folder(
    spark: SparkSession, folder: str, file_ids: set[int] | None = None, landed: dict[int, tuple[str, float, int]] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The ``feed_files`` and ``feed_lines`` tables of the text files in a folder, or of some of them.

    Empty files are listed too, without a header. Times of arrival are those of the files.
    ``landed`` may pass what :func:`landed_files` has just found.
    """
    ids = [F.regexp_extract("file_path", rf"{name}=(-?[0-9]+)", 1).cast("long").alias(name) for name in ("file_id", "batch_id")]
    chosen = [f for i, f in (landed_files(spark, folder) if landed is None else landed).items() if file_ids is None or i in file_ids]
    listed = spark.createDataFrame(chosen, "file_path string, changed double, size long")
    listed = listed.select(*ids, "file_path", F.timestamp_seconds("changed").alias("received_at"))
    filled = [path for path, _, size in chosen if size]
    if not filled:
        lines = spark.createDataFrame([], ", ".join(f"{c} {'long' if c in ('file_id', 'line_no') else 'string'}" for c in FEED_LINE_COLUMNS))
        return listed.withColumn("header_line", F.lit(None).cast("string")), lines
    heads, lines = read_feed_text(spark, filled)
    files = listed.join(heads.select(ids[0], "header_line"), "file_id", "left")
    return files, lines.select(ids[0], *[c for c in lines.columns if c != "file_path"])


def read_feed_files(spark: SparkSession, paths, null_words=NULL_WORDS) -> DataFrame:
    """Records of readable feed files: ten text cells, null words as NULL, envelope dropped.

    A file is read when its header names the ten required columns in order
    (after an optional empty cell and ``H`` marker) and none of its lines has
    more cells than the header. Quoted cells are unwrapped (doubled quotes
    halved); lines keep their file path and line number.
    """
    from feedwright.operators.cleaning import text_cells
    from feedwright.operators.headers import file_status

    files, lines = read_feed_text(spark, paths)
    files = files.select(
        F.col("file_path").alias("file_id"),
        F.lit(0).cast("long").alias("batch_id"),
        "file_path",
        F.lit(None).cast("timestamp").alias("received_at"),
        "header_line",
    )
    keyed = lines.withColumn("file_id", F.col("file_path"))
    readable = file_status(files, keyed).where("readable").select("file_path")
    records = keyed.join(F.broadcast(readable), "file_path", "left_semi").select("file_path", "line_no", *BUSINESS_COLUMNS)
    return text_cells(records, null_words)


def write_clean_feed(clean: DataFrame, out_dir: str, readable_files: DataFrame | None = None) -> str:
    """Write each feed file's clean rows as one pipe-delimited file with a header.

    Output goes to a new version folder ``out_dir/v=<version>/file_id=<id>/``,
    one part file per feed file, rows in line order, dates as ``yyyy-MM-dd``,
    NULL as an empty cell and cells with a pipe or a quote quoted. All rows of
    a file pass through one writer task, since the file is the unit of output.
    ``readable_files`` (a ``file_id`` column) adds header-only files for files
    without clean rows. The newest complete version supersedes earlier ones
    (see :func:`latest_version`); nothing earlier is deleted. Returns the
    version folder.
    """
    import time

    out_dir = f"{out_dir.rstrip('/')}/v={time.time_ns():020d}"
    header = list(REQUIRED_HEADER)
    body = clean.select(
        "file_id", "line_no", *[F.col(c).alias(h) for c, h in zip(BUSINESS_COLUMNS, header)]
    )
    (
        body.repartition("file_id")
        .sortWithinPartitions("file_id", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id")
        .option("sep", "|")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )
    if readable_files is not None:
        spark = clean.sparkSession
        empty = readable_files.join(clean.select("file_id").distinct(), "file_id", "left_anti")
        for row in empty.collect():
            spark.createDataFrame([], T.StructType([T.StructField(h, T.StringType()) for h in header])).coalesce(
                1
            ).write.option("sep", "|").option("header", True).csv(f"{out_dir}/file_id={row.file_id}")
    return out_dir


def latest_version(spark: SparkSession, out_dir: str) -> str:
    """The newest version folder under ``out_dir`` whose main write completed."""
    from feedwright.session import exists, join_path, list_dir

    done = [v for v in list_dir(spark, out_dir) if v.startswith("v=") and exists(spark, join_path(out_dir, v, "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no complete clean-feed output under {out_dir}")
    return join_path(out_dir, max(done))


def read_clean_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the newest version written by :func:`write_clean_feed` under ``out_dir``.

    Every cell is text, empty cells NULL; ``row_no`` is the 1-based position of
    the row in its file (header excluded).
    """
    out_dir = latest_version(spark, out_dir)
    schema = T.StructType([T.StructField(h, T.StringType()) for h in REQUIRED_HEADER])
    rows = with_positions(_csv(spark, f"{out_dir}/file_id=*", True, schema), "row_no")
    return rows.select(
        F.regexp_extract("file_path", r"file_id=(-?[0-9]+)", 1).cast("long").alias("file_id"),
        "row_no",
        *[F.col(h).alias(c) for h, c in zip(REQUIRED_HEADER, BUSINESS_COLUMNS)],
    )
