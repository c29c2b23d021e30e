"""Staging rules: width checks per batch and dense arrival ids."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feedwright.config import BUSINESS_COLUMNS, COLUMN_WIDTHS, PADDED_COLUMNS
from feedwright.functions.cells import rtrim_spaces

STAGED_COLUMNS = ("id", "batch_id", "file_id", "line_no") + BUSINESS_COLUMNS

# Arrival ids are numbered per block of this many consecutive line numbers.
SEQUENCE_BLOCK = 100_000
BLOCK = "_seq_block"


def sequence_block(order_col: str, block_size: int = SEQUENCE_BLOCK) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_size))


def width_violation(widths=COLUMN_WIDTHS) -> Column:
    """True when any column is wider than declared once trailing spaces are removed."""
    checks = [F.coalesce(F.length(rtrim_spaces(F.col(c))) > n, F.lit(False)) for c, n in widths.items()]
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def batch_width_check(status: DataFrame, clean: DataFrame) -> DataFrame:
    """Per feed batch: files, unreadable files, clean rows, width violations, verdict.

    ``status`` is the per-file table of :func:`file_status`; both inputs are
    reduced to one row per batch before they meet.
    """
    per_files = status.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("readable")).alias("unreadable_files"),
    )
    per_rows = clean.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(width_violation()).alias("width_violations"),
    )
    return (
        per_files.join(per_rows, "batch_id", "left")
        .na.fill({"clean_rows": 0, "width_violations": 0})
        .withColumn(
            "stageable", (F.col("unreadable_files") == 0) & (F.col("width_violations") == 0)
        )
        .select("batch_id", "files", "unreadable_files", "clean_rows", "width_violations", "stageable")
    )


def trim_padded(df: DataFrame, columns=PADDED_COLUMNS) -> DataFrame:
    """Fixed-width codes lose trailing spaces; all spaces become ``''``, not NULL."""
    return df.withColumns({c: rtrim_spaces(F.col(c)) for c in columns})


def block_offsets(counts: DataFrame, lead: str, rest: list[str], block: str, count_col: str) -> DataFrame:
    """Exclusive running total of ``count_col`` over a per-block count table.

    ``counts`` holds one row per (lead, *rest, block). The running total is
    split by ``lead``; the per-lead totals (one row per lead value) get their
    own tiny running total, so no window ever sees the whole table in one task.
    """
    before_lead = Window.orderBy(lead).rowsBetween(Window.unboundedPreceding, -1)
    lead_offsets = (
        counts.groupBy(lead)
        .agg(F.sum(count_col).alias("_lead_n"))
        .select(lead, F.coalesce(F.sum("_lead_n").over(before_lead), F.lit(0)).alias("_lead_off"))
    )
    before_block = Window.partitionBy(lead).orderBy(*rest, block).rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(lead_offsets, lead).select(
        lead,
        *rest,
        block,
        (F.col("_lead_off") + F.coalesce(F.sum(count_col).over(before_block), F.lit(0))).alias("_seq_off"),
    )


def number_blocks(df: DataFrame, offsets: DataFrame, keys: list[str], order_col: str, start: int, name: str) -> DataFrame:
    """``start`` + block offset + position within the block (by ``order_col``)."""
    in_block = Window.partitionBy(*keys).orderBy(order_col)
    return (
        df.join(offsets, keys)
        .withColumn(name, (F.lit(start) + F.col("_seq_off") + F.row_number().over(in_block)).cast("long"))
        .drop("_seq_off")
    )


def dense_sequence(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    start: int,
    name: str = "id",
    block_size: int = SEQUENCE_BLOCK,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in (group_cols, order_col) order.

    ``order_col`` must be an integer unique within each group. Rows are cut
    into blocks of at most ``block_size`` consecutive ``order_col`` values, so
    no task ever ranks more than one block however large a group is; only the
    per-block counts (one row per block) get a running total.
    """
    lead, rest = group_cols[0], list(group_cols[1:])
    blocked = df.withColumn(BLOCK, sequence_block(order_col, block_size))
    keys = [lead, *rest, BLOCK]
    counts = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_seq_n"))
    offsets = block_offsets(counts, lead, rest, BLOCK, "_seq_n")
    return number_blocks(blocked, offsets, keys, order_col, start, name).drop(BLOCK)


def assign_arrival_ids(staged: DataFrame, max_staged_id: int) -> DataFrame:
    """Dense ids continuing the staging sequence in (batch_id, file_id, line_no) order."""
    return dense_sequence(staged, ["batch_id", "file_id"], "line_no", max_staged_id)


def staging_blocks(classified: DataFrame) -> DataFrame:
    """One aggregation over classified lines feeding both the verdict and the ids.

    Per (batch, file, block of line numbers): clean rows and clean rows that
    break a width. The result has one row per block, far smaller than the feed.
    """
    from feedwright.functions.countries import country_table

    clean = F.col("reason").isNull()
    return classified.groupBy("batch_id", "file_id", sequence_block("line_no").alias(BLOCK)).agg(
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & width_violation()).alias("width_violations"),
        F.collect_set(F.when(clean, country_table(F.col("country")))).alias("country_tables"),
    )


def line_blocks(lines: DataFrame) -> DataFrame:
    """One pass over raw lines: per (file, block of line numbers) what staging needs.

    ``max_cells`` decides the file's readability; ``clean_rows``,
    ``width_violations`` and ``country_tables`` count the lines that pass the
    record rules, as if the file were readable (the caller drops unreadable
    files at block level). Output has one row per block.
    """
    from feedwright.functions.countries import country_table
    from feedwright.operators.cleaning import reject_reason, text_cells
    from feedwright.operators.headers import line_width

    counted = lines.select(
        "file_id", "line_no", line_width().alias("_cells"), *BUSINESS_COLUMNS
    )
    # Worked out once per line; within the counts each of them would be worked out again.
    judged = text_cells(counted).select(
        "file_id",
        sequence_block("line_no").alias(BLOCK),
        "_cells",
        reject_reason(F.lit(True)).isNull().alias("_clean"),
        width_violation().alias("_wide"),
        country_table(F.col("country")).alias("_table"),
    )
    return judged.groupBy("file_id", BLOCK).agg(
        F.max("_cells").alias("max_cells"),
        F.count_if("_clean").alias("clean_rows"),
        F.count_if(F.col("_clean") & F.col("_wide")).alias("width_violations"),
        F.collect_set(F.when(F.col("_clean"), F.col("_table"))).alias("country_tables"),
    )


def readable_blocks(blocks: DataFrame, status: DataFrame) -> DataFrame:
    """Blocks of readable files, keyed by batch, in the layout of :func:`staging_blocks`."""
    return blocks.join(status.where("readable").select("file_id", "batch_id"), "file_id").select(
        "batch_id", "file_id", BLOCK, "clean_rows", "width_violations", "country_tables"
    )


def verdict_from_blocks(status: DataFrame, blocks: DataFrame) -> DataFrame:
    """:func:`batch_width_check` computed from the per-block counts."""
    per_files = status.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("readable")).alias("unreadable_files"),
    )
    per_rows = blocks.groupBy("batch_id").agg(
        F.sum("clean_rows").alias("clean_rows"),
        F.sum("width_violations").alias("width_violations"),
        F.array_distinct(F.flatten(F.collect_list("country_tables"))).alias("country_tables"),
    )
    return (
        per_files.join(per_rows, "batch_id", "left")
        .na.fill({"clean_rows": 0, "width_violations": 0})
        .withColumn("stageable", (F.col("unreadable_files") == 0) & (F.col("width_violations") == 0))
        .select(
            "batch_id", "files", "unreadable_files", "clean_rows", "width_violations", "stageable", "country_tables"
        )
    )


@dataclass
class StagingPlan:
    """What one pass over the lines of some batches says about staging them."""

    rejected: list[int] = field(default_factory=list)
    #: Clean rows of every batch that may be staged.
    clean_rows: dict[int, int] = field(default_factory=dict)
    country_tables: set[str] = field(default_factory=set)
    #: ``file_id, batch_id, readable`` of the files to stage.
    files: list[tuple[int, int, bool]] = field(default_factory=list)
    #: ``batch_id, file_id, block, rows before it`` in the order of arrival.
    offsets: list[tuple[int, int, int, int]] = field(default_factory=list)


def plan_staging(files: list[Row], blocks: list[Row]) -> StagingPlan:
    """Judge batches and place their blocks, from one row per file and one per block of lines.

    ``files`` has the verdict on each header (:func:`feedwright.operators.headers.header_facts`),
    ``blocks`` the rows of :func:`line_blocks`. The rules are those of :func:`verdict_from_blocks` and
    :func:`block_offsets`. A load needs the outcome before it can go on, and as queries
    these small steps would take longer than cleaning the lines of a small batch.
    """
    blocks_of: dict[int, list[Row]] = {}
    for block in blocks:
        blocks_of.setdefault(block.file_id, []).append(block)
    batches: dict[int, list[tuple[Row, list[Row]]]] = {}
    for file in files:
        batches.setdefault(file.batch_id, []).append((file, blocks_of.get(file.file_id, [])))
    plan, before = StagingPlan(), 0
    for batch, delivered in sorted(batches.items()):
        readable = all(file.header_ok and all(b.max_cells <= file.expected for b in own) for file, own in delivered)
        if not readable or any(b.width_violations for _, own in delivered for b in own):
            plan.rejected.append(batch)
            continue
        plan.files += [(file.file_id, batch, True) for file, _ in delivered]
        first = before
        counted = [b for _, own in delivered for b in own if b.clean_rows]
        for b in sorted(counted, key=lambda b: (b.file_id, b[BLOCK] is not None, b[BLOCK])):
            plan.offsets.append((batch, b.file_id, b[BLOCK], before))
            plan.country_tables.update(b.country_tables)
            before += b.clean_rows
        plan.clean_rows[batch] = before - first
    return plan


def number_staged(classified: DataFrame, offsets: DataFrame, max_staged_id: int) -> DataFrame:
    """Clean rows of the blocks in ``offsets``, trimmed, with arrival ids."""
    rows = classified.where(F.col("reason").isNull()).withColumn(BLOCK, sequence_block("line_no"))
    keys = ["batch_id", "file_id", BLOCK]
    # Trimmed last: the JVM does not compile the code that cleans a line if it gets any longer.
    return trim_padded(number_blocks(rows, offsets, keys, "line_no", max_staged_id, "id")).select(*STAGED_COLUMNS)


def stage_classified(classified: DataFrame, blocks: DataFrame, verdict: DataFrame, max_staged_id: int) -> DataFrame:
    """Staged rows from classified lines: clean rows of stageable batches, trimmed, with ids."""
    stageable = verdict.where("stageable").select("batch_id")
    counts = blocks.join(stageable, "batch_id", "left_semi").where(F.col("clean_rows") > 0)
    return number_staged(classified, block_offsets(counts, "batch_id", ["file_id"], BLOCK, "clean_rows"), max_staged_id)
