"""Cleaning rules: every feed line becomes a typed clean record or a reject.

All rules are column expressions over one scan of ``feed_lines`` joined to a
per-file status table, which is broadcast: the line table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.config import BUSINESS_COLUMNS, MAX_ID_LENGTH, NULL_WORDS, REJECT_REASONS
from feedwright.functions.cells import null_word, unquote
from feedwright.functions.dates import dob_as_yyyymmdd, is_yyyymmdd, parse_yyyymmdd
from feedwright.operators.headers import file_status

CLEAN_COLUMNS = ("file_id", "line_no", "batch_id") + BUSINESS_COLUMNS


def text_cells(lines: DataFrame, null_words=NULL_WORDS) -> DataFrame:
    """The ten business cells as text: unquoted, null words as NULL, nothing else changed.

    In two steps, because a null word is looked up in the text that it returns: in one
    expression Spark would write the code for unquoting twice, and the JVM does not
    compile methods of that length.
    """
    def each(rows: DataFrame, rule) -> DataFrame:
        return rows.select(*[rule(F.col(c)).alias(c) if c in BUSINESS_COLUMNS else F.col(c) for c in rows.columns])

    return each(each(lines, unquote), lambda c: null_word(c, null_words))


def typed_dates(df: DataFrame) -> DataFrame:
    """Parse the three date columns (birth dates rearranged from ``ddMMyyyy`` first)."""
    return df.withColumns(
        {
            "open_date": parse_yyyymmdd(F.col("open_date")),
            "last_consulted_date": parse_yyyymmdd(F.col("last_consulted_date")),
            "dob": parse_yyyymmdd(dob_as_yyyymmdd(F.col("dob"))),
        }
    )


def reject_reason(readable: Column) -> Column:
    """First failing rule of a text-celled line, NULL for a clean line.

    Expects the text cells (before date parsing) under their business names.
    """
    missing = F.col("customer_name").isNull() | F.col("customer_id").isNull() | F.col("open_date").isNull()
    return (
        F.when(~readable, F.lit(REJECT_REASONS[0]))
        .when(missing, F.lit(REJECT_REASONS[1]))
        .when(F.length("customer_id") > MAX_ID_LENGTH, F.lit(REJECT_REASONS[2]))
        .when(~is_yyyymmdd(F.col("open_date")), F.lit(REJECT_REASONS[3]))
    )


def classify_lines(
    files: DataFrame, lines: DataFrame, null_words=NULL_WORDS, status: DataFrame | None = None
) -> DataFrame:
    """Every feed line with its file's batch, typed cells and reject reason.

    Columns: file_id, line_no, batch_id, readable, reason, the ten business
    columns (dates typed). ``reason`` is NULL exactly for clean records.
    ``status`` may pass a precomputed :func:`file_status` table.
    """
    status = (status if status is not None else file_status(files, lines)).select(
        "file_id", "batch_id", "readable"
    )
    cells = text_cells(lines.select("file_id", "line_no", *BUSINESS_COLUMNS), null_words)
    # One short row per file. Spark takes it to be as large as the lines it was derived from.
    joined = cells.join(F.broadcast(status), "file_id", "left").withColumn(
        "readable", F.coalesce(F.col("readable"), F.lit(False))
    )
    typed = {
        "open_date": parse_yyyymmdd(F.col("open_date")),
        "last_consulted_date": parse_yyyymmdd(F.col("last_consulted_date")),
        "dob": parse_yyyymmdd(dob_as_yyyymmdd(F.col("dob"))),
    }
    return joined.select(
        "file_id", "line_no", "batch_id", "readable", reject_reason(F.col("readable")).alias("reason"),
        *[typed.get(c, F.col(c)).alias(c) for c in BUSINESS_COLUMNS],
    )


def clean_records(files: DataFrame, lines: DataFrame, null_words=NULL_WORDS) -> DataFrame:
    """Typed records of readable files that pass the mandatory, id-length and date rules."""
    return classify_lines(files, lines, null_words).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejects(files: DataFrame, lines: DataFrame, null_words=NULL_WORDS) -> DataFrame:
    """Every line that does not become a clean record, with its first failing rule."""
    return (
        classify_lines(files, lines, null_words)
        .where(F.col("reason").isNotNull())
        .select("file_id", "line_no", "batch_id", "reason")
    )


def quality_by_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, clean records and rejected lines by reason."""
    classified = classify_lines(files, lines)
    counts = classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS],
    )
    zeros = {c: 0 for c in ("lines", "clean_rows") + REJECT_REASONS}
    return (
        files.select("file_id", "batch_id")
        .join(counts, "file_id", "left")
        .na.fill(zeros)
        .select("file_id", "batch_id", "lines", "clean_rows", *REJECT_REASONS)
    )


def unparseable_dates(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per readable file: date cells holding a value that does not parse."""
    status = file_status(files, lines).where("readable").select("file_id")
    cells = text_cells(lines.select("file_id", "open_date", "last_consulted_date", "dob")).join(
        F.broadcast(status), "file_id", "left_semi"
    )

    def bad(text: Column, parsed: Column) -> Column:
        return F.count_if(text.isNotNull() & parsed.isNull())

    return cells.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        bad(F.col("open_date"), parse_yyyymmdd(F.col("open_date"))).alias("bad_open_date"),
        bad(F.col("last_consulted_date"), parse_yyyymmdd(F.col("last_consulted_date"))).alias(
            "bad_last_consulted_date"
        ),
        bad(F.col("dob"), parse_yyyymmdd(dob_as_yyyymmdd(F.col("dob")))).alias("bad_dob"),
    )


def column_null_profile(clean: DataFrame) -> DataFrame:
    """Per batch and business column: clean records with that column NULL.

    One partial aggregation per batch, then the ten counters are unpivoted.
    """
    per_batch = clean.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in BUSINESS_COLUMNS],
    )
    return per_batch.unpivot(
        ["batch_id", "total_rows"], list(BUSINESS_COLUMNS), "column_name", "null_rows"
    ).select("batch_id", "column_name", "null_rows", "total_rows")


def distinct_countries_per_batch(clean: DataFrame) -> DataFrame:
    """Distinct country values (exact text, NULL its own value) per batch, with counts."""
    return clean.groupBy("batch_id", "country").agg(F.count(F.lit(1)).alias("rows"))


def implausible_dates(files: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean records whose dates contradict each other or the file's arrival day."""
    from feedwright.functions.dates import utc_date

    arrival = files.select("file_id", utc_date(F.col("received_at")).alias("arrival"))
    flagged = clean.join(arrival, "file_id", "left").select(
        "file_id",
        "line_no",
        F.coalesce(F.col("dob") > F.col("arrival"), F.lit(False)).alias("future_dob"),
        F.coalesce(F.col("last_consulted_date") > F.col("arrival"), F.lit(False)).alias("after_arrival"),
        F.coalesce(F.col("last_consulted_date") < F.col("open_date"), F.lit(False)).alias("before_open"),
    )
    return flagged.where(F.col("future_dob") | F.col("after_arrival") | F.col("before_open"))


def clean_text_records(records: DataFrame, null_words=NULL_WORDS) -> DataFrame:
    """Clean records from one trusted, readable source of ten text cells.

    For record sets that did not come through feed files (so there is no header
    or line shape to check): null words become NULL, then the mandatory-field,
    id-length and date rules apply. Extra columns (ids, batch) are kept.
    """
    cells = text_cells(records, null_words)
    return typed_dates(cells.where(reject_reason(F.lit(True)).isNull()))
