"""Plain-SQL statements of the feed-level jobs, for cross-checking with another engine.

Each constant is one self-contained ``SELECT`` over tables named ``feed_files``
and ``feed_lines`` (DuckDB dialect). They restate the rules of
:mod:`feedwright.operators.cleaning`, :mod:`~feedwright.operators.headers`,
:mod:`~feedwright.operators.staging` and :mod:`~feedwright.operators.deliveries`
row by row, so tests can compare the Spark jobs against an independent engine.
"""

from __future__ import annotations

from feedwright.config import (
    BUSINESS_COLUMNS,
    COLUMN_WIDTHS,
    COUNTRY_NAMES,
    MAX_ID_LENGTH,
    NULL_WORDS,
    PADDED_COLUMNS,
    REQUIRED_HEADER,
    TABLE_PREFIX,
)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def cell_sql(c: str) -> str:
    """Unquote a wrapped cell, then NULL for a null word."""
    unq = (
        f"CASE WHEN length({c}) >= 2 AND {c} LIKE '\"%\"' "
        f"THEN replace(substring({c}, 2, length({c}) - 2), '\"\"', '\"') ELSE {c} END"
    )
    words = ", ".join(_q(w) for w in NULL_WORDS)
    return f"CASE WHEN ({unq}) IN ({words}) THEN NULL ELSE ({unq}) END"


def date_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"


def dob_sql(x: str) -> str:
    return date_sql(f"(substring({x}, 5, 4) || substring({x}, 3, 2) || substring({x}, 1, 2))")


def rtrim_sql(x: str) -> str:
    return f"regexp_replace({x}, ' +$', '')"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def country_table_sql(x: str) -> str:
    whens = " ".join(
        f"WHEN {_q(code)} THEN {_q((TABLE_PREFIX + name).lower())}" for code, name in COUNTRY_NAMES.items()
    )
    return f"(CASE {strip_sql(x)} {whens} END)"


def country_name_sql(x: str) -> str:
    whens = " ".join(f"WHEN {_q(code)} THEN {_q(name)}" for code, name in COUNTRY_NAMES.items())
    return f"coalesce(CASE {strip_sql(x)} {whens} END, 'Unknown Country')"


def width_violation_sql() -> str:
    return " OR ".join(f"coalesce(length({rtrim_sql(c)}) > {n}, false)" for c, n in COLUMN_WIDTHS.items())


_HEADER_LIST = "[" + ", ".join(_q(h) for h in REQUIRED_HEADER) + "]"
_CELLS = (
    "lead",
    "marker",
    "customer_name",
    "customer_id",
    "open_date",
    "last_consulted_date",
    "vaccination_id",
    "dr_name",
    "state",
    "country",
    "dob",
    "is_active",
)
_CELL_COUNT = (
    " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _CELLS)
    + " + CASE WHEN extra IS NOT NULL THEN len(string_split(extra, '|')) ELSE 0 END"
)

# Per-file status and every line classified (text cells, reason) -- shared prefix.
_STATUS_CTES = f"""
hs AS (
  SELECT file_id, batch_id, file_path, received_at, header_line, string_split(header_line, '|') AS hc
  FROM feed_files
),
h1 AS (SELECT *, CASE WHEN hc[1] = '' THEN hc[2:] ELSE hc END AS c1 FROM hs),
h2 AS (SELECT *, CASE WHEN c1[1] = 'H' THEN c1[2:] ELSE c1 END AS c2 FROM h1),
lc AS (SELECT file_id, max(CASE WHEN extra IS NOT NULL THEN 1000000 ELSE {_CELL_COUNT} END) AS max_cells FROM feed_lines GROUP BY file_id),
st AS (
  SELECT h2.file_id, h2.batch_id, h2.file_path, h2.received_at, h2.header_line,
         coalesce(h2.c2 = {_HEADER_LIST}, false) AS header_ok,
         coalesce(h2.c2 = {_HEADER_LIST}, false) AND coalesce(lc.max_cells <= len(h2.hc), true) AS readable
  FROM h2 LEFT JOIN lc USING (file_id)
)"""

_TEXT_CELLS = ",\n    ".join(f"{cell_sql('l.' + c)} AS {c}" for c in BUSINESS_COLUMNS)

CLASSIFY_CTES = (
    _STATUS_CTES
    + f""",
tc AS (
  SELECT l.file_id, l.line_no, st.batch_id, coalesce(st.readable, false) AS readable,
    {_TEXT_CELLS}
  FROM feed_lines l LEFT JOIN st USING (file_id)
),
cr AS (
  SELECT *,
    CASE WHEN NOT readable THEN 'unreadable_file'
         WHEN customer_name IS NULL OR customer_id IS NULL OR open_date IS NULL THEN 'missing_mandatory'
         WHEN length(customer_id) > {MAX_ID_LENGTH} THEN 'id_too_long'
         WHEN {date_sql('open_date')} IS NULL THEN 'bad_open_date' END AS reason
  FROM tc
),
clean AS (
  SELECT file_id, line_no, batch_id, customer_name, customer_id,
         {date_sql('open_date')} AS open_date,
         {date_sql('last_consulted_date')} AS last_consulted_date,
         vaccination_id, dr_name, state, country,
         {dob_sql('dob')} AS dob,
         is_active
  FROM cr WHERE reason IS NULL
)"""
)

STAGE_CTES = (
    CLASSIFY_CTES
    + f""",
wf AS (SELECT batch_id, count(*) AS files, count(*) FILTER (WHERE NOT readable) AS unreadable_files FROM st GROUP BY batch_id),
wr AS (
  SELECT batch_id, count(*) AS clean_rows, count(*) FILTER (WHERE {width_violation_sql()}) AS width_violations
  FROM clean GROUP BY batch_id
),
verdict AS (
  SELECT wf.batch_id, wf.files, wf.unreadable_files, coalesce(wr.clean_rows, 0) AS clean_rows,
         coalesce(wr.width_violations, 0) AS width_violations,
         wf.unreadable_files = 0 AND coalesce(wr.width_violations, 0) = 0 AS stageable
  FROM wf LEFT JOIN wr USING (batch_id)
),
staged AS (
  SELECT CAST((SELECT coalesce(max(id), 0) FROM staging_rows)
              + row_number() OVER (ORDER BY batch_id, file_id, line_no) AS BIGINT) AS id,
         batch_id, file_id, line_no, customer_name, customer_id, open_date, last_consulted_date,
         {rtrim_sql('vaccination_id')} AS vaccination_id, dr_name, {rtrim_sql('state')} AS state,
         {rtrim_sql('country')} AS country, dob, {rtrim_sql('is_active')} AS is_active
  FROM clean WHERE batch_id IN (SELECT batch_id FROM verdict WHERE stageable)
)"""
)

VALIDATE_FEED_HEADERS = (
    "WITH"
    + _STATUS_CTES
    + """
SELECT file_id, batch_id,
       coalesce(hc[1] = '' AND hc[2] = 'H', false) AS has_envelope,
       coalesce(c2 = """
    + _HEADER_LIST
    + """, false) AS header_ok
FROM h2"""
)

CLEAN_FEED_RECORDS = "WITH" + CLASSIFY_CTES + "\nSELECT * FROM clean"

FEED_REJECTS = (
    "WITH" + CLASSIFY_CTES + "\nSELECT file_id, line_no, batch_id, reason FROM cr WHERE reason IS NOT NULL"
)

FEED_QUALITY_BY_FILE = (
    "WITH"
    + CLASSIFY_CTES
    + """
SELECT f.file_id, f.batch_id,
  count(cr.line_no) AS lines,
  count(cr.line_no) FILTER (WHERE cr.reason IS NULL) AS clean_rows,
  count(*) FILTER (WHERE cr.reason = 'unreadable_file') AS unreadable_file,
  count(*) FILTER (WHERE cr.reason = 'missing_mandatory') AS missing_mandatory,
  count(*) FILTER (WHERE cr.reason = 'id_too_long') AS id_too_long,
  count(*) FILTER (WHERE cr.reason = 'bad_open_date') AS bad_open_date
FROM feed_files f LEFT JOIN cr USING (file_id)
GROUP BY f.file_id, f.batch_id"""
)

MALFORMED_LINES = f"""
WITH e AS (SELECT file_id, len(string_split(header_line, '|')) AS expected FROM feed_files WHERE header_line IS NOT NULL),
c AS (SELECT file_id, line_no, {_CELL_COUNT} AS cells FROM feed_lines)
SELECT c.file_id, c.line_no, CAST(c.cells AS INTEGER) AS cells, CAST(e.expected AS INTEGER) AS expected,
       c.cells > e.expected AS is_long
FROM c JOIN e USING (file_id) WHERE c.cells <> e.expected"""

BATCH_WIDTH_CHECK = "WITH" + STAGE_CTES + "\nSELECT * FROM verdict"

STAGE_FEED_BATCHES = "WITH" + STAGE_CTES + "\nSELECT * FROM staged"

ASSIGN_ARRIVAL_IDS = "WITH" + STAGE_CTES + "\nSELECT file_id, line_no, batch_id, id FROM staged"

COLUMN_NULL_PROFILE = (
    "WITH"
    + CLASSIFY_CTES
    + ",\nper_batch AS (SELECT batch_id, count(*) AS total_rows, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in BUSINESS_COLUMNS)
    + " FROM clean GROUP BY batch_id)\n"
    + "\nUNION ALL\n".join(
        f"SELECT batch_id, '{c}' AS column_name, n_{c} AS null_rows, total_rows FROM per_batch" for c in BUSINESS_COLUMNS
    )
)

UNPARSEABLE_DATES = (
    "WITH"
    + CLASSIFY_CTES
    + f"""
SELECT file_id, count(*) AS lines,
  count(*) FILTER (WHERE open_date IS NOT NULL AND {date_sql('open_date')} IS NULL) AS bad_open_date,
  count(*) FILTER (WHERE last_consulted_date IS NOT NULL AND {date_sql('last_consulted_date')} IS NULL)
    AS bad_last_consulted_date,
  count(*) FILTER (WHERE dob IS NOT NULL AND {dob_sql('dob')} IS NULL) AS bad_dob
FROM tc WHERE readable GROUP BY file_id"""
)

DISTINCT_COUNTRIES_PER_BATCH = (
    "WITH" + CLASSIFY_CTES + "\nSELECT batch_id, country, count(*) AS rows FROM clean GROUP BY batch_id, country"
)

COUNTRY_TABLE_NAMES = (
    "WITH"
    + CLASSIFY_CTES
    + f"\nSELECT DISTINCT batch_id, {country_table_sql('country')} AS country_table FROM clean "
    + f"WHERE {country_table_sql('country')} IS NOT NULL"
)

IMPLAUSIBLE_DATES = (
    "WITH"
    + CLASSIFY_CTES
    + """,
fl AS (
  SELECT c.file_id, c.line_no,
    coalesce(c.dob > CAST(timezone('UTC', f.received_at) AS DATE), false) AS future_dob,
    coalesce(c.last_consulted_date > CAST(timezone('UTC', f.received_at) AS DATE), false) AS after_arrival,
    coalesce(c.last_consulted_date < c.open_date, false) AS before_open
  FROM clean c JOIN feed_files f USING (file_id)
)
SELECT * FROM fl WHERE future_dob OR after_arrival OR before_open"""
)

BATCH_RECONCILIATION = (
    "WITH"
    + STAGE_CTES
    + f""",
b AS (SELECT DISTINCT batch_id FROM feed_files),
per AS (
  SELECT cr.batch_id, count(*) AS lines,
    count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
    count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
  FROM cr GROUP BY cr.batch_id
),
sg AS (
  SELECT batch_id, count(*) AS staged_rows,
    count(*) FILTER (WHERE {country_table_sql('country')} IS NOT NULL) AS routable_rows
  FROM staged GROUP BY batch_id
)
SELECT b.batch_id, coalesce(lines, 0) AS lines, coalesce(clean_rows, 0) AS clean_rows,
  coalesce(rejected_lines, 0) AS rejected_lines, coalesce(staged_rows, 0) AS staged_rows,
  coalesce(routable_rows, 0) AS routable_rows,
  coalesce(staged_rows, 0) - coalesce(routable_rows, 0) AS unroutable_rows
FROM b LEFT JOIN per USING (batch_id) LEFT JOIN sg USING (batch_id)"""
)

DUPLICATE_FEED_LINES = f"""
SELECT min_by(file_id, (file_id, line_no)) AS first_file_id, min_by(line_no, (file_id, line_no)) AS first_line_no,
       count(*) AS copies, count(DISTINCT file_id) AS files
FROM feed_lines
GROUP BY {", ".join(_CELLS + ("extra",))}
HAVING count(*) >= 2"""

_LINE_TEXT = " || chr(1) || ".join(
    f"coalesce('v' || {c}, 'n')" for c in ("line_no",) + _CELLS + ("extra",)
)

REDELIVERED_FILES = f"""
WITH d AS (SELECT file_path FROM feed_files GROUP BY file_path HAVING count(*) >= 2),
content AS (
  SELECT file_id, string_agg({_LINE_TEXT}, chr(2) ORDER BY line_no) AS body
  FROM feed_lines WHERE file_id IN (SELECT file_id FROM feed_files WHERE file_path IN (SELECT file_path FROM d))
  GROUP BY file_id
),
dv AS (
  SELECT f.file_id, f.file_path, f.received_at,
    coalesce('h' || f.header_line, 'n') || chr(3) || coalesce(c.body, '') AS print
  FROM feed_files f JOIN d USING (file_path) LEFT JOIN content c USING (file_id)
)
SELECT file_path, count(*) AS deliveries,
  arg_min(file_id, (received_at, file_id)) AS first_file_id,
  arg_max(file_id, (received_at, file_id)) AS last_file_id,
  count(DISTINCT print) = 1 AS identical
FROM dv GROUP BY file_path"""

DAILY_FEED_ARRIVALS = """
WITH f AS (
  SELECT file_id, batch_id, CAST(timezone('UTC', received_at) AS DATE) AS day,
    received_at > min(received_at) OVER (PARTITION BY file_path) AS redelivery
  FROM feed_files
),
l AS (SELECT file_id, count(*) AS n FROM feed_lines GROUP BY file_id)
SELECT day, count(*) AS files, count(DISTINCT batch_id) AS batches,
  CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines, count(*) FILTER (WHERE redelivery) AS redeliveries
FROM f LEFT JOIN l USING (file_id) GROUP BY day"""

APPROX_HEAVY_CUSTOMERS = """
SELECT customer_id, CAST(count(*) AS DOUBLE) AS est_lines
FROM feed_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM feed_lines)"""

WRITE_CLEAN_FEED_FILES = (
    "WITH"
    + CLASSIFY_CTES
    + """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
  customer_name, customer_id, strftime(open_date, '%Y-%m-%d') AS open_date,
  strftime(last_consulted_date, '%Y-%m-%d') AS last_consulted_date, vaccination_id, dr_name, state, country,
  strftime(dob, '%Y-%m-%d') AS dob, is_active
FROM clean"""
)

READ_FEED_FILES = (
    "WITH"
    + _STATUS_CTES
    + """
SELECT l.file_id, l.line_no, """
    + ", ".join(f"{cell_sql('l.' + c)} AS {c}" for c in BUSINESS_COLUMNS)
    + """
FROM feed_lines l JOIN st USING (file_id) WHERE st.readable"""
)
