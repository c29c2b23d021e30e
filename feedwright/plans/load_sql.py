"""Plain-SQL statements of what the load jobs leave behind, for cross-checking.

DuckDB dialect, over ``feed_files``, ``feed_lines``, ``staging_rows`` and
``current_country``. Feed batches load one run each in ascending order; rows
pending before the first feed batch load in that first run. The as-of date is
2026-07-01.
"""

from __future__ import annotations

from feedwright.operators.feed_sql import CLASSIFY_CTES, STAGE_CTES, country_table_sql, rtrim_sql

_RANKABLE = "last_consulted_date IS NOT NULL AND country IS NOT NULL"

RUN_FEED_LOAD = (
    "WITH"
    + STAGE_CTES
    + f""",
first_run AS (SELECT min(batch_id) AS b FROM verdict),
cand AS (
  SELECT customer_id, customer_name, {rtrim_sql('country')} AS country, last_consulted_date, id,
         (SELECT b FROM first_run) AS run
  FROM staging_rows WHERE NOT processed AND {_RANKABLE}
  UNION ALL
  SELECT customer_id, customer_name, country, last_consulted_date, id, batch_id AS run
  FROM staged WHERE {_RANKABLE}
),
latest AS (
  SELECT customer_id, customer_name, country, last_consulted_date FROM cand
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run DESC, last_consulted_date DESC, id DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT * FROM current_country WHERE customer_id NOT IN (SELECT customer_id FROM latest)"""
)

STREAM_FEED_LOAD = RUN_FEED_LOAD

REPLAY_FEED_BATCH = (
    "WITH"
    + STAGE_CTES
    + f""",
everything AS (
  SELECT batch_id, country FROM staging_rows
  UNION ALL
  SELECT batch_id, country FROM staged
),
counts AS (
  SELECT batch_id, count(*) AS staged_rows,
         count(*) FILTER (WHERE {country_table_sql('country')} IS NOT NULL) AS routed_rows
  FROM everything GROUP BY batch_id
),
batches AS (SELECT batch_id FROM staging_rows UNION SELECT batch_id FROM feed_files)
SELECT b.batch_id, coalesce(staged_rows, 0) AS staged_rows, coalesce(routed_rows, 0) AS routed_rows
FROM batches b LEFT JOIN counts USING (batch_id)"""
)

STREAM_CURRENT_COUNTRY = (
    "WITH"
    + STAGE_CTES
    + f""",
latest AS (
  SELECT customer_id, customer_name, country, last_consulted_date FROM staged WHERE {_RANKABLE}
  QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY batch_id DESC, last_consulted_date DESC, file_id DESC, line_no DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT * FROM current_country WHERE customer_id NOT IN (SELECT customer_id FROM latest)"""
)

STREAM_COUNTRY_COUNTS = (
    "WITH"
    + STAGE_CTES
    + f"""
SELECT {country_table_sql('country')} AS country_table, count(*) AS records, count(DISTINCT customer_id) AS customers
FROM staged WHERE {country_table_sql('country')} IS NOT NULL GROUP BY 1"""
)

STREAM_REJECTS_BY_REASON = (
    "WITH" + CLASSIFY_CTES + "\nSELECT reason, count(*) AS lines FROM cr WHERE reason IS NOT NULL GROUP BY reason"
)

STREAM_SKIP_REDELIVERED = (
    "WITH"
    + CLASSIFY_CTES
    + """
SELECT * FROM clean
WHERE file_id IN (SELECT arg_min(file_id, (received_at, file_id)) FROM feed_files GROUP BY file_path)"""
)
