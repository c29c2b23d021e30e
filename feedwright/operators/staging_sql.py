"""Plain-SQL statements of the staging-level jobs, for cross-checking with another engine.

Each constant is one self-contained ``SELECT`` (DuckDB dialect) over tables named
``staging_rows`` and ``current_country``, restating the rules of
:mod:`~feedwright.operators.routing`, :mod:`~feedwright.operators.current`,
:mod:`~feedwright.operators.incremental` and :mod:`~feedwright.operators.history`.
The as-of date of age and recency is 2026-07-01.
"""

from __future__ import annotations

from feedwright.config import BUSINESS_COLUMNS
from feedwright.operators.feed_sql import country_name_sql, country_table_sql, rtrim_sql

AS_OF = "DATE '2026-07-01'"

_ROUTED_SELECT = f"""
  SELECT id, batch_id, {country_table_sql('country')} AS country_table,
    customer_name, customer_id, open_date, last_consulted_date,
    {rtrim_sql('vaccination_id')} AS vaccination_id, dr_name, {rtrim_sql('state')} AS state,
    {rtrim_sql('country')} AS country, dob, {rtrim_sql('is_active')} AS is_active,
    CAST(floor(({AS_OF} - dob) / 365) AS INTEGER) AS age,
    CAST({AS_OF} - last_consulted_date AS INTEGER) AS days_since_last_consulted
  FROM staging_rows"""

ROUTE_PENDING_ROWS = f"""
WITH r AS ({_ROUTED_SELECT} WHERE NOT processed)
SELECT * FROM r WHERE country_table IS NOT NULL"""

REBUILD_COUNTRY_TABLES = f"""
WITH r AS ({_ROUTED_SELECT})
SELECT * FROM r WHERE country_table IS NOT NULL"""

_ALL_ROUTED = f"all_routed AS (SELECT * FROM ({_ROUTED_SELECT}) WHERE country_table IS NOT NULL)"

UNROUTED_PENDING_ROWS = f"""
SELECT id, batch_id, customer_id, {rtrim_sql('country')} AS country,
  CASE WHEN country IS NULL THEN 'null_country' ELSE 'unknown_country' END AS reason
FROM staging_rows WHERE NOT processed AND {country_table_sql('country')} IS NULL"""

_LATEST_PENDING = f"""
latest AS (
  SELECT customer_id, customer_name, {rtrim_sql('country')} AS country, last_consulted_date
  FROM staging_rows
  WHERE NOT processed AND last_consulted_date IS NOT NULL AND country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_consulted_date DESC, id DESC) = 1
)"""

LATEST_PER_CUSTOMER = f"WITH {_LATEST_PENDING} SELECT * FROM latest"

RANK_CONSULTATIONS = """
SELECT id, customer_id, last_consulted_date,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY last_consulted_date DESC, id DESC) AS INTEGER) AS rn
FROM staging_rows WHERE NOT processed AND last_consulted_date IS NOT NULL AND country IS NOT NULL"""

_MERGED = """
merged AS (
  SELECT customer_id, customer_name, country, last_consulted_date FROM latest
  UNION ALL
  SELECT * FROM current_country c WHERE c.customer_id NOT IN (SELECT customer_id FROM latest)
)"""

_UPSERT = _LATEST_PENDING + "," + _MERGED

UPSERT_CURRENT_COUNTRY = f"WITH {_UPSERT} SELECT * FROM merged"

_NEWEST_ONLY = """
newest AS (
  SELECT coalesce(l.customer_id, c.customer_id) AS customer_id,
    CASE WHEN l.customer_id IS NOT NULL AND (c.customer_id IS NULL OR c.last_consulted_date IS NULL
              OR l.last_consulted_date >= c.last_consulted_date) THEN l.customer_name ELSE c.customer_name END AS customer_name,
    CASE WHEN l.customer_id IS NOT NULL AND (c.customer_id IS NULL OR c.last_consulted_date IS NULL
              OR l.last_consulted_date >= c.last_consulted_date) THEN l.country ELSE c.country END AS country,
    CASE WHEN l.customer_id IS NOT NULL AND (c.customer_id IS NULL OR c.last_consulted_date IS NULL
              OR l.last_consulted_date >= c.last_consulted_date) THEN l.last_consulted_date
         ELSE c.last_consulted_date END AS last_consulted_date
  FROM latest l FULL JOIN current_country c ON l.customer_id = c.customer_id
)"""

_NEWEST = _LATEST_PENDING + "," + _NEWEST_ONLY

CURRENT_COUNTRY_NEWEST = f"WITH {_NEWEST} SELECT * FROM newest"

_REBUILT = f"""
rebuilt AS (
  SELECT customer_id, customer_name, {rtrim_sql('country')} AS country, last_consulted_date
  FROM staging_rows
  WHERE last_consulted_date IS NOT NULL AND country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_consulted_date DESC, id DESC) = 1
)"""

REBUILD_CURRENT_COUNTRY = f"WITH {_REBUILT} SELECT * FROM rebuilt"

PROCESSED_HIGH_WATER_MARK = (
    "SELECT CAST(coalesce(max(id), 0) AS BIGINT) AS mark FROM staging_rows WHERE processed"
)

SELECT_PENDING = """
SELECT * FROM staging_rows
WHERE NOT processed AND id > (SELECT coalesce(max(id), 0) FROM staging_rows WHERE processed)"""

PENDING_BELOW_MARK = """
SELECT batch_id, count(*) AS pending_rows,
  count(*) FILTER (WHERE id < (SELECT coalesce(max(id), 0) FROM staging_rows WHERE processed)) AS below_mark
FROM staging_rows WHERE NOT processed GROUP BY batch_id"""

BATCH_SUMMARY = f"""
SELECT batch_id, count(*) AS rows, count(DISTINCT customer_id) AS customers, min(id) AS min_id, max(id) AS max_id,
  count(*) FILTER (WHERE {country_table_sql('country')} IS NOT NULL) AS routable_rows,
  bool_and(coalesce(processed, false)) AS processed
FROM staging_rows GROUP BY batch_id"""

COUNTRY_NAME_LOOKUP = f"""
SELECT country, {country_name_sql('country')} AS country_name, {country_table_sql('country')} AS country_table,
  count(*) AS rows
FROM staging_rows GROUP BY country"""

CUSTOMER_AGE_AND_RECENCY = f"""
SELECT id, customer_id, CAST(floor(({AS_OF} - dob) / 365) AS INTEGER) AS age,
  CAST({AS_OF} - last_consulted_date AS INTEGER) AS days_since_last_consulted
FROM staging_rows"""

CUSTOMERS_PER_CURRENT_COUNTRY = f"""
SELECT country, {country_name_sql('country')} AS country_name, count(*) AS customers
FROM current_country GROUP BY country"""

COUNTRY_MOVES = f"""
WITH {_UPSERT}
SELECT c.customer_id, c.country AS old_country, m.country AS new_country,
  c.last_consulted_date AS old_date, m.last_consulted_date AS new_date,
  coalesce(m.last_consulted_date < c.last_consulted_date, false) AS is_backdated
FROM current_country c JOIN merged m USING (customer_id)
WHERE c.country IS DISTINCT FROM m.country"""

POLICY_DIVERGENCE = f"""
WITH {_LATEST_PENDING}, {_MERGED}, {_NEWEST_ONLY}
SELECT coalesce(m.customer_id, n.customer_id) AS customer_id,
  m.country AS overwrite_country, m.last_consulted_date AS overwrite_date,
  n.country AS newest_country, n.last_consulted_date AS newest_date
FROM merged m FULL JOIN newest n ON m.customer_id = n.customer_id
WHERE m.country IS DISTINCT FROM n.country OR m.last_consulted_date IS DISTINCT FROM n.last_consulted_date"""

LATE_ARRIVALS = """
SELECT s.id, s.customer_id, s.last_consulted_date, c.last_consulted_date AS stored_date,
  CAST(c.last_consulted_date - s.last_consulted_date AS INTEGER) AS lag_days
FROM staging_rows s JOIN current_country c ON s.customer_id = c.customer_id
WHERE NOT s.processed AND s.last_consulted_date IS NOT NULL AND s.country IS NOT NULL
  AND c.last_consulted_date IS NOT NULL AND c.last_consulted_date > s.last_consulted_date"""

CURRENT_COUNTRY_DRIFT = f"""
WITH {_REBUILT}
SELECT coalesce(s.customer_id, r.customer_id) AS customer_id,
  CASE WHEN r.customer_id IS NULL THEN 'only_stored' WHEN s.customer_id IS NULL THEN 'only_rebuilt'
       ELSE 'different' END AS status,
  s.country AS stored_country, s.last_consulted_date AS stored_date,
  r.country AS rebuilt_country, r.last_consulted_date AS rebuilt_date
FROM current_country s FULL JOIN rebuilt r ON s.customer_id = r.customer_id
WHERE r.customer_id IS NULL OR s.customer_id IS NULL OR s.country IS DISTINCT FROM r.country
   OR s.last_consulted_date IS DISTINCT FROM r.last_consulted_date"""

MONTHLY_CONSULTATIONS_BY_COUNTRY = f"""
WITH {_ALL_ROUTED}
SELECT country_table, CAST(date_trunc('month', last_consulted_date) AS DATE) AS month,
  count(*) AS consultations, count(DISTINCT customer_id) AS customers
FROM all_routed WHERE last_consulted_date IS NOT NULL GROUP BY ALL"""

AGE_BAND_COUNTS = f"""
WITH {_ALL_ROUTED}
SELECT country_table, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS rows
FROM all_routed GROUP BY ALL"""

OVERDUE_CUSTOMERS = f"""
WITH {_REBUILT}
SELECT customer_id, customer_name, country, last_consulted_date,
  CAST({AS_OF} - last_consulted_date AS INTEGER) AS days_since
FROM rebuilt WHERE {AS_OF} - last_consulted_date > 365"""

DOCTOR_MONTHLY_WORKLOAD = """
SELECT dr_name, CAST(date_trunc('month', last_consulted_date) AS DATE) AS month,
  count(*) AS consultations, count(DISTINCT customer_id) AS customers
FROM staging_rows WHERE last_consulted_date IS NOT NULL GROUP BY ALL"""

TOP_DOCTORS_PER_COUNTRY = f"""
WITH {_ALL_ROUTED},
c AS (SELECT country_table, dr_name, count(*) AS records FROM all_routed WHERE dr_name IS NOT NULL GROUP BY ALL)
SELECT country_table, CAST(row_number() OVER (PARTITION BY country_table ORDER BY records DESC, dr_name) AS INTEGER) AS rank,
  dr_name, records
FROM c QUALIFY rank <= 3"""

VACCINATION_MIX = f"""
WITH {_ALL_ROUTED},
c AS (SELECT country_table, vaccination_id, count(*) AS rows FROM all_routed GROUP BY ALL)
SELECT country_table, vaccination_id, rows, rows / sum(rows) OVER (PARTITION BY country_table) AS share FROM c"""

RECENT_CONSULTATIONS_PER_CUSTOMER = f"""
SELECT customer_id,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY last_consulted_date DESC, id DESC) AS INTEGER) AS rn,
  id, last_consulted_date, {rtrim_sql('country')} AS country
FROM staging_rows WHERE last_consulted_date IS NOT NULL QUALIFY rn <= 3"""

CONSULTATION_GAPS = """
WITH d AS (SELECT DISTINCT customer_id, last_consulted_date AS d FROM staging_rows WHERE last_consulted_date IS NOT NULL),
g AS (SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM d)
SELECT customer_id, count(*) AS visits, min(d) AS first_date, max(d) AS last_date,
  CAST(max(d) - min(d) AS DOUBLE) / (count(*) - 1) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2"""

NAME_VARIANTS = """
SELECT customer_id, count(DISTINCT customer_name) AS names, count(*) AS records
FROM staging_rows GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2"""

TOP_CUSTOMERS_BY_RECORDS = """
WITH c AS (SELECT customer_id, count(*) AS records FROM staging_rows GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY records DESC, customer_id) AS INTEGER) AS rank, customer_id, records,
  records / (SELECT count(*) FROM staging_rows) AS share
FROM c QUALIFY rank <= 10"""

COUNTRY_HISTORY_PERIODS = f"""
WITH r AS (
  SELECT customer_id, id, last_consulted_date AS d, {rtrim_sql('country')} AS country
  FROM staging_rows WHERE last_consulted_date IS NOT NULL AND country IS NOT NULL
),
f AS (
  SELECT *, CASE WHEN lag(country) OVER w IS NULL OR lag(country) OVER w <> country THEN 1 ELSE 0 END AS new_period
  FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY d, id)
),
p AS (SELECT *, sum(new_period) OVER (PARTITION BY customer_id ORDER BY d, id ROWS UNBOUNDED PRECEDING) AS period_no FROM f),
g AS (
  SELECT customer_id, CAST(period_no AS INTEGER) AS period_no, any_value(country) AS country, min(d) AS valid_from,
    count(*) AS records
  FROM p GROUP BY customer_id, period_no
)
SELECT customer_id, period_no, country, valid_from,
  lead(valid_from) OVER (PARTITION BY customer_id ORDER BY period_no) AS valid_to, records
FROM g"""

_BIZ = ", ".join(BUSINESS_COLUMNS)

STAGING_DUPLICATES = f"""
SELECT min(id) AS min_id, count(*) AS copies, list_sort(list(DISTINCT batch_id)) AS batch_ids
FROM staging_rows GROUP BY {_BIZ} HAVING count(*) >= 2"""

DEDUPE_STAGING = f"""
SELECT id, batch_id, {_BIZ} FROM staging_rows
QUALIFY row_number() OVER (PARTITION BY {_BIZ} ORDER BY id) = 1"""

ID_VARIANTS = """
WITH c AS (
  SELECT regexp_replace(regexp_replace(customer_id, '^ +| +$', '', 'g'), '^0+', '') AS canonical_id, customer_id
  FROM staging_rows
)
SELECT canonical_id, list_sort(list(DISTINCT customer_id)) AS variants, count(*) AS records
FROM c GROUP BY canonical_id HAVING count(DISTINCT customer_id) >= 2"""

CUSTOMER_PROFILE = f"""
WITH {_REBUILT}
SELECT s.customer_id, count(*) AS records, min(s.last_consulted_date) AS first_consulted,
  max(s.last_consulted_date) AS last_consulted, count(DISTINCT {country_table_sql('s.country')}) AS country_tables,
  any_value(r.country) AS current_country, min(s.open_date) AS first_open_date
FROM staging_rows s LEFT JOIN rebuilt r USING (customer_id) GROUP BY s.customer_id"""

CUSTOMERS_WITHOUT_COUNTRY = f"""
SELECT customer_id, count(*) AS records, count(country) > 0 AS has_code
FROM staging_rows GROUP BY customer_id
HAVING count({country_table_sql('country')}) = 0"""

CUSTOMERS_IN_SEVERAL_COUNTRIES = f"""
WITH {_ALL_ROUTED}
SELECT customer_id, list_sort(list(DISTINCT country_table)) AS country_tables, count(*) AS records
FROM all_routed GROUP BY customer_id HAVING count(DISTINCT country_table) >= 2"""

LATEST_DATE_TIES = f"""
WITH r AS (
  SELECT customer_id, id, last_consulted_date, {rtrim_sql('country')} AS country
  FROM staging_rows WHERE last_consulted_date IS NOT NULL AND country IS NOT NULL
),
l AS (SELECT * FROM r QUALIFY last_consulted_date = max(last_consulted_date) OVER (PARTITION BY customer_id))
SELECT customer_id, any_value(last_consulted_date) AS last_consulted_date,
  list_sort(list(DISTINCT country)) AS countries, count(*) AS rows, arg_max(country, id) AS winner
FROM l GROUP BY customer_id HAVING count(DISTINCT country) >= 2"""

APPROX_DISTINCT_CUSTOMERS_BY_COUNTRY = f"""
WITH {_ALL_ROUTED}
SELECT country_table, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM all_routed GROUP BY country_table"""
