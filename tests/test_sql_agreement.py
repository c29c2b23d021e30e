"""Jobs on the smallest stored tables agree row for row with their plain-SQL statements."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from feedwright import jobs
from feedwright.operators import feed_sql, staging_sql
from feedwright.plans import load_sql

CASES = {
    "validate_feed_headers": (jobs.validate_feed_headers, feed_sql.VALIDATE_FEED_HEADERS),
    "clean_feed_records": (jobs.clean_feed_records, feed_sql.CLEAN_FEED_RECORDS),
    "feed_rejects": (jobs.feed_rejects, feed_sql.FEED_REJECTS),
    "feed_quality_by_file": (jobs.feed_quality_by_file, feed_sql.FEED_QUALITY_BY_FILE),
    "malformed_lines": (jobs.malformed_lines, feed_sql.MALFORMED_LINES),
    "batch_width_check": (jobs.batch_width_check, feed_sql.BATCH_WIDTH_CHECK),
    "assign_arrival_ids": (jobs.assign_arrival_ids, feed_sql.ASSIGN_ARRIVAL_IDS),
    "column_null_profile": (jobs.column_null_profile, feed_sql.COLUMN_NULL_PROFILE),
    "unparseable_dates": (jobs.unparseable_dates, feed_sql.UNPARSEABLE_DATES),
    "duplicate_feed_lines": (jobs.duplicate_feed_lines, feed_sql.DUPLICATE_FEED_LINES),
    "redelivered_files": (jobs.redelivered_files, feed_sql.REDELIVERED_FILES),
    "daily_feed_arrivals": (jobs.daily_feed_arrivals, feed_sql.DAILY_FEED_ARRIVALS),
    "implausible_dates": (jobs.implausible_dates, feed_sql.IMPLAUSIBLE_DATES),
    "batch_reconciliation": (jobs.batch_reconciliation, feed_sql.BATCH_RECONCILIATION),
    "route_pending_rows": (jobs.route_pending_rows, staging_sql.ROUTE_PENDING_ROWS),
    "unrouted_pending_rows": (jobs.unrouted_pending_rows, staging_sql.UNROUTED_PENDING_ROWS),
    "latest_per_customer": (jobs.latest_per_customer, staging_sql.LATEST_PER_CUSTOMER),
    "rank_consultations": (jobs.rank_consultations, staging_sql.RANK_CONSULTATIONS),
    "upsert_current_country": (jobs.upsert_current_country, staging_sql.UPSERT_CURRENT_COUNTRY),
    "current_country_newest": (jobs.current_country_newest, staging_sql.CURRENT_COUNTRY_NEWEST),
    "policy_divergence": (jobs.policy_divergence, staging_sql.POLICY_DIVERGENCE),
    "select_pending": (jobs.select_pending, staging_sql.SELECT_PENDING),
    "pending_below_mark": (jobs.pending_below_mark, staging_sql.PENDING_BELOW_MARK),
    "batch_summary": (jobs.batch_summary, staging_sql.BATCH_SUMMARY),
    "country_name_lookup": (jobs.country_name_lookup, staging_sql.COUNTRY_NAME_LOOKUP),
    "country_history_periods": (jobs.country_history_periods, staging_sql.COUNTRY_HISTORY_PERIODS),
    "consultation_gaps": (jobs.consultation_gaps, staging_sql.CONSULTATION_GAPS),
    "latest_date_ties": (jobs.latest_date_ties, staging_sql.LATEST_DATE_TIES),
    "staging_duplicates": (jobs.staging_duplicates, staging_sql.STAGING_DUPLICATES),
    "id_variants": (jobs.id_variants, staging_sql.ID_VARIANTS),
    "top_doctors_per_country": (jobs.top_doctors_per_country, staging_sql.TOP_DOCTORS_PER_COUNTRY),
    "vaccination_mix": (jobs.vaccination_mix, staging_sql.VACCINATION_MIX),
    "customer_profile": (jobs.customer_profile, staging_sql.CUSTOMER_PROFILE),
    "current_country_drift": (jobs.current_country_drift, staging_sql.CURRENT_COUNTRY_DRIFT),
    "run_feed_load": (jobs.run_feed_load, load_sql.RUN_FEED_LOAD),
    "replay_feed_batch": (jobs.replay_feed_batch, load_sql.REPLAY_FEED_BATCH),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in ("feed_files", "feed_lines", "staging_rows", "current_country"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, tables_dir, name):
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    rel = duck.execute(sql)
    names = [x[0] for x in rel.description]
    want = Counter(tuple(_norm(dict(zip(names, r))[c]) for c in cols) for r in rel.fetchall())
    assert got == want
    assert not any(isinstance(v, float) and math.isnan(v) for row in got for v in row)
