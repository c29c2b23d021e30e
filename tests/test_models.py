"""Learned reports: held-out quality of the inactivity model, forecast shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwright.operators import models
from feedwright.sources import tables


def test_inactivity_model_ranks_held_out_customers(spark, data_dir):
    staging = tables.staging_rows(spark, f"{data_dir}/sf0.01")
    scored = models.predict_inactive(staging)
    labels = models.inactivity_labels(staging)
    assert scored.count() == labels.count()
    assert scored.where((F.col("p_inactive") < 0) | (F.col("p_inactive") > 1)).count() == 0
    held_out = labels.where(F.col("customer_id").rlike("[89]$"))
    assert models.auc(scored, held_out) >= 0.75


def test_forecast_covers_every_table_and_week(spark, data_dir):
    from feedwright.jobs import rebuild_country_tables_rows

    rows = rebuild_country_tables_rows(spark, f"{data_dir}/sf0.001")
    out = models.forecast_weekly(rows, horizon=3)
    per_table = {r.country_table: r["count"] for r in out.groupBy("country_table").count().collect()}
    assert per_table and set(per_table.values()) == {3}
    assert out.where(F.col("forecast_consultations") < 0).count() == 0
