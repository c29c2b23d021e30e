"""Learned reports: inactivity scores and weekly consultation forecasts.

Features are per-customer or per-week aggregates computed with built-in
aggregations; the models are Spark ML estimators (distributed training), or,
for the forecast, closed-form least squares from aggregate moments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.cells import rtrim_spaces
from feedwright.functions.countries import is_routable

FEATURES = (
    "records",
    "days_since_last",
    "days_since_first",
    "active_span",
    "distinct_days",
    "countries",
    "routable_share",
    "null_date_share",
    "age",
    "account_age",
    "days_between_visits",
    "doctors",
    "names",
)


def inactivity_labels(staging: DataFrame) -> DataFrame:
    """Per customer: 1 when the latest row says ``I``, 0 for ``A``; other customers unlabelled."""
    latest = staging.groupBy("customer_id").agg(
        F.max(
            F.struct(
                F.col("last_consulted_date").isNotNull().alias("_has"),
                F.col("last_consulted_date").alias("_d"),
                F.col("id").alias("_id"),
                rtrim_spaces(F.col("is_active")).alias("flag"),
            )
        ).alias("_w")
    )
    flag = F.col("_w.flag")
    return latest.select(
        "customer_id",
        F.when(flag == "I", F.lit(1.0)).when(flag == "A", F.lit(0.0)).alias("label"),
    ).where(F.col("label").isNotNull())


def customer_features(staging: DataFrame) -> DataFrame:
    """Per-customer history features (no use of the activity flag).

    Recency is measured against the latest consultation in the whole table, so
    the features do not depend on the day the job runs.
    """
    newest = staging.agg(F.max("last_consulted_date").alias("_ref")).withColumn("_k", F.lit(1))
    per_customer = staging.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("records"),
        F.max("last_consulted_date").alias("_last"),
        F.min("last_consulted_date").alias("_first"),
        F.count_distinct("last_consulted_date").cast("double").alias("distinct_days"),
        F.count_distinct(rtrim_spaces(F.col("country"))).cast("double").alias("countries"),
        F.avg(is_routable(F.col("country")).cast("double")).alias("routable_share"),
        F.avg(F.col("last_consulted_date").isNull().cast("double")).alias("null_date_share"),
        F.max("dob").alias("_dob"),
        F.min("open_date").alias("_open"),
        F.count_distinct("dr_name").cast("double").alias("doctors"),
        F.count_distinct("customer_name").cast("double").alias("names"),
    )
    ref = F.col("_ref")
    return (
        per_customer.withColumn("_k", F.lit(1))
        .join(F.broadcast(newest), "_k")
        .select(
            "customer_id",
            "records",
            F.coalesce(F.datediff(ref, "_last"), F.lit(-1)).cast("double").alias("days_since_last"),
            F.coalesce(F.datediff(ref, "_first"), F.lit(-1)).cast("double").alias("days_since_first"),
            F.coalesce(F.datediff("_last", "_first"), F.lit(0)).cast("double").alias("active_span"),
            "distinct_days",
            "countries",
            "routable_share",
            "null_date_share",
            F.coalesce(F.datediff(ref, "_dob") / 365.0, F.lit(-1.0)).alias("age"),
            F.coalesce(F.datediff(ref, "_open").cast("double"), F.lit(-1.0)).alias("account_age"),
            (F.coalesce(F.datediff("_last", "_first"), F.lit(0)) / F.greatest(F.col("distinct_days"), F.lit(1.0))).alias(
                "days_between_visits"
            ),
            "doctors",
            "names",
        )
    )


def predict_inactive(staging: DataFrame, train_filter: F.Column | None = None, seed: int = 7) -> DataFrame:
    """Score every labelled customer with the probability of being inactive.

    A gradient-boosted tree model is trained on labelled customers whose id
    ends in 0-7 (by default); the others are held out for evaluation.
    """
    train_filter = train_filter if train_filter is not None else F.col("customer_id").rlike("[0-7]$")
    data = inactivity_labels(staging).join(customer_features(staging), "customer_id")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = Pipeline(
        stages=[assembler, GBTClassifier(labelCol="label", maxDepth=4, maxIter=40, stepSize=0.1, seed=seed)]
    ).fit(data.where(train_filter))
    scored = model.transform(data)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("p_inactive"))


def auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``p_inactive`` against ``label`` (exact, rank-based)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.join(labels, "customer_id")
    return BinaryClassificationEvaluator(
        rawPredictionCol="p_inactive", labelCol="label", metricName="areaUnderROC"
    ).evaluate(data)


def weekly_counts(country_rows: DataFrame) -> DataFrame:
    """Consultations per country table and week (weeks start on Monday)."""
    return (
        country_rows.where(F.col("last_consulted_date").isNotNull())
        .groupBy("country_table", F.date_trunc("week", F.col("last_consulted_date")).cast("date").alias("week"))
        .agg(F.count(F.lit(1)).alias("consultations"))
    )


def forecast_weekly(country_rows: DataFrame, horizon: int = 4) -> DataFrame:
    """Linear-trend forecast of the next ``horizon`` weeks per country table.

    The fit uses each table's whole history up to the newest week in the data,
    which may be partial and counts only for a table without an earlier one.
    Slope and intercept come from aggregate moments (covariance over variance),
    so the fit is one grouped aggregation; weeks without consultations count as
    zero from a table's first week on. A single week gives a level forecast.
    """
    weekly = weekly_counts(country_rows)
    last_week = weekly.agg(F.max("week").alias("_last")).withColumn("_k", F.lit(1))
    framed = (
        weekly.withColumn("_k", F.lit(1))
        .join(F.broadcast(last_week), "_k")
        .withColumn("t", (F.datediff("week", "_last") / 7).cast("int"))
    )
    grid = (
        framed.groupBy("country_table", "_last")
        .agg(F.min("t").alias("_first"))
        .withColumn("t", F.explode(F.sequence("_first", F.greatest("_first", F.lit(-1)))))
        .drop("_first")
    )
    filled = grid.join(framed.select("country_table", "t", "consultations"), ["country_table", "t"], "left").na.fill(
        {"consultations": 0}
    )
    fit = filled.groupBy("country_table", "_last").agg(
        F.coalesce(F.try_divide(F.covar_pop("t", "consultations"), F.var_pop("t")), F.lit(0.0)).alias("slope"),
        F.avg("t").alias("_mt"),
        F.avg("consultations").alias("_my"),
    )
    return fit.withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))).select(
        "country_table",
        F.date_add("_last", F.col("h") * 7).alias("week"),
        F.greatest(F.lit(0.0), F.col("_my") + F.col("slope") * (F.col("h") - F.col("_mt"))).alias(
            "forecast_consultations"
        ),
        F.col("slope").alias("weekly_trend"),
    )
