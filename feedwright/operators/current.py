"""Each customer's current country: ranking, top-1 and the two merge policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.cells import rtrim_spaces

CURRENT_COLUMNS = ("customer_id", "customer_name", "country", "last_consulted_date")


def rankable(rows: DataFrame) -> DataFrame:
    """Rows that can decide a current country: a consultation date and a country code."""
    return rows.where(F.col("last_consulted_date").isNotNull() & F.col("country").isNotNull())


def rank_consultations(rows: DataFrame) -> DataFrame:
    """Number each customer's rows from newest consultation to oldest (ties: later arrival first).

    Numbered per block of one day and bounded id range (see
    :mod:`feedwright.operators.ordered`), so a customer with a large share of
    the rows is spread over many tasks.
    """
    from feedwright.operators.ordered import row_number_by_date

    picked = rows.select("id", "customer_id", "last_consulted_date")
    return row_number_by_date(picked, "customer_id", "last_consulted_date", "id", descending=True)


def latest_per_customer(rows: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Top-1 row per customer by latest date, then largest id.

    ``order`` replaces the ranking key (highest wins). The winner is picked by
    a ``max`` over a struct led by the ranking key, which Spark aggregates
    partially on the map side: a customer holding a large share of the rows
    costs one row per task at the shuffle, not all of its rows.
    """
    order = order or [F.col("last_consulted_date"), F.col("id")]
    winner = F.max(
        F.struct(
            *[o.alias(f"_k{i}") for i, o in enumerate(order)],
            F.col("customer_name").alias("customer_name"),
            F.col("country").alias("country"),
            F.col("last_consulted_date").alias("last_consulted_date"),
        )
    ).alias("_w")
    return rows.groupBy("customer_id").agg(winner).select(
        "customer_id",
        F.col("_w.customer_name").alias("customer_name"),
        rtrim_spaces(F.col("_w.country")).alias("country"),
        F.col("_w.last_consulted_date").alias("last_consulted_date"),
    )


def upsert_overwrite(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Insert new customers and overwrite known ones; everyone else keeps their row.

    One full outer join on the key; both sides hold one row per customer, so
    the join has no hot key.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in CURRENT_COLUMNS])
    n = latest.select(*[F.col(c).alias(f"n_{c}") for c in CURRENT_COLUMNS])
    joined = s.join(n, F.col("s_customer_id") == F.col("n_customer_id"), "full")
    take_new = F.col("n_customer_id").isNotNull()
    return joined.select(
        *[F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in CURRENT_COLUMNS]
    )


def upsert_newest(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge keeping the most recent consultation per customer.

    A stored row is replaced only when the incoming record is at least as
    recent; a stored NULL date loses to any date.
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in CURRENT_COLUMNS])
    n = latest.select(*[F.col(c).alias(f"n_{c}") for c in CURRENT_COLUMNS])
    joined = s.join(n, F.col("s_customer_id") == F.col("n_customer_id"), "full")
    take_new = F.col("n_customer_id").isNotNull() & (
        F.col("s_customer_id").isNull()
        | F.col("s_last_consulted_date").isNull()
        | (F.col("n_last_consulted_date") >= F.col("s_last_consulted_date"))
    )
    return joined.select(
        *[F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in CURRENT_COLUMNS]
    )


def upsert(stored: DataFrame, latest: DataFrame, policy: str = "overwrite") -> DataFrame:
    if policy == "overwrite":
        return upsert_overwrite(stored, latest)
    if policy == "newest":
        return upsert_newest(stored, latest)
    raise ValueError(f"unknown merge policy {policy!r}")


def _null_safe_differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def country_moves(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Customers in both tables whose country changes in the merge."""
    old = stored.select(
        "customer_id", F.col("country").alias("old_country"), F.col("last_consulted_date").alias("old_date")
    )
    new = merged.select(
        "customer_id", F.col("country").alias("new_country"), F.col("last_consulted_date").alias("new_date")
    )
    return (
        old.join(new, "customer_id")
        .where(_null_safe_differs("old_country", "new_country"))
        .select(
            "customer_id",
            "old_country",
            "new_country",
            "old_date",
            "new_date",
            F.coalesce(F.col("new_date") < F.col("old_date"), F.lit(False)).alias("is_backdated"),
        )
    )


def policy_divergence(overwrite: DataFrame, newest: DataFrame) -> DataFrame:
    """Customers whose merged country or date differs between the two policies."""
    a = overwrite.select(
        "customer_id",
        F.col("country").alias("overwrite_country"),
        F.col("last_consulted_date").alias("overwrite_date"),
    )
    b = newest.select(
        "customer_id",
        F.col("country").alias("newest_country"),
        F.col("last_consulted_date").alias("newest_date"),
    )
    return (
        a.join(b, "customer_id", "full")
        .where(
            _null_safe_differs("overwrite_country", "newest_country")
            | _null_safe_differs("overwrite_date", "newest_date")
        )
        .select("customer_id", "overwrite_country", "overwrite_date", "newest_country", "newest_date")
    )


def late_arrivals(rankable_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rankable rows older than the date the summary already holds for their customer."""
    held = stored.where(F.col("last_consulted_date").isNotNull()).select(
        "customer_id", F.col("last_consulted_date").alias("stored_date")
    )
    return (
        rankable_rows.select("id", "customer_id", "last_consulted_date")
        .join(held, "customer_id")
        .where(F.col("stored_date") > F.col("last_consulted_date"))
        .select(
            "id",
            "customer_id",
            "last_consulted_date",
            "stored_date",
            F.datediff("stored_date", "last_consulted_date").alias("lag_days"),
        )
    )


def drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Customers where the stored summary and a full recomputation disagree."""
    s = stored.select(
        F.col("customer_id").alias("s_id"),
        F.col("country").alias("stored_country"),
        F.col("last_consulted_date").alias("stored_date"),
    )
    r = rebuilt.select(
        F.col("customer_id").alias("r_id"),
        F.col("country").alias("rebuilt_country"),
        F.col("last_consulted_date").alias("rebuilt_date"),
    )
    status = (
        F.when(F.col("r_id").isNull(), F.lit("only_stored"))
        .when(F.col("s_id").isNull(), F.lit("only_rebuilt"))
        .when(
            _null_safe_differs("stored_country", "rebuilt_country")
            | _null_safe_differs("stored_date", "rebuilt_date"),
            F.lit("different"),
        )
    )
    return (
        s.join(r, F.col("s_id") == F.col("r_id"), "full")
        .select(
            F.coalesce("s_id", "r_id").alias("customer_id"),
            status.alias("status"),
            "stored_country",
            "stored_date",
            "rebuilt_country",
            "rebuilt_date",
        )
        .where(F.col("status").isNotNull())
    )
