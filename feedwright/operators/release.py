"""Records for research in which nobody is named and nobody stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.session import checkpoint_dir


def anonymous_records(country_rows: DataFrame, clusters: DataFrame, k: int = 5) -> DataFrame:
    """Country rows without names, ids, doctors and full dates, each shared by at least ``k`` people.

    A row keeps its state and decade of birth if ``k`` people of its country table have
    both in common. Of the other rows, those that ``k`` people share without the state
    lose it; of the rest, those that ``k`` people share without the decade as well lose
    both; what remains is left out. NULL counts as a value. ``clusters`` says which
    customer ids (``customer_id``) are one person (``cluster_id``).

    People are counted in a table with one row per person and group, so a busy
    customer id weighs no more than others.
    """
    checkpoint_dir(country_rows.sparkSession)
    decade = (F.floor(F.year("dob") / 10) * 10).cast("int")
    rows = country_rows.select(
        "customer_id", "country_table", "state", decade.alias("birth_decade"),
        F.year("last_consulted_date").alias("consulted_year"), "vaccination_id",
    )
    # Structs compare NULL fields as equal.
    rows = rows.withColumn("exact", F.struct("country_table", "state", "birth_decade"))
    ids = rows.select("customer_id", "exact").distinct()
    people = ids.join(clusters.select("customer_id", "cluster_id"), "customer_id").select("cluster_id", "exact").distinct()
    people = people.select("*", F.struct("exact.country_table", "exact.birth_decade").alias("stateless"), "exact.country_table").checkpoint()

    def sizes(of: DataFrame, group: str, name: str) -> DataFrame:
        return of.groupBy(group).agg(F.count_distinct("cluster_id").alias(name))

    exact = sizes(people, "exact", "alike")
    second = people.join(exact.where(F.col("alike") < k), "exact", "left_semi")
    stateless = sizes(second, "stateless", "alike_stateless")
    third = second.join(stateless.where(F.col("alike_stateless") < k), "stateless", "left_semi")
    country = sizes(third, "country_table", "alike_country")
    groups = people.select("exact", "stateless", "country_table").distinct()
    groups = groups.join(exact, "exact").join(stateless, "stateless", "left").join(country, "country_table", "left")
    kept = F.when(F.col("alike") >= k, 2).when(F.col("alike_stateless") >= k, 1).when(F.col("alike_country") >= k, 0)
    # Written before the join, so that Spark can split a group that very many rows belong to.
    verdict = groups.select("exact", kept.alias("kept")).where("kept IS NOT NULL").checkpoint()
    return rows.join(verdict, "exact").select(
        "country_table", F.when(F.col("kept") == 2, F.col("state")).alias("state"),
        F.when(F.col("kept") >= 1, F.col("birth_decade")).alias("birth_decade"), "consulted_year", "vaccination_id",
    )
