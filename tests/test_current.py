"""Ranking, top-1 per customer and the two merge policies."""

from __future__ import annotations

from feedwright.operators import current
from tests.conftest import d, staging


def rows(spark):
    return staging(
        spark,
        [
            (1, 1, "Al", "0007", d("2020-01-01"), d("2024-05-01"), None, None, None, "USA  ", None, None, False),
            (2, 1, "Al", "0007", d("2020-01-01"), d("2024-05-01"), None, None, None, "AU   ", None, None, False),
            (3, 1, "Al", "0007", d("2020-01-01"), d("2023-01-01"), None, None, None, "IND", None, None, False),
            (4, 1, "Bea", "7", d("2020-01-01"), d("2022-01-01"), None, None, None, " uk\t", None, None, False),
            (5, 1, "Cal", "0008", d("2020-01-01"), None, None, None, None, "CAN", None, None, False),
            (6, 1, "Cal", "0008", d("2020-01-01"), d("2021-01-01"), None, None, None, None, None, None, False),
            (7, 1, "Dee", "0009", d("2020-01-01"), d("2019-01-01"), None, None, None, "PHL", None, None, False),
        ],
    )


def test_latest_ties_go_to_later_arrival_and_trim(spark):
    got = {r.customer_id: (r.country, r.last_consulted_date) for r in current.latest_per_customer(current.rankable(rows(spark))).collect()}
    assert got == {"0007": ("AU", d("2024-05-01")), "7": (" uk\t", d("2022-01-01")), "0009": ("PHL", d("2019-01-01"))}


def test_rank_has_no_gaps(spark):
    ranks = [(r.customer_id, r.id, r.rn) for r in current.rank_consultations(current.rankable(rows(spark))).collect()]
    assert sorted(ranks) == [("0007", 1, 2), ("0007", 2, 1), ("0007", 3, 3), ("0009", 7, 1), ("7", 4, 1)]


def stored(spark):
    return spark.createDataFrame(
        [
            ("0007", "Al", "CAN", d("2025-01-01")),
            ("0009", "Dee", "usa", None),
            ("0010", None, "", d("2020-02-02")),
        ],
        "customer_id string, customer_name string, country string, last_consulted_date date",
    )


def test_overwrite_policy(spark):
    latest = current.latest_per_customer(current.rankable(rows(spark)))
    got = {r.customer_id: (r.country, r.last_consulted_date) for r in current.upsert_overwrite(stored(spark), latest).collect()}
    assert got == {
        "0007": ("AU", d("2024-05-01")),
        "7": (" uk\t", d("2022-01-01")),
        "0009": ("PHL", d("2019-01-01")),
        "0010": ("", d("2020-02-02")),
    }


def test_newest_policy_never_goes_back(spark):
    latest = current.latest_per_customer(current.rankable(rows(spark)))
    merged = current.upsert_newest(stored(spark), latest)
    got = {r.customer_id: (r.country, r.last_consulted_date) for r in merged.collect()}
    assert got["0007"] == ("CAN", d("2025-01-01"))
    assert got["0009"] == ("PHL", d("2019-01-01"))
    moves = {r.customer_id: r.is_backdated for r in current.country_moves(stored(spark), current.upsert_overwrite(stored(spark), latest)).collect()}
    assert moves == {"0007": True, "0009": False}
