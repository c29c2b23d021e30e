"""Connected components of customer ids against a brute-force union-find."""

from __future__ import annotations

import datetime as dt

from feedwright.operators import identity
from tests.conftest import staging


def brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for cid, name, dob in rows:
        find(cid)
        canon = cid.strip(" ").lstrip("0")
        for key in [("i", canon)] + ([("p", dob, name.strip(" ").lower())] if dob and name is not None else []):
            if key in keys:
                union(keys[key], cid)
            else:
                keys[key] = cid
    clusters = {}
    for cid in parent:
        clusters.setdefault(find(cid), []).append(cid)
    return {cid: (min(members), len(members)) for members in clusters.values() for cid in members}


def test_components_follow_chains(spark):
    born = dt.date(1970, 1, 1)
    rows = [
        ("0042", "Ann", born),
        ("42 ", "ann ", None),
        ("0099", " ANN", born),
        ("0099", "Bob", dt.date(1980, 1, 1)),
        ("7", "Bob", dt.date(1980, 1, 1)),
        ("00007", "Cy", None),
        ("5", "Dee", None),
        ("6", "Dee", dt.date(1990, 1, 1)),
    ]
    df = staging(spark, [(i, 1, n, c, born, None, None, None, None, None, b, None, True) for i, (c, n, b) in enumerate(rows)])
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.identity_resolution(df).collect()}
    assert got == brute_force(rows)
    assert got["7"] == ("00007", 5)
    assert got["5"] == ("5", 1)
