"""Connected components on chains, stars and odd edges."""

from feedwright.operators.components import connected_components


def components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    return {r.node: r.component for r in found.collect()}


def test_long_chain_is_one_component(spark):
    assert components(spark, [(i, i + 1) for i in range(1000)]) == dict.fromkeys(range(1001), 0)


def test_star_pair_loop_and_null(spark):
    edges = [(9, i) for i in range(5, 9)] + [(1, 2), (2, 1), (4, 4), (None, 3)]
    assert components(spark, edges) == {**dict.fromkeys(range(5, 10), 5), 1: 1, 2: 1, 4: 4}


def test_no_edges(spark):
    assert components(spark, []) == {}
