"""Connected components on a made-up graph."""

from lotledger.operators import graph


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (1, 0)]
    roots = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(100, 160)}) == 1 and roots[0] != roots[100]


def test_planning_does_not_grow_with_the_rounds(spark):
    edges = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    plan = graph.connected_components(edges)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes().bit_length() < 1000
