from salesflow.operators.components import components


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (5, 5), (None, 3)], "one int, other int")
    got = {r.node: r.component for r in components(edges, "one", "other").collect()}
    assert got == {**dict.fromkeys(range(21), 0), 30: 30, 31: 30}
    assert components(edges.limit(0), "one", "other").count() == 0
