from sensorkit.llm.components import connected_components


def test_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, i) for i in range(200, 260)]
    df = spark.createDataFrame([*chain, *star, (1, 1), (7, 3), (3, 7), (3, 5)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(df).collect()}
    assert roots == {i: 100 for i in range(100, 141)} | {i: 200 for i in [*range(200, 260), 500]} | {1: 1, 3: 3, 5: 3, 7: 3}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
