from codebook.llm.components import connected_components


def test_chain_star_and_loops(spark):
    links = [(i, i + 1) for i in range(-20, 20)] + [(1000, i) for i in range(100, 400)] + [(7000, 7000), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: -20 for i in range(-20, 21)} | {i: 100 for i in [*range(100, 400), 1000]}


def test_no_links(spark):
    found = connected_components(spark.createDataFrame([], "x long, y long"))
    assert found.columns == ["node", "component"] and found.count() == 0
