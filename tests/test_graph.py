"""Tree walks and components on small made-up graphs."""

from convoy.operators import graph


def test_walk_statuses(spark):
    tags = spark.createDataFrame(
        [("r", "root", None), ("a", "A", "r"), ("b", "B", "a"), ("c", "C", "b"),
         ("x", "X", "y"), ("y", "Y", "x"), ("z", "Z", "x"), ("m", "M", "nowhere")],
        "id string, name string, parentTagId string")
    got = {r.tagId: r for r in graph.walk_to_roots(tags).collect()}
    assert got["c"].status == "ok" and got["c"].root_id == "r" and got["c"].path == ["c", "b", "a", "r"]
    assert got["r"].path == ["r"]
    assert {got[k].status for k in "xyz"} == {"cycle"}
    assert got["m"].status == "missing_parent" and got["m"].root_id is None


def labels(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in graph.components(edges, "a", "b").collect()}


def test_components_of_small_graphs(spark):
    assert labels(spark, [(3, 1), (2, 3), (9, 8), (7, 7), (5, 6), (5, 6), (None, 4)]) == {
        1: 1, 2: 1, 3: 1, 8: 8, 9: 8, 7: 7, 5: 5, 6: 5}
    assert labels(spark, []) == {}


def test_long_chain_closes_in_few_rounds(spark, monkeypatch):
    rounds = []
    write = graph.write_scratch
    monkeypatch.setattr(graph, "write_scratch", lambda df, why: rounds.append(why) or write(df, why))
    chain = [(1, 500)] + [(i + 1, i) for i in range(2, 500)]
    assert set(labels(spark, chain).values()) == {1}
    assert len(rounds) <= 20
