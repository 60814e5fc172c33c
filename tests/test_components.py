from dispensary.functions.graph import components
from dispensary.sources.snapshot import checkpoint_cut


def test_long_chains_and_lone_nodes_get_their_smallest_label(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200)]
    edges = spark.createDataFrame([*chain, ("x", "x"), ("z", "y"), ("y", "z")], "a string, b string")
    labels = {r.node: r.label for r in components(edges, checkpoint_cut).collect()}
    assert labels == {**{f"n{i:03}": "n000" for i in range(201)}, "x": "x", "y": "y", "z": "y"}
