"""Connected components on a long chain, a hub and isolated nodes."""

from unfurl.operators.graph import connected_components


def test_chain_hub_and_singletons(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(150)]
    hub = [("h", f"s{i:03d}") for i in range(200)]
    edges = spark.createDataFrame(chain[::-1] + hub, "src string, dst string")
    names = {n for e in chain + hub for n in e} | {"lonely"}
    nodes = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    got = {r["name"]: r["component"] for r in connected_components(nodes, edges).collect()}
    want = {n: ("c000" if n.startswith("c") else "h" if n == "h" or n.startswith("s") else n) for n in names}
    assert got == want
