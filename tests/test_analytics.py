"""Analytics checked against brute-force versions, exact counts or stated error bounds."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from starmart.operators.components import connected_components
from starmart.operators.itemsets import frequent_itemsets
from starmart.operators.numbering import global_row_index, ntile_from_index


def test_global_row_index_matches_sorting(spark):
    data = [(random.Random(i).randint(0, 50), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(data, "v int, k string").repartition(7)
    got = sorted((r.row_index, r.v, r.k) for r in global_row_index(df, ["v", "k"]).collect())
    want = [(i, v, k) for i, (v, k) in enumerate(sorted(data))]
    assert got == want


@pytest.mark.parametrize("n", [1, 4, 5, 7, 23])
def test_ntile_formula(spark, n):
    df = spark.range(n).select(F.col("id").alias("i"), F.lit(n).alias("t"))
    got = [r[0] for r in df.select(ntile_from_index(F.col("i"), F.col("t"), 5)).collect()]
    q, r = divmod(n, 5)
    want = []
    for g in range(5):
        want += [g + 1] * (q + (1 if g < r else 0))
    assert got == want


def union_find_clusters(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = defaultdict(list)
    for node, via in pairs:
        by_via[via].append(node)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_brute_force(spark):
    # A chain, a star on one shared value, an isolated node and a null link.
    pairs = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "z"), ("d", "z"),
             ("e", "hub"), ("f", "hub"), ("g", "hub"), ("h", None)]
    nodes = sorted({p[0] for p in pairs} | {"i"})
    links = spark.createDataFrame(pairs, "node string, via string")
    comps = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"), links, "node", "via")
    got = {r.node: r.component for r in comps.collect()}
    want = union_find_clusters([p for p in pairs if p[1] is not None], nodes)
    assert got == {n: c for n, (c, _) in want.items()}


def test_long_chain_settles(spark):
    n = 300
    pairs = [(f"n{i:04d}", f"v{i}") for i in range(n)] + [(f"n{i + 1:04d}", f"v{i}") for i in range(n - 1)]
    links = spark.createDataFrame(pairs, "node string, via string")
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "node string")
    comps = connected_components(nodes, links, "node", "via", max_rounds=40).collect()
    assert len(comps) == n and {r.component for r in comps} == {"n0000"}


def test_frequent_itemsets_brute_force(spark):
    # Made-up baskets with a repeated line, a null item and a null basket.
    baskets = {"o1": ["a", "b", "c"], "o2": ["a", "b", "c", "c"], "o3": ["a", "b"], "o4": ["b", "c", None],
               "o5": ["a", "c"], None: ["a", "b"]}
    rows = [(o, i) for o, items in baskets.items() for i in items]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {tuple(r.items): r.orders for r in frequent_itemsets(df, "order_id", "product_id", 2, 3).collect()}
    sets = [set(i for i in items if i) for o, items in baskets.items() if o]
    want = {}
    from itertools import combinations
    universe = sorted(set().union(*sets))
    for k in (1, 2, 3):
        for combo in combinations(universe, k):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= 2:
                want[combo] = n
    assert got == want
