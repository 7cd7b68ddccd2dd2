"""Version, change-event and linking jobs against plain SQL or brute force."""

import datetime as dt

import pytest
from tidymail.operators.linking import connected_components


def _t(h):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)


def _union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for node, value in pairs:
        by_value.setdefault(value, []).append(node)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_long_chain(spark):
    # A chain 0-1-2-...-40 linked through made-up shared values, plus loners.
    pairs = [(i, f"v{i}") for i in range(41)] + [(i + 1, f"v{i}") for i in range(40)]
    nodes = list(range(45))
    edges = spark.createDataFrame(pairs, "node long, value string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: r.component for r in connected_components(node_df, edges).collect()}
    want = _union_find_groups(pairs, nodes)
    assert got == {n: g for n, (g, _) in want.items()}
