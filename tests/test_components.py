"""Connected components against a union-find computed in Python."""

from __future__ import annotations

import random

from comparison import data_dir
from keyfold.operators.components import connected_components
from keyfold.plans import identity


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_random_graphs_and_long_chain(spark):
    rng = random.Random(3)
    cases = [[(f"n{rng.randrange(60):03d}", f"n{rng.randrange(60):03d}") for _ in range(70)]]
    cases.append([(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)])
    cases.append([("hub", f"s{i:03d}") for i in range(200)] + [("x", "y"), ("z", "z")])
    for edges in cases:
        df = spark.createDataFrame(edges, "src string, dst string")
        got = {r.node: r.component for r in connected_components(df).collect()}
        assert got == union_find(edges)


def test_one_id_components_matches_union_find(spark):
    source = data_dir("sf0.01")
    mapping = identity.id_mapping(spark, source).collect()
    edges = [("0" + r.user_id, "1" + r.device_id) for r in mapping]
    label = union_find(edges)
    users = {}
    for node, root in label.items():
        users.setdefault(root, set()).add(node)
    got = {r.user_id: r for r in identity.one_id_components(spark, source).collect()}
    assert set(got) == {r.user_id for r in mapping}
    for user, row in got.items():
        members = users[label["0" + user]]
        assert row.one_id == label["0" + user][1:]
        assert row.group_users == sum(1 for m in members if m[0] == "0")
        assert row.group_devices == sum(1 for m in members if m[0] == "1")
