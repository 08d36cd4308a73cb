"""Connected components against a plain union-find."""

import random

from ebbflow.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, group in pairs:
        groups.setdefault(group, []).append(node)
        find(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: min(ms) for ms in comps.values() for n in ms}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(0, 60), f"g{rnd.randint(0, 40)}") for _ in range(120)]
    pairs += [(i, f"chain{i}") for i in range(100, 120)] + [(i + 1, f"chain{i}") for i in range(100, 120)]
    df = spark.createDataFrame(pairs, "id bigint, grp string")
    got = {r.id: r.component for r in connected_components(df, "id", "grp").collect()}
    assert got == union_find(pairs)


def test_long_chain_settles_within_the_round_limit(spark):
    # 300 nodes linked one after another: plain propagation would need about 300 rounds.
    pairs = [(i, f"link{i}") for i in range(300)] + [(i + 1, f"link{i}") for i in range(300)]
    pairs += [(1000, "alone")]
    df = spark.createDataFrame(pairs, "id bigint, grp string")
    got = {r.id: r.component for r in connected_components(df, "id", "grp").collect()}
    assert got == union_find(pairs)
