"""Neighbour lookups and type 2 history against brute force, with and without keys cut into time slices."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from ebbflow.operators.changes import heavy_keys, max_before, with_neighbor

BASE = dt.datetime(2022, 1, 1)


def sample(seed=7, keys=4, per_key=40):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        n = per_key * (10 if k == 0 else 1)  # key 0 is a hot key
        stamps = sorted(rnd.sample(range(0, 200_000), n))
        for s in stamps:
            rows.append((k, BASE + dt.timedelta(seconds=s, microseconds=rnd.randint(0, 5)), rnd.choice(["a", "b", None])))
    return rows


# No key, only the hot key, and every key is cut into slices of a minute or so, over several groups of slices.
CUTS = pytest.mark.parametrize("rows_per_window", [1000, 100, 0])


@CUTS
def test_previous_and_next_match_brute_force(spark, rows_per_window):
    rows = sample()
    df = spark.createDataFrame(rows, "id bigint, modified timestamp, v string")
    heavy = heavy_keys(df, rows_per_window=rows_per_window)
    assert (heavy.count() if heavy else 0) == {1000: 0, 100: 1, 0: 4}[rows_per_window]
    for direction in ("previous", "next"):
        got = {
            (r.id, r.modified): (r.nb_modified, r.nb_v)
            for r in with_neighbor(df, ["v"], heavy, direction=direction, prefix="nb_").collect()
        }
        by_key = {}
        for k, m, v in rows:
            by_key.setdefault(k, []).append((m, v))
        for k, seq in by_key.items():
            seq.sort()
            for i, (m, _) in enumerate(seq):
                j = i - 1 if direction == "previous" else i + 1
                want = seq[j] if 0 <= j < len(seq) else (None, None)
                assert got[(k, m)] == want


@CUTS
def test_max_before_matches_brute_force(spark, rows_per_window):
    rows = sample(seed=3)
    df = spark.createDataFrame([(k, m, len(v or "")) for k, m, v in rows], "id bigint, arrived timestamp, x int")
    heavy = heavy_keys(df, rows_per_window=rows_per_window)
    got = {(r.id, r.arrived): r.best for r in max_before(df, ["id"], "arrived", "x", "best", heavy).collect()}
    for k, m, _ in rows:
        earlier = [len(v or "") for k2, m2, v in rows if k2 == k and m2 < m]
        assert got[(k, m)] == (max(earlier) if earlier else None)


def test_history_of_empty_input_is_empty(spark):
    df = spark.createDataFrame([], "id bigint, modified timestamp, v string")
    assert heavy_keys(df) is None
    assert with_neighbor(df, ["v"], None).where(F.lit(True)).count() == 0
