"""Current-state merge: the edge cases of applying changes, and batching independence."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbflow.operators.changes import latest_per_key
from ebbflow.operators.upsert import InvalidChangeError, upsert

T1 = dt.datetime(2022, 1, 1, 9, 0, 0, 0)
T2 = dt.datetime(2022, 1, 1, 9, 0, 0, 1)  # one microsecond later
L0 = dt.datetime(2021, 12, 31, 0, 0, 0)

SCHEMA = "id bigint, v string, created timestamp, modified timestamp, _source string, _load_date timestamp"
CHANGE = "id bigint, v string, created timestamp, modified timestamp, land_path string"
COLS = ["id", "v", "created", "modified", "_source", "_load_date"]


def target(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE)


ORDER = ["v", "created"]


def run(spark, tgt, chg, **kw):
    out = upsert(target(spark, tgt), changes(spark, chg), columns=COLS, order=ORDER, **kw)
    return sorted((r.id, r.v, r.modified, r._source) for r in out.collect())


def test_insert_into_empty(spark):
    assert run(spark, [], [(1, "a", T1, T1, "f1")]) == [(1, "a", T1, "f1")]


def test_update_one_microsecond_later(spark):
    assert run(spark, [(1, "a", T1, T1, "s", L0)], [(1, "b", T1, T2, "f2")]) == [(1, "b", T2, "f2")]


def test_late_row_is_ignored(spark):
    assert run(spark, [(1, "b", T1, T2, "s", L0)], [(1, "a", T1, T1, "f1")]) == [(1, "b", T2, "s")]


def test_two_versions_in_one_batch(spark):
    assert run(spark, [], [(1, "b", T1, T2, "f2"), (1, "a", T1, T1, "f1")]) == [(1, "b", T2, "f2")]


def test_untouched_key_is_kept(spark):
    assert run(spark, [(1, "a", T1, T1, "s", L0)], [(2, "b", T1, T1, "f")]) == [(1, "a", T1, "s"), (2, "b", T1, "f")]


def test_null_payload_replaces_whole_row(spark):
    assert run(spark, [(1, "a", T1, T1, "s", L0)], [(1, None, T1, T2, "f")]) == [(1, None, T2, "f")]


def test_replay_keeps_row_and_lineage(spark):
    out = upsert(target(spark, [(1, "a", T1, T1, "s", L0)]), changes(spark, [(1, "a", T1, T1, "f")]), columns=COLS, order=ORDER)
    assert [(r.v, r._source, r._load_date) for r in out.collect()] == [("a", "s", L0)]


def test_tie_goes_to_greatest_text_in_any_order(spark):
    a = run(spark, [], [(1, "a", T1, T1, "f1"), (1, "b", T1, T1, "f2")])
    b = run(spark, [], [(1, "b", T1, T1, "f2"), (1, "a", T1, T1, "f1")])
    c = run(spark, run_state(spark, [(1, "b", T1, T1, "f2")]), [(1, "a", T1, T1, "f1")])
    assert a == b == c == [(1, "b", T1, "f2")]


def run_state(spark, chg):
    out = upsert(target(spark, []), changes(spark, chg), columns=COLS, order=ORDER)
    return [tuple(r) for r in out.select(*COLS).collect()]


@pytest.mark.parametrize("bad", [(None, "b", T1, T2, "f"), (1, "b", T1, None, "f")])
def test_null_key_or_sequence_fails_the_batch(spark, bad):
    with pytest.raises(InvalidChangeError):
        run(spark, [(1, "a", T1, T1, "s", L0)], [bad])
    assert run(spark, [(1, "a", T1, T1, "s", L0)], [bad], on_invalid="skip") == [(1, "a", T1, "s")]


def test_empty_batch_changes_nothing(spark):
    assert run(spark, [(1, "a", T1, T1, "s", L0)], []) == [(1, "a", T1, "s")]


def test_composite_key(spark):
    schema = "k1 bigint, k2 string, v string, created timestamp, modified timestamp, _source string, _load_date timestamp"
    cols = ["k1", "k2", "v", "created", "modified", "_source", "_load_date"]
    tgt = spark.createDataFrame([(1, "x", "a", T1, T1, "s", L0), (1, "y", "a", T1, T1, "s", L0)], schema)
    chg = spark.createDataFrame([(1, "x", "b", T1, T2, "f")], "k1 bigint, k2 string, v string, created timestamp, modified timestamp, land_path string")
    out = upsert(tgt, chg, keys=("k1", "k2"), columns=cols, order=ORDER, broadcast_key_limit=0)
    assert sorted((r.k1, r.k2, r.v) for r in out.collect()) == [(1, "x", "b"), (1, "y", "a")]


change_rows = st.lists(
    st.tuples(
        st.integers(0, 4),
        st.sampled_from(["a", "b", "c", None]),
        st.integers(0, 3),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(rows=change_rows, cut=st.integers(1, 24), data=st.data())
def test_folding_batches_equals_one_pass(spark, rows, cut, data):
    """However the feed is split, reordered or replayed, folding upserts equals the latest per key."""
    feed = [(k, v, T1, T1 + dt.timedelta(seconds=s), f"f{i}") for i, (k, v, s) in enumerate(rows)]
    shuffled = data.draw(st.permutations(feed))
    replay = shuffled + shuffled[: cut // 2]
    first, second = replay[:cut], replay[cut:]
    state = target(spark, [])
    for part in (first, second):
        if part:
            state = spark.createDataFrame(
                [tuple(r) for r in upsert(state, changes(spark, part), columns=COLS, order=ORDER).select(*COLS).collect()], SCHEMA
            )
    folded = sorted((r.id, r.v, r.modified) for r in state.collect())
    once = latest_per_key(changes(spark, feed).drop("land_path"), order=ORDER)
    expected = sorted((r.id, r.v, r.modified) for r in once.collect())
    assert folded == expected
