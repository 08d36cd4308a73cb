"""The similarity join against all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from ebbflow.llm.jaccard_join import LARGE_SET, keep_one, linked, orders, prefix_keys, prefix_length, similar_groups
from ebbflow.llm.prefix_ranges import range_keys, shingles_needed

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text, each=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + each]) for i in range(len(words) - each + 1)} if len(words) >= each else {tuple(words)} - {()}


def _rows():
    """Invented texts: groups of near copies of many sizes, short ones, copies, repeated and missing ids."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 6))) for _ in range(900)]
    texts = [None, "", "a", "A", "a b", "a b", "b a", "A b C", "a b c"]
    for size in (6, 12, 14, 25, 40, 90, 200, 700):
        base = rng.choices(words, k=size)
        for _ in range(14):
            share = rng.choice([0, 0.005, 0.01, 0.02, 0.04])
            copy = [w if rng.random() >= share else rng.choice(words) for w in base]
            texts.append(" ".join(copy[: len(copy) - rng.choice([0, 0, 1, size // 20])]).title())
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts, strict=True), (None, "a b c"), (ids[20], texts[20])]


def _expected(rows, each=3, percent=90):
    sets = [(i, _shingles(t, each)) for i, t in rows if i is not None]
    low = {i: i for i, _ in rows}
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    moved = True
    while moved:
        moved = False
        for a, b in links:
            least = min(low[a], low[b])
            moved |= low[a] != low[b]
            low[a] = low[b] = least
    return sorted(((i, len(_shingles(t, each)), low[i]) for i, t in rows), key=str), len(links)


@pytest.mark.parametrize(("block", "each", "percent"), [(1024, 3, 90), (3, 3, 90), (1024, 5, 80)])
def test_components_match_all_pairs(spark, block, each, percent):
    rows = _rows()
    want, links = _expected(rows, each, percent)
    assert links > 100
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    assert sorted((tuple(r) for r in similar_groups(docs, block, each, percent).collect()), key=str) == want


def test_large_groups_of_near_copies_are_dealt_out(spark, monkeypatch):
    """Made-up texts: 600 copies of one text with a word changed in each, and 40 that share much of it but are not similar."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    texts = [[*base[:k], f"x{i}", *base[k + 1 :]] for i, k in enumerate(rng.choices(range(200), k=600))]
    texts += [[*base[:170], *(f"y{i}_{k}" for k in range(30))] for i in range(40)]
    most, apply = [], GroupedData.applyInArrow

    def counted(grouped, compare, schema):
        most.append(grouped.count().agg(F.max("count")).first()[0] or 0)
        return apply(grouped, compare, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", counted)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_groups(docs, block=8).collect()}
    assert got == {i: 0 if i < 600 else i for i in range(640)}
    assert max(most) < 6000


@pytest.mark.parametrize("documents", [100, 10**5, 10**9])
def test_similar_sets_always_share_a_range(documents):
    rng, needed = np.random.default_rng(2), shingles_needed(documents)
    for size in (*range(10, 60), 333, 1200):
        for _ in range(20):
            # As different as similar sets can be; what only one of them has is dealt out at random.
            union = rng.integers(0, 2**64, size, dtype=np.uint64)
            alone = size // 10
            cut = int(rng.integers(0, alone + 1))
            x, y = np.sort(union[cut:]), np.sort(np.concatenate((union[:cut], union[alone:])))
            assert np.intersect1d(range_keys(x, needed, 90), range_keys(y, needed, 90)).size


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_sets_share_a_prefix(percent):
    rng = np.random.default_rng(1)
    short, smallest = prefix_length(percent), 100 // (100 - percent)
    for size in (*range(smallest, 40), 100, 333, 1200):
        for length, least in ((short, smallest), (2 * short, LARGE_SET)):
            if size < least:
                continue
            factors = orders(length, least, percent)
            for _ in range(40):
                # As different as similar sets can be; what only one of them has is dealt out at random.
                union = rng.integers(0, 2**64, size, dtype=np.uint64)
                alone = size * (100 - percent) // 100
                cut = int(rng.integers(0, alone + 1))
                x, y = union[cut:], np.concatenate((union[:cut], union[alone:]))
                assert np.intersect1d(prefix_keys(x, length, factors), prefix_keys(y, length, factors)).size


def test_links_lead_through_other_sets():
    sets = [np.arange(a, a + 100) for a in (0, 4, 8, 300, 12)]
    offsets = np.arange(6) * 100
    assert linked(offsets, np.concatenate(sets)).tolist() == [0, 0, 0, 3, 0]


def test_one_of_each_group_stays(spark):
    rows = _rows()
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    want = {i for i, _, low in _expected(rows)[0] if i is None or i == low}
    assert {r.doc_id for r in kept.collect()} == want
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert keep_one(empty).count() == 0
