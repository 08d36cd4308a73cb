"""Repeated passages against brute force over all windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from ebbflow.llm import substring_dedup, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Invented texts with copies, near copies, periodic parts, nulls and repeated rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdéf", k=rng.randint(1, 5))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    base, passage = prose(120), prose(30)
    near = [" ".join(w if rng.random() > 0.03 else "xx" for w in base.split()) for _ in range(12)]
    texts = [None, "", " \n", base, base, *near, "be " * 70, "be " * 20 + prose(9) + " be" * 30, prose(10) + " " + passage + "\t" + prose(7), passage, prose(4000)]
    texts += [prose(rng.randint(1, 60)) + " " + passage + " " + prose(rng.randint(1, 60)) for _ in range(10)]
    rows = list(enumerate(texts)) + [(3, base), (3, prose(50)), (None, passage), (None, None)]
    return rows


def _covered(items, window):
    counts = Counter(tuple(x[i : i + window]) for x in items for i in range(len(x) - window + 1))
    out = []
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - window + 1):
            if counts[tuple(x[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append(gone)
    return out


@pytest.mark.parametrize("most_texts", [20_000, 1])
def test_words_match_brute_force(spark, most_texts):
    rows = _texts()
    items = [WORD.findall(t or "") for _, t in rows]
    want = []
    for (doc, _), x, gone in zip(rows, items, _covered(items, 12), strict=True):
        kept = [w for w, g in zip(x, gone, strict=True) if not g]
        want.append((doc, len(x), sum(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    got = [tuple(r) for r in substring_dedup.without_repeats(docs, 12, most_texts).collect()]
    assert Counter(got) == Counter(want)


@pytest.mark.parametrize("most_texts", [20_000, 1])
def test_bytes_match_brute_force(spark, most_texts):
    rows = _texts()
    items = [(t or "").encode() for _, t in rows]
    want = []
    for (doc, _), x, gone in zip(rows, items, _covered(items, 40), strict=True):
        kept = bytes(c for c, g in zip(x, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((doc, len(x), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in suffix_dedup.without_repeats(docs, 40, 16, most_texts).collect()]
    assert Counter(got) == Counter(want)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.without_repeats(docs).count() == 0
    assert suffix_dedup.without_repeats(docs).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(3)
    for values in (rng.integers(1, 3, 2000), np.ones(700, int), np.tile([1, 2, 3], 300), np.array([5])):
        array = suffix_dedup.suffix_array(values)
        text = bytes(values.astype(np.uint8))
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffix_dedup.common_prefixes(values, array, 50)
        for slot in range(1, len(array)):
            a, b = text[array[slot] :], text[array[slot - 1] :]
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[slot] == min(n, 50)


def test_shards_are_merged():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 3, n).astype(np.uint64) for n in (50, 80, 30, 50, 4, 90)]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in texts])))
    values = np.concatenate(texts)
    units = suffix_dedup.Units(values, offsets, offsets, offsets)
    copies = np.array([1, 1, 2, 1, 1, 1])
    whole = suffix_dedup.by_suffixes(units, copies, 6)
    assert whole.any() and not whole.all()
    assert (suffix_dedup.by_suffixes(units, copies, 6, shard_bytes=60) == whole).all()
    assert (substring_dedup.double_up(units, copies, 6) == whole).all()
