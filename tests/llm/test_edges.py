"""Odd inputs for every operator on documents: empty tables, repeated rows, clashing columns, and very long texts.

All texts, addresses and credentials here are made up for the tests.
"""

import math
import random
import time

import pytest

from ebbflow.llm import decontamination, packing, pseudonyms, quality_rules, secret_scan, substring_dedup, suffix_dedup

COLUMNS = "doc_id long, text string, source string, n_words string, found string, seed int, start int, kind string, spans string, copy int, key int"
BENCHMARK = [(1, "one two three four five six seven eight nine ten eleven twelve thirteen")]

OPERATORS = {
    "pseudonyms": lambda docs: pseudonyms.pseudonymise(docs, "key").select("doc_id", "text"),
    "quality rules": quality_rules.rule_ledger,
    "packing": lambda docs: packing.pack(docs, capacity=100).select("doc_id", "piece", "n_words", "text"),
    "secrets": secret_scan.scan,
    "decontamination": lambda docs: decontamination.drop_contaminated(docs, docs.sparkSession.createDataFrame(BENCHMARK, "item_id long, text string")).select("doc_id", "text"),
    "repeated bytes": suffix_dedup.without_repeats,
    "repeated words": substring_dedup.without_repeats,
}


def table(spark, rows):
    return spark.createDataFrame([(i, t, "s", *[None] * 8) for i, t in rows], COLUMNS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_repeated_and_long(spark, name):
    run = OPERATORS[name]
    assert run(table(spark, [])).collect() == []
    long = [f"{'w' * 400_000} x", "1" * 400_000, "x@" + "a.b" * 130_000, "word " * 80_000]
    texts = [None, "", "call 212-555-0100 pwd: x9$Kq!2pLm#z", *long]
    rows = [(i, t) for i, t in enumerate(texts)] + [(2, texts[2])] * 3 + [(None, "no id"), (None, None)]
    began = time.monotonic()
    got = run(table(spark, rows)).collect()
    assert time.monotonic() - began < 60
    if name == "packing":
        assert sum(r.n_words for r in got) == sum(len((t or "").split()) for _, t in rows)
    else:
        assert len(got) == len(rows)
        assert len({str(r) for r in got if r.doc_id == 2}) == 1


def test_addresses_end_where_mail_systems_end_them(spark):
    texts = ["x@a" + ".b" * 300_000, "y" * 300_000 + "@b.com", "me.you@mail.example.co.uk, x", "5" * 300_000, "a@" * 300_000]
    docs = pseudonyms.pseudonymise(table(spark, list(enumerate(texts))), "made-up-key")
    out = [r.text for r in docs.orderBy("doc_id").collect()]
    assert [a == b for a, b in zip(texts, out, strict=True)] == [True, True, False, True, True]
    assert out[2].endswith("@mail.example.co.uk, x")
    assert "made-up-key" not in docs._jdf.queryExecution().toString()


def plain_guess_cost(value):
    """The cheapest way to cut a value, over all places in order."""
    low, s = value.lower(), secret_scan
    best = [0.0] + [math.inf] * len(low)
    for at in range(len(low)):
        ways = {at + 1: s._pool(low[at])}

        def add(end, cost):
            ways[end] = min(ways.get(end, math.inf), cost)

        run = next((i for i in range(at, len(low)) if low[i] != low[at]), len(low))
        if run - at >= 3:
            add(run, s._pool(low[at]) + math.log10(run - at))
        walk = next((i for i in range(at + 1, len(low)) if not s._next_to(low[i - 1], low[i])), len(low))
        if walk - at >= 4:
            add(walk, 1.6 + 0.3 * (walk - at))
        if low[at].isdigit() and (date := s._DATE.match(low, at)):
            add(date.end(), 2.0 if date.end() - at == 4 else 4.6)
        for end in range(at + 3, min(len(low), at + s.LONGEST_WORD) + 1):
            word = low[at:end]
            if word.isalpha() and word in s._RANK:
                add(end, s._RANK[word] + 0.3)
            elif word.isalpha() and len(word) >= 4 and s._WORDLIKE.fullmatch(word):
                add(end, 5.0)
        for end, cost in ways.items():
            best[end] = min(best[end], best[at] + cost)
    return best[-1]


def test_guess_cost_is_the_least_and_quick():
    rng = random.Random(4)
    parts = ["password", "qwerty", "2019-04-05", "1999", "aaaa", "zxcvbnm", "hunter", "x", "$", "7", "Éa", "sun", "lope"]
    for _ in range(3000):
        value = "".join(rng.choices(parts, k=rng.randint(1, 6)))
        want, got = plain_guess_cost(value), secret_scan.guess_cost(value)
        assert math.isclose(got, want) if want < secret_scan.LEAST_COST else got >= secret_scan.LEAST_COST
    for value in ("qw" * 500_000, "a" * 1_000_000, "password" * 125_000, "x9$K" * 250_000):
        began = time.monotonic()
        secret_scan.guess_cost(value)
        assert time.monotonic() - began < 1
    text = "password=abcdef " * 30_000
    assert len(secret_scan.find_secrets(text)) == 30_000


@pytest.mark.parametrize("operator", [suffix_dedup.without_repeats, substring_dedup.without_repeats])
def test_many_equal_rows_take_no_longer_than_different_ids(spark, operator):
    text = " ".join(f"w{i}" for i in range(120))
    rows = operator(table(spark, [(None, text)] * 3000).repartition(4)).collect()
    assert len(rows) == 3000 and len(set(rows)) == 1 and rows[0].n_removed == (len(text) if operator is suffix_dedup.without_repeats else 120)


def test_equal_rows_are_packed_in_many_groups(spark):
    rows = packing.pack(table(spark, [(None, "a b c d e f g h")] * 400), capacity=50, group_chars=400).collect()
    assert len(rows) == 400 and len({r.pack_group for r in rows}) > 4
