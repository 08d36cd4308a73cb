"""Moved middles against plain string slices, and exact round trips, on made-up texts."""

import hashlib
import random
import re

from ebbflow.llm import fill_in_middle

SCHEMA = "doc_id long, text string, output string, form string"


def plain_result(doc_id, text, changed, suffix_first, seed=7):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or c % 100 >= changed:
        return len(lines), "plain", None, None, text
    low, high = sorted(x % (len(lines) + 1) for x in (a, b))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    spm = d % 100 < suffix_first
    new = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), new


def test_middles_move_as_string_slices_do_and_come_back(spark):
    rng = random.Random(3)
    parts = ["a", "é", "\n", "\n\n", "<", "P>", ">", "<S", "漢字 ", "word ", "😀", "\r\n"]
    texts = [None, "", "\n", "x", "<P>", "a<M>b\nc", "<P\n>", *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400))]
    texts += [texts[20]] * 3 + ["line é\n" * 150_000, "w" * 1_000_000]
    rows = [(i, t, "other", "other") for i, t in enumerate(texts)] + [(5, "a\nb\nc", None, None), (None, "a\nb\nc", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    for changed, suffix_first in ((100, 50), (60, 20)):
        got = fill_in_middle.restore(fill_in_middle.fill_in_middle(docs, changed, suffix_first)).collect()
        want = [(i, *plain_result(i, t, changed, suffix_first), t or "") for i, t, *_ in rows]
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(spark.createDataFrame([], SCHEMA))).collect() == []
