"""Rule ledger: every quality rule runs once per document and leaves one bit.

The ledger keeps each document's measurements and a bit for each rule that it
fails. A policy is a named set of rules: applying another one, or asking what a
rule changes, reads the bits and never the texts again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.arrays import RangeHash, Texts, covered, inside, map_texts, mix, repeated, row_sums, rows_of
from ebbflow.sources.tables import read_input

WINDOW = 8
#: Rules in bit order: name, SQL over the measurements. Add new ones at the end: stored bits keep their meaning.
RULES = [
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "4 * n_symbols > n_words"),
    ("repeated_lines", "10 * n_dup_lines > 5 * n_lines"),
    ("upper_case", "10 * n_upper > 6 * (n_upper + n_lower)"),
    ("long_words", "word_chars > 25 * n_words"),
]
BASE_RULES = ["few_words", "repeated_windows"]
POLICIES = {
    "base": BASE_RULES,
    "strict-1": [*BASE_RULES, "symbols", "repeated_lines", "long_words"],
    "strict-2": [name for name, _ in RULES],
}
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER, _LOWER = (np.isin(np.arange(256), np.arange(x, x + 26)) for x in (65, 97))


def _measure(texts: Texts) -> list[np.ndarray]:
    data, words = texts.data, texts.words()
    in_words = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
    n_words = np.diff(words.offsets)

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(texts.offsets[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    row = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), texts.offsets[row + 1])
    # A line's own break is no part of it.
    ends = ends - ((ends > starts) & (data[ends - 1] == 10)) if len(starts) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, row = starts[full], ends[full], row[full]
    _, later = repeated(mix(RangeHash(texts.byte_values())(starts, ends) + row.astype(np.uint64)))
    lines = np.bincount(row, minlength=len(texts))
    dup_lines = np.bincount(row[later], minlength=len(texts))

    windows = RangeHash(words.hashes).windows(WINDOW)
    at = np.flatnonzero(inside(words.offsets, WINDOW, len(windows)))
    again, _ = repeated(mix(windows[at] + rows_of(words.offsets)[at].astype(np.uint64)))
    repeat_words = row_sums(words.offsets, covered(at[again], WINDOW, len(words.hashes)))

    def count(chosen: np.ndarray) -> np.ndarray:
        return row_sums(texts.offsets, chosen)

    chars = count(in_words & ((data & 0xC0) != 0x80))
    return [n_words, chars, count(_SYMBOLS[data]), dup_lines, repeat_words, lines, count(_UPPER[data]), count(_LOWER[data])]


def mask_of(rules: list[str]) -> int:
    """The bits of some rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and failed_rules (bit i: rule i of RULES fails), a row for every row of `docs`.

    Null and empty texts have no words and fail few_words alone. Repeated rows are
    measured alike; other columns of `docs` are not read.
    """
    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long, n_lower long"
    measured = map_texts(docs, columns, _measure)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, (_, rule) in enumerate(RULES)]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with `kept`: no rule of the policy fails."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rule, n_failed, and n_alone, the documents that would stay without this rule."""
    mask = mask_of(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of([r])).cast("long").alias("bit")) for r in POLICIES[policy]])
    each = patterns.select("bits", "count", F.explode(rules).alias("r")).select("bits", "count", "r.rule", "r.bit")
    failed = F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)
    alone = F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)
    return each.groupBy("rule").agg(F.sum(failed).alias("n_failed"), F.sum(alone).alias("n_alone"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, whether it fails the base rules, and the strictest policy's verdict."""
    ledger = rule_ledger(read_input(spark, folder, "documents"))
    base = F.col("failed_rules").bitwiseAND(F.lit(mask_of(BASE_RULES))) != 0
    judged = apply_policy(ledger, "strict-2").withColumn("base_failed", base)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "failed_rules", "n_lines", "n_upper", "n_lower")
