"""Secrets in texts: fixed credential formats, and values in a credential's place that are costly to guess.

What stands where a password would ("pwd: ...", "passphrase is ...") is a secret if
guessing it takes long. The cost is the least over all ways to cut the value into
common words, word-like letters, dates, repeats, keyboard walks and random signs.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from heapq import heappop, heappush
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ebbflow.llm.arrays import Texts, map_texts
from ebbflow.sources.tables import read_input

_VALUE = r"([A-Za-z0-9+/_.=-]+)"
KINDS = {
    "assign": (re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?" + _VALUE, re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}
CONTEXT = re.compile(
    r"(?<![a-z])(?:pwd|pass(?:phrase|code|word|wd)|credentials?|bearer|(?:private|access|encryption)[_ -]?key|secret|token|api[_ -]?key)"
    r"[\"']?(?:\x20+is\x20+|\x20*(?:=>|:=|[:=])\x20*|\x20+)[\"'`]?([^\s\"'`]{8,})",
    re.IGNORECASE | re.ASCII,
)
_HINTS = (b"pass", b"pwd", b"secret", b"token", b"key", b"credential", b"bearer")
#: Values that take at least 10 to this power guesses are secrets.
LEAST_COST = 12.0
COMMON = """password pass secret token admin login user letmein welcome changeme default example test demo
master dragon monkey shadow sunshine princess football baseball superman batman iloveyou trustno hello freedom
whatever qazwsx michael jordan hunter ranger summer winter spring autumn access server database system root""".split()
_RANK = {word: math.log10(i + 2) for i, word in enumerate(COMMON)}
_KEYS = {key: (row, column) for row, keys in enumerate(("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")) for column, key in enumerate(keys)}
_DATE = re.compile(r"(?:(?:19|20)\d\d[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d)")
_WORDLIKE = re.compile(r"[^aeiouy]{0,3}(?:[aeiouy]{1,2}[^aeiouy]{1,3})*[aeiouy]{0,2}")
_RUN = re.compile(r"(.)\1*", re.DOTALL)
LONGEST_WORD = 16


def _next_to(one: str, other: str) -> bool:
    """Whether two signs are neighbours on the keyboard."""
    a, b = _KEYS.get(one), _KEYS.get(other)
    return a is not None and b is not None and a != b and abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1


def _pool(char: str) -> float:
    return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def guess_cost(value: str, limit: float = LEAST_COST) -> float:
    """The power of ten of the guesses that `value` takes when cut in the cheapest way; from `limit` on, a lower bound.

    Places are settled in the order of their cost, so the search ends once every way on
    costs at least the limit. Each place is near the start or behind a long repeat, and
    the time hardly depends on the value's length.
    """
    low = value.lower()
    best, queue = {0: 0.0}, [(0.0, 0)]

    def reach(end: int, cost: float) -> None:
        if cost < best.get(end, math.inf):
            best[end] = cost
            heappush(queue, (cost, end))

    while queue:
        here, at = heappop(queue)
        if at == len(low) or here >= limit:
            return here
        if here > best[at]:
            continue
        char = low[at]
        reach(at + 1, here + _pool(char))
        run = _RUN.match(low, at).end()
        if run - at >= 3:
            reach(run, here + _pool(char) + math.log10(run - at))
        walk = at + 1
        while walk < len(low) and here + 1.6 + 0.3 * (walk - at) < limit and _next_to(low[walk - 1], low[walk]):
            walk += 1
        if walk - at >= 4:
            reach(walk, here + 1.6 + 0.3 * (walk - at))
        if char.isdigit() and (date := _DATE.match(low, at)):
            reach(date.end(), here + (2.0 if date.end() - at == 4 else 4.6))
        for end in range(at + 3, min(len(low), at + LONGEST_WORD) + 1):
            word = low[at:end]
            if not word.isalpha():
                break
            if word in _RANK:
                reach(end, here + _RANK[word] + 0.3)
            elif len(word) >= 4 and _WORDLIKE.fullmatch(word):
                reach(end, here + 5.0)
    return 0.0


def find_secrets(text: str, hinted: bool = True, hexed: bool = True) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in code points; `guess` marks what only its guess cost gives away."""
    found = []
    for order, (kind, (pattern, least)) in enumerate(KINDS.items()):
        if (hinted, "AKIA" in text, hexed)[order]:
            found += [(m.start(), m.end(), order, kind) for m in pattern.finditer(text) if len(m[1]) >= least]
    base = sorted(found)
    if hinted:
        starts, ends = [x[0] for x in base], list(accumulate((x[1] for x in base), max))
        for m in CONTEXT.finditer(text):
            before = bisect_left(starts, m.end(1))
            taken = before > 0 and ends[before - 1] > m.start(1)
            if not taken and guess_cost(m[1]) >= LEAST_COST:
                found.append((m.start(1), m.end(1), len(KINDS), "guess"))
    return [(start, end, kind) for start, end, _, kind in sorted(found)]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))


def _long_hex(texts: Texts) -> np.ndarray:
    """Which rows hold a long enough run of hexadecimal digits; a run across two rows counts for both."""
    other = np.concatenate(([-1], np.flatnonzero(~_HEX[texts.data]), [len(texts.data)]))
    long = np.flatnonzero(np.diff(other) > KINDS["hex"][1])
    first = np.searchsorted(texts.offsets, other[long] + 1, "right") - 1
    last = np.searchsorted(texts.offsets, other[long + 1] - 1, "right") - 1
    found = np.zeros(len(texts) + 1, dtype=np.int64)
    np.add.at(found, first, 1)
    np.add.at(found, np.minimum(last, len(texts) - 1) + 1, -1)
    return np.cumsum(found[:-1]) > 0


def _scan(texts: Texts) -> list[list]:
    columns: list[list] = [[], [], [], [], []]
    data, hexed = texts.data.tobytes(), _long_hex(texts)
    lowered = data.lower()
    for row in range(len(texts)):
        start, end = texts.offsets[row], texts.offsets[row + 1]
        hinted = any(lowered.find(hint, start, end) >= 0 for hint in _HINTS)
        spans = []
        if hinted or hexed[row] or data.find(b"AKIA", start, end) >= 0:
            spans = find_secrets(data[start:end].decode("utf-8", "replace"), hinted, True)
        base = [x for x in spans if x[2] in KINDS]
        for column, kind in zip(columns, KINDS, strict=False):
            column.append(sum(x[2] == kind for x in base))
        columns[3].append(hashlib.sha256(_joined(base).encode()).hexdigest())
        columns[4].append(_joined(spans))
    return columns


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, the number of secrets of each fixed format, a digest of these, and all spans, for every row.

    Null and empty texts hold none; repeated rows each give a row. Offsets count code points, the end is exclusive.
    """
    return map_texts(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", _scan)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets."""
    return scan(read_input(spark, folder, "documents"))
