"""Fill-in-the-middle training texts: a middle part of each text is moved to its end.

A batch of texts is one array of bytes. Where the parts of its texts move to is
noted as jumps in a difference array, whose running sum gives each byte's shift. One
scatter then writes all texts of the batch, and one gather by the same sums takes
them back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbflow.llm.arrays import Texts, texts_of
from ebbflow.sources.tables import read_input

#: The signs that stand before the three parts, each of three bytes.
PREFIX, SUFFIX, MIDDLE = (np.frombuffer(x, np.uint8) for x in (b"<P>", b"<S>", b"<M>"))
SEED = 7
#: Percentage of texts that are changed, and of these, that begin with the suffix.
CHANGED, SUFFIX_FIRST = 100, 50


def _marks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Places of all part signs, in order, and the rows that they are in."""
    data = texts.data
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], (PREFIX[1], SUFFIX[1], MIDDLE[1])))
    row = np.searchsorted(texts.offsets, at, "right") - 1
    whole = at + 3 <= texts.offsets[row + 1]
    return at[whole], row[whole]


def _route(size: int, starts: np.ndarray, lengths: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Where each of `size` bytes goes when the stretches that begin at `starts` move to `targets`."""
    jump = np.zeros(size + 1, dtype=np.int64)
    np.add.at(jump, starts, targets - starts)
    np.add.at(jump, starts + lengths, starts - targets)
    return np.arange(size) + np.cumsum(jump[:-1])


def _cuts(texts: Texts, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of lines of each text, and the places where its first and second part end."""
    begin, end = texts.offsets[:-1], texts.offsets[1:]
    breaks = np.flatnonzero(texts.data == ord("\n"))
    first = np.searchsorted(breaks, begin)
    whole = np.searchsorted(breaks, end) - first
    open_end = (end > begin) & (np.append(texts.data, 0)[end - 1] != ord("\n"))
    lines = whole + open_end
    picked = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1)
    after = np.append(breaks + 1, 0)[np.maximum(first[:, None] + picked - 1, 0)]
    places = np.where(picked == 0, begin[:, None], np.where(picked > whole[:, None], end[:, None], after))
    return lines, places[:, 0], places[:, 1]


def move_middles(texts: Texts, draws: np.ndarray, changed: int = CHANGED, suffix_first: int = SUFFIX_FIRST) -> tuple[list, Texts]:
    """(lines, form, characters of prefix and middle) and the new texts; four random numbers decide on each text."""
    begin, end = texts.offsets[:-1], texts.offsets[1:]
    lines, cut, second = _cuts(texts, draws)
    plain = (begin == end) | (draws[:, 2] % 100 >= changed)
    plain[_marks(texts)[1]] = True
    turned = ~plain & (draws[:, 3] % 100 < suffix_first)
    cut, second = np.where(plain, end, cut), np.where(plain, end, second)
    sign = np.where(plain, 0, len(PREFIX))
    offsets = np.concatenate(([0], np.cumsum(end - begin + 3 * sign)))
    to = offsets[:-1] + sign
    prefix_to = to + np.where(turned, end - second + sign, 0)
    suffix_to = to + np.where(turned, 0, cut - begin + sign)
    middle_to = offsets[1:] - (second - cut)
    starts, stops, targets = (np.concatenate(x) for x in ((begin, cut, second), (cut, second, end), (prefix_to, middle_to, suffix_to)))
    out = np.empty(offsets[-1], dtype=np.uint8)
    out[_route(len(texts.data), starts, stops - starts, targets)] = texts.data
    for text, target in ((PREFIX, prefix_to), (SUFFIX, suffix_to), (MIDDLE, middle_to)):
        out[target[~plain][:, None] + np.arange(-len(text), 0)] = text
    characters = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    sizes = [pa.array(characters[b] - characters[a], mask=plain) for a, b in ((begin, cut), (cut, second))]
    return [lines, np.where(plain, "plain", np.where(turned, "spm", "psm")), *sizes], Texts(texts.first_row, out, offsets)


def restore_texts(texts: Texts, forms: np.ndarray) -> Texts:
    """The first texts again, from the new ones and their forms alone."""
    begin, end = texts.offsets[:-1], texts.offsets[1:]
    at, row = _marks(texts)
    at = at[forms[row] != "plain"].reshape(-1, 3)
    moved = np.flatnonzero(forms != "plain")
    turned = forms[moved] == "spm"
    first, last = at[:, 1] - at[:, 0] - 3, at[:, 2] - at[:, 1] - 3
    middle = end[moved] - at[:, 2] - 3
    prefix, suffix = np.where(turned, last, first), np.where(turned, first, last)
    sizes = end - begin
    sizes[moved] -= 9
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    to, same = offsets[moved], np.flatnonzero(forms == "plain")
    starts = np.concatenate((offsets[same], to, to + prefix, to + prefix + middle))
    lengths = np.concatenate((sizes[same], prefix, middle, suffix))
    sources = np.concatenate((begin[same], at[np.arange(len(at)), turned.astype(int)] + 3, at[:, 2] + 3, at[np.arange(len(at)), 1 - turned] + 3))
    return Texts(texts.first_row, texts.data[_route(offsets[-1], starts, lengths, sources)], offsets)


def _column(texts: Texts) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts.offsets.astype(np.int64)), pa.py_buffer(texts.data)).cast(pa.string())


def _draws(ids: list, seed: int) -> np.ndarray:
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def fill_in_middle(docs: DataFrame, changed: int = CHANGED, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """doc_id, n (lines), form, prefix_chars, middle_chars and the new text for every row of `docs`.

    Texts are cut between lines, at places that follow from the id and the seed
    alone; repeated rows give equal results. Null and empty texts, and texts that hold
    one of the signs, stay plain: the new text is the old one (null: empty) and the two
    sizes are null. Rows without an id are cut as if it were an empty text.
    """
    rows = docs.select("doc_id", "text")
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                ids = batch.column("doc_id").slice(texts.first_row, len(texts))
                about, moved = move_middles(texts, _draws(ids.to_pylist(), seed), changed, suffix_first)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in about), _column(moved)], names=schema.names)

    return rows.mapInArrow(run, schema)


def restore(changed: DataFrame) -> DataFrame:
    """All columns of `changed`, which has output and form, and `restored`, the text before the change."""
    schema = StructType([*changed.schema, *StructType.fromDDL("restored string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array(batch.column("form").to_pylist(), dtype="U5")
            for texts in texts_of(batch.column("output")):
                some = slice(texts.first_row, texts.first_row + len(texts))
                own = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, _column(restore_texts(texts, forms[some]))], names=schema.names)

    return changed.mapInArrow(run, schema)


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and sizes, with digests of its new text and of the text restored from that."""
    rows = restore(fill_in_middle(read_input(spark, folder, "documents")))
    digests = (F.sha2(F.col(c), 256).alias(f"{c}_sha256") for c in ("output", "restored"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
