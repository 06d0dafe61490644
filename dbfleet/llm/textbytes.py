"""Vectorised work on the UTF-8 bytes of a text column.

Spark hands text to Python as Arrow batches; the functions here look straight at the
batch's byte buffer, so words, lines and their hashes come from a few numpy passes over
all texts of a slice instead of a loop over strings.  A slice holds whole texts only, about
``SLICE_BYTES`` of them together (one longer text is a slice of its own), which bounds
a task's memory whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21
BATCH_BYTES = "16m"

# A word is a maximal run of characters other than space, tab, newline, vertical tab,
# form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Texts:
    """Whole texts of one slice: their bytes end to end, and where each text starts."""

    data: np.ndarray
    offsets: np.ndarray  # one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of whole texts.  A null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offs, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offs, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which ``span_hashes`` hashes any span at once."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers(len(data))[0], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[starts:ends]``, the same for the same bytes anywhere."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words in each text."""
    if not len(texts.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    inside = ~IS_SPACE[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = texts.offsets[:-1][texts.lengths > 0]
    first[begin] = inside[begin]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[begin[1:] - 1] = inside[begin[1:] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, texts.offsets))


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of consecutive groups of ``counts`` values each; 0 for an empty group."""
    out = np.zeros(len(counts), np.float64 if values.dtype.kind == "f" else np.int64)
    some = counts > 0
    if some.any():
        begin = (np.cumsum(counts) - counts)[some]
        out[some] = np.add.reduceat(values, begin, dtype=out.dtype)
    return out


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a text, and the runs in each text.

    Returns the hashes and the position of each run's first word.
    """
    n = len(words)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(text[width - 1:] == text[:n - width + 1])
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = out * _BASE + words[at + k]
    return mix(out), at


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and is it a second or later copy?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    many = later.copy()
    many[order[:-1]] |= same
    return many, later


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs: ``starts[k]`` and the ``counts[k] - 1`` after it, for each k."""
    return np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def bounded_batches(df: DataFrame) -> DataFrame:
    """Have Spark hand over Arrow batches of bounded size, for texts of any length."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def append_columns(df: DataFrame, text: str, schema: StructType,
                   compute: Callable[[], Callable[[Texts], list[np.ndarray]]],
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from a text column, slice by slice.

    ``compute()`` runs once in each task and returns the function of a slice that gives
    one array for each field of ``schema``.  All other columns pass through; one that
    has the name of a new column is replaced.
    """
    kept = bounded_batches(df).drop(*schema.names) if text not in schema.names else df
    at, new = kept.columns.index(text), to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute()
        for batch in batches:
            parts = [work(texts) for texts in text_slices(batch.column(at), slice_bytes)]
            if not parts:
                continue
            made = [pa.concat_arrays([pa.array(p[k], f.type) for p in parts]) for k, f in enumerate(new)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *new.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *schema.fields]))
