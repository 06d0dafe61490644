"""Benchmark passages in training texts, found through suffix arrays of the training side.

Texts are compared by words (runs of letters, digits and characters beyond ASCII, A to Z in
lower case).  Each task turns its documents, some ``SHARD_BYTES`` at a time, into a suffix
array: the places where a word starts, sorted by the words from there on.  Words without a neighbour that they
also have in some item can't be part of a match, so they are left out before sorting.  Every suffix of every
benchmark item is then looked up in the array by binary search.  Places that share ``WINDOW`` words with a
suffix lie side by side in the array; longer matches go on at the next word of both texts, so the
array is only sorted that deep.

Items of fewer words than ``WINDOW`` are looked up as a whole, and items without words match
nothing.  A document's matches never reach into the next one.  A null text has no words.  Rows with one
``item`` id are one item; a null id is listed as the empty string.

Benchmark texts reach the tasks by broadcast in blocks of at most ``BLOCK_BYTES``.  One block holds any usual benchmark; each
further one is another pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from dbfleet.llm import textbytes as tb
from dbfleet.llm.tables import stored

WINDOW = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20
# Pairs of places with the same words that are held at once; beyond that a shard is halved.
PAIRS = 1 << 22
# Letters in lower case, digits and bytes beyond ASCII; everything else separates words.
WORD_BYTES = np.full(256, 32, np.uint8)
WORD_BYTES[48:58] = np.arange(48, 58)
WORD_BYTES[65:91] = WORD_BYTES[97:123] = np.arange(97, 123)
WORD_BYTES[128:] = np.arange(128, 256)

# A verbatim match that neither side can extend: words of the document from ``start`` on, of the item from ``item_start`` on.
MATCH = StructType([StructField("item", StringType()), *(StructField(c, IntegerType()) for c in ("start", "length", "item_start"))])
FOUND = StructType([StructField("n_words", LongType()), StructField("matches", ArrayType(MATCH))])
Span = tuple[np.ndarray, np.ndarray]  # lowest and highest rank that fits at each place


@dataclass
class Words:
    """Hashes of words of several texts, laid out with ``WINDOW`` empty places after each text.

    The places of words that are left out are empty too.
    """

    hashes: np.ndarray
    places: np.ndarray
    text_of: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: tb.Texts) -> Words:
        plain = tb.Texts(WORD_BYTES[texts.data], texts.offsets)
        starts, ends, per_text = tb.word_spans(plain)
        text_of = np.repeat(np.arange(len(per_text)), per_text)
        return cls(tb.span_hashes(tb.prefix_hashes(plain.data), starts, ends), np.arange(len(starts)) + text_of * WINDOW, text_of, per_text)

    @property
    def size(self) -> int:
        return int(self.per_text.sum()) + WINDOW * len(self.per_text)

    @property
    def first_places(self) -> np.ndarray:
        return np.cumsum(self.per_text + WINDOW) - self.per_text - WINDOW


class SuffixArray:
    """Places of words, sorted by the ``WINDOW`` words from each place on.

    Words get ranks; ranks of neighbours make the ranks of 2, then 4, 8 and 10 words.  The sorted keys of each
    step are kept, and a search goes down through them.  Empty places have rank 0.
    """

    def __init__(self, words: Words):
        self.words, self.levels = words, []
        single = self._ranks(words.hashes)
        pair = self._ranks(self._joined(single, single, 1))
        four = self._ranks(self._joined(pair, pair, 2))
        eight = self._ranks(self._joined(four, four, 4))
        self._ranks(self._joined(eight, pair, 8))

    def _joined(self, left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
        return left[self.words.places] << np.uint64(32) | right[self.words.places + apart]

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        self.order = np.argsort(keys)
        keys = keys[self.order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        self.levels.append(keys[fresh])
        self.edges = np.append(np.flatnonzero(fresh), len(keys))
        ranks = np.zeros(self.words.size, np.uint64)
        ranks[self.words.places[self.order]] = np.cumsum(fresh)
        return ranks

    def search(self, items: Words) -> tuple[np.ndarray, np.ndarray]:
        """For each place of ``items``: first row and number of rows of ``order`` with the words from there on.

        Only the words up to the item's end or ``WINDOW`` of them have to agree.
        """
        known = self.levels[0]
        low, high = np.zeros(items.size, np.uint64), np.full(items.size, len(known), np.uint64)
        at = np.searchsorted(known, items.hashes).astype(np.uint64)
        found = np.searchsorted(known, items.hashes, "right") > at
        low[items.places], high[items.places] = np.where(found, at + np.uint64(1), 1), np.where(found, at + np.uint64(1), 0)
        single = low, high
        pair = self._narrowed(1, single, single, 1)
        four = self._narrowed(2, pair, pair, 2)
        eight = self._narrowed(3, four, four, 4)
        low, high = (x.astype(np.int64) for x in self._narrowed(4, eight, pair, 8))
        hit = (low > 0) & (high >= low)
        first = np.where(hit, self.edges[np.where(hit, low - 1, 0)], 0)
        return first, np.where(hit, self.edges[np.where(hit, high, 0)], 0) - first

    def _narrowed(self, level: int, left: Span, right: Span, apart: int) -> Span:
        keys = [a << np.uint64(32) | np.roll(b, -apart) for a, b in zip(left, right)]
        low, high = np.searchsorted(self.levels[level], keys[0]) + 1, np.searchsorted(self.levels[level], keys[1], "right")
        empty = left[0] == 0  # past an item's end anything fits
        return np.where(empty, 0, low).astype(np.uint64), np.where(empty, len(self.levels[level]), high).astype(np.uint64)


@dataclass
class Items:
    """A block of benchmark items, ready to be looked up."""

    ids: pa.Array
    words: Words
    starts: np.ndarray  # places of the suffixes that can match
    sizes: np.ndarray  # words that have to agree
    pairs: pa.Array  # hashes of every two words in a row
    single: pa.Array  # words that are a whole item

    @classmethod
    def of(cls, ids: list[str], texts: list[str]) -> Items:
        (whole,) = tb.text_slices(pa.array(texts, pa.string()), 1 << 62) if texts else [tb.Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))]
        words = Words.of(whole)
        size = np.minimum(words.per_text, WINDOW)
        count = np.where(size > 0, words.per_text - size + 1, 0)
        pairs, _ = tb.window_hashes(words.hashes, words.per_text, 2)
        single = words.hashes[words.per_text[words.text_of] == 1]
        return cls(pa.array(ids, pa.string()), words, tb.spread(words.first_places, count), np.repeat(size, count),
                   pa.array(np.unique(pairs)), pa.array(np.unique(single)))

    def matchable(self, words: Words) -> Words:
        """The words that have a neighbour as in some item, or are a whole item; no others can match."""
        pairs, at = tb.window_hashes(words.hashes, words.per_text, 2)
        at = at[pc.is_in(pa.array(pairs), self.pairs).to_numpy(zero_copy_only=False)]
        keep = pc.is_in(pa.array(words.hashes), self.single).to_numpy(zero_copy_only=False).copy()
        keep[at] = keep[at + 1] = True
        return Words(words.hashes[keep], words.places[keep], words.text_of[keep], words.per_text)


def shard_matches(texts: tb.Texts, items: Items) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each text and its matches, by start."""
    words = items.matchable(Words.of(texts))
    array = SuffixArray(words)
    first, count = (x[items.starts] for x in array.search(items.words))
    if count.sum() > PAIRS and len(texts) > 1:
        half = max(1, min(len(texts) - 1, int(np.searchsorted(texts.offsets, texts.offsets[-1] // 2))))
        cut = texts.offsets[half]
        parts = [shard_matches(t, items) for t in (tb.Texts(texts.data[:cut], texts.offsets[:half + 1]), tb.Texts(texts.data[cut:], texts.offsets[half:] - cut))]
        return np.concatenate([n for n, _ in parts]), pa.concat_arrays([m for _, m in parts])
    place = words.places[array.order[tb.spread(first, count)]]
    suffix, size = np.repeat(items.starts, count), np.repeat(items.sizes, count)
    # A match goes on where both sides move on by one word.
    key = (place - suffix + items.words.size).astype(np.uint64) << np.uint64(32) | place.astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    opens = np.ones(len(key), bool)
    opens[1:] = key[1:] != key[:-1] + np.uint64(1)
    begin = np.flatnonzero(opens)
    length = np.diff(np.append(begin, len(key))) + size[order][begin] - 1
    place, suffix = place[order][begin], suffix[order][begin]
    text = np.searchsorted(words.first_places, place, "right") - 1
    item = np.searchsorted(items.words.first_places, suffix, "right") - 1
    by_start = np.lexsort((item, place))
    text, item, place, suffix, length = (x[by_start] for x in (text, item, place, suffix, length))
    found = pa.StructArray.from_arrays([items.ids.take(pa.array(item)), *(pa.array(x.astype(np.int32)) for x in (
        place - words.first_places[text], length, suffix - items.words.first_places[item]))], names=MATCH.names)
    return words.per_text, pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), found)


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Items]:
    """The benchmark in blocks of bounded size; at least one, maybe empty.  A longer item is a block of its own."""
    ids, texts, size, made = [], [], 0, 0
    for row in benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(text, F.lit(""))).toLocalIterator():
        if texts and size + len(row[1]) > BLOCK_BYTES:
            yield Items.of(ids, texts)
            ids, texts, size, made = [], [], 0, made + 1
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    if texts or not made:
        yield Items.of(ids, texts)


def _searched(docs: DataFrame, items: Items, text: str) -> DataFrame:
    """Append ``FOUND``, or the matches with a further block of items to those found before."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    docs = tb.bounded_batches(docs)
    at = docs.columns.index(text)
    kept = [c for c in docs.columns if c not in FOUND.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shard_matches(texts, shared.value) for texts in tb.text_slices(batch.column(at), SHARD_BYTES)]
            if parts:
                counts, found = pa.array(np.concatenate([n for n, _ in parts]), pa.int64()), pa.concat_arrays([m for _, m in parts])
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), counts, found.cast(to_arrow_type(FOUND["matches"].dataType))], names=[*kept, *FOUND.names])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *FOUND.fields]))


def verbatim_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Append ``FOUND`` to ``docs``: words and verbatim matches with benchmark items.  Columns with these names are replaced."""
    docs = docs.drop(*FOUND.names)
    for k, items in enumerate(item_blocks(benchmark, item, item_text)):
        if k:
            docs = stored(docs.withColumnRenamed("matches", "_matches"), "benchmark-matches")
        docs = _searched(docs, items, text)
        if k:
            docs = docs.withColumn("matches", F.concat("_matches", "matches")).drop("_matches")
    return docs


def summarised(found: DataFrame) -> DataFrame:
    """Append ``n_hit`` (words in any match), ``n_items``, ``items_sha256`` (of the sorted ids) and ``contaminated``."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")), lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("words")))
    ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.withColumns({"n_hit": covered["words"], "n_items": F.size(ids).cast("long"), "items_sha256": F.sha2(F.array_join(ids, ","), 256),
                              "contaminated": F.size("matches") > 0})


def decontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark."""
    return verbatim_matches(docs, benchmark, text).where(F.size("matches") == 0).drop(*FOUND.names)
