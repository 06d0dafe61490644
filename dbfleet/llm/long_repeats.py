"""Removal of long passages that an earlier document already has, over run-length text indexes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
smaller id.  Matches never cross documents and are judged on the input.

Each such string is assigned to its anchor, the ``GRAM`` bytes in it with the smallest hash, which
every copy of the string shares.  A first pass finds anchors that occur in more than one place
(by hash, spread over buckets), so that only text around those is compared.  Consecutive
strings with one anchor form a passage; passages go to the bucket of their anchor, equal ones of a
slice once, with the places where they occur.

A bucket builds the Burrows-Wheeler transform of its different passages and keeps it as runs: of
equal preceding bytes within equal ``LENGTH``-byte contexts.  Each run's end holds the smallest
document of its context.  The passages are then streamed backwards through the index, which
tells for every position whether ``LENGTH`` bytes from there match and in which document first.

Null and empty texts keep their zero bytes.  Rows with one id don't match each other, and a
null id counts as larger than all others.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from dbfleet.llm import textbytes as tb
from dbfleet.session import run_dir

LENGTH = 50
GRAM = 20
# Text bytes for each bucket of anchors, and bytes of passages indexed at once.
BUCKET_BYTES = 2 << 20
INDEX_BYTES = 1 << 18
SLICE_BYTES = 1 << 20
PLACES = 20_000  # compared at once
LAST_ID = np.iinfo(np.int64).max
REMOVED = StructType([StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept_sha256", StringType())])


def passages(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash of every run of strings with one anchor, and the run's first start and its end."""
    n, window = len(texts.data), LENGTH - GRAM + 1
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none.astype(np.uint64), none, none
    at = np.arange(n - GRAM + 1)
    value = tb.span_hashes(tb.prefix_hashes(texts.data), at, at + GRAM)
    ranked = (value & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    low, width = ranked, 1
    while 2 * width <= window:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = window - width
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    # Strings that start too near the end of their text don't count.
    inside = np.ones(len(low), bool)
    ends = texts.offsets[1:]
    inside[tb.spread(*_clipped(np.maximum(ends - LENGTH + 1, texts.offsets[:-1]), ends, len(low)))] = False
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new)
    stop = np.flatnonzero(np.concatenate([inside[:-1] & (~inside[1:] | new[1:]), inside[-1:]])) + 1
    return value[(low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)], starts, stop


def _clipped(first: np.ndarray, last: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    first, last = np.minimum(first, most), np.minimum(last, most)
    return first, last - first


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by doubling the compared length from 8 bytes."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key |= padded[k:k + n].astype(np.uint64) << np.uint64(56 - 8 * k)
    width = 8
    while True:
        order = np.argsort(key)
        new = np.concatenate([[0], key[order][1:] != key[order][:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:max(n - width, 0)] = rank[width:] + 1
        key, width = rank * (n + 1) + after, 2 * width


class RunIndex:
    """Run-length Burrows-Wheeler transform of passages, with the first document at run ends."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, documents: np.ndarray):
        """``documents`` holds the smallest document of each passage."""
        ends = np.cumsum(sizes)
        # Byte 0 ends a passage; a text's own ones become 255, which UTF-8 never uses.
        text = np.insert(np.where(data == 0, np.uint8(255), data), ends, 0)
        self.last = ends + np.arange(len(sizes))  # the separators' places
        order = suffix_order(text)
        before = text[order - 1]
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        room = self.last[owner] - np.arange(len(text))
        context = np.zeros(len(text), np.uint64)
        whole = np.flatnonzero(room >= LENGTH)
        context[whole] = tb.span_hashes(tb.prefix_hashes(text), whole, whole + LENGTH)
        long, context = (room >= LENGTH)[order], context[order]
        fresh = np.concatenate([[True], (context[1:] != context[:-1]) | ~long[1:]])
        first = np.minimum.reduceat(np.where(long, documents[owner[order]], LAST_ID), np.flatnonzero(fresh))
        run = fresh | np.concatenate([[True], before[1:] != before[:-1]])
        self.starts = np.flatnonzero(run)
        self.samples = first[np.cumsum(fresh)[self.starts] - 1]
        # Where a run's rows lead when its byte is put before them: runs in the order of their bytes.
        size = np.diff(np.append(self.starts, len(text)))
        by_byte = np.argsort(before[self.starts], kind="stable")
        self.leads = np.empty(len(size), np.int64)
        self.leads[by_byte] = np.cumsum(size[by_byte]) - size[by_byte]
        self.row_of_end = np.empty(len(text), np.int32)
        self.row_of_end[order] = np.arange(len(text))
        self.row_of_end = self.row_of_end[self.last]
        # Run of every row, for quick steps.
        self.run_of = np.cumsum(run).astype(np.int32) - 1

    def stream(self, sizes: np.ndarray) -> np.ndarray:
        """First document of the ``LENGTH`` bytes from each position of each passage, walking backwards."""
        out = np.full(int(sizes.sum()), LAST_ID)
        ends = np.cumsum(sizes)
        order = np.argsort(-sizes, kind="stable")
        row, end, size = self.row_of_end[order].astype(np.int64), ends[order], sizes[order]
        for step in range(1, int(size[0]) + 1 if len(size) else 1):
            alive = np.searchsorted(-size, -step, "right")
            run = self.run_of[row[:alive]]
            row = self.leads[run] + row[:alive] - self.starts[run]
            if step >= LENGTH:
                out[end[:alive] - step] = self.samples[self.run_of[row]]
        return out


def _ints(x: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(x.as_buffer(), kind)


def _slices(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Texts in slices, one row each, stored so that joins on the slice don't move them."""
    spark = docs.sparkSession
    others = [c for c in docs.columns if c != text]
    at, ids = docs.columns.index(text), docs.columns.index(key)
    columns = StructType([docs.schema[c] for c in others])
    fields = list(to_arrow_schema(columns))
    schema = StructType([StructField("slice", LongType()), StructField("rows", ArrayType(columns))])

    def run(batches):
        made = 0
        for batch in batches:
            rest = pa.StructArray.from_arrays([batch.column(k) for k in range(batch.num_columns) if k != at], fields=fields)
            row = 0
            for texts in tb.text_slices(batch.column(at), SLICE_BYTES):
                number = batch.column(ids).slice(row, len(texts)).cast(pa.int64()).fill_null(LAST_ID).to_numpy()
                part = rest.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([
                    pa.array([(TaskContext.get().partitionId() << 32) + made]),
                    pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays([part])),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (number, texts.offsets, texts.data))],
                    names=["slice", "rows", "ids", "offsets", "data"])
                row, made = row + len(texts), made + 1

    cut = tb.bounded_batches(docs).mapInArrow(run, schema.add("ids", "binary").add("offsets", "binary").add("data", "binary"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"text_slices_{uuid.uuid4().hex}"
    cut.write.bucketBy(buckets, "slice").option("compression", "zstd").option("path", run_dir(spark, "text-slices")).saveAsTable(name)
    slices = spark.table(name)
    # The frame knows its files and buckets by now.  Dropping a table with a path of its own leaves them.
    spark.sql(f"DROP TABLE {name}")
    return slices


def _texts(batch: pa.RecordBatch, row: int, first: int = 1) -> tuple[np.ndarray, tb.Texts]:
    ids, offsets, data = (_ints(batch.column(first + k)[row], t) for k, t in ((0, np.int64), (1, np.int64), (2, np.uint8)))
    return ids, tb.Texts(data, offsets)


def _dealt(anchors: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Different anchors in order, and where each bucket's part begins."""
    different = np.unique(anchors)
    bucket = (different >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return different, np.searchsorted(bucket, np.arange(buckets + 1))


def shared_anchors(slices: DataFrame, buckets: int) -> DataFrame:
    """For each slice a bit for every different anchor: does it occur elsewhere as well?"""
    def deal(batches):
        for batch in batches:
            for row in range(len(batch)):
                _, texts = _texts(batch, row)
                anchors, starts, _ = passages(texts)
                text = np.searchsorted(texts.offsets, starts, "right")
                different, cut = _dealt(anchors, buckets)
                at = np.searchsorted(different, anchors)
                several = np.zeros(len(different), bool)
                low = np.full(len(different), len(texts) + 1)
                np.minimum.at(low, at, text)
                several[at[text != low[at]]] = True
                some = np.flatnonzero(np.diff(cut))
                yield pa.RecordBatch.from_arrays([
                    pa.array(some), pa.array(np.full(len(some), batch.column(0)[row].as_py())),
                    pa.array([different[cut[k]:cut[k + 1]].astype(np.uint32).tobytes() for k in some], pa.binary()),
                    pa.array([np.packbits(several[cut[k]:cut[k + 1]]).tobytes() for k in some], pa.binary())],
                    names=["bucket", "slice", "anchors", "several"])

    def meet(table: pa.Table) -> pa.Table:
        parts = [_ints(x, np.uint32) for x in table["anchors"]]
        own = np.concatenate([np.unpackbits(_ints(x, np.uint8), count=len(p)) for x, p in zip(table["several"], parts)])
        shared = tb.repeated(np.concatenate(parts))[0] | own.astype(bool)
        bits = np.split(shared, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"slice": table["slice"], "bucket": table["bucket"], "shared": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})

    found = slices.select("slice", "ids", "offsets", "data").mapInArrow(deal, "bucket long, slice long, anchors binary, several binary")
    found = found.groupBy("bucket").applyInArrow(meet, "slice long, bucket long, shared binary")
    return found.groupBy("slice").agg(F.collect_list(F.struct("bucket", "shared")).alias("shared"))


def _earlier(earliest: np.ndarray, edge: np.ndarray, sizes: np.ndarray, which: np.ndarray, owners: np.ndarray,
             starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the first documents of each place's strings with its own document.

    Returns ranges of starts that an earlier document has: the place, and the first and last start.
    """
    count = sizes[which] - LENGTH + 1
    hit = earliest[tb.spread(edge[which], count)] < np.repeat(owners, count)
    at = tb.spread(starts.astype(np.int64), count)
    of = np.repeat(np.arange(len(count)), count)
    opens = hit & np.concatenate([[True], ~hit[:-1] | (of[1:] != of[:-1])])
    closes = hit & np.concatenate([~hit[1:] | (of[1:] != of[:-1]), [True]])
    return of[opens], at[opens].astype(np.uint32), at[closes].astype(np.uint32)


def repeated_strings(slices: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """(slice, first, last): starts of strings that an earlier document has, as packed ranges."""
    def deal(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids, texts = _texts(batch, row)
                anchors, starts, stops = passages(texts)
                different, cut = _dealt(anchors, buckets)
                bits = np.zeros(len(different), bool)
                for part in batch.column(4)[row].as_py() or []:
                    a, b = cut[part["bucket"]:part["bucket"] + 2]
                    bits[a:b] = np.unpackbits(np.frombuffer(part["shared"], np.uint8), count=b - a)
                keep = bits[np.searchsorted(different, anchors)]
                anchors, starts, stops = anchors[keep], starts[keep], stops[keep]
                order = np.argsort(anchors, kind="stable")
                anchors, starts, stops = anchors[order], starts[order], stops[order]
                owner = ids[np.searchsorted(texts.offsets, starts, "right") - 1]
                content = tb.span_hashes(tb.prefix_hashes(texts.data), starts, stops + LENGTH - 1) if len(starts) else anchors
                bucket = (anchors >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                edge = np.searchsorted(bucket, np.arange(buckets + 1))
                out = []
                for k in np.flatnonzero(np.diff(edge)):
                    a, b = edge[k:k + 2]
                    _, example, which = np.unique(content[a:b], return_index=True, return_inverse=True)
                    size = (stops - starts)[a:b][example] + LENGTH - 1
                    out.append((k, batch.column(0)[row].as_py(), anchors[a:b][example].astype(np.uint32).tobytes(), size.astype(np.uint16).tobytes(),
                                texts.data[tb.spread(starts[a:b][example], size)].tobytes(), which.astype(np.uint32).tobytes(),
                                owner[a:b].tobytes(), starts[a:b].astype(np.uint32).tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["bucket", "slice", "anchors", "sizes", "data", "which", "owners", "starts"])

    def match(table: pa.Table) -> pa.Table:
        read = lambda c, kind: [_ints(x, kind) for x in table[c]]
        anchors, sizes, which = read("anchors", np.uint32), read("sizes", np.uint16), read("which", np.uint32)
        slices = np.repeat(table["slice"].to_numpy(), [len(w) for w in which])
        shift = np.cumsum([0, *map(len, anchors)])[:-1]
        which = np.concatenate([w.astype(np.int64) + s for w, s in zip(which, shift)])
        anchors, sizes = np.concatenate(anchors), np.concatenate(sizes).astype(np.int64)
        content = []
        for piece, size in zip(read("data", np.uint8), read("sizes", np.uint16)):
            end = np.cumsum(size, dtype=np.int64)
            content.append(tb.span_hashes(tb.prefix_hashes(piece), end - size, end))
        data, owners, starts = (np.concatenate(read(c, t)) for c, t in (("data", np.uint8), ("owners", np.int64), ("starts", np.uint32)))
        begin = np.cumsum(sizes) - sizes
        # Equal passages of several slices are one.
        _, example, same = np.unique(np.concatenate(content), return_index=True, return_inverse=True)
        which = same[which]
        first = np.full(len(example), LAST_ID)
        np.minimum.at(first, which, owners)
        order = np.argsort(anchors[example], kind="stable")  # passages of an anchor are indexed together
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        which, first, example = place[which], first[order], example[order]
        sizes, begin, anchors = sizes[example], begin[example], anchors[example]
        edge = np.concatenate([[0], np.cumsum(sizes)])
        places = np.argsort(which, kind="stable")
        which, slices, owners, starts = which[places], slices[places], owners[places], starts[places]
        hits = []
        a = 0
        while a < len(sizes):
            b = max(a + 1, int(np.searchsorted(edge, edge[a] + INDEX_BYTES)) - 1)
            b = int(np.searchsorted(anchors, anchors[b - 1], "right"))
            index = RunIndex(data[tb.spread(begin[a:b], sizes[a:b])], sizes[a:b], first[a:b])
            earliest = index.stream(sizes[a:b])
            low, high = np.searchsorted(which, [a, b])
            for k in range(low, high, PLACES):
                part = slice(k, min(k + PLACES, high))
                place, *found = _earlier(earliest, edge[a:b] - edge[a], sizes[a:b], which[part] - a, owners[part], starts[part])
                hits.append((slices[part][place], *found))
            a = b
        found, low, high = (np.concatenate(x) for x in zip(*hits))
        order = np.argsort(found, kind="stable")
        ids, cut = np.unique(found[order], return_index=True)
        pack = lambda x: pa.array([p.tobytes() for p in np.split(x[order], cut[1:])][:len(ids)], pa.binary())
        return pa.table({"slice": pa.array(ids, pa.int64()), "first": pack(low), "last": pack(high)})

    dealt = (slices.join(shared, "slice").select("slice", "ids", "offsets", "data", "shared").mapInArrow(
        deal, "bucket long, slice long, anchors binary, sizes binary, data binary, which binary, owners binary, starts binary"))
    return dealt.groupBy("bucket").applyInArrow(match, "slice long, first binary, last binary")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated passages from ``text`` and append ``REMOVED``.

    A character of which only some bytes go leaves the text; ``kept_sha256`` covers the
    remaining bytes as they are.  Columns with the names of ``REMOVED`` are replaced.
    """
    docs = docs.drop(*REMOVED.names)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    slices = _slices(docs, key, text)
    found = repeated_strings(slices, shared_anchors(slices, buckets), buckets)
    found = found.groupBy("slice").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))
    others = StructType([docs.schema[c] for c in docs.columns if c != text])
    schema = StructType([*others.fields, StructField(text, StringType()), *REMOVED.fields])

    def cut(batches):
        for batch in batches:
            for row in range(len(batch)):
                _, texts = _texts(batch, row, 2)
                n = len(texts.data)
                change = np.zeros(n + 1, np.int64)
                for column, shift, sign in ((5, 0, 1), (6, LENGTH, -1)):
                    parts = [_ints(x, np.uint32) for x in batch.column(column)[row].values or []]
                    if parts:
                        change += sign * np.bincount(np.concatenate(parts).astype(np.int64) + shift, minlength=n + 1)
                gone = np.cumsum(change)[:n] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = texts.offsets[:-1][texts.lengths > 0]
                opens[inner] = gone[inner]
                total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets])
                kept, left = texts.data[~gone], np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
                parts = [kept[a:b].tobytes() for a, b in zip(left[:-1], left[1:])]
                rows = batch.column(1)[row].values
                yield pa.RecordBatch.from_arrays([
                    *rows.flatten(), pa.array([p.decode("utf-8", "ignore") for p in parts], pa.string()), pa.array(texts.lengths), pa.array(total(gone)),
                    pa.array(total(opens)), pa.array([hashlib.sha256(p).hexdigest() for p in parts])], names=schema.names)

    return slices.join(found, "slice", "left").select("slice", "rows", "ids", "offsets", "data", "first", "last").mapInArrow(cut, schema)
