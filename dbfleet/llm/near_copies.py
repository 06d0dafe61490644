"""Near-duplicate documents by a parity-sketch join on word shingles.

A text's set holds the hashes of its five-word shingles.  For texts of similar size, the
shingles are dealt over parts by hash, and each part keeps the XOR of its shingles.  One
differing shingle changes one part, so the number of parts that differ is a lower bound of
the symmetric difference of two sets.  Sets with a Jaccard similarity of ``THRESHOLD`` or
more differ in at most D shingles, D depending on their sizes; with more than D parts in use they
agree on one, and joining on the parts' values finds them.  D + ``SURPLUS`` parts of each text are
enough for that; its fullest ones are taken, since texts that aren't similar seldom agree on them.  A text
whose shingles fill too few parts also joins on its single shingles.

Equal sets are one node from the start.  Of a group of up to ``NEAR`` sets with one part's
value, every pair is a candidate.  Similar sets agree on more parts than one: on all but D of those taken.
So a set whose values lie in few large groups meets its partners in small ones, and leaves
the large groups; the others stay in as many of them as it takes to share one with every partner.
There each set first meets its ``NEXT`` successors and the group's most connected member,
which links most of a group of copies.  Pairs whose bit
sketches (each shingle flips one of ``SKETCH_BITS`` bits) already differ in more than D bits
are dropped, the others are verified on the whole sets, and links are closed to components.
Each set's closest pair is verified first; after that only pairs between components are left.
At last the sketches of all members of a large group that are still in different components are
compared, in blocks of ``BLOCK``, so that no link between components is missed.

Null, empty and blank texts have an empty set and link with nothing; a text of fewer than
five words has one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from dbfleet.llm import textbytes as tb
from dbfleet.llm.tables import picked, stored

WORDS = 5
THRESHOLD = (80, 100)
NEAR = 12
NEXT = 2
# Parts of a set that are joined on beyond the number in which a similar set can differ.
SURPLUS = 2
BLOCK = 2048
# Sketches that one task compares.
CELL_ROWS = 100_000
SKETCH_BITS = 1024
WIDE_BITS = 4096
GROWTH = 1.5
SLICE_BYTES = 1 << 22
# Text bytes whose sketches one task compares.
BUCKET_BYTES = 16 << 20
# Bits of the filter that keeps most sets that need no verification out of the shuffle: 8 MB at any input size.
FILTER_BITS = 1 << 26
NODE = StructType([StructField("n_shingles", LongType()), StructField("set_id", LongType()),
                   StructField("sketch", BinaryType())])


def shingle_sets(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's different shingles end to end, and their number in each text."""
    lower = tb.Texts(tb.LOWER[texts.data], texts.offsets)
    starts, ends, n = tb.word_spans(lower)
    words = tb.span_hashes(tb.prefix_hashes(lower.data), starts, ends)
    text = np.repeat(np.arange(len(n)), n)
    shingles, at = tb.window_hashes(words, n, WORDS)
    owner = text[at]
    first = np.cumsum(n) - n
    for size in range(1, WORDS):
        short = np.flatnonzero(n == size)
        whole = np.full(len(short), size, np.uint64)
        for k in range(size):
            whole = tb.mix(whole + words[first[short] + k])
        shingles, owner = np.concatenate([shingles, whole]), np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    shingles, owner = shingles[order], owner[order]
    new = ~tb.repeated(shingles + tb.mix(owner.astype(np.uint64) + np.uint64(1)))[1]
    return shingles[new], np.bincount(owner[new], minlength=len(n))


def set_ids(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever the order of its shingles; 0 for the empty set."""
    out = np.zeros(len(sizes), np.uint64)
    some = sizes > 0
    if some.any():
        begin = (np.cumsum(sizes) - sizes)[some]
        total = np.add.reduceat(tb.mix(shingles), begin)
        out[some] = tb.mix(total ^ tb.mix(np.bitwise_xor.reduceat(shingles, begin) + sizes[some].astype(np.uint64)))
    return out.view(np.int64)


def bit_sketches(shingles: np.ndarray, sizes: np.ndarray, bits: int = SKETCH_BITS) -> list[bytes]:
    """For each set the parity of its shingles on every bit of the sketch."""
    width = bits // 64
    out = np.zeros((len(sizes), width), np.uint64)
    bit = (shingles >> np.uint64(20)) % np.uint64(bits)
    slot = np.repeat(np.arange(len(sizes)), sizes) * width + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(out.reshape(-1), slot, np.uint64(1) << (bit & np.uint64(63)))
    return [row.tobytes() for row in out]


def size_bands(largest: int) -> np.ndarray:
    """Upper edges of the size bands."""
    edges = [4]
    while edges[-1] < largest * 2:
        edges.append(int(edges[-1] * GROWTH))
    return np.array(edges)


def part_values(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of every set, the set each belongs to, and its spare keys.

    A set agrees with any similar one on more keys of a kind than it can spare.  The number
    (at most 62) is given with the kind of key: 4 * (spare + 1) + kind, where 0 spares none.
    """
    keep, total = THRESHOLD
    edges = size_bands(int(sizes.max(initial=1)))
    own = np.searchsorted(edges, sizes)
    # Shingles in which a similar set can differ: it has at most total / keep times as many.
    reach = (sizes + sizes * total // keep) * (total - keep) // (total + keep)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, sets, spares = [], [], []
    for step in (0, 1):
        # A larger partner in the next band is possible from this size on.
        used = (reach > 0) & ((step == 0) | (total * sizes >= keep * (edges[own] + 1)))
        band = np.where(used, own + step, 0)
        differ = (2 * edges[band] * (total - keep)) // (total + keep)
        used &= differ > 0  # else only equal sets are similar
        parts = np.where(used, differ + differ // 4 + 2, 0)
        differ = np.minimum(differ, reach)
        base = np.cumsum(parts) - parts
        at = np.flatnonzero(used[owner])
        h, o = shingles[at], owner[at]
        part = ((h >> np.uint64(32)) * parts[o].astype(np.uint64)) >> np.uint64(32)
        value = np.zeros(int(parts.sum()), np.uint64)
        slot = base[o] + part.astype(np.int64)
        np.bitwise_xor.at(value, slot, h)
        of = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(len(value)) - base[of]
        filled = np.flatnonzero(value)
        filling = np.bincount(of[filled], minlength=len(sizes))
        few = used & (filling <= differ)
        # Parts that agree hold the same shingles, so similar sets have them in one order: the fullest first.
        held = np.bincount(slot, minlength=len(value))
        filled = filled[np.lexsort((-held[filled], of[filled]))]
        first, filling = np.cumsum(filling) - filling, np.minimum(filling, differ + SURPLUS)
        filled = filled[tb.spread(first, filling)]
        single = np.flatnonzero(few[o])
        mark = lambda o, place: tb.mix((band[o] * (1 << 32) + place + 1).astype(np.uint64))
        keys += [tb.mix(value[filled] + mark(of[filled], place[filled])), tb.mix(h[single] + mark(o[single], 1 << 31))]
        sets += [of[filled], o[single]]
        for kind, number, of_set in ((step, filling, of[filled]), (step + 2, sizes, o[single])):
            spares.append((np.clip(number - differ, 0, 63) * 4 + kind).astype(np.uint8)[of_set])
    return np.concatenate(keys), np.concatenate(sets), np.concatenate(spares)


def nodes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append the size of each text's set, the set's id and its bit sketch."""
    def start():
        def of(texts: tb.Texts) -> list[np.ndarray]:
            shingles, sizes = shingle_sets(texts)
            return [sizes, set_ids(shingles, sizes), bit_sketches(shingles, sizes)]
        return of
    return tb.append_columns(docs, text, NODE, start, SLICE_BYTES)


def candidate_pairs(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of ids of different sets that agree on a part, and the members (a, value) of large groups."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def sketch(batches):
        for batch in batches:
            for texts in tb.text_slices(batch.column(0), SLICE_BYTES):
                shingles, sizes = shingle_sets(texts)
                ids = set_ids(shingles, sizes)
                again = tb.repeated(ids)[1]
                shingles, sizes, ids = shingles[~np.repeat(again, sizes)], sizes[~again], ids[~again]
                keys, sets, spares = part_values(shingles, sizes)
                bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
                values, sets, spares = keys[order].astype(np.uint32), sets[order], spares[order]
                some = np.flatnonzero(np.diff(cut))
                held = [np.unique(sets[cut[k]:cut[k + 1]], return_inverse=True) for k in some]
                yield pa.RecordBatch.from_arrays([
                    pa.array(some.astype(np.int64)), pa.array([values[cut[k]:cut[k + 1]].tobytes() for k in some], pa.binary()),
                    pa.array([at.astype(np.uint32).tobytes() for _, at in held], pa.binary()),
                    pa.array([ids[which].tobytes() for which, _ in held], pa.binary()),
                    pa.array([spares[cut[k]:cut[k + 1]].tobytes() for k in some], pa.binary())],
                    names=["bucket", "values", "sets", "ids", "spares"])

    def meet(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
        values, spares = np.concatenate(read("values", np.uint32)), np.concatenate(read("spares", np.uint8))
        ids = np.concatenate([i[s] for i, s in zip(read("ids", np.int64), read("sets", np.uint32))])
        (a, b), (value, member, spare, members) = small_groups(values, ids, spares)
        # Members of large groups follow as (set, value, spare, size of the group).
        value = value.astype(np.int64) | table["bucket"][0].as_py() << 32
        return pa.table({"a": np.concatenate([a, member]), "b": np.concatenate([b, value]),
                         "spare": pa.array(np.concatenate([np.full(len(a), -1), spare]).astype(np.int32)),
                         "members": np.concatenate([np.zeros(len(a), np.int64), members])})

    sketched = tb.bounded_batches(docs).select(text).mapInArrow(sketch, "bucket long, values binary, sets binary, ids binary, spares binary")
    met = stored(sketched.groupBy("bucket").applyInArrow(meet, "a long, b long, spare int, members long"), "groups")
    # Partners that never meet in a small group share at least ``spare >> 2`` large ones.  So one of
    # those is among the first of both, in any common order, when each leaves out the last but one of that number.
    # Smaller groups come first, so that sets leave the largest ones.
    own = Window.partitionBy("a", "spare")
    large = (met.where("spare >= 0").withColumn("place", F.row_number().over(own.orderBy("members", "b"))).withColumn("of", F.count("*").over(own))
             .where("place <= of - shiftright(spare, 2) + 1").select("a", F.col("b").alias("value")))
    large = stored(large.distinct(), "large-groups")
    kept = large.withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(buckets)))

    def meet_large(table: pa.Table) -> pa.Table:
        a, b = group_pairs(table["value"].to_numpy(), table["a"].to_numpy())
        return pa.table({"a": a, "b": b})

    pairs = met.where("spare < 0").select("a", "b").union(kept.groupBy("bucket").applyInArrow(meet_large, "a long, b long"))
    return pairs.distinct(), large


def _groups(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows in the order of values and ids, without repeated ones and values of one id only."""
    order = np.lexsort((ids, values))
    v, i = values[order], ids[order]
    new = np.ones(len(i), bool)
    new[1:] = (v[1:] != v[:-1]) | (i[1:] != i[:-1])
    order, v = order[new], v[new]
    same = v[1:] == v[:-1]
    shared = np.zeros(len(v), bool)
    shared[1:] |= same
    shared[:-1] |= same
    return order[shared]


def _unique_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b = np.minimum(a, b), np.maximum(a, b)
    a, b = a[a != b], b[a != b]
    first = ~tb.repeated(tb.mix(tb.mix(a.view(np.uint64)) + b.view(np.uint64)))[1]
    return a[first], b[first]


def small_groups(values: np.ndarray, ids: np.ndarray, spares: np.ndarray) -> tuple[tuple, tuple]:
    """All pairs of ids in groups of up to ``NEAR`` equal values, and the rows of larger groups with their groups' sizes."""
    order = _groups(values, ids)
    v, i = values[order], ids[order]
    count = np.searchsorted(v, v, "right") - np.searchsorted(v, v)
    few, many = count <= NEAR, order[count > NEAR]
    v, i = v[few], i[few]
    at = [np.flatnonzero(v[k:] == v[:-k]) for k in range(1, NEAR)]
    pairs = _unique_pairs(np.concatenate([i[a] for a in at]), np.concatenate([i[a + k] for k, a in enumerate(at, 1)]))
    return pairs, (values[many], ids[many], spares[many], count[~few])


def group_pairs(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids with equal values: near ones in the order of ids, and each with the group's hub."""
    order = _groups(values, ids)
    values, ids = values[order], ids[order]
    if not len(ids):
        return ids, ids
    at = [np.flatnonzero(values[k:] == values[:-k]) for k in range(1, 1 + NEXT)]
    # The hub is the member that meets most sets in this bucket.
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    count = np.diff(np.append(starts, len(values)))
    _, member = np.unique(ids, return_inverse=True)
    weight = np.bincount(member, np.repeat(count, count))[member]
    group = np.repeat(np.arange(len(starts)), count)
    top = np.lexsort((ids, weight, group))[np.cumsum(count) - 1]
    return _unique_pairs(np.concatenate([ids, *(ids[a] for a in at)]),
                         np.concatenate([ids[top[group]], *(ids[a + k] for k, a in enumerate(at, 1))]))


def sketches(found: DataFrame) -> DataFrame:
    """(set_id, n_shingles, sketch) of every different set."""
    return found.where("n_shingles > 0").select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"])


def _maybe(differ: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Can sets of ``n`` and ``m`` shingles be similar if at least ``differ`` are in one only?"""
    keep, total = THRESHOLD
    return ((total + keep) * differ <= (total - keep) * (n + m)) & (total * np.minimum(n, m) >= keep * np.maximum(n, m))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def close_pairs(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs that may be similar enough by their sets' sizes and bit sketches."""
    def compare(batches):
        for batch in batches:
            differ = np.bitwise_count(_matrix(batch.column(3)) ^ _matrix(batch.column(5))).sum(1, dtype=np.int64)
            maybe = _maybe(differ, batch.column(2).to_numpy(), batch.column(4).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(differ)], names=["a", "b", "differ"]).filter(pa.array(maybe))

    one, two = (sketches(found).toDF(c, f"size_{c}", f"sketch_{c}") for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "size_a", "sketch_a", "size_b", "sketch_b").mapInArrow(
        compare, "a long, b long, differ long")


def parted_pairs(large: DataFrame, at: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) in one large group but different components that may be similar enough by their sketches.

    ``at`` has the component of every linked set.  Members of a group are dealt into blocks, and
    every two blocks meet in a task of their own.
    """
    placed = large.join(at.toDF("a", "at"), "a", "left").withColumn("at", F.coalesce("at", "a"))
    mixed = placed.groupBy("value").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.count("*").alias("members"))
    mixed = stored(mixed.where("low < high").selectExpr("value", f"1 + members div {BLOCK} AS blocks", "members"), "mixed-groups")
    rows = mixed.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 0
    cells = (placed.join(mixed, "value").withColumn("block", F.pmod(F.xxhash64("a"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("a", "at", F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))
    cells = cells.join(sketches(found).withColumnRenamed("set_id", "a"), "a").withColumn("task", F.pmod("cell", F.lit(1 + rows // CELL_ROWS)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell, ids, at, size = (table[c].to_numpy() for c in ("cell", "a", "at", "n_shingles"))
        sketch = _matrix(table["sketch"].combine_chunks())
        pairs = [(ids[:0], ids[:0])]
        for part in np.split(np.arange(len(cell)), np.flatnonzero(cell[1:] != cell[:-1]) + 1):
            components, which, count = np.unique(at[part], return_inverse=True, return_counts=True)
            # One of each pair lies outside the most common component.
            outside = part[which != np.argmax(count)] if len(components) > 1 else part[:0]
            for one in outside:
                other = part[(at[part] != at[one]) & _maybe(0, size[part], size[one])]
                other = other[_maybe(np.bitwise_count(sketch[other] ^ sketch[one]).sum(1, dtype=np.int64), size[other], size[one])]
                pairs.append((np.full(len(other), ids[one]), ids[other]))
        a, b = _unique_pairs(*(np.concatenate(x) for x in zip(*pairs)))
        return pa.table({"a": a, "b": b})

    return cells.select("task", "cell", "a", "at", "n_shingles", "sketch").groupBy("task").applyInArrow(compare, "a long, b long").distinct()


def id_filter(ids: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits, one of them set for every id."""
    bit = F.shiftright("set_id", 20).bitwiseAND(FILTER_BITS - 1) + 1  # Spark's bitmaps count from 1
    parts = ids.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        out[len(bits) * (part - 1):len(bits) * part] = np.frombuffer(bits, np.uint8)
    return out


def maybe_in(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids have their bit set?  All that were put in, and few others."""
    bit = (ids >> 20) & (FILTER_BITS - 1)
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0


def whole_sets(docs: DataFrame, pairs: DataFrame, text: str = "text") -> DataFrame:
    """(set_id, shingles) of every set in ``pairs``.

    Shingles are cut to 32 bits: two different ones of a pair of texts with n shingles agree with
    a probability of about n / 2**32 each, and it matters only on the edge of the threshold.
    """
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    known = docs.sparkSession.sparkContext.broadcast(id_filter(wanted))

    def sets(batches):
        for batch in batches:
            for texts in tb.text_slices(batch.column(0), SLICE_BYTES):
                shingles, sizes = shingle_sets(texts)
                ids = set_ids(shingles, sizes)
                keep = ~tb.repeated(ids)[1] & (sizes > 0) & maybe_in(known.value, ids)
                end, short = np.cumsum(sizes), shingles.astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(
                    [short[end[k] - sizes[k]:end[k]].tobytes() for k in np.flatnonzero(keep)], pa.binary())],
                    names=["set_id", "shingles"])

    found = tb.bounded_batches(docs).select(text).mapInArrow(sets, "set_id long, shingles binary")
    return stored(found.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "shingle-sets")


def wide_sketches(sets: DataFrame) -> DataFrame:
    """Sketches of ``WIDE_BITS`` bits from whole sets: sharper, for pairs that the short ones can't tell apart."""
    def sketch(batches):
        for batch in batches:
            shingles = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch["shingles"]]
            sizes = np.array([len(s) for s in shingles], np.int64)
            hashes = tb.mix(np.concatenate(shingles).astype(np.uint64)) if shingles else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(sizes), pa.array(bit_sketches(hashes, sizes, WIDE_BITS), pa.binary())],
                                             names=["set_id", "n_shingles", "sketch"])

    return sets.mapInArrow(sketch, "set_id long, n_shingles long, sketch binary")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def compare(batches):
        keep, total = THRESHOLD
        for batch in batches:
            a, b = ([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(k)] for k in (2, 3))
            union = np.array([len(np.union1d(x, y)) for x, y in zip(a, b)], np.int64)
            shared = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64) - union
            yield batch.select(["a", "b"]).filter(pa.array(total * shared >= keep * union))

    one, two = (sets.toDF(c, f"of_{c}") for c in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def linked_sets(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """(node, component) of the sets that similar pairs connect; ``found`` holds all sets' ids and sketches."""
    pairs, large = candidate_pairs(docs, text)
    pairs = stored(close_pairs(pairs, found), "pairs")
    sets = whole_sets(docs, pairs, text)
    ends = pairs.select("a", "b", "differ", F.explode(F.array("a", "b")).alias("node"))
    closest = ends.groupBy("node").agg(F.min(F.struct("differ", "a", "b")).alias("p")).select("p.a", "p.b").distinct()
    links = stored(verified(closest, sets), "links")
    at = components(links)
    place = lambda c: at.toDF(c, f"at_{c}")
    apart = (pairs.select("a", "b").join(place("a"), "a", "left").join(place("b"), "b", "left")
             .where(F.coalesce("at_a", "a") != F.coalesce("at_b", "b")).select("a", "b").join(closest, ["a", "b"], "left_anti"))
    # Most of these are alike, but not similar enough; wide sketches spare the join their whole sets.
    apart = stored(close_pairs(apart, wide_sketches(sets)).select("a", "b"), "pairs")
    links = stored(links.union(verified(apart, sets)), "links")
    at = components(links)
    parted = stored(parted_pairs(large, at, found).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if parted.isEmpty():
        return at
    return components(links.union(verified(parted, whole_sets(docs, parted, text))))


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is the smallest node reachable.

    Each round joins every node's neighbours to the smallest of them, first over larger
    neighbours, then over smaller ones, until only stars are left.
    """
    edges = stored(links.selectExpr("greatest(a, b) AS u", "least(a, b) AS v").where("u != v").distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large.where("u != v"), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        after = stored(small.where("u != v").distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("u").alias("node"), F.col("v").alias("component"))
        edges = after


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id): the smallest key that links reach, for every document."""
    docs = docs.select(key, text)
    found = stored(nodes(docs, text).drop(text), "shingle-nodes")
    linked = linked_sets(docs, found, text)
    grouped = found.join(linked, found["set_id"] == linked["node"], "left").withColumn("_group", F.coalesce("component", "set_id"))
    smallest = grouped.where("n_shingles > 0").groupBy("_group").agg(F.min(key).alias("_least"))
    return (grouped.join(smallest, "_group", "left")
            .select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_least")).otherwise(F.col(key)).alias("component_id")))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest key of every group of near copies.

    Documents without words are all kept; of rows with equal key and text, one is.
    """
    marked = docs.withColumn("_copy", F.xxhash64(key, text))
    groups = near_copies(marked.select(F.struct(key, "_copy").alias("_key"), text), "_key", text)
    verdicts = groups.select("_key._copy", F.col("_key").eqNullSafe(F.col("component_id")).alias("wanted"))
    return picked(marked, "_copy", verdicts, once=True).select(docs.columns)
