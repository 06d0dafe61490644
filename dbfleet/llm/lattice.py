"""Text likelihood over all subword segmentations.

A text is a sequence of words and one end.  A word's probability sums two ways to make it:
as a whole, with its share among the training words, or from the pieces of an existing
unigram vocabulary, over every segmentation.  Pieces start from weights that follow the
vocabulary's order; ``ROUNDS`` of expectation over the different training words adapt them.
Each training word's count is discounted by a constant, estimated from how many words were
seen once and twice, and the pieces get what that frees, so an unseen word has a probability too.  The forward recursion runs in log space over all words at once.

Words are counted over the whole training part.  Each slice of texts keeps its own list of
different words; lists are dealt to buckets by hash, counted and scored there, and the values
return to the slices.  A frequent word therefore counts once for each slice in any task.

Null, empty and blank texts have the end as their only token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import TaskContext

from dbfleet.llm import textbytes as tb
from dbfleet.llm.tables import stored

SLICE_BYTES = 1 << 22
# Text bytes whose different words one task counts.
BUCKET_BYTES = 16 << 20
WORDS_AT_ONCE = 1 << 18  # bytes of words in one forward recursion
ROUNDS = 2
ADDED = 0.1  # to each count in the base score
END = np.uint64(1)  # stands for a text's end among the word hashes


@dataclass
class Pieces:
    """Pieces of the vocabulary by the hash of their bytes; the last 256 are single bytes."""

    hashes: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray  # the different lengths in bytes
    weights: np.ndarray  # natural log of each piece's probability, and of a word's end last

    @property
    def count(self) -> int:
        return len(self.weights) - 1


def load(model_file: str) -> Pieces:
    """Read the pieces; their order in the file stands for their frequency."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(sp.get_piece_size())
             if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    plain.sort(key=lambda i: (-sp.get_score(i), i))
    spelled = [sp.id_to_piece(i).replace("▁", " ").lower().encode() for i in plain]
    pieces = list(dict.fromkeys(p for p in spelled if b" " not in p[1:]))
    width = np.array([len(p) for p in pieces])
    ends = np.cumsum(width)
    hashes = tb.span_hashes(tb.prefix_hashes(np.frombuffer(b"".join(pieces), np.uint8)), ends - width, ends)
    order = np.argsort(hashes)
    share = np.concatenate([1 / (np.arange(len(pieces)) + 10), np.full(256, 1e-6), [1.0]])
    return Pieces(hashes[order], order, np.unique(width), np.log(share / share.sum()))


def _arcs(p: Pieces, data: np.ndarray, left: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the places where a piece begins, and the pieces."""
    prefix = tb.prefix_hashes(data)
    listed = np.zeros(1 << 20, bool)
    listed[p.hashes >> np.uint64(44)] = True
    out = [(1, np.arange(len(data)), p.count - 256 + data.astype(np.int64))]
    for size in p.sizes.tolist():
        at = np.flatnonzero(left >= size)
        h = tb.span_hashes(prefix, at, at + size)
        maybe = listed[h >> np.uint64(44)]
        at, h = at[maybe], h[maybe]
        where = np.minimum(np.searchsorted(p.hashes, h), len(p.hashes) - 1)
        hit = p.hashes[where] == h
        out.append((size, at[hit], p.ids[where[hit]]))
    return out


def marginals(p: Pieces, data: np.ndarray, sizes: np.ndarray, expect: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each word over all its segmentations, and the pieces' expected counts.

    ``data`` holds the words end to end, each with a space before it; ``sizes`` their lengths.
    """
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(begin, sizes)
    left = np.repeat(sizes, sizes) - place
    arcs = _arcs(p, data, left)
    start = np.concatenate([a for _, a, _ in arcs])
    piece = np.concatenate([i for _, _, i in arcs])
    size = np.repeat([s for s, _, _ in arcs], [len(a) for _, a, _ in arcs])
    # One node before each byte and one after each word.
    word = np.repeat(np.arange(len(sizes)), sizes)
    source = start + word[start]
    target = source + size
    weight = p.weights[piece]
    forward = np.full(len(data) + len(sizes), -np.inf)
    forward[begin + np.arange(len(sizes))] = 0
    last = begin + sizes + np.arange(len(sizes))
    _recur(forward, source, target, weight, place[start] + size)
    total = forward[last] + p.weights[-1]
    if not expect:
        return total, np.zeros(0)
    backward = np.full(len(forward), -np.inf)
    backward[last] = p.weights[-1]
    _recur(backward, target, source, weight, left[start])
    seen = np.exp(forward[source] + weight + backward[target] - total[word[start]])
    return total, np.bincount(piece, seen, p.count)


def _recur(value: np.ndarray, source: np.ndarray, target: np.ndarray, weight: np.ndarray, step: np.ndarray) -> None:
    """Add up arcs in log space, in the order of their targets' steps."""
    order = np.lexsort((target, step))
    source, target, weight = source[order], target[order], weight[order]
    cut = np.searchsorted(step[order], np.arange(1, int(step.max(initial=0)) + 2))
    for a, b in zip(cut[:-1], cut[1:]):
        if a == b:
            continue
        x, into = value[source[a:b]] + weight[a:b], target[a:b]
        first = np.flatnonzero(np.concatenate([[True], into[1:] != into[:-1]]))
        top = np.maximum.reduceat(x, first)
        count = np.diff(np.append(first, len(into)))
        value[into[first]] = top + np.log(np.add.reduceat(np.exp(x - np.repeat(top, count)), first))


def _by_chunk(p: Pieces, data: np.ndarray, sizes: np.ndarray, expect: bool) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(sizes)
    cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(0, len(data), WORDS_AT_ONCE), "right"), [len(sizes)]]))
    found = [marginals(p, data[ends[a] - sizes[a]:ends[b - 1]], sizes[a:b], expect) for a, b in zip(cuts[:-1], cuts[1:])]
    return np.concatenate([f[0] for f in found] or [np.zeros(0)]), sum((f[1] for f in found), np.zeros(p.count if expect else 0))


def _ints(x: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(x.as_buffer(), kind)


def word_lists(docs: DataFrame, key: str, held_out: str, text: str) -> DataFrame:
    """One row for each slice of texts: its documents, their tokens, and its different words."""
    def run(batches):
        made = 0
        for batch in batches:
            row = 0
            for texts in tb.text_slices(batch.column(2), SLICE_BYTES):
                lower = tb.Texts(tb.LOWER[texts.data], texts.offsets)
                starts, ends, n = tb.word_spans(lower)
                hashes = tb.span_hashes(tb.prefix_hashes(lower.data), starts, ends)
                held = np.asarray(batch.column(1).slice(row, len(texts)).fill_null(False))
                words, example, which = np.unique(hashes, return_index=True, return_inverse=True)
                trained = np.bincount(which, np.repeat(~held, n), len(words)).astype(np.int64)
                width = (ends - starts)[example]
                yield pa.RecordBatch.from_arrays([
                    pa.array([(TaskContext.get().partitionId() << 32) + made]),
                    pa.array([batch.column(0).slice(row, len(texts))], pa.list_(batch.column(0).type)),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (
                        held, n, (which & 0xFFFF).astype(np.uint16), (which >> 16).astype(np.uint16), words, trained,
                        width, lower.data[tb.spread(starts[example], width)])),
                ], names=["slice", "keys", "held", "sizes", "low", "high", "words", "trained", "widths", "spelled"])
                row, made = row + len(texts), made + 1

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, held_out, text).mapInArrow(run, f"slice long, keys array<{kind}>, held binary, sizes binary, low binary, "
                                                            "high binary, words binary, trained binary, widths binary, spelled binary")


def lexicon(lists: DataFrame, buckets: int) -> DataFrame:
    """Each bucket's different words with their training counts, and where each slice uses them."""
    def deal(batches):
        for batch in batches:
            for row in range(len(batch)):
                words, trained, widths, spelled = (_ints(batch.column(k)[row], t) for k, t in
                                                   ((1, np.uint64), (2, np.int64), (3, np.int64), (4, np.uint8)))
                bucket = (words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cut = np.searchsorted(bucket, np.arange(buckets + 1))  # words are in the order of their hashes
                edge = np.concatenate([[0], np.cumsum(widths)])
                begin = np.cumsum(widths) - widths
                order_free = [(k, a, b) for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k for k, _, _ in order_free], pa.int64()), pa.array([batch.column(0)[row].as_py()] * len(order_free), pa.int64()),
                    *(pa.array([x[a:b].tobytes() for _, a, b in order_free], pa.binary()) for x in (words, trained.astype(np.uint32), widths.astype(np.uint32))),
                    pa.array([spelled[begin[a]:edge[b]].tobytes() for _, a, b in order_free], pa.binary())],
                    names=["bucket", "slice", "words", "trained", "widths", "spelled"])

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("slice")
        words, trained, widths = (np.concatenate([_ints(x, t) for x in table[c]]) for c, t in
                                  (("words", np.uint64), ("trained", np.uint32), ("widths", np.uint32)))
        spelled = np.concatenate([_ints(x, np.uint8) for x in table["spelled"]])
        _, example, which = np.unique(words, return_index=True, return_inverse=True)
        total = np.bincount(which, trained, len(example)).astype(np.int64)
        size = widths[example].astype(np.int64)
        begin = (np.cumsum(widths, dtype=np.int64) - widths)[example]
        cut = np.cumsum([len(x.as_buffer()) // 8 for x in table["words"]])[:-1]
        return pa.table({"bucket": table["bucket"][:1], "counts": pa.array([total.tobytes()], pa.binary()),
                         "widths": pa.array([size.tobytes()], pa.binary()), "spelled": pa.array([spelled[tb.spread(begin, size)].tobytes()], pa.binary()),
                         "slices": pa.array([table["slice"].to_pylist()]),
                         "uses": pa.array([[x.astype(np.uint32).tobytes() for x in np.split(which, cut)]], pa.list_(pa.binary()))})

    dealt = lists.select("slice", "words", "trained", "widths", "spelled").mapInArrow(
        deal, "bucket long, slice long, words binary, trained binary, widths binary, spelled binary")
    return dealt.groupBy("bucket").applyInArrow(
        count, "bucket long, counts binary, widths binary, spelled binary, slices array<long>, uses array<binary>")


def _spaced(spelled: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(spelled, np.cumsum(sizes) - sizes, 32), sizes + 1


def adapt(words: DataFrame, pieces: Pieces) -> tuple[Pieces, dict[str, int]]:
    """Re-estimate the pieces from the training words; also number of tokens, words, and words seen once and twice."""
    model = words.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        expected, facts = np.zeros(pieces.count), np.zeros(4, np.int64)
        for batch in batches:
            for row in range(len(batch)):
                counts, sizes, spelled = (_ints(batch.column(k)[row], t) for k, t in ((0, np.int64), (1, np.int64), (2, np.uint8)))
                known = counts > 0
                facts += [counts.sum(), known.sum(), (counts == 1).sum(), (counts == 2).sum()]
                expected += _by_chunk(model.value, *_spaced(spelled[np.repeat(known, sizes)], sizes[known]), True)[1]
        used = np.flatnonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2, -3, -4])), pa.array(np.append(expected[used], facts))], names=["piece", "n"])

    rows = words.select("counts", "widths", "spelled").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    at, n = rows["piece"].to_numpy(), rows["n"].to_numpy()
    facts = {name: int(n[at == k].sum()) for name, k in (("tokens", -1), ("words", -2), ("once", -3), ("twice", -4))}
    share = np.exp(pieces.weights)  # so that none becomes impossible
    share[at[at >= 0]] += n[at >= 0]
    share[-1] += facts["words"]
    return Pieces(pieces.hashes, pieces.ids, pieces.sizes, np.log(share / share.sum())), facts


def text_likelihood(docs: DataFrame, model_file: str, key: str = "doc_id", held_out: str = "held_out", text: str = "text") -> DataFrame:
    """Score every text; words are learnt from the rows where ``held_out`` is false.

    Returns key, held_out, n_tokens, n_known, train_tokens, base_score and score, the last
    two as log10 probabilities.
    """
    docs = tb.bounded_batches(docs)
    spark = docs.sparkSession
    facts = docs.agg(F.sum(F.octet_length(text)), F.count_if(~F.col(held_out))).first()
    lists = stored(word_lists(docs, key, held_out, text), "word-lists")
    words = stored(lexicon(lists, 1 + (facts[0] or 0) // BUCKET_BYTES), "lexicon")
    pieces = load(model_file)
    for _ in range(ROUNDS):
        pieces, seen = adapt(words, pieces)
    ends = facts[1]
    n, v = seen["tokens"] + ends, seen["words"] + (ends > 0)
    cut = (seen["once"] + 1) / (seen["once"] + 2 * seen["twice"] + 2)
    new = cut * v / n if n else 1.0
    model = spark.sparkContext.broadcast(pieces)

    def value(batches):
        for batch in batches:
            for row in range(len(batch)):
                counts, sizes, spelled = (_ints(batch.column(k)[row], t) for k, t in ((0, np.int64), (1, np.int64), (2, np.uint8)))
                made = _by_chunk(model.value, *_spaced(spelled, sizes), False)[0]
                whole = np.log(np.where(counts > 0, counts - cut, 1) / max(n, 1))
                score = (np.logaddexp(made + np.log(new), np.where(counts > 0, whole, -np.inf)) / np.log(10)).astype(np.float32)
                uses = [_ints(x, np.uint32) for x in batch.column(4)[row]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(3)[row].values, pa.array([batch.column(5)[row].as_py()] * len(uses), pa.int64()),
                    pa.array([counts[u].tobytes() for u in uses], pa.binary()), pa.array([score[u].tobytes() for u in uses], pa.binary())],
                    names=["slice", "bucket", "counts", "scores"])

    valued = words.select("counts", "widths", "spelled", "slices", "uses", "bucket").mapInArrow(value, "slice long, bucket long, counts binary, scores binary")
    valued = valued.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts", "scores"))).alias("values"))

    def total(batches):
        for batch in batches:
            for row in range(len(batch)):
                held, sizes, low, high = (_ints(batch.column(k)[row], t) for k, t in ((1, bool), (2, np.int64), (3, np.uint16), (4, np.uint16)))
                parts = batch.column(5)[row].values
                read = lambda name, kind: np.concatenate([np.zeros(0, kind), *(_ints(x, kind) for x in (parts.field(name) if parts is not None else []))])
                counts, scores = read("counts", np.int64), read("scores", np.float32).astype(np.float64)
                base = np.log10((counts + ADDED) / (n + ADDED * (v + 1)))
                which = low.astype(np.int64) | high.astype(np.int64) << 16
                end_score = np.log10((ends - cut) / n if ends else 1.0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[row].values, pa.array(held), pa.array(sizes + 1),
                    pa.array(tb.sums((counts > 0)[which].astype(np.int64), sizes) + (ends > 0)), pa.array(np.full(len(held), n)),
                    pa.array(tb.sums(base[which], sizes) + np.log10((ends + ADDED) / (n + ADDED * (v + 1)))),
                    pa.array(tb.sums(scores[which], sizes) + end_score)],
                    names=[key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (lists.join(valued, "slice", "left").select("keys", "held", "sizes", "low", "high", "values")
            .mapInArrow(total, f"{key} {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
