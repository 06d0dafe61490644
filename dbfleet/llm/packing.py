"""Sum-of-squares packing of tokenised documents into training sequences.

Documents are encoded with a byte-level BPE vocabulary, end with an end id, and are cut
only if longer than a sequence; the first piece then takes the odd length.  Each piece goes
where the sum of squared counts of open sequences, over the room they have left, becomes
smallest, which keeps sequences of every room at hand.

What is left open at the end is packed once more, longest pieces first, each where the least
room remains.

Packing needs only the pieces' lengths.  They are dealt over groups of about
``GROUP_PIECES`` by a hash, so groups are packed at the same time and each loses less than
a few sequences.  Null and empty texts are a single end id.
"""

from __future__ import annotations

import base64
import bisect
import re
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from dbfleet.llm import textbytes as tb
from dbfleet.llm.tables import stored

LENGTH = 2048
GROUP_PIECES = 1 << 17
SLICE_BYTES = 1 << 22
# How a text is cut before pairs are merged; it belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens beside the merged ones.  A text is cut at these first, wherever they stand in it.
ADDED_TOKENS = {"<|endoftext|>": 50256}
# White space beyond ASCII, on which a word's start can't be told from the byte before it.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
PIECES = StructType([StructField("piece", IntegerType()), StructField("start", LongType()),
                     StructField("length", LongType()), StructField("ids_crc32", LongType())])


class Encoder:
    """Byte-level BPE over slices of texts, encoding every different word of a slice once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
        self.added = re.compile("|".join(map(re.escape, ADDED_TOKENS)).encode())
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.widths[i] = len(token)

    def encode(self, texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text starts.

        Tokens never cross from a character into white space after it, so a word with the
        white space before it is encoded apart.  Different words are encoded in one call,
        as one string; the tokens' widths tell where each word's ids end.
        """
        data, offsets = texts.data, texts.offsets
        space = tb.IS_SPACE[data]
        new = space.copy()
        new[1:] &= ~space[:-1]
        new[offsets[:-1][texts.lengths > 0]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        whole = np.zeros(len(texts), bool)
        odd = np.concatenate([_wide_spaces(data), np.array([m.start() for m in self.added.finditer(data)], np.int64)])
        whole[np.searchsorted(offsets, odd, "right") - 1] = True
        text = np.searchsorted(offsets, starts, "right") - 1
        _, example, which = np.unique(tb.span_hashes(tb.prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        begin, end = starts[example], ends[example]
        # Words that would run into their neighbours: those without white space before them,
        # and white space alone.  A line break keeps the former apart; it is a token of its own.
        blank = space[begin] & space[end - 1]
        bare = ~space[begin]
        size = np.where(blank, 0, end - begin)
        joined = data[tb.spread(begin, size)]
        at = np.cumsum(size) - size
        joined = np.insert(joined, at[bare], 10)
        ids = np.array(self.encoding.encode_ordinary(joined.tobytes().decode()), np.uint32)
        edge = np.concatenate([[0], np.cumsum(self.widths[ids])])
        at += np.cumsum(bare)
        first, last = np.searchsorted(edge, at), np.searchsorted(edge, at + size)
        alone = [np.array(self.encoding.encode_ordinary(data[a:b].tobytes().decode()), np.uint32)
                 for a, b in zip(begin[blank], end[blank])]
        first[blank] = len(ids) + np.cumsum([0, *map(len, alone)])[:-1]
        last[blank] = first[blank] + [len(x) for x in alone]
        ids = np.concatenate([ids, *alone])
        count = (last - first)[which]
        flat = ids[tb.spread(first[which], count)]
        per_text = np.bincount(text, count, len(texts)).astype(np.int64)
        if not whole.any():
            return flat, np.concatenate([[0], np.cumsum(per_text)])
        parts = np.split(flat, np.cumsum(per_text)[:-1])
        for k in np.flatnonzero(whole):
            parts[k] = np.array(self.encoding.encode(data[offsets[k]:offsets[k + 1]].tobytes().decode(), allowed_special="all"), np.uint32)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _wide_spaces(data: np.ndarray) -> np.ndarray:
    """Where white space beyond ASCII begins."""
    found = [np.zeros(0, np.int64)]
    for lead in {c[:-1] for c in WIDE_SPACES}:
        hit = np.flatnonzero(data[:max(len(data) - len(lead), 0)] == lead[0])
        for k in range(1, len(lead)):
            hit = hit[data[hit + k] == lead[k]]
        found.append(hit[np.isin(data[hit + len(lead)], [c[-1] for c in WIDE_SPACES if c[:-1] == lead])])
    return np.concatenate(found)


def load_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file of base64 tokens with their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(rank_file).read_bytes().splitlines())}


def cut(ids: np.ndarray, length: int) -> list[tuple[int, np.ndarray]]:
    """Pieces of at most ``length`` ids with their starts; only the first may be shorter."""
    first = len(ids) % length or min(len(ids), length)
    edges = [0, *range(first, len(ids) + 1, length)]
    return [(a, ids[a:b]) for a, b in zip(edges[:-1], edges[1:])]


def token_pieces(docs: DataFrame, rank_file: str, text: str = "text", length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """One row for each piece of each document, with the document's other columns.

    Columns with the names of ``PIECES`` are replaced.
    """
    docs = tb.bounded_batches(docs).drop(*PIECES.names)
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(rank_file))
    at, others = docs.columns.index(text), [k for k, c in enumerate(docs.columns) if c != text]
    schema = StructType([*(docs.schema.fields[k] for k in others), *PIECES.fields])

    def run(batches):
        encoder = Encoder(ranks.value)
        for batch in batches:
            row, out = 0, []
            for texts in tb.text_slices(batch.column(at), SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                for a, b in zip(offsets[:-1], offsets[1:]):
                    for k, (start, piece) in enumerate(cut(np.append(ids[a:b], np.uint32(end_id)), length)):
                        out.append((row, k, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes())))
                    row += 1
            if not out:
                continue
            rows, *made = (np.array(x, np.int64) for x in zip(*out))
            kept = [batch.column(k).take(pa.array(rows)) for k in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(made[0].astype(np.int32)), *map(pa.array, made[1:])], names=schema.names)

    return docs.mapInArrow(run, schema)


def place(lengths: np.ndarray, room: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing of pieces in the given order: their sequences and offsets.

    Among the open sequences with enough room and a new one, take that after which the sum
    of squares of the counts of open sequences by room left is smallest; on a tie, the
    one with the least room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(room + 1, np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(room + 1)]
    used = 0
    for k, size in enumerate(lengths.tolist()):
        # Change of the sum when a sequence with room size, size + 1, ... takes the piece.
        change = 2 * (counts[:room - size + 1] - counts[size:]) + 2
        change[0] = 1 - 2 * counts[size]
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * counts[room - size] + 1 if size < room else 0
        left = int(np.argmin(change))
        if left == room - size:
            chosen, used = used, used + 1
        else:
            chosen = open_by_room[left + size].pop()
            counts[left + size] -= 1
        if left:
            open_by_room[left].append(chosen)
            counts[left] += 1
        sequence[k], offset[k] = chosen, room - size - left
    return _repack(lengths, sequence, offset, room)


def _repack(lengths: np.ndarray, sequence: np.ndarray, offset: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces of sequences that aren't full again, if that takes fewer sequences."""
    loose = np.flatnonzero(np.bincount(sequence, lengths)[sequence] < room) if len(lengths) else sequence
    freed = np.unique(sequence[loose])
    left: list[tuple[int, int]] = []
    moved = []
    used = 0
    for k in loose[np.argsort(-lengths[loose], kind="stable")].tolist():
        at = bisect.bisect_left(left, (int(lengths[k]), 0))
        rest, into = left.pop(at) if at < len(left) else (room, used)
        used = max(used, into + 1)
        moved.append((k, into, room - rest))
        bisect.insort(left, (rest - int(lengths[k]), into))
    if used < len(freed):
        piece, into, at = np.array(moved).T
        sequence[piece], offset[piece] = freed[into], at
    return sequence, offset


def pack(pieces: DataFrame, keys: list[str], length: int = LENGTH) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to rows with a ``length``; ``keys`` orders equal lengths."""
    pieces = stored(pieces.drop("sequence_id", "offset", "_group", "_order"), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_order", *keys], kind="stable").drop(columns=["_group", "_order"])
        sequence, offset = place(group["length"].to_numpy(), length)
        return group.assign(sequence_id=sequence * groups + key[0], offset=offset)

    salted = pieces.withColumn("_order", F.xxhash64(*keys, F.rand(5))).withColumn("_group", F.pmod("_order", F.lit(groups)))
    return salted.groupBy("_group").applyInPandas(run, schema)
