"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A slice's texts are cut into words at spaces, since no piece of the vocabulary crosses the
start of a space; each different word is merged once.  All words lie in flat numpy
arrays of symbols.  In a round, every word finds its pair of lowest rank and merges all its
occurrences from the left, then the arrays are compacted; words without a pair leave.  Where
the merged symbol forms a pair of the same or a lower rank with a neighbour, only the
leftmost occurrence is merged, as that new pair comes before the others.

Characters outside the vocabulary become one piece for each UTF-8 byte.  Null and empty
texts have only the begin and end ids.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from dbfleet.llm import textbytes as tb

SPACE = "▁"
NEVER = np.int32(2**31 - 1)
SLICE_BYTES = 1 << 22  # larger slices repeat more words
ENCODED = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                      StructField("decoded_sha256", StringType())])


@dataclass
class Vocabulary:
    """Piece ids by character, mergeable pairs in sorted order, and each piece's bytes."""

    characters: np.ndarray  # code point -> id, or -1
    pairs: np.ndarray       # left id * size + right id
    ranks: np.ndarray
    merged: np.ndarray
    piece_bytes: np.ndarray
    piece_offsets: np.ndarray
    first_byte: int
    begin: int
    end: int

    @property
    def size(self) -> int:
        return len(self.piece_offsets) - 1


def load(model_file: str) -> Vocabulary:
    """Read the vocabulary of a BPE model with byte fallback and untouched white space."""
    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = sp.get_piece_size()
    plain = {sp.id_to_piece(i): i for i in range(n)
             if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
    if any(SPACE in piece.lstrip(SPACE) for piece in plain):
        raise ValueError("a piece crosses the start of a space")
    characters = np.full(0x110000, -1, np.int32)
    pairs = {}
    for piece, i in plain.items():
        if len(piece) == 1:
            characters[ord(piece)] = i
        for k in range(1, len(piece)):
            left, right = plain.get(piece[:k]), plain.get(piece[k:])
            if left is not None and right is not None:
                pairs[left * n + right] = (-sp.get_score(i), i)
    characters[32] = characters[ord(SPACE)]
    keys = np.array(sorted(pairs), np.int64)
    scores = np.array([pairs[k][0] for k in keys])
    surface = [b"" if sp.is_control(i) else b" \xe2\x81\x87 " if sp.is_unknown(i) else bytes([int(sp.id_to_piece(i)[3:5], 16)])
               if sp.is_byte(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
    return Vocabulary(characters, keys, np.unique(scores, return_inverse=True)[1].astype(np.int32),
                      np.array([pairs[k][1] for k in keys], np.int32), np.frombuffer(b"".join(surface), np.uint8),
                      np.cumsum([0, *map(len, surface)]), sp.piece_to_id("<0x00>"), sp.bos_id(), sp.eos_id())


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code point and first byte of every character of valid UTF-8."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
    code = np.where(size == 1, lead, lead & (0xFF >> (size + 1)))
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        code[more] = (code[more] << 6) | (data[at[more] + k] & 0x3F)
    return code, at


def _pair_ranks(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = left.astype(np.int64) * v.size + right
    at = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
    known = (v.pairs[at] == key) & (left >= 0) & (right >= 0)
    return np.where(known, v.ranks[at], NEVER), v.merged[at]


def merge(v: Vocabulary, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each word's symbols until no pair is left.

    ``symbols`` holds the words' character ids end to end (negative: not in the vocabulary),
    ``sizes`` the number in each, one at least.  Returns the pieces in the same layout, where
    each began among ``symbols``, and the number of pieces in each word.
    """
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(symbols))
    rank, into = np.full(len(symbols), NEVER), np.zeros(len(symbols), np.int32)
    inner = np.flatnonzero(word[1:] == word[:-1])
    rank[inner], into[inner] = _pair_ranks(v, symbols[inner], symbols[inner + 1])
    done = []
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        count = np.diff(np.append(starts, len(word)))
        lowest = np.minimum.reduceat(rank, starts)
        going = np.repeat(lowest != NEVER, count)
        if not going.all():
            done.append((word[~going], place[~going], symbols[~going]))
            word, place, symbols, rank, into = (x[going] for x in (word, place, symbols, rank, into))
            count, lowest = count[lowest != NEVER], lowest[lowest != NEVER]
            if not len(symbols):
                break
        lowest = np.repeat(lowest, count)
        hit = np.flatnonzero(rank == lowest)
        # Of touching occurrences, every second one from the left.
        run = np.concatenate([[0], np.cumsum(np.diff(hit) != 1)])
        hit = hit[(np.arange(len(hit)) - np.searchsorted(run, run)) % 2 == 0]
        made = into[hit]
        # Would the new symbol pair with a neighbour before the next occurrence's turn?
        before, after = hit - 1, hit + 2
        has_left = (before >= 0) & (word[before] == word[hit])
        has_right = (after < len(word)) & (word[np.minimum(after, len(word) - 1)] == word[hit])
        left = symbols[before]
        chained = np.concatenate([[False], hit[1:] == hit[:-1] + 2]) & has_left
        left[chained] = made[np.flatnonzero(chained) - 1]
        sooner = has_left & (_pair_ranks(v, left, made)[0] <= lowest[hit])
        sooner |= has_right & (_pair_ranks(v, made, symbols[np.minimum(after, len(word) - 1)])[0] <= lowest[hit])
        if sooner.any():
            first = np.concatenate([[True], word[hit][1:] != word[hit][:-1]])
            keep = first | ~np.isin(word[hit], word[hit][sooner])
            hit, made = hit[keep], made[keep]
        symbols[hit] = made
        stay = np.ones(len(symbols), bool)
        stay[hit + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[hit] = True
        changed[np.maximum(hit - 1, 0)] = True
        changed[np.maximum(hit - 2, 0)] = True  # the left neighbour may itself be merged
        word, place, symbols, rank, into, changed = (x[stay] for x in (word, place, symbols, rank, into, changed))
        at = np.flatnonzero(changed)
        rank[at] = NEVER
        at = at[at < len(word) - 1]
        at = at[word[at] == word[at + 1]]
        rank[at], into[at] = _pair_ranks(v, symbols[at], symbols[at + 1])
    if not done:
        return symbols, place, np.zeros(len(sizes), np.int64)
    word, place, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(place)
    return symbols[order], place[order], np.bincount(word, minlength=len(sizes))


def _plain_spaces(texts: tb.Texts) -> tb.Texts:
    """Write the mark that stands for a space in the vocabulary as a space."""
    data = texts.data
    mark = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) if len(data) > 2 else data[:0]
    if not len(mark):
        return texts
    data = data.copy()
    data[mark] = 32
    return tb.Texts(np.delete(data, np.concatenate([mark + 1, mark + 2])), texts.offsets - 2 * np.searchsorted(mark, texts.offsets))


def encode(v: Vocabulary, texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each with begin and end id, and where each text starts."""
    texts = _plain_spaces(texts)
    some = texts.lengths > 0
    # The library puts a space before every text that isn't empty.
    data = np.insert(texts.data, texts.offsets[:-1][some], 32)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(some)])
    space = data == 32
    new = space.copy()
    new[1:] &= ~space[:-1]
    new[offsets[:-1][some]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    _, example, which = np.unique(tb.span_hashes(tb.prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
    at = tb.spread(starts[example], (ends - starts)[example])
    words = data[at]
    code, char = code_points(words)
    size = np.diff(np.searchsorted(char, np.concatenate([[0], np.cumsum((ends - starts)[example])])))
    pieces, place, count = merge(v, v.characters[code], size)
    # One id for each byte of an unknown character.
    width = np.diff(np.append(char, len(words)))
    unknown = pieces < 0
    copies = np.where(unknown, width[place], 1)
    ids = np.repeat(pieces, copies)
    ids[ids < 0] = words[tb.spread(char[place[unknown]], copies[unknown])] + v.first_byte
    count = tb.sums(copies, count)
    begin = np.cumsum(count) - count
    flat = ids[tb.spread(begin[which], count[which])]
    per_text = tb.sums(count[which], np.diff(np.searchsorted(starts, offsets)))
    at = np.concatenate([[0], np.cumsum(per_text)])
    out = np.insert(flat, np.repeat(at, 2)[1:-1], np.tile([v.begin, v.end], len(texts)))
    return out.astype(np.uint32), at + 2 * np.arange(len(at))


def decode(v: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The texts that id sequences stand for, as UTF-8."""
    width = np.diff(v.piece_offsets)[ids]
    data = v.piece_bytes[tb.spread(v.piece_offsets[ids], width)]
    cut = np.concatenate([[0], np.cumsum(width)])[offsets]
    out = []
    for a, b in zip(cut[:-1], cut[1:]):
        text = data[a + (b > a and data[a] == 32):b].tobytes()
        out.append(text if text.isascii() else _valid(text))
    return out


def _valid(text: bytes) -> bytes:
    """Replace each byte that belongs to no character, as byte pieces can spell anything."""
    try:
        text.decode()
        return text
    except UnicodeDecodeError:
        return text.decode("utf-8", "surrogateescape").translate(dict.fromkeys(range(0xDC80, 0xDD00), "�")).encode()


def _encoder(docs: DataFrame, model_file: str):
    return docs.sparkSession.sparkContext.broadcast(load(model_file))


def token_ids(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Append ``ids``, the list of a text's piece ids."""
    v = _encoder(docs, model_file)

    def start():
        def of(texts: tb.Texts) -> list:
            ids, offsets = encode(v.value, texts)
            return [[ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]]
        return of
    return tb.append_columns(docs, text, StructType([StructField("ids", ArrayType(IntegerType()))]), start,
                             SLICE_BYTES)


def round_trip(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Encode and decode every text; append the number of ids and digests of ids and decoded text."""
    v = _encoder(docs, model_file)

    def start():
        def of(texts: tb.Texts) -> list:
            ids, offsets = encode(v.value, texts)
            digests = [hashlib.sha256(ids[a:b].tobytes()).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            return [np.diff(offsets), digests, [hashlib.sha256(t).hexdigest() for t in decode(v.value, ids, offsets)]]
        return of
    return tb.append_columns(docs, text, ENCODED, start, SLICE_BYTES)
