"""Document quality from a linear-chain conditional random field over lines.

Every line with a word gets the label good or bad.  Its potentials are linear in measures
of the line and of the lines before and after it; a transition weight couples the labels
of neighbouring lines.  Forward-backward gives each line's probability of being good, and a
text's score is their mean, weighted with the lines' lengths in bytes.

The field is trained on a bounded sample of labelled texts (``PER_CLASS``, ``MAX_BYTES``),
taking the text's label for all its lines.  Null, empty and blank texts have no line and
score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from dbfleet.llm import textbytes as tb
from dbfleet.llm.sampling import labelled_sample

PER_CLASS = (1500, 1500)
MAX_BYTES = 32 << 20
SCORES = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_KINDS = [_UPPER, (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
          np.isin(_BYTES, list(b".,;:!?'\"-()")), _BYTES >= 128]
_OTHER = ~np.logical_or.reduce(_KINDS) & ~tb.IS_SPACE


@dataclass
class Lines:
    measures: np.ndarray  # one row for each line, with the neighbours' measures
    weights: np.ndarray   # bytes
    per_text: np.ndarray


def lines_of(texts: tb.Texts) -> Lines:
    """Measure every line that has a word."""
    data, n = texts.data, len(texts.data)
    starts = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < n]
    ends = np.append(starts[1:], n)[:len(starts)]
    word_from, word_to, per_text = tb.word_spans(texts)
    words = np.diff(np.searchsorted(word_from, np.append(starts, n)))
    starts, ends, words = starts[words > 0], ends[words > 0], words[words > 0]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    line = np.repeat(np.arange(len(starts)), words)
    whole = tb.prefix_hashes(data)
    hashes = tb.span_hashes(whole, word_from, word_to)
    salt = tb.mix(np.arange(1, max(len(starts), len(texts)) + 1, dtype=np.uint64))
    last = word_to[np.cumsum(words) - 1] if len(words) else word_to
    share = lambda kind: _share(np.concatenate([[0], np.cumsum(kind[data])]), starts, ends)
    by_line = lambda of_word: np.bincount(line, of_word, len(starts)) / words
    ends_in_letter = (_KINDS[0] | _KINDS[1] | _KINDS[4])[data[word_to - 1]] if len(word_to) else word_to
    own = np.stack([
        np.log1p(words), np.log1p(by_line(word_to - word_from)), *(share(k) for k in _KINDS), share(_OTHER),
        by_line(tb.repeated(hashes + salt[line])[1]), by_line(tb.repeated(hashes + salt[text[line]])[1]),
        tb.repeated(tb.span_hashes(whole, starts, last) + salt[text])[1], by_line(ends_in_letter),
        np.isin(data[last - 1], list(b".!?")) if len(last) else last,
    ], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = text[1:] == text[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return Lines(np.concatenate([own, before, after, np.ones((len(own), 1))], 1), ends - starts,
                 np.bincount(text, minlength=len(texts)))


def _share(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (total[ends] - total[starts]) / np.maximum(ends - starts, 1)


def forward_backward(potentials: np.ndarray, couple: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 on each line, and expected transitions, over all chains at once.

    ``potentials`` are log weights of label 1 against 0, ``couple`` the 2 by 2 log weights
    of neighbouring labels.  Step t handles line t of every text that has one.
    """
    some = np.flatnonzero(per_text)
    order = some[np.argsort(-per_text[some], kind="stable")]
    first, size = (np.cumsum(per_text) - per_text)[order], per_text[order]
    if not len(order):
        return np.zeros(0), np.zeros((2, 2))
    local = np.stack([np.ones(len(potentials)), np.exp(np.clip(potentials, -50, 50))], 1)
    local /= local.sum(1, keepdims=True)
    step = np.exp(couple)
    alpha, beta = local.copy(), np.ones_like(local)
    alive = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
    for t in range(1, size[0]):
        at = first[:alive[t]] + t
        a = (alpha[at - 1] @ step) * local[at]
        alpha[at] = a / a.sum(1, keepdims=True)
    for t in range(size[0] - 1, 0, -1):
        at = first[:alive[t]] + t
        b = (beta[at] * local[at]) @ step.T
        beta[at - 1] = b / b.sum(1, keepdims=True)
    good = alpha * beta
    good /= good.sum(1, keepdims=True)
    inner = np.ones(len(local), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pairs = alpha[at - 1][:, :, None] * step * (local * beta)[at][:, None, :]
    return good[:, 1], (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class Field:
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    couple: np.ndarray

    def good(self, lines: Lines) -> np.ndarray:
        x = (lines.measures - self.center) / self.spread
        return forward_backward(x @ self.weights, self.couple, lines.per_text)[0]

    def scores(self, texts: tb.Texts) -> np.ndarray:
        """Length-weighted share of good lines in each text."""
        lines = lines_of(texts)
        total = tb.sums(self.good(lines) * lines.weights, lines.per_text)
        return np.clip(total / np.maximum(tb.sums(lines.weights, lines.per_text), 1), 0, 1)


def train(samples: list[Lines], labels: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fit the weights to the likelihood of all lines having their text's label."""
    per_text = np.concatenate([s.per_text for s in samples]) if samples else np.zeros(0, np.int64)
    if not per_text.sum():
        return Field(np.zeros(1), np.ones(1), np.zeros(lines_of(tb.Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64)))
                                                       .measures.shape[1]), np.zeros((2, 2)))
    x = np.concatenate([s.measures for s in samples])
    center, spread = x.mean(0), np.maximum(x.std(0), 1e-3)
    center[-1], spread[-1] = 0, 1
    x = (x - center) / spread
    target = np.repeat(labels, per_text)
    # Each text counts alike, however many lines it has.
    share = np.repeat(1 / np.maximum(per_text, 1), per_text) / (per_text > 0).sum()
    seen = np.diag(np.bincount(labels, np.maximum(per_text - 1, 0), 2))
    params = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        couple = params[-4:].reshape(2, 2)
        good, pairs = forward_backward(x @ params[:-4], couple, per_text)
        slope = np.concatenate([((good - target) * share) @ x, ((pairs - seen) / len(x)).ravel()]) + decay * params
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        params -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Field(center, spread, params[:-4], params[-4:].reshape(2, 2))


def quality_scores(docs: DataFrame, labelled: DataFrame, labels: DataFrame, key: str = "doc_id",
                   label: str = "quality", text: str = "text") -> DataFrame:
    """Append ``score`` and ``predicted`` to ``docs``; learns from ``labelled`` texts alone."""
    sample = labelled_sample(labelled, labels, key, label, PER_CLASS, MAX_BYTES, text)
    field = train([lines_of(texts) for texts in tb.text_slices(sample.texts)], sample.labels)
    model = docs.sparkSession.sparkContext.broadcast(field)

    def start():
        def of(texts: tb.Texts) -> list[np.ndarray]:
            score = model.value.scores(texts)
            return [score, (score >= 0.5).astype(np.int32)]
        return of

    return tb.append_columns(docs, text, SCORES, start)
