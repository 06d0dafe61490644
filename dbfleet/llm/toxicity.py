"""Toxicity scores from averaged subword vectors and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams (``GRAM_SIZES`` bytes
of the lower-cased word between two boundary marks), so a misspelling shares most of its
vector with the word it comes from.  A text's vector is the mean of its words' vectors; a
softmax over it gives the probability of the toxic class.  Vectors and softmax are trained
together in numpy, on a bounded sample of labelled texts (``PER_CLASS``, ``MAX_BYTES``).
Everything after the mean is linear, so scoring needs one number for each n-gram.

Null, empty and blank texts have the zero vector: their score is the share of toxic texts
among the labelled ones, as the softmax sees it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from dbfleet.llm import textbytes as tb
from dbfleet.llm.sampling import labelled_sample

GRAM_SIZES = (3, 4, 5)
BITS = 16
BUCKETS = 1 << BITS
WIDTH = 4
# Means over a text's words are small; this brings them to the size that training expects.
SCALE = np.float32(10)
# Training takes at most so many texts with labels 0 and 1, and so many bytes of them.
PER_CLASS = (3400, 1700)
MAX_BYTES = 48 << 20
SCORES = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])


@dataclass
class Bags:
    """The gram buckets of texts, end to end, with their weights in each text's mean.

    A few long arrays, not some for every text: the driver gets their memory back after training.
    """

    buckets: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def joined(parts: Iterable[Bags]) -> Bags:
        buckets, weights, sizes = bytearray(), bytearray(), [np.zeros(0, np.int64)]
        for part in parts:
            buckets += part.buckets.tobytes()
            weights += part.weights.tobytes()
            sizes.append(part.sizes)
        return Bags(np.frombuffer(buckets, np.uint16), np.frombuffer(weights, np.float32), np.concatenate(sizes))


@dataclass
class Words:
    """Lower-cased words of a slice, one mark before and after each, and where they lie."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket of the gram at each byte, and each word's first gram and the end of its grams."""
        n = len(self.data) - size + 1
        code = np.zeros(max(n, 0), np.uint64)
        for k in range(size):
            code |= self.data[k:k + len(code)].astype(np.uint64) << np.uint64(8 * k)
        code = (code + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        first = self.starts - 1
        return ((code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)).astype(np.int64), \
            first, np.maximum(self.ends + 2 - size, first)


def marked_words(texts: tb.Texts) -> Words:
    starts, ends, per_text = tb.word_spans(texts)
    size = ends - starts
    begin = np.cumsum(size + 1) - size
    data = np.full(int(size.sum()) + len(size) + 1, 32, np.uint8)
    shift = np.repeat(begin - starts, size)
    source = np.flatnonzero(~tb.IS_SPACE[texts.data])
    data[source + shift] = tb.LOWER[texts.data[source]]
    return Words(data, begin, begin + size, per_text)


def text_bags(texts: tb.Texts) -> Bags:
    """For each text the buckets of its grams and their weights in the text's mean."""
    words = marked_words(texts)
    owner = np.repeat(np.arange(len(texts)), words.per_text)
    total = np.zeros(len(owner))
    found = []
    for size in GRAM_SIZES:
        buckets, first, last = words.grams(size)
        count = last - first
        total += count
        word = np.repeat(np.arange(len(owner)), count)
        at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + first[word]
        found.append((word, buckets[at]))
    word, bucket = (np.concatenate(x) for x in zip(*found))
    weight = 1 / (total * words.per_text[owner])
    key, place = np.unique(owner[word] * BUCKETS + bucket, return_inverse=True)
    weights = np.bincount(place, weight[word], len(key)).astype(np.float32)
    cut = np.searchsorted(key, np.arange(len(texts) + 1) * BUCKETS)
    return Bags((key % BUCKETS).astype(np.uint16), weights, np.diff(cut))


def train(bags: Bags, toxic: np.ndarray, shares: np.ndarray, epochs: int = 20, batch: int = 64,
          rate: float = 0.1, seed: int = 1) -> tuple[np.ndarray, float]:
    """Learn gram vectors and softmax together, by gradient steps of adaptive size.

    Returns each gram's part in the logit of the toxic class, and the bias, moved from
    the sample's class shares to ``shares``.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (WIDTH, BUCKETS)).astype(np.float32)
    softmax = np.where(np.arange(WIDTH)[:, None] % 2 == [0, 1], 1, -1).astype(np.float32)
    bias = np.zeros(2, np.float32)
    slope_mean, square_mean, step = np.zeros_like(vectors), np.zeros_like(vectors), 0
    starts = np.cumsum(bags.sizes) - bags.sizes
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(bags.sizes))
        for rows in np.split(order, range(batch, len(order), batch)) if len(order) else []:
            sizes = bags.sizes[rows]
            at = tb.spread(starts[rows], sizes)
            grams, weights = bags.buckets[at], bags.weights[at] * SCALE
            means = np.stack([np.add.reduceat(v[grams] * weights, np.cumsum(sizes) - sizes) for v in vectors], 1)
            logits = means @ softmax + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(rows)), toxic[rows]] -= 1
            error /= len(rows)
            back = error @ softmax.T
            softmax -= 0.1 * rate * (means.T @ error)
            bias -= rate * error.sum(0)
            slope = np.stack([np.bincount(grams, np.repeat(b, sizes) * weights, BUCKETS) for b in back.T])
            step += 1
            slope_mean += 0.1 * (slope - slope_mean)
            square_mean += 0.001 * (slope * slope - square_mean)
            vectors -= rate * slope_mean / (1 - 0.9 ** step) / (np.sqrt(square_mean / (1 - 0.999 ** step)) + 1e-8)
    sampled = np.bincount(toxic, minlength=2) + 1
    shift = np.log(shares[1] / shares[0]) - np.log(sampled[1] / sampled[0])
    return (softmax[:, 1] - softmax[:, 0]) @ vectors * SCALE, float(bias[1] - bias[0] + shift)


def text_scores(texts: tb.Texts, logits: np.ndarray, bias: float) -> np.ndarray:
    """Probability of the toxic class for each text."""
    words = marked_words(texts)
    total, count = np.zeros(len(words.starts)), np.zeros(len(words.starts))
    for size in GRAM_SIZES:
        buckets, first, last = words.grams(size)
        running = np.zeros(len(buckets) + 1)
        np.cumsum(logits[buckets], dtype=np.float64, out=running[1:])
        total += running[np.minimum(last, len(buckets))] - running[np.minimum(first, len(buckets))]
        count += last - first
    mean = tb.sums(total / np.maximum(count, 1), words.per_text) / np.maximum(words.per_text, 1)
    return 1 / (1 + np.exp(-np.clip(mean + bias, -500, 500)))


def toxicity_scores(docs: DataFrame, labelled: DataFrame, labels: DataFrame, key: str = "doc_id",
                    label: str = "toxic", text: str = "text") -> DataFrame:
    """Append ``score`` and ``predicted`` to ``docs``; learns from ``labelled`` texts alone."""
    sample = labelled_sample(labelled, labels, key, label, PER_CLASS, MAX_BYTES, text)
    bags = Bags.joined(text_bags(texts) for texts in tb.text_slices(sample.texts, 1 << 16))
    model = docs.sparkSession.sparkContext.broadcast(train(bags, sample.labels, sample.shares))

    def start():
        def of(texts: tb.Texts) -> list[np.ndarray]:
            score = text_scores(texts, *model.value)
            return [score, (score >= 0.5).astype(np.int32)]
        return of

    return tb.append_columns(docs, text, SCORES, start)
