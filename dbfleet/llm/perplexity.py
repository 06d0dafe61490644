"""Quality rules: reject texts whose n-gram perplexity leaves their language's usual band.

The model is an interpolated modified Kneser-Ney model over runs of ``ORDER`` characters.  A
character is a symbol of 12 bits: itself below U+0C00, else one of 1024 classes by hash.  Digits
count as one character, and so do punctuation marks and the marks in ``SYMBOLS``.  A
gram is the number that its symbols make.  Spark counts the grams of all texts and, from
those, the different characters before each shorter gram.

Every gram of every text gets its exact probability, however rare it is.  Each task of the
scoring holds the contexts that are used most for their size, with all grams after them: at
most ``HELD`` entries of each length, whatever the corpus.  The grams whose context it does not hold are
looked up by a join with the table of all grams, and their scores are added to their text's.

A count of one leaves a gram of three characters or more wholly to the shorter grams, or else
any text would know its own.

Perplexity is taken per character of a text's words, so that stretches of symbols between
the words count against a text.  Its quartiles are taken for each language.  A
document is kept if it passes the base rules (``MIN_WORDS`` words at least, and at most ``MAX_REPEATED``
percent of its words in repeated three-word windows) and its log-perplexity lies within
``BAND`` times the distance between quartile and median, on either side of the median; texts
of fewer than ``STEADY_WORDS`` words get more room.

Null and empty texts have no words and fail the base rules.  A null language is a language
of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from dbfleet.llm import textbytes as tb
from dbfleet.llm.tables import stored

MIN_WORDS = 50
MAX_REPEATED = 50
BAND = 5.0
# A band reaches at least this far from the median (log10 of perplexity), so that a
# language with very uniform texts doesn't reject on noise.
LEAST_REACH = 0.05
SYMBOLS = b"#*$%&|<>"

ORDER = 5
BITS = 12
HASHED_FROM = 0xC00
HELD = 1 << 19  # contexts and grams of each length that a scoring task holds
START = 10  # the newline, which also stands before a text's first character
# A text of fewer words has a wider band: its mean strays by the square root of its length.
STEADY_WORDS = 200
PENDING = 1 << 22  # grams that a counting task holds before it hands them on


def _plain_symbols() -> np.ndarray:
    """The symbol of each ASCII character; other bytes stand for themselves."""
    out = np.arange(256)
    out[[9, 11, 12]], out[13], out[48:58] = 32, START, 48
    out[list(SYMBOLS)], out[list(b".,;:!?'\"-")] = 35, 46
    return out


_PLAIN = _plain_symbols()


def characters(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of every character, and the number of characters in each text."""
    begins = (texts.data & 0xC0) != 0x80
    at = np.flatnonzero(begins)
    s = _PLAIN[texts.data[at]]
    long = np.flatnonzero(s >= 0xC0)
    lead, first = s[long], at[long]
    later = np.concatenate([texts.data & 0x3F, np.zeros(3, np.uint8)]).astype(np.int64)
    point = np.where(lead < 0xE0, lead & 0x1F, np.where(lead < 0xF0, lead & 0x0F, lead & 0x07)) << 6 | later[first + 1]
    for size in (2, 3):
        point = np.where(lead >= (0xE0, 0xF0)[size - 2], point << 6 | later[first + size], point)
    hashed = HASHED_FROM + (tb.mix(point.astype(np.uint64)) >> np.uint64(54)).astype(np.int64)
    s[long] = np.where(point < HASHED_FROM, point, hashed)
    return s, np.diff(np.concatenate([[0], np.cumsum(begins)])[texts.offsets])


def gram_codes(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each character, START standing before the text, and each text's characters."""
    s, n = characters(texts)
    out = s.copy()
    for k in range(1, ORDER):
        out[k:] |= s[:-k] << (BITS * k)
    begin = np.cumsum(n) - n
    for k in range(ORDER - 1):
        at = begin[n > k] + k
        pad = sum(START << (BITS * j) for j in range(k + 1, ORDER))
        out[at] = (out[at] & ((1 << BITS * (k + 1)) - 1)) | pad
    return out, n


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.add.reduceat(counts, first)


def gram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count the grams of all texts: (gram, n)."""
    def count(batches):
        parts, held = [], 0
        for batch in batches:
            for texts in tb.text_slices(batch.column(0)):
                if not len(texts.data):
                    continue
                parts.append(np.unique(gram_codes(texts)[0], return_counts=True))
                held += len(parts[-1][0])
                if held > PENDING:
                    parts = [_merged(parts)]
                    held = len(parts[0][0])
                    if held > PENDING // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts[0]], names=["gram", "n"])
                        parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(parts)], names=["gram", "n"])

    counted = tb.bounded_batches(docs).select(text).mapInArrow(count, "gram long, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """Grams of one length, sorted, with their log10 probabilities after their context.

    ``contexts`` are the contexts held, sorted, each with all its grams; ``left`` is the
    log10 weight that each leaves to the shorter grams.
    """

    grams: np.ndarray
    scores: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


class Model(list[Level]):
    """The levels that a task holds, shortest grams first, and the table of all longest grams: (gram, score)."""

    scores: DataFrame


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def log_probability(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last character after the others; NaN if the levels don't hold what it takes."""
    if not levels:
        return np.full(len(grams), -BITS * np.log10(2))
    level = levels[-1]
    at, known = _find(level.grams, grams)
    out = np.full(len(grams), np.nan)
    out[known] = level.scores[at[known]]
    at, held = _find(level.contexts, grams >> BITS)
    held &= ~known
    if held.any():
        shorter, where = np.unique(grams[held] & ((1 << BITS * (len(levels) - 1)) - 1), return_inverse=True)
        out[held] = level.left[at[held]] + log_probability(levels[:-1], shorter)[where]
    return out


def held_level(scores: DataFrame, contexts: DataFrame) -> Level:
    """The contexts used most for the entries that they take, ``HELD`` entries at most, with their grams."""
    sizes = contexts.groupBy("use").agg(F.sum(F.col("known") + 1).alias("entries")).orderBy(F.desc("use")).collect()
    fits = np.cumsum([r.entries for r in sizes]) <= HELD
    used = F.col("use").isin([r.use for r, fit in zip(sizes, fits) if fit])
    grams = scores.where(used & F.col("known")).select("gram", "score").toArrow().sort_by("gram")
    held = contexts.where(used).select("context", F.log10("left").cast("float").alias("left")).toArrow().sort_by("context")
    return Level(*(table[c].to_numpy() for table in (grams, held) for c in table.column_names))


def fit(counted: DataFrame) -> Model:
    """Modified Kneser-Ney estimates from the counts of the longest grams, (gram, n).

    Shorter grams count the different characters before them, not their occurrences.  The
    three discounts of a length follow from how many grams have counts 1 to 4.
    """
    shorter_by = lambda order: F.col("gram").bitwiseAND((1 << BITS * order) - 1)
    counts = [counted]
    for order in range(ORDER - 1, 0, -1):
        counts.append(stored(counts[-1].groupBy(shorter_by(order).alias("gram")).agg(F.count("*").alias("n")), f"grams-{order}"))
    model = Model()
    for order, counted in enumerate(reversed(counts), 1):
        n = [max(1, x) for x in counted.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()]
        y = n[0] / (n[0] + 2 * n[1])
        cut = np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.1, [0.9, 1.8, 2.7]).tolist()
        if order > 2:
            cut[0] = 1.0
        kept = F.col("n") - F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        counted = counted.select("gram", F.shiftright("gram", BITS).alias("context"), "n", kept.alias("kept"))
        contexts = counted.groupBy("context").agg(F.sum("n").alias("total"), F.sum("kept").alias("kept"), F.count_if(F.col("kept") > 0).alias("known"))
        contexts = stored(contexts.select("context", "total", "known", F.greatest(1 - F.col("kept") / F.col("total"), F.lit(1e-9)).alias("left"),
                                          F.floor(4 * F.log2(F.col("total") / (F.col("known") + 1))).alias("use")), f"contexts-{order}")
        scores = counted.join(contexts.drop("known"), "context")
        if order > 1:
            scores = scores.join(model.scores.select(F.col("gram").alias("shorter"), F.col("score").alias("after")), shorter_by(order - 1) == F.col("shorter"))
        else:
            scores = scores.withColumn("after", F.lit(-BITS * np.log10(2).item()))
        score = F.log10(F.col("kept") / F.col("total") + F.col("left") * F.pow(F.lit(10.0), "after"))
        model.scores = stored(scores.select("gram", score.cast("float").alias("score"), (F.col("kept") > 0).alias("known"), "use"), f"scores-{order}")
        model.append(held_level(model.scores, contexts))
    return model


def text_counts(texts: tb.Texts) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, and words in repeated windows."""
    starts, ends, n = tb.word_spans(texts)
    whole = tb.prefix_hashes(texts.data)
    begins = (texts.data & 0xC0) != 0x80
    in_word = np.concatenate([[0], np.cumsum(begins & ~tb.IS_SPACE[texts.data])])
    symbol = np.concatenate([[0], np.cumsum(np.isin(texts.data, np.frombuffer(SYMBOLS, np.uint8)))])
    by_text = lambda total: np.diff(total[texts.offsets])
    salt = tb.mix(np.arange(1, len(texts) + 1, dtype=np.uint64))

    breaks = texts.data == 10
    line_from = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(breaks) + 1]))
    line_from = line_from[line_from < len(texts.data)]
    line_to = np.append(line_from[1:], len(texts.data))
    worded = in_word[line_to] > in_word[line_from]
    line_from, line_to = line_from[worded], line_to[worded]
    line_to = line_to - breaks[line_to - 1] if len(line_to) else line_to
    owner = np.searchsorted(texts.offsets, line_from, "right") - 1
    lines = tb.span_hashes(whole, line_from, line_to) + salt[owner]
    copies = np.bincount(owner, tb.repeated(lines)[1], len(texts)).astype(np.int64)

    windows, at = tb.window_hashes(tb.span_hashes(whole, starts, ends), n, 3)
    word_owner = np.repeat(np.arange(len(texts)), n)
    at = at[tb.repeated(windows + salt[word_owner[at]])[0]]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at + k] = True
    return [n, by_text(in_word), by_text(symbol), copies, tb.sums(covered.astype(np.int64), n)]


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("base_failed", BooleanType()),
                       StructField("_likelihood", DoubleType()), StructField("_rare", ArrayType(LongType()))])


def measure(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """Append the counts, the base rules' verdict, the log10 likelihood of each text and the grams that it leaves out.

    These are the grams for which ``model``, a broadcast list of levels, doesn't hold what it takes.
    """
    def start():
        levels = model.value

        def of(texts: tb.Texts) -> list[np.ndarray]:
            counts = text_counts(texts)
            codes, n = gram_codes(texts)
            grams, where = np.unique(codes, return_inverse=True)
            scores = log_probability(levels, grams)[where]
            rare = np.isnan(scores)
            ends = np.concatenate([[0], np.cumsum(tb.sums(rare.astype(np.int64), n))]).astype(np.int32)
            failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED * counts[0])
            return [*counts, failed, tb.sums(np.where(rare, 0, scores), n), pa.ListArray.from_arrays(ends, codes[rare])]
        return of

    return tb.append_columns(docs, text, MEASURES, start)


def with_perplexity(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append the counts, the base rules' verdict and ``log_perplexity`` to every document."""
    model = fit(stored(gram_counts(docs, text), "grams"))
    numbered = docs.drop("log_perplexity").withColumn("_row", F.monotonically_increasing_id())
    measured = measure(numbered, docs.sparkSession.sparkContext.broadcast(list(model)), text)
    measured = stored(measured if keep_text else measured.drop(text), "measures")
    rare = measured.select("_row", F.explode("_rare").alias("gram")).join(model.scores, "gram")
    # As a stored table the sums have a known size, by which Spark chooses the join.
    rare = stored(rare.groupBy("_row").agg(F.sum("score").alias("_rest")), "rare-grams")
    likelihood = F.col("_likelihood") + F.coalesce("_rest", F.lit(0.0))
    return (measured.drop("_rare").join(rare, "_row", "left")
            .withColumn("log_perplexity", -likelihood / F.greatest(F.lit(1), F.col("word_chars")))
            .drop("_row", "_likelihood", "_rest"))


def perplexity_rules(docs: DataFrame, text: str = "text", lang: str = "lang", band: float = BAND, keep_text: bool = True) -> DataFrame:
    """Append the counts, ``log_perplexity`` and ``kept`` to every document.

    Without ``keep_text`` the result lacks the text column, which then isn't stored on the way.
    """
    scored = with_perplexity(docs.drop("kept"), text, keep_text)
    usual = (scored.where("not base_failed").groupBy(F.col(lang).alias("_lang"))
             .agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("_q")))
    reach = lambda a, b: F.greatest(F.lit(LEAST_REACH), band * (F.col("_q")[b] - F.col("_q")[a]))
    # As a stored table the bands have a known size, by which Spark chooses the join.
    bands = stored(usual.select("_lang", F.col("_q")[1].alias("_middle"), reach(0, 1).alias("_below"), reach(1, 2).alias("_above")), "bands")
    room = F.sqrt(F.greatest(F.lit(1.0), STEADY_WORDS / F.greatest(F.lit(1), F.col("n_words"))))
    off = F.col("log_perplexity") - F.col("_middle")
    usual_text = off.between(-room * F.col("_below"), room * F.col("_above"))
    return (scored.join(bands, scored[lang].eqNullSafe(bands["_lang"]), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual_text, F.lit(False)))
            .drop("_lang", "_middle", "_below", "_above"))
