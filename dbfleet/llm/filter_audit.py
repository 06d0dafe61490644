"""How filters overlap: what each removes, in every order of applying them.

Every filter has sorted posting lists of the document ids that fail it, one for each part of
the corpus and range of ids.  Within a range, the ids that fail any filter of a set are the
union of lists; shorter lists gallop through longer ones.  Only the sizes of the unions leave
a range.  Summed over all ranges they give, for each part, everything that the report says
about any order of the filters.

One filter can be "holds the same text as a document with a smaller id".  Its list is the
difference between a range's documents and those that are the first to hold their text.

A null text counts as empty and a null part as the empty string.  Rows with one id and part
are one document, which fails what any of them fails.  Rows without an id have no place in the lists and
don't count.  A filter that gives null doesn't fail.  An empty table has no parts, so no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dbfleet.llm import textbytes as tb
from dbfleet.llm.tables import stored

# Rows of a range whose lists are merged at once.
RANGE_ROWS = 1 << 16
DOCUMENTS, FIRSTS, LABELS = range(3)
SIZES = "part string, filters int, documents long, good long, toxic long"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")
COUNTS = StructType([StructField(c, LongType()) for c in ("n_words", "n_distinct_words", "n_upper", "n_chars")])


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``COUNTS``: words, different words, letters A to Z and characters of every text."""
    def start():
        def of(texts: tb.Texts) -> list[np.ndarray]:
            starts, ends, per_text = tb.word_spans(texts)
            owner = np.repeat(np.arange(len(texts)), per_text)
            words = tb.span_hashes(tb.prefix_hashes(texts.data), starts, ends)
            _, first = np.unique(tb.mix(words + owner.astype(np.uint64)), return_index=True)
            total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[texts.offsets])
            return [per_text, np.bincount(owner[first], minlength=len(texts)), total((texts.data >= 65) & (texts.data <= 90)),
                    total((texts.data & 0xC0) != 0x80)]
        return of

    return tb.append_columns(docs, text, COUNTS, start)


def postings(docs: DataFrame, filters: dict[str, Column | None], labels: DataFrame, key: str, part: str, text: str) -> DataFrame:
    """Entries of the lists: documents with the filters they fail, first holders of texts, labels."""
    fails = [F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(filters.values()) if fail is not None]
    marks = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        sum(fails, F.lit(0)).cast("int").alias("marks"), F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"))
    marks = stored(marks, "filter-marks")
    firsts = marks.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit("").alias("part"), F.lit(0).alias("marks"))
    known = labels.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.lit("").alias("part"),
        (F.when(F.col("quality") == 1, 1).otherwise(0) + F.when(F.col("toxic") == 1, 2).otherwise(0)).alias("marks")).where("marks > 0")
    return (marks.drop("digest").withColumn("kind", F.lit(DOCUMENTS)).unionByName(firsts.withColumn("kind", F.lit(FIRSTS)))
            .unionByName(known.withColumn("kind", F.lit(LABELS))))


def among(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ids also stand in ``others``?  Both lists are sorted and without repeats."""
    if len(ids) > len(others):  # the shorter list gallops
        found = np.zeros(len(ids), bool)
        at = np.searchsorted(ids, others)
        inside = at < len(ids)
        found[at[inside][ids[at[inside]] == others[inside]]] = True
        return found
    at = np.searchsorted(others, ids)
    inside = at < len(others)
    inside[inside] = others[at[inside]] == ids[inside]
    return inside


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of two sorted lists."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    new = b[~among(b, a)]
    return np.insert(a, np.searchsorted(a, new), new) if len(new) else a


def union_sizes(lists: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Size of the union of every set of lists, and how many of its ids are good and toxic."""
    unions = {0: np.zeros(0, np.int64)}
    for chosen in range(1, 1 << len(lists)):
        last = chosen.bit_length() - 1
        ids = unions[chosen] = merged(unions[chosen ^ (1 << last)], lists[last])
        yield chosen, len(ids), int(among(ids, good).sum()), int(among(ids, toxic).sum())


def sizes_by_range(entries: DataFrame, n_filters: int, copies: int | None) -> DataFrame:
    """For each range of ids and part: the size of the union of every set of filters' lists.

    The set is a bit mask; mask 0 has the number of all documents.
    """
    def sizes(table: pa.Table) -> list[tuple]:
        ids, kind, marks = (table[c].to_numpy() for c in ("id", "kind", "marks"))
        firsts, good, toxic = np.unique(ids[kind == FIRSTS]), *(np.unique(ids[(kind == LABELS) & (marks & bit > 0)]) for bit in (1, 2))
        table = table.filter(kind == DOCUMENTS)
        ids, marks = table["id"].to_numpy(), table["marks"].to_numpy()
        parts = table["part"].combine_chunks().dictionary_encode()
        order = np.argsort(parts.indices.to_numpy(), kind="stable")
        out = []
        for rows in np.split(order, np.flatnonzero(np.diff(parts.indices.to_numpy()[order])) + 1) if len(order) else []:
            own, mark = ids[rows], marks[rows]
            lists = [np.unique(own[mark >> k & 1 > 0]) for k in range(n_filters)]
            own = np.unique(own)
            if copies is not None:
                lists[copies] = own[~among(own, firsts)]
            part = parts.dictionary[int(parts.indices[int(rows[0])].as_py())].as_py()
            out += [(part, 0, len(own), 0, 0), *((part, *found) for found in union_sizes(lists, good, toxic))]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < RANGE_ROWS:
                continue
            table = pa.Table.from_batches(held)
            # The last id may go on in the next batch.
            cut = int(np.searchsorted(table["id"].to_numpy(), table["id"][-1].as_py()))
            held = table.slice(cut).combine_chunks().to_batches()
            yield from packed(sizes(table.slice(0, cut)))
        if held:
            yield from packed(sizes(pa.Table.from_batches(held)))

    def packed(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])],
                                             names=["part", "filters", "documents", "good", "toxic"])

    return entries.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, SIZES)


def _report(letters: str):
    """The function that turns a part's union sizes into its rows of the report."""
    def report(table: pa.Table) -> pa.Table:
        size = np.zeros((1 << len(letters), 3), np.int64)
        size[table["filters"].to_numpy()] = np.stack([table[c].to_numpy() for c in ("documents", "good", "toxic")], 1)
        total, size[0] = int(size[0, 0]), 0
        everything, rows, shapley = len(size) - 1, [], np.zeros(len(letters), np.int64)
        for order in permutations(range(len(letters))):
            before = 0
            for step, k in enumerate(order, 1):
                after = before | 1 << k
                removed, good, toxic = (int(x) for x in size[after] - size[before])
                shapley[k] += removed
                rows.append(["".join(letters[j] for j in order), step, total - int(size[after, 0]), removed, int(size[1 << k, 0]) - removed,
                             int(size[everything, 0] - size[everything ^ 1 << k, 0]), good, toxic, k])
                before = after
        columns = [list(c) for c in zip(*rows)]
        columns[-1] = shapley[columns[-1]]
        return pa.table([pa.array([table["part"][0].as_py()] * len(rows), pa.string()), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int32()),
                         *(pa.array(c, pa.int64()) for c in columns[2:])], names=[field.split()[0] for field in REPORT.split(", ")])

    return report


def filter_audit(docs: DataFrame, filters: dict[str, Column | None], labels: DataFrame, key: str = "doc_id", part: str = "source",
                 text: str = "text") -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``filters`` maps a letter to the condition under which a document fails; None stands for
    "same text as a document with a smaller id", in any part.  ``shapley`` is what the step's filter removes, summed
    over all orders.  ``labels`` has ``key``, ``quality`` and ``toxic``.  Each filter doubles the work and k filters
    have k! orders, so this is for a handful of filters.
    """
    copies = [k for k, fail in enumerate(filters.values()) if fail is None]
    if len(copies) > 1:
        raise ValueError("only one filter can stand for repeated texts")
    entries = postings(docs, filters, labels, key, part, text)
    sizes = sizes_by_range(entries, len(filters), copies[0] if copies else None)
    totals = sizes.groupBy("part", "filters").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))
    return totals.groupBy("part").applyInArrow(_report("".join(filters)), REPORT)
