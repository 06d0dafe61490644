"""Filter overlap, benchmark contamination and fill-in-the-middle forms against brute force.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dbfleet.llm import contamination, fill_in_middle, filter_audit, textbytes

ODD = [None, "", " ", "\n\n", "a", "Ä b\tc", "x" * 3000, "one two three four", "😀 日本　語 \x1c end \x00", "a <P> mark"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- fill in the middle

def expected_form(key: int | None, text: str | None) -> tuple:
    text, draws = text or "", sha(f"1:{'' if key is None else key}")
    one, two, kind, order = (int(draws[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or kind % 100 >= 90:
        return key, len(text), "plain", None, None, sha(text), sha(text)
    head = f"<P>{text[:a]}", f"<S>{text[b:]}"
    form = "spm" if order % 100 < 20 else "psm"
    return key, len(text), form, a, b - a, sha("".join(head if form == "psm" else head[::-1]) + f"<M>{text[a:b]}"), sha(text)


@pytest.mark.parametrize("chunk", [3, 1 << 15])
def test_fill_in_middle_forms(spark, monkeypatch, chunk):
    monkeypatch.setattr(fill_in_middle, "CHUNK", chunk)
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choice("aä日😀 \n") for _ in range(rnd.randint(1, 60))) for _ in range(150)]
    rows = [*enumerate(texts), (3, "again"), (4, "a"), (None, "no key"), (None, "no key")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, _key int").repartition(3)
    got = fill_in_middle.round_trip(docs)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    got = [tuple(r) for r in got.collect()]
    assert Counter(got) == Counter(expected_form(*r) for r in rows) and {r[2] for r in got} == {"plain", "psm", "spm"}
    whole = fill_in_middle.output_texts(fill_in_middle.output_pieces(docs)).collect()
    assert Counter((r._key, r.form, sha(r.text)) for r in whole) == Counter((g[0], g[2], g[5]) for g in got)


def test_fill_in_middle_of_a_very_long_text(spark):
    text = "é long text without end " * 200_000
    (got,) = fill_in_middle.round_trip(spark.createDataFrame([(8, text)], "doc_id long, text string")).collect()
    assert tuple(got) == expected_form(8, text)


# ---------------------------------------------------------------- filter overlap

def expected_audit(rows: list[tuple], letters: str) -> list[tuple]:
    """``rows``: part, letters of the failed filters, good, toxic."""
    out, credit = [], Counter()
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        for order in permutations(letters):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                credit[part, letter] += len(gone)
                fails = sum(letter in r[1] for r in mine)
                out.append((part, "".join(order), step, len(left), len(gone), fails - len(gone), sum(r[1] == letter for r in mine),
                            sum(r[2] for r in gone), sum(r[3] for r in gone)))
    return sorted((*r, credit[r[0], r[1][r[2] - 1]]) for r in out)


@pytest.mark.parametrize("range_rows", [7, 1 << 16])
def test_filter_audit(spark, monkeypatch, range_rows):
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", range_rows)
    rnd = random.Random(2)
    texts = [rnd.choice(["same", "", None, "UPPER case", f"text {k}", f"Text {k} # {k}"]) for k in range(300)]
    docs = [(k * 3 - 50, t, rnd.choice(["a", "a", "a", "b", None]), "clash") for k, t in enumerate(texts)]
    marks = [(k * 3 - 50, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for k in range(0, 400, 2)]
    first: dict[str, int] = {}
    for key, text, *_ in docs:
        first.setdefault(text or "", key)
    known = {key: (quality == 1, toxic == 1) for key, quality, toxic in marks}
    want = [(part or "", "".join(letter for letter, fails in (("u", "U" in (text or "") or "T" in (text or "")), ("s", "#" in (text or "")),
                                                             ("r", first[text or ""] < key)) if fails), *known.get(key, (False, False)))
            for key, text, part, _ in docs]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, part string").repartition(3)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    filters = {"u": F.col("text").rlike("[UT]"), "s": F.col("text").contains("#"), "r": None}
    got = filter_audit.filter_audit(table, filters, labels)
    assert sorted(map(tuple, got.collect())) == expected_audit(want, "usr")
    # repeated rows are one document, rows without an id none
    again = table.unionByName(table.limit(50)).unionByName(table.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted(map(tuple, filter_audit.filter_audit(again, filters, labels).collect())) == expected_audit(want, "usr")


def test_word_counts(spark):
    got = filter_audit.with_counts(spark.createDataFrame([(t, 1) for t in [*ODD, "B a B A a b"]], "text string, N_WORDS int")).collect()
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        assert tuple(r)[-4:] == (len(words), len(set(words)), len(re.findall("[A-Z]", r.text or "")), len(r.text or ""))


# ---------------------------------------------------------------- benchmark contamination

def item_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_overlap(text: str | None, items: list[tuple]) -> tuple:
    words, hit, found = item_words(text), set(), set()
    for item, item_text in items:
        other = item_words(item_text)
        size = min(len(other), 10)
        windows = {tuple(other[k:k + size]) for k in range(len(other) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in windows:
                hit.update(range(k, k + size))
                found.add("" if item is None else str(item))
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


@pytest.mark.parametrize("limit", [None, "PAIRS", "BLOCK_BYTES"])
def test_benchmark_overlap(spark, monkeypatch, limit):
    if limit:  # shards are halved, or the benchmark comes in several blocks
        monkeypatch.setattr(contamination, limit, 60)
    rnd = random.Random(3)
    text = lambda n: rnd.choice([" ", "-", " ,"]).join(rnd.choice(["a", "B", "ß7"]) for _ in range(n))
    docs = ODD + [text(rnd.randint(0, 50)) for _ in range(120)]
    items = [(k, text(rnd.choice([5, 9, 10, 11, 14]))) for k in range(20)] + [(20, None), (21, "..."), (None, "Ä b c"), (3, text(12)), (100, "one two three four")]
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(docs)], "doc_id long, text string, n_words int").repartition(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.summarised(contamination.verbatim_matches(table, benchmark))
    got = {r.doc_id: r for r in found.collect()}
    for k, t in enumerate(docs):
        r = got[k]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected_overlap(t, items)
        for m in r.matches:
            source = [item_words(x) for i, x in items if ("" if i is None else str(i)) == m["item"]]
            mine, there = item_words(t)[m.start:m.start + m.length], slice(m.item_start, m.item_start + m.length)
            assert len(mine) == m.length and mine in [s[there] for s in source]
    left = {r.doc_id for r in contamination.decontaminated(table, benchmark).collect()}
    assert left == {k for k, r in got.items() if not r.contaminated} and left


def test_only_words_that_can_match_are_sorted(spark, monkeypatch):
    rnd = random.Random(4)
    text = lambda n: " ".join(rnd.choice("abcdefghijklmnopqrst") for _ in range(n))
    items = [(1, "e"), (2, "b a"), (2, "b a"), (3, "q r s"), (4, text(12)), (5, text(30)), (6, ""), (None, None)]
    docs = ODD + [text(rnd.randint(0, 40)) for _ in range(60)] + [f"{text(5)} {items[k][1]} {text(5)}" for k in (4, 5)] + [items[5][1][4:]] * 2
    table = spark.createDataFrame([(k, t) for k, t in enumerate(docs)], "doc_id long, text string").repartition(2)
    found = contamination.summarised(contamination.verbatim_matches(table, spark.createDataFrame(items, "item_id long, text string")))
    for r in found.collect():
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected_overlap(docs[r.doc_id], items)

    sizes, real = [], contamination.SuffixArray
    monkeypatch.setattr(contamination, "SuffixArray", lambda words: sizes.append(len(words.hashes)) or real(words))
    passage = " ".join(f"w{k}" for k in range(20))
    (shard,) = textbytes.text_slices(pa.array([" ".join(f"other{k} w{k % 20}" for k in range(500)), f"before {passage} after"]))
    counts, matches = contamination.shard_matches(shard, contamination.Items.of(["7"], [passage]))
    assert sizes == [20] and counts.tolist() == [1000, 22]
    assert matches.to_pylist() == [[], [{"item": "7", "start": 1, "length": 20, "item_start": 0}]]


def test_longest_match_is_one_match(spark):
    item = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, item[:120])], "doc_id long, text string")
    got = contamination.verbatim_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(m) for m in got[0].matches] == [("7", 1, 60, 0)] and [m.start for m in got[1].matches] == [0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert fill_in_middle.round_trip(docs).count() == 0
    assert filter_audit.filter_audit(docs, {"A": F.col("text") == "", "B": None}, labels).count() == 0
    assert contamination.verbatim_matches(docs, items).count() == 0
    assert contamination.decontaminated(some, items).count() == 1
