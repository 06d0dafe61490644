"""Corpus operators against brute force, exact round trips and planted cases.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dbfleet.llm import (lattice, licences, line_quality, long_repeats, near_copies, neighbours, packing, perplexity, sentencepieces,
                         tables, textbytes, toxicity)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "\n\n", "a", "Ä b\tc", "x" * 3000, "one two three four", "😀 日本　語 \x1c end ", "a\n \nb"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice(["ba", "do", "ri", "mu", "te"]) for _ in range(rnd.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rnd = random.Random(4)
    base = [prose(rnd, rnd.randint(3, 200)) for _ in range(30)]
    near = [" ".join(w if rnd.random() > 0.01 else "new" for w in t.split(" ")) for t in base for _ in range(2)]
    shared = prose(rnd, 30)
    return ODD + base + base[:5] + near + [f"{prose(rnd, 40)} {shared} {prose(rnd, 9)}" for _ in range(20)]


def frame(spark, texts):
    rows = [(i, t, "xx" if i % 3 else None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, N_WORDS int")


def test_quality_counts(spark, texts):
    got = {r.doc_id: r for r in perplexity.perplexity_rules(frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert got[i].base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w)) and not (got[i].base_failed and got[i].kept)


def test_character_model_adds_up(spark, texts):
    codes = [perplexity.gram_codes(textbytes.Texts(np.frombuffer((t or "").encode(), np.uint8), np.array([0, len((t or "").encode())])))[0] for t in texts]
    assert [len(c) for c in codes] == [len(t or "") for t in texts]
    counted = perplexity.gram_counts(frame(spark, texts)).toPandas().set_index("gram").n
    grams, n = np.unique(np.concatenate(codes), return_counts=True)
    assert counted.sort_index().to_dict() == dict(zip(grams.tolist(), n.tolist()))
    levels = perplexity.fit(perplexity.gram_counts(frame(spark, texts)))
    after = np.arange(1 << perplexity.BITS)
    for context in grams[::97] >> perplexity.BITS:
        assert abs((10 ** perplexity.log_probability(levels, context << perplexity.BITS | after)).sum() - 1) < 1e-3


def gram_chances(counts: Counter) -> dict[int, float]:
    """Kneser-Ney probability of every gram, computed gram by gram."""
    levels = [counts]
    for order in range(perplexity.ORDER - 1, 0, -1):
        levels.append(Counter(g & ((1 << perplexity.BITS * order) - 1) for g in levels[-1]))
    chances = {}
    for order, counts in enumerate(reversed(levels), 1):
        n = [max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        off = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), 0.9 * k) for k in (1, 2, 3)]
        kept = {g: c - (1 if c == 1 and order > 2 else off[min(c, 3) - 1]) for g, c in counts.items()}
        total, used = Counter(), Counter()
        for g, c in counts.items():
            total[g >> perplexity.BITS] += c
            used[g >> perplexity.BITS] += kept[g]
        shorter = (1 << perplexity.BITS * (order - 1)) - 1
        chances = {g: kept[g] / total[g >> perplexity.BITS] + max(1 - used[g >> perplexity.BITS] / total[g >> perplexity.BITS], 1e-9)
                   * (chances[g & shorter] if order > 1 else 2.0 ** -perplexity.BITS) for g in counts}
    return chances


def test_rare_grams_have_their_exact_probability(spark, monkeypatch):
    """Two texts share words that make up less than a millionth of all text; tasks hold few grams."""
    monkeypatch.setattr(perplexity, "HELD", 300, raising=False)
    rnd = random.Random(5)
    common = [prose(rnd, 400) for _ in range(4)]
    rare = [" ".join(rnd.sample(["quixotry", "vexillum", "zugzwang", "jackdaw", "fjord", "kyphosis"], 6) + prose(rnd, 60).split()) for _ in range(2)]
    times = 4_000_000 // sum(map(len, common))
    codes = lambda t: perplexity.gram_codes(textbytes.Texts(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())])))[0].tolist()
    counts = Counter()
    for t, n in [*((t, times) for t in common), *((t, 1) for t in rare)]:
        for g in codes(t):
            counts[g] += n
    chances = gram_chances(counts)
    rows = [(i, t, "en") for i, t in enumerate([*rare, *common * times])]
    got = perplexity.perplexity_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for r in got.where("doc_id < 6").select("text", "word_chars", "log_perplexity").collect():
        assert abs(r.log_perplexity + sum(math.log10(chances[g]) for g in codes(r.text)) / r.word_chars) < 1e-5


def test_junk_of_known_letters_is_rejected(spark):
    """Random letters of a script and clean text in it have the same letters and word lengths."""
    rnd = random.Random(8)
    parts = ["ста", "но", "ров", "пре", "ить", "ка", "ло", "ми"]
    clean = [" ".join("".join(rnd.choices(parts, k=rnd.randint(1, 4))) for _ in range(150)) for _ in range(300)]
    letters = [c for c in "".join(clean) if c != " "]
    junk = ["".join(c if c == " " else rnd.choice(letters) for c in t) for t in clean[:12]]
    rows = [(i, t, "ru") for i, t in enumerate(clean + junk)]
    got = {r.doc_id: r.kept for r in perplexity.perplexity_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i] for i in range(300)) and not any(got[i] for i in range(300, 312))


def test_near_copies_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in near_copies.near_copies(frame(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = words((t or "").lower() if (t or "").isascii() else t)
        sets.append({tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))})
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_similar_sets_share_few_join_keys():
    rnd = np.random.default_rng(5)
    for n in [*range(1, 60), *range(60, 900, 7)]:
        one = rnd.integers(1, 1 << 63, n, dtype=np.uint64)
        cut, more = sorted(rnd.integers(0, n // 5 + 1, 2))[::rnd.choice([-1, 1])]
        two = np.concatenate([one[cut:], rnd.integers(1, 1 << 63, more, dtype=np.uint64)])
        sizes = np.array([n, 0, len(two)])
        keys, sets, spares = near_copies.part_values(np.concatenate([one, two]), sizes)
        assert not (sets == 1).any()
        found = [{(int(s) & 3, int(s) >> 2): set(keys[(sets == k) & (spares == s)].tolist()) for s in np.unique(spares[sets == k])} for k in (0, 2)]
        for kinds, size in zip(found, (n, len(two))):
            # Two sets with a similarity of 0.8 differ in at most a quarter of the smaller one's shingles.
            assert all(len(of_kind) <= size / 4 + 2 for (kind, _), of_kind in kinds.items() if kind < 2)
        if cut + more and 100 * (n - cut) >= 80 * (n + more):
            # Each may leave out all but one of the keys that it can spare.
            assert any(len(a & b) >= max(1, spare_a, spare_b) for (_, spare_a), a in found[0].items() for (_, spare_b), b in found[1].items())


def test_large_groups_miss_no_link(spark, monkeypatch):
    """Copies in one large group are linked even if no pair of neighbours in it was tried."""
    rnd = random.Random(8)
    word = prose(rnd, 150).split(" ")
    copies = [" ".join(word[:5 * k + 9] + [f"other{k}"] + word[5 * k + 10:]) for k in range(25)]
    monkeypatch.setattr(near_copies, "group_pairs", lambda values, ids: (ids[:0], ids[:0]))
    found = near_copies.near_copies(frame(spark, [*copies, prose(rnd, 150)])).collect()
    assert len({r.component_id for r in found}) == 2 and len(found) == 26


def test_repeated_passages_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in long_repeats.remove_repeats(frame(spark, texts)).collect()}
    seen: set[bytes] = set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())


def test_repeats_around_nul_characters(spark):
    rnd = random.Random(5)
    passage = "".join(rnd.choice("ab\x00c") for _ in range(90))
    texts = [passage, f"x{passage[:70]}\x00", f"{passage}\x00\x00", "\x00" * 130, "\x00" * 80, f"{passage[30:]}\x00" * 2, passage.replace("\x00", "\x01")]
    test_repeated_passages_match_brute_force(spark, texts)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("text_slices")]


def test_added_tokens_keep_their_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    encoder = packing.Encoder(packing.load_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")))
    texts = ["<|endoftext|>", "one  <|endoftext|> two<|endoftext|>", "plain <|endoftext> text", " \n<|endoftext|>\n x", *texts[:20]]
    (whole,) = textbytes.text_slices(pa.array(texts), 1 << 30)
    ids, offsets = encoder.encode(whole)
    for t, a, b in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids


@pytest.mark.parametrize("label, score", [("toxic", toxicity.toxicity_scores), ("quality", line_quality.quality_scores)])
def test_held_out_labels_move_no_score(spark, label, score):
    rnd = random.Random(9)
    docs = spark.createDataFrame([(i, prose(rnd, 40) + " grumblix ###" * (i % 3)) for i in range(120)], "doc_id long, text string")
    scores = []
    for held_out in (0, 1):
        labels = spark.createDataFrame([(i, int(i % 3 > 0) if i < 80 else held_out) for i in range(120)], f"doc_id long, {label} int")
        scores.append(score(docs, docs.where("doc_id < 80"), labels).orderBy("doc_id").toPandas().score.tolist())
    assert scores[0] == scores[1]


def test_sentencepieces_match_the_library(texts):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    vocabulary, library = sentencepieces.load(file), sentencepiece.SentencePieceProcessor(model_file=file)
    rnd = random.Random(1)
    texts = texts + ["".join(rnd.choice("aan n▁  \n.,éñ日ss00") for _ in range(40)) for _ in range(500)]
    (whole,) = textbytes.text_slices(pa.array(texts), 1 << 30)
    ids, offsets = sentencepieces.encode(vocabulary, whole)
    decoded = sentencepieces.decode(vocabulary, ids, offsets)
    for t, a, b, d in zip(texts, offsets[:-1], offsets[1:], decoded):
        expected = library.encode(t or "", add_bos=True, add_eos=True)
        assert ids[a:b].tolist() == expected and d.decode() == library.decode(expected)


def test_packed_pieces_are_the_tokenizers(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    encoder = packing.Encoder(packing.load_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")))
    (whole,) = textbytes.text_slices(pa.array(texts), 1 << 30)
    ids, offsets = encoder.encode(whole)
    for t, a, b in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids


def test_packing_fills_without_gaps():
    sizes = np.random.default_rng(1).integers(1, 2049, 2000)
    sequence, offset = packing.place(sizes)
    for s in np.unique(sequence):
        at = np.flatnonzero(sequence == s)
        at = at[np.argsort(offset[at])]
        assert (offset[at] == np.cumsum(sizes[at]) - sizes[at]).all() and sizes[at].sum() <= 2048
    assert len(np.unique(sequence)) <= 1.1 * sizes.sum() / 2048


def test_lattice_sums_all_segmentations():
    pieces = lattice.load(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    word = np.frombuffer(b" the", np.uint8)
    weight = {}
    for size, start, piece in lattice._arcs(pieces, word, np.arange(4, 0, -1)):
        for a, p in zip(start, piece):
            weight[a, a + size] = weight.get((a, a + size), 0) + np.exp(pieces.weights[p])
    paths = lambda at: 1.0 if at == 4 else sum(w * paths(b) for (a, b), w in weight.items() if a == at)
    assert np.isclose(lattice.marginals(pieces, word, np.array([4]))[0][0], np.log(paths(0)) + pieces.weights[-1])


def test_nearest_finds_most_neighbours(spark):
    x = np.random.default_rng(2).normal(size=(600, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (5, x[5].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), 5).toPandas()
    found = sum(len(set(g.vec_id) & set([k for k in np.argsort(-x @ x[q]) if k != q][:5])) for q, g in got.groupby("query_id"))
    assert got.query_id.nunique() == 30 and found >= 0.9 * 150


def test_small_clusters_still_have_k_neighbours(spark):
    cluster = [i % 10 for i in range(1000)] + [10, 10]
    df = spark.createDataFrame([(i, np.eye(11)[c].tolist()) for i, c in enumerate(cluster)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id < 98 or vec_id >= 1000"), 5).groupBy("query_id").count().collect()
    assert len(got) == 100 and {r["count"] for r in got} == {5}


def test_licences(spark):
    rows = [(0, "Fine text.\nReleased under the MIT License."), (1, None), (2, "A licence to nothing."), (3, "Licensed under CC BY-NC 4.0")]
    got = licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [["MIT"], [], [], ["CC-BY-NC-4.0"]]


# The official notices, with made-up names in the copyright lines.
GNU_NOTICE = """{what} is free software: you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation{sep} either version {version} of the License, or
(at your option) any later version.

{what} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {name} for more details."""
BSD_NOTICE = """Copyright (c) 2020, Ada Example
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = [
    ("GPL-3.0-or-later", "Copyright (C) 2020  Ada Example\n\n" + GNU_NOTICE.format(what="This program", name="General Public License", sep=",", version=3)),
    ("GPL-2.0-or-later", GNU_NOTICE.format(what="This program", name="General Public License", sep=";", version=2).replace("software:", "software;")),
    ("LGPL-2.1-or-later", GNU_NOTICE.format(what="This library", name="Lesser General Public License", sep=";", version="2.1")),
    ("AGPL-3.0-or-later", GNU_NOTICE.format(what="This program", name="Affero General Public License", sep=",", version=3)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("MIT", """MIT License
Copyright (c) 2020 Ada Example
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""),
    ("ISC", """Copyright (c) 2020 Ada Example
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", BSD_NOTICE),
    ("BSD-3-Clause", BSD_NOTICE + """
3. Neither the name of Example, Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("Apache-2.0", """Copyright 2020 Ada Example

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
]


def test_full_licence_notices(spark):
    comment = lambda notice, mark: "\n".join(f"{mark} {line}".rstrip() for line in notice.split("\n"))
    ways = {"wrapped": str, "block": lambda n: "/*\n" + comment(n, " *") + "\n */\nint main();", "hash": lambda n: comment(n, "#"),
            "one line": lambda n: " ".join(n.split())}
    rows = [(f"{licence}, {way}", licence, write(notice)) for licence, notice in NOTICES for way, write in ways.items()]
    got = licences.licence_scan(spark.createDataFrame(rows, "notice string, licence string, text string")).collect()
    assert {r.notice: r.licences for r in got} == {r.notice: [r.licence] for r in got}


def test_named_licences(spark):
    said = {"// SPDX-License-Identifier: MPL-2.0\n// Copyright 2020 Ada": "MPL-2.0", "SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later",
            "This library is released under the GNU LGPL v2.1.": "LGPL-2.1-only", "Licensed under the AGPLv3 or later": "AGPL-3.0-or-later",
            "It is fast. This project is licensed under\nthe BSD 3-Clause License.": "BSD-3-Clause", "Licensed under the GNU General Public License version 3": "GPL-3.0-only"}
    got = licences.licence_scan(spark.createDataFrame(list(said.items()), "text string, licence string")).collect()
    assert {r.text: r.licences for r in got} == {text: [licence] for text, licence in said.items()}


def test_every_known_licence_sentence_is_found(spark):
    rows = [(name, s) for name, sentences in licences.SENTENCES.items() for s in sentences]
    got = licences.licence_scan(spark.createDataFrame(rows, "name string, text string")).collect()
    assert not [r for r in got if r.sentence_ids != [r.name]]


@pytest.mark.parametrize("label, score", [("toxic", toxicity.toxicity_scores), ("quality", line_quality.quality_scores)])
def test_classifiers_on_held_out_texts(spark, label, score):
    rnd = random.Random(3)
    made = [(i, prose(rnd, 60) + (" grumblix snorfle grumblixes" if label == "toxic" else " $$$ ### $$$ ###" * 9) * (i % 2), i % 2) for i in range(400)]
    docs = spark.createDataFrame(made, f"doc_id long, text string, {label} int")
    got = score(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "text"), docs.select("doc_id", label)).toPandas()
    held = got[got.doc_id >= 300]
    assert (held.predicted == held.doc_id % 2).mean() > 0.9
    odd = score(frame(spark, ODD).drop("N_WORDS"), docs.limit(0).select("doc_id", "text"), docs.select("doc_id", label)).toPandas()
    assert len(odd) == len(ODD) and odd.score.between(0, 1).all()


def test_kept_texts_stay_in_their_partition(spark):
    """Ids 9, 19, ... copy the text before them; 0, 40, ... come twice."""
    rows = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "id div 100 AS home", "id - int(id % 10 = 9) AS seed", "explode(sequence(1, 1 + int(id % 40 = 0)))")
    docs = rows.selectExpr("doc_id", "home", "array_join(transform(sequence(1, 60), k -> hex(hash(seed, k))), ' ') AS text")
    got = near_copies.one_of_each(docs).withColumn("now", F.spark_partition_id()).toPandas()
    assert sorted(got.doc_id) == [i for i in range(400) if i % 10 != 9]
    assert (got.now == got.home).sum() >= 340


@pytest.mark.parametrize("bits", [1 << 25, 1 << 6])
def test_picked_rows_whatever_the_filter_holds(spark, monkeypatch, bits):
    monkeypatch.setattr(tables, "FILTER_BITS", bits)
    docs = spark.range(600).selectExpr("id", "xxhash64(id % 500) AS mark")
    verdicts = docs.selectExpr("mark", "mark % 5 != 0 AS wanted")
    expected = docs.where("mark % 5 != 0").toPandas()
    assert sorted(tables.picked(docs, "mark", verdicts).toPandas().id) == sorted(expected.id)
    assert sorted(tables.picked(docs, "mark", verdicts, once=True).toPandas().mark) == sorted(set(expected.mark))


def test_training_grams_of_slices_join(texts):
    whole, parts = (toxicity.Bags.joined(map(toxicity.text_bags, textbytes.text_slices(pa.array(texts), size))) for size in (1 << 30, 500))
    assert whole.sizes.sum() == len(whole.buckets) and all(np.array_equal(getattr(whole, c), getattr(parts, c)) for c in ("buckets", "weights", "sizes"))


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    assert perplexity.perplexity_rules(none).count() == near_copies.near_copies(none).count() == long_repeats.remove_repeats(none).count() == 0
