"""Corpus operators against brute force, round trips and hand-worked rows. All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from dispatchlens.llm import embeddings, encoding, language, licences, mixing, near_duplicates, ngrams, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, mix string, size long, n long"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(n))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


TEXTS = [
    *(words(i, 120) for i in range(6)), words(0, 120), edited(words(0, 120), 60), edited(words(1, 120), 8), None, "", "  \n\t ", "one two",
    "One  TWO", "one two three four five", "é ß " * 30, words(3, 120).upper(), "x" * 50_000, "same three words " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, NULL sources and columns whose names clash with those that operators add."""
    rows = [(i, t, ("en", None)[i % 5 == 4], (None, "a", "b")[i % 3], "m", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_reaches_each_target_and_keeps_all_rows(docs, empty):
    rows = mixing.mix_sources(docs).select("doc_id", "source", "text", "size", "mix.taken", "mix.target", mixing.F.col("mix.size").alias("w")).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(r.w == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 2 * r.w and r.size == 1 for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.w for r in rows))
    assert mixing.mix_sources(empty).count() == 0


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 3, 97, 1000):
        got = spark.range(n).select(sharding.permuted(sharding.F.col("id"), n).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(n))


def test_shards_are_even_and_slots_have_no_gap(docs, empty):
    rows = sharding.assign_shards(docs, ["doc_id"], 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sharding.assign_shards(empty, ["doc_id"]).count() == 0


def test_quality_counts_equal_brute_force(docs):
    for r in quality.with_signals(docs).collect():
        text = r.text or ""
        found = WORD.findall(text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        many = Counter(windows)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert r.n_words == len(found)
        assert r.word_chars == sum(map(len, found))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)})


def test_binomial_tail_is_exact(spark):
    for k, n, p in ((0, 5, 0.01), (3, 400, 0.01), (90, 10_000, 0.01)):
        got = spark.range(1).select(quality.binomial_tail(quality.F.lit(k).cast("long"), quality.F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-8)


def test_licence_sequences(spark, empty):
    mit = licences.SENTENCES["mit-grant"].replace(" of ", " of\n# ") + "\n\n" + licences.SENTENCES["mit-condition"]
    rows = [(1, f"Some words\nReleased under the MIT License.\nmore"), (2, mit), (3, licences.SENTENCES["mit-condition"]), (4, None), (5, "")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.rule) for r in found.collect()) == [(1, "mit-notice"), (2, "mit-text")]
    assert licences.find_licences(empty).count() == 0


def test_every_licence_rule_matches_its_own_wording(spark):
    rows = [(rule, "\n".join(licences.SENTENCES[s] for s in ids)) for rule, _, ids in licences.RULES]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.rule, r.licence) for r in found) == sorted((rule, rule, licence) for rule, licence, _ in licences.RULES)


def test_licences_of_named_holders_identifiers_and_descriptions(spark):
    """The holders and files here are made up."""
    bsd = ["1. " + licences.SENTENCES["bsd-source"], "2. " + licences.SENTENCES["bsd-binary"]]
    grant, endorse = licences.SENTENCES["bsd-grant"], licences.SENTENCES["bsd-endorse"]
    rows = [
        (1, "\n".join([grant, *bsd, "3. " + endorse.replace("the copyright holder", "Example Works Inc.")])),
        (2, "\n".join([grant, *bsd])),
        (3, "/* SPDX-License-Identifier: MIT */\nint main;"),
        (4, "# SPDX-License-Identifier: GPL-2.0-only\n# more: text"),
        (5, "## License\n\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.\n"),
        (6, "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C)"),
    ]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [
        (1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (3, "MIT"), (4, "GPL-2.0-only"), (5, "MIT"), (6, "GPL-3.0"),
    ]


def test_only_letters_make_a_language(spark):
    docs = spark.createDataFrame([(i, "en", f"the word number {i} and more of it") for i in range(40)], "doc_id long, lang string, text string")
    model = language.fit_languages(docs)
    asked = spark.createDataFrame([(1, "5² = 25"), (2, "½ + ½"), (3, None), (4, ""), (5, "the word"), (6, "ª")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict_languages(asked, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "und", 5: "en", 6: "en"}


@pytest.mark.parametrize(("learnt", "partitions"), [(0, 8), (1, 8), (10, 200)])
def test_ngram_models_of_few_texts_score_unseen_words(spark, learnt, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = [(i, f"word {i}") for i in range(learnt)]
        model = ngrams.fit_ngrams(spark.createDataFrame(rows, "doc_id long, text string"))
        asked = spark.createDataFrame([(1, "all of this is unseen"), (2, None), (3, "word 0")], "doc_id long, text string")
        for text in ("doc_id = 1", "true"):
            for r in ngrams.score_texts(asked.where(text), model).collect():
                assert math.isfinite(r.score) and r.score <= 0 and math.isfinite(r.perplexity)
                # word, its number and the end mark
                assert r.base_score == pytest.approx(
                    sum(math.log10((c + 1) / (3 * learnt + (learnt + 2 if learnt else 0) + 1)) for c in {1: [0] * 5 + [learnt], 2: [learnt], 3: [learnt, min(1, learnt), learnt]}[r.doc_id])
                )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_far_clusters_are_not_compared(spark):
    """Blocks of vectors around few far centres: most pairs of blocks are dropped, and all links are found."""
    rng = np.random.default_rng(4)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0][:6]
    vectors = np.repeat(centres, 40, 0) + rng.normal(size=(240, 16)) * 0.02
    box = lambda x: (x.min(0).tolist(), x.max(0).tolist())
    boxes = spark.createDataFrame([(i, *box(x)) for i, x in enumerate(np.split(vectors, 12))], "block long, least array<double>, most array<double>")
    pairs = {tuple(r) for r in embeddings.interval_pairs(boxes, 12, math.sqrt(0.1)).collect()}
    assert pairs == {(i, j) for i in range(12) for j in range(i, 12) if i // 2 == j // 2}
    assert len(pairs) < 78 / 4


def test_licence_headers_in_comments(spark):
    """Notices as they stand in source files; the files are made up for the test."""
    gpl = (
        "/* lamp.c\n *\n * Lamp is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n */\nint main;"
    )
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed"
    rows = [(1, gpl), (2, mpl), (3, mpl.replace("2.0", "9.0") + ". 2.0. End"), (4, "<!--\nLicensed under CC BY 4.0\n-->")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "GPL-2.0-or-later"), (2, "MPL-2.0"), (4, "CC-BY-4.0")]


def test_encoding_equals_the_library_and_comes_back(docs, empty):
    path = encoding.vocabulary_path()
    plain = Tokenizer.from_file(path)
    for r in encoding.decode(encoding.encode(docs, path), path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    assert encoding.encode(empty, path).count() == 0


def test_many_near_copies_form_one_class(spark):
    """Copies that each differ in other words fall into many groups, which share nearly all shingles."""
    base, draw = words(50, 200).split(" "), random.Random(4)
    copies = [" ".join(f"new{i}" if k in held else w for k, w in enumerate(base)) for i in range(60) for held in [draw.sample(range(200), 4)]]
    copies.append(" ".join(base))
    passage = " ".join(base[:60])
    others = [f"{passage} {words(100 + i, 150)}" for i in range(20)]
    of = [{tuple(t.split(" ")[k : k + 5]) for k in range(len(t.split(" ")) - 4)} for t in [*copies, *others]]
    root = list(range(len(of)))
    for _ in range(6):
        root = [min(root[j] for j, b in enumerate(of) if 100 * len(a & b) >= 75 * len(a | b)) for a in of]
    frame = spark.createDataFrame(list(enumerate([*copies, *others])), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()} == dict(enumerate(root))
    assert len(set(root[: len(copies)])) == 1 and len(set(root)) == 21


def test_a_copy_with_a_third_more_is_found_beside_a_common_passage(spark):
    """Shared passages fill more than half of the sketch of one text, and less than half of the other's."""

    def numbers(seed: int, n: int) -> list[str]:
        draw = random.Random(seed)
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    passage, own = numbers(0, 350), numbers(5975, 310)
    texts = [*([*passage, *numbers(1 + i, 100)] for i in range(60)), [*passage, *own[:148]], [*passage, *own]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()}
    assert found[61] == found[60] == 60


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(TEXTS) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("centres", [1, 16])
def test_classes_of_one_family_equal_brute_force(monkeypatch, centres):
    monkeypatch.setattr(near_duplicates, "CENTRES", centres)
    draw = np.random.default_rng(5)
    passage, base = np.arange(40), np.arange(100, 160)
    chain = [np.arange(1000 + 4 * i, 1060 + 4 * i) for i in range(12)]
    copies = [np.where(draw.random(60) < 0.12, draw.integers(10_000, 99_999, 60), base) for _ in range(60)]
    sharing = [np.concatenate([passage, draw.integers(100_000, 999_999, 30)]) for _ in range(20)]
    sets = [np.unique(s).astype(np.uint64) for s in [*chain, *copies, *sharing, passage, np.array([7])]]
    sets = [sets[i] for i in draw.permutation(len(sets))]
    of = [set(s.tolist()) for s in sets]
    linked = np.array([[100 * len(a & b) >= 75 * len(a | b) for b in of] for a in of])
    root = np.arange(len(sets))
    for _ in sets:
        root = np.array([root[row].min() for row in linked])
    assert near_duplicates.similar_classes(sets).tolist() == root.tolist()
    assert 2 < len(set(root)) < len(sets)


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(12, 8))
    x = np.concatenate([base, base * 3, base + draw.normal(size=base.shape) * 0.2, base + draw.normal(size=base.shape) * 0.25])
    odd = [None, [], [0.0] * 8, [float("nan"), *[1.0] * 7], [None, *[1.0] * 7]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    for _ in x:
        root = np.array([root[row].min() for row in linked])
    want = {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(len(x))} | {len(x) + i: (0, len(x) + i) for i in range(len(odd))}
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_language_held_out_accuracy(spark, folder_of):
    docs = spark.read.parquet(f"{folder_of('sf0.01')}/documents.parquet")
    rows = language.identified_documents(spark, folder_of("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_copies_teach_a_language_once(spark, monkeypatch):
    monkeypatch.setattr(language, "LanguageModel", lambda x, langs: sorted(langs))
    rows = [("en", "the same words")] * 200 + [("en", f"other words {i}") for i in range(20)] + [("fr", "the same words"), ("fr", None), (None, "more")]
    assert language.fit_languages(spark.createDataFrame(rows, "lang string, text string")) == ["en"] * 21 + ["fr"]


def test_bigram_scores_equal_brute_force(spark):
    texts = ["a b a c", "A b", "b a b", None, "", "a b d e a b"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngrams.fit_ngrams(frame)
    seqs = [["<", *WORD.findall((t or "").lower()), ">"] for t in texts]
    uni, pairs = Counter(w for s in seqs for w in s[1:]), Counter(p for s in seqs for p in zip(s, s[1:], strict=False))
    before = Counter(b for _, b in pairs)

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))]

    d2, d1 = discounts(pairs.values()), discounts(before.values())
    off = lambda d, c: d[min(c, 3)]
    rest = sum(off(d1, c) for c in before.values()) / len(pairs)
    lower = lambda w: max(before[w] - off(d1, before[w]), 0) / len(pairs) + rest / (len(uni) + 1)

    def p(v, w):
        own = [c for (a, _), c in pairs.items() if a == v]
        return lower(w) if not own else max(pairs[v, w] - off(d2, pairs[v, w]), 0) / sum(own) + sum(off(d2, c) for c in own) / sum(own) * lower(w)

    assert sum(p("a", w) for w in [*uni, "?"]) == pytest.approx(1)
    asked = spark.createDataFrame([*enumerate(texts), (9, "new a")], "doc_id long, text string")
    for r in ngrams.score_texts(asked, model).collect():
        s = ["<", *WORD.findall((dict(enumerate(texts)) | {9: "new a"})[r.doc_id].lower() if r.doc_id in (0, 1, 2, 5, 9) else ""), ">"]
        assert r.n_tokens == len(s) - 1
        assert r.base_score == pytest.approx(sum(math.log10((uni[w] + 1) / (uni.total() + len(uni) + 1)) for w in s[1:]))
        assert r.score == pytest.approx(sum(math.log10(p(v, w)) for v, w in zip(s, s[1:], strict=False)))
