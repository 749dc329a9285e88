"""Learned corpus jobs against brute force and on held-out, made-up documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

import corpus_pipeline
from pricebook.llm import class_language_model, near_duplicates, personal_data, toxicity, vector_search


def words_of(seed, count, kinds=400):
    draw = np.random.default_rng(seed)
    return [f"w{n}" for n in draw.integers(0, kinds, count)]


def test_toxicity_on_unseen_documents_and_located_sentences(spark, make_documents, odd_texts):
    """Made-up insults ("vilebug", "grimtoad") mark toxic documents."""
    pairs, labels = [], []
    for i in range(600):
        words = words_of(i, 60)
        words[29] += "."
        if i % 4 == 0:
            words[40] = ("vilebug", "grimtoad")[i % 8 // 4]
        pairs.append((100 + i, " ".join(words)))
        labels.append((100 + i, int(i % 4 == 0)))
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    docs = make_documents(pairs + odd_texts)
    model = toxicity.train(docs, known.where("doc_id < 500"))
    scored = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert len(scored) == len(pairs) + len(odd_texts)
    for (key, text), (_, toxic) in zip(pairs, labels):
        assert (scored[key].score >= 0.7) == bool(toxic)
        if toxic:
            (found,) = scored[key].offending
            assert re.search("vilebug|grimtoad", text[found.start : found.end]) and found.start > 0
    assert all(scored[k].score == 0 for k in (1, 2, 3))
    silent = toxicity.train(docs, known.limit(0))
    assert toxicity.score_documents(docs, silent).where("score > 0.01").count() == 0


def test_an_insult_late_in_a_text_without_blanks(spark, make_documents):
    """Made-up texts of random characters; one invented pair of them marks toxic documents."""
    characters = [chr(c) for c in range(0x4E00, 0x4E00 + 300)]
    pairs, labels = [], []
    for i in range(600):
        text = [characters[n] for n in np.random.default_rng(i).integers(0, 298, 120)]
        text[39] = text[99] = "。"
        if i % 4 == 0:
            text[70:72] = characters[298:]
        pairs.append((i, "".join(text)))
        labels.append((i, int(i % 4 == 0)))
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    docs = make_documents(pairs)
    scored = toxicity.score_documents(docs, toxicity.train(docs, known.where("doc_id < 400"))).where("doc_id >= 400")
    for row in scored.collect():
        assert (row.score >= 0.7) == (row.doc_id % 4 == 0)
        assert [(s.start, s.end) for s in row.offending] == [(40, 100)] * (row.doc_id % 4 == 0)


def test_poor_documents_go_without_touching_the_others(spark, make_documents, odd_texts, tmp_path):
    """Labels mark made-up documents of symbols as poor."""
    pairs = [(i, " ".join(w + " #|" * (i % 3 == 0) for w in words_of(i, 80))) for i in range(100, 700)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in pairs], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = make_documents([*pairs, pairs[1], (pairs[1][0], pairs[2][1]), *odd_texts])
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    expected = [pairs[1], *((i, t) for i, t in pairs if i % 3)]
    found = sorted((r.doc_id, r.text) for r in kept.where("doc_id >= 100").collect())
    assert found == sorted(expected)
    assert kept.where("doc_id < 4").count() == 0


def test_near_duplicates_equal_brute_force(make_documents, odd_texts):
    pairs = list(odd_texts)
    for group in range(60):
        words = words_of(group, 150, 5000)
        for copy in range(5):
            changed = list(words)
            for k in range(copy):
                changed[(17 * k + group) % 150] = f"new{copy}"
            pairs.append((1000 + 10 * group + copy, " ".join(changed)))
    docs = make_documents(pairs)
    sets = {}
    for key, text in pairs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if words and key is not None:
            sets[key] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    links, root = Counter(), {k: k for k in sets}
    distinct = {s: k for k, s in reversed(sets.items())}
    for a, b in ((a, b) for a in sets for b in sets if a < b):
        common = len(sets[a] & sets[b])
        if common >= 0.8 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if r == old else r for k, r in root.items()}
            if sets[a] != sets[b]:
                links[a] += distinct[sets[b]] == b
                links[b] += distinct[sets[a]] == a
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == len(pairs)
    for row in got:
        assert row.class_id == root.get(row.doc_id, row.doc_id)
        assert row.n_links == links[row.doc_id]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_blocks_find_the_same_links_as_one_piece(make_documents, monkeypatch):
    base = words_of(1, 200, 5000)
    docs = make_documents([(i, " ".join([*base[:i], f"new{i}", *base[i:]])) for i in range(60)])
    whole = {tuple(r) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "BUCKET", 9)
    assert {tuple(r) for r in near_duplicates.near_duplicate_classes(docs).collect()} == whole
    assert {r[1] for r in whole} == {0} and {r[2] for r in whole} == {59}


def test_one_row_of_each_class_stays_when_rows_share_a_key(spark, make_documents):
    """Key 7 holds a near copy of document 1, texts of its own, and two near copies of each other."""
    texts = [" ".join(words_of(seed, 200, 5000)) for seed in range(6)]
    own = [(7, text) for text in texts[1:4]]
    near = [(7, f"{texts[4]} one"), (7, f"{texts[4]} two")]
    keyless = [(None, texts[5]), (None, texts[5])]
    docs = make_documents([(1, texts[0]), (7, f"{texts[0]} more"), *own, own[0], *near, *keyless])
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len([row for row in kept if row in near]) == 1
    assert Counter(row for row in kept if row not in near) == Counter([(1, texts[0]), *own, *keyless])


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def test_fixed_spans_equal_the_plain_patterns():
    """Random strings of the characters that the patterns use; none is real data."""
    draw = np.random.default_rng(2)
    for _ in range(4000):
        text = "".join(draw.choice(list("ab1290.@-+ ()%é"), draw.integers(0, 40)))
        found = personal_data.fixed_spans(text)
        assert [(a, b) for a, k, b in found if k == 0] == [m.span() for m in re.finditer(EMAIL, text)]
        good = [m.span() for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(a, b) for a, k, b in found if k == 1] == good


def test_personal_data_is_found_and_masked(make_documents, odd_texts):
    """The address, number and card below are made up for the test."""
    text = "é write to jo.doe@mail.example.com or call +1 (555) 010-4477, card 4111 1111 1111 1111."
    docs = make_documents([*odd_texts, (50, text), (51, "order 1234567 of 2024")])
    model = personal_data.train(docs)
    found = {r.doc_id: r for r in personal_data.find(docs, model).collect()}
    kinds = [s.split(":") for s in found[50].fixed.split(",")]
    assert [text[int(a) : int(b)] for _, a, b in kinds] == [
        "jo.doe@mail.example.com", "+1 (555) 010-4477", "4111 1111 1111 1111",
    ]
    assert set(found[50].fixed.split(",")) <= set(found[50].spans.split(","))
    assert found[51].spans == found[1].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert masked[50] == "é write to <email> or call <phone>, card <card>."
    assert all(masked[k] == t for k, t in odd_texts)


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 16))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [math.nan] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    table = vector_search.usable(spark.createDataFrame(rows + odd, "k bigint, v array<double>"), "k", "v")
    assert table.count() == 3000
    got: dict[int, list] = {}
    for r in vector_search.nearest(table, table.where("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    found = 0
    for query, ranked in got.items():
        scores = (vectors * vectors[query]).sum(1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        found += len({r.vec_id for r in ranked} & set(order))
        assert [r.rank for r in ranked] == list(range(1, 21))
        assert all(r.score == scores[r.vec_id] for r in ranked)
        if 100 <= query < 160:
            assert [r.vec_id for r in ranked] == order
    assert len(got) == 150 and found >= 0.9 * 20 * 150
    assert vector_search.nearest(table.limit(0), table, 5).count() == 0


def test_nearest_vectors_are_exact_on_a_small_table_and_with_a_hot_group(spark):
    """A third of the larger table lies near one vector."""
    draw = np.random.default_rng(6)
    small, hot = draw.normal(size=(500, 64)), draw.normal(size=(3000, 64))
    hot[::3] = hot[0] + 0.05 * draw.normal(size=(1000, 64))
    for vectors in (small, hot):
        vectors /= np.sqrt((vectors**2).sum(1, keepdims=True))
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<double>")
        got: dict[int, list] = {}
        for r in vector_search.nearest(table, table.where("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert len(got) == len(vectors) // 20
        for query, found in got.items():
            scores = (vectors * vectors[query]).sum(1)
            assert found == [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:20]


def test_language_model_beats_single_words_on_unseen_texts(spark, make_documents, odd_texts, monkeypatch):
    """Made-up language: words of two kinds take turns.

    Knowing the kind is worth log10(2) a word. Three quarters of the words are clustered, so a
    little over half of the 50 steps of a text, about 8.5 in all, can be gained.
    """
    monkeypatch.setattr(class_language_model, "SHIPPED", 60)
    monkeypatch.setattr(class_language_model, "CLASSES", 6)
    draw = np.random.default_rng(5)
    texts = [(i + 100, " ".join(f"{'ab'[k % 2]}{n}" for k, n in enumerate(draw.integers(0, 40, 50)))) for i in range(300)]
    docs = make_documents(texts + odd_texts)
    known = docs.where("doc_id BETWEEN 100 AND 299").checkpoint()
    counts = class_language_model.count_words(known).checkpoint()
    model = class_language_model.train(known, counts)
    got = {r.doc_id: r for r in class_language_model.score(docs, model, counts).collect()}
    assert len(got) == len(texts) + len(odd_texts)
    plain = Counter(w for k, t in texts if k < 300 for w in [*t.split(), "\n"])
    total = sum(plain.values())
    for key, text in texts + [(2, ""), (8, dict(odd_texts)[8])]:
        words = [*re.findall(r"[^\x20\x09-\x0D]+", text), "\n"]
        base = sum(math.log10((plain[w] + 1) / (total + len(plain) + 1)) for w in words)
        assert got[key].n_tokens == len(words) and got[key].n_known == sum(plain[w] > 0 for w in words)
        assert got[key].train_tokens == total and abs(got[key].base_score - base) < 1e-8
    unseen = [r for k, r in got.items() if k and k >= 300]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 7 * len(unseen)


def test_rare_words_have_classes_of_their_own(spark, make_documents, monkeypatch):
    """Made-up language: words of two kinds take turns, and only half of them are frequent.

    With a class for every word, nearly all of the log10(2) a word can be gained, 15 in all.
    """
    monkeypatch.setattr(class_language_model, "CLUSTERED", 20)
    monkeypatch.setattr(class_language_model, "SHIPPED", 40)
    monkeypatch.setattr(class_language_model, "CLASSES", 2)
    draw = np.random.default_rng(5)
    texts = [(i + 100, " ".join(f"{'ab'[k % 2]}{n}" for k, n in enumerate(draw.integers(0, 40, 50)))) for i in range(300)]
    docs = make_documents(texts)
    known = docs.where("doc_id < 300").checkpoint()
    counts = class_language_model.count_words(known).checkpoint()
    model = class_language_model.train(known, counts)
    assert model.transitions.sum() == model.class_tokens.sum() == model.tokens
    assert model.class_words.sum() == model.words == 81
    unseen = class_language_model.score(docs.where("doc_id >= 300"), model, counts).collect()
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 13 * len(unseen)
