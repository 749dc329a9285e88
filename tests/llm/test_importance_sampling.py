"""Importance resampling against a plain version that builds and hashes every word run."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from pricebook.llm import importance_sampling as sampling
from pricebook.llm.storage import Scratch

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_runs_equal_hashed_texts(odd_texts):
    texts = [t or "" for _, t in odd_texts] + ["Ünï-cödé İ x9", "a" * 700 + " b " + "c" * 70_000 + " d", "one"]
    word_sums = sampling.WordSums()
    for _ in range(3):  # the automaton knows more words each time
        runs = sampling.word_runs(pa.array(texts), word_sums)
        for i, text in enumerate(texts):
            words, expected = runs_of(text)
            assert Counter(runs.buckets[runs.owners == i].tolist()) == Counter(expected)
            assert runs.words[i] == len(words)
    assert word_sums.built > 10


def test_sample_equals_the_plain_version(spark, make_documents, odd_texts):
    rng = np.random.default_rng(5)
    made = [(100 + i, " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "word"], 10 + i % 40))) for i in range(300)]
    pairs = odd_texts[:-1] + made
    target = ["alpha beta alpha beta gamma", "beta alpha", None]
    with Scratch(spark) as scratch:
        got = {r.doc_id: r for r in sampling.resample(
            make_documents(pairs), make_documents(list(enumerate(target))), 5, 20, 42, scratch).collect()}
    source, aim = Counter(), Counter()
    for _, text in pairs:
        source.update(runs_of(text)[1])
    for text in target:
        aim.update(runs_of(text)[1])
    s_all, t_all = sum(source.values()) + 10000, sum(aim.values()) + 10000
    scores, enough = {}, []
    for key, text in pairs:
        words, runs = runs_of(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in runs)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        scores[key] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (got[key].n_features, got[key].weight, got[key].score) == (len(runs), weight, scores[key])
        if len(words) >= 20:
            enough.append(key)
    drawn = sorted(enough, key=lambda k: (-scores[k], k))[: 5 * len(enough) // 100]
    assert {k: r.rank for k, r in got.items() if r.rank} == {k: i for i, k in enumerate(drawn, start=1)}


def test_an_empty_table_and_a_row_without_key(spark, make_documents):
    with Scratch(spark) as scratch:
        target = make_documents([(1, "some words")])
        assert sampling.resample(make_documents([]), target, 5, 20, 42, scratch).count() == 0
    with Scratch(spark) as scratch:
        row = sampling.resample(make_documents([(None, "a b")]), target, 5, 20, 42, scratch).first()
        assert (row.n_features, row.rank) == (3, None)
