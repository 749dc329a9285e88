"""The chain's marginals against all labellings written out, and held-out documents of a made-up corpus."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from pricebook.llm import line_quality


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    model = line_quality.LineModel([], rng.normal(size=40), rng.normal(size=(2, 2)))
    offsets = np.array([0, 1, 1, 8, 10])
    ranges = rng.integers(0, 40, (10, 5))
    bad, pairs = model.marginals(ranges, offsets)
    lean = model.weights[ranges].sum(axis=1)
    for start, end in zip(offsets, offsets[1:]):
        total, alone, joint = 0.0, np.zeros(end - start), np.zeros((end - start, 2, 2))
        for labels in itertools.product((0, 1), repeat=end - start):
            mass = np.exp(sum(lean[start + i] * y for i, y in enumerate(labels)) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:])))
            total += mass
            alone += mass * np.array(labels)
            for i in range(1, len(labels)):
                joint[i, labels[i - 1], labels[i]] += mass
        if end > start:
            assert bad[start:end] == pytest.approx(alone / total)
            assert pairs[:, :, start:end].transpose(2, 0, 1) == pytest.approx(joint / total)


def test_lines_of_odd_texts(odd_texts):
    lines = line_quality.describe_lines(pa.array([t or "" for _, t in odd_texts]))
    assert np.diff(lines.offsets).tolist() == [0, 0, 0, 1, 1, 1, 1, 3, 1, 1]
    assert lines.properties.shape == (9, len(line_quality.PROPERTIES)) and np.isfinite(lines.properties).all()
    twice = line_quality.describe_lines(pa.array(["go go stop\nGO # 7\n\ngo go stop", "go go stop"]))
    at = {name: twice.properties[:, i].tolist() for i, name in enumerate(line_quality.PROPERTIES)}
    assert at["repeated_line"] == [0, 0, 1, 0]
    assert at["repeated_words"] == pytest.approx([1 / 3, 0, 1 / 3, 1 / 3])
    assert (at["symbols"][1], at["capitals"][1], at["digits"][1]) == pytest.approx((1 / 3, 2 / 3, 1 / 3))


def test_held_out_documents_are_told_apart(spark, make_documents, odd_texts):
    """Made-up documents: bad ones hold menus, shouting or repeated words after some ordinary lines."""
    rng = np.random.default_rng(9)
    letters = list("abcdefghijklmnop")

    def prose():
        return " ".join("".join(rng.choice(letters, rng.integers(2, 9))) for _ in range(12)) + "."

    junk = [lambda: prose().replace(" ", " | "), lambda: prose().upper() + "!!", lambda: " ".join([prose().split()[0]] * 15)]
    pairs, labels = [], []
    for i in range(400):
        good = i % 4 > 0
        lines = [prose() for _ in range(6 if good else 2)] + ([] if good else [junk[i % 3]() for _ in range(6)])
        pairs.append((1000 + i, "\n".join(lines)))
        labels.append((1000 + i, int(good)))
    docs = make_documents(pairs + odd_texts)
    known = spark.createDataFrame(labels[:280] + [(1000, None), (7, None)], "doc_id bigint, quality int")
    model = line_quality.train(docs, known)
    got = {r.doc_id: r.score for r in line_quality.score_documents(docs, model).collect()}
    assert len(got) == 410 and all(0 <= score <= 1 for score in got.values())
    wrong = [key for key, good in labels[280:] if (got[key] >= 0.3) != bool(good)]
    assert len(wrong) <= 2
    assert got[1] == got[2] == got[3] == pytest.approx(0.75)
    untrained = line_quality.train(docs, known.where("quality = 1"))
    assert {r.score for r in line_quality.score_documents(make_documents(odd_texts), untrained).collect()} <= {0.5, 1.0}
    assert line_quality.score_documents(make_documents([]), model).count() == 0
