"""Loss quantiles of small books against the exact distribution, convolved policy by policy."""

from __future__ import annotations

import collections

import pytest

from pricebook.operators import loss_distribution

# Made-up classes: product, policies, chance of illness and death, cost of each.
CLASSES = [
    ("A", 3, 0.004, 0.002, 1000.0, 50.0), ("A", 200, 0.003, 0.001, 500.0, 70.0), ("A", 40, 0.0, 0.0, 900.0, 9.0),
    (None, 2, 0.30, 0.70, 10.0, 20.0), ("B", 400, 0.01, 0.002, 2000.0, 100.0), ("B", 1, 0.0, 0.02, 5000.0, 700.0),
]


def exact(classes):
    losses = {0.0: 1.0}
    for _, policies, ill, dies, illness, death in classes:
        for _ in range(policies):
            after = collections.defaultdict(float)
            for loss, p in losses.items():
                if p > 1e-12:
                    after[loss] += p * (1 - ill - dies)
                    after[loss + illness] += p * ill
                    after[loss + death] += p * dies
            losses = after
    return losses


def test_quantiles_lie_within_the_sampling_error(spark):
    classes = spark.createDataFrame(
        CLASSES, "insur_code string, policies bigint, ill double, dies double, illness_cost double, death_cost double"
    ).coalesce(2)
    got = {(r.scope, r.insur_code): r for r in loss_distribution.loss_distribution(classes).collect()}
    groups = {("product", code): [c for c in CLASSES if c[0] == code] for code in ("A", "B", None)}
    groups["book", None] = CLASSES
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        losses, row = exact(members), got[key]
        assert row.policies == sum(c[1] for c in members)
        assert row.expected == pytest.approx(sum(loss * p for loss, p in losses.items()), rel=1e-6)
        for q, value in ((0.99, row.p99), (0.995, row.p995)):
            assert sum(p for loss, p in losses.items() if loss < value - 1e-6) <= q + 0.002
            assert sum(p for loss, p in losses.items() if loss <= value + 1e-6) >= q - 0.002
        assert row.p99 <= row.p995
