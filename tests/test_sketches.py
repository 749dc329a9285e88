"""Approximate aggregates against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from pricebook.operators import sketches
from pricebook.plans import book_jobs
from pricebook.sources.tables import read_table


def test_heavy_hitters_bounds(spark, medium):
    policies = read_table(spark, medium, "policy_benefit").repartition(6)
    got = {r.user_id: r.policies for r in sketches.heavy_hitters(policies, "user_id", 0.001).collect()}
    counts = Counter(r.user_id for r in policies.select("user_id").collect() if r.user_id is not None)
    n = sum(counts.values())
    for user, true in counts.items():
        if true > 0.001 * n:
            assert user in got
    for user, est in got.items():
        assert counts[user] <= est <= counts[user] + 0.001 * n
        assert counts[user] > 0.0005 * n
    assert "U0000000001" in got


def test_heavy_hitters_with_one_key_holding_a_third(spark):
    # Made-up keys: one holds a third of the rows, spread over many tasks.
    df = spark.createDataFrame(
        [("hot" if i % 3 == 0 else f"k{i % 5000}",) for i in range(60000)], "user_id string"
    ).repartition(16)
    got = {r.user_id: r.policies for r in sketches.heavy_hitters(df, "user_id", 0.001).collect()}
    assert set(got) == {"hot"} and 20000 <= got["hot"] <= 20060


def test_a_task_with_many_keys_keeps_few_and_bounded_counts():
    """Made-up keys: 300 frequent ones among rare ones that never come back."""
    keys = [f"f{i % 300}" if i % 2 else f"rare{i}" for i in range(60_000)]
    batches = (pd.DataFrame({"key": keys[i:i + 1000]}) for i in range(0, len(keys), 1000))
    summary = pd.concat(sketches._partition_summary(capacity=400, limit=2000)(batches))
    counts = Counter(keys)
    kept = summary[~summary["is_total"]]
    floor = summary["floor"].max()
    assert len(kept) <= 400 and floor <= len(keys) / 400
    assert all(counts[k] <= n <= counts[k] + floor for k, n in zip(kept["key"], kept["count"]))
    assert {k for k, n in counts.items() if n > floor} <= set(kept["key"])
    assert sketches.merged_counts([pd.Series({"a": 5, "b": 2}), pd.Series({"b": 1, "c": 1})], 1)[1] == 3


def test_quantiles_rank_within_one_percent(spark, medium):
    got = {r.claim_item: r for r in book_jobs.claim_amount_quantiles(spark, medium).collect()}
    from pricebook.operators.book import claim_clean

    claims = claim_clean(read_table(spark, medium, "claim_info")).where(F.col("claim_mnt") > 0)
    by_item = {}
    for r in claims.select("claim_item", "claim_mnt").collect():
        by_item.setdefault(r.claim_item, []).append(float(r.claim_mnt))
    for item, values in by_item.items():
        values.sort()
        n = len(values)
        row = got[item]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_clients_within_tolerance(spark, medium):
    got = {r.province: r.clients for r in book_jobs.approx_clients_by_province(spark, medium).collect()}
    from pricebook.operators.book import client_clean

    clients = {r.user_id: r.province for r in client_clean(read_table(spark, medium, "policy_client")).collect()}
    exact = {}
    for r in read_table(spark, medium, "policy_benefit").select("user_id").distinct().collect():
        if r.user_id is None:
            continue
        exact.setdefault(clients.get(r.user_id), set()).add(r.user_id)
    assert set(got) == set(exact)
    for prov, users in exact.items():
        true = len(users)
        allowed = 0.05 * true if true >= 1000 else 50
        assert abs(got[prov] - true) <= allowed
