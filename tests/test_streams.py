"""Streams drained in several micro-batches and restarts equal the batch answers."""

from __future__ import annotations

import os
import time
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from pricebook.operators import book
from pricebook.session import checkpointed
from pricebook.sources.tables import read_table
from pricebook.streaming.alerts import _update, frequent_claim_alerts
from pricebook.streaming.claims import claim_stream_daily_totals, daily_totals
from pricebook.streaming.policies import policy_stream_ingest


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def split_into_files(spark, source, name, target, parts):
    """Write ``name`` from ``source`` as ``parts`` files in report order under ``target/name``."""
    df = read_table(spark, source, name).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    step = n // parts + 1
    folder = os.path.join(target, name)
    for k in range(parts):
        chunk = df.where((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).drop("_i")
        chunk.coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_claim_stream_restarts_without_double_counting(spark, medium, tmp_path, warehouse):
    src = str(tmp_path / "src")
    split_into_files(spark, medium, "claim_info", src, 3)
    first = rows(claim_stream_daily_totals(spark, src, warehouse, files_per_batch=1))
    again = rows(claim_stream_daily_totals(spark, src, warehouse, files_per_batch=1))
    expect = rows(daily_totals(book.claim_clean(read_table(spark, medium, "claim_info"))))
    assert first == expect and again == expect


def test_policy_stream_equals_clean_table(spark, small, tmp_path, warehouse):
    src = str(tmp_path / "src")
    split_into_files(spark, small, "policy_benefit", src, 3)
    got = rows(policy_stream_ingest(spark, src, warehouse, files_per_batch=1))
    expect = rows(
        book.policy_clean(read_table(spark, small, "policy_benefit")).select(
            "pol_no", "status", "elapse_date", "ppp", "user_id"
        )
    )
    assert got == expect
    assert rows(policy_stream_ingest(spark, src, warehouse, files_per_batch=1)) == expect


def test_claim_alerts_survive_restarts_copies_and_late_rows(spark, tmp_path, warehouse):
    """Made-up claims: copies never count twice, a claim months late completes a group."""
    rows = [
        ("p1", "late", "2020-01-05", "nursing", 10), ("p1", "late", "2020-01-20", "nursing", 10),
        ("p2", "copies", "2020-01-05", "nursing", 10), ("p2", "copies", "2020-01-06", "nursing", 10),
        ("p3", "apart", "2020-01-01", "nursing", 10), ("p3", "apart", "2020-01-20", "nursing", 10),
        ("p5", "group", "2020-05-01", "death", 10), ("p6", "group", "2020-05-01", "death", 10),
        ("p7", "group", "2020-05-31", "death", 10), ("p8", None, "2020-05-01", "death", 10),
        ("p2", "copies", "20200105", "Nursing ", 10), ("p2", "copies", "2020-01-07", "nursing", -10),
        ("p3", "apart", "2020-02-01", "nursing", 10), ("p9", "group", "2020-05-02", "death", 10),
        ("p1", "late", "2020-02-04", "nursing", 10), ("p9", "other", "2020-02-04", "nursing", 10),
    ]
    columns = "pol_no string, user_id string, claim_date string, claim_item string, claim_mnt int"
    folder = os.path.join(str(tmp_path), "claim_info")

    def arrive(part):
        df = spark.createDataFrame(part, columns)
        df.selectExpr(
            "pol_no", "user_id", "'' buy_datetime", "'' insur_code", "claim_date", "claim_item",
            "cast(claim_mnt as decimal(35,6)) claim_mnt",
        ).coalesce(1).write.mode("append").parquet(folder)

    arrive(rows[:10])
    first = rows_of_alerts(frequent_claim_alerts(spark, str(tmp_path), warehouse))
    assert first == [("group", "2020-05-01", "2020-05-31")]
    arrive(rows[10:])
    second = rows_of_alerts(frequent_claim_alerts(spark, str(tmp_path), warehouse))
    assert second == first + [("late", "2020-01-05", "2020-02-04")]
    assert rows_of_alerts(frequent_claim_alerts(spark, str(tmp_path), warehouse)) == second


def rows_of_alerts(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_claim_alerts_name_the_customers_of_a_batch_run(spark, medium, tmp_path, warehouse):
    src = str(tmp_path / "src")
    split_into_files(spark, medium, "claim_info", src, 3)
    days = {}
    claims = book.standardised_claims(read_table(spark, medium, "claim_info")).where("claim_mnt > 0 AND user_id IS NOT NULL")
    for r in claims.select("user_id", "pol_no", "claim_date", "claim_item", "claim_mnt").distinct().collect():
        if r.claim_date is not None:
            days.setdefault(r.user_id, []).append(r.claim_date)
    expect = {u for u, d in days.items() if any((b - a).days <= 30 for a, b in zip(sorted(d), sorted(d)[2:]))}
    got = frequent_claim_alerts(spark, src, warehouse, files_per_batch=1).collect()
    assert len(got) == len(expect) and {r.user_id for r in got} == expect


def test_customers_with_few_claims_are_updated_quickly():
    """Made-up claims of 5000 customers, two months apart."""
    kept = []
    state = SimpleNamespace(exists=True, get=(False, ["old"], [0]), update=kept.append)
    batch = pd.DataFrame({"user_id": ["u", "u"], "claim": ["a", "b"], "day": [60, 120]})
    start = time.process_time()
    for _ in range(5000):
        assert list(_update(("u",), iter([batch]), state)) == []
    assert time.process_time() - start < 3
    assert kept[0] == (False, ["old", "a", "b"], [0, 60, 120])
