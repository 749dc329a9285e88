"""Stored tables: idempotent reruns, validation before writes, restart and merges."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from pricebook.operators import premium
from pricebook.plans import pricing_jobs


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_stored_factors_are_summed_without_a_shuffle(spark, medium, warehouse):
    pricing_jobs.factor_table(spark, medium, warehouse)
    solved = premium.level_premium(premium.present_values(spark.table("dw.prem_src")))
    assert "Exchange" not in solved._jdf.queryExecution().executedPlan().toString()


def test_results_stay_readable_after_the_next_run(spark, small, warehouse):
    first = spark.range(3).toDF("n")
    stored = warehouse.write(first, "dw", "plain")
    warehouse.write(first.withColumn("n", F.col("n") * 10), "dw", "plain")
    assert rows(stored) == rows(first)
    assert {r.n for r in spark.table("dw.plain").collect()} == {0, 10, 20}
    assert [v["number"] for v in warehouse.history("dw", "plain")] == [1, 2]
