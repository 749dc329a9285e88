"""Pricing chain laws and known answers on the smallest data folder."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricebook.operators import premium
from pricebook.operators.grid import CELLS_PER_BASIS
from pricebook.plans import pricing_jobs
from pricebook.plans.pricing import PricingInputs


@pytest.fixture(scope="module")
def trace(spark, small):
    return pricing_jobs.cell_trace(spark, small).collect()


def test_grid_sizes(spark, small):
    assert CELLS_PER_BASIS == 274
    assert pricing_jobs.eligible_cells(spark, small).count() == 274
    years = pricing_jobs.policy_years(spark, small)
    assert years.count() == 19338
    per_cell = years.groupBy("age_buy", "sex", "ppp", "bpp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ppp_").alias("paid")
    )
    assert per_cell.where((F.col("n") != F.col("bpp")) | (F.col("paid") != F.col("ppp"))).count() == 0


def test_spot_cell_known_answers(trace):
    assert len(trace) == 88
    assert [r.age for r in trace] == list(range(18, 106))
    assert all(r.ppp_ == (1 if r.policy_year <= 10 else 0) for r in trace)
    assert all(r.db2_factor == (Decimal("0.1") if r.policy_year <= 57 else 0) for r in trace)
    assert all(r.db3 == (Decimal("0.1") if r.policy_year >= 58 else 0) for r in trace)
    assert [r.db4 for r in trace] == [Decimal(min(10, t)) for t in range(1, 89)]
    assert all(r.db5 == 0 for r in trace if 10 <= r.policy_year <= 87)
    assert trace[-1].db5 is None
    lx = [r.lx for r in trace]
    assert lx[0] == 1 and all(a >= b for a, b in zip(lx, lx[1:]))


def test_premium_is_proportional_to_sum_assured(spark, small):
    inputs = PricingInputs.from_folder(spark, small)
    doubled = inputs.with_basis(inputs.basis.withColumn("sa", (F.col("sa") * 2).cast("decimal(12,2)")))
    one = {tuple(r[:4]): r.prem for r in inputs.level_premium().collect()}
    two = {tuple(r[:4]): r.prem for r in doubled.level_premium().collect()}
    assert one.keys() == two.keys()
    assert all(abs(two[k] - 2 * one[k]) <= 1e-9 * abs(one[k]) for k in one)


def test_input_order_does_not_matter(spark, small):
    inputs = PricingInputs.from_folder(spark, small, partitions=3)
    shuffled = PricingInputs(
        inputs.basis.repartition(2),
        inputs.mortality.orderBy(F.col("age").desc()).repartition(3),
        inputs.morbidity.orderBy(F.rand(5)),
        inputs.expenses.repartition(2),
        partitions=7,
    )
    a = sorted(tuple(r) for r in inputs.premium_table().collect())
    b = sorted(tuple(r) for r in shuffled.premium_table().collect())
    assert a == b


def test_stored_premium_is_half_up_cast_of_level_premium(spark, small):
    inputs = PricingInputs.from_folder(spark, small)
    level = {tuple(r[:4]): r.prem for r in inputs.level_premium().collect()}
    stored = {tuple(r[:4]): r.prem for r in inputs.premium_table().collect()}
    for k, v in stored.items():
        assert abs(float(v) - level[k]) <= 5e-7


def test_unfundable_cells_flagged(spark, small):
    # Made-up loadings of 100% in every year make every premium unsolvable.
    inputs = PricingInputs.from_folder(spark, small)
    full = inputs.expenses.select(
        "ppp", *[F.lit(1).cast("decimal(10,8)").alias(c) for c in ("r1", "r2", "r3", "r4", "r5", "r6_")],
        "r_avg", "r_max",
    )
    loaded = PricingInputs(inputs.basis, inputs.mortality, inputs.morbidity, full)
    pv = loaded.present_values()
    assert premium.unfundable_cells(pv).count() == 274
    assert loaded.level_premium().where(~F.col("unfundable")).count() == 0


def test_rate_validation_names_gaps(spark, small):
    inputs = PricingInputs.from_folder(spark, small)
    from pricebook.operators.rates import rate_table_validation

    assert rate_table_validation(inputs.mortality, inputs.morbidity, inputs.expenses).count() == 0
    broken = inputs.mortality.where(F.col("age") != 50).unionByName(
        inputs.mortality.where(F.col("age") == 60)
    )
    issues = {(r.table_name, r.key_value, r.issue) for r in rate_table_validation(broken, inputs.morbidity, inputs.expenses).collect()}
    assert ("mort_10_13", 50, "missing") in issues
    assert ("mort_10_13", 60, "repeated") in issues


def test_invalid_bases_are_not_priced(spark, odd):
    inputs = PricingInputs.from_folder(spark, odd)
    from pricebook.operators.grid import basis_validation

    v = basis_validation(inputs.basis, inputs.mortality)
    invalid = {r.basis_id for r in v.where(~F.col("valid")).collect()}
    priced = {r.basis_id for r in inputs.cells().select("basis_id").distinct().collect()}
    assert not (invalid & priced)
    assert v.count() == inputs.basis.count()


def test_unknown_cell_traces_nothing_and_cells_are_unique(spark, medium):
    assert pricing_jobs.cell_trace(spark, medium, basis_id=0, age_buy=61, sex="M", ppp=10).count() == 0
    assert pricing_jobs.cell_trace(spark, medium, basis_id=10**9).count() == 0
    cells = pricing_jobs.eligible_cells(spark, medium)
    assert cells.count() == cells.select("basis_id", "age_buy", "sex", "ppp").distinct().count()


def test_annuities_are_summed_once_for_all_payment_terms(spark, small):
    plan = PricingInputs.from_folder(spark, small).factor_table()._jdf.queryExecution().optimizedPlan().toString()
    windows = [line.split("], [")[1] for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("ppp#" in keys for keys in windows)
