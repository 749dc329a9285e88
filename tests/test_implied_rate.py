"""Implied interest rates: a set's own premiums give back its rate; other quotes give their reason."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricebook.operators import factors, implied_rate, rates
from pricebook.plans.pricing import PricingInputs
from pricebook.schemas import CELL_KEY


def test_own_premiums_give_back_the_interest_rate(spark, medium):
    few = F.col("age_buy").isin(18, 33, 40)
    inputs = PricingInputs.from_folder(spark, medium, cell_filter=few)
    coefficients = implied_rate.cell_coefficients(
        factors.benefit_factors(rates.expense_loading(inputs.cohorts(), inputs.expenses))
    )
    own = inputs.level_premium().select(*CELL_KEY, "prem")
    known = {r.basis_id: float(r.interest_rate) for r in inputs.bases().collect()}
    found = implied_rate.implied_interest_rate(own, coefficients).collect()
    assert len(found) == own.count() and len(known) > 3
    for r in found:
        assert r.reason is None and r.implied_rate == pytest.approx(known[r.basis_id], abs=1e-9)
    # Made-up quotes: wrong sex, no premium, premium 0, and premiums that no rate in the range gives.
    odd = spark.createDataFrame(
        [(0, 18, "m", 10, 100.0), (0, 18, "M", 10, None), (0, 18, "M", 10, 0.0), (0, 18, "M", 10, 1e9), (0, 18, "M", 10, 1e-3)],
        "basis_id bigint, age_buy smallint, sex string, ppp smallint, prem double",
    )
    reasons = [(r.prem, r.implied_rate, r.reason) for r in implied_rate.implied_interest_rate(odd, coefficients).collect()]
    assert sorted(reasons, key=str) == sorted([
        (100.0, None, "no_cell"), (None, None, "bad_quote"), (0.0, None, "bad_quote"),
        (1e9, None, "out_of_range"), (1e-3, None, "out_of_range"),
    ], key=str)
