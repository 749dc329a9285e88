"""Discounted factors, present values and premiums against a plain model in Python floats."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from pricebook.plans.pricing import PricingInputs


def test_factors_and_premiums_follow_the_plain_model(spark, medium):
    few = F.col("age_buy").isin(18, 40) & F.col("ppp").isin(10, 30) & F.col("basis_id").isin(0, 1, 2)
    inputs = PricingInputs.from_folder(spark, medium, cell_filter=few)
    key = ("basis_id", "age_buy", "sex", "ppp")
    premiums = {tuple(r[k] for k in key): r.prem for r in inputs.level_premium().collect()}
    rows = sorted(inputs.factor_table().collect(), key=lambda r: (*(r[k] for k in key), r.policy_year))
    assert len({r.interest_rate for r in rows}) > 1
    for cell, years in itertools.groupby(rows, key=lambda r: tuple(r[k] for k in key)):
        years = list(years)
        growth = 1 + float(years[0].interest_rate)
        alive = [float(r.lx) / growth**r.age for r in years]
        benefits = costs = 0.0
        for t, r in enumerate(years):
            died = float(r.dx_d) / growth ** (r.age + 1)
            ill = float(r.dx_ci) / growth ** (r.age + 1)
            care = sum(a * float(s.db2_factor) for a, s in zip(alive[t:], years[t:])) / alive[t]
            waived = sum(a * s.ppp_ for a, s in zip(alive[t + 1 :], years[t + 1 :])) / alive[t] * growth**0.5
            expected = {
                "cx": died,
                "cx_": died * growth**0.5,
                "ci_cx": ill,
                "ci_cx_": ill * growth**0.5,
                "dx": alive[t],
                "dx_d_": float(r.lx_d) / growth**r.age,
                "db2": care,
            }
            for name, value in expected.items():
                assert float(r[name]) == pytest.approx(value, rel=1e-9, abs=1e-12), (cell, r.age, name)
            if t + 1 < len(years):
                assert float(r.db5) == pytest.approx(waived, rel=1e-9, abs=1e-12)
            else:
                assert r.db5 is None
            middle = ill * growth**0.5
            waiting = 0.5 * growth**-0.25 if t == 0 else 1.0
            benefits += middle * (float(r.db1) + care) * waiting + alive[t] * float(r.db3)
            costs += alive[t] * (r.ppp_ - float(r.expense)) - died * growth**0.5 * float(r.db4) - middle * waived
            if t == 0:
                costs -= middle * growth**0.25
        assert premiums[cell] == pytest.approx(float(years[0].sa) * benefits / costs, rel=1e-7)
