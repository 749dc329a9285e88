"""Premiums of the policy book and rate sheets against plain lookups of the priced cells."""

from __future__ import annotations

import collections

import pytest

from pricebook.operators import book
from pricebook.plans import book_jobs, pricing_jobs
from pricebook.sources.tables import read_table


@pytest.fixture(scope="module")
def cells(spark, medium):
    """Unrounded premium of each cell per basis."""
    rows = pricing_jobs.level_premium(spark, medium).collect()
    return {(r.basis_id, r.age_buy, r.sex, r.ppp): r.prem for r in rows}


def test_policies_get_the_premium_of_their_cell(spark, medium, cells):
    sex = {r.user_id: r.sex for r in book.client_clean(read_table(spark, medium, "policy_client")).collect()}
    province = {r.user_id: r.province for r in book.client_clean(read_table(spark, medium, "policy_client")).collect()}
    assured = {r.basis_id: float(r.sa) for r in read_table(spark, medium, "pricing_basis").collect()}[0]
    expected, sold = {}, collections.defaultdict(lambda: [0, 0.0, 0])
    for p in book.policy_clean(read_table(spark, medium, "policy_benefit")).collect():
        prem = cells.get((0, p.age_buy, sex.get(p.user_id), p.ppp))
        expected[p.pol_no] = prem and prem * 10000 / assured
        if p.buy_ts is not None:
            group = sold[province.get(p.user_id), p.buy_ts.year]
            group[0] += 1
            group[1] += expected[p.pol_no] or 0.0
            group[2] += prem is None
    got = {r.pol_no: r.annual_prem for r in book_jobs.policy_premium_lookup(spark, medium).collect()}
    assert got == pytest.approx(expected)
    for r in book_jobs.new_business_by_province_year(spark, medium).collect():
        policies, premium, unpriced = sold.pop((r.province, r.sale_year))
        assert (r.policies, r.unpriced) == (policies, unpriced)
        assert (r.premium or 0.0) == pytest.approx(premium)
    assert not sold


def test_rate_sheet_and_comparison_with_the_standard_basis(spark, medium, cells):
    sheet = pricing_jobs.premium_rate_sheet(spark, medium).collect()
    seen = 0
    for r in sheet:
        for term in (10, 15, 20, 30):
            value = next(v for c, v in r.asDict().items() if c.endswith(str(term)))
            expected = cells.get((r.basis_id, r.age_buy, r.sex, term))
            assert (value is None) == (expected is None)
            if value is not None:
                seen += 1
                assert float(value) == pytest.approx(expected, abs=1e-6)
    assert seen == len(cells)


def test_premiums_relative_to_the_standard_basis(spark, medium, cells):
    assured = {r.basis_id: float(r.sa) for r in read_table(spark, medium, "pricing_basis").collect()}
    got = {(r.basis_id, r.age_buy, r.sex, r.ppp): (r.ref_prem, r.ratio) for r in pricing_jobs.premium_vs_reference_basis(spark, medium).collect()}
    assert got.keys() == cells.keys()
    for (basis, *cell), (reference, ratio) in got.items():
        expected = cells[0, *cell] * assured[basis] / assured[0]
        assert (reference, ratio) == pytest.approx((expected, cells[basis, *cell] / expected))
