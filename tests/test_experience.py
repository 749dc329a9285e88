"""Experience jobs against brute-force Python versions on the smallest data folder."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest

from pricebook.operators import book
from pricebook.plans import book_jobs
from pricebook.sources.tables import read_table

VALUATION = dt.date(2024, 12, 31)
END = dt.date(2025, 6, 30)


def _anniversary(d, k):
    y = d.year + k
    return dt.date(y, d.month, min(d.day, calendar.monthrange(y, d.month)[1]))


def _age(birth, at):
    return at.year - birth.year - (1 if (at.month, at.day) < (birth.month, birth.day) else 0)


@pytest.fixture(scope="module")
def book_rows(spark, small):
    policies = book.policy_clean(read_table(spark, small, "policy_benefit")).collect()
    clients = {r.user_id: r for r in book.client_clean(read_table(spark, small, "policy_client")).collect()}
    claims = book.claim_clean(read_table(spark, small, "claim_info")).collect()
    return policies, clients, claims


def test_expected_benefit_outgo(spark, small, book_rows):
    policies, clients, _ = book_rows
    basis = read_table(spark, small, "pricing_basis").where("basis_id = 0").collect()[0]
    mort = {r.age: r for r in read_table(spark, small, "mort_10_13").collect()}
    dd = {r.age: r for r in read_table(spark, small, "dd_table").collect()}
    expect = {}
    for p in policies:
        if p.buy_ts is None or p.buy_ts.date() > VALUATION:
            continue
        if not (p.status == "in_force" or (p.status == "lapsed" and p.elapse_date and p.elapse_date > VALUATION)):
            continue
        sex = clients[p.user_id].sex if p.user_id in clients else None
        if p.ppp not in (10, 15, 20, 30) or sex not in ("M", "F") or p.age_buy is None:
            continue
        if not 18 <= p.age_buy <= 70 - p.ppp:
            continue
        x = p.age_buy + _age(p.buy_ts.date(), VALUATION)
        if x not in mort or x not in dd:
            continue
        q = float(mort[x].cl1 if sex == "M" else mort[x].cl2) * float(basis.mortratio_prem_0)
        q = 0.0 if x > basis.t_age - 1 else q
        qci = float(dd[x].male if sex == "M" else dd[x].female)
        yearly = 10000.0 * float(basis.nursing_ratio)
        e = expect.setdefault(p.insur_code, [0, 0.0, 0.0, 0.0])
        e[0] += 1
        e[1] += qci * 10000.0 * float(basis.disability_ratio)
        e[2] += (yearly if x < basis.nursing_age else 0.0) * (1 - q)
        e[3] += (0.0 if x < basis.nursing_age else yearly) * (1 - q)
    got = {r.insur_code: r for r in book_jobs.expected_benefit_outgo(spark, small).collect()}
    assert set(got) == set(expect)
    for code, (n, ill, care, old) in expect.items():
        g = got[code]
        assert g.policies == n
        assert g.illness == pytest.approx(ill, rel=1e-9)
        assert g.care == pytest.approx(care, rel=1e-9)
        assert g.old_age == pytest.approx(old, rel=1e-9, abs=1e-9)


def test_mortality_study_exposure_and_events(spark, small, book_rows):
    policies, clients, claims = book_rows
    first_death = {}
    for c in claims:
        if c.claim_item == "death" and c.claim_mnt is not None and c.claim_mnt > 0 and c.claim_date:
            first_death[c.pol_no] = min(first_death.get(c.pol_no, c.claim_date), c.claim_date)
    expect = {}
    for p in policies:
        if p.buy_ts is None or p.age_buy is None:
            continue
        if not (p.status == "in_force" or (p.status == "lapsed" and p.elapse_date)):
            continue
        sex = clients[p.user_id].sex if p.user_id in clients else None
        if sex not in ("M", "F"):
            continue
        buy = p.buy_ts.date()
        stop = min([END] + ([p.elapse_date] if p.status == "lapsed" else []))
        if stop < buy:
            continue
        death = first_death.get(p.pol_no)
        if death is not None and not buy <= death <= stop:
            death = None
        k = 1
        while _anniversary(buy, k - 1) <= (death or stop):
            start, end_k = _anniversary(buy, k - 1), _anniversary(buy, k)
            died = death is not None and start <= death < end_k
            share = 1.0 if died else max((min(end_k, stop) - start).days / (end_k - start).days, 0.0)
            key = (p.age_buy + k - 1, sex)
            e = expect.setdefault(key, [0.0, 0])
            e[0] += share
            e[1] += died
            k += 1
    got = {(r.age, r.sex): r for r in book_jobs.mortality_experience_study(spark, small).collect()}
    assert set(got) == set(expect)
    for key, (exposure, actual) in expect.items():
        assert got[key].exposure == pytest.approx(exposure, rel=1e-9, abs=1e-12)
        assert got[key].actual == actual
