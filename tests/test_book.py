"""Cleaning rules and book analytics on rows the tests build (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pricebook.operators import book, portfolio
from pricebook.schemas import RAW_SCHEMAS


def frame(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_client_clean_rules(spark):
    # Invented customers; ids, cards and phones are not real.
    rows = [
        ("U1", "  Ana   Li ", " 99010119900101001x ", "+86 138-0000-0000 ", " m", "1990/01/01", " Shanmo省 ", " C1 ", " East ", 100),
        ("U1", "Ana Li", None, "13800000000", None, None, None, None, None, None),
        ("U2", "Bo", "x", "12345", "女", "1900-01-01", None, None, None, 0),
        ("U3", "Cy", None, None, "U", "19851231", None, None, None, None),
        (None, "Nobody", None, None, None, None, None, None, None, None),
    ]
    got = {r.user_id: r for r in book.client_clean(frame(spark, "policy_client", rows)).collect()}
    assert set(got) == {"U1", "U2", "U3"}
    u1 = got["U1"]
    assert u1.name == "Ana Li" and u1.id_card == "99010119900101001X" and u1.phone == "13800000000"
    assert u1.sex == "M" and u1.birthday == dt.date(1990, 1, 1) and u1.province == "Shanmo"
    assert u1.city == "C1" and u1.direction == "East" and u1.income == 100
    assert got["U2"].sex == "F" and got["U2"].birthday is None
    assert got["U3"].sex is None and got["U3"].birthday == dt.date(1985, 12, 31)


def test_policy_clean_collapses_snapshots(spark):
    rows = [
        ("P1", "U1", " 20", 30, "2015-03-04 05:06:07", "Plan A ", " C1 ", 1, None),
        ("P1", "U1", "20年", 30, "2015-03-04T05:06:07", "Plan A", "C1", 0, "2017/08/09"),
        ("P2", "U2", "１５", None, "2016/01/02 00:00:00", "Plan B", "C2", 1, "2018-01-01"),
        ("P3", None, "5", 40, "2016-01-02", "Plan C", None, 9, None),
        ("P4", "U4", "abc", 50, "garbage", "Plan D", "C4", None, None),
    ]
    got = {r.pol_no: r for r in book.policy_clean(frame(spark, "policy_benefit", rows)).collect()}
    assert got["P1"].status == "lapsed" and got["P1"].elapse_date == dt.date(2017, 8, 9)
    assert got["P1"].ppp == 20 and got["P1"].buy_ts == dt.datetime(2015, 3, 4, 5, 6, 7)
    assert got["P1"].insur_code == "C1" and got["P1"].insur_name == "Plan A"
    assert got["P2"].status == "in_force" and got["P2"].elapse_date is None and got["P2"].ppp == 15
    assert got["P3"].status == "unknown" and got["P3"].buy_ts == dt.datetime(2016, 1, 2)
    assert got["P4"].ppp is None and got["P4"].buy_ts is None


def test_claim_clean_keeps_reversals_and_drops_resends(spark):
    rows = [
        ("P1", "U1", "2015-01-01 00:00:00", "C1", "2020-01-05", "Disability ", Decimal("100")),
        ("P1", None, "2015-01-01 00:00:00", None, "20200105", "disability", Decimal("100")),
        ("P1", "U1", "2015-01-01 00:00:00", "C1", "2020/02/05", "残疾", Decimal("-100")),
        ("P2", "U2", "2015-01-01 00:00:00", "C2", None, "护理", None),
        ("P3", "U3", "2015-01-01 00:00:00", "C3", "2020-03-01", "bonus", Decimal("5")),
    ]
    got = book.claim_clean(frame(spark, "claim_info", rows)).collect()
    assert len(got) == 4
    items = sorted((r.pol_no, r.claim_item or "", float(r.claim_mnt or 0)) for r in got)
    assert items == [("P1", "disability", -100.0), ("P1", "disability", 100.0), ("P2", "nursing", 0.0), ("P3", "", 5.0)]


def test_surrender_days_checked(spark):
    rows = [
        ("P1", "U1", "2020-01-01 10:00:00", 10, "2020/01/11"),
        ("P2", "U2", "2020-01-01 10:00:00", 11, "2020-01-11"),
        ("P3", "U3", "2020-01-01 10:00:00", None, "2020-01-11"),
    ]
    got = {r.pol_no: r for r in book.surrender_clean(frame(spark, "policy_surrender", rows)).collect()}
    assert got["P1"].days_held == 10 and got["P1"].consistent is True
    assert got["P2"].consistent is False and got["P3"].consistent is None


def test_area_conflict_fails_the_job(spark):
    ok = frame(spark, "area", [(1, "A省", "north city", "east"), (1, " A", "North City", "East ")])
    assert book.area_clean(ok).collect()[0].city == "North City"
    bad = frame(spark, "area", [(1, "A", "X", "East"), (1, "A", "Y", "East")])
    with pytest.raises(Exception):
        book.area_clean(bad).collect()


def test_in_force_counts_match_brute_force(spark, small):
    from pricebook.sources.tables import read_table

    clean = book.policy_clean(read_table(spark, small, "policy_benefit"))
    got = {(r.year_end, r.insur_code): r.in_force for r in portfolio.in_force_at_year_end(clean).collect()}
    rows = clean.select("insur_code", "buy_ts", "status", "elapse_date").collect()
    for year in (2012, 2018, 2024):
        day = dt.date(year, 12, 31)
        for code in {r.insur_code for r in rows}:
            n = sum(
                1 for r in rows
                if r.insur_code == code and r.buy_ts is not None and r.buy_ts.date() <= day
                and (r.status == "in_force" or (r.status == "lapsed" and r.elapse_date is not None and r.elapse_date > day))
            )
            assert got[(year, code)] == n


def test_persistency_matches_brute_force(spark, small):
    from pricebook.sources.tables import read_table

    clean = book.policy_clean(read_table(spark, small, "policy_benefit"))
    got = {r.policy_year: (r.exposed, r.lapsed) for r in portfolio.persistency_by_policy_year(clean).collect()}
    end = dt.date(2025, 6, 30)

    def anniversary(d, k):
        from calendar import monthrange
        y = d.year + k
        return dt.date(y, d.month, min(d.day, monthrange(y, d.month)[1]))

    expect = {}
    for r in clean.collect():
        if r.buy_ts is None or r.status not in ("in_force", "lapsed"):
            continue
        if r.status == "lapsed" and r.elapse_date is None:
            continue
        buy = r.buy_ts.date()
        k = 1
        while anniversary(buy, k - 1) <= end:
            start, stop = anniversary(buy, k - 1), anniversary(buy, k)
            if r.status == "lapsed" and r.elapse_date < start:
                break
            e, lapsed = expect.get(k, (0, 0))
            hit = r.status == "lapsed" and start <= r.elapse_date < stop
            expect[k] = (e + 1, lapsed + (1 if hit else 0))
            if hit:
                break
            k += 1
    assert got == expect


def test_skew_safe_lookup_equals_plain_join(spark):
    from pricebook.operators.joins import skew_safe_lookup

    # One made-up account holds a third of the facts.
    facts = spark.createDataFrame(
        [(f"p{i}", "hot" if i % 3 == 0 else f"u{i % 50}") for i in range(3000)] + [("px", None)],
        "pol_no string, user_id string",
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"u{i}", f"N{i}") for i in range(40)], "user_id string, name string")
    a = sorted(tuple(map(str, r)) for r in skew_safe_lookup(facts, dim, "user_id").collect())
    b = sorted(tuple(map(str, r)) for r in facts.join(dim, "user_id", "left").collect())
    assert a == b
