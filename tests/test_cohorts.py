"""The cohort fold against an independent Decimal model, on rows the tests build."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal

from pricebook.operators.cohorts import project_cohorts
from pricebook.operators.rates import net_mortality

Q12 = Decimal("0.000000000001")
SCHEMA = (
    "basis_id bigint, age_buy smallint, sex string, ppp smallint, policy_year smallint, "
    "qx decimal(17,12), qx_d decimal(17,12), qx_ci decimal(17,12)"
)


def model(rows):
    """Stepwise half-even model of survivors and healthy lives for one cell."""
    out = []
    lx = lx_d = Decimal(1)
    for _, qx, qx_d, qx_ci in sorted(rows):
        dx_d = (lx_d * qx_d).quantize(Q12, ROUND_HALF_EVEN)
        dx_ci = (lx_d * qx_ci).quantize(Q12, ROUND_HALF_EVEN)
        out.append((lx, lx_d, dx_d, dx_ci))
        lx = (lx * (1 - qx)).quantize(Q12, ROUND_HALF_EVEN)
        lx_d = lx_d - dx_d - dx_ci
    return out


def fold(spark, rows, cell=(0, 18, "M", 10), partitions=3):
    data = [(*cell, t, qx, qx_d, qx_ci) for t, qx, qx_d, qx_ci in rows]
    df = spark.createDataFrame(data, SCHEMA).repartition(partitions)
    res = project_cohorts(df).orderBy("policy_year").collect()
    return [(r.lx, r.lx_d, r.dx_d, r.dx_ci) for r in res]


def test_worked_three_year_cohort(spark):
    rows = [
        (1, Decimal("0.1"), Decimal("0.08"), Decimal("0.05")),
        (2, Decimal("0.2"), Decimal("0.15"), Decimal("0.1")),
        (3, Decimal("1"), Decimal("0.6"), Decimal("0.4")),
    ]
    got = fold(spark, rows)
    assert [g[0] for g in got] == [Decimal("1"), Decimal("0.9"), Decimal("0.72")]
    assert [g[1] for g in got] == [Decimal("1"), Decimal("0.87"), Decimal("0.6525")]
    assert [g[2] for g in got] == [Decimal("0.08"), Decimal("0.1305"), Decimal("0.3915")]
    assert [g[3] for g in got] == [Decimal("0.05"), Decimal("0.087"), Decimal("0.261")]


def test_rounding_tie_goes_to_even(spark):
    # lx reaches 0.000000000005 and then halves: half-even gives ...002, half-up ...003.
    rows = [
        (1, Decimal("0.999999999995"), Decimal("0"), Decimal("0")),
        (2, Decimal("0.5"), Decimal("0"), Decimal("0")),
        (3, Decimal("0"), Decimal("0"), Decimal("0")),
    ]
    got = fold(spark, rows)
    assert got[1][0] == Decimal("0.000000000005")
    assert got[2][0] == Decimal("0.000000000002")


def test_extinct_cohort_stays_at_zero(spark):
    rows = [(t, Decimal("1") if t == 2 else Decimal("0.1"), Decimal("0.05"), Decimal("0.01")) for t in range(1, 6)]
    got = fold(spark, rows)
    assert [g[0] for g in got[2:]] == [Decimal(0)] * 3


def test_random_cells_match_model_and_conserve_lives(spark):
    rnd = random.Random(11)
    cells = {}
    for c in range(25):
        n = rnd.randint(1, 60)
        rows = []
        for t in range(1, n + 1):
            qx = Decimal(rnd.randint(0, 10**12)) * Q12 if rnd.random() < 0.1 else Decimal(rnd.randint(0, 10**10)) * Q12
            qx_ci = Decimal(rnd.randint(0, 10**9)) * Q12
            qx_d = Decimal(rnd.randint(0, 10**10)) * Q12
            rows.append((t, qx, qx_d, qx_ci))
        cells[c] = rows
    data = [(c, 18, "F", 10, *r) for c, rows in cells.items() for r in rows]
    random.Random(3).shuffle(data)
    df = spark.createDataFrame(data, SCHEMA).repartition(5)
    got = {}
    for r in project_cohorts(df).collect():
        got.setdefault(r.basis_id, {})[r.policy_year] = (r.lx, r.lx_d, r.dx_d, r.dx_ci)
    for c, rows in cells.items():
        expect = model(rows)
        assert [got[c][t] for t in range(1, len(rows) + 1)] == expect
        for t in range(1, len(rows)):
            _, lx_d, dx_d, dx_ci = got[c][t]
            assert lx_d - got[c][t + 1][1] == dx_d + dx_ci


def test_net_mortality_keeps_twelve_places(spark):
    df = spark.createDataFrame(
        [(0, 30, 106, 1, Decimal("0.12345678"), Decimal("0.87654321"), Decimal("0.01"))],
        "basis_id bigint, age smallint, t_age smallint, bpp_ smallint, qx decimal(17,12), "
        "kx decimal(17,12), qx_ci decimal(17,12)",
    )
    for loss in ("true", "false"):
        spark.conf.set("spark.sql.decimalOperations.allowPrecisionLoss", loss)
        row = net_mortality(df).collect()[0]
        assert row.qx_d == Decimal("0.015241577763")
    spark.conf.unset("spark.sql.decimalOperations.allowPrecisionLoss")


def test_negative_terminal_rate_is_kept_and_flagged(spark):
    df = spark.createDataFrame(
        [(0, 105, 106, 1, Decimal("0.3"), Decimal("0.2"), Decimal("0.4"))],
        "basis_id bigint, age smallint, t_age smallint, bpp_ smallint, qx decimal(17,12), "
        "kx decimal(17,12), qx_ci decimal(17,12)",
    )
    row = net_mortality(df).select("qx_d", "flag_negative").collect()[0]
    assert row.qx_d == Decimal("-0.1") and row.flag_negative


def test_fold_plans_no_python_and_one_exchange(spark, small):
    from pricebook.plans.pricing import PricingInputs

    plan = PricingInputs.from_folder(spark, small, partitions=4).level_premium()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    factors = PricingInputs.from_folder(spark, small, partitions=4).factor_rows()
    text = factors._jdf.queryExecution().executedPlan().toString()
    # The cell-year rows move once, hashed on the cell key; the fold, both windows and the
    # premium sums reuse that partitioning.
    assert text.count("Exchange hashpartitioning(basis_id") == 1
    assert "SortMergeJoin" not in text
