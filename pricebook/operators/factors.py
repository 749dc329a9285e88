"""Commutation values, benefit amounts and the per-year annuity factors of a cell.

Only the premium waiver, the refund count and the expenses depend on the payment term. All other
factors are computed once for the lives that cells share: one assumption set, issue age and sex.

Discounting is by attained age at the basis's pricing interest rate and is done in double,
as the stored factor table rounds it to 12 places. The two annuity factors are running sums
over the lives' later years; the window orders years descending so that "this and later
years" becomes a running sum from the first row, which Spark evaluates in one pass instead
of re-summing the remaining frame for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.rounding import as_decimal
from pricebook.operators.grid import PAYMENT_TERMS, per_payment_term
from pricebook.schemas import LIFE_KEY

D12 = "decimal(17,12)"


def _growth(power):
    return F.pow(F.lit(1.0) + F.col("interest_rate").cast("double"), power)


def _stored(value):
    return as_decimal(value, 17, 12)


def commutation(cohorts: DataFrame) -> DataFrame:
    """Discounted exits and lives per cell-year (doubles, unrounded).

    ``cx = dx_d / (1+i)^(age+1)``, ``ci_cx = dx_ci / (1+i)^(age+1)``, each moved to
    mid-year by ``(1+i)^0.5`` as ``cx_`` and ``ci_cx_``; ``dx = lx / (1+i)^age`` and
    ``dx_d_ = lx_d / (1+i)^age``.
    """
    age = F.col("age").cast("double")
    v_next = _growth(age + 1)
    v_now = _growth(age)
    half = _growth(F.lit(0.5))
    return (
        cohorts.withColumn("cx", F.col("dx_d").cast("double") / v_next)
        .withColumn("cx_", F.col("cx") * half)
        .withColumn("ci_cx", F.col("dx_ci").cast("double") / v_next)
        .withColumn("ci_cx_", F.col("ci_cx") * half)
        .withColumn("dx", F.col("lx").cast("double") / v_now)
        .withColumn("dx_d_", F.col("lx_d").cast("double") / v_now)
    )


def benefit_factors(years: DataFrame) -> DataFrame:
    """Benefit amounts per unit sum assured for each policy year.

    ``db1`` illness lump sum (``disability_ratio`` while covered); ``db2_factor`` yearly care
    payment before ``nursing_age``; ``db3`` yearly old-age payment from ``nursing_age``;
    ``db4`` premiums paid so far, the death refund count ``min(ppp, t)``.
    """
    before = F.col("age") < F.col("nursing_age")
    zero = F.lit(0).cast("decimal(6,4)")
    return years.withColumns(
        {
            "db1": (F.col("disability_ratio") * F.col("bpp_").cast("decimal(5,0)")).cast(D12),
            "db2_factor": F.when(before, F.col("nursing_ratio")).otherwise(zero).cast(D12),
            "db3": F.when(before, zero).otherwise(F.col("nursing_ratio")).cast(D12),
            "db4": premiums_paid(),
        }
    )


def premiums_paid():
    """Number of premiums paid by a policy year, the count that a death refunds."""
    return F.least(F.col("ppp").cast("int"), F.col("policy_year").cast("int")).cast("decimal(5,2)")


def annuity_factors(lives: DataFrame) -> DataFrame:
    """Rows of every cell with care annuity ``db2`` and premium-waiver factor ``db5``.

    ``lives`` holds one row per set, issue age, sex and policy year. With ``ppp_`` marking paying years,
    ``db2[t] = sum(dx[s] * db2_factor[s], s >= t) / dx[t]``;
    ``db5[t] = sum(dx[s] * ppp_[s], s > t) / dx[t] * (1+i)^0.5``, NULL in a cell's last
    year (no later years). Both are NULL where ``dx[t] = 0`` (an extinct cohort). They are sums of
    unrounded values; all discounted columns are returned with 12 places, as they are stored.
    """
    w = Window.partitionBy(*LIFE_KEY).orderBy(F.col("policy_year").desc())
    this_and_later = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strictly_later = w.rowsBetween(Window.unboundedPreceding, -1)
    dx = F.col("dx")
    sums = {"_care": F.sum(dx * F.col("db2_factor").cast("double")).over(this_and_later)}
    for term in PAYMENT_TERMS:
        paying = F.when(F.col("policy_year") <= term, dx).otherwise(F.lit(0.0))
        sums[f"_waived_{term}"] = F.sum(paying).over(strictly_later)
    alive = dx != F.lit(0.0)
    half = _growth(F.lit(0.5))
    valued = lives.withColumns(sums).withColumns({
        "db2": _stored(F.when(alive, F.col("_care") / dx)),
        **{f"_waived_{t}": _stored(F.when(alive, F.col(f"_waived_{t}") / dx * half)) for t in PAYMENT_TERMS},
    })
    rounded = valued.withColumns({c: _stored(F.col(c)) for c in ("cx", "cx_", "ci_cx", "ci_cx_", "dx", "dx_d_")})
    cells = per_payment_term(rounded, {t: F.col(f"_waived_{t}") for t in PAYMENT_TERMS}, "db5")
    return cells.withColumn("db4", premiums_paid()).drop(*sums)
