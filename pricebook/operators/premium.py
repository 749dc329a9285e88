"""Present values per cell, the level annual premium and its reconciliation with quotes.

Premiums are solved by the equivalence principle: the present value of benefits
proportional to the sum assured over the premium annuity net of everything proportional to
the premium (loadings, premiums returned on death, premiums waived after illness and the
refund in the half-year waiting period).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.schemas import CELL_KEY

PV_COLUMNS = ("T11", "V11", "W11", "Q11", "T9", "V9", "S11", "X11", "Y11")


def present_values(factors: DataFrame) -> DataFrame:
    """Sum the nine discounted terms per cell from stored (12-place) factor rows.

    With ``i`` the pricing interest: ``T11 = sum(ci_cx_ * db1)`` and ``V11 = sum(ci_cx_ *
    db2)``, each with year 1 taken as ``0.5 * term * (1+i)^-0.25``; ``W11 = sum(dx * db3)``;
    ``Q11 = sum(dx * ppp_)``; ``T9 = V9 = 0.5 * ci_cx_[1] * (1+i)^0.25``; ``S11 = sum(dx *
    expense)``; ``X11 = sum(cx_ * db4)``; ``Y11 = sum(ci_cx_ * db5)`` with NULL ``db5``
    skipped. The stored decimals are multiplied and summed as doubles.
    """
    c = {name: F.col(name).cast("double") for name in ("ci_cx_", "cx_", "dx", "db1", "db2", "db3", "db4", "db5", "expense")}
    first = F.col("policy_year") == 1
    rate = F.lit(1.0) + F.col("interest_rate").cast("double")
    early = F.pow(rate, F.lit(-0.25))
    late = F.pow(rate, F.lit(0.25))

    def first_year_halved(term):
        return F.when(first, F.lit(0.5) * term * early).otherwise(term)

    refund = F.when(first, F.lit(0.5) * c["ci_cx_"] * late).otherwise(F.lit(0.0))
    terms = {
        "T11": first_year_halved(c["ci_cx_"] * c["db1"]),
        "V11": first_year_halved(c["ci_cx_"] * c["db2"]),
        "W11": c["dx"] * c["db3"],
        "Q11": c["dx"] * F.col("ppp_"),
        "T9": refund,
        "V9": refund,
        "S11": c["dx"] * c["expense"],
        "X11": c["cx_"] * c["db4"],
        "Y11": c["ci_cx_"] * c["db5"],
    }
    return factors.groupBy(*CELL_KEY, "bpp", "sa").agg(
        *[F.sum(expr).alias(name) for name, expr in terms.items()]
    )


def premium_denominator():
    c = F.col
    return c("Q11") - c("T9") - c("V9") - c("S11") - c("X11") - c("Y11")


def level_premium(pv: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Level annual premium per cell; NULL where the net premium annuity is 0.

    ``prem = sa * (T11 + V11 + W11) / denominator``, kept even if negative; ``unfundable``
    is true when the denominator is not positive. ``keep`` names extra columns of ``pv`` to
    carry along.
    """
    denominator = premium_denominator()
    benefits = F.col("T11") + F.col("V11") + F.col("W11")
    prem = F.when(
        denominator != F.lit(0.0), F.col("sa").cast("double") * benefits / denominator
    )
    return pv.select(
        *CELL_KEY,
        "bpp",
        prem.alias("prem"),
        (denominator <= F.lit(0.0)).alias("unfundable"),
        *keep,
    )


def stored_premiums(premiums: DataFrame) -> DataFrame:
    """Premiums in the stored layout: ``prem`` as ``decimal(14,6)`` rounded half-up."""
    return premiums.select(*CELL_KEY, "bpp", F.col("prem").cast("decimal(14,6)").alias("prem"))


def unfundable_cells(pv: DataFrame) -> DataFrame:
    """Cells whose premium annuity net of loadings is not positive, with that denominator."""
    return pv.select(
        *CELL_KEY, premium_denominator().alias("denominator"), F.col("Q11")
    ).where(F.col("denominator") <= 0)
