"""The interest rate hidden in a quoted premium.

Premium and benefits balance when ``prem * annuity(i) = sa * benefits(i)``. Written out, both sides are
sums over the policy years of a fixed coefficient times ``(1+i)`` to a power, because what the annuity
factors add up over later years can be added up over earlier ones instead. The coefficients are
computed once per cell, in Spark's expressions; a quote then only needs the zero of one such sum, which
is found by bisection for all quotes of an Arrow batch at once (folding the same sums in nested lambda
functions took ten times as long).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pricebook.schemas import CELL_KEY

LOWEST, HIGHEST = 0.0, 0.25
# The range is searched for a change of sign in this many equal parts, then halved this many times:
# the rate is exact to 1e-11.
PARTS, HALVINGS = 10, 31
YEARLY = ("paid", "refunded", "old_age", "ill", "first_year")


def cell_coefficients(factors: DataFrame) -> DataFrame:
    """Per cell, the yearly coefficients of the premium equation as arrays in order of policy years.

    ``factors`` holds the projected lives, loadings and benefit amounts per cell-year. With ``u = 1+i``,
    year ``t`` contributes ``u^(1-t)`` times: to the annuity, ``paid - u^-1/2 * refunded``; to the benefits,
    ``old_age + u^-1/2 * ill + u^-3/4 * first_year``. ``waiting`` is refunded in the first half-year.
    """
    def c(name):
        return F.col(name).cast("double")

    years = Window.partitionBy(*CELL_KEY).orderBy("policy_year")
    so_far = years.rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("policy_year") == 1
    alive, ill = c("lx"), c("dx_ci")
    share = F.when(alive != 0, ill / alive).otherwise(0.0)
    care = alive * c("db2_factor")
    rows = factors.withColumns({
        "_ill": F.sum(share).over(so_far), "_first": F.first(share).over(so_far), "_share": share,
    })
    year = F.struct(
        "policy_year",
        (alive * (c("ppp_") * (1 - F.col("_ill") + F.col("_share")) - c("expense"))).alias("paid"),
        (c("dx_d") * c("db4")).alias("refunded"),
        (alive * c("db3")).alias("old_age"),
        (F.when(first, 0.0).otherwise(ill * c("db1")) + care * (F.col("_ill") - F.col("_first"))).alias("ill"),
        (0.5 * (F.when(first, ill * c("db1")).otherwise(0.0) + care * F.col("_first"))).alias("first_year"),
    )
    return rows.groupBy(*CELL_KEY, "sa").agg(
        F.sort_array(F.collect_list(year)).alias("_years"), F.max(F.when(first, ill)).alias("waiting")
    ).select(*CELL_KEY, "sa", "waiting", *[F.col("_years")[name].alias(name) for name in YEARLY])


def _matrix(arrays: pd.Series) -> np.ndarray:
    """One row per array, filled up with zeros, one column per policy year."""
    sizes = arrays.str.len().to_numpy()
    rows = np.zeros((len(arrays), sizes.max(initial=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.concatenate([*arrays, np.zeros(0)])
    return rows


@F.pandas_udf(DoubleType())
def solved_rate(
    prem: pd.Series, sa: pd.Series, waiting: pd.Series,
    paid: pd.Series, refunded: pd.Series, old_age: pd.Series, ill: pd.Series, first_year: pd.Series,
) -> pd.Series:
    """The lowest rate at which premium and benefits balance, NULL if there is none in the range."""
    price, amount = prem.to_numpy()[:, None], sa.to_numpy()[:, None]
    whole = price * _matrix(paid) - amount * _matrix(old_age)
    half = -price * _matrix(refunded) - amount * _matrix(ill)
    late = -amount * _matrix(first_year)
    refund = (prem * waiting).to_numpy()

    def balance(rate: np.ndarray) -> np.ndarray:
        growth = 1 + rate
        discount, to_half, to_late = growth**-1, growth**-0.5, growth**-0.75
        total = np.zeros(len(rate))
        for year in reversed(range(whole.shape[1])):
            total = total * discount + whole[:, year] + half[:, year] * to_half + late[:, year] * to_late
        return total - refund * growth**-0.25

    edges = np.linspace(LOWEST, HIGHEST, PARTS + 1)
    signs = np.sign([balance(np.full(len(prem), edge)) for edge in edges])
    turns = signs[:-1] * signs[1:] <= 0
    part = turns.argmax(axis=0)
    low, high, side = edges[part], edges[part + 1], signs[part, np.arange(len(prem))]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = balance(middle) * side > 0
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return pd.Series((low + high) / 2).where(turns.any(axis=0))


def implied_interest_rate(quotes: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Every quote with the rate from 0 to 0.25 that reproduces it, or the reason why none does.

    ``no_cell``: the quote's key is no priced cell of a valid set; ``bad_quote``: the premium is missing or
    not positive; ``out_of_range``: no rate in the range gives it. If several rates do, the lowest one
    that the search separates is returned.
    """
    prem = F.col("prem").cast("double")
    matched = quotes.join(coefficients, list(CELL_KEY), "left").withColumn(
        "reason", F.when(F.col("sa").isNull(), "no_cell").when(F.coalesce(prem <= 0, F.lit(True)), "bad_quote")
    )
    # Quotes without a cell have no coefficients; empty arrays give them a rate that is not used.
    arrays = [F.coalesce(c, F.array().cast("array<double>")) for c in YEARLY]
    rate = solved_rate(prem, F.col("sa").cast("double"), "waiting", *arrays)
    return matched.withColumn("_rate", rate).select(
        *CELL_KEY, "prem", F.when(F.col("reason").isNull(), F.col("_rate")).alias("implied_rate"),
        F.coalesce("reason", F.when(F.col("_rate").isNull(), "out_of_range")).alias("reason"),
    )
