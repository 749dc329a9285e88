"""Reserves, cash flows and cash values of the policies in the book.

Each policy is valued with figures of its pricing cell (issue age, sex, payment term) on the standard
basis, scaled to its own sum assured. Those figures are a grid of fixed size, so they are broadcast
and the book itself moves only to meet its customers, claims and sums assured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.cleaning import age_in_years
from pricebook.operators.joins import bounded_broadcast
from pricebook.operators.portfolio import VALUATION_DATE, in_force_on, unpriceable_reason, with_client

CELL = ("age_buy", "sex", "ppp")


def cell_columns():
    """The cell of a priced row in the types that policies use."""
    return [F.col("age_buy").cast("bigint").alias("age_buy"), "sex", F.col("ppp").cast("int").alias("ppp")]


def value_per_unit(yearly: DataFrame, column: str) -> DataFrame:
    """``unit_value`` of each cell after ``years`` completed policy years, per unit of sum assured.

    ``yearly`` holds one basis's cell-years with ``column`` at the end of the policy year. Every
    cell also gets the value 0 after 0 years, so a policy without a match has no cell or is past its cover.
    """
    def after(years, value):
        return F.struct(years.cast("int").alias("years"), value.cast("double").alias("unit_value"))

    this = after(F.col("policy_year"), F.col(column) / F.col("sa").cast("double"))
    values = F.when(F.col("policy_year") == 1, F.array(after(F.lit(0), F.lit(0.0)), this)).otherwise(F.array(this))
    return bounded_broadcast(yearly.select(*cell_columns(), F.explode(values).alias("_v")).select(*CELL, "_v.*"))


def sums_assured(covers: DataFrame) -> DataFrame:
    """One positive sum assured per policy; repeated rows are copies."""
    return covers.where(F.col("sa") > 0).groupBy("pol_no").agg(F.min("sa").alias("sa"))


def valued_policies(
    policies: DataFrame, clients: DataFrame, covers: DataFrame, claims: DataFrame, reserves: DataFrame,
    day: str = VALUATION_DATE,
) -> DataFrame:
    """Every policy in force on ``day`` with its reserve, or the reason why it has none.

    Policies with a paid death claim by ``day`` are no longer in force. ``reserves`` is the reserve table of
    one basis. ``reason`` is NULL for valued policies, else the first of ``term``, ``sex``, ``age``,
    ``sum_assured`` and ``cover`` (no figure for that many years) that stands in the way.
    """
    at = F.lit(day).cast("date")
    dead = (
        claims.where((F.col("claim_item") == "death") & (F.col("claim_date") <= at))
        .groupBy("pol_no").agg(F.sum("claim_mnt").alias("_paid")).where(F.col("_paid") > 0)
    )
    live = in_force_on(policies, day).join(dead, "pol_no", "left_anti").join(sums_assured(covers), "pol_no", "left")
    live = live.select(
        "pol_no", "user_id", "insur_code", "age_buy", "ppp", "sa", F.year("buy_ts").alias("sale_year"),
        age_in_years(F.to_date("buy_ts"), at).alias("years"),
    )
    found = with_client(live, clients, "sex").join(value_per_unit(reserves, "rsv1_re"), [*CELL, "years"], "left")
    reason = F.coalesce(
        unpriceable_reason(F.col("ppp"), F.col("sex"), F.col("age_buy")),
        F.when(F.col("sa").isNull(), F.lit("sum_assured")),
        F.when(F.col("unit_value").isNull(), F.lit("cover")),
    )
    return found.select(
        "pol_no", "insur_code", "sale_year", *CELL, "years", "sa",
        (F.col("unit_value") * F.col("sa").cast("double")).alias("reserve"), reason.alias("reason"),
    )


def reserves_by_sale_year(valued: DataFrame) -> DataFrame:
    """Valued and unvalued policies, sums assured and reserves per product and sale year."""
    ok = F.col("reason").isNull()
    return valued.groupBy("insur_code", "sale_year").agg(
        F.count(F.when(ok, True)).alias("policies"),
        F.count(F.when(~ok, True)).alias("unvalued"),
        F.coalesce(F.sum(F.when(ok, F.col("sa"))), F.lit(0)).cast("decimal(38,2)").alias("sum_assured"),
        F.coalesce(F.sum(F.when(ok, F.col("reserve"))), F.lit(0.0)).alias("reserve"),
    )


def cash_flows(valued: DataFrame, factors: DataFrame, premiums: DataFrame, day: str = VALUATION_DATE) -> DataFrame:
    """Expected undiscounted premiums, expenses and benefits per calendar year and product.

    Policy years that start after ``day`` count in the year they start in. All amounts are
    proportional to the sum assured, so policies are first summed per product, cell and completed
    years; only those sums meet the cell's future years. ``factors`` and ``premiums`` hold one basis.
    """
    c = F.col
    groups = valued.where(c("reason").isNull()).groupBy("insur_code", *CELL, "years").agg(
        F.sum("sa").cast("double").alias("_sa")
    )
    # The policy year after the running one is the first to start after the valuation day.
    groups = groups.withColumn("_first", c("years") + 2)
    prices = premiums.select(*cell_columns(), (c("prem") / c("sa").cast("double")).alias("_price"))
    numbers = ("lx", "dx_d", "dx_ci", "ppp_", "expense", "db1", "db2", "db3", "db4", "db5")
    years = factors.select(
        *cell_columns(), c("policy_year").cast("int").alias("policy_year"),
        *[F.coalesce(c(n).cast("double"), F.lit(0.0)).alias(n) for n in numbers],
    )
    start = years.select(*CELL, c("policy_year").alias("_first"), c("lx").alias("_alive"))
    future = (
        groups.join(bounded_broadcast(prices), list(CELL))
        .join(bounded_broadcast(start), [*CELL, "_first"])
        .join(bounded_broadcast(years), list(CELL))
        .where(c("policy_year") >= c("_first"))
    )
    share = F.when(c("_alive") > 0, F.lit(1.0) / c("_alive")).otherwise(F.lit(0.0))
    paid, sa = c("_price") * c("_sa") * share, c("_sa") * share
    amounts = {
        "premium": paid * c("lx") * c("ppp_"),
        "expense": paid * c("lx") * c("expense"),
        "illness": sa * c("dx_ci") * c("db1"),
        "care": sa * c("dx_ci") * c("db2"),
        "old_age": sa * c("lx") * c("db3"),
        "death_refund": paid * c("dx_d") * c("db4"),
        "waiver": paid * c("dx_ci") * c("db5"),
    }
    year = F.year(F.lit(day).cast("date")) + 1 + c("policy_year") - c("_first")
    return future.groupBy(year.cast("int").alias("year"), "insur_code").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )


def surrender_values(
    surrenders: DataFrame, policies: DataFrame, clients: DataFrame, covers: DataFrame, cash_values: DataFrame
) -> DataFrame:
    """Cash value due per surrendered policy after its completed policy years.

    It is NULL where a date, the policy, its pricing cell or its sum assured is missing, where the surrender
    precedes the sale, and after the end of the cover.
    """
    held = F.when(F.col("elapse_date") >= F.col("buy_date"), age_in_years("buy_date", "elapse_date"))
    facts = (
        surrenders.select("pol_no", held.alias("years"))
        .join(policies.select("pol_no", "user_id", "age_buy", "ppp"), "pol_no", "left")
        .join(sums_assured(covers), "pol_no", "left")
    )
    found = with_client(facts, clients, "sex").join(value_per_unit(cash_values, "cv_1b"), [*CELL, "years"], "left")
    return found.select(
        "pol_no", F.col("years").cast("int").alias("completed_years"),
        (F.col("unit_value") * F.col("sa").cast("double")).alias("surrender_value"),
    )
