"""Sales subtotals at every level of province, product and sale year, with exact customer counts.

Policies add up over levels, customers don't: one may buy several products in several years. Sales
are therefore first reduced to one row per customer, product and year. Each row is then marked as its
customer's first one overall, for its product and for its year, and a level counts the marks that
belong to it. All eight levels come from plain sums over one pass, without a distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def new_business_subtotals(policies: DataFrame, clients: DataFrame) -> DataFrame:
    """Policies and distinct customers per level and group; ``by_*`` say what a row is split by.

    Takes cleaned policies and customers. A dimension that a row is not split by is NULL, as is the
    group of unknown values where it is. Policies without a customer count as policies only.
    """
    sold = policies.where(F.col("buy_ts").isNotNull()).groupBy(
        "user_id", "insur_code", F.year("buy_ts").alias("sale_year")
    ).agg(F.count(F.lit(1)).alias("policies"))

    def first(within: tuple[str, ...], order: tuple[str, ...]):
        row = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        return ((row == 1) & F.col("user_id").isNotNull()).cast("int")

    marked = sold.withColumns({
        "_any": first(("user_id",), ("insur_code", "sale_year")),
        "_product": first(("user_id", "insur_code"), ("sale_year",)),
        "_year": first(("user_id", "sale_year"), ("insur_code",)),
        "_both": F.col("user_id").isNotNull().cast("int"),
    })
    placed = marked.join(clients.select("user_id", "province"), "user_id", "left")
    marks = ("_any", "_product", "_year", "_both")
    totals = placed.cube("province", "insur_code", "sale_year").agg(
        F.sum("policies").alias("policies"), *[F.sum(m).alias(m) for m in marks],
        *[(F.grouping(c) == 0).alias(f"by_{name}")
          for c, name in (("province", "province"), ("insur_code", "product"), ("sale_year", "year"))],
    )
    by_product, by_year = F.col("by_product"), F.col("by_year")
    customers = (
        F.when(by_product & by_year, F.col("_both")).when(by_product, F.col("_product"))
        .when(by_year, F.col("_year")).otherwise(F.col("_any"))
    )
    return totals.select(
        "by_province", "by_product", "by_year", "province", "insur_code", "sale_year", "policies",
        customers.cast("bigint").alias("customers"),
    )
