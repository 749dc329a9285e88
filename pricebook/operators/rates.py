"""Rate lookups by attained age and payment term, and validation of the rate tables.

All rates are exact decimals: inputs have 8 places and multipliers 4, so products fit in
``decimal(17,12)`` without rounding. Every product is narrowed with an explicit cast, which
keeps the 12 places whatever the session's decimal precision-loss setting is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.grid import PAYMENT_TERMS, MIN_ISSUE_AGE
from pricebook.operators.joins import bounded_broadcast

D12 = "decimal(17,12)"

# Ages a priced cell can reach: youngest issue age up to the last covered age.
NEEDED_MAX_AGE = 105


def _is_male():
    return F.col("sex") == F.lit("M")


def rate_lookup(years: DataFrame, mortality: DataFrame, morbidity: DataFrame) -> DataFrame:
    """Attach ``qx``, ``kx`` and ``qx_ci`` to every cell-year by attained age and sex.

    ``qx`` is the death rate (``cl1`` male, ``cl2`` female) times ``mortratio_prem_0``;
    ``kx`` the share of deaths caused by critical illness; ``qx_ci`` the illness rate. All
    are times ``bpp_``; ``qx`` and ``kx`` are 0 beyond the last covered age. A year whose age
    is missing from a rate table has no row (the tables are validated before pricing).
    """
    mort = bounded_broadcast(mortality.select("age", "cl1", "cl2"))
    dd = bounded_broadcast(morbidity.select("age", "male", "female", "k_male", "k_female"))
    joined = years.join(mort, "age").join(dd, "age")
    beyond = F.col("age") > F.col("t_age") - 1
    bpp_ = F.col("bpp_").cast("decimal(5,0)")
    base_q = F.when(_is_male(), F.col("cl1")).otherwise(F.col("cl2"))
    qx = F.when(beyond, F.lit(0)).otherwise(
        (base_q * F.col("mortratio_prem_0")).cast(D12) * bpp_
    )
    kx = F.when(beyond, F.lit(0)).otherwise(
        F.when(_is_male(), F.col("k_male")).otherwise(F.col("k_female")) * bpp_
    )
    qx_ci = F.when(_is_male(), F.col("male")).otherwise(F.col("female")) * bpp_
    return joined.withColumns(
        {"qx": qx.cast(D12), "kx": kx.cast(D12), "qx_ci": qx_ci.cast(D12)}
    ).drop("cl1", "cl2", "male", "female", "k_male", "k_female")


def net_mortality(rated: DataFrame) -> DataFrame:
    """Death rate net of critical-illness deaths, ``qx_d``, with a flag for negative values.

    ``qx * (1 - kx)``, except at the last covered age ``t_age - 1`` where it is
    ``qx - qx_ci``; times ``bpp_``. The product is exact and rounded half-up to 12 places.
    A negative value at the last age is kept.
    """
    last_age = F.col("age") == F.col("t_age") - 1
    one = F.lit(1).cast("decimal(1,0)")
    raw = F.when(last_age, (F.col("qx") - F.col("qx_ci")).cast(D12)).otherwise(
        (F.col("qx") * (one - F.col("kx"))).cast(D12)
    )
    qx_d = (raw * F.col("bpp_").cast("decimal(5,0)")).cast(D12)
    return rated.withColumn("qx_d", qx_d).withColumn("flag_negative", F.col("qx_d") < 0)


def expense_loading(years: DataFrame, expenses: DataFrame) -> DataFrame:
    """Expense loading per paying year: ``r1`` .. ``r5`` in years 1-5, ``r6_`` after; 0 once paid up."""
    ratios = bounded_broadcast(
        expenses.select("ppp", F.array("r1", "r2", "r3", "r4", "r5", "r6_").alias("_r"))
    )
    joined = years.join(ratios, "ppp")
    pick = F.element_at(F.col("_r"), F.least(F.col("policy_year").cast("int"), F.lit(6)))
    paid_up = (F.col("ppp_") == 0) & pick.isNotNull()
    expense = F.when(paid_up, F.lit(0).cast(D12)).otherwise(pick.cast(D12))
    return joined.withColumn("expense", expense).drop("_r")


def rate_table_validation(
    mortality: DataFrame, morbidity: DataFrame, expenses: DataFrame
) -> DataFrame:
    """One row per problem in the rate tables; clean tables give no rows.

    Needed keys are ages 18-105 and terms 10, 15, 20, 30. Issues: ``missing`` (needed key
    absent), ``repeated`` (key on two or more rows), ``null`` (a used column NULL at a needed
    key), ``out_of_range`` (a used rate outside [0, 1]) and ``negative_net`` (at age 105,
    ``cl1 < male`` or ``cl2 < female``, so the net death rate would be negative).
    """
    spark = mortality.sparkSession
    ages = spark.range(MIN_ISSUE_AGE, NEEDED_MAX_AGE + 1).select(F.col("id").cast("int").alias("key"))
    terms = spark.createDataFrame([(p,) for p in PAYMENT_TERMS], "key int")

    def check(table: DataFrame, name: str, key_col: str, needed: DataFrame, cols) -> DataFrame:
        keyed = table.select(F.col(key_col).cast("int").alias("key"), *cols)
        counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        present = needed.join(counts, "key", "left")
        missing = present.where(F.col("n").isNull()).select(
            F.lit(name).alias("table_name"), F.lit(key_col).alias("column_name"), "key",
            F.lit("missing").alias("issue"),
        )
        repeated = present.where(F.col("n") >= 2).select(
            F.lit(name).alias("table_name"), F.lit(key_col).alias("column_name"), "key",
            F.lit("repeated").alias("issue"),
        )
        at_needed = keyed.join(needed, "key", "left_semi")
        per_column = at_needed.select(
            "key",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(c).isNull().alias("is_null"),
                            ((F.col(c) < 0) | (F.col(c) > 1)).alias("out"),
                        )
                        for c in cols
                    ]
                )
            ).alias("c"),
        )
        nulls = per_column.where("c.is_null").select(
            F.lit(name).alias("table_name"), F.col("c.column_name"), "key",
            F.lit("null").alias("issue"),
        )
        out = per_column.where("c.out").select(
            F.lit(name).alias("table_name"), F.col("c.column_name"), "key",
            F.lit("out_of_range").alias("issue"),
        )
        return missing.unionByName(repeated).unionByName(nulls).unionByName(out)

    problems = (
        check(mortality, "mort_10_13", "age", ages, ["cl1", "cl2"])
        .unionByName(
            check(morbidity, "dd_table", "age", ages, ["male", "female", "k_male", "k_female"])
        )
        .unionByName(
            check(expenses, "pre_add_exp_ratio", "ppp", terms, ["r1", "r2", "r3", "r4", "r5", "r6_"])
        )
    )
    last_m = mortality.where(F.col("age") == NEEDED_MAX_AGE).select("age", "cl1", "cl2")
    last_d = morbidity.where(F.col("age") == NEEDED_MAX_AGE).select("age", "male", "female")
    terminal = last_m.join(last_d, "age").select(
        F.explode(
            F.array(
                F.struct(F.lit("cl1").alias("column_name"), (F.col("cl1") < F.col("male")).alias("neg")),
                F.struct(F.lit("cl2").alias("column_name"), (F.col("cl2") < F.col("female")).alias("neg")),
            )
        ).alias("c")
    )
    negative = terminal.where("c.neg").select(
        F.lit("mort_10_13").alias("table_name"), F.col("c.column_name"),
        F.lit(NEEDED_MAX_AGE).alias("key"), F.lit("negative_net").alias("issue"),
    )
    return (
        problems.unionByName(negative)
        .select(
            "table_name", "column_name", F.col("key").cast("int").alias("key_value"), "issue"
        )
        .distinct()
    )
