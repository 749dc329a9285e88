"""Assumption sets and the pricing grid.

A *cell* is one (basis, issue age, sex, payment term); a *cell-year* adds the policy year.
The grid is generated per basis with ``explode`` rather than joined, so its size is exactly
the number of cells and no cross join or theta join is planned. Cells are hash-partitioned
on the cell key once, before the years are expanded; every later per-cell stage (the cohort
fold, the windows and the premium aggregation) reuses that partitioning without another
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.operators.joins import bounded_broadcast
from pricebook.schemas import CELL_KEY
from pricebook.session import partitions_for_rows

# The product's fixed axes: sexes priced, payment terms offered, youngest issue age, and
# the age by which premiums must end (issue age + payment term <= 70).
SEXES = ("M", "F")
PAYMENT_TERMS = (10, 15, 20, 30)
MIN_ISSUE_AGE = 18
MAX_PAYMENT_END_AGE = 70

# Parameters pricing reads, in the order validation reports them.
USED_PARAMETERS = (
    "t_age",
    "interest_rate",
    "sa",
    "mortratio_prem_0",
    "disability_ratio",
    "nursing_ratio",
    "nursing_age",
)

# Cells per assumption set and cell-years per set when cover ends at 106.
CELLS_PER_BASIS = sum(
    len(SEXES) * (MAX_PAYMENT_END_AGE - p - MIN_ISSUE_AGE + 1) for p in PAYMENT_TERMS
)
YEARS_PER_CELL_ESTIMATE = 71


def _with_reason(basis: DataFrame, mortality: DataFrame) -> DataFrame:
    """Every basis column plus ``reason``, the first used parameter that fails (NULL if none)."""
    ages = bounded_broadcast(
        mortality.select(F.col("age").cast("int").alias("_age")).distinct()
        .withColumn("_has_age", F.lit(True))
    )
    checked = basis.join(ages, (F.col("t_age").cast("int") - 1) == F.col("_age"), "left")
    failures = [
        ("t_age", F.col("t_age").isNull() | F.col("_has_age").isNull()),
        ("interest_rate", F.col("interest_rate").isNull() | (F.col("interest_rate") <= -1)),
        ("sa", F.col("sa").isNull() | (F.col("sa") <= 0)),
        ("mortratio_prem_0", F.col("mortratio_prem_0").isNull()),
        ("disability_ratio", F.col("disability_ratio").isNull()),
        ("nursing_ratio", F.col("nursing_ratio").isNull()),
        ("nursing_age", F.col("nursing_age").isNull()),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(failures):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return checked.withColumn("reason", reason).drop("_age", "_has_age")


def basis_validation(basis: DataFrame, mortality: DataFrame) -> DataFrame:
    """One row per assumption set: ``valid`` and the first failing parameter as ``reason``.

    A set is valid when every used parameter is present, ``interest_rate > -1``, ``sa > 0``
    and the last covered age ``t_age - 1`` is an age of the mortality table.
    """
    return _with_reason(basis, mortality).select(
        "basis_id", F.col("reason").isNull().alias("valid"), "reason"
    )


def priceable_bases(basis: DataFrame, mortality: DataFrame) -> DataFrame:
    """The assumption sets that pass :func:`basis_validation`, with all their columns.

    A filter on the validated rows, not a join back to them, so no shuffle is planned.
    """
    return _with_reason(basis, mortality).where(F.col("reason").isNull()).drop("reason")


def eligible_cells(bases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every priced cell of every basis: sex x payment term x issue age 18 .. 70 - ppp.

    ``bpp = t_age - age_buy`` is the number of covered years. ``carry`` names basis
    columns to keep on each cell.
    """
    sexes = F.array(*[F.lit(s) for s in SEXES])
    terms = F.array(*[F.lit(p).cast("smallint") for p in PAYMENT_TERMS])
    cells = (
        bases.select("basis_id", "t_age", *carry)
        .withColumn("sex", F.explode(sexes))
        .withColumn("ppp", F.explode(terms))
        .withColumn(
            "age_buy",
            F.explode(
                F.sequence(
                    F.lit(MIN_ISSUE_AGE).cast("smallint"),
                    (F.lit(MAX_PAYMENT_END_AGE) - F.col("ppp")).cast("smallint"),
                )
            ),
        )
        .withColumn("bpp", (F.col("t_age") - F.col("age_buy")).cast("smallint"))
    )
    return cells.select("basis_id", "age_buy", "sex", "ppp", "bpp", "t_age", *carry)


def spread_cells(
    cells: DataFrame,
    partitions: int | None = None,
    bases: DataFrame | None = None,
    key: tuple[str, ...] = CELL_KEY,
) -> DataFrame:
    """Hash-partition cells on the cell key or a part of it, sized for the rows they expand to.

    The count is explicit: adaptive execution would otherwise merge the small cell table
    into one partition before each cell grows into up to 88 policy years. Without one, it is
    sized from the number of assumption sets in ``bases`` (a plain row count of the input,
    an upper bound on the valid sets), or from the cells themselves.
    """
    if partitions is None:
        spark = cells.sparkSession
        n_cells = bases.count() * CELLS_PER_BASIS if bases is not None else cells.count()
        partitions = partitions_for_rows(spark, n_cells * YEARS_PER_CELL_ESTIMATE)
    return cells.repartition(partitions, *key)


def per_payment_term(lives: DataFrame, values: dict[int, Column], name: str) -> DataFrame:
    """Cell-years from the years of lives: one row per payment term offered at their issue age.

    ``values`` gives for each term what goes into column ``name``.
    """
    terms = F.array(*[F.struct(F.lit(t).cast("smallint").alias("ppp"), v.alias(name)) for t, v in values.items()])
    rest = [c for c in lives.columns if c not in ("ppp", "ppp_", name)]
    return lives.select(*rest, F.inline(terms)).where(
        F.col("age_buy") + F.col("ppp") <= MAX_PAYMENT_END_AGE
    ).withColumn("ppp_", (F.col("policy_year") <= F.col("ppp")).cast("smallint"))


def policy_years(cells: DataFrame) -> DataFrame:
    """One row per cell and policy year 1 .. bpp, with attained age and period flags.

    ``age = age_buy + t - 1``; ``ppp_`` is 1 while premiums are paid (t <= ppp), ``bpp_``
    while cover lasts (t <= bpp). A cell with no covered year yields no rows.
    """
    years = cells.where(F.col("bpp") >= 1).withColumn(
        "policy_year", F.explode(F.sequence(F.lit(1).cast("smallint"), F.col("bpp")))
    )
    t = F.col("policy_year")
    return (
        years.withColumn("policy_year", t.cast("smallint"))
        .withColumn("age", (F.col("age_buy") + t - 1).cast("smallint"))
        .withColumn("ppp_", (t <= F.col("ppp")).cast("smallint"))
        .withColumn("bpp_", (t <= F.col("bpp")).cast("smallint"))
    )
