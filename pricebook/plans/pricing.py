"""The pricing chain as composable stages, from assumption sets to premiums.

Every stage is a ``DataFrame -> DataFrame`` step; :class:`PricingInputs` holds the four
inputs and builds each stage from the one before, so a query can stop at any stage. The
whole chain plans one hash exchange (on set, issue age and sex, sized for the expanded rows); the rate
tables join by broadcast after a size check, and the annuity windows and the premium aggregation
reuse that one partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import session
from pricebook.operators import cohorts, factors, grid, joins, premium, rates
from pricebook.schemas import CELL_KEY, LIFE_KEY, PREM_SRC
from pricebook.sources.tables import Tables

# What a cohort's rates and projected lives depend on.
COHORT_KEY = ("t_age", "mortratio_prem_0", "age_buy", "sex")

# Basis columns carried onto every cell; pricing reads nothing else from the basis.
BASIS_COLUMNS = (
    "interest_rate",
    "sa",
    "mortratio_prem_0",
    "disability_ratio",
    "nursing_ratio",
    "nursing_age",
)


@dataclass
class PricingInputs:
    """Assumption sets and the three rate tables one pricing run reads."""

    basis: DataFrame
    mortality: DataFrame
    morbidity: DataFrame
    expenses: DataFrame
    partitions: int | None = None
    cell_filter: Column | None = None
    spread: tuple[str, ...] = LIFE_KEY

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kw) -> "PricingInputs":
        t = Tables(spark, root)
        return cls(t.pricing_basis, t.mort_10_13, t.dd_table, t.pre_add_exp_ratio, **kw)

    def with_basis(self, basis: DataFrame) -> "PricingInputs":
        return replace(self, basis=basis)

    def by_set(self, partitions: int | None = None) -> "PricingInputs":
        """The same inputs with all cells of a set in one partition, as bucketed tables store them.

        Without a number, partitions hold what one task should get at most, or less where that leaves cores
        idle, but about one set at least.
        """
        if partitions is None:
            rows = self.basis.count() * grid.CELLS_PER_BASIS * grid.YEARS_PER_CELL_ESTIMATE
            full = rows / session.TARGET_ROWS_PER_PARTITION
            cores = self.basis.sparkSession.sparkContext.defaultParallelism
            partitions = max(1, math.ceil(max(full, min(40 * full, 2 * cores))))
        return replace(self, partitions=partitions, spread=("basis_id",))

    # ------------------------------------------------------------- stages
    def bases(self) -> DataFrame:
        """Assumption sets that pass validation (see :func:`grid.basis_validation`)."""
        return grid.priceable_bases(self.basis, self.mortality)

    def cells(self) -> DataFrame:
        cells = grid.eligible_cells(self.bases(), carry=BASIS_COLUMNS)
        if self.cell_filter is not None:
            cells = cells.where(self.cell_filter)
        return cells

    def years(self) -> DataFrame:
        return grid.policy_years(grid.spread_cells(self.cells(), self.partitions, self.basis, self.spread))

    def cohort_years(self) -> DataFrame:
        """Rates and projected lives per distinct cohort and policy year.

        A cohort's rates and lives depend only on ``COHORT_KEY`` (cover end, mortality
        multiplier, issue age and sex), not on the payment term or the interest rate, so each
        distinct cohort is projected once however many cells and assumption sets share it.
        """
        distinct = self.cells().select(*COHORT_KEY).distinct()
        years = distinct.withColumn(
            "policy_year",
            F.explode(F.sequence(F.lit(1).cast("smallint"), (F.col("t_age") - F.col("age_buy")).cast("smallint"))),
        ).where(F.col("t_age") - F.col("age_buy") >= 1)
        years = years.select(
            *COHORT_KEY,
            F.col("policy_year").cast("smallint").alias("policy_year"),
            (F.col("age_buy") + F.col("policy_year") - 1).cast("smallint").alias("age"),
            F.lit(1).cast("smallint").alias("bpp_"),
        )
        net = rates.net_mortality(rates.rate_lookup(years, self.mortality, self.morbidity))
        return cohorts.project_cohorts(net.drop("age", "bpp_"), key=COHORT_KEY)

    def cohort_rows(self) -> DataFrame:
        """Cell-years with their cohort's rates and lives attached.

        The cohort table is computed once and stored as a reliable checkpoint (it is small:
        one row per distinct cohort and year), then broadcast after a size check on the
        stored rows, so the cell-years keep their hash partitioning and move
        no further. A lost executor re-reads the checkpoint instead of refolding.
        """
        values = joins.bounded_broadcast(session.checkpointed(self.cohort_years()))
        return self.years().join(values, [*COHORT_KEY, "policy_year"])

    def rated(self) -> DataFrame:
        return self.cohort_rows().drop("qx_d", "flag_negative", *cohorts.COHORT_COLUMNS)

    def net(self) -> DataFrame:
        return self.cohort_rows().drop(*cohorts.COHORT_COLUMNS)

    def cohorts(self) -> DataFrame:
        return self.cohort_rows().drop("flag_negative")

    def discounted(self) -> DataFrame:
        return factors.commutation(self.cohorts())

    def factor_rows(self, cohort_rows: DataFrame | None = None) -> DataFrame:
        """All factor columns per cell-year, discounted ones rounded as they are stored.

        ``cohort_rows`` resumes from a stored cohort stage instead of recomputing it.
        """
        return rates.expense_loading(self.annuity_rows(cohort_rows), self.expenses)

    def annuity_rows(self, cohort_rows: DataFrame | None = None) -> DataFrame:
        """Discounted lives, benefit amounts and annuity factors, which no expense table bears on.

        The shortest payment term is offered at every issue age, so its cells stand for the lives of all terms.
        """
        projected = replace(self, cell_filter=None).cohorts() if cohort_rows is None else cohort_rows
        lives = projected.where(F.col("ppp") == min(grid.PAYMENT_TERMS))
        rows = factors.annuity_factors(factors.benefit_factors(factors.commutation(lives)))
        return rows if self.cell_filter is None else rows.where(self.cell_filter)

    def factor_table(self) -> DataFrame:
        """The stored factor layout: ``basis_id`` then 33 columns cast to their types."""
        return stored_factor_layout(self.factor_rows())

    def present_values(self) -> DataFrame:
        return premium.present_values(self.factor_table())

    def level_premium(self) -> DataFrame:
        return premium.level_premium(self.present_values())

    def premium_table(self) -> DataFrame:
        return premium.stored_premiums(self.level_premium())


def stored_factor_layout(rows: DataFrame) -> DataFrame:
    """Order and cast factor rows to the stored layout (half-up casts)."""
    return rows.select(
        "basis_id", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PREM_SRC.fields]
    )


def cell_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Cell-year key and the named columns of a stage."""
    return df.select(*CELL_KEY, "policy_year", *columns)
