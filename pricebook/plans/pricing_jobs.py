"""Pricing jobs over a folder of input tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet table per input (``pricing_basis``, ``mort_10_13``, ``dd_table``,
``pre_add_exp_ratio``, ``prem_std_real``). Jobs that store results write them under the
session's warehouse folder (see :class:`pricebook.sources.warehouse.Warehouse`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import audit, factors, grid, implied_rate, premium, rates
from pricebook.plans.price_store import PriceStore
from pricebook.plans.pricing import PricingInputs, cell_columns
from pricebook.schemas import CELL_KEY
from pricebook.sources.tables import Tables
from pricebook.sources.warehouse import Warehouse

D12 = "decimal(17,12)"


def _inputs(spark: SparkSession, root: str) -> PricingInputs:
    return PricingInputs.from_folder(spark, root)


# ------------------------------------------------------------- validation
def basis_validation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Split assumption sets into priceable ones and a stored quarantine of the rest."""
    t = Tables(spark, root)
    checked = grid.basis_validation(t.pricing_basis, t.mort_10_13)
    wh = warehouse or Warehouse(spark)
    quarantine = t.pricing_basis.join(
        checked.where(~F.col("valid")).select("basis_id", "reason"), "basis_id"
    )
    wh.write(quarantine, wh.warehouse_db, "basis_quarantine", fmt="parquet")
    return checked


def rate_table_validation(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the rate tables (missing, repeated, NULL or out-of-range rates)."""
    t = Tables(spark, root)
    return rates.rate_table_validation(t.mort_10_13, t.dd_table, t.pre_add_exp_ratio)


# ----------------------------------------------------------------- stages
def eligible_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every priced cell of every valid basis (274 per basis)."""
    return _inputs(spark, root).cells().select(*CELL_KEY, "bpp")


def policy_years(spark: SparkSession, root: str) -> DataFrame:
    """Each priced cell expanded to its policy years with attained age and period flags."""
    return _inputs(spark, root).years().select(
        *CELL_KEY, "bpp", "policy_year", "age", "ppp_", "bpp_"
    )


def rate_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Death, illness-share and illness rates of every cell-year."""
    return cell_columns(_inputs(spark, root).rated(), "age", "qx", "kx", "qx_ci")


def net_mortality(spark: SparkSession, root: str) -> DataFrame:
    """Death rate net of critical-illness deaths per cell-year, negatives flagged."""
    return cell_columns(_inputs(spark, root).net(), "age", "qx_d", "flag_negative")


def survivors(spark: SparkSession, root: str) -> DataFrame:
    """In-force fraction ``lx`` per cell-year (half-even rounded recurrence)."""
    return cell_columns(_inputs(spark, root).cohorts(), "lx")


def decrements(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Healthy lives and their exits per cell-year; stores the cohort stage ``prem_src5``."""
    inputs = _inputs(spark, root).by_set()
    stage = PriceStore(warehouse or Warehouse(spark)).cohorts.write(inputs.cohorts(), inputs.partitions).publish()
    return cell_columns(stage, "lx_d", "dx_d", "dx_ci")


def commutation(spark: SparkSession, root: str) -> DataFrame:
    """Discounted deaths, illnesses and lives per cell-year, stored to 12 places."""
    cols = ("cx", "cx_", "ci_cx", "ci_cx_", "dx", "dx_d_")
    df = _inputs(spark, root).discounted()
    return df.select(*CELL_KEY, "policy_year", *[F.col(c).cast(D12).alias(c) for c in cols])


def expense_loading(spark: SparkSession, root: str) -> DataFrame:
    """Expense loading of each policy year by payment term."""
    inp = _inputs(spark, root)
    return cell_columns(rates.expense_loading(inp.years(), inp.expenses), "expense")


def benefit_factors(spark: SparkSession, root: str) -> DataFrame:
    """Per-year benefit amounts per unit sum assured."""
    df = factors.benefit_factors(_inputs(spark, root).years())
    return cell_columns(df, "db1", "db2_factor", "db3", "db4")


def care_annuity(spark: SparkSession, root: str) -> DataFrame:
    """Value of remaining care payments per unit of in-force life, per cell-year."""
    df = _inputs(spark, root).annuity_rows()
    return df.select(*CELL_KEY, "policy_year", F.col("db2").cast(D12).alias("db2"))


def premium_waiver(spark: SparkSession, root: str) -> DataFrame:
    """Value of future premiums waived after illness, per cell-year (NULL in the last year)."""
    df = _inputs(spark, root).annuity_rows()
    return df.select(*CELL_KEY, "policy_year", F.col("db5").cast(D12).alias("db5"))


def factor_table(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and overwrite the stored factor table ``prem_src`` for every valid basis."""
    inputs = _inputs(spark, root).by_set()
    return PriceStore(warehouse or Warehouse(spark)).factors.write(inputs.factor_table(), inputs.partitions).publish()


def present_values(spark: SparkSession, root: str) -> DataFrame:
    """The nine discounted sums per cell, from factors rounded as stored."""
    return _inputs(spark, root).present_values()


def level_premium(spark: SparkSession, root: str) -> DataFrame:
    """Level annual premium of every priced cell by the equivalence principle."""
    return _inputs(spark, root).level_premium()


def premium_table(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the factors of every valid basis and the premiums solved from them, ``prem_std``."""
    inputs = _inputs(spark, root).by_set()
    return PriceStore(warehouse or Warehouse(spark)).replace(inputs.factor_table(), inputs.partitions)


def unfundable_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose net premium annuity is not positive."""
    return premium.unfundable_cells(_inputs(spark, root).present_values())


def cell_trace(
    spark: SparkSession,
    root: str,
    basis_id: int = 0,
    age_buy: int = 18,
    sex: str = "M",
    ppp: int = 10,
) -> DataFrame:
    """One cell's factor rows in policy-year order, for spot checks.

    The cell is selected on the inputs (one basis, one cell), so only that cell is priced.
    """
    inp = _inputs(spark, root)
    one = inp.with_basis(inp.basis.where(F.col("basis_id") == F.lit(basis_id)))
    one.cell_filter = (
        (F.col("age_buy") == F.lit(age_buy)) & (F.col("sex") == F.lit(sex)) & (F.col("ppp") == F.lit(ppp))
    )
    one.partitions = 1
    return one.factor_table().orderBy("policy_year")


# ------------------------------------------------------------------ audit
def premium_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Computed premiums against quoted ones, cell by cell."""
    t = Tables(spark, root)
    return audit.premium_reconciliation(_inputs(spark, root).level_premium(), t.prem_std_real)


def reconciliation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Cells priced but not quoted, quotes with no cell, repeated and bad quotes."""
    t = Tables(spark, root)
    return audit.reconciliation_gaps(_inputs(spark, root).cells(), t.prem_std_real)


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per valid basis, how well computed premiums match quotes."""
    inp = _inputs(spark, root)
    t = Tables(spark, root)
    rec = audit.premium_reconciliation(inp.level_premium(), t.prem_std_real)
    gaps = audit.reconciliation_gaps(inp.cells(), t.prem_std_real)
    return audit.reconciliation_summary(inp.bases(), rec, gaps)


def largest_premium_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per basis, the ten cells furthest from their quotes."""
    return audit.largest_premium_gaps(premium_reconciliation(spark, root))


def premium_rate_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Premiums as a rate sheet: one column per payment term."""
    return audit.premium_rate_sheet(_inputs(spark, root).premium_table())


def premium_shape_check(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose premium falls with age or rises with a longer term."""
    return audit.premium_shape_check(_inputs(spark, root).level_premium())


def premium_vs_reference_basis(spark: SparkSession, root: str) -> DataFrame:
    """Every basis's premiums relative to the standard basis 0."""
    pv = _inputs(spark, root).present_values()
    return audit.premium_vs_standard(premium.level_premium(pv, keep=("sa",)))


def implied_interest_rate(spark: SparkSession, root: str) -> DataFrame:
    """The interest rate at which the pricing model reproduces each quoted premium, or why none does."""
    inputs = _inputs(spark, root)
    years = factors.benefit_factors(rates.expense_loading(inputs.cohorts(), inputs.expenses))
    quotes = Tables(spark, root).prem_std_real.select(*CELL_KEY, "prem")
    return implied_rate.implied_interest_rate(quotes, implied_rate.cell_coefficients(years))
