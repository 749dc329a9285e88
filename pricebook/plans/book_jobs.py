"""Policy-book jobs over a folder of input tables: each takes ``(spark, root)``.

They clean the business tables (customers, policies, claims, surrenders, geography), check
them, and report sales, persistency, claims and experience against the pricing basis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import book, event_properties, experience, portfolio, sales_levels, sketches, timeline
from pricebook.operators.audit import STANDARD_BASIS
from pricebook.operators.premium import level_premium
from pricebook.plans.pricing import PricingInputs
from pricebook.sources.tables import Tables
from pricebook.sources.warehouse import Warehouse


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ----------------------------------------------------------------- cleaning
def client_clean(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Cleaned customer dimension, one row per user, stored as ``dw.client_clean``."""
    wh = warehouse or Warehouse(spark)
    return wh.write(book.client_clean(_t(spark, root).policy_client), wh.warehouse_db, "client_clean", fmt="parquet")


def policy_clean(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Cleaned policies, one row per ``pol_no``, stored as ``dw.policy_clean``."""
    wh = warehouse or Warehouse(spark)
    return wh.write(book.policy_clean(_t(spark, root).policy_benefit), wh.warehouse_db, "policy_clean", fmt="parquet")


def claim_clean(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Cleaned claims with resends dropped, stored as ``dw.claim_clean``."""
    wh = warehouse or Warehouse(spark)
    return wh.write(book.claim_clean(_t(spark, root).claim_info), wh.warehouse_db, "claim_clean", fmt="parquet")


def surrender_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned surrenders, one row per policy, holding period checked."""
    return book.surrender_clean(_t(spark, root).policy_surrender)


def area_clean(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated geography; conflicting repeated ids fail the job."""
    return book.area_clean(_t(spark, root).area)


# ------------------------------------------------------------------ checks
def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose policy or customer reference points nowhere, per check."""
    t = _t(spark, root)
    return portfolio.referential_integrity(
        t.policy_client, t.policy_benefit, t.claim_info, t.policy_surrender
    )


def issue_age_check(spark: SparkSession, root: str) -> DataFrame:
    """Policies whose issue age disagrees with birthday and sale date."""
    t = _t(spark, root)
    return portfolio.issue_age_check(book.policy_clean(t.policy_benefit), book.client_clean(t.policy_client))


def shared_identity_cards(spark: SparkSession, root: str) -> DataFrame:
    """Identity cards held by more than one user id."""
    return portfolio.shared_identity_cards(_t(spark, root).policy_client)


def unpriceable_policies(spark: SparkSession, root: str) -> DataFrame:
    """Policies that match no pricing cell, with the reason."""
    t = _t(spark, root)
    return portfolio.unpriceable_policies(book.policy_clean(t.policy_benefit), book.client_clean(t.policy_client))


# ------------------------------------------------------------ premium book
def _standard_premiums(spark: SparkSession, root: str) -> DataFrame:
    """Level premiums of the standard basis only (274 cells), with its sum assured."""
    inp = PricingInputs.from_folder(spark, root)
    one = inp.with_basis(inp.basis.where(F.col("basis_id") == STANDARD_BASIS))
    return level_premium(one.present_values(), keep=("sa",))


def _priced_book(spark: SparkSession, root: str, *client_columns: str) -> DataFrame:
    t = _t(spark, root)
    clients = book.client_clean(t.policy_client)
    return portfolio.policy_premiums(
        book.policy_clean(t.policy_benefit), clients, _standard_premiums(spark, root), client_columns,
        counted=t.policy_benefit.select("user_id"),
    )


def policy_premium_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every policy with the standard basis's annual premium for its cell (NULL if none)."""
    priced = _priced_book(spark, root)
    return priced.select("pol_no", "user_id", "age_buy", "sex", "ppp", "annual_prem")


def new_business_by_province_year(spark: SparkSession, root: str) -> DataFrame:
    """Policies sold and annual premium by province and sale year."""
    return portfolio.new_business_by_province_year(_priced_book(spark, root, "province"))


def loss_ratio_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Claims paid against premiums earned, per product and calendar year."""
    priced = _priced_book(spark, root)
    claims = book.claim_clean(_t(spark, root).claim_info)
    return experience.loss_ratio_by_product(priced, claims)


# --------------------------------------------------------------- analytics
def new_business_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales count by product and payment term."""
    return portfolio.new_business_monthly(book.policy_clean(_t(spark, root).policy_benefit))


def in_force_at_year_end(spark: SparkSession, root: str) -> DataFrame:
    """Policies in force at each year end 2012-2024 by product."""
    return portfolio.in_force_at_year_end(book.policy_clean(_t(spark, root).policy_benefit))


def lapse_rate_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Two-year lapse rate by sale year and payment term."""
    return portfolio.lapse_rate_by_cohort(book.policy_clean(_t(spark, root).policy_benefit))


def persistency_by_policy_year(spark: SparkSession, root: str) -> DataFrame:
    """Policies exposed and lapsing in each policy year."""
    return portfolio.persistency_by_policy_year(book.policy_clean(_t(spark, root).policy_benefit))


def surrender_profile(spark: SparkSession, root: str) -> DataFrame:
    """Holding-period profile of surrenders by product and payment term."""
    t = _t(spark, root)
    return portfolio.surrender_profile(
        book.surrender_clean(t.policy_surrender), book.policy_clean(t.policy_benefit)
    )


def claims_by_item_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly claim counts, reversals and net amounts by benefit type."""
    return portfolio.claims_by_item_month(book.claim_clean(_t(spark, root).claim_info))


def client_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per customer."""
    t = _t(spark, root)
    return portfolio.client_portfolio(
        book.client_clean(t.policy_client),
        book.policy_clean(t.policy_benefit),
        book.claim_clean(t.claim_info),
        book.surrender_clean(t.policy_surrender),
    )


def top_claim_clients(spark: SparkSession, root: str) -> DataFrame:
    """The 100 customers with the largest net claims."""
    return portfolio.top_claim_clients(client_portfolio(spark, root))


def expected_benefit_outgo(spark: SparkSession, root: str) -> DataFrame:
    """Expected next-year benefit payments of the in-force book under the standard basis."""
    t = _t(spark, root)
    return experience.expected_benefit_outgo(
        book.policy_clean(t.policy_benefit),
        book.client_clean(t.policy_client),
        t.pricing_basis,
        t.mort_10_13,
        t.dd_table,
    )


def mortality_experience_study(spark: SparkSession, root: str) -> DataFrame:
    """Actual against expected deaths by attained age and sex."""
    t = _t(spark, root)
    return experience.experience_study(
        book.policy_clean(t.policy_benefit),
        book.client_clean(t.policy_client),
        book.claim_clean(t.claim_info),
        experience.mortality_rates(t.mort_10_13),
        "death",
    )


def illness_experience_study(spark: SparkSession, root: str) -> DataFrame:
    """Actual against expected critical-illness claims by attained age and sex."""
    t = _t(spark, root)
    return experience.experience_study(
        book.policy_clean(t.policy_benefit),
        book.client_clean(t.policy_client),
        book.claim_clean(t.claim_info),
        experience.illness_rates(t.dd_table),
        "disability",
    )


# ----------------------------------------------------- customers over time
def claim_review_file(spark: SparkSession, root: str) -> DataFrame:
    """Every claim with the customer's last purchase, cover in force that day and recent claims."""
    t = _t(spark, root)
    return timeline.claim_review_file(book.policy_clean(t.policy_benefit), t.policy_cover, book.claim_clean(t.claim_info))


def customer_cover_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a customer, once insured, had no policy in force."""
    return timeline.customer_cover_gaps(book.policy_clean(_t(spark, root).policy_benefit))


def new_business_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Policies and distinct customers by province, product and sale year, with all subtotals."""
    t = _t(spark, root)
    return sales_levels.new_business_subtotals(book.policy_clean(t.policy_benefit), book.client_clean(t.policy_client))


def event_property_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which JSON properties each type of event carries, of what type, and how much is unreadable."""
    return event_properties.event_property_profile(_t(spark, root).events)


# ---------------------------------------------------------------- sketches
def approx_clients_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers holding policies, per province."""
    t = _t(spark, root)
    holders = t.policy_benefit.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    with_prov = portfolio.with_client(holders, book.client_clean(t.policy_client), "province")
    return sketches.approx_distinct_by(with_prov, "province", "user_id")


def claim_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive claim amounts by type."""
    claims = book.claim_clean(_t(spark, root).claim_info).where(F.col("claim_mnt") > 0)
    return sketches.approx_quantiles(claims, "claim_item", "claim_mnt")


def heavy_policy_owners(spark: SparkSession, root: str) -> DataFrame:
    """Customers owning more than 0.1% of all policies, found with bounded per-task summaries."""
    return sketches.heavy_hitters(_t(spark, root).policy_benefit, "user_id", share=0.001)
