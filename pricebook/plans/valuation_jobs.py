"""Sensitivity, valuation and modelling jobs over a folder of input tables: ``(spark, root)``."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import book, book_values, lapse_model, loss_distribution, premium, valuation
from pricebook.plans.pricing import PricingInputs
from pricebook.session import checkpointed
from pricebook.sources.tables import Tables
from pricebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Namespace of the single-product warehouse.
SINGLE_PRODUCT_DB = "insurance_dw"


def _inputs(spark: SparkSession, root: str) -> PricingInputs:
    return PricingInputs.from_folder(spark, root)


def shocked_basis_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Premiums of five shocked copies of the standard basis and their change from base."""
    return valuation.shocked_basis_pricing(_inputs(spark, root))


def _standard_inputs(spark: SparkSession, root: str) -> PricingInputs:
    """Pricing inputs with the standard assumption set alone."""
    inputs = _inputs(spark, root)
    return inputs.with_basis(inputs.basis.where(F.col("basis_id") == valuation.STANDARD_BASIS))


def cash_value_factors(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Cash values per cell-year at each basis's cash-value interest rate, stored as ``cv_src``."""
    wh = warehouse or Warehouse(spark)
    return wh.write(valuation.cash_value_rows(_inputs(spark, root)), wh.warehouse_db, "cv_src")


def cash_value_premium(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Gross premium per cell on the cash-value basis, stored as ``prem_cv``."""
    wh = warehouse or Warehouse(spark)
    return wh.write(valuation.cash_value_premium(_inputs(spark, root)), wh.warehouse_db, "prem_cv")


def cash_value_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Cash-value premiums of the standard basis against the quoted figures."""
    t = Tables(spark, root)
    return valuation.cash_value_reconciliation(
        valuation.cash_value_premium(_inputs(spark, root)), t.prem_cv_real
    )


def reserve_table(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Net-premium and modified reserves per cell-year, stored as ``rsv_src``."""
    wh = warehouse or Warehouse(spark)
    return wh.write(valuation.reserve_rows(_inputs(spark, root)), wh.warehouse_db, "rsv_src")


def warehouse_build(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store all five result tables of the standard set alone, exactly in their declared layouts.

    They get a namespace of their own. Returns the layout as stored: one row per table and column, with the
    table's row count.
    """
    wh = warehouse or Warehouse(spark, warehouse_db=SINGLE_PRODUCT_DB)
    inputs = _standard_inputs(spark, root)
    factors = wh.write(inputs.factor_table().drop("basis_id"), wh.warehouse_db, "prem_src")
    prices = premium.level_premium(premium.present_values(factors.withColumn("basis_id", F.lit(0))))
    tables = {
        "prem_src": factors,
        "prem_std": premium.stored_premiums(prices),
        "cv_src": valuation.cash_value_rows(inputs),
        "prem_cv": valuation.cash_value_premium(inputs),
        "rsv_src": valuation.reserve_rows(inputs),
    }
    layouts = []
    for name, rows in tables.items():
        stored = rows if rows is factors else wh.write(rows.drop("basis_id"), wh.warehouse_db, name)
        columns = F.array(*[
            F.struct(F.lit(i).alias("position"), F.lit(c.lower()).alias("column_name"), F.lit(t).alias("column_type"))
            for i, (c, t) in enumerate(stored.dtypes, start=1)
        ])
        count = stored.agg(F.count(F.lit(1)).alias("row_count"))
        layouts.append(count.select(F.lit(name).alias("table_name"), F.inline(columns), "row_count"))
    return functools.reduce(DataFrame.unionByName, layouts)


def _valued_policies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return book_values.valued_policies(
        book.policy_clean(t.policy_benefit), book.client_clean(t.policy_client), t.policy_cover,
        book.claim_clean(t.claim_info), valuation.reserve_table(_standard_inputs(spark, root)),
    )


def book_reserve_valuation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Reserves of the policies in force at the end of 2024, by product and sale year.

    Stores one row per valued policy as ``policy_reserves`` and the others, with the reason, as
    ``unvalued_policies``.
    """
    wh = warehouse or Warehouse(spark)
    valued = wh.materialize(_valued_policies(spark, root))
    ok = F.col("reason").isNull()
    wh.write(valued.where(ok).drop("reason"), wh.warehouse_db, "policy_reserves", fmt="parquet")
    wh.write(valued.where(~ok).drop("reserve"), wh.warehouse_db, "unvalued_policies", fmt="parquet")
    return book_values.reserves_by_sale_year(valued)


def book_cash_flow_projection(spark: SparkSession, root: str) -> DataFrame:
    """Expected premiums, expenses and benefits of the book in force, per future year and product."""
    factors = _standard_inputs(spark, root).factor_table()
    prices = premium.level_premium(premium.present_values(factors), keep=("sa",))
    return book_values.cash_flows(_valued_policies(spark, root), factors, prices)


def book_loss_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Mean and extreme quantiles of next year's benefit payments of the book in force, in total and per product."""
    factors = _standard_inputs(spark, root).factor_table()
    prices = premium.level_premium(premium.present_values(factors), keep=("sa",))
    classes = loss_distribution.risk_classes(_valued_policies(spark, root), factors, prices)
    return loss_distribution.loss_distribution(checkpointed(classes))


def surrender_values(spark: SparkSession, root: str) -> DataFrame:
    """Cash value due to the customer of each surrendered policy."""
    t = Tables(spark, root)
    return book_values.surrender_values(
        book.surrender_clean(t.policy_surrender), book.policy_clean(t.policy_benefit),
        book.client_clean(t.policy_client), t.policy_cover,
        valuation.cash_value_factors(_standard_inputs(spark, root)),
    )


def new_business_value(spark: SparkSession, root: str) -> DataFrame:
    """New-business margin per cell at the risk discount rate, with the quoted margin."""
    return valuation.new_business_value(_inputs(spark, root), Tables(spark, root).prem_std_real)


def premium_for_target_margin(spark: SparkSession, root: str) -> DataFrame:
    """Premium per cell that gives the default target new-business margin."""
    return valuation.premium_for_target_margin(_inputs(spark, root))


def lapse_propensity_model(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each in-force or lapsed policy's chance of lapsing; store scores and holdout AUC."""
    t = Tables(spark, root)
    clients = book.client_clean(t.policy_client).select("user_id", "income")
    features = lapse_model.lapse_features(book.policy_clean(t.policy_benefit), clients)
    wh = warehouse or Warehouse(spark)
    features = wh.write(features, wh.warehouse_db, "lapse_features", fmt="parquet")
    scores, auc = lapse_model.train_and_score(features)
    log.info("lapse model holdout ROC area: %s", auc)
    metrics = spark.range(1).select(F.lit(auc).cast("double").alias("holdout_auc"))
    wh.write(metrics, wh.warehouse_db, "lapse_model_metrics", fmt="parquet")
    return wh.write(scores, wh.warehouse_db, "lapse_scores", fmt="parquet")
