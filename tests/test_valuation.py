"""Valuation, sensitivity and model jobs checked by laws, round trips and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F
from pricebook.plans import valuation_jobs
from pricebook.schemas import CELL_KEY, WAREHOUSE_SCHEMAS
from pricebook.sources.warehouse import Warehouse


def _by_cell(df, col):
    return {tuple(r[c] for c in CELL_KEY): r[col] for r in df.collect()}


def test_shocks_move_premiums_the_expected_way(spark, small):
    rows = valuation_jobs.shocked_basis_pricing(spark, small).collect()
    by = {}
    for r in rows:
        by.setdefault(r.scenario, {})[(r.age_buy, r.sex, r.ppp)] = r.change
    assert set(by) == {"base", "rate_down", "rate_up", "mort_up", "care_up"}
    assert all(v == 0 for v in by["base"].values())
    assert all(v > 0 for v in by["rate_down"].values())
    assert all(v < 0 for v in by["rate_up"].values())
    assert all(v > 0 for v in by["care_up"].values())


def test_lapse_model_holdout_auc(spark, medium, warehouse):
    scores = valuation_jobs.lapse_propensity_model(spark, medium, warehouse)
    auc = warehouse.read("dw", "lapse_model_metrics", fmt="parquet").collect()[0].holdout_auc
    assert auc is not None and auc >= 0.60
    bounds = scores.agg(F.min("score").alias("lo"), F.max("score").alias("hi"), F.count("*").alias("n")).collect()[0]
    assert 0.0 <= bounds.lo <= bounds.hi <= 1.0
    assert scores.select("pol_no").distinct().count() == bounds.n


def test_single_product_warehouse_has_the_declared_layouts(spark, small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), warehouse_db="insurance_dw")
    layout = valuation_jobs.warehouse_build(spark, small, wh).collect()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        rows = sorted((r for r in layout if r.table_name == name), key=lambda r: r.position)
        assert [(r.column_name, r.column_type) for r in rows] == [(f.name, f.dataType.simpleString()) for f in schema.fields]
        assert {r.row_count for r in rows} == {274 if name in ("prem_std", "prem_cv") else 19338}
        assert spark.table(f"insurance_dw.{name}").columns == schema.fieldNames()
    ends = spark.table("insurance_dw.rsv_src").where("policy_year = 1").selectExpr("max(abs(rsv2)) start", "min(rsv1) end").first()
    assert ends.start < 1e-6 < ends.end
