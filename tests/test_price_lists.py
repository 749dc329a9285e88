"""Price lists: a policy pays by the list in force on its day of sale, whatever is published later."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pricebook.plans import price_lists


def test_policies_keep_their_price_list(spark, warehouse):
    prices = spark.createDataFrame([(30, "F", 10, 100.0, 10000.0)], "age_buy smallint, sex string, ppp smallint, prem double, sa double")

    def publish(year, factor):
        price_lists.publish_prices(warehouse, prices.withColumn("prem", F.col("prem") * factor), year, datetime.date(year, 1, 1))

    policies = spark.createDataFrame(
        [("early", "u", 30, 10, "2019-12-31"), ("first", "u", 30, 10, "2020-01-01"), ("late", "u", 30, 10, "2023-05-05"),
         ("age", "u", 31, 10, "2020-06-01"), ("unknown", "u", 30, 10, None), ("small", "u", 30, 10, "2020-02-02")],
        "pol_no string, user_id string, age_buy bigint, ppp int, buy string",
    ).withColumn("buy_ts", F.col("buy").cast("timestamp"))
    clients = spark.createDataFrame([("u", "F")], "user_id string, sex string")
    covers = spark.createDataFrame(
        [(p, 20000.0) for p in ("early", "first", "late", "age", "unknown")] * 2 + [("small", 0.0)], "pol_no string, sa double"
    )

    def looked_up():
        found = price_lists.premium_at_sale(warehouse, policies, clients, covers).collect()
        return {r.pol_no: (r.version, r.annual_prem) for r in found}

    publish(2020, 1)
    first = looked_up()
    assert first == {
        "early": (None, None), "first": (2020, 200.0), "late": (2020, 200.0), "age": (2020, None),
        "unknown": (None, None), "small": (2020, None),
    }
    publish(2022, 2)
    assert looked_up() == {**first, "late": (2022, 400.0)}
    with pytest.raises(Exception, match="broken"):
        price_lists.publish_prices(
            warehouse, prices.withColumn("prem", F.raise_error(F.lit("broken")).cast("double")), 2023, datetime.date(2023, 1, 1)
        )
    assert looked_up()["late"] == (2022, 400.0)
