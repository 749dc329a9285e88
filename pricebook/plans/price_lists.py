"""Published price lists: every list stays, and a policy pays by the one in force when it was sold.

A list holds the premiums of one assumption set and applies from its day until a later one does.
Publishing is one versioned write of the warehouse, so a list appears whole or not at all.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.cleaning import non_null
from pricebook.operators.joins import bounded_broadcast
from pricebook.operators.portfolio import with_client
from pricebook.sources.warehouse import Warehouse

TABLE = "price_list"


def publish_prices(warehouse: Warehouse, prices: DataFrame, version: int, valid_from: datetime.date) -> None:
    """Publish ``prices`` (``age_buy, sex, ppp, prem, sa``) as list ``version``, in force from ``valid_from``.

    A list published again replaces the earlier one of the same number.
    """
    rows = prices.select(F.lit(version).alias("version"), "age_buy", "sex", "ppp", "prem", "sa")
    warehouse.write(rows, warehouse.warehouse_db, TABLE, list=version, valid_from=valid_from.isoformat())


def premium_at_sale(warehouse: Warehouse, policies: DataFrame, clients: DataFrame, covers: DataFrame) -> DataFrame:
    """Every cleaned policy with the price list in force on its day of sale and its annual premium.

    The premium is scaled from the list's sum assured to the policy's own. It is NULL without a list, a
    priced cell or a positive sum assured.
    """
    db = warehouse.warehouse_db
    # One entry a list: the driver holds no prices.
    lists = {v["list"]: v for v in warehouse.history(db, TABLE)}
    home = warehouse.path(db, TABLE)
    prices = warehouse.spark.read.format("orc").load([os.path.join(home, v["folder"]) for v in lists.values()])
    known = F.array(*[
        F.struct(F.lit(v["valid_from"]).cast("date").alias("valid_from"), F.lit(n).alias("version")) for n, v in lists.items()
    ])
    in_force = F.array_max(F.filter(known, lambda entry: entry["valid_from"] <= F.to_date("buy_ts")))["version"]
    cells = bounded_broadcast(prices.select(
        "version", F.col("age_buy").cast("bigint"), "sex", F.col("ppp").cast("int"),
        (F.col("prem").cast("double") / F.col("sa").cast("double")).alias("_rate"),
    ))
    sums = covers.groupBy("pol_no").agg(non_null("sa").alias("_sa"))
    insured = policies.select("pol_no", "user_id", "age_buy", "ppp", in_force.alias("version")).join(sums, "pol_no", "left")
    return with_client(insured, clients, "sex").join(cells, ["version", "age_buy", "sex", "ppp"], "left").select(
        "pol_no", "version", F.when(F.col("_sa") > 0, F.col("_rate") * F.col("_sa").cast("double")).alias("annual_prem")
    )
