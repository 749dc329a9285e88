"""Alerts on customers with several claims close together, each raised once, from a stream of claims.

Claims arrive late and out of order, so state is never dropped by age. It stays small all the same:
a customer without an alert has at most two claims in any 30 days, and after the alert only that
fact is kept. Each task first looks at its own rows and passes on no more than the claims that raise
an alert, so a group account with a large share of all claims costs little beyond the scan. Alerts go
to a file sink, which with the checkpoint writes each of them exactly once.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pricebook.operators.book import CLAIM_KEY, standardised_claims
from pricebook.sources.warehouse import Warehouse
from pricebook.streaming.common import StreamState, read_stream

CLAIMS = 3
DAYS = 30
ALERT = "user_id string, first_date date, last_date date"
EPOCH = datetime.date(1970, 1, 1)


def raising_claims(claims: pd.DataFrame) -> pd.DataFrame:
    """Distinct claims (``user_id, claim, day``), reduced to one alert's claims for users that have one."""
    claims = claims.drop_duplicates(["user_id", "claim"]).sort_values(["user_id", "day", "claim"], ignore_index=True)
    users, days = claims["user_id"], claims["day"]
    ends = (users.shift(CLAIMS - 1) == users) & (days - days.shift(CLAIMS - 1) <= DAYS)
    last = ends[ends].groupby(users[ends]).head(1).index
    raised = [row - back for row in last for back in range(CLAIMS)]
    return claims[~users.isin(users[last]) | claims.index.isin(raised)]


def _reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield raising_claims(batch)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    alerted, claims, days = state.get if state.exists else (False, [], [])
    # Most customers have a few claims: plain lists take a fraction of the time that tables would.
    held = dict(zip(claims, days))
    for batch in batches:
        if not alerted:
            held.update(zip(batch["claim"].tolist(), batch["day"].tolist()))
            ordered = sorted(held.values())
            span = next(((a, b) for a, b in zip(ordered, ordered[CLAIMS - 1:]) if b - a <= DAYS), None)
            if span:
                alerted, held = True, {}
                first, last = (EPOCH + datetime.timedelta(days=day) for day in span)
                yield pd.DataFrame({"user_id": [key[0]], "first_date": [first], "last_date": [last]})
    state.update((alerted, list(held), list(held.values())))


def frequent_claim_alerts(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Drain the claim stream of ``root``; one row per customer with three claims within 30 days.

    Copies of a claim count once, reversals and claims without a customer or date not at all.
    """
    state = StreamState(warehouse or Warehouse(spark), "frequent_claims", root)
    alerts = os.path.join(state.home, "alerts")
    claims = standardised_claims(read_stream(spark, root, "claim_info", files_per_batch)).where(
        F.col("user_id").isNotNull() & F.col("claim_date").isNotNull() & (F.col("claim_mnt") > 0)
    ).select("user_id", F.to_json(F.struct(*CLAIM_KEY)).alias("claim"), F.unix_date("claim_date").alias("day"))
    query = (
        claims.mapInPandas(_reduce, claims.schema)
        .groupBy("user_id")
        .applyInPandasWithState(
            _update, ALERT, "alerted boolean, claims array<string>, days array<int>", "append", GroupStateTimeout.NoTimeout
        )
        .writeStream.format("parquet").option("path", alerts).option("checkpointLocation", state.checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(ALERT).parquet(alerts)
