"""What was true for a customer on a day: last purchase, cover in force, recent claims, gaps in cover.

Purchases, lapses and claims are first summed per customer and day, next to the scan. A customer then has
at most one row per calendar day, however many policies a group account holds, and everything that
looks back in time is one ordered pass over those days: the last purchase is carried forward, cover is
a running sum of policies entering and leaving, and recent claims are summed over a frame measured
in days. No claim is ever compared with policies or other claims one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.cleaning import non_null
from pricebook.operators.book import IN_FORCE, LAPSED

RECENT_DAYS = 90
# End of cover that hasn't ended.
FOREVER = "9999-12-31"
# Rows without a customer or day match nothing; this many values keep them apart in a join.
SPREAD = 64


def covered_spans(policies: DataFrame) -> DataFrame:
    """Policies with the days they cover: ``first_day`` to the day before ``end_day`` (NULL while in force).

    Policies that cover no day, or whose days are unknown, are left out.
    """
    first, end = F.to_date("buy_ts"), F.col("elapse_date")
    in_force = F.col("status") == IN_FORCE
    return policies.where(first.isNotNull() & (in_force | ((F.col("status") == LAPSED) & (end > first)))).select(
        "pol_no", "user_id", first.alias("first_day"), F.when(~in_force, end).alias("end_day")
    )


def claim_review_file(policies: DataFrame, covers: DataFrame, claims: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Every positive claim with its customer's last purchase, cover in force that day and recent claims.

    ``policies`` and ``claims`` are cleaned. A claim's customer is the owner of its policy. Where the
    customer or the claim's date is unknown, the added columns are NULL. ``recent_claims`` counts the
    customer's other claims from ``days`` days before the claim up to its own day.
    """
    sums = covers.groupBy("pol_no").agg(non_null("sa").alias("sa"))
    owned = policies.where(F.col("user_id").isNotNull())
    insured = covered_spans(owned).join(sums, "pol_no", "left")
    sa = F.coalesce("sa", F.lit(0)).cast("decimal(12,2)")
    moves = insured.select(
        "user_id",
        F.explode(F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias("policies"), sa.alias("sa")),
            F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("policies"), (-sa).cast("decimal(12,2)").alias("sa")),
        )).alias("move"),
    ).where(F.col("move.day").isNotNull()).select("user_id", "move.*")
    # The latest purchase of a day; ties take the smallest policy number.
    bought = owned.where(F.col("buy_ts").isNotNull()).groupBy("user_id", F.to_date("buy_ts").alias("day")).agg(
        F.min_by("pol_no", F.struct(-F.unix_micros("buy_ts"), "pol_no")).alias("pol_no")
    )
    positive = claims.where(F.col("claim_mnt") > 0).select("pol_no", "claim_date", "claim_item", "claim_mnt").join(
        policies.select("pol_no", "user_id"), "pol_no", "left"
    )
    known = F.col("user_id").isNotNull() & F.col("claim_date").isNotNull()
    claimed = positive.where(known).groupBy("user_id", F.col("claim_date").alias("day")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_mnt").alias("amount")
    )
    changes = moves.groupBy("user_id", "day").agg(F.sum("policies").alias("policies"), F.sum("sa").alias("sa"))
    daily = (
        changes.unionByName(bought.select("user_id", "day", F.struct("day", "pol_no").alias("purchase")), True)
        .unionByName(claimed, True)
        .groupBy("user_id", "day")
        .agg(*[F.max(c).alias(c) for c in ("policies", "sa", "purchase", "claims", "amount")])
    )
    past = Window.partitionBy("user_id").orderBy(F.unix_date("day"))
    so_far, recent = past.rowsBetween(Window.unboundedPreceding, 0), past.rangeBetween(-days, 0)
    state = daily.select(
        "user_id", F.col("day").alias("claim_date"), F.lit(0).alias("_spread"), F.col("claims").alias("_claims"),
        F.last("purchase", ignorenulls=True).over(so_far).alias("_purchase"),
        F.coalesce(F.sum("policies").over(so_far), F.lit(0)).alias("in_force"),
        F.coalesce(F.sum("sa").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("sum_assured"),
        F.sum("claims").over(recent).alias("_recent"),
        F.sum("amount").over(recent).alias("_recent_amount"),
    ).where(F.col("_claims") > 0)
    spread = F.when(known, F.lit(0)).otherwise(F.pmod(F.hash("pol_no"), F.lit(SPREAD)))
    return positive.withColumn("_spread", spread).join(state, ["user_id", "claim_date", "_spread"], "left").select(
        "pol_no", "claim_date", "claim_item", "claim_mnt",
        F.col("_purchase.pol_no").alias("last_policy"),
        F.datediff("claim_date", "_purchase.day").alias("days_since_purchase"),
        F.col("in_force").cast("bigint").alias("in_force"),
        "sum_assured",
        (F.col("_recent") - 1).cast("bigint").alias("recent_claims"),
        (F.col("_recent_amount") - F.col("claim_mnt")).cast("decimal(38,6)").alias("recent_amount"),
    )


def customer_cover_gaps(policies: DataFrame) -> DataFrame:
    """Every unbroken run of days, after a customer's first covered day, on which no policy covers it.

    ``gap_end`` and ``days`` are NULL if cover never resumes. Overlapping policies are merged by the
    latest end seen so far; a policy that starts on the day another lapses leaves no gap.
    """
    spans = covered_spans(policies.where(F.col("user_id").isNotNull()))
    forever = F.lit(FOREVER).cast("date")
    starts = spans.groupBy("user_id", "first_day").agg(F.max(F.coalesce("end_day", forever)).alias("end_day"))
    by_start = Window.partitionBy("user_id").orderBy("first_day")
    ends = starts.select(
        "user_id",
        F.max("end_day").over(by_start.rowsBetween(Window.unboundedPreceding, 0)).alias("gap_start"),
        F.lead("first_day").over(by_start).alias("_next"),
    )
    open_gap = F.col("_next").isNull() & (F.col("gap_start") < forever)
    return ends.where(open_gap | (F.col("_next") > F.col("gap_start"))).select(
        "user_id", "gap_start", F.date_sub("_next", 1).alias("gap_end"), F.datediff("_next", "gap_start").alias("days")
    )
