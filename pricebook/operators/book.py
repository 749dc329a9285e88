"""Standardised views of the policy book: customers, policies, claims, surrenders, geography.

Each cleaner standardises column by column with built-in expressions, then collapses
repeated rows with one aggregation on the table's key. The aggregations are map-side
combined, so a resend storm or a hot key costs one partial-aggregate row per task, not a
hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.cleaning import (
    clean_birthday,
    clean_claim_item,
    clean_phone,
    clean_province,
    clean_sex,
    clean_text,
    non_null,
    parse_date,
    parse_term,
    parse_timestamp,
)

IN_FORCE = "in_force"
LAPSED = "lapsed"
UNKNOWN = "unknown"


def client_clean(clients: DataFrame) -> DataFrame:
    """One row per non-NULL ``user_id`` with standardised contact and profile fields.

    For each column a user's value is a non-NULL one among its rows; where re-registrations
    disagree (phone, income) any one of them is kept.
    """
    std = clients.where(F.col("user_id").isNotNull()).select(
        "user_id",
        clean_text("name").alias("name"),
        F.upper(F.trim("id_card")).alias("id_card"),
        clean_phone("phone").alias("phone"),
        clean_sex("sex").alias("sex"),
        clean_birthday("birthday").alias("birthday"),
        clean_province("province").alias("province"),
        F.trim("city").alias("city"),
        F.trim("direction").alias("direction"),
        F.col("income").cast("int").alias("income"),
    )
    cols = [c for c in std.columns if c != "user_id"]
    return std.groupBy("user_id").agg(*[non_null(c).alias(c) for c in cols])


def standardised_policies(policies: DataFrame) -> DataFrame:
    """Policy rows with parsed term, timestamps and trimmed product fields (not yet collapsed)."""
    return policies.select(
        "pol_no",
        "user_id",
        parse_term("ppp").alias("ppp"),
        F.col("age_buy").cast("bigint").alias("age_buy"),
        parse_timestamp("buy_datetime").alias("buy_ts"),
        F.trim("insur_code").alias("insur_code"),
        F.trim("insur_name").alias("insur_name"),
        F.col("pol_flag"),
        parse_date("elapse_date").alias("elapse_date"),
    )


def collapse_policies(std: DataFrame) -> DataFrame:
    """One row per policy from standardised rows or earlier collapsed rows.

    ``status`` is ``lapsed`` if any row lapsed (lapse is final), else ``in_force`` if any
    row was in force, else ``unknown``; ``elapse_date`` comes from a lapsed row. Other
    columns take a non-NULL value among the rows. The result does not depend on row order
    or on how rows were batched, so applying it again to its own output changes nothing.
    """
    lapsed = F.col("pol_flag") == 0
    return std.groupBy("pol_no").agg(
        non_null("user_id").alias("user_id"),
        non_null("ppp").alias("ppp"),
        non_null("age_buy").alias("age_buy"),
        non_null("buy_ts").alias("buy_ts"),
        non_null("insur_code").alias("insur_code"),
        non_null("insur_name").alias("insur_name"),
        F.max(lapsed.cast("int")).alias("_lapsed"),
        F.max((F.col("pol_flag") == 1).cast("int")).alias("_in_force"),
        F.min(F.when(lapsed, F.col("elapse_date"))).alias("_lapse_date"),
    ).select(
        "pol_no",
        "user_id",
        "ppp",
        "age_buy",
        "buy_ts",
        "insur_code",
        "insur_name",
        F.when(F.col("_lapsed") == 1, F.lit(LAPSED))
        .when(F.col("_in_force") == 1, F.lit(IN_FORCE))
        .otherwise(F.lit(UNKNOWN))
        .alias("status"),
        F.when(F.col("_lapsed") == 1, F.col("_lapse_date")).alias("elapse_date"),
    )


def policy_clean(policies: DataFrame) -> DataFrame:
    """One row per ``pol_no``: parsed term and dates, trimmed product, collapsed status."""
    return collapse_policies(standardised_policies(policies))


def as_status_rows(clean: DataFrame) -> DataFrame:
    """Collapsed policies in the standardised row layout, so they merge with new rows."""
    flag = (
        F.when(F.col("status") == LAPSED, F.lit(0))
        .when(F.col("status") == IN_FORCE, F.lit(1))
        .cast("smallint")
    )
    return clean.select(
        "pol_no", "user_id", "ppp", "age_buy", "buy_ts", "insur_code", "insur_name",
        flag.alias("pol_flag"), "elapse_date",
    )


# Fields that identify one claim; resent copies agree on all of them.
CLAIM_KEY = ("pol_no", "claim_date", "claim_item", "claim_mnt")


def standardised_claims(claims: DataFrame) -> DataFrame:
    """Claim rows with parsed date, normalised benefit type and typed amount (not deduplicated)."""
    return claims.select(
        "pol_no",
        "user_id",
        "insur_code",
        parse_date("claim_date").alias("claim_date"),
        clean_claim_item("claim_item").alias("claim_item"),
        F.col("claim_mnt").cast("decimal(35,6)").alias("claim_mnt"),
    )


def dedupe_claims(std: DataFrame) -> DataFrame:
    """One row per claim key; other fields take a non-NULL value among the copies."""
    return std.groupBy(*CLAIM_KEY).agg(
        non_null("user_id").alias("user_id"),
        non_null("insur_code").alias("insur_code"),
    ).select("pol_no", "user_id", "insur_code", "claim_date", "claim_item", "claim_mnt")


def claim_clean(claims: DataFrame) -> DataFrame:
    """Standardised claims with resent copies dropped and reversals kept.

    Rows equal in ``pol_no``, ``claim_date``, ``claim_item`` and ``claim_mnt`` after
    standardisation are one claim; its other fields take a non-NULL value among the copies.
    """
    return dedupe_claims(standardised_claims(claims))


def surrender_clean(surrenders: DataFrame) -> DataFrame:
    """One row per surrendered policy with the holding period checked against its dates."""
    std = surrenders.select(
        "pol_no",
        F.to_date(parse_timestamp("buy_datetime")).alias("buy_date"),
        parse_date("elapse_date").alias("elapse_date"),
        "keep_days",
    )
    one = std.groupBy("pol_no").agg(
        non_null("buy_date").alias("buy_date"),
        non_null("elapse_date").alias("elapse_date"),
        non_null("keep_days").alias("keep_days"),
    )
    days = F.datediff("elapse_date", "buy_date")
    return one.select(
        "pol_no",
        "buy_date",
        "elapse_date",
        F.col("keep_days").cast("smallint").alias("keep_days"),
        days.alias("days_held"),
        (F.col("keep_days").cast("int") == days).alias("consistent"),
    )


def area_clean(area: DataFrame) -> DataFrame:
    """One row per ``id``; names trimmed, city and direction in title case.

    Repeated ids must agree after standardisation; a conflict fails the job with the id.
    """
    std = area.select(
        F.col("id").cast("smallint").alias("id"),
        clean_province("province").alias("province"),
        F.initcap(F.trim("city")).alias("city"),
        F.initcap(F.trim("direction")).alias("direction"),
    )
    per_id = std.groupBy("id").agg(
        F.count_distinct(
            F.struct(
                F.coalesce("province", F.lit("\u0000")),
                F.coalesce("city", F.lit("\u0000")),
                F.coalesce("direction", F.lit("\u0000")),
            )
        ).alias("_variants"),
        non_null("province").alias("province"),
        non_null("city").alias("city"),
        non_null("direction").alias("direction"),
    )
    # A filter, so that the check runs whichever columns a caller selects.
    agree = F.when(
        F.col("_variants") > 1,
        F.raise_error(F.concat(F.lit("area id with conflicting rows: "), F.col("id").cast("string"))).cast("boolean"),
    ).otherwise(F.lit(True))
    return per_id.where(agree).select("id", "province", "city", "direction")
