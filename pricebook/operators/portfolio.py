"""Analytics over the cleaned policy book: sales, persistency, claims and customer summaries.

Counts over time use difference arrays instead of exploding every policy into every year:
each policy contributes a +1 where it enters and a -1 where it leaves, those events are
pre-aggregated per (group, year), and a running sum over the short calendar axis turns them
into in-force counts. The work per policy is constant, whatever the length of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.cleaning import age_in_years, completed_years
from pricebook.operators.book import IN_FORCE, LAPSED
from pricebook.operators.grid import MAX_PAYMENT_END_AGE, MIN_ISSUE_AGE, PAYMENT_TERMS
from pricebook.operators.joins import join_null_safe, skew_safe_lookup

# Calendar years reported by the in-force census, and the end of claim observation.
FIRST_SALES_YEAR = 2012
LAST_CENSUS_YEAR = 2024
OBSERVATION_END = "2025-06-30"
EARLY_LAPSE_DAYS = 730
LAST_FULL_COHORT_YEAR = 2022
VALUATION_DATE = "2024-12-31"


def _buy_date():
    return F.to_date("buy_ts")


def priceable(ppp, sex, age_buy):
    """True when a policy falls in a pricing cell: a priced term, sex M or F, an eligible age."""
    return (
        ppp.isin(*PAYMENT_TERMS)
        & sex.isin("M", "F")
        & (age_buy >= MIN_ISSUE_AGE)
        & (age_buy <= F.lit(MAX_PAYMENT_END_AGE) - ppp)
    )


def unpriceable_reason(ppp, sex, age_buy):
    """The first of ``term``, ``sex`` and ``age`` that keeps a policy out of every cell."""
    term_ok = F.coalesce(ppp.isin(*PAYMENT_TERMS), F.lit(False))
    sex_ok = F.coalesce(sex.isin("M", "F"), F.lit(False))
    age_ok = F.coalesce(
        (age_buy >= MIN_ISSUE_AGE) & (age_buy <= F.lit(MAX_PAYMENT_END_AGE) - ppp), F.lit(False)
    )
    return (
        F.when(~term_ok, F.lit("term"))
        .when(~sex_ok, F.lit("sex"))
        .when(~age_ok, F.lit("age"))
    )


def with_client(policies: DataFrame, clients: DataFrame, *columns: str, counted: DataFrame | None = None) -> DataFrame:
    """Attach client columns to policies by ``user_id``, spreading hot accounts.

    A group account can hold a large share of all policies; they are spread over several tasks, each with a
    copy of its client row. Large accounts are found in ``counted``, by default in the policies themselves.
    """
    dim = clients.select("user_id", *columns)
    return skew_safe_lookup(policies, dim, "user_id", how="left", counted=counted)


def policy_premiums(
    policies: DataFrame, clients: DataFrame, premiums: DataFrame, client_columns: tuple[str, ...] = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Every policy with the sex of its user and the annual premium of its pricing cell.

    ``premiums`` holds one basis's cells (``age_buy, sex, ppp, prem, sa``); the annual
    premium is scaled from that basis's sum assured to the policy's 10,000. Unpriceable
    policies get a NULL premium. ``client_columns`` names more client columns to attach in
    the same lookup; ``counted`` is passed on to it.
    """
    # One row per (age_buy, sex, ppp): at most the pricing grid's cells, whatever the input.
    cells = F.broadcast(
        premiums.select(
            F.col("age_buy").cast("bigint").alias("age_buy"),
            F.col("sex"),
            F.col("ppp").cast("int").alias("ppp"),
            (F.col("prem") * F.lit(10000.0) / F.col("sa").cast("double")).alias("annual_prem"),
        ).dropDuplicates(["age_buy", "sex", "ppp"])
    )
    with_sex = with_client(policies, clients, "sex", *client_columns, counted=counted)
    return with_sex.join(cells, ["age_buy", "sex", "ppp"], "left")


def new_business_by_province_year(priced: DataFrame) -> DataFrame:
    """Policies sold and their annual premium by customer province and sale year.

    ``priced`` is :func:`policy_premiums` with the client's ``province`` attached.
    """
    return (
        priced.where(F.col("buy_ts").isNotNull())
        .groupBy("province", F.year("buy_ts").alias("sale_year"))
        .agg(
            F.count(F.lit(1)).alias("policies"),
            F.sum("annual_prem").alias("premium"),
            F.count(F.when(F.col("annual_prem").isNull(), True)).alias("unpriced"),
        )
    )


def new_business_monthly(policies: DataFrame) -> DataFrame:
    """Monthly sales count by product and payment term."""
    return (
        policies.where(F.col("buy_ts").isNotNull())
        .groupBy(
            F.trunc(_buy_date(), "month").alias("month"),
            "insur_code",
            F.col("ppp").cast("int").alias("ppp"),
        )
        .agg(F.count(F.lit(1)).alias("policies"))
    )


def in_force_at_year_end(
    policies: DataFrame, first: int = FIRST_SALES_YEAR, last: int = LAST_CENSUS_YEAR
) -> DataFrame:
    """Policies in force on 31 December of each year, by product; zero counts included.

    A policy counts from the year of its sale through the year before its lapse. Lapsed
    policies without a lapse date, unknown statuses and unknown sale dates are left out.
    """
    usable = policies.where(
        F.col("buy_ts").isNotNull()
        & ((F.col("status") == IN_FORCE) | ((F.col("status") == LAPSED) & F.col("elapse_date").isNotNull()))
    )
    enter = F.greatest(F.year("buy_ts"), F.lit(first))
    leave = F.when(F.col("status") == LAPSED, F.year("elapse_date")).otherwise(F.lit(last + 1))
    leave = F.least(leave, F.lit(last + 1))
    spans = usable.select("insur_code", enter.alias("enter"), leave.alias("leave")).where(
        F.col("enter") < F.col("leave")
    )
    events = (
        spans.select("insur_code", F.col("enter").alias("year_end"), F.lit(1).alias("d"))
        .unionByName(spans.select("insur_code", F.col("leave").alias("year_end"), F.lit(-1).alias("d")))
        .groupBy("insur_code", "year_end")
        .agg(F.sum("d").alias("d"))
    )
    grid_ = policies.select("insur_code").distinct().withColumn(
        "year_end", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    w = Window.partitionBy("insur_code").orderBy("year_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        join_null_safe(grid_, events, ["insur_code", "year_end"], "left")
        .withColumn("in_force", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint"))
        .select(F.col("year_end").cast("int"), "insur_code", "in_force")
    )


def lapse_rate_by_cohort(policies: DataFrame, last_cohort: int = LAST_FULL_COHORT_YEAR) -> DataFrame:
    """Share of each sale year's policies that lapse within two years, by payment term."""
    usable = policies.where(
        (F.col("status") != "unknown")
        & F.col("buy_ts").isNotNull()
        & (F.year("buy_ts") <= last_cohort)
    )
    days = F.datediff("elapse_date", _buy_date())
    early = (F.col("status") == LAPSED) & (days >= 0) & (days <= EARLY_LAPSE_DAYS)
    return (
        usable.groupBy(F.year("buy_ts").alias("sale_year"), F.col("ppp").cast("int").alias("ppp"))
        .agg(
            F.count(F.lit(1)).alias("policies"),
            F.count(F.when(early, True)).alias("early_lapses"),
        )
        .withColumn("rate", F.col("early_lapses") / F.col("policies"))
    )


def persistency_by_policy_year(policies: DataFrame, end: str = OBSERVATION_END) -> DataFrame:
    """Policies exposed and lapsing in each policy year, observed up to ``end``.

    Policy year k runs from the (k-1)-th to the k-th anniversary of the sale. A policy is
    exposed in year k if that year started by ``end`` and it had not lapsed before; it lapses
    in the year its lapse date falls in.
    """
    usable = policies.where(
        F.col("buy_ts").isNotNull()
        & ((F.col("status") == IN_FORCE) | ((F.col("status") == LAPSED) & F.col("elapse_date").isNotNull()))
    )
    buy = _buy_date()
    started = completed_years(buy, F.lit(end).cast("date")) + 1
    lapse_year = F.when(
        F.col("status") == LAPSED,
        F.when(F.col("elapse_date") >= buy, completed_years(buy, "elapse_date") + 1).otherwise(F.lit(0)),
    )
    spans = usable.select(
        started.alias("started"), lapse_year.alias("lapse_year")
    ).select(
        F.when(F.col("lapse_year").isNull(), F.col("started"))
        .otherwise(F.least("started", "lapse_year"))
        .alias("last_exposed"),
        F.when(
            F.col("lapse_year").isNotNull() & (F.col("lapse_year") >= 1)
            & (F.col("lapse_year") <= F.col("started")),
            F.col("lapse_year"),
        ).alias("lapsed_in"),
    ).where(F.col("last_exposed") >= 1)
    leaving = spans.groupBy(F.col("last_exposed").alias("policy_year")).agg(
        F.count(F.lit(1)).alias("_leave")
    )
    lapses = spans.where(F.col("lapsed_in").isNotNull()).groupBy(
        F.col("lapsed_in").alias("policy_year")
    ).agg(F.count(F.lit(1)).alias("lapsed"))
    # Exposed in year k = policies whose last exposed year is k or later: a suffix sum over every
    # year up to the last one, also those in which no policy leaves, on aggregated rows only.
    axis = leaving.agg(F.max("policy_year").alias("_last")).where(F.col("_last").isNotNull()).select(
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_last").cast("bigint"))).alias("policy_year")
    )
    w = Window.orderBy(F.col("policy_year").desc()).rowsBetween(Window.unboundedPreceding, 0)
    exposed = axis.join(leaving, "policy_year", "left").withColumn("exposed", F.sum("_leave").over(w))
    years = exposed.join(lapses, "policy_year", "full_outer")
    return (
        years.select(
            F.col("policy_year").cast("int"),
            F.coalesce("exposed", F.lit(0)).cast("bigint").alias("exposed"),
            F.coalesce("lapsed", F.lit(0)).cast("bigint").alias("lapsed"),
        )
        .where(F.col("exposed") > 0)
        .withColumn("rate", F.col("lapsed") / F.col("exposed"))
    )


def surrender_profile(surrenders: DataFrame, policies: DataFrame) -> DataFrame:
    """Holding-period profile of surrendered policies by product and payment term."""
    joined = surrenders.join(policies.select("pol_no", "insur_code", "ppp"), "pol_no")
    return joined.groupBy("insur_code", F.col("ppp").cast("int").alias("ppp")).agg(
        F.count(F.lit(1)).alias("surrenders"),
        F.avg("days_held").alias("avg_days"),
        F.count(F.when(F.col("days_held") <= 365, True)).alias("within_year"),
        F.max("days_held").cast("int").alias("max_days"),
    )


def claims_by_item_month(claims: DataFrame) -> DataFrame:
    """Monthly claim counts, reversals and net amounts by benefit type."""
    return claims.groupBy(
        F.trunc("claim_date", "month").alias("month"), "claim_item"
    ).agg(
        F.count(F.when(F.col("claim_mnt") > 0, True)).alias("claims"),
        F.count(F.when(F.col("claim_mnt") < 0, True)).alias("reversals"),
        F.sum("claim_mnt").cast("decimal(38,6)").alias("net_amount"),
    )


def client_portfolio(
    clients: DataFrame, policies: DataFrame, claims: DataFrame, surrenders: DataFrame
) -> DataFrame:
    """One row per customer: policies held, in force, lapsed, claims, net claims, surrenders.

    Claims and surrenders join their policy by ``pol_no``, which all three are grouped by already. The
    policies are then aggregated to one row per user before they meet the client table, so the group
    account costs one partial-aggregate row per task rather than a hot join key.
    """
    per_policy_claims = claims.groupBy("pol_no").agg(
        F.count(F.lit(1)).alias("_claims"), F.sum("claim_mnt").alias("_net")
    )
    per_policy_surrenders = surrenders.groupBy("pol_no").agg(F.count(F.lit(1)).alias("_surrenders"))
    held = (
        policies.select("pol_no", "user_id", "status")
        .join(per_policy_claims, "pol_no", "left")
        .join(per_policy_surrenders, "pol_no", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("policies"),
            F.count(F.when(F.col("status") == IN_FORCE, True)).alias("in_force"),
            F.count(F.when(F.col("status") == LAPSED, True)).alias("lapsed"),
            F.sum("_claims").alias("claims"),
            F.sum("_net").alias("net_claims"),
            F.sum("_surrenders").alias("surrenders"),
        )
    )
    return (
        clients.select("user_id")
        .join(held, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
            F.coalesce("in_force", F.lit(0)).cast("bigint").alias("in_force"),
            F.coalesce("lapsed", F.lit(0)).cast("bigint").alias("lapsed"),
            F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
            F.coalesce("net_claims", F.lit(0)).cast("decimal(38,6)").alias("net_claims"),
            F.coalesce("surrenders", F.lit(0)).cast("bigint").alias("surrenders"),
        )
    )


def top_claim_clients(portfolio: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by net claim amount, ties by ``user_id``; ranked 1..top.

    ``orderBy(...).limit`` plans a per-task top-k followed by one small merge.
    """
    best = portfolio.orderBy(F.col("net_claims").desc(), F.col("user_id").asc()).limit(top)
    w = Window.orderBy(F.col("net_claims").desc(), F.col("user_id").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "net_claims", "claims"
    )


def issue_age_check(policies: DataFrame, clients: DataFrame) -> DataFrame:
    """Policies whose declared issue age differs from the age given by birthday and sale date."""
    joined = with_client(policies.select("pol_no", "user_id", "age_buy", "buy_ts"), clients, "birthday")
    computed = age_in_years("birthday", _buy_date())
    return joined.select(
        "pol_no", "user_id", "age_buy", computed.alias("computed_age")
    ).where(
        F.col("age_buy").isNotNull()
        & F.col("computed_age").isNotNull()
        & (F.col("age_buy") != F.col("computed_age"))
    )


def shared_identity_cards(clients_raw: DataFrame) -> DataFrame:
    """Identity-card numbers held by two or more user ids, with the sorted ids.

    Pairs are made distinct first, so a card's list holds each user once.
    """
    pairs = (
        clients_raw.select(F.upper(F.trim("id_card")).alias("id_card"), "user_id")
        .where(F.col("id_card").isNotNull() & F.col("user_id").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("id_card")
        .agg(F.sort_array(F.collect_list("user_id")).alias("users"))
        .withColumn("n_users", F.size("users").cast("bigint"))
        .where(F.col("n_users") >= 2)
    )


def unpriceable_policies(policies: DataFrame, clients: DataFrame) -> DataFrame:
    """Policies outside every pricing cell, with the first failing reason."""
    joined = with_client(policies.select("pol_no", "user_id", "ppp", "age_buy"), clients, "sex")
    reason = unpriceable_reason(F.col("ppp"), F.col("sex"), F.col("age_buy"))
    return joined.select("pol_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def referential_integrity(
    clients_raw: DataFrame, policies_raw: DataFrame, claims_raw: DataFrame, surrenders_raw: DataFrame
) -> DataFrame:
    """Row counts of references that point nowhere, per check and issue (zeros included).

    Each fact table is first reduced to one row per reference value with its row count, so
    the anti-joins compare distinct keys and a hot key weighs one row.
    """
    users = clients_raw.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    pols = policies_raw.select("pol_no").distinct()

    def orphan_counts(facts: DataFrame, ref: str, target: DataFrame, name: str) -> DataFrame:
        per_key = facts.groupBy(ref).agg(F.count(F.lit(1)).alias("n"))
        tagged = per_key.join(target.withColumn("_found", F.lit(True)), ref, "left")
        return tagged.agg(
            F.sum(F.when(F.col(ref).isNull(), F.col("n")).otherwise(0)).alias("null_ref"),
            F.sum(F.when(F.col(ref).isNotNull() & F.col("_found").isNull(), F.col("n")).otherwise(0)).alias("orphan"),
        ).select(
            F.explode(
                F.array(
                    F.struct(F.lit(name).alias("check_name"), F.lit("orphan").alias("issue"), F.col("orphan").alias("rows")),
                    F.struct(F.lit(name).alias("check_name"), F.lit("null_ref").alias("issue"), F.col("null_ref").alias("rows")),
                )
            ).alias("r")
        ).select("r.*")

    policy_users = policies_raw.select("pol_no", F.col("user_id").alias("_owner")).where(
        F.col("_owner").isNotNull()
    ).distinct()
    claim_pairs = claims_raw.groupBy("pol_no", "user_id").agg(F.count(F.lit(1)).alias("n"))
    owner_match = claim_pairs.join(policy_users, "pol_no", "left").groupBy("pol_no", "user_id", "n").agg(
        F.max((F.col("_owner") == F.col("user_id")).cast("int")).alias("_same")
    )
    mismatch = owner_match.agg(
        F.sum(F.when(F.col("user_id").isNull(), F.col("n")).otherwise(0)).alias("null_ref"),
        F.sum(F.when(F.col("user_id").isNotNull() & (F.col("_same") == 0), F.col("n")).otherwise(0)).alias("mismatch"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("claim_user_matches_policy").alias("check_name"), F.lit("mismatch").alias("issue"), F.col("mismatch").alias("rows")),
                F.struct(F.lit("claim_user_matches_policy").alias("check_name"), F.lit("null_ref").alias("issue"), F.col("null_ref").alias("rows")),
            )
        ).alias("r")
    ).select("r.*")

    lapsed_pols = policies_raw.where(F.col("pol_flag") == 0).select("pol_no").distinct()
    surrender_keys = surrenders_raw.groupBy("pol_no").agg(F.count(F.lit(1)).alias("n"))
    never_lapsed = (
        surrender_keys.join(pols.withColumn("_known", F.lit(True)), "pol_no", "left")
        .join(lapsed_pols.withColumn("_lapsed", F.lit(True)), "pol_no", "left")
        .agg(
            F.sum(
                F.when(F.col("pol_no").isNotNull() & F.col("_known") & F.col("_lapsed").isNull(), F.col("n")).otherwise(0)
            ).alias("not_lapsed"),
            F.sum(F.when(F.col("pol_no").isNull(), F.col("n")).otherwise(0)).alias("null_ref"),
        )
        .select(
            F.lit("surrender_of_lapsed_policy").alias("check_name"),
            F.expr("stack(2, 'not_lapsed', not_lapsed, 'null_ref', null_ref) AS (issue, rows)"),
        )
    )
    return (
        orphan_counts(policies_raw, "user_id", users, "policy_user_exists")
        .unionByName(orphan_counts(claims_raw, "pol_no", pols, "claim_policy_exists"))
        .unionByName(orphan_counts(surrenders_raw, "pol_no", pols, "surrender_policy_exists"))
        .unionByName(mismatch)
        .unionByName(never_lapsed)
        .select("check_name", "issue", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )


def in_force_on(policies: DataFrame, day: str) -> DataFrame:
    """Policies in force on ``day``: sold by then and not lapsed on or before it."""
    d = F.lit(day).cast("date")
    return policies.where(
        F.col("buy_ts").isNotNull()
        & (_buy_date() <= d)
        & (
            (F.col("status") == IN_FORCE)
            | ((F.col("status") == LAPSED) & F.col("elapse_date").isNotNull() & (F.col("elapse_date") > d))
        )
    )
