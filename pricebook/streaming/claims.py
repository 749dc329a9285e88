"""Daily claim totals from claims read as a stream in report order, late rows included.

Duplicate claims are recognised across the whole stream by keeping the claims seen so far in
a table (one partition per micro-batch) rather than in streaming state, so late rows months
after their claim date still find their copies and update their day; nothing is dropped by
a watermark. Each micro-batch recomputes the totals of the days it touched from the stored
claims and writes a new snapshot of the totals table (an upsert by day and benefit type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import book
from pricebook.sources.warehouse import Warehouse
from pricebook.streaming.common import StreamState, drain, read_stream

DAY_KEY = ("claim_date", "claim_item")


def _null_safe(left: DataFrame, right: DataFrame, cols, how: str) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    out = left.join(r, cond, how)
    return out if how in ("left_anti", "left_semi") else out.drop(*[f"_r_{c}" for c in cols])


def daily_totals(claims: DataFrame) -> DataFrame:
    """Distinct claims and net amount per claim date and benefit type."""
    return claims.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("claim_mnt").cast("decimal(38,6)").alias("net_amount"),
    )


def _in_years(df: DataFrame, years: list) -> DataFrame:
    """Rows of the stored claims in the given claim years (NULL year included if listed)."""
    known = [y for y in years if y is not None]
    cond = F.col("claim_year").isin(known) if known else F.lit(False)
    if any(y is None for y in years):
        cond = cond | F.col("claim_year").isNull()
    return df.where(cond)


def claim_batch_handler(state: StreamState):
    """The ``foreachBatch`` step: store new claims, then upsert the totals of their days.

    Stored claims are partitioned by claim year and micro-batch id. A micro-batch reads only
    the years it touches (a list bounded by the calendar; claims arrive in report order, so
    a micro-batch spans few years), so its cost follows its own size and the history of those
    years, not the whole stream so far.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        wh, db = state.tables, state.db
        fresh = book.dedupe_claims(book.standardised_claims(batch)).withColumn(
            "claim_year", F.year("claim_date")
        )
        years = [r.claim_year for r in fresh.select("claim_year").distinct().collect()]
        if state.has("claims"):
            seen = _in_years(state.read("claims"), years).where(F.col("epoch") != F.lit(epoch))
            fresh = _null_safe(fresh, seen, book.CLAIM_KEY, "left_anti")
        fresh = wh.materialize(fresh)
        wh.write_partitions(
            fresh.withColumn("epoch", F.lit(epoch).cast("bigint")), db, "claims", ("claim_year", "epoch")
        )
        touched = fresh.select(*DAY_KEY).distinct()
        stored = _in_years(state.read("claims"), years).drop("epoch", "claim_year")
        recomputed = daily_totals(_null_safe(stored, touched, DAY_KEY, "left_semi"))
        if state.has("totals"):
            previous = wh.read_latest(db, "totals", fmt="parquet")
            kept = _null_safe(previous, touched, DAY_KEY, "left_anti")
            recomputed = kept.unionByName(recomputed)
        wh.write_epoch(recomputed, db, "totals", epoch)

    return handle


def claim_stream_daily_totals(
    spark: SparkSession, root: str, warehouse: Warehouse | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Drain the claim stream of ``root`` and return the running daily totals table."""
    state = StreamState(warehouse or Warehouse(spark), "claim_daily_totals", root)
    drain(read_stream(spark, root, "claim_info", files_per_batch), claim_batch_handler(state), state.checkpoint)
    if not state.has("totals"):
        return spark.createDataFrame([], "claim_date date, claim_item string, claims bigint, net_amount decimal(38,6)")
    return state.tables.read_latest(state.db, "totals").select(
        "claim_date", "claim_item", F.col("claims").cast("bigint"), "net_amount"
    )
