"""Approximate aggregates with bounded error: distinct counts, quantiles and heavy hitters.

Distinct counts and quantiles use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna summary behind ``percentile_approx``), which are combined map-side, so a
group holding a third of all rows ships one sketch per task. Heavy hitters use per-task
summaries of bounded size merged in one small shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.session import checkpointed

# Relative standard deviation of the distinct-count sketch (about 1%, well inside 5%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY (0.01% of the group).
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(facts: DataFrame, group: str, value: str) -> DataFrame:
    """Approximate number of distinct non-NULL ``value`` per ``group``."""
    return facts.groupBy(group).agg(
        F.approx_count_distinct(value, rsd=DISTINCT_RSD).cast("bigint").alias("clients")
    )


def approx_quantiles(df: DataFrame, group: str, value: str, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per ``group`` (NULL group kept)."""
    pct = F.percentile_approx(F.col(value).cast("double"), list(qs), QUANTILE_ACCURACY)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), pct.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return out.select(
        group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


# Keys that a task counts before it drops the rarest.
COUNTED_KEYS = 200_000

_SUMMARY = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("floor", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ]
)


def merged_counts(parts: list[pd.Series], limit: int) -> tuple[pd.Series, int]:
    """Sum of key counts, cut to ``limit`` keys at most, and the number taken off every count to cut it.

    The largest count beyond the limit is taken off all keys, so each cut uses up ``limit + 1`` times its
    amount of rows, and all cuts together stay below a ``limit``-th of the rows.
    """
    counts = pd.concat(parts).groupby(level=0, sort=False).sum()
    if len(counts) <= limit:
        return counts, 0
    cut = int(counts.nlargest(limit + 1).iloc[-1])
    return counts[counts > cut] - cut, cut


def _partition_summary(capacity: int, limit: int = COUNTED_KEYS):
    """Per-task summary: the ``capacity`` most frequent keys with counts, exact for up to ``limit`` keys.

    With more keys, counts are upper bounds. Also emits one total row carrying the task's row count and
    ``floor``, a bound on any omitted key's count in this task. Time grows with the task's rows alone.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.Series] = []
        rows = waiting = dropped = 0
        for batch in batches:
            keys = batch["key"].dropna()
            rows += len(keys)
            parts.append(keys.value_counts())
            waiting += len(parts[-1])
            if waiting > limit:
                counts, cut = merged_counts(parts, limit)
                parts, waiting, dropped = [counts], 0, dropped + cut
        if rows == 0:
            return
        counts = merged_counts(parts, limit + waiting)[0].sort_values(ascending=False) + dropped
        kept = counts.iloc[:capacity]
        floor = int(counts.iloc[capacity]) if len(counts) > capacity else dropped
        yield pd.DataFrame(
            {
                "key": list(kept.index.astype(str)) + [None],
                "count": list(kept.to_numpy()) + [0],
                "floor": [floor] * len(kept) + [floor],
                "rows": [0] * len(kept) + [rows],
                "is_total": [False] * len(kept) + [True],
            }
        )

    return summarize


def heavy_hitters(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Keys holding more than ``share`` of the non-NULL rows, with an upper-bound count.

    Each task keeps its ``2 / share`` most frequent keys and remembers a bound on the counts
    it dropped. A key's estimate adds its kept counts and, for every task that dropped
    it, that task's bound; it is never below the true count and exceeds it by at most
    ``share / 2`` of all rows. Every key above ``share`` is reported; a reported key holds at
    least ``share / 2`` of the rows. Only the bounded summaries are shuffled.
    """
    capacity = int(round(2 / share))
    # The summaries (at most capacity + 1 rows per task) are materialised once, so the scan
    # and the per-task counting are not repeated for the totals and the per-key sums.
    summaries = checkpointed(
        df.select(F.col(key).cast("string").alias("key")).mapInPandas(
            _partition_summary(capacity), _SUMMARY
        )
    )
    totals = summaries.where("is_total").agg(
        F.sum("rows").alias("_rows"), F.sum("floor").alias("_floors")
    ).withColumn("_one", F.lit(1))
    kept = summaries.where(~F.col("is_total")).groupBy("key").agg(
        F.sum(F.col("count") - F.col("floor")).alias("_excess")
    ).withColumn("_one", F.lit(1))
    estimate = F.col("_excess") + F.col("_floors")
    return (
        kept.join(F.broadcast(totals), "_one")
        .select(F.col("key").alias(key), estimate.cast("bigint").alias("policies"), "_rows")
        .where(F.col("policies") > F.col("_rows") * F.lit(share))
        .drop("_rows")
    )
