"""Join helpers that keep broadcasts bounded and hot keys spread out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever shipped whole to every task.
MAX_BROADCAST_ROWS = 200_000
# A side whose estimated size (from file sizes, before any filter) is below this is small
# enough to broadcast without counting it.
SMALL_BYTES = 1 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``; for a file scan, the size of the files it reads."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows; reads no more than ``rows + 1`` of them."""
    return df.limit(rows + 1).count() <= rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size.

    A side whose files are tiny is marked at once; otherwise its rows are counted (at most
    ``max_rows + 1`` of them). A side larger than ``max_rows`` is returned unmarked, so Spark
    plans a shuffle join for it instead of shipping an unbounded table to every executor.
    """
    if estimated_bytes(df) <= SMALL_BYTES or has_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Keys of ``df`` holding more than ``share`` of its non-NULL-key rows.

    At most ``1 / share`` keys can pass, which bounds the result whatever the data; the count
    per key is pre-aggregated on the map side, so a key holding a third of all rows costs no
    more than any other.
    """
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_one", F.lit(1))
    )
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_one", F.lit(1))
    return (
        counts.join(F.broadcast(total), "_one")
        .where(F.col("_n") > F.col("_total") * F.lit(share))
        .select(key)
    )


def skew_safe_lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    share: float = 0.001,
    spread: int = 64,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` (one row per ``key``) without sending a hot key to one task.

    Keys holding more than ``share`` of the fact rows (at most ``1 / share`` of them) are
    salted: their facts spread over ``spread`` salt values by a hash of the whole row, and
    only their dimension rows are copied once per salt. NULL keys, which match nothing, are spread too; all others keep salt 0. One shuffle
    join on (key, salt) then gives the same rows as ``facts.join(dim, key, how)`` for ``how``
    in ``left`` and ``inner``; the copies add at most ``spread / share`` dimension rows. ``counted`` is a
    table to find hot keys in, where a raw one costs less to read than computed ``facts``.
    """
    hot = F.broadcast(hot_keys(facts if counted is None else counted, key, share).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = (
        facts.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(row_hash, F.lit(spread)))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop("_hot")
    )
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.join(hot, key, "left").select(
        *[F.col(c) for c in dim.columns], F.explode(salts).alias("_salt")
    )
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value, so a NULL group meets its own NULL group.

    The output has one copy of each key column (taken from whichever side has the row).
    Every right-hand column is renamed before the join, so a right side derived from the left
    one joins without ambiguity.
    """
    keys = list(keys)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    outer_right = how in ("full", "full_outer", "outer", "right", "right_outer")
    merged = [
        (F.coalesce(F.col(c), F.col(f"_r_{c}")) if outer_right else F.col(c)).alias(c) for c in keys
    ]
    rest = [F.col(c) for c in left.columns if c not in keys] + [
        F.col(f"_r_{c}").alias(c) for c in right.columns if c not in keys
    ]
    return joined.select(*merged, *rest)
