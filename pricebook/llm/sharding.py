"""Stable shards by jump consistent hashing.

The shard of a key follows from the key and the shard count alone: no table of ring points is
kept or shipped. When shards are appended, a row either stays or moves to a new shard, and only
the necessary share of rows moves. Everything is an expression inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Multiplier of the published generator (64-bit linear congruence, increment 1), in two halves.
MULTIPLIER_HIGH, MULTIPLIER_LOW = divmod(2862933555777941757, 1 << 32)
LOW_32 = (1 << 32) - 1
# Jumps taken before the rare rest; a row needs about the logarithm of the shard count.
USUAL_JUMPS = 64
# Parts that each shard is numbered in, so that no task sorts a whole shard.
PARTS_PER_SHARD = 64


def _and(value: Column, mask: int) -> Column:
    return value.bitwiseAND(F.lit(mask).cast("bigint"))


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """One step of the generator on a 64-bit state held in halves, so that no product overflows."""
    lower = _and(low, 0xFFFF) * F.lit(MULTIPLIER_LOW)
    upper = F.shiftright(low, 16) * F.lit(MULTIPLIER_LOW)
    total = lower + F.shiftleft(_and(upper, 0xFFFF), 16) + F.lit(1)
    carried = F.shiftright(total, 32) + F.shiftright(upper, 16)
    high_by_low = _and(high, 0xFFFF) * F.lit(MULTIPLIER_LOW) + F.shiftleft(
        _and(F.shiftright(high, 16) * F.lit(MULTIPLIER_LOW), 0xFFFF), 16
    )
    low_by_high = _and(low * F.lit(MULTIPLIER_HIGH), LOW_32)
    return _and(carried + _and(high_by_low, LOW_32) + low_by_high, LOW_32), _and(total, LOW_32)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (from 0) of a bigint key among ``shards``; a null key counts as 0."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    key = F.coalesce(key.cast("bigint"), F.lit(0).cast("bigint"))

    def state(shard: Column, high: Column, low: Column) -> Column:
        return F.struct(shard.alias("shard"), high.alias("high"), low.alias("low"))

    def target(at: Column) -> Column:
        draw = (F.shiftright(at["high"], 1) + F.lit(1)).cast("double")
        return F.floor((at["shard"] + F.lit(1)).cast("double") * (F.lit(float(1 << 31)) / draw))

    def jump(at: Column, _: Column) -> Column:
        return F.when(target(at) >= F.lit(shards), at).otherwise(
            state(target(at), *_next_state(at["high"], at["low"]))
        )

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump)

    first = _next_state(F.shiftrightunsigned(key, 32), _and(key, LOW_32))
    usual = jumps(state(F.lit(0).cast("bigint"), *first), min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        usual = F.transform(
            F.array(usual), lambda at: F.when(target(at) >= F.lit(shards), at).otherwise(jumps(at, shards))
        )[0]
    return usual["shard"].cast("int")


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one shard more) and ``slot``.

    ``key`` is an integer column. Slots number the rows of a shard from 0 without gaps. Each
    shard is numbered in ``PARTS_PER_SHARD`` parts by a hash of the key; a small table of
    part sizes, one row per shard and part, says where each part begins. Rows with a null
    key share the shard of key 0; equal rows get neighbouring slots. Columns of ``rows`` named
    like the new ones are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "grown_shard", "slot")]
    part = F.pmod(F.xxhash64(key), F.lit(PARTS_PER_SHARD)).cast("int").alias("_part")
    placed = rows.select(*kept, jump_shard(F.col(key), shards).alias("shard"), part)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        placed.groupBy("shard", "_part")
        .count()
        .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    )
    order = [key, *(c for c in kept if c != key and rows.schema[c].dataType.typeName() in ("long", "integer"))]
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order)) - F.lit(1)
    return (
        placed.withColumn("_within", within)
        .join(F.broadcast(begins), ["shard", "_part"])
        .select(
            *kept,
            "shard",
            jump_shard(F.col(key), shards + 1).alias("grown_shard"),
            (F.col("_begin") + F.col("_within")).alias("slot"),
        )
    )


def write_shards(rows: DataFrame, shards: int, folder: str, key: str = "doc_id") -> None:
    """Write ``rows`` with one folder per shard, in slot order within each file."""
    placed = assign_shards(rows, shards, key)
    placed.repartition("shard", F.pmod(F.xxhash64(key), F.lit(PARTS_PER_SHARD))).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 16) and ``text_crc32``; null texts are empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
