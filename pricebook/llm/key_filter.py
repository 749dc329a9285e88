"""Bits that tell which rows may hold one of many keys, so that only those rows need a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits per key, and the fewest and most bits of a filter: 1 to 32 MB. Beyond 16 million keys, more
# rows without a key pass; the join that follows is exact at any size.
BITS_PER_KEY = 16
LEAST_BITS = 1 << 23
MOST_BITS = 1 << 28


def filter_size(keys: int) -> int:
    """Number of bits, a power of two, for so many keys."""
    return min(max(1 << (BITS_PER_KEY * keys).bit_length(), LEAST_BITS), MOST_BITS)


def bit_of(key: str | Column, size: int) -> Column:
    """The bit of a filter of ``size`` bits that stands for ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(size))


def filled_words(keys: DataFrame, key: str, size: int) -> DataFrame:
    """The filter of all ``keys`` as ``word`` and ``bits``: 64 bits to a row, without empty ones."""
    bit = bit_of(key, size)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))
    return keys.select(F.shiftright(bit, 6).alias("word"), one.alias("bits")).groupBy("word").agg(
        F.bit_or("bits").alias("bits")
    )


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` that surely hold none of ``keys``, and those that may; a null key is never held.

    ``keys`` is read twice, so pass a stored table. The filter is broadcast, as its size is bounded.
    """
    size = filter_size(keys.count())
    words = F.broadcast(filled_words(keys, key, size).toDF("_word", "_bits"))
    bit = bit_of(key, size)
    held = F.call_function("shiftrightunsigned", F.col("_bits"), (bit % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
    marked = rows.join(words, F.shiftright(bit, 6) == F.col("_word"), "left")
    may = F.coalesce(held & F.col(key).isNotNull(), F.lit(False))
    return marked.where(~may).select(*rows.columns), marked.where(may).select(*rows.columns)
