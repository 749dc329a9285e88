"""Gapless numbers for the rows of a large table in a given order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.storage import Scratch
from pricebook.operators.joins import bounded_broadcast


def numbered(rows: DataFrame, order: list[str | Column], scratch: Scratch, name: str, group: str | None = None) -> DataFrame:
    """``rows`` with ``place``: their number from 0 in ``order``, within each value of ``group`` if given.

    ``rows`` should be stored, as its ranges are sampled first. The sorted parts are written under
    ``name``; one count per part and group then says where each part begins. A row number as the last
    sort key spreads equal rows over the parts, so no value is too frequent. Groups are compared as
    they are and must not be null.
    """
    keys = ([group] if group else []) + [*order, "_row"]
    parts = (
        rows.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    )
    stored = scratch.store(parts.drop("_row"), name)
    by = [*([group] if group else []), "_part"]
    before = Window.partitionBy(*by[:-1]).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = stored.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first")).select(
        *by, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return stored.join(bounded_broadcast(begins), by).withColumn("place", F.col("_at") + F.col("_shift")).drop(
        "_part", "_at", "_shift"
    )
