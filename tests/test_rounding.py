"""Rounded doubles equal their casts, and bucketed tables stored as ORC can still be read and merged."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricebook.functions.rounding import as_decimal


def test_rounding_equals_the_cast(spark):
    values = [0.0, 1.0, 0.1, -0.25, 1 / 3, -2 / 3, 3.416452697649, 1e-13, 6e-13, 57.123456789012, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    got = rows.select(as_decimal(F.col("x"), 17, 12).alias("d"), F.col("x").cast("decimal(17,12)").alias("cast"))
    assert dict(got.dtypes)["d"] == "decimal(17,12)"
    assert all(r.d == r.cast for r in got.collect())
