"""Doubles as decimals with a fixed number of places, without a detour through text.

A cast from double to decimal writes the number out and parses it again, which takes several times
as long as the arithmetic of a pricing step. Scaling to whole numbers first gives the same decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_decimal(value: Column, precision: int, scale: int) -> Column:
    """The double ``value`` rounded to ``scale`` places as ``decimal(precision, scale)``, for precisions up to 18.

    Halves are rounded up. A value too large for the type is treated as a cast would treat it.
    """
    whole = F.floor(value * F.lit(10.0**scale) + F.lit(0.5)).cast(f"decimal({precision},0)")
    unit = F.lit(f"{10.0**-scale:.{scale}f}").cast(f"decimal({scale},{scale})")
    return (whole * unit).cast(f"decimal({precision},{scale})")
