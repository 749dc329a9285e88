"""Year-by-year projection of each cell's cohort: survivors and healthy lives with their exits.

The recurrences round half-even to 12 places at every step, so they are not window sums:
``exp(sum(log))`` drifts from the stepwise result by up to a few units in the 12th place.
Each cell's years are gathered in policy-year order (at most ``t_age - 18`` rows, a bound
set by the product, not by the data) and folded with Spark's ``aggregate`` higher-order
function, which runs in the JVM with exact decimals. Cells are already hash-partitioned on
the cell key, so the gather needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook.schemas import CELL_KEY

D12 = T.DecimalType(17, 12)


def _one() -> Column:
    return F.lit(1).cast("decimal(1,0)")

# Columns the fold adds to every cell-year.
COHORT_COLUMNS = ("lx", "lx_d", "dx_d", "dx_ci")


def _round12(x: Column) -> Column:
    """Half-even rounding to 12 places, kept in ``decimal(17,12)``."""
    return F.bround(x, 12).cast(D12)


def project_cohorts(
    rated: DataFrame, per_cell: tuple[str, ...] = (), key: tuple[str, ...] = CELL_KEY
) -> DataFrame:
    """Add ``lx``, ``lx_d``, ``dx_d`` and ``dx_ci`` to every cell-year.

    ``rated`` holds rows of the net-mortality stage (``qx``, ``qx_d``, ``qx_ci`` per
    policy year). Per cell, in policy-year order:

    * survivors: ``lx[1] = 1``, ``lx[t] = round(lx[t-1] * (1 - qx[t-1]))``;
    * healthy lives: ``lx_d[1] = 1``, ``dx_d[t] = round(lx_d[t] * qx_d[t])``,
      ``dx_ci[t] = round(lx_d[t] * qx_ci[t])``, ``lx_d[t+1] = lx_d[t] - dx_d[t] - dx_ci[t]``.

    ``round`` is half-even to 12 places. Input order and partitioning do not matter.
    ``per_cell`` names columns that are constant within a cell (basis parameters, ``bpp``);
    they travel once per cell instead of once per year, which keeps the folded rows narrow.
    ``key`` names the columns that identify one cohort (by default the pricing cell).
    """
    per_cell = tuple(c for c in per_cell if c in rated.columns)
    carry = ["policy_year"] + [
        c for c in rated.columns
        if c not in key and c != "policy_year" and c not in per_cell
    ]
    in_fields = {f.name: f.dataType for f in rated.schema.fields}
    out_type = T.StructType(
        [T.StructField(c, in_fields[c]) for c in carry]
        + [T.StructField(c, D12) for c in COHORT_COLUMNS]
    )
    state_type = T.StructType(
        [
            T.StructField("lx", D12),
            T.StructField("lx_d", D12),
            T.StructField("out", T.ArrayType(out_type)),
        ]
    )
    init = F.struct(
        _one().cast(D12).alias("lx"),
        _one().cast(D12).alias("lx_d"),
        F.array().cast(T.ArrayType(out_type)).alias("out"),
    ).cast(state_type)

    def step(acc: Column, r: Column) -> Column:
        lx, lx_d = acc["lx"], acc["lx_d"]
        dx_d = _round12(lx_d * r["qx_d"])
        dx_ci = _round12(lx_d * r["qx_ci"])
        row = F.struct(
            *[r[c].alias(c) for c in carry],
            lx.alias("lx"),
            lx_d.alias("lx_d"),
            dx_d.alias("dx_d"),
            dx_ci.alias("dx_ci"),
        )
        return F.struct(
            _round12(lx * (_one() - r["qx"])).alias("lx"),
            (lx_d - dx_d - dx_ci).cast(D12).alias("lx_d"),
            F.concat(acc["out"], F.array(row)).alias("out"),
        )

    gathered = rated.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in per_cell],
        F.sort_array(F.collect_list(F.struct(*carry))).alias("_years"),
    )
    folded = gathered.select(
        *key, *per_cell, F.aggregate("_years", init, step)["out"].alias("_out")
    )
    return folded.select(*key, *per_cell, F.inline("_out"))
