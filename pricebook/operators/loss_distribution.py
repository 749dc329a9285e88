"""How bad a year's benefit payments can get: quantiles of the loss of a book of independent policies.

Policies that are alike in product, cell, policy year and sum assured have the same chances and costs, so the
book is first counted by such risk classes, whose number doesn't grow with the book. The year is then
played out many times. Each task draws the events of its classes for all scenarios and adds them up per
product; Spark sums the tasks and reads the quantiles off the scenarios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.book_values import CELL, cell_columns
from pricebook.operators.joins import bounded_broadcast, join_null_safe

# With so many scenarios, a reported 99% quantile has a true probability between 98.85% and 99.15% (three
# standard errors).
SCENARIOS = 50_000
SEED = 7
# Classes with fewer events a scenario than this are drawn event by event, others scenario by scenario.
RARE = 0.5


def risk_classes(valued: DataFrame, factors: DataFrame, premiums: DataFrame) -> DataFrame:
    """Policies per class with the chance and cost of illness and of death in the next policy year.

    Takes the valued policies of a book and one basis's factor rows and premiums. Policies whose cover ends
    before that year are left out.
    """
    def c(name):
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    alive = F.when(c("lx") > 0, c("lx"))
    next_year = factors.select(
        *cell_columns(), (F.col("policy_year").cast("int") - 2).alias("years"),
        F.coalesce(c("dx_ci") / alive, F.lit(0.0)).alias("ill"), F.coalesce(c("dx_d") / alive, F.lit(0.0)).alias("dies"),
        (c("db1") + c("db2")).alias("_benefit"), c("db4").alias("_returned"),
    )
    prices = premiums.select(*cell_columns(), (F.col("prem") / F.col("sa").cast("double")).alias("_price"))
    sa = F.col("sa").cast("double")
    return (
        valued.where(F.col("reason").isNull()).groupBy("insur_code", *CELL, "years", "sa")
        .agg(F.count(F.lit(1)).alias("policies"))
        .join(bounded_broadcast(next_year), [*CELL, "years"]).join(bounded_broadcast(prices), list(CELL))
        .select(
            "insur_code", "policies", "ill", "dies", (sa * F.col("_benefit")).alias("illness_cost"),
            (sa * F.col("_price") * F.col("_returned")).alias("death_cost"),
        )
    )


def scenario_losses(classes: dict[str, np.ndarray], scenarios: int, rng: np.random.Generator) -> np.ndarray:
    """Total loss of the classes in each scenario."""
    count, ill, dies = classes["policies"], classes["ill"], classes["dies"]
    costs = np.stack([classes["illness_cost"], classes["death_cost"]])
    either = ill + dies
    losses = np.zeros(scenarios)
    for i in np.flatnonzero(count * either >= RARE):
        sick = rng.binomial(count[i], ill[i], scenarios)
        dead = rng.binomial(count[i] - sick, min(dies[i] / (1 - ill[i]), 1.0) if ill[i] < 1 else 0.0)
        losses += sick * costs[0, i] + dead * costs[1, i]
    rare = np.flatnonzero((count * either < RARE) & (either > 0))
    # A class has one trial for each policy and scenario. Its events fall on distinct trials, all alike.
    trials = count[rare] * scenarios
    events = missing = rng.binomial(trials, either[rare])
    first = np.cumsum(trials) - trials
    struck, owner = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while missing.any():
        drawn = np.repeat(first, missing) + rng.integers(0, np.repeat(trials, missing))
        struck = np.union1d(struck, drawn)
        owner = np.searchsorted(first, struck, "right") - 1
        missing = events - np.bincount(owner, minlength=len(rare))
    if len(struck):
        event = (rng.random(len(struck)) * either[rare][owner] >= ill[rare][owner]).astype(int)
        losses += np.bincount((struck - first[owner]) % scenarios, costs[event, rare[owner]], scenarios)
    return losses


def loss_distribution(classes: DataFrame, scenarios: int = SCENARIOS) -> DataFrame:
    """Policies, mean loss and its 99% and 99.5% quantiles, for the whole book and per product.

    ``classes`` should be stored: they are read for the exact mean and for the scenarios. Draws depend on
    the classes and their partition alone, so a task that runs again gives the same losses.
    """
    names = ("policies", "ill", "dies", "illness_cost", "death_cost")

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([SEED, TaskContext.get().partitionId()])
        products: dict[str | None, np.ndarray] = {}
        for rows in batches:
            codes = np.array(rows.column("insur_code").to_pylist(), object)
            values = {n: rows.column(n).to_numpy() for n in names}
            for code in dict.fromkeys(codes.tolist()):
                own = np.array([c == code for c in codes])
                lost = scenario_losses({n: v[own] for n, v in values.items()}, scenarios, rng)
                products[code] = products.get(code, 0.0) + lost
        every = pa.array(np.arange(scenarios, dtype=np.int32))
        for code, lost in products.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([code] * scenarios, pa.string()), every, pa.array(lost)], names=["insur_code", "scenario", "loss"]
            )

    levels = F.explode(F.array(
        F.struct(F.lit("book").alias("scope"), F.lit(None).cast("string").alias("code")),
        F.struct(F.lit("product").alias("scope"), F.col("insur_code").alias("code")),
    ))
    mean = F.col("policies") * (F.col("ill") * F.col("illness_cost") + F.col("dies") * F.col("death_cost"))
    exact = classes.withColumn("_l", levels).groupBy("_l.scope", F.col("_l.code").alias("insur_code")).agg(
        F.sum("policies").alias("policies"), F.sum(mean).alias("expected")
    )
    played = classes.mapInArrow(play, "insur_code string, scenario int, loss double").withColumn("_l", levels)
    totals = played.groupBy("_l.scope", F.col("_l.code").alias("insur_code"), "scenario").agg(F.sum("loss").alias("loss"))
    quantiles = totals.groupBy("scope", "insur_code").agg(*[
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY loss)").alias(name) for name, q in (("p99", 0.99), ("p995", 0.995))
    ])
    return join_null_safe(exact, quantiles, ["scope", "insur_code"]).select(
        "scope", "insur_code", "policies", "expected", "p99", "p995"
    )
