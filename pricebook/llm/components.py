"""Connected components of a link table that may hold a component of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import Scratch

MAX_ROUNDS = 60


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node in ``links`` (a, b: bigint).

    Alternates two steps on the links until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number of links never
    grows, chains shorten by half or better each time, and minima are pre-aggregated, so a node
    with very many links costs no single task. Every round is stored.
    """
    links = scratch.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0"
    )
    state = _state(links)
    for number in range(1, MAX_ROUNDS + 1):
        links = scratch.store(_to_smallest(_to_smallest(links, larger=True), larger=False), f"{name}-{number}")
        if (new := _state(links)) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        state = new
    raise RuntimeError("components did not settle")


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link every larger (or smaller) neighbour of each node to the smallest node next to it."""
    pairs = links.union(links.select("b", "a")) if larger else links
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = pairs.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
