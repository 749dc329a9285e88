"""Nearest neighbours by inner product through a permutation index.

A vector is represented by the order of its nearest pivots. Vectors that see the pivots in a
similar order lie close together, so an inverted file per pivot, holding the vectors that
rank it and where, yields the footrule distance between orders without touching the vectors.
The closest share of each block is compared first. What it finds rules out whole cells of
vectors around a pivot; all others are compared too, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.storage import Scratch

PIVOTS = 128
# Vectors that the pivots are chosen from.
SAMPLE = 4096
# Pivots in a vector's order, and the share of a block that is compared first. Both decide only
# how soon good neighbours are found, never which ones.
ORDER = 64
SHARE = 0.2
BLOCK = 8192


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows as (id, vector) without null, zero or non-finite vectors and without null ids."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector" if vector == "vector" else vector, lambda x: x != 0)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _orders(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Numbers of the nearest pivots, nearest first.

    Vectors get one more component that lifts them to equal length; the nearest pivot is then
    the one with the largest inner product.
    """
    lift = np.sqrt(np.maximum(longest**2 - (vectors.astype(float) ** 2).sum(1), 0.0))
    near = np.column_stack((vectors, lift)) @ pivots.T
    return np.argsort(-near, axis=1, kind="stable")[:, : min(ORDER, len(pivots))].astype(np.int16)


def _far_apart(vectors: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` different rows, each the farthest from those before it."""
    chosen, apart = [0], np.full(len(vectors), np.inf)
    while len(chosen) < PIVOTS:
        apart = np.minimum(apart, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        if not apart.max() > 0:
            break
        chosen.append(int(apart.argmax()))
    return vectors[chosen]


def nearest(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest vectors of each query by inner product: query_id, rank, vec_id, score.

    Both tables hold ``id`` and ``vector`` (see ``usable``) of one length. A vector is no neighbour of its
    own id. Ties go to the smaller id. Of equal vectors only the ``count + 1`` smallest ids can be
    among the nearest, so a vector that fills a third of the table is thinned before any
    shuffle, without changing the result. Blocks of vectors meet blocks of queries, so no
    task holds more than one of each. Queries are told apart by id; repeated ids count once.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    with Scratch(vectors.sparkSession) as scratch:
        thin = vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= count + 1)
        thin = scratch.store(thin.drop("_copy"), "vectors")
        asked = scratch.store(queries.dropDuplicates(["id"]), "queries")
        size, total = thin.agg(F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)")), F.count("*")).first()
        if not total or not (asking := asked.count()):
            return scratch.result(_empty(vectors))
        longest = math.sqrt(size)
        drawn = thin.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
        pivots = _far_apart(_matrix(drawn["vector"]).astype(float))
        pivots = np.column_stack((pivots, np.sqrt(np.maximum(longest**2 - (pivots**2).sum(1), 0.0))))

        def order(batches):
            for rows in batches:
                if rows.num_rows:
                    orders = _orders(_matrix(rows.column("vector")), pivots, longest)
                    lists = pa.array(list(orders), pa.list_(pa.int16()))
                    yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=["id", "vector", "pivots"])

        kind = vectors.schema["vector"].dataType.simpleString()
        blocks, askers = math.ceil(total / BLOCK), math.ceil(asking / BLOCK)

        def blocked(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
            return table.mapInArrow(order, f"id bigint, vector {kind}, pivots array<smallint>").select(
                "*",
                F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
            )

        def search(found: pa.Table, wanted: pa.Table) -> pa.Table:
            return _search_block(found, wanted, count)

        pairs = (
            blocked(thin, "block", blocks, "asker", askers)
            .groupBy("block", "asker")
            .cogroup(blocked(asked, "asker", askers, "block", blocks).groupBy("block", "asker"))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        )
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        return scratch.result(ranked.select("query_id", "rank", "vec_id", "score"))


def _empty(vectors: DataFrame) -> DataFrame:
    none = F.lit(None)
    columns = [none.cast(t).alias(c) for c, t in zip(("query_id", "rank", "vec_id", "score"), ("bigint", "int", "bigint", "double"))]
    return vectors.limit(0).select(*columns)


def _search_block(found: pa.Table, wanted: pa.Table, count: int) -> pa.Table:
    """Nearest vectors of one block for each query: the closest by footrule distance, then all that may beat them."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if found.num_rows and wanted.num_rows:
        found = found.sort_by("id")
        ids, vectors = found["id"].to_numpy(), _matrix(found["vector"]).astype(np.float64)
        orders = _matrix(found["pivots"]).astype(np.int64)
        width = orders.shape[1]
        closeness = np.tile(np.arange(width, 0, -1, dtype=np.int16), len(ids))
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        cuts = np.searchsorted(orders.ravel()[by_pivot], np.arange(PIVOTS + 1))
        files = [(by_pivot[a:b] // width, closeness[by_pivot[a:b]]) for a, b in zip(cuts, cuts[1:])]
        tried = min(len(ids), max(math.ceil(SHARE * len(ids)), 4 * count))
        cell, centres, radii = _cells(vectors, orders[:, 0])
        longest = math.sqrt((vectors**2).sum(axis=1).max())
        asked = _matrix(wanted["vector"]).astype(np.float64)
        for query, vector, order in zip(wanted["id"].to_pylist(), asked, _matrix(wanted["pivots"]).tolist()):
            shared = np.zeros(len(ids), np.int16)
            for place, pivot in enumerate(order):
                posted, close = files[pivot]
                shared[posted] += np.minimum(close, np.int16(width - place))
            near = np.argsort(-shared, kind="stable")[:tried]
            near = near[ids[near] != query]
            length = math.sqrt((vector**2).sum())
            # Sums in another order may differ by this much.
            slack = 1e-12 * length * longest
            least = _least(vectors[near] @ vector, count) - slack
            open_cells = centres @ vector + radii * length >= least - slack
            near = np.flatnonzero(open_cells[cell] & (ids != query))
            rough = vectors[near] @ vector
            near = near[rough >= _least(rough, count) - slack]
            scores = (vectors[near] * vector).sum(axis=1)
            top = np.lexsort((ids[near], -scores))[:count]
            out.append((np.full(len(top), query), ids[near][top], scores[top]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))


def _cells(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell of each vector by its nearest pivot, and the centre and radius of each cell.

    No vector of a cell has a larger inner product with a query than the centre has, plus the
    radius times the length of the query.
    """
    _, cell = np.unique(pivots, return_inverse=True)
    centres = np.zeros((cell.max() + 1, vectors.shape[1]))
    np.add.at(centres, cell, vectors)
    centres /= np.bincount(cell)[:, None]
    radii = np.zeros(len(centres))
    np.maximum.at(radii, cell, np.sqrt(((vectors - centres[cell]) ** 2).sum(axis=1)))
    return cell, centres, radii


def _least(scores: np.ndarray, count: int) -> float:
    """The score that the ``count`` best reach; without so many, none is too low."""
    return float(np.partition(scores, -count)[-count]) if len(scores) >= count else -math.inf
