"""Near-duplicate documents by a chosen-path join on word shingles.

A text is the set of its runs of five words. Each repetition walks all sets down a random tree:
at every node a set follows the few of its shingles that the node's own hash chooses, so
similar sets tend to share a path while others part. Buckets that are small are compared by
brute force, on signatures of 32 bytes; larger ones go down another level. Enough repetitions bring the
chance of missing a pair at the threshold below ``1 - RECALL``. Clusters of likely pairs are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.components import connected_components
from pricebook.llm.key_filter import bit_of, filled_words, filter_size
from pricebook.llm.storage import Scratch
from pricebook.llm.words import release_memory, slices, split_words, texts_of

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
# Smallest shingle hashes of a set, among which its paths choose.
SKETCH = 64
# One bit of the minimum under each of so many hash functions stands for a set in a bucket.
SIGNATURE = 256
# Signatures of a pair at the threshold differ in 26 bits on average, with a deviation of 4.8.
MOST_DIFFERING = 43
# Shingles hashed in one piece, which bounds a task's memory for very long texts.
PIECE = 2048
FIRST_DEPTH = 3
LAST_DEPTH = 8
# Sets compared in one piece, by signature and in full; larger groups are compared block by block.
BUCKET = 4000
BLOCK = 1500
# Pairs held at a time while the sets of a bucket are linked.
HELD_PAIRS = 1 << 20

# A pair at the threshold shares this part of the larger set, and follows one common shingle per
# node on average. The chance to reach depth d is that of a branching process to survive.
_SHARED = 2 * SIMILARITY / (1 + SIMILARITY)


def repetitions(depth: int = 4) -> int:
    """Walks needed for ``RECALL`` when buckets are small at ``depth``."""
    chance = 1.0
    for _ in range(depth):
        chance = 1 - math.exp(-chance)
    return math.ceil(math.log(1 - RECALL) / math.log(1 - chance))


def _mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every bit over the whole number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of five words, A to Z in lower case.

    A text of fewer words has one run, of all of them; a text without words has none.
    """
    words = split_words(texts)
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64, len(words.vocabulary))
    hashes = np.append(known[words.codes], np.zeros(SHINGLE, np.uint64))
    sizes = np.diff(words.offsets)
    last = np.repeat(words.offsets[1:], sizes)
    place = np.arange(len(words.codes))
    runs = np.zeros(len(place), np.uint64)
    for k in range(SHINGLE):
        inside = place + k < last
        runs = _mix(runs + np.where(inside, hashes[place + k], np.uint64(0)) + np.uint64(k + 1))
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    return [np.unique(runs[a : a + n]) for a, n in zip(words.offsets[:-1].tolist(), counts.tolist())]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``SIGNATURE`` bits for each set, as rows of 64-bit numbers.

    The share of equal bits is, but for chance, half of one plus the similarity.
    """
    seeds = _mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64))
    factor, shift = seeds.astype(np.uint32) | np.uint32(1), (seeds >> np.uint64(32)).astype(np.uint32)
    least = np.full((len(sets), SIGNATURE), np.iinfo(np.uint32).max, np.uint32)
    for row, shingles in zip(least, sets):
        tokens = (shingles >> np.uint64(16)).astype(np.uint32)[:, None]
        for start in range(0, len(tokens), PIECE):
            np.minimum(row, ((tokens[start : start + PIECE] ^ shift) * factor).min(axis=0), out=row)
    return np.packbits((least >> np.uint32(8)) & np.uint32(1) == 1, axis=1).view(np.int64)


def _step(sketches: np.ndarray, sizes: np.ndarray, rows: np.ndarray, paths: np.ndarray):
    """One level down: (row, path) for every shingle that a row's current node chooses."""
    tokens = sketches[rows]
    chosen = _mix(tokens ^ paths[:, None])
    limit = (2.0**64 / np.maximum(_SHARED * sizes[rows], 1.0001)).astype(np.uint64)
    row, column = np.nonzero((chosen < limit[:, None]) & (np.arange(sketches.shape[1]) < sizes[rows][:, None]))
    return rows[row], _mix(paths[row] + tokens[row, column])


def _matrix(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter((min(len(s), SKETCH) for s in sets), np.int64, len(sets))
    table = np.zeros((len(sets), SKETCH), np.uint64)
    kept = np.concatenate([np.zeros(0, np.uint64), *(s[:SKETCH] for s in sets)])
    table[np.arange(SKETCH) < sizes[:, None]] = kept & np.uint64(0xFFFFFFFF)
    return table, sizes


def _lists(rows: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    cuts = np.searchsorted(rows[order], np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values[order]))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    walks = _mix(np.arange(1, repetitions() + 1, dtype=np.uint64))
    for rows in slices(batches):
        sets = shingle_sets(texts_of(rows))
        table, sizes = _matrix(sets)
        found = []
        for walk in walks:
            at, paths = np.flatnonzero(sizes), np.full(np.count_nonzero(sizes), walk)
            for _ in range(FIRST_DEPTH):
                at, paths = _step(table, sizes, at, paths)
            found.append((at, paths))
        at, paths = (np.concatenate(c) for c in zip(*found))
        sketch_rows = np.repeat(np.arange(len(sets)), sizes)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": rows.column("doc_id"),
                "size": pa.array([len(s) for s in sets], pa.int32()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "sketch": _lists(sketch_rows, table[np.arange(SKETCH) < sizes[:, None]].astype(np.uint32).view(np.int32), len(sets)),
                "signature": _lists(np.repeat(np.arange(len(sets)), SIGNATURE // 64), _signatures(sets).ravel(), len(sets)),
                "paths": _lists(at, paths.view(np.int64), len(sets)),
            }
        )


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (set, path, sketch) one level further down."""
    for rows in batches:
        if rows.num_rows:
            table, sizes = _matrix([np.array(s, np.int32).view(np.uint32).astype(np.uint64) for s in rows.column("sketch").to_numpy(zero_copy_only=False)])
            paths = rows.column("path").to_numpy().view(np.uint64)
            at, found = _step(table, sizes, np.arange(rows.num_rows), paths)
            yield pa.RecordBatch.from_pydict({"set": rows.column("set").take(pa.array(at)), "path": pa.array(found.view(np.int64))})


def _buckets(sets: DataFrame, sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """(set, path) in buckets of two or more; those over ``BUCKET`` are split for as long as it helps."""
    level = sets.select("set", F.explode("paths").alias("path"))
    done = []
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        counts = level.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        level = scratch.store(level.join(counts, "path").select("set", "path", "n"), f"level-{depth}")
        if depth == LAST_DEPTH or not level.where(F.col("n") > BUCKET).limit(1).count():
            return _union([*done, level])
        done.append(level.where(F.col("n") <= BUCKET))
        large = level.where(F.col("n") > BUCKET).join(sketches, "set")
        level = large.select("set", "path", "sketch").mapInArrow(_extend, "set bigint, path bigint")


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.union(table)
    return whole


def _dealt(groups: DataFrame, key: str, tokens: str, most: int) -> DataFrame:
    """Sets of every group (``key``, ``n`` members) side by side, larger groups in pairs of blocks.

    A value of ``group`` holds at most two blocks of about ``most`` sets. Each member of a large
    group goes to all pairs that its block takes part in; where ``block`` equals ``other``, the
    block is to be compared with itself, and otherwise only with the other one.
    """
    blocks = F.ceil(F.col("n") / most).cast("int")
    own = F.pmod(F.xxhash64("set"), blocks).cast("int")
    placed = groups.select(key, "set", "size", tokens, own.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pair = F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    placed = placed.select(F.xxhash64(F.lit(tokens), key, pair).alias("group"), "set", "size", "block", "other", tokens)
    return placed.repartition("group").sortWithinPartitions("group", "set")


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().to_numpy(zero_copy_only=False) for name in names]


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the sets of each bucket whose signatures and sizes are close."""
    for table in _whole_groups(batches):
        group, sets, size, block, other = _columns(table, "group", "set", "size", "block", "other")
        signatures = table["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(sets), -1)
        end = np.searchsorted(group, group, side="right")
        root, held, count = np.arange(len(sets)), [], 0
        left, apart = np.flatnonzero(np.arange(len(sets)) + 1 < end), 1
        while len(left):
            right = left + apart
            near = np.bitwise_count(signatures[left] ^ signatures[right]).sum(axis=1) <= MOST_DIFFERING
            near &= np.minimum(size[left], size[right]) >= SIMILARITY * np.maximum(size[left], size[right]) - 1e-9
            near &= (block[left] == other[left]) | (block[left] != block[right])
            held.append((left[near], right[near]))
            count += len(held[-1][0])
            if count > HELD_PAIRS:
                root, held, count = _joined(root, held), [], 0
            apart += 1
            left = left[left + apart < end[left]]
        root = _joined(root, held)
        linked = np.flatnonzero(root != np.arange(len(sets)))
        yield pa.RecordBatch.from_pydict({"a": pa.array(sets[linked]), "b": pa.array(sets[root[linked]])})


def _joined(root: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The first row that each row is connected with, once ``pairs`` are added to ``root``."""
    if not pairs:
        return root
    left, right = (np.concatenate(side) for side in zip(*pairs))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the similar sets of each cluster, and the number of links of ``a``."""
    for table in _whole_groups(batches):
        group, sets, size, block, other = _columns(table, "group", "set", "size", "block", "other")
        lists = table["shingles"].combine_chunks()
        values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
        cuts = np.flatnonzero(np.diff(group, prepend=group[0] - 1)).tolist() if len(group) else []
        found = [(sets[:0], sets[:0], sets[:0])]
        for a, b in zip(cuts, [*cuts[1:], len(sets)]):
            if b - a > 1:
                between = block[a:b] if (block[a:b] != other[a:b]).any() else None
                pairs = _similar(size[a:b].astype(float), values[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], between)
                root, links = _roots(b - a, pairs)
                ids = sets[a:b]
                found.append((ids[links > 0], ids[root[links > 0]], links[links > 0]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "links"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches, regrouped so that no value of ``group`` is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column("group").to_numpy()
        start = int(np.searchsorted(group != group[-1], False)) if group[0] == group[-1] else len(group) - int(np.argmax((group != group[-1])[::-1]))
        if held and start and group[0] != group[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = [batch.slice(start)]
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
            held = [batch.slice(start)]
        elif held and held[-1].column("group")[-1].as_py() != group[0]:
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
    held = []
    release_memory()


def _similar(sizes, values, offsets, blocks):
    """Pairs of row numbers whose sets are similar, row by row; with ``blocks``, only across them."""
    _, codes = np.unique(values, return_inverse=True)
    mark = np.zeros(len(codes) and int(codes.max()) + 1, bool)
    starts = offsets[:-1]
    for i in range(len(sizes) - 1):
        own = codes[starts[i] : offsets[i + 1]]
        mark[own] = True
        common = np.add.reduceat(mark[codes[starts[i + 1] :]].astype(np.int32), starts[i + 1 :] - starts[i + 1])
        mark[own] = False
        near = common >= SIMILARITY * (sizes[i] + sizes[i + 1 :] - common) - 1e-9
        if blocks is not None:
            near &= blocks[i + 1 :] != blocks[i]
        if near.any():
            yield i, np.flatnonzero(near) + i + 1


def _roots(count: int, pairs) -> tuple[np.ndarray, np.ndarray]:
    """First row that each row is connected with, and its number of pairs."""
    root, links = np.arange(count), np.zeros(count, np.int64)
    for i, others in pairs:
        links[i] += len(others)
        links[others] += 1
        joined = np.unique(root[np.append(others, i)])
        root[np.isin(root, joined)] = joined[0]
    return root, links


def _filter_of(keys: DataFrame, size: int) -> np.ndarray:
    """The filter of all ``doc_id`` in ``keys``, eight bits to a number."""
    found = filled_words(keys, "doc_id", size).toArrow()
    filled = np.zeros(size // 64, np.int64)
    filled[found["word"].to_numpy()] = found["bits"].to_numpy()
    return filled.view(np.uint8)


def _full_sets(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """All shingles of the sets in ``clusters``, from texts that are read again but not shuffled."""
    size = filter_size(clusters.count())
    wanted = docs.sparkSession.sparkContext.broadcast(_filter_of(clusters, size))

    def sets(batches):
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            held = (wanted.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            for rows in slices([batch.filter(pa.array(held))]):
                found = shingle_sets(texts_of(rows))
                cuts = np.cumsum([0, *map(len, found)])
                flat = np.concatenate(found).view(np.int64)
                digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in found]
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(digests, pa.binary()), lists], names=["doc_id", "digest", "shingles"]
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.where("doc_id IS NOT NULL").select("doc_id", "text", bit_of("doc_id", size).alias("bit"))
    return keyed.mapInArrow(sets, f"doc_id {key}, digest binary, shingles array<bigint>").join(clusters, ["doc_id", "digest"])


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``copies`` for every document.

    ``class_id`` is the smallest ``doc_id`` connected to the document through texts whose shingle
    sets are at least ``SIMILARITY`` alike. ``n_links`` counts the different sets so alike to its own;
    ``copies`` the rows whose set is equal. Texts without words, and rows without a key, are in no
    class but their own. Rows that share a key are judged one by one. Other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, size int, digest binary, sketch array<int>, signature array<bigint>, paths array<bigint>"
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.store(docs.select("doc_id", "text").mapInArrow(_sketches, schema).withColumn("row", F.monotonically_increasing_id()), "rows")
        usable = rows.where("size > 0 AND doc_id IS NOT NULL")
        sets = usable.groupBy("digest").agg(F.min("row").alias("set"), F.count("*").alias("copies"), F.min("doc_id").alias("least"))
        sets = scratch.store(sets, "sets")
        first = scratch.store(usable.drop("sketch").join(sets.select(F.col("set").alias("row")), "row").select(F.col("row").alias("set"), "doc_id", "size", "digest", "signature", "paths"), "first")
        sketches = usable.select(F.col("row").alias("set"), "sketch")
        buckets = _buckets(first, sketches, scratch).join(first.select("set", "size", "signature"), "set")
        likely = _dealt(buckets, "path", "signature", BUCKET).mapInArrow(_likely_links, "a bigint, b bigint")
        clusters = connected_components(likely, scratch, "likely")
        clusters = clusters.join(clusters.groupBy("root").agg(F.count("*").alias("n")), "root")
        clusters = scratch.store(clusters.withColumnRenamed("node", "set").join(first.select("set", "doc_id", "size", "digest"), "set"), "clusters")
        full = _full_sets(docs, clusters)
        if usable.groupBy("doc_id").count().where("count > 1").limit(1).count():
            full = full.dropDuplicates(["set"])
        exact = scratch.store(_dealt(full, "root", "shingles", BLOCK).mapInArrow(_exact_links, "a bigint, b bigint, links bigint"), "exact")
        classes = connected_components(exact.select("a", "b"), scratch, "exact")
        links = exact.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("n_links"))
        named = sets.join(classes.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
        least = named.groupBy("root").agg(F.min("least").alias("class_id"))
        judged = named.join(least, "root").join(links, "set", "left").select("digest", "class_id", "n_links", "copies")
        found = usable.select("doc_id", "digest").join(judged, "digest").select(
            "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "copies"
        )
        alone = rows.where("size = 0 OR doc_id IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))
        return scratch.result(found.union(alone))
