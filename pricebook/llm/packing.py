"""Training sequences of a fixed length, packed by multiway number differencing.

Documents are cut into pieces, and pieces meet in groups of some hundred. Within a group the
Karmarkar-Karp method splits them over windows: every piece starts as a partition of its own;
the two partitions with the largest imbalance merge, fullest window onto emptiest, until one
is left. The windows then hold nearly equal numbers of ids. If the fullest exceeds the
capacity, the group gets one more window and starts again.
"""

from __future__ import annotations

import heapq
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import Scratch
from pricebook.llm.token_encoding import library_encoder
from pricebook.llm.words import slices, texts_of

CAPACITY = 2048
# Longest piece that shares a window. A quarter of the capacity keeps the windows even.
LONGEST_PIECE = CAPACITY // 4
WINDOWS_PER_GROUP = 128
# Bits for a piece's index beside its window's total.
_INDEX_BITS = 32


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, with_ids: bool = False) -> DataFrame:
    """Pieces of every text's ids, closed by ``end_id``: whole windows first, then even rest pieces.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of little-endian unsigned 32-bit ids), ``doc_tokens`` and, if asked for,
    ``ids``. A null text counts as empty and gives one piece of one id.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches):
        encoder = library_encoder(definition.value)
        for rows in slices(batches):
            offsets, ids = encoder(texts_of(rows))
            closed = np.insert(ids, offsets[1:], end_id).astype("<u4")
            bounds = offsets + np.arange(len(offsets))
            owner, starts, lengths = [], [], []
            for i, size in enumerate(np.diff(bounds).tolist()):
                sizes = [CAPACITY] * (size // CAPACITY)
                if rest := size % CAPACITY:
                    pieces = math.ceil(rest / LONGEST_PIECE)
                    sizes += [rest // pieces + (k < rest % pieces) for k in range(pieces)]
                owner += [i] * len(sizes)
                starts += np.cumsum([0, *sizes[:-1]]).tolist()
                lengths += sizes
            owner, starts, lengths = map(np.array, (owner, starts, lengths))
            begin = bounds[owner] + starts
            data = memoryview(closed).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + lengths).tolist())]
            columns = {
                "doc_id": rows.column("doc_id").take(pa.array(owner)),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": pa.array(np.diff(bounds)[owner], pa.int64()),
            }
            if with_ids:
                cuts = pa.array(np.append(begin, len(closed)), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(cuts, pa.array(closed.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def even_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` in the fewest near-equal windows that hold at most ``capacity`` each."""
    if not sizes:
        return []
    if max(sizes) > capacity:
        raise ValueError("a piece is longer than a window")
    count = math.ceil(sum(sizes) / capacity)
    while True:
        fullest, windows = _difference(sizes, count)
        if fullest <= capacity:
            return windows
        count += 1


def _difference(sizes: list[int], count: int) -> tuple[int, list[list[int]]]:
    """Karmarkar-Karp differencing over ``count`` windows: the fullest total, and the filled windows' members.

    A partition lists its filled windows only, by rising total; each is one number, the total above
    the index of the window's first piece. A piece alone thus takes one number, however many windows there are.
    """
    low = (1 << _INDEX_BITS) - 1
    heap = [(-size, i, [size << _INDEX_BITS | i]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    joined_to = list(range(len(sizes)))
    tie = len(sizes)
    while len(heap) > 1:
        _, _, windows = heapq.heappop(heap)
        _, _, others = heapq.heappop(heap)
        shared = max(len(windows) + len(others) - count, 0)
        merged = windows[shared:] + others[shared:]
        for window, other in zip(windows[:shared], reversed(others[:shared])):
            joined_to[other & low] = window & low
            merged.append(window + (other & ~low))
        merged.sort()
        least = merged[0] >> _INDEX_BITS if len(merged) == count else 0
        heapq.heappush(heap, (least - (merged[-1] >> _INDEX_BITS), tie, merged))
        tie += 1
    members: dict[int, list[int]] = {}
    for piece in range(len(sizes)):
        first = piece
        while joined_to[first] != first:
            joined_to[first] = joined_to[joined_to[first]]
            first = joined_to[first]
        members.setdefault(first, []).append(piece)
    return heap[0][2][-1] >> _INDEX_BITS, list(members.values())


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's position in its sequence.

    Groups are drawn by a hash of the piece and its row, so no document, source or repeated row fills
    one, and each holds about ``WINDOWS_PER_GROUP`` windows of ids whatever the size of the corpus. The
    table is read twice (sum of lengths, then packing): pass a stored one.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, math.ceil(total / (WINDOWS_PER_GROUP * CAPACITY)))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        full = np.flatnonzero(lengths == CAPACITY).tolist()
        shared = np.flatnonzero(lengths < CAPACITY).tolist()
        windows = [[i] for i in full] + [
            [shared[i] for i in window] for window in even_windows(lengths[shared].tolist(), CAPACITY)
        ]
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, window in enumerate(windows):
            sequence[window] = number
            offset[window] = np.cumsum([0, *lengths[window[:-1]]])
        first = table["_group"][0].as_py() << 32
        return table.drop(["_group"]).append_column("sequence_id", pa.array(first + sequence)).append_column(
            "offset", pa.array(offset)
        )

    group = F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups)).alias("_group")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.select("*", group)
        .groupBy("_group")
        .applyInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, with_ids: bool = False) -> DataFrame:
    """Every text of ``docs`` as packed pieces; see ``cut_documents`` and ``pack`` for the columns.

    An empty table gives no rows. Rows that share a key are packed as separate documents;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        pieces = scratch.store(cut_documents(docs, tokenizer, end_id, with_ids), "pieces")
        return scratch.result(pack(pieces))
