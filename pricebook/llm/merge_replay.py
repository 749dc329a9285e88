"""Byte-level BPE by replaying the merges over all distinct words of a block at once.

An inverted index leads from each merge to the positions where its pair stands. Merges are
applied in rank order; each touches only its own positions and their neighbours, whose new
pairs enter the index. Words are encoded once per block, whatever their number of copies.
"""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pricebook.llm.token_encoding import CutEncoder, Encoded
from pricebook.llm.words import slices, texts_of

# How rank files of this kind split text into words before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = np.iinfo(np.int64).max


class MergeReplay:
    """Encodes words by the ranks of a byte-level vocabulary (token bytes and rank per line)."""

    def __init__(self, rank_file: str):
        lines = map(str.split, rank_file.splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.width = max(self.ranks.values()) + 1
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            self.ranks[token[:i]] * self.width + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()] + [_NEVER], np.int64)
        self.pairs = np.append(self.pairs, _NEVER)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes; ``_NEVER`` where it makes none."""
        pair = left * self.width + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], _NEVER)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids per word, and all ids in order. Words must not be empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        ids = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], 0)
        stop = len(ids) - 1
        after = np.arange(1, stop + 2)
        after[ends - 1] = stop
        before = np.arange(-1, stop)
        before[ends - sizes] = stop
        rank = np.append(self._rank(ids[:-1], ids[after[:-1]]), _NEVER)
        rank[ends - 1] = _NEVER
        alive = np.ones(stop + 1, bool)

        order = np.argsort(rank, kind="stable")
        order = order[: np.searchsorted(rank[order], _NEVER)]
        cuts = np.flatnonzero(np.diff(rank[order], prepend=-1))
        index = {int(rank[p[0]]): p.tolist() for p in np.split(order, cuts[1:]) if len(p)}
        due = list(index)
        heapq.heapify(due)
        unusual: set[int] = set()
        while due:
            merge = heapq.heappop(due)
            at = np.unique(np.array(index.pop(merge), np.int64))
            at = at[rank[at] == merge]
            if len(at) > 1:
                at = self._apart(at, after)
            if not len(at):
                continue
            gone = after[at]
            follower = after[gone]
            ids[at] = merge
            alive[gone] = False
            rank[gone] = _NEVER
            after[at] = follower
            before[follower] = at
            touched = np.concatenate((at, before[at]))
            touched = touched[touched != stop]
            right = after[touched]
            found = np.where(right == stop, _NEVER, self._rank(ids[touched], ids[right]))
            rank[touched] = found
            real = found != _NEVER
            for new, position in zip(found[real].tolist(), touched[real].tolist()):
                if new < merge:
                    unusual.add(int(np.searchsorted(ends, position, "right")))
                if new not in index:
                    index[new] = []
                    heapq.heappush(due, new)
                index[new].append(position)
        counts = np.add.reduceat(alive[:-1].astype(np.int64), ends - sizes) if len(words) else sizes
        ids = ids[:-1][alive[:-1]]
        whole = [i for i, word in enumerate(words) if word in self.ranks and counts[i] > 1]
        if unusual or whole:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in unusual:
                parts[i] = self._one_by_one(words[i])
            for i in whole:
                parts[i] = np.array([self.ranks[words[i]]])
            counts, ids = np.fromiter(map(len, parts), np.int64, len(parts)), np.concatenate(parts)
        return counts, ids.astype(np.uint32)

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs that overlap in a row, as in ``aaaa``, every second one from the left."""
        chained = np.append(False, after[at[:-1]] == at[1:])
        if not chained.any():
            return at
        place = np.arange(len(at))
        return at[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]

    def _one_by_one(self, word: bytes) -> np.ndarray:
        """Lowest rank first, leftmost first, for words where a merge opens a lower one."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return np.array([self.ranks[p] for p in parts])

    def encode_cuts(self, cuts: list[str]) -> Encoded:
        """Ids of text cuts, each split into words first; equal words are encoded once."""
        split = regex.compile(SPLIT_PATTERN).findall
        numbers: dict[str, int] = {}
        rows, sizes = [], np.zeros(len(cuts), np.int64)
        for i, cut in enumerate(cuts):
            found = split(cut)
            sizes[i] = len(found)
            rows += [numbers.setdefault(word, len(numbers)) for word in found]
        counts, ids = self.encode([word.encode() for word in numbers])
        row = np.array(rows, np.int64)
        lengths, starts = counts[row], (np.cumsum(counts) - counts)[row]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        flat = ids[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]
        bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))]
        return np.arange(len(cuts)), np.diff(bounds), flat


_replays: dict[str, tuple[CutEncoder, pa.Array, pa.Array]] = {}


def _replay(rank_file: str) -> tuple[CutEncoder, pa.Array, pa.Array]:
    """The worker's encoder for one vocabulary, and its ids as bytes and as decimal text."""
    if rank_file not in _replays:
        merges = MergeReplay(rank_file)
        tokens = [b""] * merges.width
        for token, rank in merges.ranks.items():
            tokens[rank] = token
        _replays.clear()
        _replays[rank_file] = (
            CutEncoder(merges.encode_cuts),
            pa.array(tokens, pa.binary()),
            pa.array([b"%d," % i for i in range(merges.width)], pa.binary()),
        )
    return _replays[rank_file]


def _joined(table: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
    """Entries of ``table`` for each document's ids, joined."""
    taken = table.take(pa.array(ids))
    bounds = np.frombuffer(taken.buffers()[1], np.int32)[: len(ids) + 1][offsets].tolist()
    data = memoryview(taken.buffers()[2] or b"")
    return [data[a:b] for a, b in zip(bounds, bounds[1:])]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the bytes that the ids stand for) of every text.

    ``rank_file`` is the content of a rank file. A null text counts as empty and has no ids;
    rows that share a key stay apart; other columns are ignored.
    """
    return _encoded(docs, rank_file, "ids array<int>, decoded binary", _ids_and_bytes)


def document_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """As ``encode_documents``, with the number of ids and SHA-256 of ids and bytes instead.

    ``ids_sha256`` covers the decimal ids joined by commas.
    """
    return _encoded(docs, rank_file, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", _digests)


def _ids_and_bytes(ids, offsets, tokens, _):
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
    return [lists, pa.array([bytes(b) for b in _joined(tokens, ids, offsets)], pa.binary())]


def _digests(ids, offsets, tokens, decimals):
    numbers = [hashlib.sha256(b[:-1]).hexdigest() for b in _joined(decimals, ids, offsets)]
    decoded = [hashlib.sha256(b).hexdigest() for b in _joined(tokens, ids, offsets)]
    return [pa.array(np.diff(offsets)), pa.array(numbers, pa.string()), pa.array(decoded, pa.string())]


def _encoded(docs: DataFrame, rank_file: str, schema: str, columns) -> DataFrame:
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)
    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]

    def encode(batches):
        encoder, tokens, decimals = _replay(ranks.value)
        for rows in slices(batches):
            offsets, ids = encoder(texts_of(rows))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *columns(ids, offsets, tokens, decimals)], names=names
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, {schema}")
