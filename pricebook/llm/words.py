"""Texts of an Arrow batch as word codes, so that per-word work happens once per distinct word."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time inside a task. Bounds a task's memory whatever the batch size.
SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """Words of several texts: text ``i`` owns ``codes[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: list[str]

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def release_memory() -> None:
    """Give memory that Arrow and the C library keep for later back, as the Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that each piece holds about ``size`` bytes of text.

    A longer text gets a piece of its own; no text is cut. At the end, unused memory is released.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
    release_memory()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column with nulls as empty texts."""
    return pc.fill_null(batch.column(column), "")


def coded(pieces: pa.ListArray) -> Words:
    """Words from a list-of-strings array; empty pieces are left out."""
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    flat = pieces.flatten()
    offsets = offsets - offsets[0]
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not filled.all():
        offsets = np.concatenate(([0], np.cumsum(filled)))[offsets]
        flat = flat.filter(pa.array(filled))
    encoded = flat.dictionary_encode()
    return Words(offsets, encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary.to_pylist())


def split_words(texts: pa.Array) -> Words:
    """Words between blanks, tabs and line ends, with A to Z in lower case."""
    return coded(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
