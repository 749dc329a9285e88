"""Token ids of whole texts, computed once per distinct word of a block.

The byte-level split pattern of these vocabularies never joins a character with a blank that
follows it, and gives a blank to the word after it. So a text may be cut before every blank
that stands next to a character other than white space, and the ids of the text are the ids of its cuts
in order. Most cuts of a corpus repeat; a table of known cuts turns encoding into a lookup.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Once a Python worker's table of known cuts takes more bytes than this, it starts anew.
KNOWN_BYTES = 64 << 20
# What a cut takes beside its own characters: its string, its entry in the table and its row.
_CUT_BYTES = 150
# Cutting before a blank between white space, or at the end after white space, could change ids.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_NOT_WHITE = r"[^\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Cuts that go to the library as one string.
_JOINED = 100


# Ids of distinct cuts: the order in which they come, ids per cut, and the ids joined together.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]


class CutEncoder:
    """Encodes blocks of texts with ``encode_new``, which gives the ids of distinct new cuts."""

    def __init__(self, encode_new: Callable[[list[str]], Encoded]):
        self.encode_new = encode_new
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_bytes = 0
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        cuts, cut_offsets = self._cuts(texts)
        if not len(cuts):
            return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint32)
        encoded = cuts.dictionary_encode()
        rows = self._rows(encoded.dictionary.to_numpy(zero_copy_only=False).tolist())
        rows = rows[encoded.indices.to_numpy(zero_copy_only=False)]
        starts = np.cumsum(self.sizes) - self.sizes
        lengths = self.sizes[rows]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(starts[rows] - ends + lengths, lengths) + np.arange(ends[-1])]
        return np.concatenate(([0], ends))[cut_offsets], ids

    def _cuts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All cuts in order, blanks in front, and the first cut of each text."""
        whole = pc.match_substring_regex(texts, f"{_WHITE} ({_WHITE}|$)")
        pieces = pc.split_pattern(texts, " ")
        if pc.any(whole).as_py():
            single = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), texts)
            pieces = pc.if_else(whole, single, pieces.cast(single.type))
        offsets = pieces.offsets.to_numpy().astype(np.int64)
        offsets, flat = offsets - offsets[0], pieces.flatten()
        first = np.zeros(len(flat), bool)
        first[offsets[:-1]] = True
        return pc.if_else(pa.array(first), flat, pc.binary_join_element_wise(" ", flat, "")), offsets

    def _rows(self, cuts: list[str]) -> np.ndarray:
        """Row of each cut in the table of known ones, which learns the new ones first."""
        known = self.known
        if self.known_bytes > KNOWN_BYTES:
            self._forget()
            known = self.known
        new = [cut for cut in cuts if cut not in known]
        if new:
            order, sizes, ids = self.encode_new(new)
            known.update(zip([new[i] for i in order.tolist()], range(len(self.sizes), len(self.sizes) + len(new))))
            self.known_bytes += sum(map(len, new)) + _CUT_BYTES * len(new) + ids.nbytes
            self.sizes = np.concatenate((self.sizes, sizes))
            self.ids = np.concatenate((self.ids, ids))
        return np.fromiter(map(known.__getitem__, cuts), np.int64, len(cuts))


def _library_encoder(definition: str) -> Callable[[list[str]], Encoded]:
    """Ids of cuts by the tokenizers library; plain cuts go in joined groups, which is faster."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    size = tokenizer.get_vocab_size()
    opens = np.fromiter(((tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)), bool, size)

    def ids(texts: list[str]) -> list[np.ndarray]:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32) for e in encodings]

    def encode(cuts: list[str]) -> Encoded:
        plain = pc.match_substring_regex(pa.array(cuts), f"^ {_NOT_WHITE}+$").to_numpy(zero_copy_only=False)
        joined = np.flatnonzero(plain)
        names = [cuts[i] for i in joined.tolist()]
        groups = ids(["".join(names[i : i + _JOINED]) for i in range(0, len(names), _JOINED)])
        alone = np.flatnonzero(~plain)
        singles = ids([cuts[i] for i in alone.tolist()])
        flat = np.concatenate([*groups, np.zeros(0, np.uint32)])
        starts = np.flatnonzero(opens[flat])
        return (
            np.concatenate((joined, alone)),
            np.concatenate((np.diff(np.append(starts, len(flat))), np.array([len(s) for s in singles], np.int64))),
            np.concatenate((flat, *singles)),
        )

    return encode


_encoders: dict[str, CutEncoder] = {}


def library_encoder(definition: str) -> CutEncoder:
    """The worker's encoder for one tokenizer definition; it keeps its known cuts between tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = CutEncoder(_library_encoder(definition))
    return _encoders[definition]
