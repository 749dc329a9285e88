"""Draw documents that resemble a target collection, by the importance of their word runs.

Features are runs of one to three words, hashed into buckets by CRC-32. An automaton (Aho-Corasick)
over the distinct words seen so far, each bounded by blanks, reads a text once and gives each word's
checksum and length. The checksum of a run follows from those of its words, so runs are neither
built nor hashed. Words that the automaton doesn't know yet are hashed directly and join it.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.numbering import numbered
from pricebook.llm.storage import Scratch
from pricebook.llm.words import slices, texts_of

BUCKETS = 10_000
LONGEST_RUN = 3
# Most words that a task's automaton holds, and the longest ones; others are hashed where they occur.
KNOWN_WORDS = 150_000
KNOWN_LENGTH = 40
# Words are made of digits, a to z and all characters beyond ASCII; A to Z count as lower case.
BLANK = ord(" ")
AS_WORDS = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else BLANK for c in range(256)
)
# Checksums are moved past up to this many bytes by one table, further ones by doubling.
TABLE_LENGTH = 256


def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a checksum's four bytes become when further bytes follow: by their number, and by its doublings."""
    bytes_ = np.arange(256, dtype=np.uint32)
    remainder = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    step = np.stack([bytes_ << np.uint32(8 * k) for k in range(4)])
    by_length = np.zeros((TABLE_LENGTH, 4, 256), np.uint32)
    for length in range(TABLE_LENGTH):
        by_length[length] = step
        step = (step >> np.uint32(8)) ^ remainder[step & np.uint32(255)]
    doublings = [step]
    for _ in range(23):
        doublings.append(_moved(doublings[-1], doublings[-1]))
    return by_length, np.stack(doublings)


def _moved(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce([table[k][(sums >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)])


BY_LENGTH, DOUBLINGS = _checksum_tables()


def followed(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of texts as they enter the checksum of a longer text that goes on for ``lengths`` bytes."""
    short = lengths % TABLE_LENGTH
    result = np.bitwise_xor.reduce([BY_LENGTH[short, k, (sums >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)])
    long = np.flatnonzero(lengths >= TABLE_LENGTH)
    times = lengths[long] // TABLE_LENGTH
    for bit, table in enumerate(DOUBLINGS):
        odd = long[(times >> bit) & 1 > 0]
        if len(odd):
            result[odd] = _moved(result[odd], table)
    return result


class WordSums:
    """Checksum of each word of a text, from an automaton that learns the words it meets."""

    def __init__(self):
        self.automaton = ahocorasick.Automaton()
        self.sums = np.zeros(0, np.uint32)
        self.words: dict[str, int] = {}
        self.built = 0

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and checksum of each word; ``text`` begins and ends with a blank."""
        inside = np.frombuffer(text, np.uint8) != BLANK
        turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = turns[::2], turns[1::2]
        sums, known = np.zeros(len(starts), np.uint32), np.zeros(len(starts), bool)
        # One character a byte, so that positions are those of bytes.
        read = text.decode("latin-1")
        if self.built:
            found = np.fromiter(itertools.chain.from_iterable(self.automaton.iter(read)), np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, found[:, 0])
            sums[at], known[at] = self.sums[found[:, 1]], True
        fresh: dict[str, int] = {}
        unknown = np.flatnonzero(~known)
        for i, start, end in zip(unknown.tolist(), starts[unknown].tolist(), ends[unknown].tolist()):
            word = read[start:end]
            value = fresh.get(word)
            if value is None:
                value = fresh[word] = zlib.crc32(text[start:end])
            sums[i] = value
        self._learn(fresh)
        return starts, ends - starts, sums

    def _learn(self, fresh: dict[str, int]) -> None:
        for word, value in itertools.islice(fresh.items(), KNOWN_WORDS - len(self.words)):
            if len(word) <= KNOWN_LENGTH:
                self.words[word] = value
        # Building takes time in proportion to all words, so it waits until they have grown by half.
        if len(self.words) > 1.5 * self.built or len(self.words) == KNOWN_WORDS > self.built:
            for i, word in enumerate(itertools.islice(self.words, self.built, None), start=self.built):
                self.automaton.add_word(f" {word} ", i)
            self.automaton.make_automaton()
            self.sums, self.built = np.fromiter(self.words.values(), np.uint32, len(self.words)), len(self.words)


@dataclass
class Runs:
    """Bucket of every run of words and the text that it belongs to; ``words`` counts words per text."""

    buckets: np.ndarray
    owners: np.ndarray
    words: np.ndarray


def word_runs(texts: pa.Array, word_sums: WordSums) -> Runs:
    """All runs of one to ``LONGEST_RUN`` consecutive words of each text, repeats included."""
    encoded = [t.encode() for t in texts.to_pylist()]
    bounds = np.cumsum([1, *(len(t) + 1 for t in encoded)])
    starts, lengths, sums = word_sums(b" %b " % b" ".join(encoded).translate(AS_WORDS))
    owner = np.searchsorted(bounds, starts, "right") - 1
    # A run's next word comes after one blank.
    blank = np.full(len(sums), zlib.crc32(b" "), np.uint32)
    after_blank = followed(blank, lengths) ^ sums
    runs, buckets, owners = sums, [sums % BUCKETS], [owner]
    for more in range(1, LONGEST_RUN):
        runs = followed(runs[:-1], lengths[more:] + 1) ^ after_blank[more:]
        whole = owner[more:] == owner[: len(owner) - more]
        buckets.append(runs[whole] % BUCKETS)
        owners.append(owner[more:][whole])
    return Runs(np.concatenate(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(encoded)))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, word_sums = np.zeros(BUCKETS, np.int64), WordSums()
        for rows in slices(batches):
            total += np.bincount(word_runs(texts_of(rows), word_sums).buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    result = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():
        result[row.bucket] = row.n
    return result


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to that in the source, in thousandths, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
        for s, t in zip(source.tolist(), target.tolist())
    ])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of gains over a document's word runs."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_sums = WordSums()
        for rows in slices(batches):
            runs = word_runs(texts_of(rows), word_sums)
            count = np.bincount(runs.owners, minlength=rows.num_rows)
            # Sums of whole numbers below 2^53 are exact in doubles.
            total = np.bincount(runs.owners, shared.value[runs.buckets], rows.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(runs.words), pa.array(count), pa.array(total)],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weights, f"doc_id {key}, n_words bigint, n_features bigint, weight bigint")


def random_gain(key: Column, seed: int) -> Column:
    """A Gumbel draw in thousandths that depends on the key alone: highest sums are a weighted sample."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int, scratch: Scratch) -> DataFrame:
    """Weight and score of every document, with the ``rank`` (from 1) of those drawn to resemble ``target``.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those with the highest
    scores, ties by ``doc_id``. Null and empty texts weigh 0 and are never drawn; rows that share a key
    are told apart by their order alone. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = scratch.store(
        weigh(docs, gains).withColumn("score", (F.col("weight") + random_gain(F.col("doc_id"), seed)).cast("bigint")), "scored"
    )
    enough = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    drawn = percent * scored.where(enough).count() // 100
    # Documents with enough words come first, so a drawn one's place is its rank.
    placed = numbered(scored, [enough.desc(), F.desc("score"), F.asc("doc_id")], scratch, "ranked")
    return placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
