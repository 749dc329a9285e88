"""Quality of documents from their lines, labelled good or bad by a linear-chain conditional random field.

Each line is described by itself and by its neighbours, and the chain ties a line's label to the ones beside
it, so an odd line amid prose is judged differently from one amid junk. Only documents have labels. Lines of
good ones count as good; which lines of a bad one are bad is settled by turns with the model. A document's
quality is the share of its text that lies in good lines, by their forward-backward marginals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import Scratch
from pricebook.llm.words import coded, slices, texts_of

# Most labelled documents that training reads, per label, drawn by a hash of their key; longer ones than
# these many characters are left to scoring.
TRAINING_DOCUMENTS = 2_000
LONGEST_TRAINING = 20_000
# Each property of lines is cut into at most this many ranges: half of them of equal frequency over all lines,
# half over lines that have the property at all, as rare ones tell most.
RANGES = 12
ROUNDS, STEPS = 3, 80

# Kinds of bytes that lines are described by.
KINDS = {
    "symbols": b"#*$%&|<>~^=_@\\{}[]",
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "calls": b"!?",
    "marks": b".,;:-'\"()/",
}
PROPERTIES = (*KINDS, "words", "word_length", "repeated_words", "repeated_line", "closed")
GOOD, BAD = 0, 1


@dataclass
class Lines:
    """Lines with a word of several texts; text ``i`` owns those from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    sizes: np.ndarray
    properties: np.ndarray


def describe_lines(texts: pa.Array) -> Lines:
    """Size in bytes and properties of every line, one row per line and one column per property."""
    split = pc.split_pattern(texts, "\n")
    all_lines = split.flatten()
    words = coded(pc.ascii_split_whitespace(all_lines))
    counts = np.diff(words.offsets)
    held = counts > 0
    offsets = np.append(0, np.cumsum(held))[split.offsets.to_numpy() - split.offsets[0].as_py()]
    lines, counts = all_lines.filter(pa.array(held)), counts[held]
    sizes = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(lines.cast(pa.binary()).to_pylist()), np.uint8)

    def share(kind: bytes) -> np.ndarray:
        of_kind = np.zeros(256, bool)
        of_kind[list(kind)] = True
        return np.diff(np.append(0, np.cumsum(of_kind[data]))[np.append(0, ends)]) / counts

    # A word counts as repeated if it is one of the two before it.
    line_of = np.repeat(np.arange(len(counts)), counts)
    repeated = np.zeros(len(line_of), bool)
    for back in (1, 2):
        same = (words.codes[back:] == words.codes[:-back]) & (line_of[back:] == line_of[:-back])
        repeated[back:] |= same
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.zeros(len(code), bool)
    first[np.unique(owner * (len(code) + 1) + code, return_index=True)[1]] = True
    closed = pc.match_substring_regex(lines, r"[.!?。！？:;)\"']\s*$").to_numpy(zero_copy_only=False)
    columns = [
        *map(share, KINDS.values()), counts, sizes / counts,
        np.bincount(line_of, repeated, len(counts)) / counts, ~first, closed,
    ]
    return Lines(offsets, sizes, np.stack(columns, axis=1).astype(np.float32))


def _scan(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices (last axis: lines) from each chain's first line up to every line.

    Doubling the reach of every product takes the logarithm of the longest chain in passes over all lines.
    Products are scaled to stay finite.
    """
    reach, longest = 1, place.max(initial=0)
    while reach <= longest:
        left, right = steps[:, :, :-reach], steps[:, :, reach:]
        product = left[:, 0, None] * right[0][None] + left[:, 1, None] * right[1][None]
        product /= product.max(axis=(0, 1))
        longer = np.where(place[reach:] >= reach, product, right)
        steps = np.concatenate([steps[:, :, :reach], longer], axis=2)
        reach *= 2
    return steps


@dataclass
class LineModel:
    """Weights of property ranges for a line, the one before and the one after; transitions; calibration."""

    cuts: list[np.ndarray]
    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    usual: float = 0.5

    def ranges(self, lines: Lines) -> np.ndarray:
        """Index of each line's weights: its own ranges, then those of its neighbours (0 beyond the text)."""
        width = RANGES + 1
        own = np.stack([
            np.searchsorted(cut, lines.properties[:, i]) + 1 + i * width for i, cut in enumerate(self.cuts)
        ], axis=1) if len(lines.sizes) else np.zeros((0, len(self.cuts)), int)
        beyond = np.arange(len(self.cuts)) * width
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        starts, ends = lines.offsets[:-1], lines.offsets[1:]
        filled = ends > starts
        before[starts[filled]], after[ends[filled] - 1] = beyond, beyond
        block = len(self.cuts) * width
        return np.concatenate([own, before + block, after + 2 * block], axis=1)

    def marginals(self, ranges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is bad, and of each pair of labels with the line before it (2 x 2 x lines)."""
        count = len(ranges)
        if not count:
            return np.zeros(0), np.zeros((2, 2, 0))
        lean = np.clip(self.weights[ranges].sum(axis=1), -30, 30)
        emit = np.stack([np.exp(-np.maximum(lean, 0)), np.exp(np.minimum(lean, 0))])
        place = np.arange(count) - np.repeat(offsets[:-1], np.diff(offsets))
        left = np.repeat(offsets[1:], np.diff(offsets)) - 1 - np.arange(count)
        steps = np.exp(self.moves)[:, :, None] * emit[None]
        forward = _scan(np.where(place == 0, emit[None], steps), place)[0]
        # The same products over reversed lines, each step leading from the line after it.
        following = np.where(left == 0, 1.0, np.roll(steps, -1, axis=2))
        backward = _scan(following.transpose(1, 0, 2)[:, :, ::-1], left[::-1])[0, :, ::-1]
        both = forward * backward
        pairs = np.roll(forward, 1, axis=1)[:, None] * steps * backward[None]
        return both[BAD] / both.sum(axis=0), np.where(place == 0, 0.0, pairs / pairs.sum(axis=(0, 1)))

    def good_share(self, lines: Lines) -> np.ndarray:
        """Share of each text's bytes that lies in good lines; not a number for a text without lines."""
        bad, _ = self.marginals(self.ranges(lines), lines.offsets)
        owner = np.repeat(np.arange(len(lines.offsets) - 1), np.diff(lines.offsets))
        texts = len(lines.offsets) - 1
        with np.errstate(invalid="ignore"):
            return np.bincount(owner, (1 - bad) * lines.sizes, texts) / np.bincount(owner, lines.sizes, texts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is good; texts without a word get the share of good ones in training."""
        share = self.good_share(describe_lines(texts))
        return np.where(np.isnan(share), self.usual, _logistic(self.slope * share + self.offset))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class _Climb:
    """Adam: steps along a gradient, scaled by its recent size."""

    def __init__(self, size: float):
        self.size, self.mean, self.spread, self.n = size, 0.0, 0.0, 0

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        self.n += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.spread = 0.99 * self.spread + 0.01 * gradient**2
        return self.size * (self.mean / (1 - 0.9**self.n)) / (np.sqrt(self.spread / (1 - 0.99**self.n)) + 1e-8)


def _cuts(values: np.ndarray) -> np.ndarray:
    """Upper ends of a property's ranges but the last."""
    shares = np.arange(RANGES // 2) / (RANGES // 2)
    return np.unique([np.quantile(part, shares) for part in (values, values[values > 0]) if len(part)])


def fit(texts: pa.Array, quality: np.ndarray) -> LineModel:
    """Train on whole documents with labels 0 and 1."""
    lines = describe_lines(texts)
    cuts = [_cuts(column) for column in lines.properties.T]
    model = LineModel(cuts, np.zeros(3 * len(cuts) * (RANGES + 1)), np.zeros((2, 2)), usual=float(quality.mean()))
    ranges = model.ranges(lines)
    owner = np.repeat(np.arange(len(quality)), np.diff(lines.offsets))
    inner = np.flatnonzero(np.diff(owner, prepend=-1) == 0)
    of_bad = quality[owner] == 0
    label = of_bad.astype(float)
    # Both kinds of documents weigh the same, whatever the length and number of each.
    weight = np.where(of_bad, 0.5 / max(of_bad.sum(), 1), 0.5 / max((~of_bad).sum(), 1))
    for turn in range(ROUNDS):
        climb_weights, climb_moves = _Climb(0.1), _Climb(0.1)
        for _ in range(STEPS):
            bad, pairs = model.marginals(ranges, lines.offsets)
            slope = np.bincount(ranges.ravel(), np.repeat(weight * (label - bad), ranges.shape[1]), len(model.weights))
            now, before = label[inner], label[inner - 1]
            seen = np.stack([1 - before, before])[:, None] * np.stack([1 - now, now])[None]
            change = (weight[inner] * (seen - pairs[:, :, inner])).sum(axis=2)
            model.weights += climb_weights(slope - 1e-4 * model.weights)
            model.moves += climb_moves(change - 1e-4 * model.moves)
        if turn < ROUNDS - 1:
            bad, _ = model.marginals(ranges, lines.offsets)
            # A bad document keeps at least its worst line.
            worst = np.zeros(len(quality))
            np.maximum.at(worst, owner, bad)
            label = (of_bad & ((bad > 0.5) | (bad == worst[owner]))).astype(float)
    _calibrate(model, lines, quality)
    return model


def _calibrate(model: LineModel, lines: Lines, quality: np.ndarray) -> None:
    """Turn good shares into chances by logistic regression on the training documents."""
    share = model.good_share(lines)
    known = ~np.isnan(share)
    inputs, values, climb = np.stack([share[known], np.ones(known.sum())], axis=1), np.array([4.0, -2.0]), _Climb(0.1)
    for _ in range(3_000):
        values += climb((inputs * (quality[known] - _logistic(inputs @ values))[:, None]).mean(axis=0) - 1e-4 * values)
    model.slope, model.offset = max(float(values[0]), 0.0), float(values[1])


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learn from documents that ``labels`` (doc_id, quality 0 or 1) covers.

    At most ``TRAINING_DOCUMENTS`` rows of each label reach the driver. Null labels are left out; of
    repeated ones the lowest holds. With labels of one kind only, or none, all texts score alike.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    with Scratch(docs.sparkSession) as scratch:
        # One key may hold many rows: rows are drawn, not keys.
        rows = docs.where(F.length("text") <= LONGEST_TRAINING).select("doc_id", F.xxhash64("doc_id", "text").alias("_row"))
        judged = scratch.store(rows.join(known, "doc_id").distinct(), "judged")
        shares = {r["_quality"]: r["count"] for r in judged.groupBy("_quality").count().collect()}
        drawn = [judged.where(F.col("_quality") == q).orderBy("_row").limit(TRAINING_DOCUMENTS) for q in (0, 1)]
        chosen = scratch.store(drawn[0].union(drawn[1]), "chosen")
        sample = (
            docs.where(F.length("text") <= LONGEST_TRAINING)
            .select("text", F.xxhash64("doc_id", "text").alias("_row"))
            .join(F.broadcast(chosen.select("_row", "_quality")), "_row")
            .dropDuplicates(["_row"])
            .select("text", "_quality")
            .toArrow()
        )
    good = shares.get(1, 0) / max(sum(shares.values()), 1) if shares else 0.5
    quality = sample["_quality"].to_numpy().astype(np.int64)
    if len(set(quality.tolist())) < 2:
        return LineModel([np.zeros(0)] * len(PROPERTIES), np.zeros(3 * len(PROPERTIES) * (RANGES + 1)), np.zeros((2, 2)), 0.0, 0.0, good)
    model = fit(sample["text"].combine_chunks(), quality)
    model.usual = good
    return model


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with ``score``, the chance that a document is good, for every whole text.

    Null and empty texts get the usual share of good documents. A column of ``docs`` named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "score"]

    def score(batches):
        for rows in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), pa.array(shared.value.scores(texts_of(rows)))], names=[*kept, "score"]
            )

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept).mapInArrow(score, f"{schema}, score double")
