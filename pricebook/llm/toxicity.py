"""Toxicity by multiple-instance learning: document labels train a model of single sentences.

A document is toxic if any of its sentences is, so its score is the noisy-or of its sentence
scores. Training raises the sentences that explain a toxic label and lowers all sentences of
clean documents; afterwards the model says which sentences offend, though no label ever did.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import Scratch
from pricebook.llm.words import Words, coded, slices, texts_of

# Most labelled documents that training reads, per label; drawn by a hash of their key.
TRAINING_DOCUMENTS = 12_000
# Rows of those documents that are read, about; above it, where many rows share a key, some are drawn.
MOST_ROWS = 4 * TRAINING_DOCUMENTS
# Most features that the model weighs, and what each must show in the training documents.
MAX_FEATURES = 20_000
LEAST_TOXIC = 3
LEAST_LIFT = 4.0
OFFENDING = 0.5
# Lengths of the runs of letters that the model sees in words with and without upper and lower case.
CASED_RUNS = (6,)
CASELESS_RUNS = (2, 3, 4)

# Full stops after which no blank is needed.
_STOPS = "[。！？｡।۔؟።]"
_SENTENCE = re.compile(rf"\S.*?(?:{_STOPS}|[.!?](?=\s|$)|(?=\n)|$)")
_FOUND = "array<struct<start:int,end:int,score:double>>"
# Text handled at a time; every sentence and word of it takes part in several arrays.
TEXT_BYTES = 2 << 20


def features(word: str) -> list[str]:
    """What the model sees of a lower-case word: its first letters, so that inflections share, and runs of letters.

    Runs cover what the first letters leave out, so later parts of compounds are seen too. Where the word has
    letters without case, as scripts without blanks do, runs are short and start anywhere.
    """
    letters = "".join(filter(str.isalpha, word))
    if not letters:
        return []
    caseless = not letters.isascii() and any(c == c.upper() for c in letters)
    found = [letters[:k] + "*" * (len(letters) > k) for k in (4, 5, 6)]
    first, sizes = (0, CASELESS_RUNS) if caseless else (6, CASED_RUNS)
    for size in sizes:
        found += ["~" + letters[i : i + size] for i in range(first, len(letters) - size + 1)]
    return list(dict.fromkeys(found))


def sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-case words of all texts and the first word of every sentence."""
    broken = pc.replace_substring(pc.utf8_lower(pc.utf8_trim_whitespace(texts)), "\n", " . ")
    broken = pc.replace_substring_regex(broken, _STOPS, " . ")
    words = coded(pc.ascii_split_whitespace(broken))
    ends = np.fromiter((w.endswith((".", "!", "?")) for w in words.vocabulary), bool, len(words.vocabulary))
    opens = np.append(True, ends[words.codes])[: len(words.codes)]
    opens[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    return words, np.flatnonzero(opens)


@dataclass
class SentenceModel:
    """Weight per feature and a bias; a sentence's score is the logistic of their sum."""

    weights: dict[str, float]
    bias: float

    def weigh(self, vocabulary: list[str]) -> np.ndarray:
        get = self.weights.get
        return np.fromiter((sum(get(f, 0.0) for f in features(w)) for w in vocabulary), float, len(vocabulary))

    def document_scores(self, texts: pa.Array) -> np.ndarray:
        """Noisy-or over the sentences of each text; 0 for a text without words."""
        words, starts = sentences(texts)
        scores = np.zeros(len(texts))
        if len(starts):
            sums = np.add.reduceat(self.weigh(words.vocabulary)[words.codes], starts)
            clean = -np.logaddexp(0.0, sums + self.bias)
            owner = np.searchsorted(words.offsets, starts, "right") - 1
            scores = -np.expm1(np.bincount(owner, clean, len(texts)))
        return scores

    def offending(self, text: str) -> list[dict]:
        """Sentences of a text (code points, end exclusive) that score at least ``OFFENDING``."""
        found = []
        for match in _SENTENCE.finditer(text):
            total = self.bias + self.weigh(match[0].lower().split()).sum()
            if total >= np.log(OFFENDING / (1 - OFFENDING)):
                found.append({"start": match.start(), "end": match.end(), "score": float(1 / (1 + np.exp(-total)))})
        return found


def train(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit the model on documents that ``labels`` (doc_id, toxic 0 or 1) covers.

    At most ``TRAINING_DOCUMENTS`` per label are read; clean ones are weighted up to their
    true number. Null labels are left out; of repeated ones the highest holds. Without both
    labels the model scores every document near 0.
    """
    spark = docs.sparkSession
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("_toxic")
    )
    totals = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return SentenceModel({}, -20.0)
    with Scratch(spark) as scratch:
        drawn = [
            known.where(F.col("_toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
            for t in (0, 1)
        ]
        chosen = scratch.store(drawn[0].union(drawn[1]), "chosen")
        sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        if (rows := sample.count()) > MOST_ROWS:
            sample = sample.sample(MOST_ROWS / rows, seed=0)
        counts = sample.mapInArrow(_feature_counts, "feature string, clean bigint, toxic bigint")
        clean, toxic = (min(totals[t], TRAINING_DOCUMENTS) for t in (0, 1))
        lift = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
        chosen_features = (
            counts.groupBy("feature")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((F.col("toxic") >= LEAST_TOXIC) & (lift >= LEAST_LIFT))
            .orderBy(F.desc("toxic"), "clean", "feature")
            .limit(MAX_FEATURES)
        )
        names = [r.feature for r in chosen_features.select("feature").collect()]
        rows = sample.mapInArrow(_bags(names), "toxic int, plain int, sizes array<int>, features array<int>")
        table = rows.toArrow()
    return _fit(names, table, totals[0] / clean)


def _feature_counts(batches):
    """Clean and toxic documents that hold each feature, per slice."""
    for rows in slices(batches, size=TEXT_BYTES):
        words, _ = sentences(texts_of(rows))
        numbers: dict[str, int] = {}
        of_word = [[numbers.setdefault(f, len(numbers)) for f in features(w)] for w in words.vocabulary]
        sizes = np.array([len(f) for f in of_word], np.int64)
        flat = np.array([f for fs in of_word for f in fs], np.int64)
        pairs = np.unique(words.owners() * len(words.vocabulary) + words.codes)
        owner, code = np.divmod(pairs, max(len(words.vocabulary), 1))
        count, starts = sizes[code], (np.cumsum(sizes) - sizes)[code]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        found = flat[np.repeat(starts - ends + count, count) + np.arange(total)]
        held = np.unique(np.repeat(owner, count) * max(len(numbers), 1) + found)
        owner, found = np.divmod(held, max(len(numbers), 1))
        toxic = rows.column("_toxic").to_numpy(zero_copy_only=False)[owner] > 0
        yield pa.RecordBatch.from_pydict(
            {
                "feature": pa.array(list(numbers), pa.string()),
                "clean": pa.array(np.bincount(found[~toxic], minlength=len(numbers))),
                "toxic": pa.array(np.bincount(found[toxic], minlength=len(numbers))),
            }
        )


def _bags(names: list[str]):
    """Each document as its sentences that hold chosen features, and the number of plain ones."""
    index = {name: i for i, name in enumerate(names)}

    def bags(batches):
        for rows in slices(batches, size=TEXT_BYTES):
            words, starts = sentences(texts_of(rows))
            held = [[index[f] for f in features(w) if f in index] for w in words.vocabulary]
            some = np.fromiter(map(bool, held), bool, len(held))
            at = np.flatnonzero(some[words.codes])
            sentence = np.searchsorted(starts, at, "right") - 1
            total = np.bincount(np.searchsorted(words.offsets, starts, "right") - 1, minlength=rows.num_rows)
            inside: list[dict[int, list[int]]] = [{} for _ in range(rows.num_rows)]
            owner = np.searchsorted(words.offsets, at, "right") - 1
            for o, s, c in zip(owner.tolist(), sentence.tolist(), words.codes[at].tolist()):
                inside[o].setdefault(s, []).extend(held[c])
            yield pa.RecordBatch.from_pydict(
                {
                    "toxic": rows.column("_toxic"),
                    "plain": pa.array([int(t) - len(d) for t, d in zip(total, inside)], pa.int32()),
                    "sizes": pa.array([[len(f) for f in d.values()] for d in inside], pa.list_(pa.int32())),
                    "features": pa.array([[i for f in d.values() for i in f] for d in inside], pa.list_(pa.int32())),
                }
            )

    return bags


def _fit(names: list[str], bags: pa.Table, clean_weight: float, steps: int = 500) -> SentenceModel:
    """Gradient descent (Adam) on the likelihood of the document labels under noisy-or."""
    toxic = bags["toxic"].to_numpy() > 0
    plain = bags["plain"].to_numpy()
    per_bag = pc.list_value_length(bags["sizes"]).to_numpy()
    sizes = bags["sizes"].combine_chunks().flatten().to_numpy()
    used = bags["features"].combine_chunks().flatten().to_numpy()
    bag = np.repeat(np.arange(len(toxic)), per_bag)
    instance = np.repeat(np.arange(len(sizes)), sizes)
    importance = np.where(toxic, 1.0, clean_weight)
    values = np.append(np.ones(len(names)), -5.0)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        bias = values[-1]
        sums = bias + np.bincount(instance, values[used], len(sizes))
        alone = -np.logaddexp(0.0, bias)
        clean = np.bincount(bag, -np.logaddexp(0.0, sums), len(toxic)) + plain * alone
        score = np.clip(-np.expm1(clean), 1e-9, 1.0)
        slope = importance * np.where(toxic, -(1 - score) / score, 1.0)
        by_instance = slope[bag] / (1 + np.exp(-sums))
        gradient = np.append(
            np.bincount(used, by_instance[instance], len(names)),
            by_instance.sum() + (slope * plain).sum() / (1 + np.exp(-bias)),
        )
        gradient = gradient / importance.sum() + 1e-6 * np.append(values[:-1], 0.0)
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return SentenceModel(dict(zip(names, values[:-1].tolist())), float(values[-1]))


def score_documents(docs: DataFrame, model: SentenceModel, locate: bool = True) -> DataFrame:
    """``docs`` with ``score`` and ``offending``, the sentences that raise it.

    Null and empty texts score 0. Columns of ``docs`` named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("score", "offending")]

    def score(batches):
        for rows in slices(batches, size=TEXT_BYTES):
            texts = texts_of(rows)
            scores = shared.value.document_scores(texts)
            found = [
                shared.value.offending(texts[i].as_py()) if locate and s >= OFFENDING else []
                for i, s in enumerate(scores.tolist())
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            columns = [*(rows.column(c) for c in kept), pa.array(scores), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score", "offending"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept).mapInArrow(score, f"{schema}, score double, offending {_FOUND}")
