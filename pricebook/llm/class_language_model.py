"""A class-based bigram language model over a whole corpus.

Exchange clustering moves frequent words between classes for as long as that makes the classes
of neighbouring words tell more about each other. A text's probability is then a chain of class
transitions, times each word's share of its class. Every other word of the corpus, however rare,
joins the class that suits its neighbours best.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import Scratch
from pricebook.llm.words import slices, split_words, texts_of

# Words that are clustered by exchange, the fewest classes, how classes grow with the number of
# different words, and words whose counts and classes travel to every task.
CLUSTERED = 1000
CLASSES = 40
GROWTH = 0.3
SHIPPED = 50_000
SWEEPS = 6
# Stands for the end of a text; no word contains it.
END = "\n"


@dataclass
class ClassModel:
    """Frequent words by class, and what scoring needs of the corpus counts.

    ``others`` holds ``word`` and ``class`` of all words that are not in ``classes``.
    """

    classes: dict[str, int]
    counts: dict[str, int]
    transitions: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int
    others: DataFrame

    @property
    def rest(self) -> int:
        """Stands for the class of words that the corpus does not hold."""
        return len(self.class_tokens) - 1


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over every whole text; each text adds one ``END``."""

    def count(batches):
        for rows in slices(batches):
            words = split_words(texts_of(rows))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.RecordBatch.from_pydict(
                {
                    "word": pa.array([*words.vocabulary, END], pa.string()),
                    "n": pa.array(np.append(counts, rows.num_rows).astype(np.int64)),
                }
            )

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _numbered(words, numbers: dict[str, int], other: int, end: int) -> np.ndarray:
    """Numbers of all words of a slice in order, with ``end`` after each text."""
    codes = np.fromiter((numbers.get(w, other) for w in words.vocabulary), np.int64, len(words.vocabulary))
    return np.insert(codes[words.codes], words.offsets[1:], end)


def exchange(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word from counts of neighbouring words (square matrix, first word by row).

    Words start in classes by turns. Each in order of number moves to the class that raises the
    mutual information of neighbouring classes the most, until no word moves or ``sweeps`` end.
    """
    size = len(pairs)
    own = np.arange(size) % classes
    member = np.eye(classes)[own]
    left, right = member.T @ pairs, pairs @ member

    def worth(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1e-300))

    table = left @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(size):
            before, after, self_pair = left[:, word].copy(), right[word].copy(), pairs[word, word]
            was = own[word]
            before[was] -= self_pair
            after[was] -= self_pair
            table[was] -= after
            table[:, was] -= before
            table[was, was] -= self_pair
            rows, columns = table.sum(1), table.sum(0)
            out, into = after.sum() + self_pair, before.sum() + self_pair
            gain = (worth(table + after) - worth(table)).sum(1) + (worth(table.T + before) - worth(table.T)).sum(1)
            corner = np.diag(table)
            gain += worth(corner + after + before + self_pair) + worth(corner) - worth(corner + after) - worth(corner + before)
            gain -= worth(rows + out) - worth(rows) + worth(columns + into) - worth(columns)
            best = int(gain.argmax()) if gain.max() > gain[was] + 1e-6 else int(was)
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pair
            if best != was:
                moved += 1
                own[word] = best
                left[was] -= pairs[word]
                left[best] += pairs[word]
                right[:, was] -= pairs[:, word]
                right[:, best] += pairs[:, word]
        if not moved:
            break
    return own


def _chances(transitions: np.ndarray, class_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each class after each other (smoothed towards class frequency), and its frequency."""
    share = (class_tokens + 1) / (class_tokens + 1).sum()
    return (transitions + 10 * share) / (transitions.sum(1, keepdims=True) + 10), share


def _pull(transitions: np.ndarray, class_tokens: np.ndarray) -> np.ndarray:
    """How much a neighbour speaks for each class of a word: rows are classes before it, then after it."""
    chances, share = _chances(transitions, class_tokens)
    gain = np.log(chances / share)
    gain[-1], gain[:, -1] = 0, 0
    return np.concatenate((gain[:, :-2], gain.T[:, :-2]))


def _placed(contexts: DataFrame, pull: np.ndarray) -> DataFrame:
    """``word``, its best ``class``, and ``near``: how often (``n``) it has each ``context``, a row of ``pull``."""
    kind = contexts.schema["word"].dataType.simpleString()
    near = "array<struct<context:int,n:bigint>>"

    def place(batches):
        for rows in batches:
            if rows.num_rows:
                lists = rows.column("near")
                owner = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
                context, times = (c.to_numpy() for c in lists.flatten().flatten())
                counts = np.zeros((rows.num_rows, len(pull)))
                counts[owner, context] = times
                best = pa.array((counts @ pull).argmax(axis=1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([rows.column("word"), best, lists], names=["word", "class", "near"])

    summed = contexts.groupBy("word", "context").agg(F.sum("n").alias("n"))
    grouped = summed.groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("near"))
    return grouped.mapInArrow(place, f"word {kind}, class int, near {near}")


def _frequent_contexts(docs: DataFrame, numbers: dict[str, int], labels: np.ndarray, width: int) -> DataFrame:
    """Classes (``labels`` by number) before and after each numbered word, as ``word``, ``context`` and ``n``."""
    other, end = len(numbers), len(numbers) + 1

    def count(batches):
        sums = np.zeros(len(labels) * 2 * width, np.int64)
        for rows in slices(batches):
            chain = np.append(end, _numbered(split_words(texts_of(rows)), numbers, other, end))
            before, after = chain[:-1], chain[1:]
            np.add.at(sums, after * 2 * width + labels[before], 1)
            np.add.at(sums, before * 2 * width + width + labels[after], 1)
        found = np.flatnonzero(sums[: other * 2 * width])
        word, context = np.divmod(found, 2 * width)
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(word.astype(np.int32)), "context": pa.array(context.astype(np.int32)), "n": pa.array(sums[found])}
        )

    return docs.select("text").mapInArrow(count, "word int, context int, n bigint")


def _neighbours(docs: DataFrame, classes: dict[str, int], width: int) -> DataFrame:
    """All pairs of neighbouring words, counted as ``word``, ``following``, ``context`` and ``n``.

    Pairs of words in ``classes`` have only a context, first class times ``width`` plus second. Any
    other word has its neighbours' classes as contexts (see ``_pull``), and pairs of two such words come by name too.
    """
    end, rest = width - 2, width - 1

    def count(batches):
        known = np.zeros(width * width, np.int64)
        for rows in slices(batches):
            words = split_words(texts_of(rows))
            chain = np.append(end, _numbered(words, classes, rest, end))
            codes = np.append(-1, np.insert(words.codes.astype(np.int64), words.offsets[1:], -1))
            before, after = chain[:-1], chain[1:]
            rare_before, rare_after = before == rest, after == rest
            plain = ~rare_before & ~rare_after
            known += np.bincount(before[plain] * width + after[plain], minlength=width * width)
            contexts = np.concatenate(
                (codes[1:][rare_after] * 2 * width + before[rare_after], codes[:-1][rare_before] * 2 * width + width + after[rare_before])
            )
            contexts, times = np.unique(contexts, return_counts=True)
            word, context = np.divmod(contexts, 2 * width)
            both = rare_before & rare_after
            names = pa.array(words.vocabulary, pa.string())
            yield _counted(names.take(pa.array(word)), None, context, times)
            size = max(len(words.vocabulary), 1)
            pairs, times = np.unique(codes[:-1][both] * size + codes[1:][both], return_counts=True)
            first, second = (names.take(pa.array(c)) for c in np.divmod(pairs, size))
            yield _counted(first, second, None, times)
        found = np.flatnonzero(known)
        yield _counted(None, None, found, known[found])

    return docs.select("text").mapInArrow(count, "word string, following string, context int, n bigint")


def _counted(word, following, context, times: np.ndarray) -> pa.RecordBatch:
    size = len(times)
    columns = {
        "word": pa.nulls(size, pa.string()) if word is None else word,
        "following": pa.nulls(size, pa.string()) if following is None else following,
        "context": pa.nulls(size, pa.int32()) if context is None else pa.array(context.astype(np.int32)),
        "n": pa.array(times.astype(np.int64)),
    }
    return pa.RecordBatch.from_pydict(columns)


def train(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """Learn classes and their transitions from all of ``docs``; ``counts`` is their stored ``count_words``."""
    total = counts.agg(F.sum("n"), F.count("*")).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(SHIPPED).collect()
    shipped = {r.word: r.n for r in top}
    numbers = {word: i for i, word in enumerate(shipped)}
    clustered = dict(list(numbers.items())[:CLUSTERED])
    core = len(clustered)
    size = core + 2

    def neighbours(batches):
        sums = np.zeros(size * size, np.int64)
        for rows in slices(batches):
            chain = np.append(core + 1, _numbered(split_words(texts_of(rows)), clustered, core, core + 1))
            sums += np.bincount(chain[:-1] * size + chain[1:], minlength=size * size)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(found), "n": pa.array(sums[found])})

    rows = docs.select("text").mapInArrow(neighbours, "pair bigint, n bigint")
    summed = rows.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[summed["pair"].to_numpy()] = summed["n"].to_numpy()
    pairs = pairs.reshape(size, size)
    classes = min(max(CLASSES, int(total[1] ** GROWTH)), max(core, 1))
    end, rest, width = classes, classes + 1, classes + 2
    own = np.append(exchange(pairs[:core, :core], classes), (rest, end)).astype(int)
    member = np.eye(width)[own]
    transitions, class_tokens = member.T @ pairs @ member, pairs.sum(0) @ member

    labels = np.full(len(shipped) + 2, rest)
    labels[:core], labels[-1] = own[:core], end
    if len(shipped) > core:
        contexts = _frequent_contexts(docs, numbers, labels, width).where(F.col("word") >= core)
        placed = _placed(contexts, _pull(transitions, class_tokens)).select("word", "class").toArrow()
        labels[placed["word"].to_numpy()] = placed["class"].to_numpy()
    known = dict(zip(shipped, labels.tolist()))

    with Scratch(docs.sparkSession) as scratch:
        near = scratch.store(_neighbours(docs, known, width), "neighbours")
        transitions = np.zeros((width, width))

        def add(found: DataFrame) -> None:
            table = found.groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
            np.add.at(transitions, (table["a"].to_numpy(), table["b"].to_numpy()), table["n"].to_numpy())

        add(near.where("word IS NULL").select(F.expr(f"int(context div {width})").alias("a"), (F.col("context") % width).alias("b"), "n"))
        pull = _pull(transitions, transitions.sum(0))
        placed = scratch.store(_placed(near.where("word IS NOT NULL AND following IS NULL"), pull), "placed")
        others = scratch.result(placed.select("word", "class"), "others")
        beside = placed.select("class", F.inline("near")).withColumn("near", F.col("context") % width).where(F.col("near") != rest)
        leads = F.col("context") < width
        add(beside.select(F.when(leads, F.col("near")).otherwise(F.col("class")).alias("a"), F.when(leads, F.col("class")).otherwise(F.col("near")).alias("b"), "n"))
        first = placed.select("word", F.col("class").alias("a"))
        second = placed.select(F.col("word").alias("following"), F.col("class").alias("b"))
        add(near.where("following IS NOT NULL").select("word", "following", "n").join(first, "word").join(second, "following"))
    class_words = np.bincount(labels[:-2], minlength=width).astype(float)
    for row in others.groupBy("class").count().collect():
        class_words[row["class"]] += row["count"]
    class_tokens = transitions.sum(0)
    class_words[end] = class_tokens[end] > 0
    return ClassModel(known, shipped, transitions, class_tokens, class_words, int(total[0] or 0), int(total[1]), others)


def _steps(model: ClassModel) -> tuple[np.ndarray, np.ndarray]:
    """Log10 of class transitions and of each class's denominator.

    A word that the corpus does not hold is as likely after any class as it is on its own.
    """
    moves = np.log10(_chances(model.transitions, model.class_tokens)[0])
    moves[:, -1] = -math.log10(model.tokens + model.words + 1)
    inside = np.log10(np.maximum(model.class_tokens + model.class_words, 1))
    inside[-1] = 0
    return moves, inside


def _rare_steps(grouped: DataFrame, moves: np.ndarray, inside: np.ndarray) -> DataFrame:
    """What the rare words of each ``row`` (``found``, in any order) add to its chain of classes."""

    def add(batches):
        for rows in batches:
            if rows.num_rows:
                lists = rows.column("found")
                owner = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
                place, before, after, own = (c.to_numpy() for c in lists.flatten().flatten())
                order = np.lexsort((place, owner))
                before, after, own = before[order], after[order], own[order]
                before = np.where(before < 0, np.roll(own, 1), before)
                steps = moves[before, own] - inside[own] + np.where(after < 0, 0.0, moves[own, after])
                sums = np.bincount(owner, steps, rows.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), rows.column("_found"), rows.column("_logs"), pa.array(sums)],
                    names=["row", "_found", "_logs", "_chain"],
                )

    return grouped.mapInArrow(add, "row bigint, _found bigint, _logs double, _chain double")


def score(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, and its unigram score with one added to each count.

    Returns ``doc_id``, ``n_tokens`` (with the end), ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    Frequent words are scored where they stand; the others of a document travel with the classes
    beside them to the table of such words, where none is frequent enough to crowd a task. Null texts count as
    empty; rows that share a key are scored apart; other columns are ignored.
    """
    moves, inside = _steps(model)
    rest = model.rest
    end = rest - 1
    shared = docs.sparkSession.sparkContext.broadcast((model.classes, model.counts))

    def parts(batches):
        known, known_counts = shared.value
        for rows in slices(batches):
            words = split_words(texts_of(rows))
            classes = _numbered(words, known, rest, end)
            ends = words.offsets[1:] + np.arange(1, len(words.offsets))
            before = np.append(end, classes[:-1])
            own, plain = classes != rest, (classes != rest) & (before != rest)
            steps = np.where(plain, moves[before, classes], 0.0) - np.where(own, inside[classes], 0.0)
            chain = np.add.reduceat(steps, np.append(0, ends[:-1])) if len(ends) else np.zeros(0)
            size = len(words.vocabulary)
            count = np.fromiter((known_counts.get(w, 0) for w in words.vocabulary), np.int64, size)
            owner = words.owners()
            shipped = count[words.codes]
            logs = np.bincount(owner, np.log10(shipped + 1.0), rows.num_rows)
            found = np.bincount(owner, shipped > 0, rows.num_rows)
            rare = np.flatnonzero(~own)
            cuts = pa.array(np.searchsorted(rare, np.append(0, ends)), pa.int32())
            codes = np.insert(words.codes.astype(np.int64), words.offsets[1:], -1)[rare]
            names = pa.array(words.vocabulary, pa.string()).take(pa.array(codes))
            beside = [np.where(c == rest, -1, c).astype(np.int32) for c in (before[rare], classes[rare + 1])]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id"),
                    "n_tokens": pa.array(np.diff(ends, prepend=0).astype(np.int64)),
                    "found": pa.array(found.astype(np.int64)),
                    "logs": pa.array(logs),
                    "chain": pa.array(chain),
                    "rare": pa.ListArray.from_arrays(cuts, names),
                    "place": pa.ListArray.from_arrays(cuts, pa.array(rare.astype(np.int32))),
                    "before": pa.ListArray.from_arrays(cuts, pa.array(beside[0])),
                    "after": pa.ListArray.from_arrays(cuts, pa.array(beside[1])),
                }
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_tokens bigint, found bigint, logs double, chain double, "
    schema += "rare array<string>, place array<int>, before array<int>, after array<int>"
    with Scratch(docs.sparkSession) as scratch:
        scored = docs.select("doc_id", "text").mapInArrow(parts, schema)
        scored = scratch.store(scored.withColumn("row", F.monotonically_increasing_id()), "parts")
        rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), "place", "before", "after")))
        rare = rare.toDF("row", "word", "place", "before", "after").join(counts.join(model.others, "word"), "word", "left")
        found = F.struct("place", "before", "after", F.coalesce("class", F.lit(rest)).alias("class"))
        grouped = rare.groupBy("row").agg(
            F.count("n").alias("_found"), F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0)).alias("_logs"), F.collect_list(found).alias("found")
        )
        rare_sums = _rare_steps(grouped, moves, inside)
        ends = model.class_tokens[end]
        logs = F.col("logs") + F.coalesce("_logs", F.lit(0.0)) + F.lit(math.log10(ends + 1))
        whole = math.log10(model.tokens + model.words + 1)
        return scratch.result(
            scored.join(rare_sums, "row", "left").select(
                "doc_id",
                "n_tokens",
                (F.col("found") + F.coalesce("_found", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
                F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                (logs - F.col("n_tokens") * F.lit(whole)).alias("base_score"),
                (logs + F.col("chain") + F.coalesce("_chain", F.lit(0.0))).alias("score"),
            )
        )
