"""Quality rules: an ordered list of readable threshold rules, learned by sequential covering.

A rule is a conjunction such as ``repeated >= 0.31 AND n_words >= 64`` that marks poor documents.
Rules grow on two thirds of the labelled documents, one condition at a time by information
gain, and are pruned on the other third; the documents that a rule covers leave, and the next
rule starts. Statistics, learning and the resulting expression are all native Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import Scratch

BLANKS = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# What rules may test, by document_statistics' columns.
FEATURES = {
    "n_words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated": "n_repeat_words / greatest(n_words, 1)",
}
THRESHOLDS = 63
MAX_RULES = 8
MAX_CONDITIONS = 4
# A rule stays if so many held-back documents are poor, and so large a share of those it covers.
LEAST_COVERED = 5
LEAST_PRECISION = 0.9


def document_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Word and line statistics of every whole text, one row per row of ``docs``, after its columns ``keep``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (of those, equal to an earlier one) and ``n_repeat_words`` (words in
    windows of three words that occur twice or more). A null text has no words. A 64-bit hash
    whose lowest bits make room for the window's position brings equal windows together in one
    sort of plain numbers; where hashes agree, the words themselves are compared.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    none = F.array().cast("array<string>")
    words = docs.select(
        *keep,
        text.alias("_text"),
        F.when(trimmed == "", none).otherwise(F.split(trimmed, WORD_GAP)).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("_lines"),
    )
    count = F.size("_words")
    bits = F.ceil(F.log2(F.greatest(count, F.lit(2)))).cast("int")

    def window(word: Column, at: Column) -> Column:
        hashed = F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2))
        return hashed.bitwiseAND(F.bitwise_not(F.col("_mask"))).bitwiseOR(at.cast("bigint"))

    counted = words.select(
        "*",
        count.alias("_n"),
        bits.alias("_bits"),
        (F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1).alias("_mask"),
    ).select(
        *keep,
        F.col("_n").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.octet_length("_text") - F.octet_length(F.regexp_replace("_text", SYMBOLS, "")))
        .cast("bigint")
        .alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        "_bits",
        "_mask",
        "_words",
        F.sort_array(F.transform(F.slice("_words", 1, F.greatest(F.col("_n") - 2, F.lit(0))), window)).alias("_windows"),
    )

    def repeated(this: Column, at: Column) -> Column:
        def agrees(other: Column) -> Column:
            upper = F.call_function("shiftrightunsigned", this.bitwiseXOR(other), F.col("_bits"))
            return F.coalesce(upper == 0, F.lit(False))

        def equal(other: Column) -> Column:
            own, found = (w.bitwiseAND(F.col("_mask")).cast("int") for w in (this, other))
            pairs = [F.get("_words", own + k) == F.get("_words", found + k) for k in range(3)]
            return pairs[0] & pairs[1] & pairs[2]

        def same(step: int) -> Column:
            near, far = F.get("_windows", at + step), F.get("_windows", at + 2 * step)
            return agrees(near) & (equal(near) | (agrees(far) & equal(far)))

        return same(-1) | same(1)

    starts = F.sort_array(
        F.transform(F.filter("_windows", repeated), lambda found: found.bitwiseAND(F.col("_mask")))
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("words")),
        lambda so_far, at: F.struct(
            at.alias("last"), (so_far["words"] + F.least(F.lit(3), at - so_far["last"])).alias("words")
        ),
    )["words"]
    return counted.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", covered.alias("n_repeat_words")
    )


def fails_base_limits() -> Column:
    """Fixed limits before any rule: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.at_least else '<'} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document is poor as soon as one holds, and good if none does."""

    rules: tuple[tuple[Condition, ...], ...]

    def sql(self) -> str:
        """The list as a Spark SQL expression over the statistics: true for good documents."""
        cases = " ".join(f"WHEN {' AND '.join(map(str, rule))} THEN false" for rule in self.rules)
        return f"CASE {cases} ELSE true END" if cases else "true"


def learn_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn a decision list from all documents that ``labels`` (doc_id, quality 0 or 1) covers.

    Every step is one aggregation over the labelled documents that hands the driver a count
    per feature and threshold, whatever their number. Null labels are left out; of repeated
    ones the lowest holds. Without labels, or without a rule that stands the test on held-back
    documents, the list is empty and keeps everything.
    """
    names = list(FEATURES)
    judged = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    with Scratch(statistics.sparkSession) as scratch:
        labelled = scratch.store(
            statistics.join(judged, "doc_id").select(
                (F.col("_quality") == 0).cast("int").alias("poor"),
                (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("growing"),
                *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()],
            ),
            "labelled",
        )
        shares = [i / (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)]
        cuts = labelled.agg(*[F.percentile_approx(n, shares, 10_000).alias(n) for n in names]).first().asDict()
        cuts = {n: sorted(set(values or [])) for n, values in cuts.items()}
        bins = [
            F.expr(" + ".join(["0", *(f"CAST({n} >= {t!r}D AS INT)" for t in cuts[n])])).alias(n) for n in names
        ]
        binned = scratch.store(labelled.select("poor", "growing", *bins), "binned")
        rules: list[tuple[Condition, ...]] = []
        left = "true"
        while len(rules) < MAX_RULES:
            steps = _grow(binned.where(f"growing AND {left}"), names)
            steps = _prune(binned.where(f"NOT growing AND {left}"), steps)
            if not steps:
                break
            rules.append(tuple(Condition(n, up, cuts[n][b - 1 if up else b]) for n, up, b in steps))
            left += f" AND NOT ({_holds(steps)})"
    return DecisionList(tuple(rules))


# A condition on binned features: name, whether the bin must be at least (or at most) the bound.
Step = tuple[str, bool, int]


def _holds(steps: list[Step]) -> str:
    return " AND ".join(f"{n} {'>=' if up else '<='} {b}" for n, up, b in steps) or "true"


def _grow(rows: DataFrame, names: list[str]) -> list[Step]:
    """Conditions that each gain the most information, until only poor documents are covered."""
    steps: list[Step] = []
    pairs = ", ".join(f"'{n}', {n}" for n in names)
    while len(steps) < MAX_CONDITIONS:
        counts = (
            rows.where(_holds(steps))
            .select("poor", F.expr(f"stack({len(names)}, {pairs}) AS (feature, bin)"))
            .groupBy("feature", "bin")
            .agg(F.sum("poor").alias("poor"), F.count(F.lit(1)).alias("rows"))
            .collect()
        )
        by_feature = {n: {r["bin"]: (r["poor"], r["rows"]) for r in counts if r["feature"] == n} for n in names}
        poor, total = (sum(v[i] for v in by_feature[names[0]].values()) for i in (0, 1))
        if poor in (0, total):
            break
        best, step = 0.0, None
        for name, bins in by_feature.items():
            for bound in bins:
                for up in (True, False):
                    inside = [v for b, v in bins.items() if (b >= bound if up else b <= bound)]
                    p, n = sum(v[0] for v in inside), sum(v[1] for v in inside)
                    gain = p * (math.log2(p / n) - math.log2(poor / total)) if p and n < total else 0.0
                    if gain > best or gain == best and step and (name, up, bound) < step:
                        best, step = gain, (name, up, bound)
        if step is None:
            break
        steps.append(step)
    return steps


def _prune(rows: DataFrame, steps: list[Step]) -> list[Step]:
    """The beginning of ``steps`` that does best on held-back documents; none if it does badly."""
    if not steps:
        return []
    lengths = range(1, len(steps) + 1)
    holds = [F.expr(_holds(steps[:k])).cast("int") for k in lengths]
    sums = rows.agg(*[F.sum(h * F.col("poor")) for h in holds], *[F.sum(h) for h in holds]).first()
    tests = [(k, sums[k - 1] or 0, sums[len(steps) + k - 1] or 0) for k in lengths]
    stands = [(p / n, -k) for k, p, n in tests if p >= LEAST_COVERED and p >= LEAST_PRECISION * n]
    return steps[: -max(stands)[1]] if stands else []


def judge(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """``statistics`` with ``good``: what the decision list says of each document."""
    return statistics.withColumn("good", F.expr(rules.sql()))
