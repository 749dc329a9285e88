"""Personal data found by fixed patterns and by a classifier that weak labelers train.

Fixed patterns give spans that always stand. Looser patterns propose more spans; labelers that
look at format, digit layout, known lists and nearby words vote on each. Expectation-
maximisation weighs the labelers by how they agree, without any hand-made label, and its verdicts
train a classifier that decides which proposed spans join the fixed ones.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.words import slices, texts_of

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
ABSTAIN = -1
# How sure the classifier must be before a proposed span counts.
CERTAIN = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PROPOSED = re.compile(
    r"(?<![\w.+-])(?:(?P<number>[(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18})|(?P<email>[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}"
    r"(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,24}){1,4}))(?!\w)"
)
# Words that announce a kind, and well-known mail providers and endings.
CUES = {
    "email": ("mail", "email", "e-mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp"),
}
MAIL_WORDS = ("gmail", "yahoo", "outlook", "hotmail", "com", "org", "net")
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the fixed patterns find, leftmost and without overlap per kind.

    A match that fails its check (parts of an address, digits and check sum of a card, digits of
    a phone number) is dropped. The work grows with the length of the text, whatever it holds.
    """
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposed_spans(text: str, fixed: list[Span]) -> list[tuple[int, int, tuple[int, ...]]]:
    """(start, end, evidence) of looser matches that touch no fixed span."""
    out, k = [], 0
    ends = np.maximum.accumulate([end for _, _, end in fixed]).tolist() if fixed else []
    for m in _PROPOSED.finditer(text):
        while k < len(fixed) and ends[k] <= m.start():
            k += 1
        if k == len(fixed) or fixed[k][0] >= m.end():
            out.append((m.start(), m.end(), evidence(text, m)))
    return out


def evidence(text: str, match: re.Match) -> tuple[int, ...]:
    """Votes of the labelers (format, layout, lists, context), number of digits and separators."""
    value, digits = match[0], _digits(match[0])
    parts = re.split(r"[ ().-]+", value.strip("()"))
    if match["email"]:
        form = layout = KINDS.index("email")
        lists = form if any(w in value.lower() for w in MAIL_WORDS) else ABSTAIN
    else:
        dotted = value.count(".") == 3 and len(parts) == 4
        form = (
            (1 if all(int(p) <= 255 for p in parts) else NONE) if dotted
            else (2 if passes_luhn(digits) else NONE) if 14 <= len(digits) <= 19
            else 3 if 10 <= len(digits) <= 13 and len(parts) > 1
            else NONE
        )
        sizes = [len(p) for p in parts]
        layout = 2 if sizes[:3] == [4, 4, 4] else 3 if len(parts) in (3, 4) and sizes[-1] == 4 and sizes[0] <= 3 else NONE
        lists = 2 if len(digits) >= 14 and digits.startswith(CARD_STARTS) else ABSTAIN
    before = re.findall(r"[\w-]+", text[max(0, match.start() - 40) : match.start()].lower())[-4:]
    context = next((i for i, kind in enumerate(KINDS) if any(w in CUES[kind] for w in before)), ABSTAIN)
    return form, layout, lists, context, min(len(digits), 20), min(len(parts), 5)


class SpanModel:
    """Multinomial logistic regression on the evidence for a span."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = weights
        self.kind = lru_cache(maxsize=100_000)(self._kind)

    def __reduce__(self):
        return SpanModel, (self.weights,)

    def _kind(self, seen: tuple[int, ...]) -> int:
        """The kind that the evidence proves with certainty, else ``NONE``."""
        if self.weights is None:
            return NONE
        chances = _softmax(_inputs([seen]) @ self.weights)[0]
        best = int(chances.argmax())
        return best if chances[best] >= CERTAIN else NONE


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _inputs(patterns: list[tuple[int, ...]]) -> np.ndarray:
    """One column per value that a part of the evidence can take, and a constant."""
    sizes = (*[NONE + 2] * 4, 21, 6)
    columns = [np.eye(size)[np.array(values) + (i < 4)] for i, (size, values) in enumerate(zip(sizes, zip(*patterns)))]
    return np.column_stack((*columns, np.ones(len(patterns))))


def reliabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Expectation-maximisation over vote patterns: the chance of each kind (or none) per pattern.

    Every labeler has a chance of each vote given the true kind; the start assumes that labelers are
    mostly right and that spans of no kind are common.
    """
    kinds, options = NONE + 1, NONE + 2
    table = np.full((votes.shape[1], kinds, options), 0.3 / options)
    table[:, np.arange(kinds), np.arange(kinds) + 1] += 0.7
    prior = np.append(np.full(NONE, 0.5 / NONE), 0.5)
    for _ in range(steps):
        logs = np.log(prior) + sum(np.log(table[i][:, votes[:, i] + 1]).T for i in range(votes.shape[1]))
        chance = _softmax(logs)
        weight = chance * counts[:, None]
        prior = (weight.sum(0) + 1) / (counts.sum() + kinds)
        for i in range(votes.shape[1]):
            seen = np.stack([np.bincount(votes[:, i] + 1, weight[:, k], options) for k in range(kinds)])
            start = np.full((kinds, options), 0.3 / options)
            start[np.arange(kinds), np.arange(kinds) + 1] += 0.7
            table[i] = (seen + 10 * start) / (seen.sum(1, keepdims=True) + 10)
    return chance


def train(docs: DataFrame) -> SpanModel:
    """Learn from every proposed span of ``docs``; without any, the model adds none.

    Tasks count equal evidence, so the driver receives one row per pattern of evidence. There are
    at most a few thousand, whatever the number of documents.
    """

    def count(batches):
        seen: Counter = Counter()
        for rows in slices(batches):
            for text in _with_signs(texts_of(rows)).values():
                seen.update(e for _, _, e in proposed_spans(text, fixed_spans(text)))
        yield pa.RecordBatch.from_pydict(
            {"evidence": pa.array(map(list, seen), pa.list_(pa.int32())), "n": pa.array(seen.values(), pa.int64())}
        )

    counted = docs.select("text").mapInArrow(count, "evidence array<int>, n bigint")
    patterns = counted.groupBy("evidence").agg(F.sum("n").alias("n")).orderBy("evidence").collect()
    if not patterns:
        return SpanModel()
    seen = [tuple(r.evidence) for r in patterns]
    counts = np.array([r.n for r in patterns], float)
    target = reliabilities(np.array(seen)[:, :4], counts)
    inputs, share = _inputs(seen), (counts / counts.sum())[:, None]
    weights = np.zeros((inputs.shape[1], NONE + 1))
    for _ in range(2000):
        weights -= inputs.T @ (share * (_softmax(inputs @ weights) - target)) + 1e-4 * weights
    return SpanModel(weights)


def _with_signs(texts: pa.Array) -> dict[int, str]:
    """Texts that hold a digit, an at sign or a bracketed "at", by position; others hold no span."""
    rows = np.flatnonzero(pc.match_substring_regex(texts, r"[0-9@]|[(\[]at[)\]]").to_numpy(zero_copy_only=False))
    return dict(zip(rows.tolist(), texts.take(pa.array(rows)).to_pylist()))


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Fixed spans, and fixed plus learned ones."""
    fixed = fixed_spans(text)
    added = [(a, kind, b) for a, b, seen in proposed_spans(text, fixed) if (kind := model.kind(seen)) != NONE]
    return fixed, sorted(fixed + added)


def find(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id``, ``fixed`` and ``spans`` of every whole text, in code points, end exclusive.

    Both are written ``kind:start:end``, comma-joined, by start and then by the order of ``KINDS``.
    Null and empty texts have none. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def written(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)

    def search(batches):
        for rows in slices(batches):
            found: list[tuple[str, str]] = [("", "")] * rows.num_rows
            for i, text in _with_signs(texts_of(rows)).items():
                found[i] = tuple(map(written, all_spans(text, shared.value)))
            columns = [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", "fixed", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {key}, fixed string, spans string")


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<email>``.

    Overlapping spans become one mark, named for the first. Null texts stay null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def masked(text: str) -> str:
        out, at = [], 0
        for start, kind, end in all_spans(text, shared.value)[1]:
            if start >= at:
                out += [text[at:start], f"<{KINDS[kind]}>"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def mask(batches):
        for rows in slices(batches):
            texts = rows.column("text")
            found = _with_signs(texts_of(rows))
            if found:
                values = texts.to_pylist()
                for i, text in found.items():
                    values[i] = masked(text)
                texts = pa.array(values, texts.type)
            place = rows.schema.get_field_index("text")
            yield rows.set_column(place, "text", texts)

    return docs.mapInArrow(mask, docs.schema)
