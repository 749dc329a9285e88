"""Text statistics against plain Python, and rules that find what made documents poor."""

from __future__ import annotations

import re

from pricebook.llm import quality_rules as rules


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_python(spark, make_documents, odd_texts, medium):
    made = make_documents(odd_texts)
    given = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    for docs in (made, given):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for row in rules.document_statistics(docs).collect():
            assert tuple(row)[1:] == plain_statistics(texts[row.doc_id]), row.doc_id


def labelled(make_documents, n):
    """Made-up documents: every fifth repeats one phrase, every seventh is full of symbols."""
    texts, labels = [], []
    for i in range(n):
        words = [f"w{(i * 31 + k * k) % 997}x{k}" for k in range(60)]
        if i % 5 == 0:
            words = ["buy", "it", "now"] * 20
        elif i % 7 == 0:
            words = [w + "***" for w in words]
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 5 > 0 and i % 7 > 0), "extra"))
    return make_documents(texts), labels


def test_rules_separate_unseen_documents(spark, make_documents):
    docs, labels = labelled(make_documents, 900)
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, n_words string")
    statistics = rules.document_statistics(docs)
    learned = rules.learn_rules(statistics, known.where("doc_id < 600"))
    assert 1 <= len(learned.rules) <= 4
    judged = {r.doc_id: r.good for r in rules.judge(statistics, learned).collect()}
    assert all(judged[i] == bool(quality) for i, quality, _ in labels)


def test_no_labels_or_documents_keep_everything(spark, make_documents, odd_texts):
    statistics = rules.document_statistics(make_documents(odd_texts))
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, quality int")
    for table in (statistics, statistics.limit(0)):
        learned = rules.learn_rules(table, none)
        assert learned.rules == () and learned.sql() == "true"
        assert rules.judge(table, learned).where("NOT good").count() == 0
