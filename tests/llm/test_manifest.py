"""Merkle manifests against a plain recursive version, with lone leaves, odd counts and several bands."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pricebook.llm import manifest
from pricebook.llm.storage import Scratch


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, for each leaf, its siblings from the bottom up."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf] += level[i ^ 1 : (i ^ 1) + 1]
        at = [i // 2 for i in at]
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


@pytest.mark.parametrize("band", [1, 2, 10])
def test_proofs_equal_the_plain_version(spark, band):
    sizes = {None: 1, "": 2, "en": 37, "Zz": 3, "é": 16, "a": 5}
    rows = [(10 * i, lang) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string").withColumn(
        "leaf", manifest.row_digest(F.col("doc_id"), F.col("lang"))
    )
    trees = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        field = "-" if lang is None else f"{len(lang.encode())}:{lang}"
        trees[lang] = plain_tree([h(f"{len(str(10 * i))}:{10 * i}", field) for i in range(sizes[lang])])
    root, tops = plain_tree([subroot for subroot, _ in trees.values()])
    above = dict(zip(trees, tops))
    with Scratch(spark) as scratch:
        built = manifest.with_folded_root(manifest.build_manifest(docs, "lang", "doc_id", scratch, band), F.col("leaf"))
        got = built.collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, proofs = trees[r.lang]
        assert (r.subroot, r.root, r.folded_root) == (subroot, root, root)
        assert r.siblings == "".join(proofs[r.doc_id // 10] + above[r.lang])


def test_tampered_rows_are_found(spark, make_documents, odd_texts):
    docs = make_documents(odd_texts + [(5, odd_texts[4][1])])
    fields = [F.col(c) for c in ("doc_id", "lang", "n_chars", "text")]
    changed = manifest.row_digest(*fields[:3], F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text")))
    rows = docs.withColumns({"leaf": manifest.row_digest(*fields), "again": changed})
    with Scratch(spark) as scratch:
        checked = manifest.with_folded_root(manifest.build_manifest(rows, "lang", "doc_id", scratch), F.col("again")).collect()
    assert len(checked) == 11
    assert {r.doc_id for r in checked if r.folded_root != r.root} == {7}


def test_an_empty_table_has_an_empty_manifest(spark, make_documents):
    rows = make_documents([]).withColumn("leaf", F.lit(""))
    with Scratch(spark) as scratch:
        assert manifest.build_manifest(rows, "lang", "doc_id", scratch).count() == 0
