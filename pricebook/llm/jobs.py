"""Corpus jobs: each takes (spark, folder), reads whole tables there and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import class_language_model, importance_sampling, line_quality, manifest, merge_replay
from pricebook.llm import packing, quality_rules, sharding
from pricebook.llm import personal_data as personal_data_spans
from pricebook.llm import token_files, toxicity, vector_search
from pricebook.llm.near_duplicates import near_duplicate_classes
from pricebook.llm.storage import Scratch

SHARDS = 40
PACKED_END = 1
FILE_END = 2
TOXIC_SCORE = 0.7
GOOD_SCORE = 0.3
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Content of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and next shard (after one is added) of every document, by its key alone."""
    sizes = sharding.document_sizes(table(spark, folder, "documents"))
    return sharding.assign_shards(sizes, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the base limits and the learned rules."""
    with Scratch(spark) as scratch:
        documents = table(spark, folder, "documents")
        statistics = scratch.store(quality_rules.document_statistics(documents), "statistics")
        rules = quality_rules.learn_rules(statistics, table(spark, folder, "labels"))
        failed = quality_rules.fails_base_limits()
        return scratch.result(
            quality_rules.judge(statistics, rules).select(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                failed.alias("base_failed"),
                (~failed & F.col("good")).alias("kept"),
            )
        )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 2048 ids."""
    documents = table(spark, folder, "documents")
    return packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), PACKED_END)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into token files, then read back: position, length and checksum."""
    with Scratch(spark) as scratch:
        files = f"{scratch.root}/tokens"
        tokenizer = tokenizer_file("byte_bpe_50k.json")
        token_files.write_token_files(table(spark, folder, "documents"), tokenizer, files, FILE_END)
        return scratch.result(token_files.with_id_checksum(token_files.read_token_files(spark, files)))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by merge replay and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return merge_replay.document_digests(table(spark, folder, "documents"), ranks)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the keys is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(documents, labels.where(~held_out))
    return toxicity.score_documents(documents, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "offending",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = vector_search.usable(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_search.nearest(vectors, vectors.where("id % 20 = 0"), 20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of fixed spans, and all spans."""
    documents = table(spark, folder, "documents")
    found = personal_data_spans.find(documents, personal_data_spans.train(documents))
    counts = [
        F.regexp_count("fixed", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}")
        for kind in personal_data_spans.KINDS
    ]
    return found.select("doc_id", *counts, F.sha2("fixed", 256).alias("base_sha256"), "spans")


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class-based model; a seventh of the keys is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = table(spark, folder, "documents").select("doc_id", "text")
    known = documents.where(~held_out)
    with Scratch(spark) as scratch:
        counts = scratch.store(class_language_model.count_words(known), "counts")
        model = class_language_model.train(known, counts)
        scored = class_language_model.score(documents, model, counts)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the rank of the 5% drawn by it."""
    with Scratch(spark) as scratch:
        drawn = importance_sampling.resample(
            table(spark, folder, "documents"), table(spark, folder, "benchmark"),
            percent=5, least_words=20, seed=42, scratch=scratch,
        )
        return scratch.result(drawn.select("doc_id", "n_features", "weight", "score", "rank"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its lines; a fifth of the keys is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = line_quality.train(documents, labels.where(~held_out))
    return line_quality.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document by language, checked on a copy in which every seventh key was tampered with."""
    documents = table(spark, folder, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    with Scratch(spark) as scratch:
        digests = scratch.store(documents.select(
            "doc_id", "lang",
            manifest.row_digest(*[F.col(c) for c in MANIFEST_FIELDS]).alias("leaf"),
            F.when(tampered & F.col("n_chars").isNotNull(), manifest.row_digest(*[
                F.col(c) + 1 if c == "n_chars" else F.col(c) for c in MANIFEST_FIELDS
            ])).alias("changed"),
        ), "digests")
        proved = manifest.build_manifest(digests, "lang", "doc_id", scratch)
        checked = manifest.with_folded_root(proved, F.coalesce("changed", "leaf"))
        return scratch.result(checked.select(
            "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        ))
