"""From raw documents to packed training sequences, in five stages.

Poor and toxic documents go, one document of each group of near-duplicates stays, personal data is masked,
and what is left is packed into sequences. Each stage works on everything that its predecessor
kept; ``run`` stores the output of each, so a lost executor or a restart never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import jobs, near_duplicates, packing, personal_data, quality_rules, toxicity
from pricebook.llm.key_filter import split_by_keys
from pricebook.llm.storage import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base limits and the quality rules learned from ``labels``.

    Every row is judged by its own text, so rows that share a key are judged one by one. Null and empty
    texts have no words and go. Statistics are stored beside the whole row, whose columns keep
    their names and values, so the poor rows are left out while reading, without a join.
    """
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_document"))
    statistics = quality_rules.document_statistics(whole, keep=("doc_id", "_document"))
    statistics = Scratch(spark).result(statistics, "statistics")
    rules = quality_rules.learn_rules(statistics, jobs.table(spark, folder, "labels"))
    judged = quality_rules.judge(statistics, rules)
    return judged.where(F.col("good") & ~quality_rules.fails_base_limits()).select("_document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxic limit under a model trained on ``labels``.

    Null and empty texts score 0 and stay; repeated rows score alike. Other columns pass unchanged.
    """
    model = toxicity.train(docs, jobs.table(spark, folder, "labels"))
    scored = toxicity.score_documents(docs, model, locate=False)
    return scored.where(F.col("score") < jobs.TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each class of near-duplicates: the one with the smallest key.

    Rows are told apart by their key and a hash of their text, so different texts that share a
    key are judged one by one. Rows without a key all stay. Only rows that may have to go are shuffled.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("hash")))
    keyed = docs.select("*", row.alias("_row"))
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("_row").alias("doc_id"), "text"))
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_row")).distinct()
    repeated = classes.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_row")).count().where("count > 1")
    scratch = Scratch(spark)
    copies = scratch.result(copies, "copies")
    unsure = scratch.result(copies.union(repeated.select("_row")), "unsure")
    alone, others = split_by_keys(keyed, unsure, "_row")
    first = others.join(copies, "_row", "left_anti").dropDuplicates(["_row"])
    return alone.unionByName(first).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and ``n_chars`` brought in line.

    Every row stays, repeated ones too; see ``personal_data.redact`` for null and empty texts.
    """
    masked = personal_data.redact(docs, personal_data.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of every document with their place in sequences of 2048 ids.

    A null or empty text gives one piece, its end id; rows that share a key are packed apart.
    """
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.PACKED_END)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for number, (_, stage) in enumerate(STAGES[:-1]):
            docs = scratch.store(stage(spark, docs, sf_dir), f"stage-{number}")
        return scratch.result(STAGES[-1][1](spark, docs, sf_dir))
