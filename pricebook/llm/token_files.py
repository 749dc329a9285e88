"""Token ids of a corpus in Parquet files that can be read selectively.

One row per document, in ascending key order over the files and within each. The ids are a list
column; small columns beside it carry the key, the number of ids and the position, so that a
reader of metadata never touches the ids, and page indexes let a key range skip whole pages.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.token_encoding import library_encoder
from pricebook.llm.words import slices, texts_of

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
# Dictionary pages suit ids that repeat; delta encoding suits ids that are numbered by locality.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(2 << 20)},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, encoding: str = "dictionary"
) -> None:
    """Encode ``text`` of every row and write the ids, closed by ``end_id``, to ``folder``.

    ``tokenizer`` is the definition (JSON) of a tokenizers model. A null text counts as empty
    and holds the end id alone; rows without a key come first; rows that share a key are
    ordered by text. Columns other than ``doc_id`` and ``text`` are ignored. An empty table
    gives a folder without rows. The rows are sorted before they are encoded, so each text
    is shuffled once and each task appends its ids to a file as it makes them.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches):
        part, done = TaskContext.get().partitionId(), 0
        encoder = library_encoder(definition.value)
        for rows in slices(batches):
            offsets, ids = encoder(texts_of(rows))
            ends = offsets[1:] + np.arange(1, len(offsets))
            closed = np.insert(ids, offsets[1:], end_id).view(np.int32)
            lengths = np.diff(ends, prepend=0)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.full(len(lengths), part, np.int32)),
                    pa.array(done + ends - lengths),
                    pa.array(lengths),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(closed)),
                ],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids"],
            )
            done += int(ends[-1])

    key = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, f"doc_id {key}, part int, start_in_part bigint, n_tokens bigint, ids array<int>")
        .write.options(
            **ENCODINGS[encoding],
            **{"parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.size": str(PAGE_BYTES)},
            compression="snappy",
        )
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``write_token_files``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one. It comes from a sum per file,
    which reads two small columns; one row per file is all that is broadcast.
    """
    rows = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("_before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def with_id_checksum(rows: DataFrame) -> DataFrame:
    """``ids`` replaced by ``ids_crc32``: CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum(batches):
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            data = memoryview(ids.values.to_numpy()).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"]
            )

    kept = [c for c in rows.columns if c != "ids"]
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(checksum, f"{schema}, ids_crc32 bigint")
