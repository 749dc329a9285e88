"""Intermediate tables of the corpus jobs, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pricebook.session import ensure_checkpoint_dir


class Scratch:
    """Parquet tables that one job writes into the session's shared checkpoint folder.

    Storing a table cuts its lineage: a lost executor costs a reread, not a recomputation, and
    later steps read only the columns they use. As a context manager it deletes, on leaving,
    the folder that it made itself; ``result`` writes beside that folder, so a job can hand
    out a table that no longer depends on its intermediate ones.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        base = ensure_checkpoint_dir(spark)
        self.root = f"{base}/steps-{uuid.uuid4().hex}"
        self._results = f"{base}/results-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return self._write(df, f"{self.root}/{name}")

    def result(self, df: DataFrame, name: str = "result") -> DataFrame:
        return self._write(df, f"{self._results}/{name}")

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)
