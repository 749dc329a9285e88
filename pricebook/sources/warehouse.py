"""Raw and warehouse namespaces: table locations, versioned writes and reads.

Tables are external catalog tables under one warehouse root (by default the session's
``spark.sql.warehouse.dir``). A write never touches files that somebody may be reading: it fills
a folder of its own and then publishes it as the table's next version. Until then readers see the
last version, a write that fails leaves it in force, and a result read from an earlier version
stays readable. Versions are small text files, so a new session finds the current one without a
catalog. Superseded folders stay until the warehouse's owner removes them.

Logs of streams and of restartable runs are different: they grow by partitions, each of which is
written whole and replaced only by a retry of the step that wrote it.

Result tables are ORC with Snappy, as the warehouse declares; raw tables and tables in buckets are Parquet.
"""

from __future__ import annotations

import json
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.session import checkpointed

RAW_DB = "ods"
WAREHOUSE_DB = "dw"

# Folders of a versioned table: one text file per version, one data folder per write.
VERSIONS = "versions"
DATA = "data"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class ConcurrentWriteError(RuntimeError):
    """Another job published a version of the table while this one merged into it."""


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class Warehouse:
    """Locations and writes for one warehouse root.

    ``root`` defaults to the session's warehouse folder; tests pass a scratch folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        raw_db: str = RAW_DB,
        warehouse_db: str = WAREHOUSE_DB,
    ):
        self.spark = spark
        self.root = root or _strip_scheme(spark.conf.get("spark.sql.warehouse.dir"))
        self.raw_db = raw_db
        self.warehouse_db = warehouse_db

    # ------------------------------------------------------------ layout
    def path(self, db: str, name: str) -> str:
        if not (_NAME.match(db) and _NAME.match(name)):
            raise ValueError(f"bad table name {db}.{name}")
        return os.path.join(self.root, f"{db}.db", name)

    def create_layers(self) -> None:
        """Create both namespaces if absent; never drops anything."""
        for db in (self.raw_db, self.warehouse_db):
            location = os.path.join(self.root, f"{db}.db")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")

    def _file_system(self, *parts: str):
        """Hadoop's file system and path object, for local, HDFS and object-store paths alike."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def children(self, *parts: str) -> list[str]:
        """Names in a folder, sorted, without hidden ones; none if the folder is absent."""
        fs, path = self._file_system(*parts)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(n for n in names if not n.startswith(("_", ".")))

    def exists(self, db: str, name: str) -> bool:
        """True when the table has a published version or, for a log, at least one partition."""
        names = set(self.children(self.path(db, name)))
        return VERSIONS in names or bool(names - {DATA})

    # ---------------------------------------------------------- versions
    def history(self, db: str, name: str) -> list[dict]:
        """What :meth:`publish` recorded for each version of the table, oldest first."""
        folder = os.path.join(self.path(db, name), VERSIONS)
        return [self._version(folder, file) for file in self.children(folder)]

    def current(self, db: str, name: str) -> dict | None:
        """What :meth:`publish` recorded for the version in force, with its ``number``."""
        folder = os.path.join(self.path(db, name), VERSIONS)
        files = self.children(folder)
        return self._version(folder, files[-1]) if files else None

    def _version(self, folder: str, file: str) -> dict:
        fs, path = self._file_system(folder, file)
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {**json.loads(text), "number": int(file.split(".")[0])}

    def new_folder(self, db: str, name: str) -> str:
        """A data folder for one write, relative to the table's path."""
        return os.path.join(DATA, uuid.uuid4().hex)

    def publish(self, db: str, name: str, content: dict, after: int | None = None) -> int:
        """Make a written folder the table's next version; returns the version's number.

        The version file appears under its final name in one step, once it is complete. ``after`` is
        the version that a merge started from: if another one came since, its rows would be lost, so
        :class:`ConcurrentWriteError` is raised and nothing changes.
        """
        folder = os.path.join(self.path(db, name), VERSIONS)
        fs, draft = self._file_system(folder, f".{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        while True:
            files = self.children(folder)
            last = int(files[-1].split(".")[0]) if files else 0
            if after is not None and last != after:
                fs.delete(draft, False)
                raise ConcurrentWriteError(f"{db}.{name} is at version {last}, this merge started from {after}")
            _, final = self._file_system(folder, f"{last + 1:09d}.json")
            if not fs.exists(final) and fs.rename(draft, final):
                return last + 1

    # ------------------------------------------------------------- writes
    def write(self, df: DataFrame, db: str, name: str, fmt: str = "orc", **label) -> DataFrame:
        """Store ``df`` as the next version of ``db.name`` and return the stored rows.

        The returned DataFrame reads that version's files, now and after later writes. ``label``
        values are recorded with the version (see :meth:`history`).
        """
        folder = self.new_folder(db, name)
        target = os.path.join(self.path(db, name), folder)
        writer = df.write.format(fmt)
        if fmt == "orc":
            writer = writer.option("compression", "snappy")
        writer.save(target)
        self.publish(db, name, {"folder": folder, **label})
        stored = self.spark.read.format(fmt).load(target)
        self._register(db, name, fmt, target, stored)
        return stored

    def write_partitions(
        self, df: DataFrame, db: str, name: str, partition_by: tuple[str, ...], fmt: str = "parquet"
    ) -> None:
        """Write the partitions present in ``df`` to a log table, replacing only those."""
        writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).save(self.path(db, name))

    def write_epoch(self, df: DataFrame, db: str, name: str, epoch: int, fmt: str = "parquet") -> DataFrame:
        """Write ``df`` as partition ``epoch`` of ``db.name``, replacing only that partition; returns its stored rows.

        A retried micro-batch rewrites its own partition and leaves every other one alone.
        """
        rows = df.withColumn("epoch", F.lit(epoch).cast("bigint"))
        self.write_partitions(rows, db, name, ("epoch",), fmt)
        stored = self.spark.read.schema(rows.schema).format(fmt).load(self.path(db, name))
        return stored.where(F.col("epoch") == epoch).drop("epoch")

    def append(self, df: DataFrame, db: str, name: str, fmt: str = "parquet") -> None:
        """Add rows to a log table."""
        df.write.format(fmt).mode("append").save(self.path(db, name))

    def _register(self, db: str, name: str, fmt: str, location: str, stored: DataFrame) -> None:
        """Point the catalog entry ``db.name`` at ``location``, in one step if its columns stay.

        Tables are external, so dropping an outdated entry leaves all files where they are.
        """
        table = f"{db}.{name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        if self.spark.catalog.tableExists(table):
            listed = {(f.name, f.dataType) for f in self.spark.table(table).schema}
            if listed == {(f.name, f.dataType) for f in stored.schema}:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                self.spark.sql(f"REFRESH TABLE {table}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{location}'")

    # -------------------------------------------------------------- reads
    def read(self, db: str, name: str, fmt: str = "orc") -> DataFrame:
        """The version in force of a table, or all partitions of a log."""
        version = self.current(db, name)
        path = self.path(db, name)
        return self.spark.read.format(fmt).load(os.path.join(path, version["folder"]) if version else path)

    def read_latest(self, db: str, name: str, fmt: str = "parquet") -> DataFrame:
        """The partition with the highest epoch of an epoch-snapshot table, without ``epoch``."""
        df = self.read(db, name, fmt)
        latest = df.agg(F.max("epoch").alias("epoch"))
        return df.join(F.broadcast(latest), "epoch").drop("epoch")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Cut ``df``'s lineage with a reliable checkpoint."""
        return checkpointed(df)
