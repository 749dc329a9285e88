"""Reading the raw inputs.

Inputs arrive either as one Parquet file (or folder) per table under a root folder, or as
tab-delimited text without a header, the way the raw layer was first delivered. Both readers
apply the declared schema, so nothing is inferred and types never drift between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pricebook.schemas import RAW_SCHEMAS


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``.

    Checked through Hadoop's file system API, so local, HDFS and object-store roots work alike.
    """
    candidate = os.path.join(root, f"{name}.parquet")
    fs, path = _file_system(spark, candidate)
    return candidate if fs.exists(path) else os.path.join(root, name)


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Path a file stream watches for table ``name``: its folder, or a glob on its one file.

    The glob form lets a single delivered file be read as a stream (a stream source needs
    a folder or a pattern, not a bare file).
    """
    candidate = os.path.join(root, f"{name}.parquet")
    fs, path = _file_system(spark, candidate)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return os.path.join(root, f"{name}[.]parquet")
    return table_path(spark, root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared column order and types.

    Columns are selected by name and cast to the declared type, so a file written with a
    wider type or in another column order still yields the declared schema.
    """
    df = spark.read.parquet(table_path(spark, root, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor for the input tables of one data folder: ``Tables(spark, root).policy_benefit``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


# In delivered text a backslash and one of these letters stand for the character; a doubled
# backslash for itself.
ESCAPES = {"t": "\t", "n": "\n", "r": "\r"}
NULL_FIELD = "\\N"


def delivered_schema(name: str) -> StructType:
    """Columns of table ``name`` in a text delivery: quotes arrive for one basis, without its id."""
    fields = RAW_SCHEMAS[name].fields
    return StructType([f for f in fields if not (name == "prem_std_real" and f.name == "basis_id")])


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless tab-delimited text, one line per row, as :func:`load_delimited` reads it."""
    def field(column: str) -> Column:
        text = F.replace(F.col(column).cast("string"), F.lit("\\"), F.lit("\\\\"))
        for letter, character in ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit("\\" + letter))
        return F.coalesce(text, F.lit(NULL_FIELD))

    df.select(F.concat_ws("\t", *[field(c) for c in df.columns]).alias("value")).write.mode("overwrite").text(path)


def _unescaped(field: Column) -> Column:
    """Text of a field. Between doubled backslashes, every backslash starts an escape.

    Few fields hold one, and taking a field apart is slow, so all others are left as they are.
    """
    def plain(part: Column) -> Column:
        for letter, character in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(character))
        return part

    text = F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")
    return F.when(F.contains(field, F.lit("\\")), text).otherwise(field)


def _fields(spark: SparkSession, name: str, path: str) -> tuple[DataFrame, dict[str, tuple[Column, Column]]]:
    """Lines of a delivered file, split once, and per column of table ``name`` its text and its typed value."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.split("value", "\t", -1).alias("_fields"))
    columns = {}
    for i, f in enumerate(delivered_schema(name).fields):
        raw = F.get("_fields", F.lit(i))
        text = F.when(raw != NULL_FIELD, _unescaped(raw))
        columns[f.name] = (text, text if isinstance(f.dataType, StringType) else text.try_cast(f.dataType))
    return lines, columns


def load_delimited(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a headerless tab-delimited file with the delivered columns of raw table ``name``.

    ``\\N`` is NULL, a field that does not parse as its type is NULL, a short row is padded with
    NULLs, extra fields are ignored, quotes are ordinary characters, and empty text stays empty.
    """
    lines, columns = _fields(spark, name, path)
    return lines.select(*[value.alias(column) for column, (_, value) in columns.items()])


def unreadable_fields(spark: SparkSession, name: str, path: str) -> DataFrame:
    """How many fields of each column :func:`load_delimited` turns into NULL because they don't parse.

    Any text is a string, so only fields of other types are looked at.
    """
    lines, columns = _fields(spark, name, path)
    strings = {f.name for f in delivered_schema(name).fields if isinstance(f.dataType, StringType)}
    counts = lines.agg(*[
        (F.lit(0).cast("bigint") if column in strings else F.count_if(text.isNotNull() & value.isNull())).alias(column)
        for column, (text, value) in columns.items()
    ])
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("fields")) for c in columns])
    return counts.select(F.lit(name).alias("table_name"), F.inline(each))
