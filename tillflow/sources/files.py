"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object stores).

Listing goes through Spark's ``binaryFile`` source with only the ``path`` column selected,
so no file content is read; renames go through the Hadoop ``FileSystem`` of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Paths of the files under ``root`` whose name matches ``glob``, recursively."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename one file, creating the destination folder; an existing target is replaced."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if fs.exists(d):
        fs.delete(d, False)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def input_bytes(rows: DataFrame) -> int:
    """Size of the files that a frame reads; 0 for one that reads none. No file is opened."""
    jvm, conf = rows.sparkSession.sparkContext._jvm, rows.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in rows.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table read with a fixed schema, or an empty frame when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


#: Bytes of Parquet files for one partition behind a shuffle: under a million feed rows.
PARTITION_BYTES = 16 << 20


def dealt(rows: DataFrame, column: str) -> DataFrame:
    """Rows dealt out by a column, so that a task can sort or group its share without spilling.

    The session's number of shuffle partitions is fixed. Large files need more, or every task's
    share grows with them.
    """
    parts = input_bytes(rows) // PARTITION_BYTES
    if parts <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(column)
    return rows.repartition(parts, column)


def file_name(path_col: F.Column) -> F.Column:
    """The last path segment of a path column."""
    return F.element_at(F.split(path_col, "/"), -1)


def parent_name(path_col: F.Column) -> F.Column:
    """The folder name holding a file."""
    return F.element_at(F.split(path_col, "/"), -2)
