"""What several of the document operators share."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import new_workspace

ARCHIVE = "tillflow-package"
#: Rows that a Python worker gets at once. Spark's own 10,000 are too many for long texts.
BATCH = 1_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The frame written to the cluster's shared folder and read again.

    Later steps read the files, so a lost executor never makes them repeat the work before. They
    hold whole texts, which zstd packs much tighter than the default codec.
    """
    path = f"{new_workspace(df.sparkSession, purpose)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training: a fifth of them, chosen by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


class BoundedCache(dict):
    """A dictionary that computes what it lacks and starts anew when it holds ``limit`` entries."""

    def __init__(self, compute, limit: int = 100_000, start: dict | None = None):
        super().__init__(start or {})
        self.compute, self.limit, self.start = compute, limit, start or {}

    def __missing__(self, key):
        if len(self) >= self.limit + len(self.start):
            self.clear()
            self.update(self.start)
        value = self[key] = self.compute(key)
        return value


def ship_package(spark: SparkSession) -> None:
    """Give every executor this package, so that jobs run wherever it isn't installed.

    From then on, the session also hands texts to Python in batches of at most ``BATCH`` rows.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH:
        spark.conf.set(BATCH_SETTING, str(BATCH))
    context = spark.sparkContext
    if any(name.startswith(f"{ARCHIVE}-") for name in map(os.path.basename, context._python_includes)):
        return
    root = Path(__file__).resolve().parents[2]
    archive = Path(tempfile.mkdtemp(prefix=f"{ARCHIVE}-")) / f"{ARCHIVE}-{context.applicationId}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted((root / "tillflow").rglob("*.py")):
            out.write(file, file.relative_to(root))
    context.addPyFile(str(archive))
