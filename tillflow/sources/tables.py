"""Reading the chain's Parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table: the till feed ``till_ops`` with its
delivery columns and the ``stores``, ``categories`` and ``products`` dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import new_workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; timestamps without a zone load as TIMESTAMP_NTZ."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The frame written to the cluster's shared folder and read again.

    Later steps read the files, so neither they nor a lost executor repeat the work before.
    """
    path = f"{new_workspace(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    folder: str

    @property
    def till(self) -> DataFrame:
        return read_table(self.spark, self.folder, "till_ops")

    @property
    def stores(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stores")

    @property
    def categories(self) -> DataFrame:
        return read_table(self.spark, self.folder, "categories")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.folder, "products")

    @property
    def redelivered_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "redelivered_files")

    @property
    def redelivered_ops(self) -> DataFrame:
        return read_table(self.spark, self.folder, "redelivered_ops")
