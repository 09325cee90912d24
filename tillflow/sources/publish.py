"""Publishing results to the reporting store and reading them back.

A published table is overwritten whole on every run while the table itself is kept, so
dashboards built on it survive. With a JDBC URL the rows go to an external database
(``truncate`` keeps the table definition); without one they go to a Parquet table in the
session catalog at a given location, replaced with ``INSERT OVERWRITE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, table: str, location: str | None = None, jdbc: dict | None = None) -> int:
    """Overwrite ``table`` with ``df``; returns the rows the table holds afterwards."""
    spark = df.sparkSession
    if jdbc:
        (
            df.write.format("jdbc")
            .mode("overwrite")
            .option("truncate", "true")
            .option("dbtable", table)
            .options(**jdbc)
            .save()
        )
        return read_published(spark, table, jdbc=jdbc).count()
    if not spark.catalog.tableExists(table):
        if location is None:
            raise ValueError(f"{table} does not exist yet; give its location")
        df.limit(0).write.format("parquet").option("path", location).saveAsTable(table)
    df.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    # The published table is small; counting it reads Parquet footers only.
    return spark.table(table).count()


def append(df: DataFrame, table: str, location: str | None = None, jdbc: dict | None = None) -> None:
    """Append rows to ``table`` (created on first use); earlier rows stay as they are."""
    spark = df.sparkSession
    if jdbc:
        df.write.format("jdbc").mode("append").option("dbtable", table).options(**jdbc).save()
        return
    if not spark.catalog.tableExists(table):
        if location is None:
            raise ValueError(f"{table} does not exist yet; give its location")
        df.limit(0).write.format("parquet").option("path", location).saveAsTable(table)
    df.write.insertInto(table)
    spark.catalog.refreshTable(table)


def read_published(spark: SparkSession, table: str, jdbc: dict | None = None) -> DataFrame:
    """A published table as a DataFrame."""
    if jdbc:
        return spark.read.format("jdbc").option("dbtable", table).options(**jdbc).load()
    return spark.table(table)
