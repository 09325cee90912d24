"""Load history of the raw layer, kept as ordinary columns.

A load is one delivery, the rows sharing ``(file_hour, delivered_at)``, applied in
ascending ``delivered_at``; each load replaces its hour. The history answers what each
load added and replaced, and what the raw layer held after any load. Everything here is
computed on the per-delivery table, which is bounded by the calendar (a few deliveries
per hour), never on the rows themselves, except for the final semi-join back to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.bronze import deliveries
from tillflow.schemas import TILL_COLUMNS


def load_history(till: DataFrame) -> DataFrame:
    """One row per load: its id, hour, delivery time, operation and row movements."""
    d = deliveries(till)
    prev = F.lag("rows").over(Window.partitionBy("file_hour").orderBy("delivered_at"))
    d = d.withColumn("_prev", prev)
    running = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select(
        "load_id",
        "file_hour",
        "delivered_at",
        F.when(F.col("_prev").isNull(), F.lit("append")).otherwise(F.lit("overwrite")).alias("operation"),
        F.col("rows").alias("added"),
        F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint").alias("deleted"),
        F.sum(F.col("rows") - F.coalesce(F.col("_prev"), F.lit(0))).over(running).cast("bigint").alias("total"),
    ).orderBy("load_id")


def read_as_of(till: DataFrame, load_id: int) -> DataFrame:
    """The raw layer right after load ``load_id``: per hour, its latest delivery so far."""
    d = deliveries(till).where(F.col("load_id") <= F.lit(load_id))
    latest = d.groupBy("file_hour").agg(F.max("delivered_at").alias("delivered_at"))
    return till.join(F.broadcast(latest), ["file_hour", "delivered_at"], "left_semi").select(*TILL_COLUMNS)


def multiset_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added and removed between two tables compared as multisets, and the new total.

    Both sides are tagged and aggregated together on all columns: one shuffle, instead of
    two ``exceptAll`` passes.
    """
    cols = after.columns
    tagged = before.select(*cols, F.lit(-1).alias("_d")).unionByName(after.select(*cols, F.lit(1).alias("_d")))
    per_row = tagged.groupBy(*cols).agg(
        F.sum(F.when(F.col("_d") > 0, 1).otherwise(0)).alias("_after"),
        F.sum(F.when(F.col("_d") < 0, 1).otherwise(0)).alias("_before"),
    )
    return per_row.agg(
        F.sum(F.greatest(F.col("_after") - F.col("_before"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("_before") - F.col("_after"), F.lit(0))).cast("bigint").alias("deleted"),
        F.sum("_after").cast("bigint").alias("total"),
    ).select(
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
    )


def partition_stats(bronze: DataFrame) -> DataFrame:
    """Rows and data files per ``file_hour`` partition of a written raw layer."""
    return (
        bronze.select("file_hour", F.col("_metadata.file_path").alias("_path"))
        .groupBy(F.col("file_hour").alias("partition"))
        .agg(F.count_distinct("_path").cast("bigint").alias("files"), F.count(F.lit(1)).alias("rows"))
    )


# DuckDB statements over a ``till_ops`` view.
DELIVERIES_SQL = """
SELECT file_hour, delivered_at, COUNT(*) AS rows,
       ROW_NUMBER() OVER (ORDER BY delivered_at, file_hour) AS load_id
FROM till_ops GROUP BY file_hour, delivered_at
"""
LOAD_HISTORY_SQL = f"""
SELECT load_id, file_hour, delivered_at,
       CASE WHEN prev IS NULL THEN 'append' ELSE 'overwrite' END AS operation,
       rows AS added, COALESCE(prev, 0) AS deleted,
       CAST(SUM(rows - COALESCE(prev, 0)) OVER (ORDER BY load_id) AS BIGINT) AS total
FROM (SELECT *, LAG(rows) OVER (PARTITION BY file_hour ORDER BY delivered_at) AS prev FROM ({DELIVERIES_SQL}))
ORDER BY load_id
"""
READ_AS_OF_SQL = f"""
SELECT t.* FROM till_ops t
JOIN (SELECT file_hour, MAX(delivered_at) AS delivered_at FROM ({DELIVERIES_SQL}) WHERE load_id <= 36
      GROUP BY file_hour) l
  ON t.file_hour = l.file_hour AND t.delivered_at = l.delivered_at
"""

