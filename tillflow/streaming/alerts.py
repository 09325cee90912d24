"""Alerts on stores whose share of cancelled lines jumps, while till files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.metrics import CANCEL, SALE
from tillflow.sources.files import read_parquet_or_empty
from tillflow.streaming.feed_stream import StreamLayout, feed_stream

#: Cancelled lines that a file needs for an alert, and how many times the past share it must exceed.
LEAST, JUMP = 3, 3
COUNTS = "store_id int, file_hour timestamp_ntz, delivered_at timestamp_ntz, cancels bigint, sales bigint"
ALERTS = f"{COUNTS}, past_cancels bigint, past_sales bigint"


def file_counts(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Different cancels and sales of each file and known store."""
    event = lambda kind: F.count_distinct(F.when(F.col("operation_type") == kind, F.col("event_id")))
    return (
        feed.join(stores.select("store_id"), "store_id", "left_semi")
        .groupBy("store_id", "file_hour", "delivered_at")
        .agg(event(CANCEL).alias("cancels"), event(SALE).alias("sales"))
    )


def with_past(counts: DataFrame) -> DataFrame:
    """Counts of files with the sums of their store's files delivered earlier."""
    at = F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.col("delivered_at"))
    earlier = Window.partitionBy("store_id").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    past = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    return counts.withColumns({"past_cancels": past("cancels"), "past_sales": past("sales")})


def is_jump() -> F.Column:
    """Whether a file's share of cancels exceeds ``JUMP`` times the past share; compared without division."""
    return (F.col("cancels") >= LEAST) & (F.col("cancels") * F.col("past_sales") > JUMP * F.col("past_cancels") * F.col("sales"))


def summed_up(counts: DataFrame) -> DataFrame:
    """What later files need of the past: two rows a store at most.

    Files of the newest delivery time stay apart, since a later file may share it and then doesn't count them.
    """
    newest = F.max("delivered_at").over(Window.partitionBy())
    return (
        counts.groupBy("store_id", "delivered_at")
        .agg(F.sum("cancels").alias("cancels"), F.sum("sales").alias("sales"))
        .withColumn("_newest", F.col("delivered_at") == newest)
        .groupBy("store_id", "_newest")
        .agg(F.max("delivered_at").alias("delivered_at"), F.sum("cancels").alias("cancels"), F.sum("sales").alias("sales"))
        .select("store_id", F.lit(None).cast("timestamp_ntz").alias("file_hour"), "delivered_at", "cancels", "sales")
    )


def run_cancel_alerts(spark: SparkSession, feed_root: str, layout: StreamLayout, stores: DataFrame, files_per_batch: int = 8) -> None:
    """Write the alerts of every new file; rerun to pick up later files, which come in order of delivery.

    A batch reads the sums that the batch before left, and writes its alerts and sums under its own
    number. A batch done again after a stop therefore replaces what it wrote, and no alert is lost
    or repeated. Alerts of earlier batches are never touched.
    """

    def batch(df: DataFrame, epoch: int) -> None:
        past = read_parquet_or_empty(df.sparkSession, layout.cancel_totals(epoch - 1), COUNTS)
        counts = file_counts(df, stores).select(past.columns).union(past).persist()
        try:
            # Sums of the past have no file hour.
            found = with_past(counts).where(F.col("file_hour").isNotNull() & is_jump())
            found.coalesce(1).write.mode("overwrite").parquet(layout.cancel_alerts(epoch))
            summed_up(counts).coalesce(1).write.mode("overwrite").parquet(layout.cancel_totals(epoch))
        finally:
            counts.unpersist()

    query = (
        feed_stream(spark, feed_root, files_per_batch)
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", layout.checkpoint("cancel_alerts"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_cancel_alerts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """All alerts so far."""
    columns = [c.split()[0] for c in ALERTS.split(", ")]
    return read_parquet_or_empty(spark, layout.cancel_alerts(), ALERTS).select(*columns)


# DuckDB statement over ``till_ops`` and ``stores`` that finds all alerts at once.
CANCEL_ALERTS_SQL = """
WITH files AS (
  SELECT store_id, file_hour, delivered_at, count(DISTINCT event_id) FILTER (operation_type = 'CANCEL') AS cancels,
         count(DISTINCT event_id) FILTER (operation_type = 'SALE') AS sales
  FROM till_ops SEMI JOIN stores USING (store_id) GROUP BY ALL
)
SELECT f.*, coalesce(sum(p.cancels), 0)::BIGINT AS past_cancels, coalesce(sum(p.sales), 0)::BIGINT AS past_sales
FROM files f LEFT JOIN files p ON p.store_id = f.store_id AND p.delivered_at < f.delivered_at
GROUP BY ALL
HAVING f.cancels >= 3 AND f.cancels * past_sales > 3 * past_cancels * f.sales
"""
