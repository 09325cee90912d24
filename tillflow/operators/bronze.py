"""The raw layer (bronze): each hour's latest delivery, kept as delivered.

A delivery is the set of till rows sharing ``(file_hour, delivered_at)``. An hour can be
delivered more than once; the latest delivery replaces the earlier ones. Nothing is
cleaned here: copies and defects stay so that quality reports can count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.timecols import source_file
from tillflow.schemas import FEED_COLUMNS, TILL_COLUMNS


def latest_deliveries(till: DataFrame) -> DataFrame:
    """``(file_hour, delivered_at)`` of the latest delivery of every hour.

    One row per delivered hour: 24 a day, 8,784 in a leap year, however large the
    deliveries are, so the result is always safe to broadcast. The partial aggregate runs
    map-side; only one row per hour and task crosses the shuffle.
    """
    return till.groupBy("file_hour").agg(F.max("delivered_at").alias("delivered_at"))


def raw_layer(till: DataFrame) -> DataFrame:
    """Till rows that belong to their hour's latest delivery, with till_ops' columns.

    A semi-join against the broadcast list of latest deliveries: the big side is scanned
    once and never shuffled.
    """
    latest = F.broadcast(latest_deliveries(till))
    return till.join(latest, ["file_hour", "delivered_at"], "left_semi").select(*TILL_COLUMNS)


def deliveries(till: DataFrame) -> DataFrame:
    """Every delivery with its row count, numbered 1, 2, … in ascending ``delivered_at``.

    The window runs over one row per delivery (a calendar-bounded list), never over rows.
    """
    per = till.groupBy("file_hour", "delivered_at").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy("delivered_at", "file_hour")
    return per.withColumn("load_id", F.row_number().over(order).cast("bigint"))


def with_lineage(feed: DataFrame, file_hour: F.Column, loaded_at: F.Column) -> DataFrame:
    """Feed columns plus ``file_hour``, ``source_file`` and ``loaded_at``; cleans nothing."""
    return feed.select(
        *FEED_COLUMNS,
        file_hour.cast("timestamp_ntz").alias("file_hour"),
        source_file(file_hour).alias("source_file"),
        loaded_at.cast("timestamp_ntz").alias("loaded_at"),
    )


# DuckDB statement of the raw layer over a ``till_ops`` view, used to test raw_layer.
RAW_LAYER_SQL = """
SELECT t.event_id, t.event_ts, t.receipt_id, t.line_no, t.store_id, t.product_id, t.category_id,
       t.customer_id, t.is_loyalty, t.operation_type, t.quantity, t.price_regular_kop,
       t.price_paid_kop, t.payment_method, t.ref_event_id, t.file_hour, t.delivered_at
FROM till_ops t
JOIN (SELECT file_hour, max(delivered_at) AS delivered_at FROM till_ops GROUP BY file_hour) l
  ON t.file_hour = l.file_hour AND t.delivered_at = l.delivered_at
"""
