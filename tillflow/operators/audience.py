"""Distinct customers of any range of days, from small stored sketches instead of the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.silver import live_sales

#: 2^15 registers: a standard error of about 0.6%, in at most 32 KB a region and day.
PRECISION = 15


def daily_sketches(silver: DataFrame, stores: DataFrame) -> DataFrame:
    """One sketch of the customers of each region and day: ``region``, ``day``, ``sketch``.

    Days are independent, so a new or repaired day adds or replaces its own rows only.
    """
    known = live_sales(silver).where(F.col("customer_id").isNotNull()).select("store_id", "customer_id", F.col("event_date").alias("day"))
    return (
        known.join(stores.select("store_id", "region"), "store_id")
        .groupBy("region", "day")
        .agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("sketch"))
    )


def every_range(sketches: DataFrame) -> DataFrame:
    """All ranges whose first and last day have sales, single days included."""
    days = sketches.select("day").distinct()
    last = F.sort_array(F.collect_list("day").over(Window.partitionBy()))
    return days.withColumn("_days", last).select(F.col("day").alias("from_date"), F.explode("_days").alias("to_date")).where("from_date <= to_date")


def customers_between(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """The estimated number of different customers of each region in each range of days.

    ``ranges`` has ``from_date`` and ``to_date``, both included. From every first day on, the days'
    sketches are merged one after the other. So a range costs one merge, however long it is, and
    someone who buys on several of its days counts once. Regions without a customer in a range are absent.
    """
    wanted = ranges.select("from_date", "to_date").distinct()
    spans = wanted.groupBy("from_date").agg(F.max("to_date").alias("_until"))
    regions = sketches.select("region").distinct()
    days = spans.select("from_date", F.explode(F.sequence("from_date", "_until")).alias("day")).crossJoin(regions)
    so_far = Window.partitionBy("region", "from_date").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.join(sketches, ["region", "day"], "left").withColumn("_merged", F.hll_union_agg("sketch").over(so_far))
    return (
        merged.withColumn("_any", F.count("sketch").over(so_far) > 0)
        .where("_any")
        .withColumnRenamed("day", "to_date")
        .join(wanted, ["from_date", "to_date"])
        .select("region", "from_date", "to_date", F.hll_sketch_estimate("_merged").cast("double").alias("customers_est"))
    )


# DuckDB statement of the exact numbers over ``silver`` and ``stores``; estimates lie within 5% of them.
CUSTOMERS_BETWEEN_SQL = """
WITH live AS (
  SELECT region, event_date, customer_id FROM silver JOIN stores USING (store_id)
  WHERE operation_type = 'SALE' AND NOT is_cancelled AND customer_id IS NOT NULL
),
days AS (SELECT DISTINCT event_date AS d FROM live)
SELECT region, a.d AS from_date, b.d AS to_date, count(DISTINCT customer_id)::DOUBLE AS customers
FROM days a JOIN days b ON a.d <= b.d JOIN live ON event_date BETWEEN a.d AND b.d
GROUP BY ALL
"""
