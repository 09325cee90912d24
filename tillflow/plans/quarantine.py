"""Events that the clean table refuses, set aside until their source is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.metrics import CANCEL
from tillflow.operators.bronze import raw_layer
from tillflow.operators.silver import clean_valid, dedup_events, live_sales, silver_from_events
from tillflow.plans.silver_merge import SilverStore, refresh_silver
from tillflow.sources.tables import Tables, stored

REASONS = ["bad_price", "no_product", "unknown_store"]


def with_reasons(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Raw rows with a flag for each reason to refuse them; a valid row has none set."""
    known = stores.select("store_id", F.lit(True).alias("_known")).distinct()
    return rows.join(known, "store_id", "left").select(
        *rows.columns,
        F.coalesce(F.col("price_paid_kop") < 0, F.lit(True)).alias("bad_price"),
        F.col("product_id").isNull().alias("no_product"),
        F.col("_known").isNull().alias("unknown_store"),
    )


def refused_rows(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """The raw rows, unchanged, of events without any valid row.

    The few broken rows are stored first. So their size is known, and the valid rows are
    searched for the same events without a shuffle while the broken ones are few.
    """
    broken = stored(with_reasons(raw, stores).where(" OR ".join(REASONS)).select(*raw.columns), "broken-rows")
    mended = clean_valid(raw, stores).select("event_id").join(broken.select("event_id"), "event_id", "left_semi")
    return broken.join(mended, "event_id", "left_anti").select(*raw.columns)


def refusals(quarantine: DataFrame, raw: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per refused event with its reasons.

    ``sale_left_live`` marks refused cancels whose sale still counts as revenue. Only the sales that
    refused cancels name are looked up, not the whole clean table.
    """
    values = F.min(F.struct("file_hour", "operation_type", *REASONS, "ref_event_id"))
    events = with_reasons(quarantine, stores).groupBy("event_id").agg(values.alias("_")).select("event_id", "_.*")
    named = events.where((F.col("operation_type") == CANCEL) & F.col("ref_event_id").isNotNull()).select(F.col("ref_event_id").alias("sale")).distinct()
    valid = clean_valid(raw, stores)
    sales = valid.join(named, valid["event_id"] == named["sale"], "left_semi")
    cancels = valid.where(F.col("operation_type") == CANCEL).join(named, valid["ref_event_id"] == named["sale"], "left_semi")
    live = live_sales(silver_from_events(dedup_events(sales.unionByName(cancels)))).select(F.col("event_id").alias("_live"))
    left_live = (F.col("operation_type") == CANCEL) & F.col("_live").isNotNull()
    return events.join(live, F.col("ref_event_id") == F.col("_live"), "left").select(
        "event_id", "operation_type", "file_hour", *REASONS, F.coalesce(left_live, F.lit(False)).alias("sale_left_live")
    )


def release(spark: SparkSession, quarantine: DataFrame, stores: DataFrame, store: SilverStore) -> DataFrame:
    """Merge events that have become valid into the clean table; returns the rows that stay refused."""
    refresh_silver(spark, quarantine, stores, store)
    return refused_rows(quarantine, stores)


def quarantined_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event that the clean table refuses, with the reasons; its rows go to a quarantine table."""
    t = Tables(spark, folder)
    raw = raw_layer(t.till)
    return refusals(stored(refused_rows(raw, t.stores), "quarantine"), raw, t.stores)


# DuckDB statement over ``raw``, ``silver`` and ``stores``.
REFUSALS_SQL = """
WITH flagged AS (
  SELECT *, coalesce(price_paid_kop < 0, TRUE) AS bad_price, product_id IS NULL AS no_product,
         NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = raw.store_id) AS unknown_store
  FROM raw
),
refused AS (
  SELECT event_id, min(operation_type) AS operation_type, min(file_hour) AS file_hour, bool_or(bad_price) AS bad_price,
         bool_or(no_product) AS no_product, bool_or(unknown_store) AS unknown_store, min(ref_event_id) AS ref
  FROM flagged GROUP BY event_id HAVING bool_and(bad_price OR no_product OR unknown_store)
)
SELECT r.* EXCLUDE (ref), r.operation_type = 'CANCEL' AND s.event_id IS NOT NULL AS sale_left_live
FROM refused r LEFT JOIN (SELECT event_id FROM silver WHERE operation_type = 'SALE' AND NOT is_cancelled) s ON s.event_id = r.ref
"""
