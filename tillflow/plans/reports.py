"""Read-only jobs over the raw layer and silver: exploration, quality, marts, joins.

Each job derives the raw layer (every hour's latest delivery) and, where needed, silver
from the folder's tables as one lazy plan; nothing is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import explore, joins, marts, quality, shoppers, trading
from tillflow.operators.bronze import raw_layer
from tillflow.operators.diagnostics import partition_row_counts
from tillflow.operators.silver import batch_cancels, build_silver, clean_valid, dedup_events, live_sales
from tillflow.plans.silver_rebuild import silver_of_dates
from tillflow.sources.tables import Tables


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return raw_layer(Tables(spark, folder).till)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return build_silver(raw_layer(t.till), t.stores)


def _sold(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return explore.sold(explore.enrich(_raw(spark, folder), keep))


# Raw layer and silver steps


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layer: each hour's latest delivery, copies and defects kept."""
    return _raw(spark, folder)


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows passing validation, copies kept."""
    t = Tables(spark, folder)
    return clean_valid(raw_layer(t.till), t.stores)


def unique_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event among valid raw rows."""
    t = Tables(spark, folder)
    return dedup_events(clean_valid(raw_layer(t.till), t.stores))


def cancelled_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of sales voided by a valid cancellation."""
    return batch_cancels(unique_events(spark, folder))


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The whole silver table computed from the raw layer."""
    return _silver(spark, folder)


def live_sale_rows(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Live sales of silver, optionally of one day; then only that day's rows of the feed are read."""
    if day is None:
        return live_sales(_silver(spark, folder))
    return live_sales(silver_of_dates(valid_rows(spark, folder), [dt.date.fromisoformat(day)]), day)


# Exploration of the raw feed


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    return explore.enrich(_raw(spark, folder))


def sold_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _sold(spark, folder)


def anonymous_rows(spark: SparkSession, folder: str) -> DataFrame:
    return explore.anonymous(_raw(spark, folder))


def store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return explore.revenue_by_store(_raw(spark, folder))


def best_stores(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return explore.top_stores(explore.revenue_by_store(_raw(spark, folder)), k)


def hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return explore.sales_by_hour(_sold(spark, folder))


def regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    return explore.sales_by_region(_sold(spark, folder), Tables(spark, folder).stores)


def payment_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.payment_counts(_raw(spark, folder))


def payment_method_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.payment_summary(_sold(spark, folder))


def group_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return explore.revenue_by_group(_sold(spark, folder), Tables(spark, folder).categories)


def loyalty_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.loyalty_discount(_sold(spark, folder))


def category_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return explore.line_stats(explore.sold(explore.enrich(raw, keep=("product_id",))))


def priciest_lines(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return explore.top_lines(_sold(spark, folder, keep=("event_id",)), k)


# Quality


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rows_per_file(_raw(spark, folder))


def operation_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.operation_counts(_raw(spark, folder))


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicates(_raw(spark, folder))


def resent_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.resent(_raw(spark, folder))


def lateness_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lateness(_raw(spark, folder))


def defect_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.defects(_raw(spark, folder), Tables(spark, folder).stores)


def silver_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_checks(_silver(spark, folder))


# Joins


def rows_of_unknown_stores(spark: SparkSession, folder: str) -> DataFrame:
    return joins.unknown_stores(_raw(spark, folder), Tables(spark, folder).stores)


def stores_beside_sales(spark: SparkSession, folder: str) -> DataFrame:
    return joins.store_sales_outer(_raw(spark, folder), Tables(spark, folder).stores)


def silver_lines_with_dims(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return joins.lines_with_dims(_silver(spark, folder), t.stores, t.products, t.categories)


def cancellation_trace(spark: SparkSession, folder: str) -> DataFrame:
    return joins.trace_cancellations(_raw(spark, folder))


def paid_not_negative(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layer, failing when a paid amount is negative (it is, in the delivered feed)."""
    return joins.assert_rows(_raw(spark, folder), F.col("price_paid_kop") >= 0, "price_paid_kop >= 0")


def valid_paid_not_negative(spark: SparkSession, folder: str) -> DataFrame:
    """The same check over validated rows, where it passes."""
    return joins.assert_rows(valid_rows(spark, folder), F.col("price_paid_kop") >= 0, "price_paid_kop >= 0")


# Marts


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_revenue(_silver(spark, folder), Tables(spark, folder).stores)


def metrics_by_day_and_store(spark: SparkSession, folder: str) -> DataFrame:
    return marts.revenue_metrics(_silver(spark, folder), Tables(spark, folder).stores)


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.receipt_rollup(_silver(spark, folder))


def average_check(spark: SparkSession, folder: str) -> DataFrame:
    return marts.avg_check(_silver(spark, folder), Tables(spark, folder).stores)


def average_check_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return marts.avg_check_rollup(_silver(spark, folder), Tables(spark, folder).stores)


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marts.top_products(_silver(spark, folder), t.products, t.categories)


def payment_shares(spark: SparkSession, folder: str) -> DataFrame:
    return marts.payment_mix(_silver(spark, folder), Tables(spark, folder).stores)


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.running_revenue(daily_revenue(spark, folder))


def revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    return marts.revenue_trend(daily_revenue(spark, folder))


def estimated_daily_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_daily_receipts(_silver(spark, folder), Tables(spark, folder).stores)


def check_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_check_quantiles(_silver(spark, folder), Tables(spark, folder).stores)


def raw_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per execution partition of the raw layer."""
    return partition_row_counts(_raw(spark, folder))


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers scored by how recently, how often and for how much they buy."""
    return shoppers.customer_value(_silver(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five products most often on the same receipt."""
    return shoppers.bought_together(_silver(spark, folder))


def basket_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more products that are often bought together."""
    return shoppers.basket_patterns(_silver(spark, folder))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale beside the unit price that its store last charged for the product."""
    return trading.price_changes(_silver(spark, folder))


def store_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Spells in which a store that should have been trading sent nothing."""
    return trading.store_outages(_raw(spark, folder), Tables(spark, folder).stores)


def open_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts open in every store and hour, and the most open at once."""
    return trading.open_receipts(_silver(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and receipts for every mix of region, format and category group, with subtotals."""
    t = Tables(spark, folder)
    return trading.revenue_cube(_silver(spark, folder), t.stores, t.categories)


def promo_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's promotion days, with their cost and the rise in its share of sales."""
    return trading.promo_effect(_silver(spark, folder))
