"""Physical plans: dimensions broadcast, filters and columns pushed to the scan, no Python."""

from __future__ import annotations

from tillflow.operators import explore
from tillflow.operators.bronze import raw_layer
from tillflow.operators.silver import build_silver, dedup_events, live_sales
from tillflow.plans import ml, reports
from tillflow.plans.silver_merge import SilverStore, read_silver, refresh_silver
from tillflow.session import new_workspace
from tillflow.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_revenue_broadcasts_dimensions_and_runs_no_python(spark, tiny):
    df = reports.daily_revenue(spark, tiny)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_layer_never_shuffles_the_feed_by_hour(spark, tiny):
    plan = _plan(raw_layer(Tables(spark, tiny).till))
    assert "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(explore.payment_counts(raw_layer(Tables(spark, tiny).till)))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "payment_method" in line][0]
    assert "price_paid_kop" not in scan and "event_ts" not in scan


def test_day_filter_prunes_silver_partitions(spark, tiny):
    t = Tables(spark, tiny)
    store = SilverStore(new_workspace(spark, "t-plan"))
    refresh_silver(spark, raw_layer(t.till), t.stores, store)
    plan = _plan(live_sales(read_silver(spark, store), "2026-09-05"))
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-09-05" in plan
    assert "PushedFilters" in plan


def test_silver_dedup_shuffles_once_by_event(spark, tiny):
    t = Tables(spark, tiny)
    df = build_silver(raw_layer(t.till), t.stores)
    df.collect()
    plan = _plan(df)
    assert plan.count("hashpartitioning(event_id") == 1 or "ReusedExchange" in plan


def test_copies_are_removed_only_behind_the_shuffle(spark, tiny):
    _, below = _plan(dedup_events(Tables(spark, tiny).till)).split("Exchange hashpartitioning(event_id", 1)
    assert "Sort" not in below and "Aggregate" not in below


def test_cube_breaks_down_sums_and_no_receipts(spark, tiny):
    exchanges = [line for line in _plan(reports.revenue_cube(spark, tiny)).splitlines() if "Exchange" in line and "spark_grouping_id" in line]
    assert exchanges and not any("receipt_id" in line for line in exchanges)


def test_card_offers_read_stored_sales_and_not_the_feed(spark, tiny):
    plan = _plan(ml.loyalty_card_offers(spark, tiny))
    assert "card-sales" in plan and "till_ops" not in plan


def test_one_days_receipts_read_one_day_of_the_feed(spark, tiny):
    scans = [line for line in _plan(ml.receipts_of_day(spark, tiny)).splitlines() if "PushedFilters" in line and "event_id" in line]
    assert scans and all("GreaterThanOrEqual(event_ts,2026-09-05" in s for s in scans)


def test_live_sales_of_a_day_equal_that_day_of_all_live_sales(spark, tiny):
    day = "2026-09-05"
    rows = lambda df: sorted(map(tuple, df.select("event_id", "event_date", "price_paid_kop").collect()))
    assert rows(reports.live_sale_rows(spark, tiny, day)) == rows(reports.live_sale_rows(spark, tiny).where(f"event_date = '{day}'"))
