"""The incremental silver refresh: idempotent, order-independent, equal to the batch build."""

from __future__ import annotations


import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.golden import ROWS, golden_stores, golden_till
from tillflow.functions.metrics import net_kop
from tillflow.functions.timecols import ntz_literal
from tillflow.operators import history
from tillflow.operators.bronze import raw_layer
from tillflow.operators.silver import build_silver
from tillflow.plans import pipeline
from tillflow.plans.silver_merge import SilverStore, on_dates, read_silver, refresh_silver
from tillflow.schemas import FEED_SCHEMA, TILL_COLUMNS
from tillflow.session import new_workspace
from tillflow.sources.tables import Tables


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_equals_batch_and_rerun_changes_nothing(spark, tiny):
    t = Tables(spark, tiny)
    store = SilverStore(new_workspace(spark, "t-silver"))
    pipeline.refresh_in_batches(spark, t.till, t.stores, store, pipeline.DEFAULT_CUTS)
    assert _sorted(read_silver(spark, store)) == _sorted(build_silver(raw_layer(t.till), t.stores))
    again = refresh_silver(spark, raw_layer(t.till), t.stores, store)
    assert (again["inserted"], again["flagged"], again["dates"]) == (0, 0, 0)


def test_cancel_loaded_before_its_sale_still_applies(spark):
    store = SilverStore(new_workspace(spark, "t-order"))
    till = golden_till(spark)
    stores = golden_stores(spark)
    cancels_first = till.where(F.col("file_hour") == F.to_timestamp_ntz(F.lit("2026-09-04 19:00:00")))
    sales_later = till.where(F.col("file_hour") != F.to_timestamp_ntz(F.lit("2026-09-04 19:00:00")))
    refresh_silver(spark, cancels_first, stores, store)
    refresh_silver(spark, sales_later, stores, store)
    flags = {r["event_id"]: r["is_cancelled"] for r in read_silver(spark, store).collect()}
    assert flags == {1: False, 2: True, 3: False, 8: False, 9: False, 12: False}


def test_any_split_of_deliveries_gives_the_same_silver(spark):
    stores = golden_stores(spark)
    expected = _sorted(build_silver(raw_layer(golden_till(spark)), stores))
    for order in (ROWS[::-1], ROWS[5:] + ROWS[:5]):
        store = SilverStore(new_workspace(spark, "t-split"))
        for i in range(0, len(order), 4):
            refresh_silver(spark, golden_till(spark, order[i : i + 4]), stores, store)
        assert _sorted(read_silver(spark, store)) == expected


def test_merge_audit_counts_changes_and_a_repeat_shows_none(spark, tiny):
    t = Tables(spark, tiny)
    audit = pipeline.merge_audit(spark, tiny).first()
    before = build_silver(raw_layer(t.till.where(F.col("delivered_at") < F.to_timestamp_ntz(F.lit("2026-09-05 12:00:00")))), t.stores)
    after = build_silver(raw_layer(t.till), t.stores)
    brute = history.multiset_changes(before, after).first()
    assert tuple(audit) == tuple(brute)
    assert audit["added"] - audit["deleted"] == after.count() - before.count()
    same = history.multiset_changes(after, after).first()
    assert (same["added"], same["deleted"], same["total"]) == (0, 0, after.count())


def test_hour_by_hour_ends_at_the_batch_totals(spark, tiny):
    t = Tables(spark, tiny)
    steps = pipeline.silver_hour_by_hour(spark, tiny).orderBy("delivered_at").collect()
    silver = build_silver(raw_layer(t.till), t.stores)
    assert steps[-1]["silver_rows"] == silver.count()
    assert steps[-1]["cancelled_sales"] == silver.where("is_cancelled").count()
    assert len(steps) == t.till.select("file_hour", "delivered_at").distinct().count()
    for step in steps[:: len(steps) // 4]:
        so_far = build_silver(raw_layer(t.till.where(F.col("delivered_at") <= ntz_literal(step["delivered_at"]))), t.stores)
        brute = so_far.agg(F.count("*"), F.count_if("is_cancelled"), F.coalesce(net_kop(), F.lit(0))).first()
        assert tuple(step)[2:] == tuple(brute)


def test_hour_by_hour_applies_a_cancel_of_any_later_day(spark, tmp_path):
    def row(event, day, kind, ref):
        hour = dt.datetime(2026, 9, day, 10)
        given = {
            "event_id": event, "event_ts": hour, "receipt_id": 1, "line_no": 1, "store_id": 1, "product_id": 7, "operation_type": kind,
            "price_paid_kop": 100, "ref_event_id": ref, "file_hour": hour, "delivered_at": hour + dt.timedelta(hours=1),
        }
        return tuple(given.get(c) for c in TILL_COLUMNS)

    schema = T.StructType([*FEED_SCHEMA.fields, T.StructField("file_hour", T.TimestampNTZType()), T.StructField("delivered_at", T.TimestampNTZType())])
    till = spark.createDataFrame([row(1, 4, "SALE", None), row(2, 8, "CANCEL", 1)], schema)
    till.write.parquet(f"{tmp_path}/till_ops.parquet")
    golden_stores(spark).write.parquet(f"{tmp_path}/stores.parquet")
    steps = pipeline.silver_hour_by_hour(spark, str(tmp_path)).orderBy("delivered_at").collect()
    assert [tuple(s)[2:] for s in steps] == [(1, 0, 100), (1, 1, 0)]


def test_read_as_of_total_matches_load_history(spark, tiny):
    t = Tables(spark, tiny)
    hist = {r["load_id"]: r["total"] for r in history.load_history(t.till).collect()}
    for load_id in (1, 20, max(hist)):
        assert history.read_as_of(t.till, load_id).count() == hist[load_id]
    assert history.read_as_of(t.till, 0).count() == 0


def test_a_merge_reads_only_the_dates_it_needs(spark, capsys):
    store = SilverStore(new_workspace(spark, "t-prune"))
    refresh_silver(spark, golden_till(spark), golden_stores(spark), store)
    on_dates(read_silver(spark, store), [dt.date(2026, 9, 4)]).explain()
    filters = capsys.readouterr().out.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert "2026-09-04" in filters
