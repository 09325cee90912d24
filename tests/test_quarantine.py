"""Refused events and promotions on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.golden import golden_stores, golden_till
from tillflow.operators import trading
from tillflow.operators.bronze import raw_layer
from tillflow.plans import quarantine
from tillflow.plans.silver_merge import SilverStore, read_silver, refresh_silver
from tillflow.schemas import SILVER_COLUMNS


def test_refused_events_are_explained_and_released(spark, tmp_path):
    raw, stores, store = raw_layer(golden_till(spark)), golden_stores(spark), SilverStore(str(tmp_path))
    refresh_silver(spark, raw, stores, store)
    refused = quarantine.refused_rows(raw, stores)
    got = {r["event_id"]: tuple(r)[3:] for r in quarantine.refusals(refused, raw, stores).collect()}
    assert got == {
        4: (True, False, False, False),
        5: (False, False, True, False),
        6: (False, True, False, False),
        10: (False, True, False, True),
    }
    assert refused.columns == raw.columns
    # The store of event 5 gets known.
    more = stores.union(stores.where("store_id = 1").withColumn("store_id", F.lit(9999)))
    still = quarantine.release(spark, refused, more, store)
    assert {r["event_id"] for r in still.collect()} == {4, 6, 10}
    assert read_silver(spark, store).where("event_id = 5").count() == 1


def test_lift_counts_days_without_a_sale(spark):
    days = [dt.date(2026, 9, d) for d in (4, 5, 6)]
    # (product, day, units, regular, paid): product 1 is on promotion on the first day and sells nothing on the third.
    rows = [(1, 0, 4, 1000, 900), (1, 0, 2, 1000, 800), (2, 0, 6, 100, 100), (1, 1, 1, 1000, 1000), (2, 1, 9, 100, 100), (2, 2, 10, 100, 95), (3, 2, 1, 1000, 901), (4, 1, 2, 10, 9), (4, 2, 0, 10, 10)]
    given = spark.createDataFrame([(p, days[d], q, regular, paid, "SALE", False) for p, d, q, regular, paid in rows],
        "product_id int, event_date date, quantity int, price_regular_kop bigint, price_paid_kop bigint, operation_type string, is_cancelled boolean")
    silver = given.select("*", *[F.lit(None).cast("int").alias(c) for c in SILVER_COLUMNS if c not in given.columns])
    got = {(r["product_id"], r["event_date"]): r for r in trading.promo_effect(silver).collect()}
    assert set(got) == {(1, days[0]), (4, days[1])}
    one = got[1, days[0]]
    assert (one["units"], str(one["discount_rub"])) == (6, "3.00") and abs(one["discount_pct"] - 10) < 1e-9
    assert abs(one["lift"] - (6 / 12) / (1 / 23)) < 1e-9 and got[4, days[1]]["lift"] is None
