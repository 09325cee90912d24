"""Hand-made edge cases (rows made up for the tests): midnight cancels, free items, ties."""

from __future__ import annotations

import datetime as dt

from tests.golden import _row, golden_stores, golden_till
from tillflow.models import loyalty
from tillflow.operators import explore
from tillflow.operators.bronze import raw_layer
from tillflow.operators.silver import build_silver


def _free_bag_rows():
    rows = []
    for eid, paid, regular in ((1, 1000, 1250), (2, 0, 0), (3, 800, 1000)):
        r = list(_row((4, 12), eid, dt.datetime(2026, 9, 4, 12, eid), 10, 1, 7, "SALE", paid))
        r[11] = regular
        r[8] = True
        rows.append(tuple(r))
    return rows


def test_zero_regular_price_is_left_out_of_discount_means(spark):
    till = golden_till(spark, _free_bag_rows())
    sold = explore.sold(explore.enrich(raw_layer(till)))
    got = explore.loyalty_discount(sold).first()
    assert abs(got["avg_discount_pct"] - 20.0) < 1e-12
    assert abs(got["avg_price_rub"] - 6.0) < 1e-12
    receipts = loyalty.receipt_dataset(build_silver(raw_layer(till), golden_stores(spark)), golden_stores(spark), "2026-09-04")
    r = receipts.first()
    assert abs(r["discount_pct"] - 100.0 * (1 - 1800 / 2250)) < 1e-9


def test_zero_regular_total_gives_a_null_receipt_discount(spark):
    free = [t for t in _free_bag_rows() if t[0] == 2]
    till = golden_till(spark, free)
    r = loyalty.receipt_dataset(build_silver(raw_layer(till), golden_stores(spark)), golden_stores(spark), "2026-09-04").first()
    assert r["discount_pct"] is None
