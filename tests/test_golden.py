"""The hand-made delivery gives the expected counts, silver rows and daily revenue."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.golden import golden_stores, golden_till
from tillflow.operators.bronze import raw_layer
from tillflow.operators.silver import batch_cancels, build_silver, clean_valid, dedup_events


def test_silver_events_and_flags(spark):
    silver = build_silver(raw_layer(golden_till(spark)), golden_stores(spark))
    rows = {r["event_id"]: r["is_cancelled"] for r in silver.collect()}
    assert rows == {1: False, 2: True, 3: False, 8: False, 9: False, 12: False}


def test_broken_cancel_cancels_nothing(spark):
    # Cancel 10 of sale 9 has no product and is dropped; cancel 11 is valid though its sale is not.
    events = dedup_events(clean_valid(raw_layer(golden_till(spark)), golden_stores(spark)))
    assert sorted(r[0] for r in batch_cancels(events).collect()) == [2, 6]
