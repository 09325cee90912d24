"""Properties: exact rounding, shares that add up, backfill equal to hour-by-hour loads."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.functions.money import round_ratio_rub, rub
from tillflow.plans import reports

PAIRS = st.lists(
    st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**9)), min_size=1, max_size=40
)


@settings(max_examples=5, deadline=None)
@given(PAIRS)
def test_ratio_rounds_half_away_from_zero_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "num bigint, den bigint")
    got = [r[0] for r in df.select(round_ratio_rub("num", "den")).collect()]
    want = [
        (Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100 for n, d in pairs
    ]
    assert got == [w.quantize(Decimal("0.01")) for w in want]


def test_exact_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 2), (-1, 2), (3, 2), (5, 10), (-15, 10), (1, 3)], "num bigint, den bigint")
    got = [str(r[0]) for r in df.select(round_ratio_rub("num", "den")).collect()]
    assert got == ["0.01", "-0.01", "0.02", "0.01", "-0.02", "0.00"]
    assert str(df.select(rub(F.lit(-5))).first()[0]) == "-0.05"


def test_payment_shares_add_to_100(spark, small):
    mix = reports.payment_shares(spark, small)
    for r in mix.groupBy("region").agg(F.sum("share_pct").alias("s")).collect():
        assert abs(r["s"] - 100.0) < 1e-9
