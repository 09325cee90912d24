"""The chain's revenue metrics as aggregate column builders.

- live sale: ``SALE`` not cancelled;
- net revenue: paid amount of live sales minus paid amount of returns, on the return's date;
- regular revenue: the same on ``price_regular_kop``; discount = regular − net;
- receipts: distinct ``receipt_id`` among live sales;
- average check: live-sale paid amount / receipts; returns take no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.money import round_ratio_rub, rub

SALE = "SALE"
RETURN = "RETURN"
CANCEL = "CANCEL"


def is_live_sale() -> Column:
    return (F.col("operation_type") == SALE) & ~F.coalesce(F.col("is_cancelled"), F.lit(False))


def is_return() -> Column:
    return F.col("operation_type") == RETURN


def signed(amount: str) -> Column:
    """An amount as it counts towards net figures: + for live sales, − for returns, else 0."""
    return F.when(is_live_sale(), F.col(amount)).when(is_return(), -F.col(amount)).otherwise(F.lit(0))


def net_kop() -> Column:
    return F.sum(signed("price_paid_kop")).cast("bigint")


def regular_kop() -> Column:
    return F.sum(signed("price_regular_kop")).cast("bigint")


def live_paid_kop() -> Column:
    return F.sum(F.when(is_live_sale(), F.col("price_paid_kop")).otherwise(F.lit(0))).cast("bigint")


def live_receipts() -> Column:
    return F.count_distinct(F.when(is_live_sale(), F.col("receipt_id")))


def net_rub() -> Column:
    return rub(net_kop())


def avg_check_rub(paid_kop: Column | str, receipts: Column | str) -> Column:
    """Average check in roubles, rounded half away from zero; null without receipts."""
    return round_ratio_rub(paid_kop, receipts)
