"""A hand-made delivery of 14 feed rows covering every defect and correction.

The rows are made up for the tests. Store 1 is in region North and store 2 in South.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import TILL_COLUMNS


def _ts(day: int, hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2026, 9, day, hh, mm, ss)


def _row(file, eid, ts, receipt, store, product, op, paid, ref=None, line=1):
    day, hh = file
    file_hour = _ts(day, hh, 0)
    return (
        eid, ts, receipt, line, store, product, 1, None, False, op, 1, abs(paid), paid, "CARD", ref,
        file_hour, file_hour + dt.timedelta(hours=1, minutes=5),
    )


F18, F19, F06 = (4, 18), (4, 19), (6, 10)

ROWS = [
    _row(F18, 1, _ts(4, 18, 2, 10), 10, 1, 7, "SALE", 20000),
    _row(F18, 2, _ts(4, 18, 58), 11, 1, 8, "SALE", 5000),
    _row(F18, 3, _ts(4, 18, 58, 3), 11, 1, 7, "SALE", 12345, line=2),
    _row(F18, 3, _ts(4, 18, 58, 3), 11, 1, 7, "SALE", 12345, line=2),
    _row(F18, 4, _ts(4, 18, 10), 12, 2, 7, "SALE", -700),
    _row(F18, 5, _ts(4, 18, 11), 13, 9999, 7, "SALE", 800),
    _row(F18, 6, _ts(4, 18, 12), 14, 2, None, "SALE", 900),
    _row(F19, 1, _ts(4, 18, 2, 10), 10, 1, 7, "SALE", 20000),
    _row(F19, 7, _ts(4, 19, 1), 11, 1, 8, "CANCEL", 5000, ref=2),
    _row(F19, 8, _ts(4, 17, 30), 15, 2, 8, "SALE", 3000),
    _row(F19, 9, _ts(4, 19, 5), 16, 2, 8, "SALE", 4000),
    _row(F19, 10, _ts(4, 19, 6), 16, 2, None, "CANCEL", 4000, ref=9),
    _row(F19, 11, _ts(4, 18, 13), 14, 2, 8, "CANCEL", 900, ref=6),
    _row(F06, 12, _ts(6, 10, 15), 17, 1, 7, "RETURN", 20000, ref=1),
]

TILL_DDL = (
    "event_id bigint, event_ts timestamp_ntz, receipt_id bigint, line_no int, store_id int, product_id int, "
    "category_id int, customer_id bigint, is_loyalty boolean, operation_type string, quantity int, "
    "price_regular_kop bigint, price_paid_kop bigint, payment_method string, ref_event_id bigint, "
    "file_hour timestamp_ntz, delivered_at timestamp_ntz"
)


def golden_till(spark: SparkSession, rows=ROWS) -> DataFrame:
    return spark.createDataFrame(rows, TILL_DDL).select(*TILL_COLUMNS)


def golden_stores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "Store one", "City A", "North", "супермаркет", dt.date(2012, 1, 2)),
         (2, "Store two", "City B", "South", "у дома", dt.date(2012, 1, 3))],
        "store_id int, store_name string, city string, region string, format string, open_date date",
    )
