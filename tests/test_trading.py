"""Price changes, outages, open receipts, baskets, suggestions and sketches on small made-up sales."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from tests.golden import golden_stores
from tillflow.models.suggestions import numbered, product_suggestions
from tillflow.operators import audience, shoppers, trading
from tillflow.operators.silver import SILVER_CTE
from tillflow.plans import pipeline
from tillflow.schemas import SILVER_COLUMNS

DDL = "event_id bigint, event_ts timestamp_ntz, receipt_id bigint, store_id int, product_id int, customer_id bigint, operation_type string, quantity int, price_paid_kop bigint, is_cancelled boolean"
DAY = dt.datetime(2026, 9, 4)


def sales(spark, rows):
    """Silver from (event id, time, receipt, store, product, customer, quantity, paid) of sales."""
    rows = [(e, at, receipt, store, product, customer, "SALE", quantity, paid, False) for e, at, receipt, store, product, customer, quantity, paid in rows]
    given = spark.createDataFrame(rows, DDL)
    missing = [F.lit(None).cast("int").alias(c) for c in SILVER_COLUMNS if c not in (*given.columns, "event_date")]
    return given.select("*", *missing, F.to_date("event_ts").alias("event_date"))


def at(hour: int, minute: int = 0, second: int = 0, day: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def test_last_price_lies_strictly_before_and_any_time_back(spark):
    silver = sales(
        spark,
        [
            (1, at(9), 1, 1, 7, None, 2, 500),
            (2, at(9, 30), 2, 1, 7, None, 1, 300),
            (3, at(9, 30), 2, 1, 7, None, 1, 310),
            (4, at(8, day=1), 3, 1, 7, None, 3, 100),
            (5, at(8, day=1), 4, 2, 7, None, 1, 900),
            (6, at(10), 5, 1, 7, None, None, 900),
            (7, at(10), 5, 1, 7, None, 0, 900),
        ],
    )
    got = {r["event_id"]: (r["unit_price_kop"], r["last_price_kop"], r["last_sold_at"]) for r in trading.price_changes(silver).collect()}
    assert got == {
        1: (250.0, None, None),
        2: (300.0, 250.0, at(9)),
        3: (310.0, 250.0, at(9)),
        4: (100 / 3, 310.0, at(9, 30)),
        5: (900.0, None, None),
    }


def test_outages_cross_midnight_and_end_when_something_is_sent(spark):
    rows, n = [], 0
    for day, hour in itertools.product(range(5), (0, 12, 23)):
        # Store 1 is silent from 23:00 on the second day to 12:00 on the third; store 2 never trades at noon.
        if (day, hour) not in {(1, 23), (2, 0)}:
            rows.append((n := n + 1, at(hour, 5, day=day), n, 1, 7, None, 1, 100))
        if hour != 12:
            rows.append((n := n + 1, at(hour, 5, day=day), n, 2, 7, None, 1, 100))
    got = [tuple(r) for r in trading.store_outages(sales(spark, rows), golden_stores(spark)).collect()]
    assert got == [(1, at(23, day=1), at(1, day=2), 2)]


def test_open_receipts_count_both_ends_and_every_hour_touched(spark):
    rows = [
        (1, at(9, 58), 1, 1, 7, None, 1, 1),
        (2, at(10, 2), 1, 1, 8, None, 1, 1),
        (3, at(10, 2), 2, 1, 7, None, 1, 1),  # opens when the first one closes
        (4, at(10, 3), 2, 1, 7, None, 1, 1),
        (5, at(10, 3, 1), 3, 1, 7, None, 1, 1),
        (6, at(23, 59), 4, 1, 7, None, 1, 1),
        (7, at(1, day=1), 4, 1, 7, None, 1, 1),
    ]
    got = {r["hour_start"]: (r["receipts"], r["peak_open"]) for r in trading.open_receipts(sales(spark, rows)).collect()}
    assert got == {at(9): (1, 1), at(10): (3, 2), at(23): (1, 1), at(0, day=1): (1, 1), at(1, day=1): (1, 1)}


def test_cube_keeps_missing_groups_apart_from_subtotals(spark):
    silver = sales(spark, [(1, at(9), 1, 1, 7, None, 1, 100), (2, at(9), 1, 1, 8, None, 1, 50)])
    silver = silver.withColumn("category_id", F.when(F.col("product_id") == 7, 1))
    categories = spark.createDataFrame([(1, "c", "G")], "category_id int, category_name string, group_name string")
    rows = trading.revenue_cube(silver, golden_stores(spark), categories).where("by_region and by_format").collect()
    assert {(r["by_group"], r["group_name"]): (float(r["revenue_rub"]), r["receipts"]) for r in rows} == {
        (True, "G"): (1.0, 1), (True, None): (0.5, 1), (False, None): (1.5, 1),
    }


def test_cube_counts_a_receipt_once_in_every_breakdown(spark):
    # Receipt 1 has lines of two groups and of two stores; its only line of group H is cancelled.
    lines = [(1, 1, 1, 7), (2, 1, 1, 7), (3, 1, 1, 8), (4, 1, 2, 7), (5, 1, 2, 9), (6, 2, 1, 8)]
    silver = sales(spark, [(e, at(9), receipt, store, product, None, 1, 100) for e, receipt, store, product in lines])
    silver = silver.withColumn("category_id", F.col("product_id")).withColumn("is_cancelled", F.col("event_id") == 5)
    categories = spark.createDataFrame([(7, "F"), (8, "G"), (9, "H")], "category_id int, group_name string")
    stores = spark.createDataFrame([(1, "r", "f"), (2, "s", "f")], "store_id int, region string, format string")
    rows = trading.revenue_cube(silver, stores, categories).collect()
    got = {(r["region"], r["group_name"]): (int(r["revenue_rub"]), r["receipts"]) for r in rows if not r["by_format"]}
    assert got == {
        (None, None): (5, 2), ("r", None): (4, 2), ("s", None): (1, 1), (None, "F"): (3, 1), (None, "G"): (2, 2), (None, "H"): (0, 0),
        ("r", "F"): (2, 1), ("r", "G"): (2, 2), ("s", "F"): (1, 1), ("s", "H"): (0, 0),
    }


def test_basket_patterns_equal_a_full_count(spark):
    rng, baskets = random.Random(3), []
    for _ in range(120):
        baskets.append({*rng.sample(range(1, 9), rng.randint(1, 5)), *([1, 2, 3] if rng.random() < 0.3 else [])})
    lines = [(r, p) for r, basket in enumerate(baskets) for p in [*basket, min(basket)]]
    silver = sales(spark, [(i, at(9), r, 1, p, None, 1, 1) for i, (r, p) in enumerate(lines)])
    held = Counter(s for b in baskets for n in range(3, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    expected = {s: n for s, n in held.items() if n >= 6}
    got = shoppers.basket_patterns(silver, min_share=0.05).collect()
    assert {tuple(r["products"]): r["baskets"] for r in got} == expected
    assert all(r["size"] == len(r["products"]) and abs(r["share_pct"] - r["baskets"] / 1.2) < 1e-9 for r in got)
    assert shoppers.basket_patterns(silver.limit(0)).count() == 0


def test_baskets_keep_only_products_that_may_lie_in_a_frequent_set(spark):
    # Product 4 is often bought with product 1 only, and the last basket was bought once.
    baskets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [3, 1, 2]), (3, [1, 4]), (4, [5, 6, 7])], "receipt_id bigint, items array<int>")
    assert [sorted(r["items"]) for r in shoppers.linked_products(baskets, 2, 3).collect()] == [[1, 2, 3], [1, 2, 3]]


def test_suggestions_are_new_and_beat_the_best_sellers(spark):
    # Three tastes of 20 products each; everybody also buys some of five common products.
    rng, rows, later = random.Random(5), [], defaultdict(set)
    for customer in range(150):
        taste = [100 * (customer % 3 + 1) + i for i in range(20)]
        chosen = rng.sample(taste, 16)
        later[customer + 10**10] = set(chosen[10:])
        rows += [(0, at(9), customer, 1, p, customer + 10**10, 1, 1) for p in [*chosen[:10], *rng.sample(range(5), 2)]]
    silver = sales(spark, rows)
    got = defaultdict(list)
    for r in product_suggestions(silver, "2026-09-05").orderBy("rank").collect():
        got[r["customer_id"]].append(r["product_id"])
    bought = defaultdict(set)
    for r in rows:
        bought[r[5]].add(r[4])
    assert set(got) == set(bought)
    assert all(len(set(p)) == 5 and not bought[c] & set(p) for c, p in got.items())
    sold = [p for p, _ in Counter(r[4] for r in rows).most_common()]
    best = {c: [p for p in sold if p not in bought[c]][:5] for c in bought}
    hits = lambda chosen: sum(len(later[c] & set(p)) for c, p in chosen.items())
    assert hits(got) > 1.5 * hits(best)
    assert product_suggestions(silver, "2026-09-04").count() == 0


def test_suggestions_run_out_only_with_the_products(spark):
    silver = sales(spark, [(i, at(9), i, 1, p, c, 1, 1) for i, (c, p) in enumerate([(1, 1), (1, 2), (2, 1), (2, 3), (3, 3)])])
    got = product_suggestions(silver, "2026-09-05").collect()
    assert {(r["customer_id"], r["product_id"]) for r in got} == {(1, 3), (2, 2), (3, 1), (3, 2)}


def test_numbers_have_no_gaps(spark):
    ids = spark.range(0, 5_000, 1, 7).select((F.col("id") % 997 * 10**12).alias("v"))
    rows = numbered(ids, "v", "n").collect()
    assert sorted(r["n"] for r in rows) == list(range(997)) and len({r["v"] for r in rows}) == 997


def test_sketches_estimate_every_range_within_five_percent(spark, small):
    con = duckdb.connect()
    for t in ("till_ops", "stores"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small}/{t}.parquet'")
    exact = {r[:3]: r[3] for r in con.sql(f"WITH {SILVER_CTE}, {audience.CUSTOMERS_BETWEEN_SQL.strip()[5:]}").fetchall()}
    got = {tuple(r)[:3]: r["customers_est"] for r in pipeline.customers_between(spark, small).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_many_customers_over_days_are_counted_once(spark):
    silver = spark.range(60_000).select(
        (F.col("id") % 40_000).alias("customer_id"), F.lit(1).alias("store_id"), F.lit("SALE").alias("operation_type"), F.lit(False).alias("is_cancelled"),
        F.date_add(F.lit(DAY.date()), (F.col("id") / 20_000).cast("int") * 2).alias("event_date"),
    )
    sketches = audience.daily_sketches(silver, golden_stores(spark))
    got = {(r["from_date"].day, r["to_date"].day): r["customers_est"] for r in audience.customers_between(sketches, audience.every_range(sketches)).collect()}
    exact = {(4, 4): 20_000, (4, 6): 40_000, (4, 8): 40_000, (6, 6): 20_000, (6, 8): 40_000, (8, 8): 20_000}
    assert set(got) == set(exact) and all(abs(got[k] - n) < 0.05 * n for k, n in exact.items())
