"""How stores trade: price changes, promotions, silent hours, open receipts, revenue drill-down."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import metrics as M
from tillflow.functions.money import rub
from tillflow.functions.timecols import hour_start, hours_between
from tillflow.operators.silver import live_sales

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
#: From the first row of a window to the row before this one.
EARLIER = (Window.unboundedPreceding, -1)


def price_changes(silver: DataFrame) -> DataFrame:
    """Each live sale beside the unit price that its store last charged for the product.

    The last sale is the latest one strictly before, and of several at that instant the one with
    the greatest id. It is first looked for within the clock hour. A second, much smaller table
    with the last sale of every hour gives it to the first sales of an hour. So a product that a
    store sells all day long never lies in one task whole.
    """
    hour = ["store_id", "product_id", "_hour"]
    sales = (
        live_sales(silver)
        .where(F.col("quantity") > 0)
        .select(
            "event_id",
            "store_id",
            "product_id",
            "event_ts",
            (F.col("price_paid_kop") / F.col("quantity")).cast("double").alias("unit_price_kop"),
            hour_start("event_ts").alias("_hour"),
            F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col("event_ts")).alias("_at"),
        )
    )
    latest = F.max(F.struct("event_ts", "event_id", "unit_price_kop"))
    this_hour = Window.partitionBy(*hour).orderBy("_at").rangeBetween(*EARLIER)
    hours = sales.groupBy(*hour).agg(latest.alias("_latest"))
    hour_before = F.lag("_latest").over(Window.partitionBy("store_id", "product_id").orderBy("_hour"))
    last = F.coalesce("_here", "_before")
    return (
        sales.withColumn("_here", latest.over(this_hour))
        .join(hours.select(*hour, hour_before.alias("_before")), hour, "left")
        .select(
            "event_id",
            "store_id",
            "product_id",
            "event_ts",
            "unit_price_kop",
            last["unit_price_kop"].alias("last_price_kop"),
            last["event_ts"].alias("last_sold_at"),
        )
    )


def store_outages(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Spells in which a store that should have been trading sent nothing.

    A store should trade in a clock hour if it did so on more than half of its other days. Silent
    hours form one spell until the store sends something again, whatever hours without expected
    trade lie between. After the first aggregate every table has one row per store and hour.
    """
    known = stores.select("store_id", "open_date")
    heard = raw.join(known.select("store_id"), "store_id").groupBy("store_id", hour_start("event_ts").alias("hour")).agg(F.lit(True).alias("heard"))
    period = heard.agg(F.to_date(F.min("hour")).alias("_first"), F.to_date(F.max("hour")).alias("_last"))
    first_day = F.greatest("open_date", "_first")
    days = (
        known.crossJoin(F.broadcast(period))  # one row
        .where(first_day <= F.col("_last"))
        .select("store_id", F.explode(F.sequence(first_day, F.col("_last"))).alias("day"))
    )
    clock = days.select("store_id", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("clock"))
    hours = clock.withColumn("hour", F.timestamp_add("HOUR", F.col("clock"), F.col("day").cast("timestamp_ntz")))
    other_days = Window.partitionBy("store_id", "clock")
    traded = F.count("heard").over(other_days)
    silent = F.col("heard").isNull() & (2 * traded > F.count(F.lit(1)).over(other_days) - 1)
    so_far = Window.partitionBy("store_id").orderBy("hour")
    return (
        hours.join(heard, ["store_id", "hour"], "left")
        .withColumn("_silent", silent)
        .withColumn("_spell", F.count("heard").over(so_far))
        .where("_silent")
        .groupBy("store_id", "_spell")
        .agg(
            F.min("hour").alias("started_at"),
            F.timestamp_add("HOUR", F.lit(1), F.max("hour")).alias("ended_at"),
            F.count(F.lit(1)).alias("silent_hours"),
        )
        .drop("_spell")
    )


def open_receipts(silver: DataFrame) -> DataFrame:
    """Receipts open in each store and clock hour, and the most open at one instant.

    A receipt is open from its first to its last sale line, cancelled lines included. It is dealt
    to every hour it touches. There, openings and closings are summed in order of time, so no pair
    of receipts is ever compared.
    """
    receipts = (
        silver.where(F.col("operation_type") == M.SALE)
        .groupBy("store_id", "receipt_id")
        .agg(F.min("event_ts").alias("opened"), F.max("event_ts").alias("closed"))
    )
    touched = F.explode(F.sequence(F.lit(0).cast("bigint"), hours_between("opened", "closed")))
    hours = receipts.withColumn("_n", touched).withColumn("hour_start", F.timestamp_add("HOUR", F.col("_n").cast("int"), hour_start("opened")))
    opening = F.struct(F.greatest("opened", "hour_start").alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes"))
    closing = F.struct(F.col("closed").alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes"))
    closes_here = F.col("closed") < F.timestamp_add("HOUR", F.lit(1), F.col("hour_start"))
    instants = (
        hours.select("store_id", "hour_start", F.explode(F.when(closes_here, F.array(opening, closing)).otherwise(F.array(opening))).alias("_"))
        .groupBy("store_id", "hour_start", F.col("_.at").alias("at"))
        .agg(F.sum("_.opens").alias("opens"), F.sum("_.closes").alias("closes"))
    )
    by_time = Window.partitionBy("store_id", "hour_start").orderBy("at")
    until_now = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now_open = F.sum("opens").over(until_now) - F.coalesce(F.sum("closes").over(by_time.rowsBetween(*EARLIER)), F.lit(0))
    return (
        instants.withColumn("_open", now_open)
        .groupBy("store_id", "hour_start")
        .agg(F.sum("opens").alias("receipts"), F.max("_open").alias("peak_open"))
    )


def revenue_cube(silver: DataFrame, stores: DataFrame, categories: DataFrame) -> DataFrame:
    """Net revenue and exact receipts for every mix of region, format and category group, with all subtotals.

    ``by_region``, ``by_format`` and ``by_group`` tell what a row is broken down by, so a subtotal
    differs from a missing group. The parts of a receipt are brought together once. Of those that
    one breakdown puts into the same row, only the first live one counts the receipt. So plain
    sums give exact receipts, and the breakdowns are made of a table with one row per mix.
    """
    mix = ["region", "format", "group_name"]
    lines = silver.join(stores.select("store_id", "region", "format"), "store_id").join(
        categories.select("category_id", "group_name"), "category_id", "left"
    )
    parts = lines.repartition("receipt_id").groupBy("receipt_id", *mix).agg(M.net_kop().alias("_kop"), F.max(M.is_live_sale()).alias("_live"))
    receipts = parts.groupBy("receipt_id").agg(F.collect_list(F.struct(*mix, "_kop", "_live")).alias("_parts"))
    # As grouping_id() numbers the breakdowns: a column's bit is set where it is not chosen.
    chosen = [[c for bit, c in zip((4, 2, 1), mix) if not number & bit] for number in range(8)]

    def counted(part: F.Column, place: F.Column) -> F.Column:
        earlier = F.slice("_parts", 1, place)
        firsts = [
            part["_live"] & ~F.exists(earlier, lambda other: reduce(and_, (other[c].eqNullSafe(part[c]) for c in columns), other["_live"]))
            for columns in chosen
        ]
        return F.struct(*[part[c].alias(c) for c in (*mix, "_kop")], *[first.cast("int").alias(f"_n{i}") for i, first in enumerate(firsts)])

    sums = [F.sum(c).alias(c) for c in ("_kop", *(f"_n{i}" for i in range(8)))]
    per_mix = receipts.select(F.inline(F.transform("_parts", counted))).groupBy(*mix).agg(*sums)
    by = {"by_region": "region", "by_format": "format", "by_group": "group_name"}
    return (
        per_mix.cube(*mix)
        .agg(
            *[(F.grouping(column) == 0).alias(flag) for flag, column in by.items()],
            rub(F.sum("_kop")).alias("revenue_rub"),
            F.grouping_id().cast("int").alias("_number"),
            F.array(*[F.sum(f"_n{i}") for i in range(8)]).alias("_receipts"),
        )
        .select(*by, *mix, "revenue_rub", F.col("_receipts")[F.col("_number")].alias("receipts"))
    )


def promo_effect(silver: DataFrame) -> DataFrame:
    """What each product's promotion days cost, and how much better the product sold on them.

    A product is on promotion on a day if all its lines were paid at 90% of the regular price or
    less. ``lift`` compares its share of all units sold that day with its share on its other days,
    those without a sale included; so a busy Saturday alone is no lift. Lines are summed per
    product and day first, which bounds the windows by the calendar.
    """
    paid, regular = F.col("price_paid_kop"), F.col("price_regular_kop")
    days = (
        live_sales(silver)
        .where((regular > 0) & (F.col("quantity") > 0))
        .groupBy("product_id", "event_date")
        .agg(
            F.bool_and(10 * paid <= 9 * regular).alias("_promo"),
            F.min(100 * (1 - paid / regular)).alias("discount_pct"),
            F.sum("quantity").alias("units"),
            rub(F.sum(regular) - F.sum(paid)).alias("discount_rub"),
        )
    )
    per_day = days.groupBy("event_date").agg(F.sum("units").alias("_day"))
    period = F.broadcast(per_day.agg(F.sum("_day").alias("_all")))  # one row
    product = Window.partitionBy("product_id")
    own_ordinary = F.sum(F.when(~F.col("_promo"), F.col("units"))).over(product)
    all_ordinary = F.col("_all") - F.sum(F.when(F.col("_promo"), F.col("_day"))).over(product)
    return (
        days.join(per_day, "event_date")
        .crossJoin(period)
        .withColumn("_own", own_ordinary)
        .withColumn("_others", all_ordinary)
        .where("_promo")
        .select("product_id", "event_date", "discount_pct", "units", "discount_rub", ((F.col("units") / F.col("_day")) / (F.col("_own") / F.col("_others"))).alias("lift"))
    )


# DuckDB statements over ``raw`` or ``silver`` and the dimensions.
PRICE_CHANGES_SQL = """
WITH sales AS (
  SELECT *, price_paid_kop::DOUBLE / quantity AS price FROM silver
  WHERE operation_type = 'SALE' AND NOT is_cancelled AND quantity > 0
),
instants AS (SELECT store_id, product_id, event_ts, arg_max(price, event_id) AS price FROM sales GROUP BY ALL)
SELECT s.event_id, s.store_id, s.product_id, s.event_ts, s.price AS unit_price_kop,
       i.price AS last_price_kop, i.event_ts AS last_sold_at
FROM sales s ASOF LEFT JOIN instants i
  ON i.store_id = s.store_id AND i.product_id = s.product_id AND i.event_ts < s.event_ts
"""
STORE_OUTAGES_SQL = """
WITH heard AS (SELECT DISTINCT store_id, date_trunc('hour', event_ts) AS hour FROM raw SEMI JOIN stores USING (store_id)),
hours AS (
  SELECT store_id, UNNEST(generate_series(greatest(open_date, lo)::TIMESTAMP, hi + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour
  FROM stores, (SELECT min(hour)::DATE AS lo, max(hour)::DATE AS hi FROM heard)
),
marked AS (SELECT h.*, (SELECT count(*) FROM heard x WHERE x.store_id = h.store_id AND x.hour = h.hour) AS n FROM hours h),
silent AS (
  SELECT * FROM marked m WHERE n = 0 AND (
    SELECT sum(o.n) > count(*) / 2 FROM marked o
    WHERE o.store_id = m.store_id AND hour(o.hour) = hour(m.hour) AND o.hour <> m.hour)
)
SELECT store_id, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS silent_hours
FROM (SELECT *, (SELECT count(*) FROM heard x WHERE x.store_id = s.store_id AND x.hour < s.hour) AS spell FROM silent s)
GROUP BY store_id, spell
"""
OPEN_RECEIPTS_SQL = """
WITH receipts AS (
  SELECT store_id, receipt_id, min(event_ts) AS a, max(event_ts) AS z FROM silver WHERE operation_type = 'SALE' GROUP BY ALL
),
hours AS (
  SELECT *, UNNEST(generate_series(date_trunc('hour', a), z, INTERVAL 1 HOUR)) AS hour_start FROM receipts
),
clipped AS (SELECT *, greatest(a, hour_start) AS at FROM hours),
-- The number of open receipts only grows when one opens, so these instants are enough.
crowd AS (
  SELECT x.store_id, x.hour_start, x.receipt_id, count(*) AS n
  FROM clipped x JOIN clipped y ON x.store_id = y.store_id AND x.hour_start = y.hour_start AND y.at <= x.at AND y.z >= x.at
  GROUP BY ALL
)
SELECT store_id, hour_start, count(*) AS receipts, max(n) AS peak_open FROM crowd GROUP BY ALL
"""
REVENUE_CUBE_SQL = """
SELECT GROUPING(region) = 0 AS by_region, GROUPING(format) = 0 AS by_format, GROUPING(group_name) = 0 AS by_group,
       region, format, group_name,
       CAST(sum(CASE WHEN operation_type = 'RETURN' THEN -price_paid_kop WHEN is_cancelled THEN 0 ELSE price_paid_kop END)
            * 0.01 AS DECIMAL(18,2)) AS revenue_rub,
       count(DISTINCT receipt_id) FILTER (operation_type = 'SALE' AND NOT is_cancelled) AS receipts
FROM silver JOIN stores USING (store_id) LEFT JOIN categories USING (category_id)
GROUP BY CUBE (region, format, group_name)
"""
PROMO_EFFECT_SQL = """
WITH lines AS (
  SELECT * FROM silver WHERE operation_type = 'SALE' AND NOT is_cancelled AND price_regular_kop > 0 AND quantity > 0
),
promos AS (SELECT product_id, event_date FROM lines GROUP BY ALL HAVING bool_and(10 * price_paid_kop <= 9 * price_regular_kop)),
ordinary AS (
  SELECT p.product_id, sum(l.quantity) FILTER (l.product_id = p.product_id) AS own, sum(l.quantity) AS everything
  FROM (SELECT DISTINCT product_id FROM promos) p, lines l
  WHERE NOT EXISTS (SELECT 1 FROM promos x WHERE x.product_id = p.product_id AND x.event_date = l.event_date)
  GROUP BY p.product_id
),
days AS (SELECT event_date, sum(quantity) AS units FROM lines GROUP BY ALL)
SELECT l.product_id, l.event_date, min(100 * (1 - l.price_paid_kop / l.price_regular_kop)) AS discount_pct,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.price_regular_kop - l.price_paid_kop) * 0.01 AS DECIMAL(18,2)) AS discount_rub,
       (sum(l.quantity)::DOUBLE / any_value(d.units)) / (any_value(o.own)::DOUBLE / any_value(o.everything)) AS lift
FROM lines l JOIN promos USING (product_id, event_date) JOIN days d ON d.event_date = l.event_date
LEFT JOIN ordinary o ON o.product_id = l.product_id
GROUP BY l.product_id, l.event_date
"""
