"""Exploratory reports on the raw feed, before any cleaning.

These run on the raw layer, so duplicates, cancelled sales and defects are included;
they describe the feed as delivered. ``sold`` means raw ``SALE`` lines with a
non-negative paid amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.metrics import SALE
from tillflow.functions.money import round_ratio_rub, rub, rub_double

ENRICHED_COLUMNS = [
    "event_ts",
    "receipt_id",
    "store_id",
    "category_id",
    "is_loyalty",
    "operation_type",
    "quantity",
    "price_regular_kop",
    "price_paid_kop",
    "payment_method",
    "price_rub",
    "discount_rub",
    "hour",
]


def enrich(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed lines with ``price_rub``, ``discount_rub`` (exact roubles) and the Moscow ``hour``.

    ``keep`` names extra raw columns to carry along (for example ``event_id``).
    """
    return raw.select(
        *keep,
        *ENRICHED_COLUMNS[:10],
        rub("price_paid_kop").alias("price_rub"),
        rub(F.col("price_regular_kop") - F.col("price_paid_kop")).alias("discount_rub"),
        F.hour("event_ts").alias("hour"),
    )


def sold(lines: DataFrame) -> DataFrame:
    """Raw ``SALE`` lines with paid ≥ 0 (a null amount is excluded); nothing deduplicated."""
    return lines.where((F.col("operation_type") == SALE) & (F.col("price_paid_kop") >= 0))


def anonymous(raw: DataFrame) -> DataFrame:
    """Operations of any type with no known customer."""
    return raw.where(F.col("customer_id").isNull())


def revenue_by_store(raw: DataFrame) -> DataFrame:
    """Sum of paid amounts of all raw ``SALE`` rows per store, negatives and copies included."""
    return (
        raw.where(F.col("operation_type") == SALE)
        .groupBy("store_id")
        .agg(F.sum("price_paid_kop").alias("_kop"))
        .select("store_id", F.coalesce(rub("_kop"), F.lit(0).cast("decimal(18,2)")).alias("revenue_rub"))
    )


def top_stores(by_store: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stores with the highest revenue, ties by store id (null last)."""
    return by_store.orderBy(F.col("revenue_rub").desc(), F.col("store_id").asc_nulls_last()).limit(k)


def sales_by_hour(sold_lines: DataFrame) -> DataFrame:
    """Hour-of-day profile: lines, distinct receipts and revenue."""
    return (
        sold_lines.groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("receipt_id").alias("receipts"),
            F.sum("price_paid_kop").alias("_kop"),
        )
        .select("hour", "lines", F.col("receipts").cast("bigint"), rub("_kop").alias("revenue_rub"))
        .orderBy("hour")
    )


def sales_by_region(sold_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, receipts and average check per region, largest revenue first.

    Rows with an unknown or null store drop out in the inner join.
    """
    agg = (
        sold_lines.join(stores.select("store_id", "region"), "store_id")
        .groupBy("region")
        .agg(F.count_distinct("receipt_id").alias("receipts"), F.sum("price_paid_kop").alias("_kop"))
    )
    return agg.select(
        "region",
        F.col("receipts").cast("bigint"),
        rub("_kop").alias("revenue_rub"),
        round_ratio_rub("_kop", "receipts").alias("avg_check_rub"),
    ).orderBy(F.col("revenue_rub").desc(), F.col("region").asc())


def payment_counts(raw: DataFrame) -> DataFrame:
    """Rows per payment method, every operation type, null as its own row."""
    return raw.groupBy("payment_method").agg(F.count(F.lit(1)).alias("count"))


def payment_summary(sold_lines: DataFrame) -> DataFrame:
    """Lines, receipts and revenue per payment method, largest revenue first."""
    return (
        sold_lines.groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("receipt_id").alias("receipts"),
            F.sum("price_paid_kop").alias("_kop"),
        )
        .select("payment_method", "lines", F.col("receipts").cast("bigint"), rub("_kop").alias("revenue_rub"))
        .orderBy(F.col("revenue_rub").desc(), F.col("payment_method").asc())
    )


def revenue_by_group(sold_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per category group, largest first."""
    return (
        sold_lines.join(categories.select("category_id", "group_name"), "category_id")
        .groupBy("group_name")
        .agg(F.sum("price_paid_kop").alias("_kop"))
        .select("group_name", rub("_kop").alias("revenue_rub"))
        .orderBy(F.col("revenue_rub").desc(), F.col("group_name").asc())
    )


def loyalty_discount(sold_lines: DataFrame) -> DataFrame:
    """Mean line price and unweighted mean line discount (%) per loyalty flag.

    Lines with a zero or null regular price are left out of the discount mean only.
    """
    reg = F.col("price_regular_kop")
    pct = F.when(reg != 0, F.lit(100.0) * (reg - F.col("price_paid_kop")).cast("double") / reg.cast("double"))
    return sold_lines.groupBy("is_loyalty").agg(
        F.avg(rub_double("price_paid_kop")).alias("avg_price_rub"),
        F.avg(pct).alias("avg_discount_pct"),
    )


def line_stats(sold_lines: DataFrame, key: str = "category_id", value: str = "price_paid_kop") -> DataFrame:
    """Count, sum, mean, min, max of a value and distinct products, per key."""
    return sold_lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(value).cast("bigint").alias("sum_kop"),
        F.avg(value).alias("avg_kop"),
        F.min(value).alias("min_kop"),
        F.max(value).alias("max_kop"),
        F.count_distinct("product_id").cast("bigint").alias("products"),
    )


def top_lines(sold_lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive sold lines, ties by event id; a top-k, planned as one."""
    return (
        sold_lines.orderBy(F.col("price_rub").desc(), F.col("event_id").asc())
        .limit(k)
        .select("event_id", "receipt_id", "quantity", "price_rub", "discount_rub")
    )


# DuckDB statements of the reports over a view ``raw`` (the raw layer, see RAW_CTE).
ENRICH_SQL = """
SELECT event_ts, receipt_id, store_id, category_id, is_loyalty, operation_type, quantity,
       price_regular_kop, price_paid_kop, payment_method,
       CAST(CAST(price_paid_kop AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS price_rub,
       CAST(CAST(price_regular_kop - price_paid_kop AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS discount_rub,
       CAST(hour(event_ts) AS INTEGER) AS hour
FROM raw
"""
SOLD_SQL = f"SELECT * FROM ({ENRICH_SQL}) WHERE operation_type = 'SALE' AND price_paid_kop >= 0"
ANONYMOUS_SQL = "SELECT * FROM raw WHERE customer_id IS NULL"
REVENUE_BY_STORE_SQL = """
SELECT store_id, CAST(CAST(COALESCE(SUM(price_paid_kop), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_rub
FROM raw WHERE operation_type = 'SALE' GROUP BY store_id
"""
TOP_STORES_SQL = f"SELECT * FROM ({REVENUE_BY_STORE_SQL}) ORDER BY revenue_rub DESC, store_id NULLS LAST LIMIT 5"
SALES_BY_HOUR_SQL = f"""
SELECT hour, COUNT(*) AS lines, COUNT(DISTINCT receipt_id) AS receipts,
       CAST(CAST(SUM(price_paid_kop) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_rub
FROM ({SOLD_SQL}) GROUP BY hour ORDER BY hour
"""
SALES_BY_REGION_SQL = f"""
SELECT region, receipts, CAST(CAST(kop AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_rub,
       CAST(CAST((2 * kop + receipts) // (2 * receipts) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_check_rub
FROM (
  SELECT st.region, COUNT(DISTINCT s.receipt_id) AS receipts, SUM(s.price_paid_kop) AS kop
  FROM ({SOLD_SQL}) s JOIN stores st ON st.store_id = s.store_id GROUP BY st.region
) ORDER BY revenue_rub DESC, region
"""
PAYMENT_COUNTS_SQL = 'SELECT payment_method, COUNT(*) AS "count" FROM raw GROUP BY payment_method'
PAYMENT_SUMMARY_SQL = f"""
SELECT payment_method, COUNT(*) AS lines, COUNT(DISTINCT receipt_id) AS receipts,
       CAST(CAST(SUM(price_paid_kop) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_rub
FROM ({SOLD_SQL}) GROUP BY payment_method ORDER BY revenue_rub DESC, payment_method
"""
REVENUE_BY_GROUP_SQL = f"""
SELECT c.group_name, CAST(CAST(SUM(s.price_paid_kop) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS revenue_rub
FROM ({SOLD_SQL}) s JOIN categories c ON c.category_id = s.category_id
GROUP BY c.group_name ORDER BY revenue_rub DESC, c.group_name
"""
LOYALTY_DISCOUNT_SQL = f"""
SELECT is_loyalty, AVG(price_paid_kop / 100.0) AS avg_price_rub,
       AVG(CASE WHEN price_regular_kop <> 0
                THEN 100.0 * (price_regular_kop - price_paid_kop) / price_regular_kop END) AS avg_discount_pct
FROM ({SOLD_SQL}) GROUP BY is_loyalty
"""
LINE_STATS_SQL = """
SELECT category_id, COUNT(*) AS lines, CAST(SUM(price_paid_kop) AS BIGINT) AS sum_kop,
       AVG(price_paid_kop) AS avg_kop, MIN(price_paid_kop) AS min_kop, MAX(price_paid_kop) AS max_kop,
       COUNT(DISTINCT product_id) AS products
FROM raw WHERE operation_type = 'SALE' AND price_paid_kop >= 0 GROUP BY category_id
"""
TOP_LINES_SQL = """
SELECT event_id, receipt_id, quantity,
       CAST(CAST(price_paid_kop AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS price_rub,
       CAST(CAST(price_regular_kop - price_paid_kop AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS discount_rub
FROM raw WHERE operation_type = 'SALE' AND price_paid_kop >= 0
ORDER BY price_paid_kop DESC, event_id LIMIT 5
"""
