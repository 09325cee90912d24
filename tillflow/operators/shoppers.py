"""What customers buy: scores by recency, frequency and money, products and sets bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import metrics as M
from tillflow.functions.money import rub
from tillflow.operators.silver import live_sales
from tillflow.sources.tables import stored

PATTERN_SCHEMA = "products array<int>, size int, baskets bigint, share_pct double"
#: Values ranked together in one window; 1,000 kopecks, receipts or days.
SPAN = 1_000


def fifths(rows: DataFrame, column: str, score: str) -> DataFrame:
    """Each value of a whole-number column with its score: 1 + floor(5 × share of rows below it).

    Equal values count once, and values are ranked in spans. So the only window over everything
    has one row per span, and no task sorts all rows.
    """
    values = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).withColumn("_span", F.floor(F.col(column) / SPAN))
    spans = values.groupBy("_span").agg(F.sum("_n").alias("_rows"))
    earlier = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    all_before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    total = F.sum("_rows").over(Window.partitionBy())
    spans = spans.select("_span", all_before.alias("_offset"), total.alias("_total"))
    within = Window.partitionBy("_span").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))
    scored = values.join(spans, "_span").withColumn("_lower", lower)
    return scored.select(column, (F.lit(1) + F.floor(F.lit(5) * F.col("_lower") / F.col("_total"))).cast("int").alias(score))


def customer_value(silver: DataFrame) -> DataFrame:
    """Known customers with a live sale: last purchase, receipts, net spending and a score from 1 to 5 for each."""
    live = M.is_live_sale()
    customers = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(F.when(live, F.col("event_date"))).alias("last_purchase"),
            M.live_receipts().cast("bigint").alias("receipts"),
            M.net_kop().alias("_kop"),
        )
        .where(F.col("last_purchase").isNotNull())
        .withColumn("_day", F.unix_date("last_purchase"))
    )
    scored = customers
    for column, score in (("_day", "recency_score"), ("receipts", "frequency_score"), ("_kop", "money_score")):
        scored = scored.join(fifths(customers, column, score), column)
    return scored.select(
        "customer_id", "last_purchase", "receipts", rub("_kop").alias("net_rub"), "recency_score", "frequency_score", "money_score"
    )


def bought_together(silver: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that share the most baskets with it.

    A basket is the distinct products of one receipt's live sales. Pairs are counted once, in
    one direction, with a partial count before the shuffle, and mirrored afterwards.
    """
    baskets = live_sales(silver).select("receipt_id", "product_id").distinct()
    other = baskets.select("receipt_id", F.col("product_id").alias("with_product_id"))
    pairs = baskets.join(other, "receipt_id").where("product_id < with_product_id")
    counted = pairs.groupBy("product_id", "with_product_id").agg(F.count(F.lit(1)).alias("together"))
    mirrored = counted.select(F.col("with_product_id").alias("product_id"), F.col("product_id").alias("with_product_id"), "together")
    order = Window.partitionBy("product_id").orderBy(F.desc("together"), "with_product_id")
    best = counted.union(mirrored).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_held"))
    with_held = held.select(F.col("product_id").alias("with_product_id"), F.col("_held").alias("_with_held"))
    every = baskets.agg(F.count_distinct("receipt_id").alias("_all"))
    together = F.col("together").cast("double")
    return (
        best.join(held, "product_id")
        .join(with_held, "with_product_id")
        .crossJoin(F.broadcast(every))  # one row
        .select(
            "product_id",
            "rank",
            "with_product_id",
            "together",
            (F.lit(100.0) * together / F.col("_held")).alias("confidence_pct"),
            (together * F.col("_all") / (F.col("_held").cast("double") * F.col("_with_held"))).alias("lift"),
        )
    )


def linked_products(baskets: DataFrame, needed: int, min_size: int) -> DataFrame:
    """Baskets with only those products that may lie in a set of ``min_size`` found in ``needed`` baskets.

    All pairs of such a set are as frequent as the set. So each of its products has at least
    ``min_size - 1`` partners in the basket with which it makes a frequent pair.
    """
    products = baskets.select(F.explode("items").alias("product_id")).groupBy("product_id").count().where(F.col("count") >= needed)
    frequent = stored(products.select("product_id"), "frequent-products")
    pairs = (
        baskets.select("receipt_id", "items", F.explode("items").alias("product_id"))
        .join(frequent, "product_id")
        .select("receipt_id", "product_id", F.explode("items").alias("partner_id"))
        .where(F.col("product_id") != F.col("partner_id"))
        .join(frequent.withColumnRenamed("product_id", "partner_id"), "partner_id")
    )
    counted = pairs.where("product_id < partner_id").groupBy("product_id", "partner_id").count().where(F.col("count") >= needed)
    one_way = stored(counted.select("product_id", "partner_id"), "frequent-pairs")
    both_ways = one_way.union(one_way.select("partner_id", "product_id"))
    return (
        pairs.join(both_ways, ["product_id", "partner_id"])
        .groupBy("receipt_id", "product_id")
        .count()
        .where(F.col("count") >= min_size - 1)
        .groupBy("receipt_id")
        .agg(F.collect_list("product_id").alias("items"))
        .where(F.size("items") >= min_size)
        .select("items")
    )


def basket_patterns(silver: DataFrame, min_share: float = 0.001, min_baskets: int = 5, min_size: int = 3) -> DataFrame:
    """Sets of products that lie together in at least ``min_share`` of all baskets and in ``min_baskets``.

    Frequent-pattern growth deals every frequent product's baskets to a task of its own, so no
    sets are ever joined. Before that, baskets lose the products that can't belong to a set.
    """
    spark = silver.sparkSession
    # Stored, because the baskets are read several times.
    bought = live_sales(silver).groupBy("receipt_id").agg(F.collect_set("product_id").alias("items"))
    baskets = stored(bought, "baskets")
    total = baskets.count()
    needed = max(min_baskets, math.ceil(Fraction(str(min_share)) * total))
    candidates = stored(linked_products(baskets, needed, min_size), "baskets")
    left = candidates.count()
    if left < needed:
        return spark.createDataFrame([], PATTERN_SCHEMA)
    # The model rounds its share up to whole baskets, so it gets half a basket less than needed.
    growth = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / left, numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    model = growth.fit(candidates)
    return model.freqItemsets.where(F.size("items") >= min_size).select(
        F.sort_array("items").alias("products"),
        F.size("items").alias("size"),
        F.col("freq").alias("baskets"),
        (F.lit(100.0) * F.col("freq") / F.lit(total)).alias("share_pct"),
    )


# DuckDB statements over a ``silver`` view.
CUSTOMER_VALUE_SQL = """
SELECT customer_id, last_purchase, receipts, CAST(CAST(kop AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS net_rub,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY receipts) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY kop) - 1) // COUNT(*) OVER () AS INTEGER) AS money_score
FROM (
  SELECT customer_id, MAX(event_date) FILTER (operation_type = 'SALE' AND NOT is_cancelled) AS last_purchase,
         COUNT(DISTINCT receipt_id) FILTER (operation_type = 'SALE' AND NOT is_cancelled) AS receipts,
         SUM(CASE WHEN operation_type = 'RETURN' THEN -price_paid_kop WHEN is_cancelled THEN 0 ELSE price_paid_kop END) AS kop
  FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
)
WHERE receipts > 0
"""
BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT receipt_id, product_id FROM silver WHERE operation_type = 'SALE' AND NOT is_cancelled),
held AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS with_product_id, COUNT(*) AS together
  FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT p.product_id, CAST(ROW_NUMBER() OVER best AS INTEGER) AS rank, with_product_id, together,
       100.0::DOUBLE * together / h.n AS confidence_pct,
       together::DOUBLE * (SELECT COUNT(DISTINCT receipt_id) FROM baskets) / (h.n * w.n) AS lift
FROM pairs p JOIN held h ON h.product_id = p.product_id JOIN held w ON w.product_id = with_product_id
WINDOW best AS (PARTITION BY p.product_id ORDER BY together DESC, with_product_id)
QUALIFY ROW_NUMBER() OVER best <= 5
"""
