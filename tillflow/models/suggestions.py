"""Products that a known customer hasn't bought but probably would, by implicit matrix factorisation."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.silver import live_sales
from tillflow.sources.tables import stored

SCHEMA = "customer_id bigint, rank int, product_id int"


def numbered(ids: DataFrame, column: str, into: str) -> DataFrame:
    """The different values of a column with a number each, from 0 without gaps.

    Partitions number their own values, and only one offset per partition is summed up.
    """
    rows = stored(ids.select(column).distinct().withColumn("_row", F.monotonically_increasing_id()), "numbered")
    # The upper bits of the generated id are the partition, the lower 33 the row in it.
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row") - F.shiftleft(F.col("_part"), 33)
    return rows.join(F.broadcast(offsets), "_part").select(column, (F.col("_offset") + within).cast("int").alias(into))


def product_suggestions(silver: DataFrame, day: str, k: int = 5, rank: int = 16, alpha: float = 1.0, penalty: float = 1.0) -> DataFrame:
    """For each customer who bought before ``day``, the ``k`` likeliest products that they haven't bought.

    Customers are dealt to classes by how many products they bought. A class is asked for as many
    products as its members may have bought, and ``k`` more. So ``k`` new ones always remain, unless
    the chain sold fewer.
    """
    before = live_sales(silver).where((F.col("event_date") < F.to_date(F.lit(day))) & F.col("customer_id").isNotNull())
    bought = stored(before.groupBy("customer_id", "product_id").agg(F.count_distinct("receipt_id").alias("times")), "purchases")
    customers = stored(numbered(bought, "customer_id", "user"), "customers")
    purchases = stored(bought.join(customers, "customer_id").select("user", F.col("product_id").alias("item"), F.col("times").cast("float").alias("times")), "purchases")
    if purchases.isEmpty():
        return silver.sparkSession.createDataFrame([], SCHEMA)
    # Every iteration sends a customer's factors to each block of products that they bought from.
    model = ALS(numItemBlocks=4, userCol="user", itemCol="item", ratingCol="times", implicitPrefs=True, rank=rank, alpha=alpha, regParam=penalty, maxIter=10, seed=42).fit(purchases)
    size = F.ceil(F.log2(F.count(F.lit(1)))).cast("int")
    classes = stored(purchases.groupBy("user").agg(size.alias("_class")), "classes")
    found = None
    for c in sorted(r["_class"] for r in classes.select("_class").distinct().collect()):
        best = model.recommendForUserSubset(classes.where(F.col("_class") == c).select("user"), k + 2**c)
        found = best if found is None else found.union(best)
    ranked = found.select("user", F.posexplode("recommendations").alias("_at", "_best")).select("user", "_at", F.col("_best.item").alias("item"))
    new = ranked.join(purchases.select("user", "item"), ["user", "item"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user").orderBy("_at"))
    return (
        new.withColumn("rank", place)
        .where(F.col("rank") <= k)
        .join(customers, "user")
        .select("customer_id", "rank", F.col("item").alias("product_id"))
    )
