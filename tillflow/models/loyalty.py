"""Loyalty propensity: is a receipt's buyer a member, from its basket alone?

One day's receipts become rows with basket features; ``customer_id`` is left out, as it
would leak the label. The split hashes each receipt's key with the seed, so it is the
same on every run and partitioning. Categories are indexed by frequency and one-hot
encoded with the rarest level dropped; features are divided by their training standard
deviation (not centred) before an unregularised logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.silver import live_sales
from tillflow.sources.files import dealt

KEY = ["receipt_id", "format"]
DEFAULT_DAY = "2026-09-05"
NUMERIC = ["items", "amount_rub", "discount_pct", "hour_msk"]
#: Columns of silver that the receipts and the card offers are made of.
LINE_COLUMNS = [
    "receipt_id", "store_id", "customer_id", "is_loyalty", "operation_type", "price_regular_kop", "price_paid_kop",
    "payment_method", "event_ts", "event_date", "is_cancelled",
]


def receipt_dataset(silver: DataFrame, stores: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """One row per receipt of day ``day`` with label and basket features."""
    lines = dealt(live_sales(silver, day).join(stores.select("store_id", "format"), "store_id"), "receipt_id")
    agg = lines.groupBy("receipt_id", "format").agg(
        F.max(F.coalesce(F.col("is_loyalty"), F.lit(False)).cast("int")).alias("label"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price_paid_kop").alias("_paid"),
        F.sum("price_regular_kop").alias("_regular"),
        F.min("payment_method").alias("payment_method"),
        F.min("event_ts").alias("_first"),
    )
    return agg.select(
        "receipt_id",
        "label",
        "items",
        (F.col("_paid").cast("double") / 100.0).alias("amount_rub"),
        F.when(
            F.col("_regular") != 0, F.lit(100.0) * (F.lit(1.0) - F.col("_paid").cast("double") / F.col("_regular").cast("double"))
        ).alias("discount_pct"),
        "payment_method",
        "format",
        F.hour("_first").alias("hour_msk"),
    )


def class_profile(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("label").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("items").alias("items"),
        F.avg("amount_rub").alias("amount_rub"),
        F.avg("discount_pct").alias("discount_pct"),
    )


def payment_label_pivot(receipts: DataFrame) -> DataFrame:
    p = receipts.groupBy("payment_method").pivot("label", [0, 1]).count()
    return p.select(
        "payment_method",
        F.coalesce(F.col("0"), F.lit(0)).cast("bigint").alias("label_0"),
        F.coalesce(F.col("1"), F.lit(0)).cast("bigint").alias("label_1"),
    )


def random_split(receipts: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Key, ``split`` from a hash of the key and the seed, uniform on [0, 1)."""
    u = F.pmod(F.xxhash64(F.col("receipt_id"), F.col("format"), F.lit(seed)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    return receipts.select(*KEY, F.when(u < 1.0 - test_share, F.lit("train")).otherwise(F.lit("test")).alias("split"))


@dataclass(frozen=True)
class Encoding:
    payment_levels: list[str]
    format_levels: list[str]


def frequency_levels(receipts: DataFrame, column: str) -> list[str]:
    """Values by receipt count descending, ties by value; one row per distinct value."""
    rows = (
        receipts.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .collect()
    )
    return [r[0] for r in rows]


def fit_encoding(receipts: DataFrame) -> Encoding:
    return Encoding(frequency_levels(receipts, "payment_method"), frequency_levels(receipts, "format"))


def _one_hot(column: str, levels: list[str]) -> F.Column:
    return F.array(*[F.coalesce((F.col(column) == F.lit(v)).cast("double"), F.lit(0.0)) for v in levels[:-1]])


def encode_categories(receipts: DataFrame, enc: Encoding) -> DataFrame:
    return receipts.select(
        *KEY,
        _one_hot("payment_method", enc.payment_levels).alias("payment_vec"),
        _one_hot("format", enc.format_levels).alias("format_vec"),
    )


def feature_names(enc: Encoding) -> list[str]:
    return (
        NUMERIC
        + [f"payment_method={v}" for v in enc.payment_levels[:-1]]
        + [f"format={v}" for v in enc.format_levels[:-1]]
    )


def assemble_scale(receipts: DataFrame, encoded: DataFrame, split: DataFrame) -> DataFrame:
    """Key, label, split and features divided by their training sample deviation."""
    rows = (
        receipts.where(F.col("discount_pct").isNotNull())
        .join(encoded, KEY)
        .join(split, KEY)
        .select(
            *KEY,
            "label",
            "split",
            F.concat(
                F.array(*[F.col(c).cast("double") for c in NUMERIC]), F.col("payment_vec"), F.col("format_vec")
            ).alias("raw"),
        )
        .withColumn("raw_v", array_to_vector("raw"))
    )
    scaler = StandardScaler(inputCol="raw_v", outputCol="scaled", withMean=False, withStd=True).fit(
        rows.where(F.col("split") == "train")
    )
    return scaler.transform(rows).select(*KEY, "label", "split", vector_to_array("scaled").alias("features"))


def _train_test(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    v = features.withColumn("fv", array_to_vector("features")).withColumn("y", F.col("label").cast("double"))
    return v.where(F.col("split") == "train"), v.where(F.col("split") == "test")


def fit_logistic(features: DataFrame):
    train, _ = _train_test(features)
    lr = LogisticRegression(
        featuresCol="fv", labelCol="y", regParam=0.0, elasticNetParam=0.0, fitIntercept=True, maxIter=500, tol=1e-10,
    )
    return lr.fit(train)


def score(model, features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Test rows with P(label = 1) and the 0/1 prediction at ``threshold``."""
    _, test = _train_test(features)
    p1 = vector_to_array(F.col("probability"))[1]
    return model.transform(test).select(
        *KEY, "label", p1.alias("probability"), F.when(p1 > threshold, 1.0).otherwise(0.0).alias("prediction")
    )


def _card_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts that can say something about cards: only members pay with ``BONUS``."""
    return receipts.where(F.col("discount_pct").isNotNull() & (F.col("payment_method") != "BONUS"))


def fit_card_model(receipts: DataFrame) -> PipelineModel:
    """Logistic model of membership with its category encoding, without penalty, fit on all receipts given."""
    categories = ["payment_method", "format"]
    indexed, encoded = [f"{c}_index" for c in categories], [f"{c}_vec" for c in categories]
    stages = [
        # Receipts whose category the fit hasn't seen are left out when scoring.
        StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="skip"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        VectorAssembler(inputCols=[*NUMERIC, *encoded], outputCol="fv"),
        LogisticRegression(featuresCol="fv", labelCol="label", probabilityCol="p", regParam=0.0, maxIter=500, tol=1e-10),
    ]
    return Pipeline(stages=stages).fit(_card_receipts(receipts))


def card_offers(model: PipelineModel, silver: DataFrame, stores: DataFrame, day: str) -> DataFrame:
    """Anonymous receipts of ``day`` with the chance that a member bought them; over 0.5 is an offer."""
    lines = live_sales(silver, day).join(stores.select("store_id", "format"), "store_id")
    anonymous = lines.groupBy(*KEY).agg(F.count("customer_id").alias("_known")).where("_known = 0").select(*KEY)
    receipts = _card_receipts(receipt_dataset(silver, stores, day)).where("label = 0").join(anonymous, KEY)
    p1 = vector_to_array("p")[1]
    return model.transform(receipts).select(*KEY, p1.alias("probability"), (p1 > 0.5).alias("offer"))


def logistic_coefficients(model, enc: Encoding, spark: SparkSession) -> DataFrame:
    rows = [(i, n, float(c)) for i, (n, c) in enumerate(zip(feature_names(enc), model.coefficients))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def auc(predictions: DataFrame) -> float:
    """Exact ROC AUC (every distinct score a threshold; ties count one half)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(predictions.select(F.col("probability").cast("double"), F.col("label").cast("double").alias("y"))))


def classifier_metrics(predictions: DataFrame) -> DataFrame:
    spark = predictions.sparkSession
    stats = predictions.agg(
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("accuracy"),
        F.avg(F.col("label").cast("double")).alias("positive_share"),
    ).first()
    return spark.createDataFrame(
        [(auc(predictions), float(stats["accuracy"]), float(stats["positive_share"]))],
        "auc double, accuracy double, positive_share double",
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    p = predictions.groupBy("label").pivot("prediction", [0.0, 1.0]).count()
    return p.select(
        F.col("label").cast("int"),
        F.coalesce(F.col("`0.0`"), F.lit(0)).cast("bigint").alias("predicted_0"),
        F.coalesce(F.col("`1.0`"), F.lit(0)).cast("bigint").alias("predicted_1"),
    ).orderBy("label")


def precision_recall(predictions: DataFrame) -> DataFrame:
    pos_pred = F.col("prediction") == 1.0
    pos = F.col("label") == 1
    agg = predictions.agg(
        F.count_if(pos_pred & pos).alias("tp"),
        F.count_if(pos_pred & ~pos).alias("fp"),
        F.count_if(~pos_pred & pos).alias("fn"),
    )
    return agg.select(
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def fit_forest(features: DataFrame, trees: int = 50, seed: int = 42):
    train, _ = _train_test(features)
    return RandomForestClassifier(featuresCol="fv", labelCol="y", numTrees=trees, seed=seed, maxDepth=8).fit(train)


# DuckDB statements over views ``silver`` and ``stores`` (see SILVER_CTE).
RECEIPT_DATASET_SQL = """
SELECT s.receipt_id, CAST(MAX(CASE WHEN COALESCE(s.is_loyalty, false) THEN 1 ELSE 0 END) AS INTEGER) AS label,
       COUNT(*) AS items, SUM(s.price_paid_kop) / 100.0 AS amount_rub,
       CASE WHEN SUM(s.price_regular_kop) <> 0
            THEN 100.0 * (1.0 - CAST(SUM(s.price_paid_kop) AS DOUBLE) / CAST(SUM(s.price_regular_kop) AS DOUBLE)) END
         AS discount_pct,
       MIN(s.payment_method) AS payment_method, st.format, CAST(hour(MIN(s.event_ts)) AS INTEGER) AS hour_msk
FROM silver s JOIN stores st ON st.store_id = s.store_id
WHERE s.operation_type = 'SALE' AND NOT s.is_cancelled AND s.event_date = DATE '2026-09-05'
GROUP BY s.receipt_id, st.format
"""
CLASS_PROFILE_SQL = f"""
SELECT label, COUNT(*) AS receipts, AVG(items) AS items, AVG(amount_rub) AS amount_rub, AVG(discount_pct) AS discount_pct
FROM ({RECEIPT_DATASET_SQL}) GROUP BY label
"""
PAYMENT_LABEL_PIVOT_SQL = f"""
SELECT payment_method, COUNT(*) FILTER (WHERE label = 0) AS label_0, COUNT(*) FILTER (WHERE label = 1) AS label_1
FROM ({RECEIPT_DATASET_SQL}) GROUP BY payment_method
"""


def fit_boosted(features: DataFrame, rounds: int = 50, seed: int = 42):
    """Gradient-boosted trees on the same receipt features."""
    train, _ = _train_test(features)
    return GBTClassifier(featuresCol="fv", labelCol="y", maxIter=rounds, seed=seed, maxDepth=4).fit(train)


def label_by_prediction(model, features: DataFrame) -> DataFrame:
    """Test receipts counted by actual label and predicted label."""
    _, test = _train_test(features)
    return (
        model.transform(test)
        .groupBy(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
        .count()
        .orderBy("label", "prediction")
    )
ENCODE_CATEGORIES_SQL = f"""
WITH r AS ({RECEIPT_DATASET_SQL}),
pay AS (SELECT list(payment_method ORDER BY n DESC, payment_method) AS lv
        FROM (SELECT payment_method, COUNT(*) AS n FROM r WHERE payment_method IS NOT NULL GROUP BY 1)),
fmt AS (SELECT list(format ORDER BY n DESC, format) AS lv
        FROM (SELECT format, COUNT(*) AS n FROM r WHERE format IS NOT NULL GROUP BY 1))
SELECT r.receipt_id, r.format,
       list_transform(pay.lv[1:len(pay.lv) - 1], lambda l: CASE WHEN r.payment_method = l THEN 1.0 ELSE 0.0 END) AS payment_vec,
       list_transform(fmt.lv[1:len(fmt.lv) - 1], lambda l: CASE WHEN r.format = l THEN 1.0 ELSE 0.0 END) AS format_vec
FROM r, pay, fmt
"""
