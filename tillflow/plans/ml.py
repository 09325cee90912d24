"""Model jobs over the folder's tables: forecasting, loyalty propensity, store segments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.models import forecast, loyalty, segments, suggestions
from tillflow.operators.bronze import raw_layer
from tillflow.operators.marts import store_hour_revenue
from tillflow.operators.silver import build_silver, clean_valid, live_sales
from tillflow.plans.silver_rebuild import silver_of_dates
from tillflow.session import new_workspace
from tillflow.sources.publish import append, publish, read_published
from tillflow.sources.tables import Tables, read_table, stored


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return build_silver(raw_layer(t.till), t.stores)


# Hourly revenue


def store_hours(spark: SparkSession, folder: str) -> DataFrame:
    return store_hour_revenue(_silver(spark, folder), Tables(spark, folder).stores)


def hourly_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.format_profile(store_hours(spark, folder))


def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, forecast.Levels]:
    levels = forecast.dimension_levels(Tables(spark, folder).stores)
    encoded = forecast.dummy_encode(store_hours(spark, folder), levels)
    return forecast.time_split(encoded).persist(), levels


def encoded_store_hours(spark: SparkSession, folder: str) -> DataFrame:
    levels = forecast.dimension_levels(Tables(spark, folder).stores)
    return forecast.dummy_encode(store_hours(spark, folder), levels)


def split_store_hours(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder)[0]


def baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.baseline_mean(_split(spark, folder)[0])


def linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    split, _ = _split(spark, folder)
    return forecast.predict(forecast.fit_linear(split), split)


def linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    split, levels = _split(spark, folder)
    return forecast.coefficients(forecast.fit_linear(split), levels, spark)


def forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    split, _ = _split(spark, folder)
    return forecast.predict(forecast.fit_forest(split), split)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    split, _ = _split(spark, folder)
    preds = {
        "baseline": forecast.baseline_mean(split),
        "linear": forecast.predict(forecast.fit_linear(split), split),
        "forest": forecast.predict(forecast.fit_forest(split), split),
    }
    return forecast.regression_metrics(preds)


def forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    split, levels = _split(spark, folder)
    return forecast.importances(forecast.fit_forest(split), levels, spark)


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    split, _ = _split(spark, folder)
    return forecast.forecast_vs_actual(forecast.predict(forecast.fit_forest(split), split))


# Loyalty propensity


def receipts_of_day(spark: SparkSession, folder: str, day: str = loyalty.DEFAULT_DAY) -> DataFrame:
    """One day's receipts, from that day's rows of the feed and the next day's cancels only."""
    t = Tables(spark, folder)
    return loyalty.receipt_dataset(silver_of_dates(clean_valid(raw_layer(t.till), t.stores), [dt.date.fromisoformat(day)]), t.stores, day)


def class_profile(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.class_profile(receipts_of_day(spark, folder))


def payment_label_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.payment_label_pivot(receipts_of_day(spark, folder))


def receipt_split(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.random_split(receipts_of_day(spark, folder))


def encoded_receipts(spark: SparkSession, folder: str) -> DataFrame:
    r = receipts_of_day(spark, folder).persist()
    return loyalty.encode_categories(r, loyalty.fit_encoding(r))


def _features(spark: SparkSession, folder: str) -> tuple[DataFrame, loyalty.Encoding]:
    r = receipts_of_day(spark, folder).persist()
    enc = loyalty.fit_encoding(r)
    feats = loyalty.assemble_scale(r, loyalty.encode_categories(r, enc), loyalty.random_split(r)).persist()
    return feats, enc


def scaled_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder)[0]


def logistic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    feats, _ = _features(spark, folder)
    return loyalty.score(loyalty.fit_logistic(feats), feats)


def classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.classifier_metrics(logistic_predictions(spark, folder).persist())


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.confusion_matrix(logistic_predictions(spark, folder))


def precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.precision_recall(logistic_predictions(spark, folder))


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    feats, enc = _features(spark, folder)
    return loyalty.logistic_coefficients(loyalty.fit_logistic(feats), enc, spark)


def forest_vs_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of the 50-tree forest beside the logistic model on the same test receipts."""
    feats, _ = _features(spark, folder)
    lr = loyalty.score(loyalty.fit_logistic(feats), feats)
    rf = loyalty.score(loyalty.fit_forest(feats), feats)
    return spark.createDataFrame(
        [("logistic", loyalty.auc(lr)), ("forest", loyalty.auc(rf))], "model string, auc double"
    )


# Store segments


def store_features(spark: SparkSession, folder: str) -> DataFrame:
    return segments.store_features(_silver(spark, folder), Tables(spark, folder).stores)


def _clustered(spark: SparkSession, folder: str, k: int = segments.DEFAULT_K):
    feats = store_features(spark, folder).persist()
    model, clustered = segments.fit(feats, k)
    return feats, model, clustered.persist()


def store_clusters(spark: SparkSession, folder: str) -> DataFrame:
    _, _, clustered = _clustered(spark, folder)
    return clustered.select("store_id", F.col("cluster").cast("int"))


def clustering_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    _, _, clustered = _clustered(spark, folder)
    return spark.createDataFrame([(segments.silhouette(clustered),)], "silhouette double")


def ranked_segments(spark: SparkSession, folder: str) -> DataFrame:
    _, _, clustered = _clustered(spark, folder)
    return segments.rank_segments(clustered)


def sweep_k(spark: SparkSession, folder: str) -> DataFrame:
    return segments.k_sweep(store_features(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    feats, _, clustered = _clustered(spark, folder)
    return segments.profile(feats, segments.rank_segments(clustered))


def segment_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    _, _, clustered = _clustered(spark, folder)
    return segments.crosstab(segments.rank_segments(clustered), Tables(spark, folder).stores)


def segment_points(spark: SparkSession, folder: str) -> DataFrame:
    feats, _, clustered = _clustered(spark, folder)
    return segments.points(feats, segments.rank_segments(clustered))


def monday_of(day: dt.date) -> str:
    return (day - dt.timedelta(days=day.weekday())).isoformat()


DEFAULT_MODEL_DATE = "2026-09-07"


def retrain(
    spark: SparkSession,
    folder: str,
    root: str,
    k: int = segments.DEFAULT_K,
    model_date: str = DEFAULT_MODEL_DATE,
) -> dict:
    """The weekly job: features, fit, dated model, published segments and profile, run log."""
    feats = store_features(spark, folder).persist()
    model, clustered = segments.fit(feats, k)
    clustered = clustered.persist()
    score = segments.silhouette(clustered)
    mapping = segments.segment_mapping(clustered).persist()
    seg = segments.rank_segments(clustered, mapping)
    path = segments.save_model(model, mapping, f"{root}/models/store_segments", model_date)
    published = segments.rounded(
        feats.join(seg.select("store_id", "segment"), "store_id").select(
            "store_id", "store_name", "city", "region", "format", *segments.FEATURES, "segment"
        )
    ).withColumn("model_date", F.to_date(F.lit(model_date)))
    publish(published, "reporting_ml_store_segments", location=f"{root}/reporting/ml_store_segments")
    publish(
        segments.rounded(segments.profile(feats, seg)).withColumn("model_date", F.to_date(F.lit(model_date))),
        "reporting_ml_segment_profile",
        location=f"{root}/reporting/ml_segment_profile",
    )
    # Read once, so that the returned row has the time of the logged one.
    trained_at = spark.range(1).select(F.current_timestamp().cast("timestamp_ntz")).first()[0]
    run = spark.createDataFrame(
        [(dt.date.fromisoformat(model_date), k, feats.count(), round(score, 4), path, trained_at)], segments.RUN_LOG_SCHEMA
    )
    append(run, "reporting_ml_runs", location=f"{root}/reporting/ml_runs")
    return {"model": model, "clustered": clustered, "segments": seg, "path": path, "run": run, "silhouette": score}


def retrain_segments(spark: SparkSession, folder: str) -> DataFrame:
    root = new_workspace(spark, "segments")
    out = retrain(spark, folder, root)
    return out["segments"].select("store_id", "segment")


def published_segments(spark: SparkSession, folder: str) -> DataFrame:
    retrain(spark, folder, new_workspace(spark, "segments"))
    return read_published(spark, "reporting_ml_store_segments")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters from the fitted model beside those of the same model saved twice and reloaded."""
    root = new_workspace(spark, "segments")
    feats, model, clustered = _clustered(spark, folder)
    mapping = segments.segment_mapping(clustered)
    segments.save_model(model, mapping, f"{root}/models/store_segments", DEFAULT_MODEL_DATE)
    path = segments.save_model(model, mapping, f"{root}/models/store_segments", DEFAULT_MODEL_DATE)
    loaded, _ = segments.load_model(spark, path)
    after = loaded.transform(segments.ordered(feats)).select("store_id", F.col("cluster").cast("int").alias("cluster_after"))
    before = clustered.select("store_id", F.col("cluster").cast("int").alias("cluster_before"))
    return before.join(after, "store_id")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run-log row appended by one training run."""
    out = retrain(spark, folder, new_workspace(spark, "segments"))
    return out["run"].checkpoint(eager=True)


def boosted_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (50 rounds) on the loyalty features: test receipts by label and prediction."""
    feats, _ = _features(spark, folder)
    return loyalty.label_by_prediction(loyalty.fit_boosted(feats), feats)


def silhouette_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean clustering quality per model date over the log of all trainings."""
    return segments.silhouette_trend(read_table(spark, folder, "segment_runs"))


def shift_forecast(spark: SparkSession, folder: str, day: str = "2026-09-21") -> DataFrame:
    """Expected revenue of each store and trading hour of a coming day, to plan cashier shifts."""
    return forecast.shift_forecast(store_hours(spark, folder).persist(), Tables(spark, folder).stores, day)


def loyalty_card_offers(spark: SparkSession, folder: str, day: str = loyalty.DEFAULT_DAY) -> DataFrame:
    """Fit on one day's receipts, save the model, and score the next day's anonymous ones with the saved model.

    Both days' sales are stored first, because fitting and scoring read them several times.
    """
    stores = Tables(spark, folder).stores
    next_day = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
    both_days = live_sales(_silver(spark, folder)).where(F.col("event_date").isin(*map(dt.date.fromisoformat, (day, next_day))))
    sales = stored(both_days.select(*loyalty.LINE_COLUMNS), "card-sales")
    path = f"{new_workspace(spark, 'card-model')}/model"
    loyalty.fit_card_model(loyalty.receipt_dataset(sales, stores, day)).write().save(path)
    return loyalty.card_offers(PipelineModel.load(path), sales, stores, next_day)


def product_suggestions(spark: SparkSession, folder: str, day: str = "2026-09-06") -> DataFrame:
    """Five products for each known customer that they hadn't bought before ``day`` but probably would."""
    return suggestions.product_suggestions(_silver(spark, folder), day)
