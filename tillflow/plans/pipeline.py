"""Jobs that maintain tables: silver refreshes, delivery-by-delivery replays, exports, publishing.

Each job works in a fresh folder under the session's shared root, so runs never share
state unless a caller passes the same store.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import metrics as M
from tillflow.functions.timecols import hour_key, ntz_literal
from tillflow.operators import audience, history, marts
from tillflow.operators.bronze import deliveries, raw_layer, with_lineage
from tillflow.operators.silver import build_silver, clean_valid, dedup_events, silver_from_events
from tillflow.plans.ingest import now_ntz, write_bronze_hours
from tillflow.plans.silver_merge import SILVER_SCHEMA, SilverStore, read_silver, refresh_silver
from tillflow.plans.silver_rebuild import apply_redeliveries, write_silver
from tillflow.session import new_workspace
from tillflow.sources.feed_csv import write_hourly_feed
from tillflow.sources.publish import publish, read_published
from tillflow.sources.tables import Tables, stored

log = logging.getLogger(__name__)


def latest_of(till: DataFrame) -> DataFrame:
    """Rows of each hour's latest delivery among the given till rows."""
    return raw_layer(till)


def refresh_in_batches(spark: SparkSession, till: DataFrame, stores: DataFrame, store: SilverStore, cuts: list[str]) -> None:
    """Merge deliveries into silver in arrival windows split at the ``cuts`` timestamps.

    Each window merges the latest delivery of every hour it delivered, as a scheduled
    refresh after those loads would.
    """
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = till
        if lo is not None:
            part = part.where(F.col("delivered_at") >= F.to_timestamp_ntz(F.lit(lo)))
        if hi is not None:
            part = part.where(F.col("delivered_at") < F.to_timestamp_ntz(F.lit(hi)))
        refresh_silver(spark, latest_of(part), stores, store)


DEFAULT_CUTS = ["2026-09-05 12:00:00"]


def refreshed_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver maintained by two incremental refreshes: deliveries before noon of the second
    day, then the rest. The result equals silver computed at once from the whole raw layer.
    """
    t = Tables(spark, folder)
    store = SilverStore(new_workspace(spark, "silver"))
    refresh_in_batches(spark, t.till, t.stores, store, DEFAULT_CUTS)
    return read_silver(spark, store)


HOUR_BY_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("delivered_at", T.TimestampNTZType(), True),
        T.StructField("file_hour", T.TimestampNTZType(), True),
        T.StructField("silver_rows", T.LongType(), True),
        T.StructField("cancelled_sales", T.LongType(), True),
        T.StructField("net_revenue_kop", T.LongType(), True),
    ]
)


def silver_hour_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Apply deliveries one at a time in arrival order; silver's size and revenue after each.

    Silver is kept in parts here. A sale, its copies and its cancels lie in one part, that of the
    earliest hour whose file names the sale. So a part is complete in itself, and a delivery
    touches few: mostly its own and the one before. These are rebuilt from the rows that count at
    that time, and only their totals are taken again. The loop runs over the list of deliveries
    (a few per hour of the calendar).
    """
    t = Tables(spark, folder)
    root = new_workspace(spark, "silver-replay")
    listed = deliveries(t.till)
    later = F.lead("delivered_at").over(Window.partitionBy("file_hour").orderBy("delivered_at")).alias("replaced_at")
    times = F.broadcast(listed.select("file_hour", "delivered_at", later))
    sale = F.when((F.col("operation_type") == M.CANCEL) & F.col("ref_event_id").isNotNull(), F.col("ref_event_id")).otherwise(F.col("event_id"))
    part = hour_key(F.min("file_hour").over(Window.partitionBy("sale")))
    dated = clean_valid(t.till, t.stores).join(times, ["file_hour", "delivered_at"]).withColumn("sale", sale).withColumn("part", part)
    dated.write.partitionBy("part").parquet(f"{root}/feed")
    laid_out = spark.read.schema(dated.schema).parquet(f"{root}/feed")

    touched = {(r["file_hour"], r["delivered_at"]): set() for r in listed.orderBy("file_hour", "delivered_at").collect()}
    for r in laid_out.select("file_hour", "delivered_at", "part").distinct().collect():
        touched[r["file_hour"], r["delivered_at"]].add(r["part"])
    hours = defaultdict(set)
    for (hour, _), parts in touched.items():  # a redelivery also touches the parts of the copies that it replaces
        parts |= hours[hour]
        hours[hour] |= parts

    def rebuilt(name: str, now: F.Column) -> tuple:
        """Replace one part of silver by what counts ``now``; its rows, cancelled sales and net revenue."""
        path = f"{root}/silver/{name}"
        valid = laid_out.where((F.col("part") == name) & (F.col("delivered_at") <= now) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > now)))
        silver_from_events(dedup_events(valid)).write.mode("overwrite").parquet(path)
        silver = spark.read.schema(SILVER_SCHEMA).parquet(path)
        return tuple(silver.agg(F.count(F.lit(1)), F.count_if(F.col("is_cancelled")), F.coalesce(M.net_kop(), F.lit(0))).first())

    out, totals = [], {}
    with ThreadPoolExecutor(4) as pool:  # the parts of one delivery side by side
        for hour, at in sorted(touched, key=lambda d: (d[1], d[0])):
            parts = sorted(touched[hour, at])
            totals.update(zip(parts, pool.map(rebuilt, parts, [ntz_literal(at)] * len(parts))))
            out.append((at, hour, *(sum(n[i] for n in totals.values()) for i in range(3))))
    return spark.createDataFrame(out, HOUR_BY_HOUR_SCHEMA)


DEFAULT_AUDIT_CUTOFF = "2026-09-05 12:00:00"


def merge_audit(spark: SparkSession, folder: str, cutoff: str = DEFAULT_AUDIT_CUTOFF) -> DataFrame:
    """Rows added and removed by a refresh that brings in everything delivered from ``cutoff``.

    Silver is first built from deliveries before the cutoff; a reliable checkpoint keeps
    that state while the refresh rewrites the table in place.
    """
    t = Tables(spark, folder)
    store = SilverStore(new_workspace(spark, "silver-audit"))
    early = t.till.where(F.col("delivered_at") < F.to_timestamp_ntz(F.lit(cutoff)))
    refresh_silver(spark, raw_layer(early), t.stores, store)
    before = read_silver(spark, store).checkpoint(eager=True)
    refresh_silver(spark, raw_layer(t.till), t.stores, store)
    after = read_silver(spark, store)
    return history.multiset_changes(before, after).checkpoint(eager=True)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Loads in arrival order with rows added, replaced and held after each."""
    return history.load_history(Tables(spark, folder).till)


DEFAULT_AS_OF_LOAD = 36


def read_as_of(spark: SparkSession, folder: str, load_id: int = DEFAULT_AS_OF_LOAD) -> DataFrame:
    """The raw layer as it stood right after load ``load_id``."""
    return history.read_as_of(Tables(spark, folder).till, load_id)


def hourly_feed_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the till feed as one CSV per delivery into a fresh folder; rows per delivery."""
    root = new_workspace(spark, "feed")
    return write_hourly_feed(Tables(spark, folder).till, root).checkpoint(eager=True)


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Overwrite the reporting table of a mart, log the rows written and read it back."""
    location = new_workspace(spark, f"reporting-{name}")
    table = f"reporting_{name}"
    rows = publish(df, table, location=location)
    log.info("%s: %d rows written", table, rows)
    return read_published(spark, table)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the folder's raw layer as one lazy plan (equal to the maintained table)."""
    t = Tables(spark, folder)
    return build_silver(raw_layer(t.till), t.stores)


def published_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily revenue mart whole and read it back."""
    t = Tables(spark, folder)
    return _published(spark, marts.daily_revenue(_silver(spark, folder), t.stores), "mart_daily_revenue")


def published_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _published(spark, marts.avg_check(_silver(spark, folder), t.stores), "mart_avg_check")


def published_top_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _published(spark, marts.top_products(_silver(spark, folder), t.products, t.categories), "mart_top_products")


def published_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _published(spark, marts.payment_mix(_silver(spark, folder), t.stores), "mart_payment_mix")


MARTS = ("mart_daily_revenue", "mart_avg_check", "mart_top_products", "mart_payment_mix")


def publish_marts(silver: DataFrame, t: Tables) -> DataFrame:
    """Publish all four marts from a stored silver table; rows and revenue of each as published."""
    spark = silver.sparkSession
    frames = (
        marts.daily_revenue(silver, t.stores),
        marts.avg_check(silver, t.stores),
        marts.top_products(silver, t.products, t.categories),
        marts.payment_mix(silver, t.stores),
    )
    report = []
    for name, frame in zip(MARTS, frames, strict=True):
        table = _published(spark, frame, name)
        revenue = F.coalesce(F.sum("revenue_rub"), F.lit(0)) if "revenue_rub" in table.columns else F.lit(None)
        report.append((name, *table.agg(F.count(F.lit(1)), revenue.cast("decimal(18,2)")).first()))
    return spark.createDataFrame(report, "mart string, rows bigint, revenue_rub decimal(18,2)")


def daily_publishing(spark: SparkSession, folder: str) -> DataFrame:
    """The daily reporting job: store silver once, then publish every mart from it."""
    store = SilverStore(new_workspace(spark, "silver"))
    write_silver(_silver(spark, folder), store)
    return publish_marts(read_silver(spark, store), Tables(spark, folder))


def _redeliver(t: Tables, bronze_path: str, store: SilverStore) -> None:
    """Apply the hours delivered once more, unless the feed holds a later delivery of the hour."""
    key = ["file_hour", "delivered_at"]
    rows = t.redelivered_ops.unionByName(t.till.select(*t.redelivered_ops.columns))
    again = t.redelivered_files.select(*key).union(t.redelivered_ops.select(*key)).distinct()
    last = rows.select(*key).union(again).groupBy("file_hour").agg(F.max("delivered_at").alias("delivered_at"))
    # One row per redelivered hour: bounded by the calendar, safe to collect and broadcast.
    chosen = last.join(again, key, "left_semi")
    hours = [r["file_hour"] for r in chosen.collect()]
    apply_redeliveries(t.spark, rows.join(F.broadcast(chosen), key, "left_semi"), hours, t.stores, bronze_path, store)


def _loaded(spark: SparkSession, folder: str) -> tuple[str, SilverStore]:
    """The folder's feed loaded into a fresh raw layer and silver table."""
    t, root = Tables(spark, folder), new_workspace(spark, "redelivery")
    bronze_path, store = f"{root}/bronze", SilverStore(root)
    write_bronze_hours(with_lineage(raw_layer(t.till), F.col("file_hour"), now_ntz()), bronze_path)
    write_silver(_silver(spark, folder), store)
    return bronze_path, store


def redelivered_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after hours were delivered again with fewer rows, or with none."""
    bronze_path, store = _loaded(spark, folder)
    _redeliver(Tables(spark, folder), bronze_path, store)
    return read_silver(spark, store)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Days and regions whose published revenue or receipts change when hours are delivered again.

    The published mart holds the new figures afterwards.
    """
    t, key = Tables(spark, folder), ["event_date", "region"]
    bronze_path, store = _loaded(spark, folder)
    published = _published(spark, marts.daily_revenue(read_silver(spark, store), t.stores), "mart_daily_revenue")
    before = published.select(*key, F.col("revenue_rub").alias("revenue_before_rub"), F.col("receipts").alias("receipts_before")).checkpoint()
    _redeliver(t, bronze_path, store)
    published = _published(spark, marts.daily_revenue(read_silver(spark, store), t.stores), "mart_daily_revenue")
    after = published.select(*key, F.col("revenue_rub").alias("revenue_after_rub"), F.col("receipts").alias("receipts_after"))
    same = F.col("revenue_before_rub").eqNullSafe(F.col("revenue_after_rub")) & F.col("receipts_before").eqNullSafe(F.col("receipts_after"))
    columns = [*key, "revenue_before_rub", "revenue_after_rub", "receipts_before", "receipts_after"]
    return before.join(after, key, "full").where(~same).select(*columns).checkpoint()


def customers_between(spark: SparkSession, folder: str) -> DataFrame:
    """Different customers per region for every range of days, estimated from stored daily sketches."""
    t = Tables(spark, folder)
    sketches = stored(audience.daily_sketches(build_silver(raw_layer(t.till), t.stores), t.stores), "customer-sketches")
    return audience.customers_between(sketches, audience.every_range(sketches))
