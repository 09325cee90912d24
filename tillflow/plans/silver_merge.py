"""Incremental maintenance of silver over plain Parquet, partitioned by ``event_date``.

A refresh takes a batch of raw-layer rows (the hours just loaded) and:

1. validates every operation type, then collapses copies to one row per event;
2. keeps valid cancel ids whose sale hasn't arrived yet in a small table beside silver, so
   such a cancel still applies when the sale arrives;
3. inserts only events not yet in silver (an event's date is fixed by its timestamp, so
   the lookup reads only the batch's date partitions);
4. flags sales already in silver that the batch cancels, wherever their date is;
5. rewrites only the affected dates with dynamic partition overwrite: tasks read the
   old rows of those dates and write the new ones to the job's own staging folder, and
   the job commit swaps whole date folders, so other dates are never touched.

A second refresh with the same rows finds nothing to insert or flag and writes nothing.
The job is a single writer; a failed run is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.metrics import CANCEL, SALE
from tillflow.operators.silver import apply_cancels, batch_cancels, batch_events, clean_valid, dedup_events
from tillflow.schemas import FEED_SCHEMA, SILVER_COLUMNS
from tillflow.sources.files import read_parquet_or_empty

SILVER_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField("is_cancelled", T.BooleanType(), True), T.StructField("event_date", T.DateType(), True)]
)
CANCELS_SCHEMA = T.StructType([T.StructField("sale_event_id", T.LongType(), True)])
#: Up to so many cancel ids, about 100 MB, are sent to the stored rows; beyond, both are shuffled.
BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class SilverStore:
    """Where silver and the cancel ids that wait for their sale live."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def cancels(self) -> str:
        return f"{self.root}/silver_cancel_ids"


def read_silver(spark: SparkSession, store: SilverStore) -> DataFrame:
    return read_parquet_or_empty(spark, store.silver, SILVER_SCHEMA).select(*SILVER_COLUMNS).where(F.col("event_id").isNotNull())


def on_dates(silver: DataFrame, dates: list) -> DataFrame:
    """Silver rows of the given dates. As literals, they prune the scan to those partitions."""
    return silver.where(F.col("event_date").isin(sorted(dates))) if dates else silver.limit(0)


def cancelled_sales(existing: DataFrame, new_cancels: DataFrame, cancel_dates: list, arriving: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``(event_id, event_date)`` of live silver sales that the new cancel ids name, and the ids that name no sale yet.

    A cancel follows its sale within minutes, so the sale is looked up in the cancels' own
    dates and the day before. Ids found neither there nor among the ``arriving`` events may
    name a sale of any date: only then is the rest of silver searched, by a semi-join.
    """
    sales = existing.where(F.col("operation_type") == SALE).select("event_id", "event_date", "is_cancelled")
    live = ~F.col("is_cancelled")
    ids = new_cancels.select(F.col("sale_event_id").alias("event_id"))
    days = {d - dt.timedelta(days=n) for d in cancel_dates for n in (0, 1)}
    near = on_dates(sales, list(days)).join(ids, "event_id", "left_semi")
    rest = ids.join(near, "event_id", "left_anti").join(arriving, "event_id", "left_anti")
    if not days or rest.isEmpty():
        return near.where(live).drop("is_cancelled"), None
    far = sales.join(rest, "event_id", "left_semi")
    early = rest.join(far, "event_id", "left_anti").select(F.col("event_id").alias("sale_event_id"))
    return near.unionByName(far).where(live).drop("is_cancelled"), early


def refresh_silver(
    spark: SparkSession, batch_rows: DataFrame, stores: DataFrame, store: SilverStore, announce: Callable[[list], None] | None = None
) -> dict:
    """Merge raw-layer rows into silver; returns counts of what changed.

    ``announce`` gets the dates that are about to change, before anything is written.
    """
    events = dedup_events(clean_valid(batch_rows, stores)).persist()
    try:
        return _merge(spark, events, store, announce)
    finally:
        events.unpersist()


def _merge(spark: SparkSession, events: DataFrame, store: SilverStore, announce: Callable[[list], None] | None) -> dict:
    new_cancels = batch_cancels(events)
    waiting = read_parquet_or_empty(spark, store.cancels, CANCELS_SCHEMA)
    existing = read_silver(spark, store)
    batch = batch_events(events)
    cancels = (F.col("operation_type") == CANCEL) & F.col("ref_event_id").isNotNull()
    # Dates are bounded by the calendar, safe to collect.
    days = events.groupBy(F.to_date("event_ts").alias("day")).agg(F.count_if(cancels).alias("cancels")).collect()
    few = sum(r["cancels"] for r in days) <= BROADCAST_IDS
    sent_cancels = F.broadcast(new_cancels) if few else new_cancels
    present = on_dates(existing, [r["day"] for r in days]).select("event_id")
    inserts = apply_cancels(batch.join(present, "event_id", "left_anti"), new_cancels.union(waiting).distinct()).persist()
    flags, early = cancelled_sales(existing, sent_cancels, [r["day"] for r in days if r["cancels"]], batch.select("event_id"))
    if early is not None:
        early.join(waiting, "sale_event_id", "left_anti").write.mode("append").parquet(store.cancels)
    # One row per affected date and kind: bounded by the calendar, safe to collect.
    per_date = (
        inserts.select("event_date", F.lit("insert").alias("kind"))
        .unionByName(flags.select("event_date", F.lit("flag").alias("kind")))
        .groupBy("event_date", "kind")
        .count()
        .collect()
    )
    dates = sorted({r["event_date"] for r in per_date})
    inserted = sum(r["count"] for r in per_date if r["kind"] == "insert")
    flagged = sum(r["count"] for r in per_date if r["kind"] == "flag")
    if not dates:
        inserts.unpersist()
        return {"inserted": 0, "flagged": 0, "dates": 0, "changed_dates": []}

    if announce:
        announce(dates)
    kept = apply_cancels(on_dates(existing, dates), sent_cancels)
    # Written without clustering by date, which would put a whole day in one task.
    (
        kept.unionByName(inserts.select(*SILVER_COLUMNS))
        .sortWithinPartitions("event_date", "event_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("event_date")
        .parquet(store.silver)
    )
    inserts.unpersist()
    return {"inserted": inserted, "flagged": flagged, "dates": len(dates), "changed_dates": dates}
