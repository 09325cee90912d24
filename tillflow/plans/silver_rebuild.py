"""Whole dates of silver rebuilt from the raw layer: for redeliveries, replays and repairs.

An incremental merge only adds events and sets flags. When an hour is delivered again with
fewer rows, events must leave silver and cancelled sales may become live again. The dates
concerned are then computed anew from the raw layer and replaced; others are not touched.

A rebuilt date gets one row without an ``event_id`` beside its events, because Spark only
replaces partitions that receive rows. ``read_silver`` and ``read_bronze`` skip such rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.metrics import CANCEL
from tillflow.functions.timecols import ntz_literal
from tillflow.operators.bronze import with_lineage
from tillflow.operators.silver import build_silver, clean_valid, dedup_events, silver_from_events
from tillflow.plans.ingest import now_ntz, read_bronze, write_bronze_hours
from tillflow.plans.silver_merge import SILVER_SCHEMA, SilverStore, on_dates, read_silver
from tillflow.schemas import FEED_COLUMNS, SILVER_COLUMNS
from tillflow.sources.files import dealt

ONE_DAY = dt.timedelta(days=1)


def silver_of_dates(valid: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Silver rows of the given dates, computed from valid rows of the raw layer.

    A cancel follows its sale within minutes, so the cancels of the next day are read too. The
    time range reaches the Parquet scan, which skips files of other days by their statistics.
    """
    start, end = (ntz_literal(dt.datetime.combine(d, dt.time())) for d in (min(dates), max(dates) + 2 * ONE_DAY))
    day = F.to_date("event_ts")
    next_days = sorted({d + ONE_DAY for d in dates})
    wanted = day.isin(sorted(dates)) | (day.isin(next_days) & (F.col("operation_type") == CANCEL))
    near = valid.where((F.col("event_ts") >= start) & (F.col("event_ts") < end) & wanted)
    return on_dates(silver_from_events(dedup_events(near)), dates)


def write_silver(rows: DataFrame, store: SilverStore) -> None:
    """Replace the dates of silver that have rows here; other dates stay."""
    (
        rows.select(*SILVER_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(store.silver)
    )


def write_silver_dates(rows: DataFrame, store: SilverStore, dates: list[dt.date]) -> None:
    """Replace the given dates of silver by ``rows``, which may have none for some of them."""
    spark = rows.sparkSession
    columns = [F.col(c) if c == "event_date" else F.lit(None).cast(SILVER_SCHEMA[c].dataType).alias(c) for c in SILVER_COLUMNS]
    marks = spark.range(1).select(F.explode(F.array(*map(F.lit, dates))).alias("event_date")).coalesce(1).select(*columns)
    write_silver(rows.select(*SILVER_COLUMNS).unionByName(marks), store)


def rebuild_dates(valid: DataFrame, store: SilverStore, dates: list[dt.date]) -> None:
    """Compute the given dates of silver anew from valid rows of the raw layer and replace them."""
    if dates:
        write_silver_dates(silver_of_dates(valid, dates), store, dates)


def touched_dates(rows: DataFrame) -> list[dt.date]:
    """Dates of silver that depend on these raw rows: their own, and for cancels the day before."""
    day = F.to_date("event_ts")
    # One row per date: bounded by the calendar, safe to collect.
    found = rows.groupBy(day.alias("day")).agg(F.max(F.col("operation_type") == CANCEL).alias("cancels")).collect()
    return sorted({r["day"] for r in found} | {r["day"] - ONE_DAY for r in found if r["cancels"]})


def apply_redeliveries(
    spark: SparkSession, rows: DataFrame, hours: list[dt.datetime], stores: DataFrame, bronze_path: str, store: SilverStore
) -> list[dt.date]:
    """Replace the redelivered ``hours`` in the raw layer by ``rows`` and bring silver up to date.

    An hour without rows is emptied. Silver is rebuilt first and the raw layer replaced last: a
    run that stopped midway still finds the old rows, so running it again repairs everything.
    Returns the dates of silver that were rebuilt.
    """
    if not hours:
        return []
    bronze = read_bronze(spark, bronze_path)
    replaced = F.col("file_hour").isin([ntz_literal(h) for h in hours])
    dates = touched_dates(bronze.where(replaced).select(*FEED_COLUMNS).unionByName(rows.select(*FEED_COLUMNS)))
    updated = bronze.where(~replaced).select(*FEED_COLUMNS).unionByName(rows.select(*FEED_COLUMNS))
    rebuild_dates(clean_valid(updated, stores), store, dates)
    filled = {r["file_hour"] for r in rows.select("file_hour").distinct().collect()}
    write_bronze_hours(with_lineage(rows, F.col("file_hour"), now_ntz()), bronze_path, emptied=[h for h in hours if h not in filled])
    return dates


def fingerprints(silver: DataFrame) -> DataFrame:
    """Date, event and a hash of all columns of each row, to compare rows without moving them whole."""
    # The hash passes over nulls, so it also gets which columns are null.
    return silver.select("event_date", "event_id", F.xxhash64(*SILVER_COLUMNS, *map(F.isnull, SILVER_COLUMNS)).alias("_row"))


def repair_silver(spark: SparkSession, raw: DataFrame, stores: DataFrame, store: SilverStore, dates: list[dt.date] | None = None) -> DataFrame:
    """Rebuild damaged dates of silver; per date the rows that were missing and surplus, and its rows now.

    ``dates`` names the dates to rebuild; without it, those whose rows differ from what the raw
    layer gives. Rows are compared on all columns as multisets, in one shuffle. It carries a
    fingerprint of each row: only rows of one event and date are told apart by it.
    """
    true_rows = fingerprints(build_silver(raw, stores)).select("*", F.lit(1).alias("_true"), F.lit(0).alias("_held"))
    held_rows = fingerprints(read_silver(spark, store)).select("*", F.lit(0).alias("_true"), F.lit(1).alias("_held"))
    both = dealt(true_rows.unionByName(held_rows), "event_id")
    per_row = both.groupBy("event_date", "event_id", "_row").agg(F.sum("_true").alias("_true"), F.sum("_held").alias("_held"))
    found = (
        per_row.groupBy("event_date")
        .agg(
            F.sum(F.greatest(F.col("_true") - F.col("_held"), F.lit(0))).alias("missing"),
            F.sum(F.greatest(F.col("_held") - F.col("_true"), F.lit(0))).alias("surplus"),
            F.sum("_true").alias("_true"),
            F.sum("_held").alias("_held"),
        )
        .collect()
    )
    damaged = [r["event_date"] for r in found if r["missing"] or r["surplus"]]
    rebuilt = damaged if dates is None else dates
    rebuild_dates(clean_valid(raw, stores), store, rebuilt)
    report = [(r["event_date"], r["missing"], r["surplus"], r["_true"] if r["event_date"] in rebuilt else r["_held"]) for r in found]
    return spark.createDataFrame(report, "event_date date, missing bigint, surplus bigint, rows bigint")
