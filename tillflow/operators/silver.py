"""The clean event table (silver): valid, one row per event, cancellations applied.

Order of the rules matters and follows the feed's semantics:

1. validation runs first and on every operation type, so a broken ``CANCEL`` cancels
   nothing and a ``RETURN`` whose sale was dropped still counts;
2. copies of an event (within a file or resent in a later file) collapse to one row;
3. ``CANCEL`` rows leave the table and set ``is_cancelled`` on the sale they name.

The plan has a single large shuffle, on ``event_id``. The sort-based aggregate after it leaves the
events sorted by ``event_id``, so joining the (much smaller) cancel ids back on that key
needs neither another shuffle nor another sort of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.metrics import CANCEL, RETURN, SALE
from tillflow.operators.bronze import RAW_LAYER_SQL
from tillflow.schemas import FEED_COLUMNS, SILVER_COLUMNS
from tillflow.sources.files import dealt


def is_valid() -> F.Column:
    """Row-level validity apart from the store lookup: paid ≥ 0 and a product present.

    A null amount fails, like a negative one.
    """
    return F.coalesce(F.col("price_paid_kop") >= 0, F.lit(False)) & F.col("product_id").isNotNull()


def clean_valid(bronze: DataFrame, stores: DataFrame) -> DataFrame:
    """Bronze rows of any operation type that pass validation; copies are kept.

    The store check is a semi-join on the dimension's keys, which the planner broadcasts
    while the dimension is under the broadcast threshold and sort-merges beyond it; a null
    ``store_id`` matches nothing and fails.
    """
    known = stores.select("store_id").where(F.col("store_id").isNotNull())
    return bronze.where(is_valid()).join(known, "store_id", "left_semi").select(*bronze.columns)


def dedup_events(valid: DataFrame) -> DataFrame:
    """One row per ``event_id`` with the 15 feed columns.

    Copies of an event agree in the feed columns; where they do not, the survivor is the
    greatest row in column order, the same on every run and partitioning.

    Rows are dealt by ``event_id`` before they are compared. Few of them are copies, so removing
    these ahead of the shuffle too would sort every input split whole in memory for little gain.
    """
    rest = [c for c in FEED_COLUMNS if c != "event_id"]
    return (
        dealt(valid.select(*FEED_COLUMNS), "event_id")
        .groupBy("event_id")
        .agg(F.max(F.struct(*rest)).alias("_row"))
        .select("event_id", *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


def batch_cancels(events: DataFrame) -> DataFrame:
    """Distinct ids of the sales that valid cancellations name, as ``sale_event_id``."""
    return (
        events.where((F.col("operation_type") == CANCEL) & F.col("ref_event_id").isNotNull())
        .select(F.col("ref_event_id").alias("sale_event_id"))
        .distinct()
    )


def batch_events(events: DataFrame) -> DataFrame:
    """The ``SALE`` and ``RETURN`` events of a batch, with ``event_date`` and no flag set."""
    return events.where(F.col("operation_type").isin(SALE, RETURN)).select(
        *FEED_COLUMNS,
        F.lit(False).alias("is_cancelled"),
        F.to_date("event_ts").alias("event_date"),
    )


def apply_cancels(events: DataFrame, cancels: DataFrame) -> DataFrame:
    """Set ``is_cancelled`` on sales whose id is among ``cancels.sale_event_id``.

    Returns are never cancelled; a flag already set stays set.
    """
    hit = cancels.select(F.col("sale_event_id").alias("_hit_id"), F.lit(True).alias("_hit"))
    joined = events.join(hit, events["event_id"] == hit["_hit_id"], "left")
    flag = F.col("is_cancelled") | ((F.col("operation_type") == SALE) & F.coalesce(F.col("_hit"), F.lit(False)))
    return joined.select(*[flag.alias(c) if c == "is_cancelled" else F.col(c) for c in SILVER_COLUMNS])


def silver_from_events(events: DataFrame) -> DataFrame:
    """Silver rows from deduplicated events: cancels applied, CANCEL rows gone."""
    return apply_cancels(batch_events(events), batch_cancels(events))


def build_silver(bronze: DataFrame, stores: DataFrame) -> DataFrame:
    """The whole silver table computed from the whole raw layer, as one lazy plan."""
    return silver_from_events(dedup_events(clean_valid(bronze, stores)))


def live_sales(silver: DataFrame, day: str | None = None) -> DataFrame:
    """Silver ``SALE`` rows not cancelled, optionally of one ``event_date``.

    A day filter on the partition column prunes a written silver table to one folder.
    """
    out = silver.where((F.col("operation_type") == SALE) & ~F.col("is_cancelled"))
    if day is not None:
        out = out.where(F.col("event_date") == F.to_date(F.lit(day)))
    return out


# DuckDB statements of the silver steps over views ``raw`` (the raw layer) and ``stores``.
# Copies of an event agree in the feed columns, so DISTINCT keeps one row per event.
CLEAN_VALID_SQL = """
SELECT * FROM raw
WHERE price_paid_kop >= 0 AND product_id IS NOT NULL
  AND store_id IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
"""
DEDUP_EVENTS_SQL = f"""
SELECT DISTINCT event_id, event_ts, receipt_id, line_no, store_id, product_id, category_id,
       customer_id, is_loyalty, operation_type, quantity, price_regular_kop, price_paid_kop,
       payment_method, ref_event_id
FROM ({CLEAN_VALID_SQL})
"""
BATCH_CANCELS_SQL = f"""
SELECT DISTINCT ref_event_id AS sale_event_id FROM ({DEDUP_EVENTS_SQL})
WHERE operation_type = 'CANCEL' AND ref_event_id IS NOT NULL
"""
SILVER_SQL = f"""
SELECT e.*, (e.operation_type = 'SALE' AND c.sale_event_id IS NOT NULL) AS is_cancelled,
       CAST(e.event_ts AS DATE) AS event_date
FROM ({DEDUP_EVENTS_SQL}) e
LEFT JOIN ({BATCH_CANCELS_SQL}) c ON c.sale_event_id = e.event_id
WHERE e.operation_type IN ('SALE', 'RETURN')
"""

LIVE_SALES_SQL = "SELECT * FROM silver WHERE operation_type = 'SALE' AND NOT is_cancelled"

# Common table expressions giving DuckDB the views ``raw`` and ``silver`` over ``till_ops``
# and ``stores``; statements over silver are prefixed with ``WITH {SILVER_CTE}``.
RAW_CTE = f"raw AS ({RAW_LAYER_SQL})"
SILVER_CTE = f"{RAW_CTE}, silver AS ({SILVER_SQL})"

# Silver before a cutoff: the same steps over the raw layer of deliveries before it.
RAW_BEFORE_CUTOFF_SQL = RAW_LAYER_SQL.replace("FROM till_ops", "FROM (SELECT * FROM till_ops WHERE delivered_at < TIMESTAMP '2026-09-05 12:00:00')")
SILVER_BEFORE_CUTOFF_SQL = SILVER_SQL.replace("FROM raw", "FROM raw_before")
MERGE_AUDIT_SQL = f"""
WITH raw AS ({RAW_LAYER_SQL}), raw_before AS ({RAW_BEFORE_CUTOFF_SQL}),
after_rows AS ({SILVER_SQL}), before_rows AS ({SILVER_BEFORE_CUTOFF_SQL}),
tagged AS (SELECT *, 1 AS a, 0 AS b FROM after_rows UNION ALL SELECT *, 0 AS a, 1 AS b FROM before_rows),
per_row AS (SELECT SUM(a) AS na, SUM(b) AS nb FROM tagged GROUP BY {", ".join(SILVER_COLUMNS)})
SELECT CAST(SUM(GREATEST(na - nb, 0)) AS BIGINT) AS added, CAST(SUM(GREATEST(nb - na, 0)) AS BIGINT) AS deleted,
       CAST(SUM(na) AS BIGINT) AS total
FROM per_row
"""
