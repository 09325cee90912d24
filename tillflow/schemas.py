"""Fixed schemas of the feed, the dimensions and the layers built from them.

Schemas are fixed DDL, never inferred: a typed read turns malformed fields into nulls that
validation then rejects, instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of one till feed line, in file order.
FEED_DDL = (
    "event_id BIGINT, event_ts TIMESTAMP_NTZ, receipt_id BIGINT, line_no INT, store_id INT, "
    "product_id INT, category_id INT, customer_id BIGINT, is_loyalty BOOLEAN, "
    "operation_type STRING, quantity INT, price_regular_kop BIGINT, price_paid_kop BIGINT, "
    "payment_method STRING, ref_event_id BIGINT"
)
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def schema_of(ddl: str) -> T.StructType:
    """A StructType from a flat ``name TYPE, …`` list, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


FEED_SCHEMA: T.StructType = schema_of(FEED_DDL)
FEED_COLUMNS: list[str] = FEED_SCHEMA.fieldNames()

# The delivery columns the till table carries beside the feed columns.
DELIVERY_COLUMNS = ["file_hour", "delivered_at"]
TILL_COLUMNS = FEED_COLUMNS + DELIVERY_COLUMNS

# Bronze: the feed plus lineage written at load time.
LINEAGE_COLUMNS = ["file_hour", "source_file", "loaded_at"]
BRONZE_COLUMNS = FEED_COLUMNS + LINEAGE_COLUMNS

# Silver: one row per valid SALE or RETURN event.
SILVER_COLUMNS = FEED_COLUMNS + ["is_cancelled", "event_date"]

STORES_DDL = "store_id INT, store_name STRING, city STRING, region STRING, format STRING, open_date DATE"
CATEGORIES_DDL = "category_id INT, category_name STRING, group_name STRING"
PRODUCTS_DDL = "product_id INT, product_name STRING, category_id INT, base_price_kop BIGINT"

DIMENSION_DDL = {"stores": STORES_DDL, "categories": CATEGORIES_DDL, "products": PRODUCTS_DDL}

# Store format labels as they appear in the stores dimension.
HYPERMARKET = "гипермаркет"
SUPERMARKET = "супермаркет"
CONVENIENCE = "у дома"

# Timestamp layout of feed files: millisecond Moscow wall-clock, no offset.
FEED_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Hour key used in file names and job parameters.
HOUR_KEY_FORMAT = "yyyy-MM-dd'T'HH"
