"""Feed and dimension files: lossless round trips, hour loads and backfills."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.models.loyalty import receipt_dataset
from tillflow.sources import files
from tillflow.sources.tables import Tables


def _multiset(df, cols):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.select(*cols).collect())


def test_larger_files_are_dealt_to_more_partitions(spark, tiny, monkeypatch):
    till = Tables(spark, tiny).till
    size = files.input_bytes(till)
    monkeypatch.setattr(files, "PARTITION_BYTES", size // 30)
    dealt = files.dealt(till, "event_id")
    assert dealt.rdd.getNumPartitions() >= 30 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert dealt.select("event_id", F.spark_partition_id()).distinct().count() == till.select("event_id").distinct().count()
