"""Cluster diagnostics: how rows spread over execution partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_row_counts(df: DataFrame) -> DataFrame:
    """Rows per execution partition of ``df`` (one partial count per task, then merged)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
