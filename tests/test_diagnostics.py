"""Diagnostics."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.operators.diagnostics import partition_row_counts
from tillflow.plans import reports


def test_partition_counts_add_up(spark, tiny):
    raw = reports.raw_rows(spark, tiny)
    assert partition_row_counts(raw).agg(F.sum("rows")).first()[0] == raw.count()
