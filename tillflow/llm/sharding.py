"""Dealing rows to shards by jump consistent hashing.

A key's hashes give a rising series of jumps; its shard is the last jump below the number of
shards (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm"). There is no
ring table, and one more shard takes only the keys whose next jump is exactly that shard.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Jumps that are followed. A million shards take about 14; were there ever more, the key
#: would stay at its last jump for every number of shards, which keeps all promises.
JUMPS = 64
ROWS_PER_BLOCK = 10_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("there must be a shard")

    def jump(at: Column, step: Column) -> Column:
        # A number over 0 and up to 1 from the upper 53 bits of the hash.
        chance = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
        target = F.floor(F.least((at["next"] + 1) / chance, F.lit(float(2**53))))
        moved = F.struct(at["next"].alias("shard"), target.alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    zero = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS)))
    return F.aggregate(steps, zero, jump, lambda at: at["shard"].cast("int"))


def shard_rows(rows: DataFrame, key_col: str, shards: int) -> DataFrame:
    """The rows with ``shard``, ``grown_shard`` (with one shard more) and ``slot`` added.

    ``slot`` numbers a shard's rows from 0 without gaps. Rows are numbered inside blocks of a
    shard, and a block starts where the blocks before it end, so no task holds a whole shard.
    Repeated keys get slots of their own. Earlier columns with these names are replaced.
    """
    blocks = max(1, ceil(rows.count() / (shards * ROWS_PER_BLOCK)))
    placed = rows.withColumns({
        "shard": jump_shard(F.col(key_col), shards),
        "grown_shard": jump_shard(F.col(key_col), shards + 1),
        "slot": F.pmod(F.xxhash64(F.col(key_col), F.lit("block")), F.lit(blocks)),
    })
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "slot").agg(F.count("*").alias("_rows"))
    starts = sizes.select("shard", "slot", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "slot").orderBy(key_col)) - 1
    return (
        placed.withColumn("_inside", inside)
        .join(starts, ["shard", "slot"])
        .withColumn("slot", F.col("_start") + F.col("_inside"))
        .drop("_start", "_inside")
    )
