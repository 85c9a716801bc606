"""Contiguous shards of near-equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import cut_lineage


def balanced_shards(rows: DataFrame, order: str, size: Column, shards: int) -> DataFrame:
    """Cut `rows`, in the order of column `order`, into `shards` runs of near-equal size.

    Rows are range-partitioned by `order`.  Each partition's total size gives
    the offset of the next, so a row's place in the whole table is its running
    sum inside the partition plus that offset; no partition sees another's rows.
    A row belongs to the shard that the middle of its bytes falls into, so the
    sizes of two shards differ by about one row at most.

    Adds `size` (a null size counts as zero), `shard` (from 0) and `slot` (the
    row's place in its shard, gapless from 0).  Equal or null keys keep any
    order among themselves and may be cut apart.  Where every size is zero all
    rows go to shard 0; an empty table gives no rows.  A shard stays empty only
    if one row is larger than a shard's share.
    """
    # The row number as a second key lets a range end inside a run of equal keys.
    sized = rows.withColumn("size", F.coalesce(size, F.lit(0)).cast("long")).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    ranged = cut_lineage(
        sized.repartitionByRange(F.col(order), F.col("_row"))
        .sortWithinPartitions(order, "_row")
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
    )
    # One row per partition.
    totals = ranged.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everywhere).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy("_row")
    placed = (
        ranged.withColumn("_sum", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_place", F.row_number().over(inside) - 1)
        .join(F.broadcast(offsets), "_part")
        .withColumn("_middle", 2 * (F.col("_bytes_before") + F.col("_sum")) - F.col("size"))
        .withColumn(
            "shard",
            F.least(
                F.coalesce(F.expr(f"try_divide(_middle * {shards}, 2 * _total)").cast("int"), F.lit(0)),
                F.lit(shards - 1),
            ),
        )
        .withColumn("_place", F.col("_place") + F.col("_rows_before"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (
        placed.join(F.broadcast(firsts), "shard")
        .withColumn("slot", F.col("_place") - F.col("_first"))
        .select(*[c for c in sized.columns if c != "_row"], "shard", "slot")
    )
