"""Ranks, running totals and neighbours within groups that may be very large.

A window partitioned by the group key puts a whole group in one task, so a
key holding a third of all rows makes one task do a third of the work.  The
operators here first count the rows of each group and split off the hot
groups: those holding more than 1/`partitions` of all rows.  There are at most
`partitions` of them, so their list has a proven size bound; it is fetched
and used as a filter.

* Every other group is at most one partition's share of the data and gets a
  plain window partitioned by the group.
* The rows of hot groups are range-partitioned on (group, order) instead: a
  hot group is cut into consecutive slices that land in different partitions,
  in order.  Each slice is numbered and summed locally; the totals of the
  earlier slices of the same group (one row per slice, so a small table) are
  added back as offsets, and the first and last row of each slice link its
  neighbours across slice borders.  The range-partitioned rows are
  checkpointed before being used twice, so both uses see the same slices (the
  range bounds come from sampling).

Either way the result equals a `row_number()` / running `sum()` / `lag` /
`lead` window over the whole group; the split only decides which tasks do
the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import cut_lineage


def hot_groups(df: DataFrame, group: str, partitions: int) -> list:
    """Values of `group` holding more than 1/`partitions` of the rows of `df`.

    At most `partitions` groups can each hold more than that share, so the
    list has at most `partitions` values whatever the size of `df`; it is
    computed by one map-side-combined count per group.
    """
    counts = df.groupBy(F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    return [r["_g"] for r in counts.filter(F.col("_rows") * F.lit(partitions) > total).collect()]


def _in_groups(group: str, values: list) -> Column:
    """True where `group` is one of `values` (NULL included if listed), else False."""
    present = [v for v in values if v is not None]
    match = F.col(group).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        match = match | F.col(group).isNull()
    return F.coalesce(match, F.lit(False))


def split_hot_groups(df: DataFrame, group: str, partitions: int) -> tuple[DataFrame, DataFrame | None]:
    """(rows of ordinary groups, rows of hot groups or None when no group is hot)."""
    hot = hot_groups(df, group, partitions)
    if not hot:
        return df, None
    is_hot = _in_groups(group, hot)
    return df.filter(~is_hot), df.filter(is_hot)


def running_totals(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    sums: dict[str, str],
    partitions: int,
    rank_name: str = "_rank",
) -> DataFrame:
    """Add `rank_name` (1-based position in the group) and, for each
    `name -> column` in `sums`, the running sum of that column up to and
    including the row as a double (NULL until the first non-NULL value, NaN
    from the first NaN on).  `order` must not tie within a group."""
    cold, warm = split_hot_groups(df, group, partitions)
    upto = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = cold.withColumn(rank_name, F.count(F.lit(1)).over(upto).cast("long"))
    for name, col in sums.items():
        plain = plain.withColumn(name, F.sum(col).over(upto).cast("double"))
    if warm is None:
        return plain
    return plain.unionByName(_sliced_running_totals(warm, group, order, sums, partitions, rank_name))


def _sliced_running_totals(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    sums: dict[str, str],
    partitions: int,
    rank_name: str,
) -> DataFrame:
    ranged = cut_lineage(
        df.repartitionByRange(partitions, F.col(group).asc_nulls_first(), *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    upto = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local_n", F.count(F.lit(1)).over(upto))
    for name, col in sums.items():
        local = local.withColumn(f"_local_{name}", F.sum(col).over(upto))
    slice_totals = ranged.groupBy(group, "_slice").agg(
        F.count(F.lit(1)).alias("_slice_n"), *[F.sum(col).alias(f"_slice_{name}") for name, col in sums.items()]
    )
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        F.col(group).alias("_g"),
        F.col("_slice").alias("_s"),
        F.coalesce(F.sum("_slice_n").over(before), F.lit(0)).alias("_n_before"),
        *[F.sum(f"_slice_{name}").over(before).alias(f"_before_{name}") for name in sums],
    )
    joined = local.join(
        offsets, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_slice") == F.col("_s"))
    )
    out = joined.withColumn(rank_name, (F.col("_n_before") + F.col("_local_n")).cast("long"))
    for name in sums:
        prior, here = F.col(f"_before_{name}"), F.col(f"_local_{name}")
        out = out.withColumn(
            name,
            F.when(prior.isNull() & here.isNull(), F.lit(None).cast("double")).otherwise(
                F.coalesce(prior, F.lit(0.0)) + F.coalesce(here, F.lit(0.0))
            ),
        )
    helper = ["_slice", "_local_n", "_g", "_s", "_n_before"]
    helper += [f"_local_{n}" for n in sums] + [f"_before_{n}" for n in sums]
    return out.drop(*helper)


def neighbours(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int,
    before: str | None = "_before",
    after: str | None = "_after",
) -> DataFrame:
    """Add the `carry` columns of the previous and next row of each group.

    `before` / `after` name struct columns holding the `carry` values of the
    row just before and just after in the group, ordered ascending by `order`
    (which must not tie within a group); they are NULL at the group's ends.
    Pass None to leave one out.  The result equals `lag` / `lead` over a
    window per group.
    """
    cold, warm = split_hot_groups(df, group, partitions)
    w = Window.partitionBy(group).orderBy(*[F.col(c) for c in order])
    carried = F.struct(*[F.col(c) for c in carry])
    plain = cold
    if before is not None:
        plain = plain.withColumn(before, F.lag(carried).over(w))
    if after is not None:
        plain = plain.withColumn(after, F.lead(carried).over(w))
    if warm is None:
        return plain
    return plain.unionByName(_sliced_neighbours(warm, group, order, carry, partitions, before, after))


def _sliced_neighbours(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int,
    before: str | None,
    after: str | None,
) -> DataFrame:
    """`neighbours` over range-partitioned slices: rows look up their
    neighbours within their slice, and the first and last row of every slice
    (one row per slice, so at most `partitions` rows, which is broadcast)
    supply the neighbours across slice borders."""
    carried = F.struct(*[F.col(c) for c in carry])
    position = F.struct(F.col(group), *[F.col(c) for c in order])
    ranged = cut_lineage(
        df.repartitionByRange(partitions, F.col(group), *[F.col(c) for c in order])
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_carried", carried)
    )
    within = Window.partitionBy("_slice", group).orderBy(*[F.col(c) for c in order])
    edge = F.struct(F.col(group).alias("g"), F.col("_carried").alias("c"))
    edges = ranged.groupBy("_slice").agg(
        F.min_by(edge, position).alias("_head"), F.max_by(edge, position).alias("_tail")
    )
    by_slice = Window.orderBy("_slice")
    links = edges.select(
        F.col("_slice").alias("_s"),
        F.lag("_tail").over(by_slice).alias("_tail_before"),
        F.lead("_head").over(by_slice).alias("_head_after"),
    )
    out = ranged.join(F.broadcast(links), F.col("_slice") == F.col("_s"))
    if before is not None:
        local = F.lag("_carried").over(within)
        across = F.when(F.col("_tail_before.g").eqNullSafe(F.col(group)), F.col("_tail_before.c"))
        out = out.withColumn(before, F.coalesce(local, across))
    if after is not None:
        local = F.lead("_carried").over(within)
        across = F.when(F.col("_head_after.g").eqNullSafe(F.col(group)), F.col("_head_after.c"))
        out = out.withColumn(after, F.coalesce(local, across))
    return out.drop("_slice", "_carried", "_s", "_tail_before", "_head_after")
