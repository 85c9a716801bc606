"""Pick one version of each key, and build version histories.

The picks are aggregations keyed on the business key, so they shuffle once on
that key and combine map-side first; histories walk each key's records in
order over range-partitioned slices, so a much-redelivered key is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sequence import neighbours
from strata.sources.storage import cut_lineage


def _ordering(order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def earliest(order_cols: Sequence[str], value_cols: Sequence[str]) -> Column:
    """Aggregate: the record with the smallest `order_cols` tuple, as one struct.

    Order and values share the struct, so no column goes through the shuffle twice.
    """
    return F.min(_ordering(list(dict.fromkeys([*order_cols, *value_cols]))))


def first_version(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_cols: Sequence[str] = ("landed_at", "drop_id", "pos"),
    keep_null_key: bool = False,
) -> DataFrame:
    """One row per non-NULL key: the values of its earliest record.

    Earliest is the smallest `order_cols` tuple.  With `keep_null_key`, all
    NULL-key records collapse into one extra row, as an insert-only table keyed
    by a nullable column does.
    """
    values = [c for c in value_cols if c != key]
    picked = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(earliest(order_cols, values).alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in values])
    )
    if not keep_null_key:
        return picked
    null_row = df.filter(F.col(key).isNull()).select(key, *values).limit(1)
    return picked.unionByName(null_row)


def latest_version(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_cols: Sequence[str] = ("landed_at", "drop_id", "pos"),
) -> DataFrame:
    """One row per non-NULL key: the values of its latest record."""
    values = [c for c in value_cols if c != key]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*values), _ordering(order_cols)).alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in values])
    )


def distinct_versions(df: DataFrame, key: str, version_cols: Sequence[str]) -> Column:
    """Count of distinct version tuples per key, NULL equal to NULL, NaN equal to NaN.

    Use inside `groupBy(key).agg(...)`.  Wrapping the tuple in a struct makes a
    NULL field count as a value instead of dropping the row from the count.
    """
    return F.count_distinct(F.struct(*[F.col(c) for c in version_cols]))


def version_history(
    records: DataFrame,
    key: str,
    version_cols: Sequence[str],
    partitions: int,
    order_cols: Sequence[str] = ("landed_at", "drop_id", "pos"),
    time_col: str = "landed_at",
) -> DataFrame:
    """Type-2 history: one row per change of the version tuple of a key.

    A record opens a new version when its tuple differs from the previous
    record's (NULL equal to NULL, NaN equal to NaN); repeats add nothing and a
    return to an older tuple is a new version.  Output: key, version columns,
    valid_from, valid_to (next version's valid_from, NULL for the last) and
    is_current.

    One key may be redelivered a very large number of times, so the previous
    record and the next change come from `strata.operators.sequence.neighbours`,
    which splits hot keys into range-partitioned slices.  The change rows are
    checkpointed once between the two walks, so the second walk (which reads
    its input several times) does not recompute the first.  `order_cols` must
    not tie within a key.
    """
    tuple_col = F.struct(*[F.col(c) for c in version_cols])
    kept = list(dict.fromkeys([key, *version_cols, *order_cols, time_col]))
    recs = records.filter(F.col(key).isNotNull()).select(*kept).withColumn("_t", tuple_col)
    steps = neighbours(recs, key, order_cols, ["_t"], partitions, after=None)
    changes = cut_lineage(
        steps.filter(F.col("_before").isNull() | ~F.col("_before._t").eqNullSafe(F.col("_t"))).drop(
            "_before", "_t"
        )
    )
    linked = neighbours(changes, key, order_cols, [time_col], partitions, before=None)
    return linked.select(
        key,
        *version_cols,
        F.col(time_col).alias("valid_from"),
        F.col(f"_after.{time_col}").alias("valid_to"),
        F.col("_after").isNull().alias("is_current"),
    )
