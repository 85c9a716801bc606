"""Flatten envelopes: one row per array element.

`posexplode` keeps the element position so that later steps can break ties
deterministically.  A NULL or empty array yields no rows; a NULL element
yields one row whose fields are all NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.specs import EntitySpec


def explode_array(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One row per array element, as a struct column named `alias`."""
    return df.select(F.explode(col).alias(alias))


def expand_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote a struct's fields to columns, dropping everything else."""
    return df.select(f"{col}.*")


def inline_array(df: DataFrame, col: str) -> DataFrame:
    """Turn an array of structs into rows and columns in one step."""
    return df.select(F.inline(col))


def envelope_records(
    drops: DataFrame,
    entity: EntitySpec,
    keep: tuple[str, ...] = ("drop_id", "source_file", "landed_at"),
) -> DataFrame:
    """Records of a drop table with their delivery metadata.

    Output: the `keep` columns, `pos` (0-based element position) and the
    declared record fields.
    """
    present = [c for c in keep if c in drops.columns]
    exploded = drops.select(*present, F.posexplode(entity.array_field).alias("pos", "_r"))
    fields: list[Column] = [F.col(f"_r.{f}").alias(f) for f in entity.fields]
    return exploded.select(*present, "pos", *fields)
