"""Steps that must not grow faster than their input, told by the plans of small runs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from strata.plans import names


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def below(df: DataFrame, step: str) -> list[str]:
    """For each `step` in the plan of `df`, the lines of the steps that feed it."""
    lines, found = plan(df).splitlines(), []
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if re.match(rf"[ :+*()\d-]*{step}\b", line):
            end = next((j for j in range(i + 1, len(lines)) if depths[j] <= depths[i]), len(lines))
            found.append("\n".join(lines[i + 1 : end]))
    return found


def test_keys_of_near_names_are_not_sent_to_every_task(spark, scratch):
    # made-up names
    rows = [("CA", f"name {i}") for i in range(20)]
    spark.createDataFrame(rows, "state string, name string").write.parquet(f"{scratch}/forms")
    pairs = names.one_edit_form_pairs(spark.read.parquet(f"{scratch}/forms"), "state", "name")
    assert below(pairs, "SortMergeJoin")
    assert not any("Generate" in part for part in below(pairs, "BroadcastExchange"))
    assert pairs.count() == 109
