"""Cleansing expressions applied by the silver layer, plus the discount rule."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_int_key(c: Column | str, source_type: DataType | None = None) -> Column:
    """Trim a key and cast it to INT; text that is not an integer becomes NULL.

    A column that is already INT is returned unchanged, which avoids a useless
    INT -> STRING -> INT round trip in the plan.
    """
    if isinstance(source_type, IntegerType):
        return _col(c)
    return F.trim(_col(c).cast("string")).try_cast("int")


def widen_to_double(c: Column | str) -> Column:
    """Widen a 32-bit float to double exactly: 19.99f becomes 19.989999771118164."""
    return _col(c).cast("double")


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs, case and inner
    spaces stay, blank text becomes '' and NULL stays NULL."""
    return F.trim(_col(c))


def normalize_code(c: Column | str) -> Column:
    """Trim U+0020 padding, then upper-case by Unicode rules (straße -> STRASSE)."""
    return F.upper(F.trim(_col(c)))


def audit_timestamp(df: DataFrame, name: str, at: _dt.datetime | None = None) -> DataFrame:
    """Append the processing time as column `name`.

    `current_timestamp()` is folded to one literal per query (per micro-batch in
    a stream); `at` pins the value, which tests use.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def apply_discount(price: Column | str, discount: Column | str) -> Column:
    """Price minus an absolute discount (not a rate), with no floor at zero.

    100 - 20 = 80 and 50 - 50 = 0; a discount above the price gives a negative
    result; NULL in either input gives NULL.
    """
    return _col(price) - _col(discount)
