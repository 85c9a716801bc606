"""Column expressions: cleansing, text keys, numeric helpers and UTC time.

Everything here builds a Spark Column from built-in functions so that it stays
inside whole-stage code generation; nothing runs Python per row.
"""

from strata.functions.cleanse import (
    apply_discount,
    audit_timestamp,
    normalize_code,
    normalize_int_key,
    trim_text,
    widen_to_double,
)
from strata.functions.text import collapse_white_space, fold_key, strip_all_white_space
from strata.functions.time import (
    floor_seconds_between,
    next_daily_run,
    utc_date,
    utc_hour_start,
    utc_month_start,
)

__all__ = [
    "apply_discount",
    "audit_timestamp",
    "collapse_white_space",
    "floor_seconds_between",
    "fold_key",
    "next_daily_run",
    "normalize_code",
    "normalize_int_key",
    "strip_all_white_space",
    "trim_text",
    "utc_date",
    "utc_hour_start",
    "utc_month_start",
    "widen_to_double",
]
