"""Text keys used to group values that differ only in case or spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space: ASCII blanks plus the Unicode space separators.
_WHITE_SPACE_RUN = r"[\s\p{Z}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_white_space(c: Column | str) -> Column:
    """Replace each run of white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), _WHITE_SPACE_RUN, " "))


def fold_key(c: Column | str, upper: bool = False) -> Column:
    """Collapse white space and fold case by Unicode rules.

    NULL stays NULL; text that is only white space becomes ''.
    """
    collapsed = collapse_white_space(c)
    return F.upper(collapsed) if upper else F.lower(collapsed)


def strip_all_white_space(c: Column | str) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.regexp_replace(_col(c), _WHITE_SPACE_RUN, "")
