"""Date and time parsing for text as received.

Application times arrive as ISO text, usually with a UTC offset. The offset is dropped, not
applied: the local wall-clock time is kept, as a ``timestamp_ntz``. Claim dates arrive as
``dd.MM.yyyy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally 'T' or one space and HH:mm[:ss[.f{1,6}]], optionally 'Z' or +-HH:mm.
ISO_LOCAL_PATTERN = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
                     r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)"
                     r"(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z")

# Day-first claim dates: dd.MM.yyyy with a plausible day and month.
DMY_PATTERN = r"^([0-2][0-9]|3[0-1])\.(0[1-9]|1[0-2])\.[0-9]{4}$"
DMY_FORMAT = "dd.MM.yyyy"


def parse_local_timestamp(text: Column) -> Column:
    """ISO date-time text to ``timestamp_ntz`` with any offset dropped; null for anything else.

    The shape is checked with an anchored pattern first (Spark's cast alone also accepts
    padded, partial and single-digit forms); the cast then rejects impossible calendar values
    such as 2024-02-30 or 25:00.
    """
    matched = text.rlike(ISO_LOCAL_PATTERN)
    day = F.regexp_extract(text, ISO_LOCAL_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_LOCAL_PATTERN, 2)
    clock = F.when(clock == "", F.lit("00:00:00")).when(F.length(clock) == 5,
                                                        F.concat(clock, F.lit(":00"))).otherwise(clock)
    local = F.concat_ws(" ", day, clock)
    return F.when(matched, local.try_cast("timestamp_ntz"))


def is_dmy_text(text: Column) -> Column:
    return text.rlike(DMY_PATTERN)


def parse_dmy_date(text: Column) -> Column:
    """``dd.MM.yyyy`` text to a date; null when the text has another shape or is impossible."""
    return F.when(is_dmy_text(text) & (F.substring(text, 7, 4) != "0000"),
                  F.try_to_date(text, DMY_FORMAT))


def is_impossible_dmy(text: Column) -> Column:
    """Text shaped like ``dd.MM.yyyy`` that names no real date with year 1 or later; false
    (never null) for null text, so it is safe inside ``exists``."""
    return F.coalesce(is_dmy_text(text) & parse_dmy_date(text).isNull(), F.lit(False))
