"""Small text predicates shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Empty or only whitespace, Unicode spaces included (Spark's trim only removes ASCII spaces).
BLANK_PATTERN = r"(?U)^\s*$"


def is_blank(text: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def blank_to_null(text: Column) -> Column:
    """Null for empty or whitespace-only text; other text unchanged (not trimmed)."""
    return F.when(~text.rlike(BLANK_PATTERN), text)
