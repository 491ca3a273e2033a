"""Expression helpers shared by the Column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` evaluated once: a one-element ``transform`` binds the value, so a
    body that reads it several times (a test and a result) does not recompute it."""
    return F.element_at(F.transform(F.array(value), body), 1)
