"""Serial keys over several inserts, one of which stops. The rows are made up."""

import pytest

from conftest import rows_of
from ledgerlens.plans.warehouse_jobs import new_warehouse
from ledgerlens.sources import numbered_inserts as inserts


def rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "item string")


def test_keys_continue_after_a_stopped_insert(spark, monkeypatch):
    target = new_warehouse(spark), "items"
    inserts.create_numbered_table(spark, *target, "item STRING, note STRING")
    assert inserts.insert_numbered(rows(spark, "a", "a", None), *target, "it's first")
    with monkeypatch.context() as stop:
        stop.setattr(inserts, "record_keys", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            inserts.insert_numbered(rows(spark, "x", "y"), *target, "second")
    assert inserts.read_numbered(spark, *target).count() == 3
    # Another insert may come before the stopped one is repeated, and takes the keys it had in mind.
    assert inserts.insert_numbered(rows(spark, "c"), *target, "third")
    assert inserts.insert_numbered(rows(spark), *target, "empty")
    assert inserts.insert_numbered(rows(spark, "x", "y"), *target, "second")
    assert not inserts.insert_numbered(rows(spark, "z"), *target, "it's first")
    got = inserts.read_numbered(spark, *target)
    assert got.columns == ["item", "note", "insert_name", "serial_key"]
    assert sorted(r.serial_key for r in got.collect()) == [1, 2, 3, 4, 5, 6]
    assert rows_of(got.where("serial_key > 3").select("item", "insert_name")) == [("c", "third"), ("x", "second"), ("y", "second")]
    assert rows_of(inserts.key_ranges(spark, *target)) == [("empty", 5, 0), ("it's first", 1, 3), ("second", 5, 2), ("third", 4, 1)]


def test_unknown_columns_are_refused(spark):
    target = new_warehouse(spark), "items"
    inserts.create_numbered_table(spark, *target, "item STRING")
    with pytest.raises(ValueError, match="colour"):
        inserts.insert_numbered(spark.createDataFrame([("red",)], "colour string"), *target, "first")
