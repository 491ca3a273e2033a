"""Cells at the edge of the parsing rules. All texts are made up for the tests."""

import csv
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.claims import claim_maps, normalize
from ledgerlens.functions.dates import parse_local_timestamp
from ledgerlens.operators.profiling import json_key_types
from ledgerlens.sources import warehouse as wh


def test_text_after_a_time_or_number_is_refused(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_local_timestamp(F.col("t"))).collect()] == [False, True]
    cells = ['[{"summa": "15"}]', '[{"summa": "15\\n"}]', '[{"summa": "1e400"}]', '[{"summa": "1e300"}]']
    maps = spark.createDataFrame([(c,) for c in cells], "t string").select(claim_maps(F.col("t")).alias("m"))
    assert [r[0][0].summa for r in maps.select(normalize(F.col("m"))).collect()] == [15.0, None, None, 1e300]


def test_census_accepts_repeated_keys_in_nested_objects(spark):
    raw = spark.createDataFrame([('[{"collateral": {"a": 1, "a": 2}, "rate": 1.5}]',)], "contracts string")
    assert sorted(map(tuple, json_key_types(raw).collect())) == [("collateral", "object"), ("rate", "float")]


def test_bucket_count_follows_the_rows(spark):
    tables = {"customers": spark.range(1000), "products": spark.range(100_000)}
    assert [wh.buckets_for(tables, n) for n in (1000, 100, 10)] == [8, 16, 128]


def test_unknown_columns_are_refused(spark):
    wh.create_database(spark, "strict_inserts", tempfile.mkdtemp(prefix="strict-"))
    wh.create_warehouse_tables(spark, "strict_inserts", tables=["products"])
    with pytest.raises(ValueError, match="prize"):
        wh.insert_by_name(spark.createDataFrame([(1, 2.0)], "product_id long, prize double"),
                          "strict_inserts", "products")
