import collections
import datetime as dt

import pytest

from conftest import assert_same_rows, duck_for
from ledgerlens.plans import warehouse_jobs as jobs
from ledgerlens.sources import warehouse as wh
from ledgerlens.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def test_warehouse_tables(spark, sf_dir):
    rows = jobs.warehouse_tables(spark, sf_dir).collect()
    assert len(rows) == 18
    got = {(r.table_name, r.column_name): (r.position, r.data_type, r.not_null) for r in rows}
    assert got[("customers", "email_address")] == (3, "varchar(255)", False)
    assert got[("sales_transactions", "transaction_id")] == (1, "bigint", True)
    assert got[("shipping_details", "country")] == (5, "varchar(100)", False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_partition_load_and_retention(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(jobs.monthly_partition_load(spark, d), duck_for(d),
                     jobs.MONTHLY_PARTITION_LOAD_SQL)
    assert_same_rows(jobs.drop_old_months(spark, d), duck_for(d), jobs.DROP_OLD_MONTHS_SQL)


def test_partitioned_tables_read_back_exactly(spark, sf_dir):
    database = jobs.new_warehouse(spark)
    facts = {t: read_table(spark, sf_dir, t) for t in jobs.FACTS}
    wh.load_monthly_partitions(spark, facts, database)
    for t, df in facts.items():
        back = spark.table(wh.qualified(database, t)).select(*df.columns)
        assert collections.Counter(map(tuple, back.collect())) == \
            collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_in_period(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    df = jobs.sales_in_period(spark, d)
    assert_same_rows(df, duck_for(d), jobs.SALES_IN_PERIOD_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2021-03" in plan and "2020-01" not in plan


def test_period_partitions():
    assert wh.period_partitions(dt.date(2021, 3, 1), dt.date(2021, 6, 1)) == ["2021-03", "2021-04", "2021-05"]
    assert wh.period_partitions(dt.date(2023, 12, 15), dt.date(2024, 2, 1)) == ["2023-12", "extra"]
    assert wh.period_partitions(dt.date(2019, 12, 1), dt.date(2020, 1, 2)) == ["2020-01", "extra"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_warehouse_load(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(jobs.sales_warehouse_load(spark, d), duck_for(d), jobs.SALES_WAREHOUSE_LOAD_SQL)


def test_load_is_repeatable(spark, small_dir):
    from ledgerlens.sources.tables import read_sales_tables
    database = jobs.new_warehouse(spark)
    first = sorted(map(tuple, wh.load_sales_warehouse(spark, read_sales_tables(spark, small_dir), database).collect()))
    second = sorted(map(tuple, wh.load_sales_warehouse(spark, read_sales_tables(spark, small_dir), database).collect()))
    assert first == second
    q = spark.table(wh.qualified(database, "quarantine"))
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"null_key", "duplicate_key", "too_long"}


def test_bucketed_join_has_no_exchange(spark, small_dir):
    out = {r.table_name: r.row_count for r in jobs.bucketed_load(spark, small_dir).collect()}
    assert out["sales_transactions"] == read_table(spark, small_dir, "sales_transactions").count()
    database = jobs.new_warehouse(spark)
    for t in ("sales_transactions", "shipping_details"):
        wh.create_warehouse_tables(spark, database, tables=[t], text_limits=False)
        wh.insert_by_name(read_table(spark, small_dir, t), database, t)
    joined = jobs.bucketed_sales_shipments(spark, database)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_surrogate_keys(spark, sf_dir):
    sales = read_table(spark, sf_dir, "sales_transactions").repartition(5)
    keyed = jobs.keys.assign_serial_keys(sales, "k", existing_max=100)
    rows = keyed.collect()
    assert sorted(r.k for r in rows) == list(range(101, 101 + len(rows)))
    assert collections.Counter(tuple(r)[:-1] for r in rows) == collections.Counter(map(tuple, sales.collect()))
    again = jobs.keys.assign_serial_keys(keyed.drop("k"), "k", existing_max=100 + len(rows))
    assert min(r.k for r in again.collect()) == 101 + len(rows)
