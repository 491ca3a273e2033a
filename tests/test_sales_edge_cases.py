"""Hand-made sales rows (made up for the test) covering null prices, orphans, month gaps,
range ends and the null month; and published three-row moving averages."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from ledgerlens import schemas
from ledgerlens.operators import quality, sales
from ledgerlens.sources.warehouse import month_partition

D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    products = spark.createDataFrame(
        [(1, "P1", Decimal("10.00"), "Books"), (2, "P2", None, "Books")], schemas.PRODUCTS)
    rows = [(1, 1, 1, D(2020, 1, 1), 1), (2, 1, 2, D(2020, 1, 31), 5), (3, 1, 1, D(2020, 2, 29), 2),
            (4, 1, 99, D(2020, 3, 15), 1), (5, 1, 1, D(2020, 5, 1), 6), (6, 1, 1, D(2024, 1, 1), 4),
            (7, 1, 1, None, 5)]
    return products, spark.createDataFrame(rows, schemas.SALES_TRANSACTIONS)


def test_monthly_sales_edges(tables):
    products, sales_df = tables
    got = [tuple(r) for r in sales.monthly_sales(sales_df, products).collect()]
    assert got == [(D(2020, 1, 1), 2, Decimal("10.00")), (D(2020, 2, 1), 1, Decimal("20.00")),
                   (D(2020, 5, 1), 1, Decimal("60.00")), (D(2024, 1, 1), 1, Decimal("40.00")),
                   (None, 1, Decimal("50.00"))]


def test_moving_average_edges(tables):
    products, sales_df = tables
    got = {r.month_of_transaction: r.three_month_moving_avg
           for r in sales.monthly_sales_moving_avg(sales_df, products).collect()}
    assert got == {D(2020, 1, 1): 10.0, D(2020, 2, 1): 15.0, D(2020, 5, 1): 30.0,
                   D(2024, 1, 1): 40.0, None: 50.0}
    cal = {r.month_of_transaction: r.calendar_moving_avg
           for r in sales.moving_avg_calendar_months(sales_df, products).collect()}
    assert cal == {D(2020, 1, 1): 10.0, D(2020, 2, 1): 15.0, D(2020, 5, 1): 60.0,
                   D(2024, 1, 1): 40.0, None: 50.0}


def test_partition_routing(tables):
    _, sales_df = tables
    got = {r.transaction_id: r.p for r in
           sales_df.select("transaction_id", month_partition("purchase_date").alias("p")).collect()}
    assert got == {1: "2020-01", 2: "2020-01", 3: "2020-02", 4: "2020-03", 5: "2020-05",
                   6: "extra", 7: "extra"}


GOLDEN = [
    ("2020-01-01", "66629.37", 66629.370000000000), ("2020-02-01", "63508.51", 65068.940000000000),
    ("2020-03-01", "67389.94", 65842.606666666667), ("2020-04-01", "66577.54", 65825.330000000000),
    ("2020-05-01", "61008.68", 64992.053333333333), ("2020-06-01", "61385.08", 62990.433333333333),
    ("2020-07-01", "58796.12", 60396.626666666667), ("2020-08-01", "75607.55", 65262.916666666667),
    ("2020-09-01", "68926.70", 67776.790000000000), ("2020-10-01", "62962.35", 69165.533333333333),
    ("2020-11-01", "53932.43", 61940.493333333333), ("2020-12-01", "61259.22", 59384.666666666667),
    ("2021-01-01", "59144.99", 58112.213333333333), ("2021-02-01", "59166.92", 59857.043333333333),
    ("2021-03-01", "67257.27", 61856.393333333333), ("2021-04-01", "56727.46", 61050.550000000000),
    ("2021-05-01", "82639.73", 68874.820000000000), ("2021-06-01", "56434.78", 65267.323333333333),
]


def test_published_moving_average(spark):
    monthly = spark.createDataFrame(
        [(D.fromisoformat(m), Decimal(t)) for m, t, _ in GOLDEN],
        "month_of_transaction date, total_sales decimal(31,2)")
    got = {r.month_of_transaction: r.three_month_moving_avg
           for r in sales.three_row_moving_average(monthly).collect()}
    for m, _, avg in GOLDEN:
        assert abs(got[D.fromisoformat(m)] - avg) < 1e-8


def test_hot_product_is_aggregated_before_the_join(spark):
    # Made-up skewed sales: a third of all rows name one product.
    rows = spark.range(0, 30000).select(
        F.col("id").alias("transaction_id"), (F.col("id") % 97).alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit(17)).otherwise(F.col("id") % 500 + 1).alias("product_id"),
        F.date_add(F.lit(D(2021, 1, 1)), (F.col("id") % 700).cast("int")).alias("purchase_date"),
        (F.col("id") % 11 + 1).cast("int").alias("quantity_purchased"))
    products = spark.range(1, 501).select(
        F.col("id").alias("product_id"), F.lit("p").alias("product_name"),
        (F.col("id") / 10).cast("decimal(10,2)").alias("price"), F.lit("Books").alias("category"))
    out = sales.monthly_sales(rows, products)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "ArrowEvalPython" not in plan
    want = (rows.join(products, "product_id")
            .groupBy(F.trunc("purchase_date", "month").alias("m"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price") * F.col("quantity_purchased")).alias("s")))
    assert sorted((r.m, r.n, r.s) for r in want.collect()) == sorted(tuple(r) for r in out.collect())


def test_star_join_spreads_hot_and_null_keys(spark):
    # Made-up skewed sales: product 17 in a third of the rows, some rows without keys.
    from ledgerlens.operators.sales import hot_keys, join_spreading_keys, row_salt
    sales_df = spark.range(0, 3000).select(
        F.col("id").alias("transaction_id"),
        F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.col("id") % 40).alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit(17)).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.col("id") % 200).alias("product_id"))
    products = spark.range(0, 150).select(F.col("id").alias("product_id"),
                                          (F.col("id") * 2).alias("price"))
    hot = hot_keys(sales_df, "product_id", "customer_id", rows_per_task=100)
    assert {key: [tuple(r) for r in found.collect()] for key, found in hot.items()} == {"product_id": [(17, 11)]}
    cols = ["transaction_id", "customer_id", "product_id", "price"]
    for how in ("left", "inner"):
        want = sales_df.join(products, "product_id", how)
        for spread in (hot["product_id"], None):
            got = join_spreading_keys(sales_df, products, "product_id", how, spread)
            assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
                sorted(map(tuple, want.select(cols).collect()), key=repr)
    # A task that runs again may see its rows in another order; their salts stay the same.
    salts = lambda df: sorted(map(tuple, df.select("transaction_id", row_salt(df)).collect()))
    assert salts(sales_df) == salts(sales_df.orderBy(F.desc("transaction_id")).repartition(3))


def test_star_join_looks_for_hot_keys_before_joining(spark, small_dir, monkeypatch):
    from ledgerlens.plans import sales_reports
    searched, search = [], sales.hot_keys
    monkeypatch.setattr(sales, "hot_keys", lambda df, *keys: searched.append(df) or search(df, *keys, rows_per_task=50))
    joined = sales_reports.sales_star_join(spark, small_dir)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert len(searched) == 1 and "Join" not in plan(searched[0])
    assert plan(joined).count("shipping_details") <= 1
    monkeypatch.undo()
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, sales_reports.sales_star_join(spark, small_dir).collect()))


def test_orphan_checks_spread_over_more_tasks_as_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 1000, raising=False)
    shipped = spark.range(30_000).selectExpr("if(id % 3 = 0, 50000, id) as sale")  # a third holds one key
    sold = spark.range(29_999).union(spark.range(50)).withColumnRenamed("id", "transaction_id")
    orphans = quality.orphan_keys(shipped, "sale", sold, "transaction_id")
    assert rows_of(orphans) == [(29_999, 1), (50_000, 10_000)]
    assert orphans.rdd.getNumPartitions() >= 60
