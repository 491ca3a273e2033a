"""Forecasts against what was sold, and baskets too large for one row. Sales written here are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import duck_for, rows_of
from ledgerlens.operators import baskets, forecast
from ledgerlens.sources import warehouse
from ledgerlens.plans import warehouse_jobs
from ledgerlens.sources.tables import read_table

CUTOFF = dt.date(2023, 10, 1)
SALES = "transaction_id long, customer_id long, product_id long, purchase_date date, quantity_purchased int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_the_last_three_months(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sales, products = (read_table(spark, data_dir, name) for name in ("sales_transactions", "products"))
    got = forecast.product_demand_forecast(sales, products, CUTOFF)
    assert got.where("forecast_units is null or forecast_units < 0").count() == 0
    units = {(p, m): u for p, m, u in duck_for(data_dir).sql("""
        SELECT product_id, CAST(date_trunc('month', purchase_date) AS DATE), coalesce(sum(quantity_purchased), 0)
        FROM sales_transactions GROUP BY 1, 2""").fetchall()}
    rows = got.collect()
    assert len(rows) == 3 * products.count() == len({(r.product_id, r.forecast_month) for r in rows})
    recent = lambda p: sum(units.get((p, dt.date(2023, m, 1)), 0) for m in (7, 8, 9)) / 3
    actual = [units.get((r.product_id, r.forecast_month), 0) for r in rows]
    error = sum(abs(r.forecast_units - a) for r, a in zip(rows, actual))
    assert error < 0.95 * sum(abs(recent(r.product_id) - a) for r, a in zip(rows, actual))
    before = forecast.product_demand_forecast(sales.where(F.col("purchase_date") < F.lit(CUTOFF)), products, CUTOFF)
    assert rows_of(before) == rows_of(got)


def test_forecast_of_steady_and_unsold_products(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 15) for m in range(9, 45)]
    sales = spark.createDataFrame([(i, 1, 7, day, 10) for i, day in enumerate(months)] + [(99, 1, 7, None, 500), (98, 1, None, months[0], 5)], SALES)
    products = spark.createDataFrame([(7,), (8,)], "product_id long")
    got = {(r.product_id, r.forecast_month.month): round(r.forecast_units, 6)
           for r in forecast.product_demand_forecast(sales, products, CUTOFF).collect()}
    assert got == {**{(7, m): 10 for m in (10, 11, 12)}, **{(8, m): 0 for m in (10, 11, 12)}}
    assert {r.forecast_units for r in forecast.product_demand_forecast(sales.limit(0), products, CUTOFF).collect()} == {0}


def test_baskets_of_any_size_give_the_same_pairs(spark):
    r = random.Random(6)
    rows = [(i, r.choice([1, 1, 1, 2, 3, 4, None]), r.randint(1, 60), None, None) for i in range(900)]
    sales = spark.createDataFrame(rows, SALES)
    products = spark.range(1, 55).withColumnRenamed("id", "product_id")
    whole = rows_of(baskets.products_bought_together(sales, products), 12)
    assert whole == rows_of(baskets.products_bought_together(sales, products, block=7), 12)
    assert len(whole) == 540 and baskets.products_bought_together(sales.limit(0), products).count() == 0


def rows_shuffled(plan) -> int:
    """Rows that all exchanges of a finished query wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return rows_shuffled(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return rows_shuffled(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(rows_shuffled(children.apply(i)) for i in range(children.size()))


def test_pairs_of_a_large_basket_are_not_shuffled(spark):
    sales = spark.range(1500).selectExpr("id as transaction_id", "7L as customer_id", "id as product_id")
    got = baskets.products_bought_together(sales, sales.select("product_id"))
    rows = got.collect()
    want = {(p, i + 1, q, 1, 1.0) for p in range(1500) for i, q in enumerate([q for q in range(11) if q != p][:10])}
    assert len(rows) == 15000 and {tuple(r) for r in rows} == want
    assert rows_shuffled(got._jdf.queryExecution().executedPlan()) < 200_000  # of 1.1 million pairs


@pytest.mark.parametrize("popular", [40, 10_000])
def test_best_partners_are_found_for_rare_and_popular_products(spark, monkeypatch, popular):
    monkeypatch.setattr(baskets, "POPULAR_BUYERS", popular)
    r = random.Random(9)
    bought = {(c, int(r.paretovariate(0.6)) % 90) for c in range(400) for _ in range(r.choice([1, 3, 12]))}
    buyers = {p: {c for c, q in bought if q == p} for _, p in bought}
    want = []
    for p in buyers:
        scored = sorted((-len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q]), q) for q in buyers if q != p and buyers[p] & buyers[q])
        want += [(p, i + 1, q, len(buyers[p] & buyers[q]), round(-s, 12)) for i, (s, q) in enumerate(scored[:10])]
    sales = spark.createDataFrame([(i, c, p, None, None) for i, (c, p) in enumerate(sorted(bought))], SALES)
    got = baskets.products_bought_together(sales, sales.select("product_id"))
    assert sorted(rows_of(got, 12)) == sorted(want)


def test_a_table_is_replaced_as_a_whole(spark):
    database = warehouse_jobs.new_warehouse(spark)
    warehouse.replace_table(spark.range(5), database, "numbers")
    earlier = spark.table(warehouse.qualified(database, "numbers"))
    warehouse.replace_table(earlier.where("id > 2"), database, "numbers")  # reads what it replaces
    assert rows_of(spark.table(warehouse.qualified(database, "numbers"))) == [(3,), (4,)]
    assert [t.name for t in spark.catalog.listTables(database)] == ["numbers"]
