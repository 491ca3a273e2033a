import collections
import re

from ledgerlens.operators import generate
from ledgerlens.plans import generator_jobs
from ledgerlens.sources.tables import read_table


def test_generators_follow_their_rules(spark):
    c = generate.gen_customers(spark, 300, seed=7).collect()
    assert [r.customer_id for r in sorted(c)] == list(range(1, 301))
    for r in c:
        assert r.customer_name == f"Customer {r.customer_id}"
        assert re.fullmatch(r"[0-9a-f]{32}@example\.com", r.email_address)
        assert r.country == ("USA", "Canada", "Mexico")[r.customer_id % 3]
    p = generate.gen_products(spark, 200, seed=7).collect()
    assert all(0 <= r.price <= 100 and r.category == generate.CATEGORIES[r.product_id % 4] for r in p)
    s = generate.gen_sales_transactions(spark, 5000, seed=7).collect()
    assert {r.quantity_purchased for r in s} == set(range(1, 12))
    assert min(r.purchase_date for r in s).isoformat() >= "2020-01-01"
    assert max(r.purchase_date for r in s).isoformat() <= "2023-12-30"
    assert all(1 <= r.customer_id <= 5000 and 1 <= r.product_id <= 500 for r in s)
    ends = collections.Counter(r.quantity_purchased for r in s)
    assert ends[1] < ends[6] and ends[11] < ends[6]


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    a = generate.gen_sales_transactions(spark, 2000, seed=3).collect()
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    b = generate.gen_sales_transactions(spark, 2000, seed=3).repartition(7).collect()
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert sorted(a) == sorted(b)
    c = generate.gen_customers(spark, 50, seed=4).collect()
    d = generate.gen_customers(spark, 50, seed=5).collect()
    assert {r.email_address for r in c}.isdisjoint({r.email_address for r in d})


def test_shipping_generator(spark, sf_dir):
    sales = read_table(spark, sf_dir, "sales_transactions")
    ship = generate.gen_shipping_details(sales, seed=1).collect()
    ids = {r.transaction_id for r in sales.select("transaction_id").collect()}
    assert len(ship) == len(ids) and {r.transaction_id for r in ship} == ids
    first = {}
    for r in sorted(sales.collect(), key=lambda r: (r.transaction_id, tuple((x is not None, x) for x in r[1:]))):
        first.setdefault(r.transaction_id, r.purchase_date)
    for r in ship:
        pd = first[r.transaction_id]
        if pd is None:
            assert r.shipping_date is None
        else:
            assert 0 <= (r.shipping_date - pd).days <= 10
    cities = collections.Counter(r.city for r in ship)
    n = len(ship)
    assert abs(cities["CityA"] / n - 1 / 6) < 0.02 and abs(cities["CityB"] / n - 5 / 18) < 0.02


def test_populate_warehouse(spark, small_dir):
    out = {r.table_name: r.row_count for r in generator_jobs.populate_sales_warehouse(spark, small_dir).collect()}
    n_sales = read_table(spark, small_dir, "sales_transactions").count()
    assert out["sales_transactions"] == n_sales == out["shipping_details"]
    assert out["customers"] == read_table(spark, small_dir, "customers").count()
