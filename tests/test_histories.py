"""City histories against SQL, and loan shares against a plain count of every claim. Rows written here
are made up."""

import datetime as dt

import pytest

from conftest import assert_same_rows, duck_for, rows_of
from ledgerlens.operators import customers
from ledgerlens.operators.applications import parse_applications
from ledgerlens.plans import warehouse_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_history_equals_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(warehouse_jobs.customer_city_history(spark, data_dir), duck_for(data_dir), customers.CUSTOMER_CITY_HISTORY_SQL)


def test_a_customer_returns_to_an_earlier_city(spark):
    day = lambda n: dt.date(2024, 1, n)
    sales = spark.createDataFrame([(t, 7) for t in (1, 1, 2, 3, 4, 5, 6)] + [(1, 8), (9, None)], "transaction_id long, customer_id long")
    shipments = spark.createDataFrame(
        [(1, day(1), " Oslo "), (2, day(4), "OSLO"), (3, day(6), "bern"), (4, day(6), "Rome"), (4, day(6), "Graz"), (5, day(9), "oslo"),
         (5, None, "Riga"), (6, day(12), "  "), (6, day(13), None), (9, day(1), "Kyiv")], "transaction_id long, shipping_date date, city string")
    assert rows_of(customers.customer_city_history(sales, shipments)) == [
        (7, "OSLO", day(1), day(5)), (7, "OSLO", day(9), None), (7, "ROME", day(6), day(8)), (8, "OSLO", day(1), None)]
    assert customers.customer_city_history(sales.limit(0), shipments).count() == 0


def counted_shares(apps):
    ages = {}
    for a in apps:
        last = a.application_date and a.application_date.date()
        for c in a.contracts or []:
            if not last or not c.claim_date or c.claim_date > last or (c.contract_date and c.contract_date < c.claim_date):
                continue
            loan = c.contract_date is not None and c.contract_date <= last
            ages.setdefault(c.bank, []).append((((c.contract_date if loan else last) - c.claim_date).days, loan))
    out = []
    for bank, seen in ages.items():
        still_open = 1.0
        for age in sorted({a for a, loan in seen if loan}):
            at_risk, loans = sum(a >= age for a, _ in seen), seen.count((age, True))
            still_open *= 1 - loans / at_risk
            out.append((bank, age, at_risk, loans, round(1 - still_open, 6)))
    return out
