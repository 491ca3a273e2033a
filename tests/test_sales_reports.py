import pytest

from conftest import assert_same_rows, duck_for
from ledgerlens.operators import backlog, baskets, customers, quality, sales
from ledgerlens.plans import sales_reports, warehouse_jobs

CASES = [
    (sales_reports.monthly_sales, sales.MONTHLY_SALES_SQL),
    (sales_reports.monthly_sales_moving_avg, sales.MONTHLY_SALES_MOVING_AVG_SQL),
    (sales_reports.moving_avg_calendar_months, sales.MOVING_AVG_CALENDAR_MONTHS_SQL),
    (sales_reports.monthly_sales_by_category, sales.MONTHLY_SALES_BY_CATEGORY_SQL),
    (sales_reports.monthly_sales_by_country, sales.MONTHLY_SALES_BY_COUNTRY_SQL),
    (sales_reports.sales_with_products, sales.SALES_WITH_PRODUCTS_SQL),
    (sales_reports.sales_star_join, sales.SALES_STAR_JOIN_SQL),
    (sales_reports.shipping_delay_summary, sales.SHIPPING_DELAY_SUMMARY_SQL),
    (sales_reports.unshipped_transactions, sales.UNSHIPPED_TRANSACTIONS_SQL),
    (sales_reports.foreign_key_orphans, quality.FOREIGN_KEY_ORPHANS_SQL),
    (sales_reports.repeated_sale_rows, quality.REPEATED_SALE_ROWS_SQL),
    (sales_reports.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (sales_reports.shipping_backlog_by_day, backlog.SHIPPING_BACKLOG_BY_DAY_SQL),
    (sales_reports.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sales_reports.customer_retention_by_cohort, customers.CUSTOMER_RETENTION_BY_COHORT_SQL),
    (sales_reports.customer_activity_by_country_month, customers.CUSTOMER_ACTIVITY_BY_COUNTRY_MONTH_SQL),
    (warehouse_jobs.customer_ratings, customers.CUSTOMER_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shipments_by_city_month(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con = duck_for(d)
    want = {(r[0], r[1]): r[2:] for r in con.sql("""
        WITH p AS (SELECT transaction_id, min(purchase_date) AS purchase_date
                   FROM sales_transactions GROUP BY 1),
             r AS (SELECT h.city, CAST(date_trunc('month', h.shipping_date) AS DATE) AS m,
                          h.shipping_date - p.purchase_date AS delay
                   FROM shipping_details h LEFT JOIN p USING (transaction_id))
        SELECT city, m, count(*), count(delay), quantile_cont(delay, 0.5),
               CASE WHEN count(delay) > 0
                    THEN count(*) FILTER (WHERE delay > 10) / count(delay) END
        FROM r GROUP BY 1, 2""").fetchall()}
    got = {(r.city, r.shipping_month): (r.shipments, r.dated, r.median_delay, r.late_share)
           for r in sales_reports.shipments_by_city_month(spark, d).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[:2] == w[:2], k
        assert (g[2] is None and w[2] is None) or abs(g[2] - w[2]) < 1e-9, (k, g, w)
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) < 1e-12, (k, g, w)
