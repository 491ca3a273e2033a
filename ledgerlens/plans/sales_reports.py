"""Sales report jobs: each reads the raw tables under ``data_dir`` and returns one report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import backlog, baskets, customers, forecast, quality, sales
from ledgerlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(_t(spark, data_dir, "sales_transactions"),
                               _t(spark, data_dir, "products"))


def monthly_sales_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales_moving_avg(_t(spark, data_dir, "sales_transactions"),
                                          _t(spark, data_dir, "products"))


def moving_avg_calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.moving_avg_calendar_months(_t(spark, data_dir, "sales_transactions"),
                                            _t(spark, data_dir, "products"))


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales_by_category(_t(spark, data_dir, "sales_transactions"),
                                           _t(spark, data_dir, "products"))


def monthly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales_by_country(_t(spark, data_dir, "sales_transactions"),
                                          _t(spark, data_dir, "products"),
                                          _t(spark, data_dir, "customers"))


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_with_products(_t(spark, data_dir, "sales_transactions"),
                                     _t(spark, data_dir, "products"))


def sales_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_star_join(_t(spark, data_dir, "sales_transactions"),
                                 _t(spark, data_dir, "products"),
                                 _t(spark, data_dir, "customers"),
                                 _t(spark, data_dir, "shipping_details"))


def shipping_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.shipping_delay_summary(_t(spark, data_dir, "sales_transactions"),
                                        _t(spark, data_dir, "shipping_details"))


def unshipped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.unshipped_transactions(_t(spark, data_dir, "sales_transactions"),
                                        _t(spark, data_dir, "shipping_details"))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_orphans(_t(spark, data_dir, "sales_transactions"),
                                       _t(spark, data_dir, "products"),
                                       _t(spark, data_dir, "customers"),
                                       _t(spark, data_dir, "shipping_details"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(
        {name: _t(spark, data_dir, name)
         for name in ("customers", "products", "sales_transactions", "shipping_details")})


def repeated_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_rows_by_key(
        _t(spark, data_dir, "sales_transactions"), "transaction_id",
        ["customer_id", "product_id", "purchase_date", "quantity_purchased"])


def shipments_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.shipments_by_city_month(_t(spark, data_dir, "sales_transactions"),
                                         _t(spark, data_dir, "shipping_details"))


def shipping_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog.shipping_backlog_by_day(_t(spark, data_dir, "sales_transactions"),
                                           _t(spark, data_dir, "shipping_details"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_t(spark, data_dir, "sales_transactions"),
                                            _t(spark, data_dir, "products"))


def product_demand_forecast(spark: SparkSession, data_dir: str,
                            cutoff: dt.date = dt.date(2023, 10, 1)) -> DataFrame:
    return forecast.product_demand_forecast(_t(spark, data_dir, "sales_transactions"),
                                            _t(spark, data_dir, "products"), cutoff)


def customer_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_retention_by_cohort(_t(spark, data_dir, "sales_transactions"))


def customer_activity_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_activity_by_country_month(
        _t(spark, data_dir, "sales_transactions"), _t(spark, data_dir, "customers"),
        _t(spark, data_dir, "country_spellings"))
