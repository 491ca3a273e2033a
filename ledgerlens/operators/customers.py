"""Customers over time: ratings by money spent, activity by country, and who comes back.

Sales are first counted for each customer (and month or product), so a customer or product with a large
share of all sales is a few rows before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sales import month_start, one_row_per_customer
from ledgerlens.operators.stats import rank_intervals, value_counts
from ledgerlens.session import checkpointed


def customer_retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each month since.

    Every customer becomes the set of months they bought in, which a calendar bounds, so one pass over
    the sales serves all cohorts. Sales without a customer or a date are left out. Months in which
    nobody of a cohort bought have no row.
    """
    month = F.year("purchase_date") * 12 + F.month("purchase_date") - 1
    months = (sales.where("customer_id is not null and purchase_date is not null")
              .groupBy("customer_id").agg(F.collect_set(month).alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    active = months.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    started = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.select(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
                         "months_since", started.alias("cohort_customers"), "active_customers")


def agreed_countries(spellings: DataFrame) -> DataFrame:
    """``spelling, agreed``: the newest entry of each spelling; ``agreed`` may be null."""
    return (spellings.where("spelling is not null").groupBy("spelling")
            .agg(F.max_by("country", "spelling_id").alias("agreed")))


def customer_activity_by_country_month(sales: DataFrame, customers: DataFrame, spellings: DataFrame) -> DataFrame:
    """Distinct buyers and sale rows for each purchase month and country.

    A customer's country is replaced by the name that the newest entry for its exact spelling gives;
    without one it stays as stored. Null months and null countries are groups of their own. Sales
    without a known customer are left out.
    """
    bought = (sales.where("customer_id is not null")
              .groupBy("customer_id", month_start("purchase_date").alias("month_of_transaction")).agg(F.count(F.lit(1)).alias("rows")))
    homes = (one_row_per_customer(customers).select("customer_id", F.col("country").alias("spelling"))
             .join(agreed_countries(spellings), "spelling", "left")
             .select("customer_id", F.coalesce("agreed", "spelling").alias("country")))
    return bought.join(homes, "customer_id").groupBy("month_of_transaction", "country").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("rows").alias("total_transactions"))


def customer_ratings(customers: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every customer with their purchase history and a rating from 1 to 5 by money spent.

    Sales of listed products count, repeated rows each. ``total_sales_amount`` sums price times
    quantity where both are known, and is null if they never are; then the rating is null too.
    Otherwise the rating tells in which fifth the customer is, by the share of customers who spent
    less, so equal amounts share a rating. Amounts are ranked in ranges, not by one task.
    """
    bought = (sales.where("customer_id is not null and product_id is not null").groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"),
        F.sum("quantity_purchased").alias("quantity")))
    spent = (bought.join(products.select("product_id", "price"), "product_id").groupBy("customer_id").agg(
        F.sum("rows").alias("total_transactions"), F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(31,2)").alias("total_sales_amount")))
    history = checkpointed(customers.select("customer_id").where("customer_id is not null").distinct()
                           .join(spent, "customer_id", "left"))
    ranks = value_counts(history.select(F.lit("amount").alias("column_name"), F.col("total_sales_amount").alias("value")))
    rated = ranks.agg(F.sum("cnt")).scalar()
    ratings = (rank_intervals(ranks, "column_name", "value").where("value is not null")
               .select(F.col("value").alias("total_sales_amount"), (1 + F.floor(5 * F.col("first_rank") / rated)).cast("int").alias("rating")))
    return history.join(ratings, "total_sales_amount", "left").select(
        "customer_id", F.coalesce("total_transactions", F.lit(0)).alias("total_transactions"), "first_purchase",
        "last_purchase", "total_sales_amount", "rating")


def customer_city_history(sales: DataFrame, shipments: DataFrame) -> DataFrame:
    """``customer_id, city, valid_from, valid_to``: the city each customer had goods sent to, over time.

    A period lasts from its first shipment to the day before the next city's, and the latest has no end.
    Cities are trimmed and upper-cased. Of several on one day, the one of the largest transaction holds.
    Shipments without a day, a city or a customer are ignored. Shipments are reduced to one city for each
    customer and day before they are put in order, so a calendar bounds what one customer holds.
    """
    city = F.upper(F.trim("city"))
    sent = (shipments.where("shipping_date is not null").where(city != "")
            .groupBy("transaction_id", "shipping_date").agg(F.max(city).alias("city")))
    buyers = sales.where("customer_id is not null").select("transaction_id", "customer_id").distinct()
    daily = (sent.join(buyers, "transaction_id").groupBy("customer_id", "shipping_date")
             .agg(F.max(F.struct("transaction_id", "city"))["city"].alias("city")))
    by_day = Window.partitionBy("customer_id").orderBy("shipping_date")
    moves = daily.withColumn("earlier", F.lag("city").over(by_day)).where("earlier is null or earlier <> city")
    return moves.select("customer_id", "city", F.col("shipping_date").alias("valid_from"),
                        F.date_sub(F.lead("shipping_date").over(by_day), 1).alias("valid_to"))


CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', purchase_date) AS month FROM sales_transactions
    WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY 1)
SELECT CAST(c.cohort AS DATE) AS cohort_month, CAST(date_diff('month', c.cohort, m.month) AS INT) AS months_since,
       any_value(s.n) AS cohort_customers, count(*) AS active_customers
FROM months m JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort GROUP BY 1, 2
"""

CUSTOMER_ACTIVITY_BY_COUNTRY_MONTH_SQL = """
WITH one AS (
    SELECT customer_id, country FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY customer_name NULLS FIRST, email_address NULLS FIRST, country NULLS FIRST) = 1),
agreed AS (
    SELECT spelling, country FROM country_spellings WHERE spelling IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY spelling_id DESC) = 1),
homes AS (SELECT customer_id, coalesce(a.country, one.country) AS country FROM one LEFT JOIN agreed a ON a.spelling = one.country)
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_of_transaction, country,
       count(DISTINCT customer_id) AS buyers, count(*) AS total_transactions
FROM sales_transactions JOIN homes USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_RATINGS_SQL = """
WITH history AS (
    SELECT c.customer_id, count(p.product_id) AS total_transactions,
           min(purchase_date) FILTER (p.product_id IS NOT NULL) AS first_purchase,
           max(purchase_date) FILTER (p.product_id IS NOT NULL) AS last_purchase,
           CAST(sum(price * quantity_purchased) AS DECIMAL(31, 2)) AS total_sales_amount
    FROM (SELECT DISTINCT customer_id FROM customers) c
    LEFT JOIN sales_transactions s USING (customer_id) LEFT JOIN products p USING (product_id) GROUP BY 1)
SELECT *, CASE WHEN total_sales_amount IS NOT NULL THEN CAST(1 + 5 * (
           rank() OVER (ORDER BY total_sales_amount NULLS LAST) - 1) // (SELECT count(total_sales_amount) FROM history) AS INT) END AS rating
FROM history
"""

CUSTOMER_CITY_HISTORY_SQL = """
WITH daily AS (
    SELECT customer_id, shipping_date, upper(trim(city, ' ')) AS city
    FROM shipping_details JOIN sales_transactions USING (transaction_id)
    WHERE customer_id IS NOT NULL AND shipping_date IS NOT NULL AND trim(city, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, shipping_date
                               ORDER BY transaction_id DESC, upper(trim(city, ' ')) DESC) = 1),
moves AS (
    SELECT * FROM daily
    QUALIFY city IS DISTINCT FROM lag(city) OVER (PARTITION BY customer_id ORDER BY shipping_date))
SELECT customer_id, city, shipping_date AS valid_from,
       CAST(lead(shipping_date) OVER (PARTITION BY customer_id ORDER BY shipping_date) - 1 AS DATE) AS valid_to
FROM moves
"""
