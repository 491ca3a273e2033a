"""Sales reports over the star schema: priced sales, monthly totals, moving averages and splits.

Plan shape. The fact table is the only large input. Every report that only needs a product's
price first aggregates the fact table per (month, product_id) -- a map-side partial aggregate,
so a product present in a third of all rows shrinks to one row per month before any shuffle --
and only then joins the product dimension. Spark broadcasts the dimension when its measured size
is below ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at runtime by adaptive execution)
and falls back to a sort-merge join otherwise, so no broadcast is forced on data of unknown size.
Money stays in exact decimals until a report asks for a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.stats import quantiles_from_counts, value_counts
from ledgerlens.session import checkpointed


def month_start(date_col: Column | str) -> Column:
    """First day of the month of a date; null for a null date."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "month")


def one_row_per_customer(customers: DataFrame) -> DataFrame:
    """Collapse re-exported customers to one row per id: the smallest (name, e-mail, country),
    nulls first. A partial aggregate, so a repeated id costs no more than its copies."""
    smallest = F.min(F.struct("customer_name", "email_address", "country")).alias("c")
    return (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(smallest)
            .select("customer_id", "c.customer_name", "c.email_address", "c.country"))


def sales_with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale row priced from its product (inner join on product_id); repeats kept.

    ``amount`` is the exact ``price * quantity_purchased`` (decimal(21,2)), null when either
    is null.
    """
    s = sales.select("transaction_id", "customer_id", "product_id", "purchase_date",
                     "quantity_purchased")
    p = products.select("product_id", "price", "category")
    hot = hot_keys(sales, "product_id").get("product_id")
    return (join_spreading_keys(s, p, "product_id", "inner", hot)
            .select("transaction_id", "customer_id", "product_id", "purchase_date",
                    "quantity_purchased", "price", "category",
                    (F.col("price") * F.col("quantity_purchased")).alias("amount")))


def _monthly_product_totals(sales: DataFrame) -> DataFrame:
    """Per (month, product_id): row count and summed quantity (nulls ignored)."""
    return (sales.where(F.col("product_id").isNotNull())
            .groupBy(month_start("purchase_date").alias("month_of_transaction"), "product_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("quantity_purchased").alias("quantity")))


def _priced_monthly(sales: DataFrame, products: DataFrame, *dims: str) -> DataFrame:
    totals = _monthly_product_totals(sales)
    p = products.select("product_id", "price", *dims)
    # price * summed quantity equals the sum of price * quantity over the rows, exactly.
    return totals.join(p, "product_id", "inner").withColumn(
        "amount", F.col("price") * F.col("quantity"))


def _finish(grouped: DataFrame) -> DataFrame:
    return grouped.agg(
        F.sum("rows").cast("bigint").alias("total_transactions"),
        F.sum("amount").cast("decimal(31,2)").alias("total_sales_amount"))


def monthly_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per purchase month: joined sale rows and the exact sum of price * quantity.

    Months are ascending with the null month (null purchase_date) last. The result holds one
    row per calendar month, so it is sorted in a single partition (no range sampling job).
    """
    out = _finish(_priced_monthly(sales, products).groupBy("month_of_transaction"))
    return out.repartition(1).sortWithinPartitions(F.col("month_of_transaction").asc_nulls_last())


def monthly_sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly totals split by the product's category exactly as stored."""
    priced = _priced_monthly(sales, products, "category")
    return _finish(priced.groupBy("month_of_transaction", "category")).select(
        "month_of_transaction", "category", "total_transactions", "total_sales_amount")


def monthly_sales_by_country(sales: DataFrame, products: DataFrame,
                             customers: DataFrame) -> DataFrame:
    """Monthly totals split by the buyer's country (customers collapsed to one row per id).

    The fact rows are priced and reduced to one row per (month, customer) before they meet the
    customer dimension, so the customer join moves aggregated rows only.
    """
    sold = sales.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "product_id", "quantity_purchased",
        month_start("purchase_date").alias("month_of_transaction"))
    hot = hot_keys(sales, "product_id").get("product_id")
    per_customer = (join_spreading_keys(sold, products.select("product_id", "price"), "product_id", "inner", hot)
                    .groupBy("month_of_transaction", "customer_id")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.sum(F.col("price") * F.col("quantity_purchased")).alias("amount")))
    customers_one = one_row_per_customer(customers).select("customer_id", "country")
    joined = per_customer.join(customers_one, "customer_id", "inner")
    return _finish(joined.groupBy("month_of_transaction", "country")).select(
        "month_of_transaction", "country", "total_transactions", "total_sales_amount")


def _window_mean(window) -> Column:
    total = F.sum("total_sales").over(window)
    n = F.count("total_sales").over(window)
    return F.when(n > 0, total.cast("double") / n)


def three_row_moving_average(monthly: DataFrame, value: str = "total_sales",
                             order: str = "month_of_transaction") -> DataFrame:
    """Mean of ``value`` over this row and the two before it, months ascending, null month last.

    The frame counts rows, so a month without sales is skipped rather than taken as zero.
    The monthly series has one row per month, so the single window partition stays small.
    """
    w = Window.orderBy(F.col(order).asc_nulls_last()).rowsBetween(-2, 0)
    return monthly.withColumn("three_month_moving_avg", _window_mean(w))


def monthly_sales_moving_avg(sales: DataFrame, products: DataFrame) -> DataFrame:
    monthly = monthly_sales(sales, products).select(
        "month_of_transaction", F.col("total_sales_amount").alias("total_sales"))
    return three_row_moving_average(monthly).orderBy(F.col("month_of_transaction").asc_nulls_last())


def calendar_moving_average(monthly: DataFrame, months: int = 3,
                            order: str = "month_of_transaction") -> DataFrame:
    """Mean of ``total_sales`` over the current and previous ``months - 1`` calendar months
    that have a row; the null month averages only itself."""
    index = F.year(order) * 12 + F.month(order)
    w = (Window.partitionBy(F.col(order).isNull()).orderBy(index)
         .rangeBetween(-(months - 1), 0))
    return monthly.withColumn("calendar_moving_avg", _window_mean(w))


def moving_avg_calendar_months(sales: DataFrame, products: DataFrame) -> DataFrame:
    monthly = monthly_sales(sales, products).select(
        "month_of_transaction", F.col("total_sales_amount").alias("total_sales"))
    return calendar_moving_average(monthly)


#: Rows of one key that one task should hold; more are dealt over several.
ROWS_PER_TASK = 2_000_000
#: Hot keys up to this number are broadcast (a few MB); more are joined like any table.
BROADCAST_KEYS = 100_000


def hot_keys(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> dict[str, DataFrame]:
    """For each of the columns ``keys`` that has any: its non-null values with more than
    ``rows_per_task`` rows in ``df``, and in ``_parts`` the number of tasks their rows need.

    All columns are counted in one pass. A table with fewer rows than that, which stored tables tell
    from their metadata, is not read at all.
    """
    if df.count() <= rows_per_task:
        return {}
    values = F.explode(F.array(*(F.struct(F.lit(i).alias("column"), F.col(key).cast("bigint").alias("key"))
                                 for i, key in enumerate(keys)))).alias("v")
    hot = checkpointed(df.select(values).select("v.*").where("key is not null").groupBy("column", "key")
                       .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows_per_task)
                       .select("column", "key", F.ceil(F.col("n") / rows_per_task).alias("_parts")))
    found = {row["column"] for row in hot.select("column").distinct().collect()}
    return {keys[i]: hot.where(F.col("column") == i).select(F.col("key").alias(keys[i]), "_parts") for i in found}


def row_salt(df: DataFrame) -> Column:
    """A hash of all values of a row: the same wherever and whenever the row is computed, so a
    task that runs again deals its rows as before."""
    return F.xxhash64(*df.columns)


def join_spreading_keys(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                        hot: DataFrame | None = None) -> DataFrame:
    """``left`` joined to ``right`` on ``key``, without gathering a hot key in one task.

    ``hot`` lists the keys with very many rows, as :func:`hot_keys` gives them. Both sides join on
    (key, salt). Left rows of a hot key get a salt below the number of tasks they need, and the right
    rows of that key are repeated for each salt; other keys have salt 0. Left rows without a key match
    nothing and are dealt by their row hash. ``how`` is 'inner' or 'left'.
    """
    if how == "inner":
        left = left.where(F.col(key).isNotNull())
    if hot is not None:
        hot = F.broadcast(hot) if hot.count() <= BROADCAST_KEYS else hot
        salt = F.pmod(row_salt(left), F.coalesce("_parts", F.lit(1)))
        salted = left.join(hot, key, "left").withColumn("_salt", F.when(
            F.col(key).isNull(), row_salt(left)).otherwise(salt)).drop("_parts")
        repeated = right.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(
            F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    else:
        salted = left.withColumn("_salt", F.when(F.col(key).isNull(), row_salt(left)).otherwise(0))
        repeated = right.withColumn("_salt", F.lit(0).cast("bigint"))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")


def sales_star_join(sales: DataFrame, products: DataFrame, customers: DataFrame,
                    shipping: DataFrame) -> DataFrame:
    """Every sale row (repeats kept) left-joined to its product, its customer (one row per id)
    and its shipments (a sale shipped twice gives two rows). Sale rows without a product or
    customer key, and rows of a product or customer with more sales than one task should hold,
    are dealt over many tasks."""
    s = sales.select("transaction_id", "purchase_date", "quantity_purchased", "product_id",
                     "customer_id")
    ship = shipping.select("transaction_id", "shipping_date", "city",
                           F.col("country").alias("shipping_country"))
    cust = one_row_per_customer(customers).select(
        "customer_id", F.col("country").alias("customer_country"))
    prod = products.select("product_id", "price")
    joined = s.join(ship, "transaction_id", "left")
    hot = hot_keys(sales, "product_id", "customer_id")  # before any join, which would run again for it
    joined = join_spreading_keys(joined, prod, "product_id", hot=hot.get("product_id"))
    joined = join_spreading_keys(joined, cust, "customer_id", hot=hot.get("customer_id"))
    return joined.select("transaction_id", "purchase_date", "quantity_purchased", "product_id",
                         "customer_id", "price", "customer_country", "shipping_date", "city",
                         "shipping_country")


def shipping_delay_summary(sales: DataFrame, shipping: DataFrame) -> DataFrame:
    """Per purchase month: sale/shipment pairs, dated pairs, delay range and mean, early pairs.

    Both sides are first reduced to (transaction_id, date, copies), so a transaction held by
    very many rows is paired per distinct date, never per row pair; pair counts are products of
    the copy counts.
    """
    s = (sales.groupBy("transaction_id", "purchase_date")
         .agg(F.count(F.lit(1)).alias("sale_rows")))
    h = (shipping.groupBy("transaction_id", "shipping_date")
         .agg(F.count(F.lit(1)).alias("ship_rows")))
    pairs = s.join(h, "transaction_id", "inner").select(
        month_start("purchase_date").alias("purchase_month"),
        (F.col("sale_rows") * F.col("ship_rows")).alias("w"),
        F.datediff("shipping_date", "purchase_date").alias("delay"))
    dated_w = F.when(F.col("delay").isNotNull(), F.col("w"))
    out = pairs.groupBy("purchase_month").agg(
        F.sum("w").cast("bigint").alias("pairs"),
        F.coalesce(F.sum(dated_w), F.lit(0)).cast("bigint").alias("dated_pairs"),
        F.min("delay").cast("int").alias("min_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.sum(F.col("delay").cast("long") * F.col("w")).alias("delay_sum"),
        F.coalesce(F.sum(F.when(F.col("delay") < 0, F.col("w"))), F.lit(0))
        .cast("bigint").alias("early_pairs"))
    return out.select(
        "purchase_month", "pairs", "dated_pairs", "min_delay", "max_delay",
        F.when(F.col("dated_pairs") > 0, F.col("delay_sum").cast("double") / F.col("dated_pairs"))
        .alias("avg_delay"),
        "early_pairs")


def unshipped_transactions(sales: DataFrame, shipping: DataFrame) -> DataFrame:
    """Distinct sale ids that no shipping row names, with the number of sale rows per id."""
    per_id = sales.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("sale_rows"))
    shipped = shipping.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    return per_id.join(shipped, "transaction_id", "left_anti")


# DuckDB statements over the raw tables (registered as views under their names) that state
# what the reports above return; the test suite compares both.
MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS month_of_transaction,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(p.price * s.quantity_purchased) AS DECIMAL(31,2)) AS total_sales_amount
FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

MONTHLY_SALES_MOVING_AVG_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS month_of_transaction,
         CAST(sum(p.price * s.quantity_purchased) AS DECIMAL(31,2)) AS total_sales
  FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
  GROUP BY 1)
SELECT month_of_transaction, total_sales,
       CAST(avg(total_sales) OVER (ORDER BY month_of_transaction NULLS LAST
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS three_month_moving_avg
FROM m
"""

MOVING_AVG_CALENDAR_MONTHS_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS month_of_transaction,
         CAST(sum(p.price * s.quantity_purchased) AS DECIMAL(31,2)) AS total_sales
  FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
  GROUP BY 1)
SELECT a.month_of_transaction, a.total_sales,
       CAST(avg(b.total_sales) AS DOUBLE) AS calendar_moving_avg
FROM m a JOIN m b
  ON (a.month_of_transaction IS NULL AND b.month_of_transaction IS NULL)
  OR (b.month_of_transaction BETWEEN a.month_of_transaction - INTERVAL 2 MONTH
                                 AND a.month_of_transaction)
GROUP BY a.month_of_transaction, a.total_sales
"""

MONTHLY_SALES_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS month_of_transaction,
       p.category,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(p.price * s.quantity_purchased) AS DECIMAL(31,2)) AS total_sales_amount
FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2
"""

MONTHLY_SALES_BY_COUNTRY_SQL = """
WITH c AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS FIRST,
           email_address NULLS FIRST, country NULLS FIRST) AS rn
    FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS month_of_transaction,
       c.country,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(p.price * s.quantity_purchased) AS DECIMAL(31,2)) AS total_sales_amount
FROM sales_transactions s
JOIN products p ON s.product_id = p.product_id
JOIN c ON s.customer_id = c.customer_id
GROUP BY 1, 2
"""

SALES_WITH_PRODUCTS_SQL = """
SELECT s.transaction_id, s.customer_id, s.product_id, s.purchase_date, s.quantity_purchased,
       p.price, p.category,
       CAST(p.price * s.quantity_purchased AS DECIMAL(21,2)) AS amount
FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
"""

SALES_STAR_JOIN_SQL = """
WITH c AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS FIRST,
           email_address NULLS FIRST, country NULLS FIRST) AS rn
    FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT s.transaction_id, s.purchase_date, s.quantity_purchased, s.product_id, s.customer_id,
       p.price, c.country AS customer_country, h.shipping_date, h.city,
       h.country AS shipping_country
FROM sales_transactions s
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN c ON s.customer_id = c.customer_id
LEFT JOIN shipping_details h ON s.transaction_id = h.transaction_id
"""

SHIPPING_DELAY_SUMMARY_SQL = """
WITH pairs AS (
  SELECT CAST(date_trunc('month', s.purchase_date) AS DATE) AS purchase_month,
         h.shipping_date - s.purchase_date AS delay
  FROM sales_transactions s JOIN shipping_details h ON s.transaction_id = h.transaction_id)
SELECT purchase_month,
       CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(delay) AS BIGINT) AS dated_pairs,
       CAST(min(delay) AS INTEGER) AS min_delay,
       CAST(max(delay) AS INTEGER) AS max_delay,
       CAST(avg(delay) AS DOUBLE) AS avg_delay,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS early_pairs
FROM pairs GROUP BY 1
"""

UNSHIPPED_TRANSACTIONS_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS sale_rows
FROM sales_transactions s
WHERE NOT EXISTS (SELECT 1 FROM shipping_details h WHERE h.transaction_id = s.transaction_id)
GROUP BY transaction_id
"""


LATE_AFTER_DAYS = 10


def shipments_by_city_month(sales: DataFrame, shipping: DataFrame,
                            late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per city as stored and shipping month (null for a null shipping date): shipments, those
    with a known delay, the exact median delay (interpolated) and the share of late ones.

    The delay of a shipment is measured from the earliest purchase date among the sale rows of
    its transaction id (sales are first reduced to one row per id, a partial aggregate); it is
    unknown when either date is missing or no sale row exists. Late means more than
    ``late_after_days`` days.
    """
    purchased = sales.groupBy("transaction_id").agg(F.min("purchase_date").alias("purchase_date"))
    rows = (shipping.select("transaction_id", "city", "shipping_date")
            .join(purchased, "transaction_id", "left")
            .select(F.struct("city", month_start("shipping_date").alias("shipping_month"))
                    .alias("grp"),
                    F.datediff("shipping_date", "purchase_date").alias("delay")))
    per_delay = value_counts(rows, "grp", "delay")
    counts = per_delay.groupBy("grp").agg(
        F.sum("rows").alias("shipments"), F.sum("cnt").alias("dated"),
        F.sum(F.when(F.col("delay") > late_after_days, F.col("cnt")).otherwise(0)).alias("late"))
    median = quantiles_from_counts(per_delay, [0.5], "grp", "delay")
    out = counts.join(median.select("grp", F.col("quantile").alias("median_delay")), "grp", "left")
    return out.select(
        F.col("grp.city").alias("city"), F.col("grp.shipping_month").alias("shipping_month"),
        "shipments", "dated", "median_delay",
        F.when(F.col("dated") > 0, F.col("late") / F.col("dated")).alias("late_share"))
