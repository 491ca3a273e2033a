"""How many sales wait for their shipment, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shipping_backlog_by_day(sales: DataFrame, shipping: DataFrame) -> DataFrame:
    """For every calendar day the sales that came in, those shipped, and those waiting at its end.

    A sale opens on the earliest date of its rows and closes on the earliest date it was shipped, but
    never before it opened. Sales without a date and shipments of other sales do not count; a
    sale without a dated shipment stays open. Days run without a gap from the first opening
    to the last change.

    Both tables are reduced to one row for each sale in the same shuffle, then to one row a day. Only
    those days, which a calendar bounds, are put in order by one task.
    """
    dates = sales.select("transaction_id", F.col("purchase_date").alias("sold"), F.lit(None).cast("date").alias("shipped"))
    dates = dates.unionByName(shipping.select("transaction_id", F.lit(None).cast("date").alias("sold"),
                                              F.col("shipping_date").alias("shipped")))
    spans = (dates.where("transaction_id is not null and (sold is not null or shipped is not null)")
             .groupBy("transaction_id").agg(F.min("sold").alias("sold"), F.min("shipped").alias("shipped"))
             .where("sold is not null"))
    closes = F.when(F.col("shipped").isNotNull(), F.greatest("sold", "shipped"))
    changes = (spans.select(F.explode(F.array(F.struct(F.col("sold").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                                              F.struct(closes.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("change"))
               .select("change.*").where("day is not null")
               .groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    last = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day")
    # Each day fills the gap up to the next one with days on which nothing changed.
    calendar = (changes.withColumn("last", last).withColumn("filled", F.explode(F.sequence("day", "last")))
                .select(F.col("filled").alias("day"), *(F.when(F.col("filled") == F.col("day"), F.col(name)).otherwise(0).alias(name)
                                                        for name in ("opened", "closed"))))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.withColumn("waiting", F.sum(F.col("opened") - F.col("closed")).over(so_far))


SHIPPING_BACKLOG_BY_DAY_SQL = """
WITH opened AS (
    SELECT transaction_id, min(purchase_date) AS day FROM sales_transactions WHERE purchase_date IS NOT NULL GROUP BY 1),
closed AS (
    SELECT greatest(o.day, min(s.shipping_date)) AS day FROM opened o JOIN shipping_details s USING (transaction_id)
    WHERE s.shipping_date IS NOT NULL GROUP BY transaction_id, o.day),
days AS (
    SELECT CAST(unnest(generate_series(min(day), (SELECT max(day) FROM (SELECT day FROM opened UNION ALL SELECT day FROM closed)),
                                       INTERVAL 1 DAY)) AS DATE) AS day FROM opened),
counts AS (
    SELECT d.day, (SELECT count(*) FROM opened o WHERE o.day = d.day) AS opened,
           (SELECT count(*) FROM closed c WHERE c.day = d.day) AS closed FROM days d)
SELECT day, opened, closed, CAST(sum(opened - closed) OVER (ORDER BY day) AS BIGINT) AS waiting FROM counts
"""
