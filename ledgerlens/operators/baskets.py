"""Products whose buyers overlap: an exact set-similarity join over customers' baskets.

Customers with large baskets have most of the pairs, so pairs are never shuffled. Products are dealt
over groups, and each basket goes once to every group that it has a product of. The group counts what
its products share with all others and passes on only the best partners. Products that very many
customers buy would bring a group nearly every basket, so their baskets are dealt over slices instead,
whose counts are summed.

Products are numbered from the least to the most bought. A number takes half the space of a key, and
the few numbers at which the count of buyers changes give it for every product.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.keys import assign_serial_keys
from ledgerlens.session import scratch_path

#: Products of one customer in one row.
BLOCK = 50_000
#: Groups of products, at least, and the pairs that one of them counts.
GROUPS, GROUP_PAIRS = 64, 400_000_000
#: Pairs counted together in memory.
STEP_PAIRS = 1 << 22
#: A product bought by more than this share of all customers, and by this many, has its baskets dealt over slices.
POPULAR, POPULAR_BUYERS = 0.25, 10_000


def _buyers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer and product once."""
    return (sales.where("customer_id is not null").select("customer_id", "product_id").distinct()
            .join(products.select("product_id").distinct(), "product_id", "left_semi"))


def _baskets(bought: DataFrame, block: int) -> DataFrame:
    """``left, right`` lists of products of one customer; ``right`` is null where a block meets itself."""
    sizes = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"), F.min("product").alias("one"),
                                              F.max("product").alias("other")).where("one < other")
    dealt = bought.join(sizes.select("customer_id", "blocks"), "customer_id").groupBy(
        "customer_id", "blocks", F.pmod(F.xxhash64("product"), "blocks").alias("block")).agg(
        F.collect_list("product").alias("products"))
    alone = dealt.select("customer_id", F.col("products").alias("left"), F.lit(None).cast("array<int>").alias("right"))
    # Every block goes to each other block of its customer.
    large = dealt.where("blocks > 1")
    met = (large.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).where("block <> other")
           .groupBy("customer_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
           .agg(F.collect_list("products").alias("both")).where("size(both) = 2")
           .select("customer_id", F.explode(F.array(F.struct(F.col("both")[0].alias("left"), F.col("both")[1].alias("right")),
                                                    F.struct(F.col("both")[1].alias("left"), F.col("both")[0].alias("right")))).alias("met")))
    return alone.unionByName(met.select("customer_id", "met.*"))


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and where each list starts and the last ends."""
    values = [chunk.flatten().to_numpy() for chunk in column.chunks]
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return (values[0] if len(values) == 1 else np.concatenate(values)), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts (1 each, if none are given)."""
    if counts is None:
        keys.sort()
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.diff(starts, append=len(keys)) if counts is None else np.add.reduceat(counts, starts)


def _count_partners(groups: int, popular: int, first: np.ndarray, buyers: np.ndarray, top: int) -> Callable[[pa.Table], pa.Table]:
    """Counts the pairs of one group of products, or those of popular products in one slice of the baskets.

    Products from number ``first[i]`` on have ``buyers[i]`` buyers. A group knows all buyers of its
    products, so it returns only partners that can be among the ``top`` best; a slice returns all.
    """
    def best(one: int, others: np.ndarray, shared: np.ndarray) -> np.ndarray:
        if len(others) <= top:
            return np.arange(len(others))
        n = buyers[np.searchsorted(first, others, "right") - 1]
        similarity = shared / (buyers[np.searchsorted(first, one, "right") - 1] + n - shared)
        least = np.partition(similarity, len(others) - top)[len(others) - top]
        # Among partners as similar and as often bought, numbers follow the keys, so the first ones win.
        ties = np.flatnonzero(similarity == least)
        rank = np.arange(len(ties)) - np.searchsorted(n[ties], n[ties])
        return np.concatenate([np.flatnonzero(similarity > least), ties[rank < top]])

    def run(table: pa.Table) -> pa.Table:
        group = table.column("group")[0].as_py()
        products, starts = _lists(table.column("left"))
        others, other_starts = _lists(table.column("right"))
        alone = table.column("right").is_null().to_numpy()
        begin = np.where(alone, starts[:-1], len(products) + other_starts[:-1])
        size = np.where(alone, np.diff(starts), np.diff(other_starts))
        partners = np.concatenate([products, others]) if len(others) else products
        own = np.concatenate([at + np.flatnonzero(part >= popular if group >= groups else (part < popular) & (part % groups == group))
                              for at in range(0, len(products), STEP_PAIRS) for part in [products[at:at + STEP_PAIRS]]])
        own = own[np.argsort(products[own], kind="stable")]
        row = np.searchsorted(starts, own, "right") - 1
        own = products[own].astype(np.int64)
        pairs = np.concatenate([[0], np.cumsum(size[row])])
        out, keys, counts, at = [], np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while at < len(own):
            end = max(at + 1, int(np.searchsorted(pairs, pairs[at] + STEP_PAIRS, "right")) - 1)
            sizes = size[row[at:end]]
            where = np.repeat(begin[row[at:end]] - (pairs[at:end] - pairs[at]), sizes) + np.arange(pairs[end] - pairs[at])
            found, n = _summed(np.repeat(own[at:end] << 32, sizes) | partners[where])
            if len(keys):
                found, n = _summed(np.concatenate([keys, found]), np.concatenate([counts, n]))
            # The last product may go on in the next step.
            done = len(found) if end == len(own) else int(np.searchsorted(found, own[end] << 32))
            keys, counts, found, n = found[done:], n[done:], found[:done], n[:done]
            one, other = found >> 32, found & 0xFFFFFFFF
            real = one != other
            one, other, n = one[real], other[real], n[real]
            if group < groups and len(one):
                cuts = np.flatnonzero(np.concatenate([[True], one[1:] != one[:-1], [True]]))
                kept = np.concatenate([a + best(one[a], other[a:b], n[a:b]) for a, b in zip(cuts, cuts[1:])])
                one, other, n = one[kept], other[kept], n[kept]
            out.append(pa.table({"one": one.astype(np.int32), "other": other.astype(np.int32), "shared_buyers": n.astype(np.int64)}))
            at = end
        return pa.concat_tables(out)
    return run


def products_bought_together(sales: DataFrame, products: DataFrame, top: int = 10, block: int = BLOCK) -> DataFrame:
    """For each product the ``top`` others whose buyers overlap most with its own.

    ``shared_buyers`` counts the customers who bought both, and ``similarity`` divides them by those who
    bought at least one. Ties go to the smaller ``other_product_id``. Sales without a customer, and
    products that ``products`` does not list, are left out; repeated sales change nothing. Products
    that share no buyer are never paired.
    """
    spark = sales.sparkSession
    path, numbers_path = scratch_path(spark, "buyers"), scratch_path(spark, "products")
    _buyers(sales, products).write.parquet(path)
    bought = spark.read.parquet(path)
    ordered = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "product_id")
    assign_serial_keys(ordered, "product", -1).withColumn("product", F.col("product").cast("int")).write.parquet(numbers_path)
    numbers = spark.read.parquet(numbers_path)
    levels = numbers.groupBy("n").agg(F.min("product").alias("first")).orderBy("n").collect()
    first, buyers = np.array([x.first for x in levels], np.int64), np.array([x.n for x in levels], np.int64)
    customers, pairs = (bought.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
                        .agg(F.count(F.lit(1)), F.sum(F.col("n") * F.col("n"))).first())
    groups = max(GROUPS, math.ceil((pairs or 0) / GROUP_PAIRS))
    often = np.flatnonzero(buyers > max(POPULAR * customers, POPULAR_BUYERS))
    popular = int(first[often[0]]) if len(often) else 2**31 - 1

    slice_of = groups + F.pmod(F.hash("customer_id"), F.lit(groups // 4))
    shared = (_baskets(bought.join(numbers, "product_id").select("customer_id", "product"), block)
              .withColumn("slice", slice_of)
              .select(F.explode(F.array_distinct(F.transform("left", lambda x: F.when(x >= popular, F.col("slice")).otherwise(x % groups))))
                      .alias("group"), "left", "right")
              .groupBy("group").applyInArrow(_count_partners(groups, popular, first, buyers, top), "one int, other int, shared_buyers bigint")
              .groupBy("one", "other").agg(F.sum("shared_buyers").alias("shared_buyers")))
    one, other = (numbers.select(F.col("product").alias(name), F.col("product_id").alias(key), F.col("n").alias(f"n_{name}"))
                  for name, key in (("one", "product_id"), ("other", "other_product_id")))
    scored = shared.join(one, "one").join(other, "other").withColumn(
        "similarity", F.col("shared_buyers") / (F.col("n_one") + F.col("n_other") - F.col("shared_buyers")))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other_product_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("product_id", "rank", "other_product_id", "shared_buyers", "similarity"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM sales_transactions
    WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY 1, 2),
scored AS (
    SELECT p.*, shared_buyers / CAST(a.n + b.n - shared_buyers AS DOUBLE) AS similarity
    FROM pairs p JOIN buyers a ON a.product_id = p.product_id JOIN buyers b ON b.product_id = p.other_product_id)
SELECT product_id, CAST(row_number() OVER best AS INT) AS rank, other_product_id, shared_buyers, similarity
FROM scored
WINDOW best AS (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)
QUALIFY row_number() OVER best <= 10
"""
