"""The sales warehouse as catalog tables: declaration, loads, retention and period reads.

Layout. Both fact tables are partitioned by ``month_partition`` -- 'yyyy-MM' for dates in the
declared range (default 2020-01 to 2023-12), 'extra' for null and out-of-range dates -- and
bucketed by ``transaction_id``; ``customers`` is bucketed by ``customer_id``. Bucketing with the
same count on both facts lets Spark join them on ``transaction_id`` without a shuffle; the
month partitions let readers of a period skip every other month.

Writes go through ``insertInto`` after the rows are aligned to the table by column name and
cast to its types; ``VARCHAR(n)`` limits are enforced by Spark on insert, so loads validate
lengths before writing. Before a bucketed write the rows are rebalanced into exactly the bucket
count on the bucket key, so a task normally writes one bucket (one file per month it holds),
and adaptive execution splits a bucket holding a hot key over several tasks.
Tables are replaced with SQL DDL (``DROP TABLE`` / ``CREATE TABLE``); partitions are removed
with ``ALTER TABLE ... DROP PARTITION``. No files are deleted directly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed, unique_name

from ledgerlens import schemas
from ledgerlens.operators import quality

RANGE_START = dt.date(2020, 1, 1)
RANGE_END = dt.date(2024, 1, 1)
EXTRA = "extra"
DEFAULT_BUCKETS = 8
#: Rows that one bucket of a table should hold.
ROWS_PER_BUCKET = 5_000_000
BUCKETED = {"sales_transactions": "transaction_id", "shipping_details": "transaction_id",
            "customers": "customer_id"}


def buckets_for(tables: Mapping[str, DataFrame], rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """A bucket count that grows with the largest of the bucketed ``tables``, a power of two and at
    least ``DEFAULT_BUCKETS``. Counting reads only the files' metadata. All tables of a load share
    it, so they join bucket by bucket."""
    rows = max((df.count() for name, df in tables.items() if name in BUCKETED), default=0)
    buckets = DEFAULT_BUCKETS
    while buckets * rows_per_bucket < rows:
        buckets *= 2
    return buckets


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def month_partition(date_col: Column | str, start: dt.date = RANGE_START,
                    end: dt.date = RANGE_END) -> Column:
    """'yyyy-MM' for a date in [start, end), else 'extra' (null dates included)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    inside = (d >= F.lit(start)) & (d < F.lit(end))
    return F.when(inside, F.date_format(d, "yyyy-MM")).otherwise(F.lit(EXTRA))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_ddl(database: str, table: str, buckets: int | None = DEFAULT_BUCKETS,
              text_limits: bool = True) -> str:
    """CREATE TABLE statement of a warehouse table. Without ``text_limits`` the text columns
    are plain STRING, for loads that must keep every raw row as it is; with ``buckets=None``
    the table is not bucketed (month partitions only)."""
    def sql_type(t: str) -> str:
        return "STRING" if (not text_limits and t.startswith("varchar")) else t.upper()
    cols = [f"`{c}` {sql_type(t)}{' NOT NULL' if nn else ''}"
            for c, t, nn in schemas.WAREHOUSE_COLUMNS[table]]
    layout = ""
    if table in schemas.MONTH_ROUTING_DATE:
        cols.append(f"`{schemas.PARTITION_COLUMN}` STRING")
        layout += f" PARTITIONED BY (`{schemas.PARTITION_COLUMN}`)"
    if table in BUCKETED and buckets:
        key = BUCKETED[table]
        layout += f" CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
    return (f"CREATE TABLE {qualified(database, table)} ({', '.join(cols)}) "
            f"USING parquet{layout}")


def create_warehouse_tables(spark: SparkSession, database: str,
                            buckets: int | None = DEFAULT_BUCKETS,
                            tables: Sequence[str] = tuple(schemas.WAREHOUSE_COLUMNS),
                            text_limits: bool = True) -> None:
    """Drop (if present) and create the warehouse tables, empty."""
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
        spark.sql(table_ddl(database, table, buckets, text_limits))


def declared_columns(spark: SparkSession, database: str | None = None) -> DataFrame:
    """One row per declared column: table_name, position, column_name, data_type, not_null.

    With ``database``, every declared column is checked against the created table first.
    """
    rows = [(t, i + 1, c, dtype, nn) for t, cols in schemas.WAREHOUSE_COLUMNS.items()
            for i, (c, dtype, nn) in enumerate(cols)]
    if database is not None:
        for table, cols in schemas.WAREHOUSE_COLUMNS.items():
            present = {c.name for c in spark.catalog.listColumns(qualified(database, table))}
            missing = [c for c, _, _ in cols if c not in present]
            if missing:
                raise RuntimeError(f"{database}.{table} lacks declared columns {missing}")
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "not_null boolean")


def align_to_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Columns of the table in table order, matched by name and cast to the table's types;
    the month partition column is derived from the routing date when ``df`` lacks it. A column
    that the table does not have is an error; columns that ``df`` lacks become null."""
    table_schema = df.sparkSession.table(qualified(database, table)).schema
    unknown = [c for c in df.columns if c not in table_schema.names]
    if unknown:
        raise ValueError(f"{database}.{table} has no columns {unknown}")
    cols = []
    for f in table_schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == schemas.PARTITION_COLUMN:
            cols.append(month_partition(schemas.MONTH_ROUTING_DATE[table]).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def insert_by_name(df: DataFrame, database: str, table: str, overwrite: bool = False,
                   buckets: int | None = None) -> None:
    """Append (or overwrite) rows into a warehouse table, matching columns by name."""
    spark = df.sparkSession
    target = qualified(database, table)
    aligned = align_to_table(df, database, table)
    n = buckets or _bucket_count(spark, database, table)
    if table in BUCKETED and n:
        # Hash rows into exactly the bucket count on the bucket key, so a task normally writes
        # one bucket; as a rebalance, adaptive execution splits a bucket that holds a hot key
        # over several tasks (several files for that bucket) instead of one straggler.
        aligned = aligned.hint("rebalance", n, BUCKETED[table])
    elif table in schemas.MONTH_ROUTING_DATE:
        aligned = aligned.hint("rebalance", schemas.PARTITION_COLUMN)
    aligned.write.insertInto(target, overwrite=overwrite)


def replace_table(df: DataFrame, database: str, table: str) -> None:
    """Store ``df`` as a table in place of an earlier one. The rows are written under another name
    first, so ``df`` may read the earlier table, which stays whole if the write fails."""
    spark = df.sparkSession
    fresh = unique_name(table)
    df.write.saveAsTable(qualified(database, fresh))
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    spark.sql(f"ALTER TABLE {qualified(database, fresh)} RENAME TO {qualified(database, table)}")


def _bucket_count(spark: SparkSession, database: str, table: str) -> int | None:
    """The table's declared bucket count, or None when it is not bucketed (catalog only)."""
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}")
    row = info.where(F.col("col_name") == "Num Buckets").select("data_type").first()
    return int(row[0]) if row and int(row[0]) > 0 else None


def partition_row_counts(spark: SparkSession, database: str,
                         tables: Sequence[str] = tuple(schemas.MONTH_ROUTING_DATE)) -> DataFrame:
    """(table_name, partition, row_count) of the stored fact tables, for partitions holding
    rows. Reads only the partition column (row counts come from Parquet metadata)."""
    parts = [spark.table(qualified(database, t)).groupBy(schemas.PARTITION_COLUMN)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"),
                     F.col(schemas.PARTITION_COLUMN).alias("partition"), "row_count")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_monthly_partitions(spark: SparkSession, facts: Mapping[str, DataFrame], database: str,
                            buckets: int | None = None) -> None:
    """Replace the fact tables with ``facts`` (table name -> rows), routed to month
    partitions; every row is written once, repeats included, text kept as it is.

    Without ``buckets`` the tables are partitioned by month only, and rows are rebalanced by
    month before the write so each month is written by as few tasks as its size needs.
    """
    create_warehouse_tables(spark, database, buckets, tables=list(facts), text_limits=False)
    for table, df in facts.items():
        insert_by_name(df, database, table, buckets=buckets)


def months_before(spark: SparkSession, database: str, table: str, cutoff: dt.date) -> list[str]:
    """Month partitions of ``table`` whose month starts before ``cutoff`` ('extra' excluded).

    Lists catalog partitions only (at most one per month), not rows."""
    names = [r[0].split("=", 1)[1] for r in
             spark.sql(f"SHOW PARTITIONS {qualified(database, table)}").collect()]
    return sorted(n for n in names
                  if n != EXTRA and dt.date(int(n[:4]), int(n[5:7]), 1) < cutoff)


def drop_months_before(spark: SparkSession, database: str, cutoff: dt.date,
                       tables: Sequence[str] = tuple(schemas.MONTH_ROUTING_DATE)) -> dict[str, list[str]]:
    """Retention: drop every month partition starting before ``cutoff`` from the fact tables;
    'extra' is kept. Returns the dropped partitions per table."""
    dropped = {}
    for table in tables:
        old = months_before(spark, database, table, cutoff)
        if old:
            specs = ", ".join(f"PARTITION (`{schemas.PARTITION_COLUMN}` = '{m}')" for m in old)
            spark.sql(f"ALTER TABLE {qualified(database, table)} DROP IF EXISTS {specs}")
        dropped[table] = old
    return dropped


def period_partitions(start: dt.date, end: dt.date, range_start: dt.date = RANGE_START,
                      range_end: dt.date = RANGE_END) -> list[str]:
    """Partition values a period [start, end) can touch: its months inside the declared range,
    plus 'extra' when the period reaches outside it."""
    months = []
    y, m = start.year, start.month
    while dt.date(y, m, 1) < end:
        first = dt.date(y, m, 1)
        if range_start <= first < range_end:
            months.append(first.strftime("%Y-%m"))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    if start < range_start or end > range_end:
        months.append(EXTRA)
    return months


def read_sales_in_period(spark: SparkSession, database: str, start: dt.date,
                         end: dt.date) -> DataFrame:
    """Sales rows with ``start <= purchase_date < end`` from the month-partitioned table.

    The partition filter limits the scan to the months the period covers; the date filter is
    pushed into the Parquet reader for the rows inside those months.
    """
    table = spark.table(qualified(database, "sales_transactions"))
    wanted = period_partitions(start, end)
    rows = table.where(F.col(schemas.PARTITION_COLUMN).isin(wanted)
                       & (F.col("purchase_date") >= F.lit(start))
                       & (F.col("purchase_date") < F.lit(end)))
    return rows.select(*[c for c, _, _ in schemas.WAREHOUSE_COLUMNS["sales_transactions"]])


# ----- validated load -----

def _classify(table: str, df: DataFrame) -> DataFrame:
    """Rows of one raw table with ``copies`` (identical rows collapsed, dimensions only) and a
    rejection ``reason`` (null when the row is loaded)."""
    key = schemas.WAREHOUSE_KEYS[table]
    cols = [c for c, _, _ in schemas.WAREHOUSE_COLUMNS[table]]
    limits = quality.TEXT_LIMITS.get(table, {})
    too_long = F.lit(False)
    for column, limit in limits.items():
        too_long = too_long | F.coalesce(F.char_length(column) > limit, F.lit(False))
    if table in quality.UNIQUE_KEY_TABLES:
        collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        holders = (collapsed.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("holders")))
        rows = collapsed.join(holders, key, "left")
        duplicate = F.coalesce(F.col("holders"), F.lit(0)) > 1
    else:
        rows = df.select(*cols, F.lit(1).cast("bigint").alias("copies"))
        duplicate = F.lit(False)
    reason = (F.when(F.col(key).isNull(), F.lit("null_key"))
              .when(duplicate, F.lit("duplicate_key"))
              .when(too_long, F.lit("too_long")))
    return rows.select(*cols, "copies", reason.alias("reason"))


def create_quarantine_table(spark: SparkSession, database: str) -> str:
    name = qualified(database, "quarantine")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (reason STRING, copies BIGINT, row_json STRING, "
              "table_name STRING) USING parquet PARTITIONED BY (table_name)")
    return name


def load_sales_warehouse(spark: SparkSession, raw: Mapping[str, DataFrame], database: str,
                         buckets: int | None = None) -> DataFrame:
    """Validate the four raw tables and load them as warehouse tables.

    Dimension rows that are exact copies collapse to one; a key still held by several rows,
    a null key or over-long text rejects the row into the ``quarantine`` table (with table and
    reason). Facts are never deduplicated and are routed to month partitions. The tables are
    dropped and recreated first, so a rerun after a stop yields the same tables.

    Returns one row per table: rows_read, rows_collapsed, rows_rejected, rows_loaded (counted
    from the stored tables).
    """
    buckets = buckets or buckets_for(raw)
    create_warehouse_tables(spark, database, buckets)
    quarantine = create_quarantine_table(spark, database)
    for table, df in raw.items():
        classified = _classify(table, df)
        if table in quality.UNIQUE_KEY_TABLES:
            # The dedup shuffle feeds two writes: materialize it once in the checkpoint folder.
            classified = checkpointed(classified)
        cols = [c for c, _, _ in schemas.WAREHOUSE_COLUMNS[table]]
        insert_by_name(classified.where(F.col("reason").isNull()).select(*cols), database, table,
                       buckets=buckets)
        rejected = classified.where(F.col("reason").isNotNull()).select(
            "reason", "copies", F.to_json(F.struct(*cols)).alias("row_json"),
            F.lit(table).alias("table_name"))
        rejected.write.insertInto(quarantine)
    q = spark.table(quarantine).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    parts = []
    for table, df in raw.items():
        loaded = spark.table(qualified(database, table)).agg(F.count(F.lit(1))).scalar()
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(table).alias("table_name"), "rows_read", loaded.alias("rows_loaded")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    out = counts.join(q, "table_name", "left").select(
        "table_name", "rows_read",
        (F.col("rows_read") - F.col("rows_loaded") - F.coalesce("rows_rejected", F.lit(0)))
        .alias("rows_collapsed"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
        "rows_loaded")
    return out
