"""Serial keys that continue from insert to insert.

Every insert has a name and its own partition of the table. A second table, the ledger, records which
keys each complete insert received. An insert writes its rows first and its ledger entry last, and
readers take only rows of inserts that the ledger lists. So an insert that stops anywhere takes no
keys and shows no rows; its repetition replaces what it left. Inserts into one table must run one after
another, as two at a time would start from the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.keys import assign_serial_keys
from ledgerlens.sources.warehouse import qualified

LEDGER_SUFFIX = "_key_ranges"


def create_numbered_table(spark: SparkSession, database: str, table: str, columns: str,
                          key: str = "serial_key") -> None:
    """Declare the table with the given SQL ``columns``, a serial ``key`` and its ledger, if they are
    not there yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({columns}, `{key}` BIGINT, "
              "insert_name STRING) USING parquet PARTITIONED BY (insert_name)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table + LEDGER_SUFFIX)} "
              "(insert_name STRING, first_key BIGINT, row_count BIGINT) USING parquet")


def key_ranges(spark: SparkSession, database: str, table: str) -> DataFrame:
    """``insert_name, first_key, row_count`` of every complete insert."""
    return spark.table(qualified(database, table + LEDGER_SUFFIX))


def record_keys(spark: SparkSession, database: str, table: str, insert_name: str, first_key: int,
                row_count: int) -> None:
    """Complete an insert by entering its keys in the ledger, as one row in one file."""
    entry = spark.createDataFrame([(insert_name, first_key, row_count)],
                                  "insert_name string, first_key long, row_count long")
    entry.coalesce(1).write.insertInto(qualified(database, table + LEDGER_SUFFIX))


def insert_numbered(rows: DataFrame, database: str, table: str, insert_name: str) -> bool:
    """Add ``rows`` under the next free keys. Returns False, and changes nothing, if an insert of this
    name is already complete.

    Columns are matched by name; a column that the table lacks is an error, one that ``rows`` lacks
    becomes null. Repeated rows are each kept. An insert without rows is recorded and takes no keys.
    """
    spark = rows.sparkSession
    ledger = key_ranges(spark, database, table)
    if ledger.where(F.col("insert_name") == F.lit(insert_name)).head(1):
        return False
    last_key = ledger.agg(F.max(F.col("first_key") + F.col("row_count") - 1)).first()[0] or 0
    stored = spark.table(qualified(database, table))
    *columns, key, _ = stored.schema.fields
    if unknown := set(rows.columns) - {c.name for c in columns}:
        raise ValueError(f"{database}.{table} has no columns {sorted(unknown)}")
    numbered = assign_serial_keys(rows, key.name, last_key).select(
        *((F.col(c.name) if c.name in rows.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in columns),
        key.name)
    spark.sql(f"INSERT OVERWRITE {qualified(database, table)} PARTITION (insert_name = {{insert_name}}) "
              "SELECT * FROM {numbered}", insert_name=insert_name, numbered=numbered)
    spark.catalog.refreshTable(qualified(database, table))
    row_count = spark.table(qualified(database, table)).where(F.col("insert_name") == F.lit(insert_name)).count()
    record_keys(spark, database, table, insert_name, last_key + 1, row_count)
    return True


def read_numbered(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The rows of all complete inserts."""
    stored = spark.table(qualified(database, table))
    *columns, key, name = stored.columns
    return stored.join(key_ranges(spark, database, table).select("insert_name"), "insert_name", "left_semi").select(
        *columns, name, key)
