"""Serial surrogate keys assigned in parallel.

A global ``row_number()`` would send every row through one task. Instead each row is tagged
with its partition and its position inside the partition, the tagged rows are checkpointed
(so recomputation after a lost executor cannot reorder them), each partition's row count is
taken (one small row per partition), and a running total over those counts gives every
partition its first key. Keys are dense: exactly ``existing_max + 1 .. existing_max + n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed


def assign_serial_keys(df: DataFrame, name: str, existing_max: int = 0) -> DataFrame:
    """``df`` plus column ``name``: new keys continuing after ``existing_max``, each used once."""
    tagged = checkpointed(
        df.withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven small table, broadcast back to the rows.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    return keyed.select(*df.columns, (F.lit(existing_max) + F.col("_first") + F.col("_pos") + 1)
                        .cast("bigint").alias(name))
