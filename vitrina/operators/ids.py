"""Fresh ids for new rows, above a table's current high-water mark.

A global ``row_number()`` would pull every new row into one task, and
``monotonically_increasing_id`` leaves gaps that depend on the partitioning.
Instead new rows are range-partitioned on their natural key, numbered inside
each partition, and shifted by the row counts of the partitions before them.
Only one number per partition reaches the driver.  The numbered rows are
checkpointed first, so a re-executed task cannot renumber them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root


def high_water(table: DataFrame, column: str = "id") -> int:
    """Largest id in a table (0 when empty)."""
    value = table.agg(F.max(column)).collect()[0][0]
    return int(value or 0)


def assign_ids(new_rows: DataFrame, order_by: list[str], start_after: int,
               id_column: str = "id", partitions: int | None = None) -> DataFrame:
    """Give ``new_rows`` distinct ids ``start_after + 1 ...`` in ``order_by`` order.

    ``order_by`` should identify a row; ties are numbered in an arbitrary but
    fixed order once the rows are checkpointed.
    """
    spark: SparkSession = new_rows.sparkSession
    checkpoint_root(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = new_rows.repartitionByRange(partitions, *order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id() is (partition index << 33) + row index,
    # which numbers rows inside each range partition without another shuffle.
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumn("_mid", mid).select(
        "*", F.shiftright("_mid", 33).cast("int").alias("_part"),
        (F.col("_mid").bitwiseAND((1 << 33) - 1) + 1).alias("_rank")).drop("_mid")
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.max("_rank").alias("n")).collect()
    sizes = dict((r["_part"], r["n"]) for r in counts)
    parts = sorted(sizes)
    offsets = [0] + list(accumulate(sizes[p] for p in parts))[:-1]
    offset_rows = [(p, start_after + o) for p, o in zip(parts, offsets)]
    if not offset_rows:
        return numbered.drop("_part", "_rank").withColumn(id_column, F.lit(None).cast("bigint"))
    offset_df = spark.createDataFrame(offset_rows, "_part int, _offset long")
    # One row per partition: its size is bounded by the partition count.
    with_ids = numbered.join(F.broadcast(offset_df), "_part")
    return with_ids.withColumn(id_column, (F.col("_offset") + F.col("_rank")).cast("bigint")) \
        .drop("_part", "_rank", "_offset")
