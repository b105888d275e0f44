"""Running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from vitrina.session import checkpoint_root


def running_totals(table: DataFrame, order_by: list[str], amount: str) -> DataFrame:
    """``table`` with ``number``, its rows' places from 0 on, and ``before``, the ``amount`` of all earlier rows.

    The rows are dealt to ranges of ``order_by`` and summed within each; one
    row per range then reaches the driver.  Read ``table`` from a checkpoint or
    file: finding the ranges reads it once more.  ``amount`` must not be null.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = table.repartitionByRange(ranges, *order_by).sortWithinPartitions(*order_by) \
        .withColumn("range", F.spark_partition_id())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = total = 0
        for batch in batches:
            amounts = batch.column(amount).to_numpy(zero_copy_only=False).astype(np.int64)
            after = np.cumsum(amounts) + total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.arange(rows, rows + len(amounts))), pa.array(after - amounts)],
                [*batch.schema.names, "number", "before"])
            rows, total = rows + len(amounts), int(after[-1]) if len(after) else total

    schema = StructType([*table.schema.fields, StructField("range", IntegerType()),
                         StructField("number", LongType()), StructField("before", LongType())])
    summed = dealt.mapInArrow(add, schema).checkpoint()
    ends = sorted(summed.groupBy("range").agg(F.count(F.lit(1)), F.sum(amount)).collect())
    rows = [0, *accumulate(end[1] for end in ends)]
    totals = [0, *accumulate(end[2] for end in ends)]
    starts = spark.createDataFrame([(end[0], rows[k], totals[k]) for k, end in enumerate(ends)],
                                   "range int, rows_before long, total_before long")
    return summed.join(F.broadcast(starts), "range").select(  # a row for each range
        *table.columns, (F.col("number") + F.col("rows_before")).alias("number"),
        (F.col("before") + F.col("total_before")).alias("before"))
