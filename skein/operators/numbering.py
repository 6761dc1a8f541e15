"""Consecutive numbering of rows inside groups, without one task per group.

A window ``row_number() over (partition by key order by o)`` sends every row of
a key to one task, which stalls when one key holds a large share of the data.
Here the rows are range-partitioned on (key, order) instead, so a large key is
cut into several contiguous slices handled by different tasks.  Each row gets
its rank inside its slice from its position in the sorted task, and the slice
sizes (one small row per key and slice) are summed in slice order to give each
slice's starting number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.sizing import broadcast_if_small
from skein.session import scratch_path


def number_within(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    out_col: str = "seq",
    slices: int | None = None,
) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... per ``keys`` group, ascending by ``order``.

    ``order`` (one column or several) must be unique within each group so the
    numbering is repeatable, and key values must not be null.  With no keys
    the whole frame is numbered.
    The sliced rows are written once as a Parquet table in the session's
    checkpoint folder and read back, so every later use sees the same slices
    and positions, even when executors are lost and tasks rerun.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [order] if isinstance(order, str) else list(order)
    path = scratch_path(spark, "numbering")
    (
        df.repartitionByRange(n, *[F.col(k) for k in keys + orders])
        .sortWithinPartitions(*keys, *orders)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    sliced = spark.read.parquet(path)
    sizes = sliced.groupBy(*keys, "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_pos").alias("_first"),
    )
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *keys,
        "_slice",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    numbered = sliced.join(broadcast_if_small(starts), on=[*keys, "_slice"], how="inner")
    return numbered.withColumn(out_col, F.col("_start") + F.col("_pos") - F.col("_first")).drop(
        "_slice", "_pos", "_first", "_start"
    )
