"""Positions in a global order, computed without moving all rows into one task.

A window with an ORDER BY and no PARTITION BY sorts the whole table in one task. Here the
rows are range-partitioned on the order instead: each task numbers its own sorted range,
the numbering is materialised once (a reliable checkpoint, so a lost executor cannot
renumber it), and each range then adds the row count of all ranges before it. Only one
small row per range ever reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsentinel.session import ensure_checkpoint_dir


def global_position(df: DataFrame, order: Sequence[str], name: str = "x",
                    partitions: int | None = None) -> DataFrame:
    """Add `name`: the number of rows that come before each row in `order` (0, 1, 2, ...).

    `order` must be unique per row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_start"))
    # One row per range partition: a size bound set by `partitions`, so broadcasting is safe.
    return (numbered.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.col("_local"))
            .drop("_range", "_local", "_start"))
