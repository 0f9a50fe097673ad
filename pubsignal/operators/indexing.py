"""Dense global row numbers without funnelling rows through one partition.

``Window.orderBy`` without a partition moves every row to a single task.
Instead the rows are range-partitioned by the sort key, each partition is
numbered locally, and per-partition offsets (one small row per partition,
collected to the driver) are added back.  The sorted rows are checkpointed first, so the offsets and
the local numbers come from the same materialised partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsignal.session import checkpointed


def with_global_index(df: DataFrame, order_cols: list[str], name: str = "idx") -> DataFrame:
    """Add ``name``: 0-based position of each row in ascending ``order_cols`` order.

    Rows must be unique on ``order_cols`` for the numbering to be unique.
    """
    return indexed_with_count(df, order_cols, name)[0]


def indexed_with_count(df: DataFrame, order_cols: list[str],
                       name: str = "idx") -> tuple[DataFrame, int]:
    """``with_global_index`` plus the number of rows, known from the offsets."""
    # The input feeds both the range sampling and the sorted write.
    df = df.persist()
    sorted_rows = checkpointed(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = sorted_rows.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    ).collect()
    # One row per partition: a small table bounded by the partition count.
    rows, offset = [], 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        rows.append((r["_pid"], offset, r["_first"]))
        offset += r["_n"]
    offsets = df.sparkSession.createDataFrame(rows, "_pid int, _offset bigint, _first bigint")
    df.unpersist()
    out = (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_offset", "_first")
    )
    return out, offset
