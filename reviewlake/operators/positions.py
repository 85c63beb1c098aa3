"""Global row positions without funnelling rows through one partition."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import work_root


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key). Rows are range
    partitioned and sorted in parallel and tagged with their partition and
    their rank inside it; the tagged rows are written once to a fresh folder
    under the session's checkpoint folder, which cuts the lineage (a lost
    executor's work is re-read, never re-sorted differently). Each
    partition's size is counted, the running offsets of those counts (one row
    per partition) are broadcast, and a row's position is its partition's
    offset plus its rank.
    """
    spark = df.sparkSession
    folder = f"{work_root(spark).rstrip('/')}/positions/{uuid.uuid4().hex}"
    (df.orderBy(*order)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_mid", F.monotonically_increasing_id())
     .write.parquet(folder))
    tagged = spark.read.parquet(folder)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pid", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    local_rank = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local_rank + F.lit(1)).cast("bigint"))
            .drop("_pid", "_mid", "_offset"))


def first_rows(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their positions.

    A top-k: each partition keeps its best ``k`` rows, so at most ``k`` rows
    per partition move and the final ordering touches only ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def running_total(events: DataFrame, key: str, order: str, value: str, name: str,
                  chunk_span: int = 1 << 20) -> DataFrame:
    """Add ``name``: the running sum of ``value`` per ``key`` in ``order``
    (an integer such as ``seq``, unique within a key), current row included.

    Two levels, so that a key with very many events is never one task's
    work: rows are cut into ``order // chunk_span`` chunks, each chunk's sum
    is computed, the sums of earlier chunks of the key are added up over the
    (one row per chunk) summaries, and the running sum inside each chunk
    completes it.
    """
    chunked = events.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_span)).cast("bigint"))
    sums = chunked.groupBy(key, "_chunk").agg(F.sum(value).alias("_csum"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, "_chunk",
                          F.coalesce(F.sum("_csum").over(earlier), F.lit(0)).alias("_coff"))
    inside = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (chunked.join(offsets, [key, "_chunk"])
            .withColumn(name, F.col("_coff") + F.sum(value).over(inside))
            .drop("_chunk", "_coff"))
