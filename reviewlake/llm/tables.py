"""Frames shared by the corpus operators: stored intermediates and running sums."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import work_root

# Characters that end a word; everything else belongs to one.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's shared checkpoint
    folder and read it back: computed once, and a lost executor's share is read
    again instead of being worked out anew."""
    spark = df.sparkSession
    folder = f"{work_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_sum_before(df: DataFrame, group: str, chunk: Column, order: list[Column],
                    value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group``
    that come earlier by ``chunk``, then by ``order``.

    ``group`` must not be null and ``chunk`` must cut each group into pieces
    that fit a task. Chunk sums are added up over one row per chunk, so a group
    holding most rows is still spread over all tasks.
    """
    df = df.withColumn("_chunk", chunk)
    sums = df.groupBy(group, "_chunk").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy(group, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [group, "_chunk"])
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_chunk", "_offset", "_inside"))


def n_chunks(n_rows: int, per_chunk: int = 20_000) -> int:
    """How many chunks keep each near ``per_chunk`` rows."""
    return max(1, -(-n_rows // per_chunk))
