"""Bit filters of bounded size: which keys may be in a large set.

A filter is put together by Spark and sent to every task, so that rows without a
partner are dropped before a join shuffles them. It never misses a key; the join
that follows settles the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBES = 4
# At most 2**27 bits or 16 MB, whatever the number of keys.
LEAST_BITS, MOST_BITS = 20, 27


def key_filter(keys: DataFrame) -> np.ndarray:
    """The packed filter of a frame with one column of 64-bit hashes."""
    name = keys.columns[0]
    count = keys.count()
    width = min(MOST_BITS, max(LEAST_BITS, int(32 * count).bit_length()))
    bits = [F.expr(f"shiftrightunsigned({name}, {12 * p}) & {(1 << width) - 1}") for p in range(PROBES)]
    cells = (keys.select(F.explode(F.array(*bits)).alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))).toArrow()
    out = np.zeros(1 << (width - 6), np.int64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.view(np.uint8)


def may_hold(packed: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The places of ``keys`` that may be in the filtered set."""
    mask = np.uint64(len(packed) * 8 - 1)
    places = np.arange(len(keys))
    for probe in range(PROBES):
        bit = (keys[places].view(np.uint64) >> np.uint64(12 * probe)) & mask
        places = places[(packed[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return places


def rows_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``id`` is in ``ids``, both with ids that are not
    null. Few others are shuffled."""
    known = rows.sparkSession.sparkContext.broadcast(key_filter(ids.select(F.xxhash64("id").alias("key"))))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(may_hold(known.value, batch["_key"].to_numpy()))).drop_columns(["_key"])

    likely = rows.withColumn("_key", F.xxhash64("id")).mapInArrow(near, rows.schema)
    return likely.join(ids, "id", "left_semi")
