"""Streaming reads of the snapshots and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import ALL_TABLES
from reviewlake.sources.tables import table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Read a table as a stream of its files under its declared schema. Every
    micro-batch takes all files that have arrived, or at most
    ``files_per_batch``.

    A table stored as one file is read from its folder with a file-name
    filter, since a stream source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(ALL_TABLES[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.parquet(path).inputFiles()
    base = path.rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + base):
        return reader.option("pathGlobFilter", base).parquet(tables_dir)
    return reader.parquet(path)
