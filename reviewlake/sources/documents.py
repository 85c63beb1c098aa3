"""JSON documents in the site's response shapes, written by Spark in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NULL fields written as null; timestamps in UTC to the microsecond.
JSON_KEEP_NULLS = {"ignoreNullFields": "false",
                   "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_json(cols: list[str]) -> F.Column:
    """One row as a JSON object; NULL fields are written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_KEEP_NULLS)


def write_status_document(df: DataFrame, key: str, name: str, path: str) -> None:
    """Write ``{"status":"success","results":N,"data":{name:[rows]}}`` for all
    rows of ``df``, in ``key`` order (``key`` must be unique).

    The document is assembled by Spark as ordered text lines: a header, one
    line per row and a footer, range-partitioned on the key. Concatenating the
    part files in name order gives the document, so no single task, group or
    the Spark driver ever holds all rows.
    """
    cols = df.columns
    # Two numbers reach the Spark driver: the first key and the row count.
    stats = df.agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_n")).first()
    first_key, count = stats["_first"], stats["_n"]
    body = df.select(F.lit(1).alias("_section"), F.col(key).cast("string").alias("_order"),
                     F.concat(F.when(F.col(key) == F.lit(first_key), F.lit(""))
                              .otherwise(F.lit(",")), row_json(cols)).alias("value"))
    spark = df.sparkSession
    header = spark.createDataFrame(
        [(0, None, '{"status":"success","results":' + str(count) + ',"data":{"' + name + '":[')],
        "_section int, _order string, value string")
    footer = spark.createDataFrame([(2, None, "]}}")], "_section int, _order string, value string")
    lines = header.unionByName(body).unionByName(footer)
    (lines.orderBy("_section", "_order").select("value")
     .write.mode("errorifexists").text(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON document per row, NULL fields kept."""
    df.write.mode("errorifexists").options(**JSON_KEEP_NULLS).json(path)


def status_documents(df: DataFrame, key: str, name: str, order: str) -> DataFrame:
    """One status document per ``key`` value: ``status``, ``results`` (row
    count) and ``data.<name>``, the rows sorted by ``order``.

    Each list holds one key's rows only; use the flat rows for a key that can
    own an unbounded share of the table.
    """
    cols = df.columns
    ordered = [order] + [c for c in cols if c != order]
    packed = (df.groupBy(key)
              .agg(F.count(F.lit(1)).alias("results"),
                   F.sort_array(F.collect_list(F.struct(*ordered))).alias("_rows")))
    rows = F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in cols]))
    return packed.select(key, F.lit("success").alias("status"), "results",
                         F.struct(rows.alias(name)).alias("data"))
