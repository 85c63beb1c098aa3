"""Pages of the user list and table row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.positions import first_rows, with_global_position
from reviewlake.schemas import KEYS, PUBLIC_USER_COLUMNS
from reviewlake.sources.documents import JSON_KEEP_NULLS


def _by_id():
    return [F.col("user_id").asc()]


def _check_size(size: int) -> None:
    if size < 1:
        raise ValueError("page size must be at least 1")


def users_first_page(users: DataFrame, size: int) -> DataFrame:
    """The first ``size`` accounts in id order, with ``position``."""
    _check_size(size)
    return first_rows(users.select(*PUBLIC_USER_COLUMNS), _by_id(), size)


def users_next_page(users: DataFrame, after: str, size: int) -> DataFrame:
    """Keyset page: the first ``size`` accounts with an id above the cursor
    (lower-cased before use); forward only, empty past the end."""
    _check_size(size)
    later = users.filter(F.col("user_id") > F.lower(F.lit(after)))
    return first_rows(later.select(*PUBLIC_USER_COLUMNS), _by_id(), size)


def users_keyset_walk(users: DataFrame, size: int) -> DataFrame:
    """The keyset page every account lands on when walking all pages."""
    _check_size(size)
    ranked = with_global_position(users.select("user_id"), _by_id(), "_rank")
    return ranked.select("user_id", (F.floor((F.col("_rank") - 1) / size) + 1)
                         .cast("bigint").alias("page"))


def _page_rows(users: DataFrame, size: int) -> DataFrame:
    ranked = with_global_position(users.select(*PUBLIC_USER_COLUMNS), _by_id(), "_rank")
    return ranked.withColumn("page", (F.floor((F.col("_rank") - 1) / size) + 1).cast("bigint"))


def _pack_pages(paged: DataFrame) -> DataFrame:
    # A page holds at most ``size`` rows, so each group is bounded.
    return paged.groupBy("page").agg(F.to_json(
        F.transform(F.sort_array(F.collect_list(F.struct("_rank", *PUBLIC_USER_COLUMNS))),
                    lambda r: F.struct(*[r[c].alias(c) for c in PUBLIC_USER_COLUMNS])),
        JSON_KEEP_NULLS).alias("rows"))


def rows_as_json(df: DataFrame, order: str) -> DataFrame:
    """One row: all rows of a bounded result as one JSON array in ``order``,
    NULL fields kept; NULL (not ``[]``) when there are no rows."""
    cols = df.columns
    packed = F.sort_array(F.collect_list(F.struct(order, *[c for c in cols if c != order])))
    ordered = F.transform(packed, lambda r: F.struct(*[r[c].alias(c) for c in cols]))
    return df.agg(F.when(F.count(F.lit(1)) > 0, F.to_json(ordered, JSON_KEEP_NULLS)).alias("rows"))


def users_all_pages(users: DataFrame, size: int) -> DataFrame:
    """Every page at ``size``: ``page``, total ``count`` and ``rows`` as a
    JSON array of public columns with NULLs kept."""
    _check_size(size)
    pages = _pack_pages(_page_rows(users, size))
    total = users.count()
    return pages.select("page", F.lit(total).cast("bigint").alias("count"), "rows")


def users_offset_page(users: DataFrame, page: int, size: int) -> DataFrame:
    """Exactly one row: total ``count`` and ``rows``, the JSON page at offset
    ``(page - 1) * size``; ``rows`` is NULL past the end, never ``[]``.

    Positions are computed in parallel, so no task ever holds ``offset + size``
    rows, however deep the page.
    """
    _check_size(size)
    if page < 1:
        raise ValueError("page must be at least 1")
    packed = _pack_pages(_page_rows(users, size).filter(F.col("page") == F.lit(page)))
    total = users.count()
    # A global aggregate always yields one row: the page, or NULL past the end.
    return packed.agg(F.lit(total).cast("bigint").alias("count"), F.max("rows").alias("rows"))


def table_row_counts(users: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows stored per snapshot (copies each time) and distinct non-NULL keys."""
    parts = []
    for name, df in (("users", users), ("products", products), ("reviews", reviews)):
        key = KEYS[name]
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(F.col(key)).alias("keys")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
