"""Streaming transformations: the same rules as the batch jobs, applied as
requests or reviews arrive.

Stateful results (counts, last values) are kept by Spark's state store and
emitted in update mode; each micro-batch's updates are appended under its
batch id. A micro-batch replayed after a failure recomputes identical rows,
so reading the latest batch per key gives every key once and counts nothing
twice. The request journal uses the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.expressions import rating_sums, too_long, truncated_ratio, utc_day
from reviewlake.operators.changes import last_non_null
from reviewlake.schemas import PATCH_FIELDS, PUBLIC_USER_COLUMNS, REQUEST_LOGS
from reviewlake.sources.documents import JSON_KEEP_NULLS


def review_totals_stream(reviews: DataFrame) -> DataFrame:
    """Running per-product ``count``, ``rating_sum`` and ``rated`` of a
    review stream, each review id counted once however often it arrives.

    No watermark: a review stamped long ago still counts, and a copy that
    arrives much later is still recognised (the seen ids live in the state
    store, which should be the RocksDB provider at scale).
    """
    once = reviews.select("review_id", "reviews_product_id", "rating").dropDuplicates(["review_id"])
    return once.groupBy("reviews_product_id").agg(F.count(F.lit(1)).alias("count"),
                                                  *rating_sums())


def daily_counts_stream(reviews: DataFrame) -> DataFrame:
    """Running review counts per (product, UTC day of ``created_at``)."""
    once = (reviews.select("review_id", "reviews_product_id", "created_at")
            .dropDuplicates(["review_id"]))
    return (once.groupBy("reviews_product_id", utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def latest_per_key(updates: DataFrame, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """The row from the highest micro-batch per key (copies are identical)."""
    value_cols = [c for c in updates.columns if c not in keys and c != batch_col]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), batch_col).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols])


def ratings_view(totals: DataFrame) -> DataFrame:
    return totals.select("reviews_product_id", "count",
                         truncated_ratio("rating_sum", "rated", 1).alias("average_rating"))


def accepted_patch_state(patches: DataFrame) -> DataFrame:
    """Running last non-NULL value per user and field over allowed patches
    (caller is the account; no field over 255 characters)."""
    allowed = F.coalesce(F.col("actor_id") == F.col("user_id"), F.lit(False))
    long_field = F.lit(False)
    for f in PATCH_FIELDS:
        long_field = long_field | too_long(f, 255)
    ok = patches.filter(allowed & ~long_field)
    return ok.groupBy("user_id").agg(*last_non_null(PATCH_FIELDS))


def overlay_users(users: DataFrame, state: DataFrame) -> DataFrame:
    """Accounts touched by the patch state, in their final public form."""
    s = state.select(F.col("user_id").alias("_uid"),
                     *[F.col(f).alias("_new_" + f) for f in PATCH_FIELDS])
    j = users.join(s, users["user_id"] == s["_uid"], "inner")
    return j.select(*[F.coalesce(F.col("_new_" + c), F.col(c)).alias(c) if c in PATCH_FIELDS
                      else F.col(c) for c in PUBLIC_USER_COLUMNS])


def journal_rows(log: DataFrame, name: str) -> DataFrame:
    """One journal row per request: ``seq``, ``log_name``, ``received_at``
    and ``body``, the other fields as a JSON object with NULLs kept."""
    fields = [c for c in REQUEST_LOGS[name].names if c not in ("seq", "received_at")]
    return log.select("seq", F.lit(name).alias("log_name"), "received_at",
                      F.to_json(F.struct(*fields), JSON_KEEP_NULLS).alias("body"))
