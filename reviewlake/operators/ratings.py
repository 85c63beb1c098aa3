"""Rating roll-ups, the product catalog and its ranked listings.

Every roll-up first keeps each review once (the export may store a review
twice; copies are identical), by a shuffle on ``review_id``, which spreads
evenly whatever the skew of products or authors. Aggregates then run as
partial (map-side) plus final aggregation, so a product holding a large
share of all reviews is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.expressions import (has_text, matches_ignore_case, rating_sums,
                                              starts_with_pattern, truncated_ratio, utc_day)
from reviewlake.operators.positions import first_rows, with_global_position
from reviewlake.schemas import PRODUCT_COLUMNS

CATALOG_EXTRA = ["reviews_product_id", "count", "average_rating"]
CATALOG_COLUMNS = PRODUCT_COLUMNS + CATALOG_EXTRA


def distinct_reviews(reviews: DataFrame, cols: list[str] | None = None,
                     unique: bool = False) -> DataFrame:
    """Each review once. Only ``cols`` (plus the key) travel in the shuffle.

    ``unique=True`` declares that ``reviews`` already holds each review once
    (such as the snapshot the de-duplication job writes) and skips the
    shuffle; pass it only for such a snapshot.
    """
    if cols:
        keep = ["review_id"] + [c for c in cols if c != "review_id"]
        reviews = reviews.select(*keep)
    return reviews if unique else reviews.dropDuplicates(["review_id"])


def message_flags(reviews: DataFrame, cols: list[str], unique: bool = False) -> DataFrame:
    """Reviews reduced to ``cols`` plus two message flags, ``_written``
    (neither NULL nor '') and ``_has_message`` (not NULL), each review once.

    The flags are computed before the de-duplicating shuffle, so message
    texts (up to tens of KB) never travel; copies carry identical flags.
    """
    flagged = reviews.select("review_id", *cols,
                             has_text("review_message").alias("_written"),
                             F.col("review_message").isNotNull().alias("_has_message"))
    return flagged if unique else flagged.dropDuplicates(["review_id"])


def product_rating_totals(reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Per reviewed product id: ``count``, ``rating_sum`` and ``rated``.

    Sums and counts are mergeable, so later batches can be added to them.
    """
    r = distinct_reviews(reviews, ["reviews_product_id", "rating"], unique)
    return r.groupBy("reviews_product_id").agg(F.count(F.lit(1)).alias("count"), *rating_sums())


def _signed_totals(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy("reviews_product_id").agg(
        (F.count(F.lit(1)) * sign).alias("count"),
        (F.coalesce(F.sum(F.col("rating").cast("bigint")), F.lit(0)) * sign).alias("rating_sum"),
        (F.count("rating") * sign).alias("rated"))


def merge_totals(previous: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Per-product totals after removing and adding reviews (each given once
    per review, with ``reviews_product_id`` and ``rating``).

    Only the changed reviews are aggregated; the result equals re-aggregating
    the changed table, because counts and sums are mergeable. Products left
    with no review drop out, as they would from a fresh aggregation.
    """
    parts = [previous.select("reviews_product_id", "count", "rating_sum", "rated"),
             _signed_totals(removed, -1), _signed_totals(added, 1)]
    merged = (parts[0].unionByName(parts[1]).unionByName(parts[2])
              .groupBy("reviews_product_id")
              .agg(F.sum("count").alias("count"), F.sum("rating_sum").alias("rating_sum"),
                   F.sum("rated").alias("rated")))
    return merged.filter(F.col("count") > 0).select(
        "reviews_product_id", "count",
        F.when(F.col("rated") > 0, F.col("rating_sum")).alias("rating_sum"), "rated")


def product_rating_stats(reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Per reviewed product id (known product or not): review count and the
    mean of non-NULL ratings cut toward zero to one place."""
    t = product_rating_totals(reviews, unique)
    return t.select("reviews_product_id", "count",
                    truncated_ratio("rating_sum", "rated", 1).alias("average_rating"))


def catalog_from_totals(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Products left-joined to per-product totals; NULLs for unreviewed ones."""
    stats = totals.select("reviews_product_id", "count",
                          truncated_ratio("rating_sum", "rated", 1).alias("average_rating"))
    joined = products.join(stats, products["product_id"] == stats["reviews_product_id"], "left")
    return joined.select(*[products[c] for c in PRODUCT_COLUMNS], *[stats[c] for c in CATALOG_EXTRA])


def product_catalog(products: DataFrame, reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Every product with ``reviews_product_id``, ``count`` and one-place
    ``average_rating``; all three NULL (not 0) for an unreviewed product.
    Reviews naming no product are ignored."""
    return catalog_from_totals(products, product_rating_totals(reviews, unique))


def top_rated_order():
    return [F.col("average_rating").desc_nulls_last(), F.col("product_id").asc()]


def top_rated_products(products: DataFrame, reviews: DataFrame,
                       unique: bool = False) -> DataFrame:
    """The whole catalog with ``position``: by truncated average descending,
    unrated last, then product id. No limit and no minimum review count."""
    return with_global_position(product_catalog(products, reviews, unique), top_rated_order())


def top_rated_top_k(products: DataFrame, reviews: DataFrame, k: int,
                    unique: bool = False) -> DataFrame:
    """Positions 1 to ``k`` of the top-rated listing."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return first_rows(product_catalog(products, reviews, unique), top_rated_order(), k)


def product_with_rating(products: DataFrame, reviews: DataFrame, product_id: int) -> DataFrame:
    """The catalog row of one product; the id filter reaches both scans."""
    p = products.filter(F.col("product_id") == F.lit(product_id).cast("bigint"))
    r = reviews.filter(F.col("reviews_product_id") == F.lit(product_id).cast("bigint"))
    return product_catalog(p, r)


def _catalog_of_matches(products: DataFrame, reviews: DataFrame, matches: DataFrame) -> DataFrame:
    # Only reviews of matching products are deduplicated and aggregated.
    ids = matches.select(F.col("product_id").alias("_pid"))
    r = reviews.join(ids, reviews["reviews_product_id"] == ids["_pid"], "left_semi")
    return product_catalog(matches, r)


def search_products(products: DataFrame, reviews: DataFrame, term: str) -> DataFrame:
    """Catalog rows whose lower-cased name matches ``^term.*`` ignoring case.
    The term is a regular expression, used unescaped."""
    matches = products.filter(starts_with_pattern(F.lower("product_name"), term))
    return _catalog_of_matches(products, reviews, matches)


def search_products_anywhere(products: DataFrame, reviews: DataFrame, pattern: str) -> DataFrame:
    """Catalog rows whose lower-cased name contains a match of ``pattern``."""
    matches = products.filter(matches_ignore_case(F.lower("product_name"), pattern))
    return _catalog_of_matches(products, reviews, matches)


def average_rating_by_product(reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Two-place truncated mean per reviewed product id (known or not)."""
    t = product_rating_totals(reviews, unique)
    return t.select("reviews_product_id",
                    truncated_ratio("rating_sum", "rated", 2).alias("average_rating"))


def product_average_rating(products: DataFrame, reviews: DataFrame,
                           unique: bool = False) -> DataFrame:
    """Per products row: two-place truncated mean, NULL without rated reviews."""
    a = average_rating_by_product(reviews, unique)
    return (products.select("product_id")
            .join(a, F.col("product_id") == a["reviews_product_id"], "left")
            .select("product_id", "average_rating"))


def product_written_counts(products: DataFrame, reviews: DataFrame,
                           unique: bool = False) -> DataFrame:
    """Per products row: reviews whose message is neither NULL nor ''."""
    r = message_flags(reviews, ["reviews_product_id"], unique)
    counts = (r.filter("_written")
              .groupBy("reviews_product_id").agg(F.count(F.lit(1)).alias("_written")))
    return (products.select("product_id")
            .join(counts, F.col("product_id") == counts["reviews_product_id"], "left")
            .select("product_id", F.coalesce("_written", F.lit(0)).cast("bigint").alias("count")))


def user_product_totals(reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Per (reviewer, reviewed product id): latest time, count, rating sums
    and written/message counts, from one pass over the reviews."""
    r = message_flags(reviews, ["user_id", "reviews_product_id", "rating", "created_at"], unique)
    return r.groupBy("user_id", "reviews_product_id").agg(
        F.max("created_at").alias("latest_review_date"),
        F.count(F.lit(1)).alias("count"),
        *rating_sums(),
        F.count_if("_written").alias("written"),
        F.count_if("_has_message").alias("messages"))


def user_product_stats(reviews: DataFrame, user_id: str | None = None) -> DataFrame:
    """Per (reviewer, reviewed product id): latest review time, count and
    one-place truncated mean; optionally for one reviewer."""
    if user_id is not None:
        reviews = reviews.filter(F.col("user_id") == F.lit(user_id))
    r = distinct_reviews(reviews, ["user_id", "reviews_product_id", "rating", "created_at"])
    t = r.groupBy("user_id", "reviews_product_id").agg(
        F.max("created_at").alias("latest_review_date"),
        F.count(F.lit(1)).alias("count"), *rating_sums())
    return t.select("user_id", "reviews_product_id", "latest_review_date", "count",
                    truncated_ratio("rating_sum", "rated", 1).alias("average_rating"))


def activity_rows(products: DataFrame, pair_totals: DataFrame) -> DataFrame:
    """(reviewer, product) totals joined to the products they name; reviews
    of unknown products drop out. ``user_id`` is the product's owner."""
    p = products.select("product_id", "product_name", "product_description",
                        "product_image", F.col("user_id").alias("owner_id"))
    t = pair_totals.select(F.col("user_id").alias("reviewer_id"), "reviews_product_id", "count",
                           truncated_ratio("rating_sum", "rated", 1).alias("average_rating"),
                           "latest_review_date")
    joined = t.join(p, t["reviews_product_id"] == p["product_id"], "inner")
    return joined.select("reviewer_id", "product_id", "product_name", "product_description",
                         "product_image", "count", "average_rating", "latest_review_date",
                         F.col("owner_id").alias("user_id"))


def user_activity(products: DataFrame, reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Every reviewer's per-product activity on existing products."""
    r = distinct_reviews(reviews, ["user_id", "reviews_product_id", "rating", "created_at"], unique)
    t = r.groupBy("user_id", "reviews_product_id").agg(
        F.max("created_at").alias("latest_review_date"),
        F.count(F.lit(1)).alias("count"), *rating_sums())
    return activity_rows(products, t)


def user_review_counts(users: DataFrame, reviews: DataFrame, unique: bool = False) -> DataFrame:
    """Per users row: written reviews, ratings and non-NULL messages; zeros
    for an account that never reviewed."""
    r = message_flags(reviews, ["user_id", "rating"], unique)
    c = r.groupBy(F.col("user_id").alias("_uid")).agg(
        F.count_if("_written").alias("written_count"),
        F.count("rating").alias("rating_count"),
        F.count_if("_has_message").alias("message_count"))
    joined = users.select("user_id").join(c, F.col("user_id") == c["_uid"], "left")
    return joined.select("user_id", *[F.coalesce(c[n], F.lit(0)).cast("bigint").alias(n)
                                      for n in ("written_count", "rating_count", "message_count")])


def approx_distinct_reviewers(reviews: DataFrame, log_size: int = 14) -> DataFrame:
    """Per reviewed product id: HyperLogLog estimate of distinct authors.

    The sketch is built map-side and merged, so no product's author list is
    ever gathered. Products with few authors have small, nearly exact sketches;
    larger ones grow to ``2 ** log_size`` registers with a standard error of
    under one hundredth.
    """
    return (reviews.groupBy("reviews_product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).cast("double")
                 .alias("reviewers")))


def reviewer_leaderboard(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per UTC month of creation: its reviewers by number of written reviews
    (each review once, text neither NULL nor empty), most first, then by
    ``user_id``, numbered from 1. Authors without an account are ranked too,
    with NULL name and picture."""
    written = message_flags(reviews, ["user_id", "created_at"]).filter("_written")
    counts = (written.groupBy(F.trunc(utc_day("created_at"), "month").alias("month"), "user_id")
              .agg(F.count(F.lit(1)).alias("written_count")))
    placed = with_global_position(counts, [F.col("month"), F.desc("written_count"), F.col("user_id")], "_place")
    first = placed.groupBy(F.col("month").alias("_month")).agg(F.min("_place").alias("_first"))
    profiles = users.select(F.col("user_id").alias("_uid"), "first_name", "display_picture")
    return (placed.join(first, F.col("month") == F.col("_month"))
            .join(profiles, F.col("user_id") == F.col("_uid"), "left")
            .select("month", (F.col("_place") - F.col("_first") + 1).alias("position"), "user_id",
                    "first_name", "display_picture", "written_count"))


def product_rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per reviewed product id: how many of its reviews gave each rating from
    1 to 5, and how many carried no rating or one outside that range (each
    review once). The breakdown shown beside an average."""
    r = distinct_reviews(reviews, ["reviews_product_id", "rating"])
    counts = [F.count_if(F.col("rating") == F.lit(k)).alias(f"rating_{k}") for k in range(1, 6)]
    other = F.count_if(F.col("rating").isNull() | ~F.col("rating").between(1, 5))
    return r.groupBy("reviews_product_id").agg(*counts, other.alias("other_ratings"))


def monthly_product_ratings(reviews: DataFrame) -> DataFrame:
    """Per reviewed product id and UTC month of creation: review count and
    one-place truncated average rating (each review once)."""
    r = distinct_reviews(reviews, ["reviews_product_id", "rating", "created_at"])
    month = F.trunc(utc_day("created_at"), "month").alias("month")
    t = r.groupBy("reviews_product_id", month).agg(F.count(F.lit(1)).alias("count"),
                                                   *rating_sums())
    return t.select("reviews_product_id", "month", "count",
                    truncated_ratio("rating_sum", "rated", 1).alias("average_rating"))
