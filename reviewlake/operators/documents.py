"""Nested detail documents: one row per user or product, in the shapes the
site's detail pages return.

Each document is built by one grouping over reviews that are already kept
once; the lists hold a single key's rows and are sorted by id. A key owning
a very large share of all reviews makes one very large row; the flat forms
(:func:`reviewlake.operators.lookups.reviews_with_author`,
:func:`reviewlake.operators.ratings.user_activity`) serve those keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.expressions import has_text, rating_sums, truncated_ratio
from reviewlake.operators.ratings import distinct_reviews, user_product_totals
from reviewlake.schemas import PRODUCT_COLUMNS, PUBLIC_USER_COLUMNS, REVIEW_COLUMNS
from reviewlake.operators.positions import running_total
from reviewlake.sources.documents import JSON_KEEP_NULLS, status_documents

ACTIVITY_FIELDS = ["product_name", "product_description", "product_image", "count",
                   "average_rating", "latest_review_date", "product_id", "user_id"]
REVIEW_WITH_AUTHOR_FIELDS = REVIEW_COLUMNS + ["first_name", "display_picture"]


def sorted_list(sort_key: str, fields: list[str]) -> Column:
    """collect_list of structs sorted by ``sort_key``, fields in given order."""
    packed = F.sort_array(F.collect_list(F.struct(sort_key, *[c for c in fields if c != sort_key])))
    return F.transform(packed, lambda r: F.struct(*[r[c].alias(c) for c in fields]))


def or_empty(c: Column) -> Column:
    return F.coalesce(c, F.array())


def user_detail(users: DataFrame, products: DataFrame, reviews: DataFrame,
                unique: bool = False) -> DataFrame:
    """Per account: ``user`` (public columns), ``activity`` (per reviewed
    existing product, sorted by product id, ``user_id`` being the owner),
    ``userReviewsCount`` and ``userRatingsCount``. Accounts that never
    reviewed get ``[]`` and zeros.

    One pass: per (reviewer, product) totals are left-joined to products and
    reduced per reviewer once, summing the counts over all their reviews and
    listing only products that exist.
    """
    totals = user_product_totals(reviews, unique)
    p = products.select(F.col("product_id").alias("_pid"), "product_name",
                        "product_description", "product_image", F.col("user_id").alias("_owner"))
    pairs = totals.join(p, totals["reviews_product_id"] == p["_pid"], "left")
    entry = F.when(F.col("_pid").isNotNull(), F.struct(
        F.col("_pid").alias("product_id"), "product_name", "product_description",
        "product_image", "count",
        truncated_ratio("rating_sum", "rated", 1).alias("average_rating"),
        "latest_review_date", F.col("_owner").alias("user_id")))
    per_user = pairs.groupBy(F.col("user_id").alias("_uid")).agg(
        F.sum("written").alias("_written"), F.sum("rated").alias("_rated"),
        F.sort_array(F.collect_list(entry)).alias("_entries"))
    activity = F.transform("_entries", lambda r: F.struct(*[r[c].alias(c) for c in ACTIVITY_FIELDS]))
    u = users.select(*PUBLIC_USER_COLUMNS)
    out = u.join(per_user, u["user_id"] == per_user["_uid"], "left")
    return out.select(
        "user_id",
        F.struct(*[u[c] for c in PUBLIC_USER_COLUMNS]).alias("user"),
        or_empty(activity).alias("activity"),
        F.struct(F.coalesce("_written", F.lit(0)).cast("bigint").alias("count")).alias("userReviewsCount"),
        F.struct(F.coalesce("_rated", F.lit(0)).cast("bigint").alias("count")).alias("userRatingsCount"))


def product_detail(users: DataFrame, products: DataFrame, reviews: DataFrame,
                   unique: bool = False) -> DataFrame:
    """Per product: ``product`` (its catalog row), ``productReviews`` (each
    review with the author's first name and picture, by review id) and
    ``productReviewCount`` (written reviews; 0 when unreviewed, while
    ``product.count`` is NULL)."""
    r = distinct_reviews(reviews, unique=unique)
    authors = users.select(F.col("user_id").alias("_author"), "first_name", "display_picture")
    with_author = r.join(authors, r["user_id"] == authors["_author"], "left").drop("_author")
    grouped = with_author.groupBy(F.col("reviews_product_id").alias("_rpid")).agg(
        F.count(F.lit(1)).alias("count"), *rating_sums(),
        F.count_if(has_text("review_message")).alias("_written"),
        sorted_list("review_id", REVIEW_WITH_AUTHOR_FIELDS).alias("productReviews"))
    joined = products.join(grouped, products["product_id"] == grouped["_rpid"], "left")
    catalog = [*[products[c] for c in PRODUCT_COLUMNS],
               F.col("_rpid").alias("reviews_product_id"), F.col("count"),
               truncated_ratio("rating_sum", "rated", 1).alias("average_rating")]
    return joined.select(
        products["product_id"],
        F.struct(*catalog).alias("product"),
        or_empty(F.col("productReviews")).alias("productReviews"),
        F.struct(F.coalesce("_written", F.lit(0)).cast("bigint").alias("count"))
        .alias("productReviewCount"))


def product_review_summary(products: DataFrame, reviews: DataFrame,
                           unique: bool = False) -> DataFrame:
    """Per product: ``results`` (its reviews), ``reviews`` (sorted by id,
    ``[]`` when none) and ``avgRating``, a one-element list holding the
    two-place truncated mean (NULL when there is none)."""
    r = distinct_reviews(reviews, unique=unique)
    grouped = r.groupBy(F.col("reviews_product_id").alias("_rpid")).agg(
        F.count(F.lit(1)).alias("_n"), *rating_sums(),
        sorted_list("review_id", REVIEW_COLUMNS).alias("reviews"))
    joined = products.select("product_id").join(
        grouped, F.col("product_id") == grouped["_rpid"], "left")
    return joined.select(
        "product_id",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("results"),
        or_empty(F.col("reviews")).alias("reviews"),
        F.array(F.struct(truncated_ratio("rating_sum", "rated", 2).alias("average_rating")))
        .alias("avgRating"))


def owner_product_documents(products: DataFrame) -> DataFrame:
    """One status document per non-NULL owner: ``status``, ``results`` and
    ``data.products`` sorted by product id; unknown owners included."""
    owned = products.filter(F.col("user_id").isNotNull()).select(*PRODUCT_COLUMNS)
    return status_documents(owned, "user_id", "products", "product_id")


def product_review_pages(users: DataFrame, reviews: DataFrame, size: int,
                         chunk_span: int = 1 << 20) -> DataFrame:
    """Each product's reviews, with author first name and picture, in pages
    of ``size`` by review id: one row per (product, page) with the page's
    review count, the product's total and ``rows`` as a JSON array.

    The bounded form of a product's review list: ranks inside a product
    come from a two-level running count (chunked by review id), so a product
    holding a large share of all reviews is ranked by many tasks, and every
    grouped list holds at most ``size`` reviews.
    """
    if size < 1:
        raise ValueError("page size must be at least 1")
    r = distinct_reviews(reviews)
    authors = users.select(F.col("user_id").alias("_author"), "first_name", "display_picture")
    listed = (r.join(authors, r["user_id"] == authors["_author"], "left").drop("_author")
              .withColumn("_one", F.lit(1)))
    ranked = running_total(listed, "reviews_product_id", "review_id", "_one", "_rank", chunk_span)
    paged = ranked.withColumn("page", (F.floor((F.col("_rank") - 1) / size) + 1).cast("bigint"))
    pages = paged.groupBy("reviews_product_id", "page").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.to_json(sorted_list("review_id", REVIEW_WITH_AUTHOR_FIELDS), JSON_KEEP_NULLS).alias("rows"))
    totals = r.groupBy(F.col("reviews_product_id").alias("_p")).agg(
        F.count(F.lit(1)).alias("total"))
    return (pages.join(totals, pages["reviews_product_id"] == totals["_p"])
            .select("reviews_product_id", "page", "reviews", "total", "rows"))
