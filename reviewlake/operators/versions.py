"""Reviews held against the version of a product that they were written for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.expressions import (cut_to, parse_long, parse_rating, parse_uuid, rating_sums,
                                              too_long, truncated_ratio)
from reviewlake.operators.changes import with_presence
from reviewlake.operators.positions import running_total
from reviewlake.operators.ratings import product_rating_totals


def product_version_ratings(users: DataFrame, products: DataFrame, reviews: DataFrame,
                            requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Per product and version of its name and description: the number and average rating
    of the reviews posted while it was shown, NULL without any.

    Version 0 is the stored product with its stored reviews. Each accepted update starts
    the next version, and an accepted new review belongs to the latest one started before
    it. That as-of join is a running count of updates over both logs in ``seq`` order, so
    a popular product's reviews are never matched with all of its versions.
    """
    changed = updates.select("seq", parse_long("product_id").alias("product_id"), "product_name", "product_description").filter(
        F.col("product_id").isNotNull() & F.col("product_name").isNotNull() & F.col("product_description").isNotNull()
        & ~too_long("product_name", 150))
    changed = changed.join(products.select("product_id"), "product_id", "left_semi")
    posted = requests.select("seq", parse_long("reviews_product_id").alias("product_id"), parse_uuid("user_id").alias("author"),
                             parse_rating("rating").alias("rating")).filter("rating is not null")
    posted = with_presence(posted, "product_id", products, "product_id", "listed")
    posted = with_presence(posted, "author", users, "user_id", "registered").filter("listed and registered")

    events = (changed.select("product_id", "seq", F.lit(1).alias("starts"), F.lit(None).cast("int").alias("rating"))
              .unionByName(posted.select("product_id", "seq", F.lit(0).alias("starts"), "rating")))
    placed = running_total(events, "product_id", "seq", "starts", "version").withColumn("version", F.col("version").cast("int"))

    stored = product_rating_totals(reviews).select(F.col("reviews_product_id").alias("product_id"), F.lit(0).alias("version"),
                                                   "count", "rating_sum", "rated")
    later = placed.filter("starts = 0").groupBy("product_id", "version").agg(F.count(F.lit(1)).alias("count"), *rating_sums())
    totals = (stored.unionByName(later).groupBy(F.col("product_id").alias("_product"), F.col("version").alias("_version"))
              .agg(*[F.sum(c).alias(c) for c in ("count", "rating_sum", "rated")]))

    started = placed.filter("starts = 1").select("seq", "version")
    versions = (products.select("product_id", F.lit(0).alias("version"), "product_name", "product_description")
                .unionByName(changed.join(started, "seq").select("product_id", "version", cut_to("product_name", 150).alias("product_name"),
                                                                 "product_description")))
    return (versions.join(totals, (F.col("product_id") == F.col("_product")) & (F.col("version") == F.col("_version")), "left")
            .select("product_id", "version", "product_name", "product_description", F.col("count").alias("review_count"),
                    truncated_ratio("rating_sum", "rated", 1).alias("average_rating")))
