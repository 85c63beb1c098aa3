"""Product scores in which reliable reviewers count for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.positions import with_global_position
from reviewlake.operators.ratings import distinct_reviews
from reviewlake.schemas import RATING_MAX, RATING_MIN
from reviewlake.session import new_run_dir

SETTLED = 1e-11


def trusted_product_ratings(reviews: DataFrame) -> DataFrame:
    """(reviews_product_id, rating_count, score): per product the mean of its ratings from 1
    to 5, weighted by reviewer. With n ratings whose squared distances from their products'
    scores add up to s, a reviewer weighs sqrt((n + 5) / (s + 20)).

    Scores start as plain means; weights and scores are then worked out in turn until no
    score moves. Every turn lowers the sum over reviewers of sqrt((n + 5) * (s + 20)),
    which has one lowest point, so any start ends at the same scores.

    Ratings are summed up per reviewer and product once, and reviewers numbered, since every
    turn moves these rows and a number is far shorter than a ``user_id``. A turn is two joins
    with small rows, each followed by partial sums; skewed products and reviewers are split
    by adaptive execution. Each turn's scores are written, so lost work restarts from there.
    """
    spark, folder = reviews.sparkSession, new_run_dir(reviews.sparkSession, "trusted-ratings")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rating = F.col("rating").cast("long")
    named = kept(distinct_reviews(reviews, ["user_id", "reviews_product_id", "rating"])
                 .filter(F.col("rating").between(RATING_MIN, RATING_MAX))
                 .groupBy("user_id", "reviews_product_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares"),
                      F.min(rating).alias("lowest"), F.max(rating).alias("highest")), "named-pairs")
    numbers = with_global_position(named.select(F.col("user_id").alias("_user")).distinct(), [F.asc("_user")], "reviewer")
    pairs = kept(named.join(numbers, F.col("user_id").eqNullSafe(F.col("_user"))).drop("user_id", "_user"), "pairs")
    scores = kept(pairs.groupBy("reviews_product_id").agg(
        F.sum("n").alias("rating_count"), (F.sum("total") / F.sum("n")).alias("score"), F.lit(1.0).alias("moved")), "scores-0")
    turn = 0
    while (scores.agg(F.max("moved")).first()[0] or 0.0) > SETTLED:
        turn += 1
        before = scores.select("reviews_product_id", F.col("score").alias("before"))
        far = F.col("squares") - 2 * F.col("before") * F.col("total") + F.col("n") * F.col("before") * F.col("before")
        weights = (pairs.join(before, "reviews_product_id").groupBy("reviewer")
                   .agg(F.sqrt((F.sum("n") + 5) / (F.sum(far) + 20)).alias("weight")))
        mean = F.sum(F.col("weight") * F.col("total")) / F.sum(F.col("weight") * F.col("n"))
        # Rounding errors mustn't carry a score past its product's own ratings.
        score = F.greatest(F.min("lowest").cast("double"), F.least(F.max("highest").cast("double"), mean))
        after = (pairs.join(weights, "reviewer").groupBy("reviews_product_id")
                 .agg(F.sum("n").alias("rating_count"), score.alias("score")))
        scores = kept(after.join(before, "reviews_product_id").select(
            "reviews_product_id", "rating_count", "score", F.abs(F.col("score") - F.col("before")).alias("moved")), f"scores-{turn}")
    # Digits beyond these depend on the order in which Spark adds numbers up.
    return scores.select("reviews_product_id", "rating_count", F.round("score", 10).alias("score"))
