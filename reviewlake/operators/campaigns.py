"""Signs of arranged reviews: sudden bursts for one product, and owners who review each
other's products. Rows that repeat a ``review_id`` count as one review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.expressions import rating_sums, truncated_ratio
from reviewlake.operators.positions import running_total
from reviewlake.operators.ratings import distinct_reviews

DAY = 86_400_000_000  # microseconds
WEEK, QUARTER = 7 * DAY, 91 * DAY


def busy_times(reviews: DataFrame, least: int = 4, times_usual: int = 5) -> DataFrame:
    """(reviews_product_id, at): the times in microseconds at which a product's last 7 days
    held at least ``least`` reviews and ``times_usual`` times as many as a week of the 12
    before. ``reviews`` has each review once, with its time ``at``.

    Both numbers are differences of a running count, looked up at a review's time and 7
    and 91 days earlier. The count is summed up in pieces of an hour, so neither a
    product with a large share of all reviews nor a long window fills one task.
    """
    times = reviews.groupBy("reviews_product_id", "at").agg(F.count(F.lit(1)).alias("n"))
    # The running count goes by ``step``; a look-up comes after the reviews of its time.
    lookups = times.select("reviews_product_id", F.explode(F.array(*[
        F.struct(F.col("at"), F.lit(back).alias("back"), ((F.col("at") - back) * 2 + (0 if back == 0 else 1)).alias("step"),
                 (F.col("n") if back == 0 else F.lit(0).cast("long")).alias("n")) for back in (0, WEEK, QUARTER)])).alias("e"))
    counted = running_total(lookups.select("reviews_product_id", "e.*"), "reviews_product_id", "step", "n", "so_far", 2 * DAY // 24)
    until = counted.groupBy("reviews_product_id", "at").agg(
        *[F.max(F.when(F.col("back") == back, F.col("so_far"))).alias(name)
          for back, name in ((0, "now"), (WEEK, "week_ago"), (QUARTER, "quarter_ago"))])
    in_week, before = F.col("now") - F.col("week_ago"), F.col("week_ago") - F.col("quarter_ago")
    return until.filter((in_week >= least) & (12 * in_week >= times_usual * before)).select("reviews_product_id", "at")


def review_bursts(reviews: DataFrame) -> DataFrame:
    """Per burst of reviews of a product: its first and last time, number of reviews and
    average rating. A burst is made of busy weeks (see :func:`busy_times`) that share reviews.

    A week ends with a review, so two weeks share one exactly if their ends are less than
    7 days apart.
    """
    once = distinct_reviews(reviews, ["reviews_product_id", "rating", "created_at"]).withColumn("at", F.unix_micros("created_at"))
    # All ends within one day belong together: one row per product and day is left to chain.
    days = (busy_times(once).groupBy("reviews_product_id", F.floor(F.col("at") / DAY).alias("day"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    in_order = Window.partitionBy("reviews_product_id").orderBy("day")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= WEEK, F.lit(True)).cast("int")
    bursts = (days.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(in_order))
              .groupBy(F.col("reviews_product_id").alias("_product"), "burst")
              .agg((F.min("first") - WEEK).alias("after"), F.max("last").alias("until")))
    of_day = bursts.withColumn("_day", F.explode(F.sequence(F.floor(F.col("after") / DAY), F.floor(F.col("until") / DAY))))
    within = ((F.col("reviews_product_id") == F.col("_product")) & (F.floor(F.col("at") / DAY) == F.col("_day"))
              & (F.col("at") > F.col("after")) & (F.col("at") <= F.col("until")))
    return (once.join(of_day, within).groupBy("reviews_product_id", "burst")
            .agg(F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("review_count"), *rating_sums())
            .select("reviews_product_id", "started_at", "ended_at", "review_count",
                    truncated_ratio("rating_sum", "rated", 1).alias("average_rating")))


def traded_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pairs of accounts that reviewed products of each other, with the number of reviews
    and the average rating in both directions.

    Reviews are summed up per author and product before they meet the products, and per
    pair of accounts after, so no account's reviews or products are gathered.
    """
    written = (distinct_reviews(reviews, ["user_id", "reviews_product_id", "rating"])
               .groupBy(F.col("user_id").alias("author"), "reviews_product_id").agg(F.count(F.lit(1)).alias("n"), *rating_sums()))
    owners = products.filter("user_id is not null").select("product_id", F.col("user_id").alias("owner"))
    directed = written.join(owners, F.col("reviews_product_id") == F.col("product_id")).filter("author != owner")
    given = F.col("author") < F.col("owner")

    def total(name: str, way: Column) -> Column:
        return F.coalesce(F.sum(F.when(way, F.col(name))), F.lit(0))

    pairs = directed.groupBy(F.least("author", "owner").alias("user_id"), F.greatest("author", "owner").alias("other_user_id")).agg(
        *[total(name, way).alias(f"{side}_{name}") for side, way in (("given", given), ("received", ~given))
          for name in ("n", "rating_sum", "rated")])
    return pairs.filter("given_n > 0 and received_n > 0").select(
        "user_id", "other_user_id",
        F.col("given_n").alias("given_count"), truncated_ratio("given_rating_sum", "given_rated", 1).alias("given_average"),
        F.col("received_n").alias("received_count"), truncated_ratio("received_rating_sum", "received_rated", 1).alias("received_average"))
