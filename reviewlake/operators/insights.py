"""What reviews tell beyond their ratings: telling words, copied texts, returning
reviewers. Rows that repeat a ``review_id`` count as one review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.expressions import utc_day
from reviewlake.operators.ratings import distinct_reviews


def words_of(message: Column | str) -> Column:
    """The distinct words of a text, lower-cased. A word is an unbroken run of letters."""
    runs = F.split(message, r"[^\p{L}]+")
    return F.array_distinct(F.transform(F.filter(runs, lambda w: w != ""), F.lower))


def product_keywords(reviews: DataFrame, most: int = 10) -> DataFrame:
    """Per reviewed product, the ``most`` words that set its reviews apart: the number
    of its reviews with the word, times the logarithm of how rare the word is among
    products with any words.

    Counts are partial sums per (product, word), so a product with a large share of all
    reviews is reduced before it moves, and only its best words reach the ranking.
    """
    counts = (distinct_reviews(reviews, ["reviews_product_id", "review_message"])
              .select("reviews_product_id", F.explode(words_of("review_message")).alias("word"))
              .groupBy("reviews_product_id", "word").agg(F.count(F.lit(1)).alias("review_count")))
    spread = counts.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("_products"))
    products = counts.agg(F.count_distinct("reviews_product_id")).scalar()
    score = F.round(F.col("review_count") * F.log(products / F.col("_products")), 6)
    best = Window.partitionBy("reviews_product_id").orderBy(F.desc("score"), "word")
    return (counts.join(spread, F.col("word") == F.col("_word")).withColumn("score", score)
            .withColumn("position", F.row_number().over(best)).filter(F.col("position") <= most)
            .select("reviews_product_id", "position", "word", "review_count", "score"))


def compared_text(message: Column | str) -> Column:
    """A text as it is compared with others: lower-cased, with single spaces for all
    white space and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(message), r"[ \t\n\r]+", " "))


def copied_reviews(reviews: DataFrame, salts: int = 32) -> DataFrame:
    """Reviews whose text another account had posted under a lower id, with the first
    such review.

    Per text only the first reviews of two different authors matter: for any later
    review one of them is by someone else. So no pairs are formed, whatever share of
    all reviews one text has, and such a text's reviews are spread over ``salts`` tasks.
    """
    texts = (distinct_reviews(reviews, ["user_id", "reviews_product_id", "review_message"])
             .withColumn("text", compared_text("review_message")).filter("text != ''")
             .select("review_id", "user_id", "reviews_product_id", F.sha2("text", 256).alias("text")))
    by_author = texts.groupBy("text", "user_id").agg(F.min("review_id").alias("review_id"))
    earliest = Window.partitionBy("text").orderBy("review_id")
    first_two = (by_author.withColumn("place", F.row_number().over(earliest)).filter("place <= 2").groupBy("text")
                 .agg(F.min(F.struct("review_id", "user_id")).alias("first"), F.max(F.struct("review_id", "user_id")).alias("second"))
                 .filter("first != second"))
    sources = first_two.select(F.col("text").alias("_text"), "first", "second",
                               F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    same = (F.col("text") == F.col("_text")) & (F.pmod("review_id", F.lit(salts)) == F.col("_salt"))
    source = F.when(F.col("first.user_id") != F.col("user_id"), F.col("first")).otherwise(F.col("second"))
    return (texts.join(sources, same).withColumn("source", source).filter("source.review_id < review_id")
            .select("review_id", "user_id", "reviews_product_id", F.col("source.review_id").alias("source_review_id"),
                    F.col("source.user_id").alias("source_user_id")))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Per month of reviewers' first reviews, how many came back in each later month.

    A reviewer is reduced to the set of months in which they posted, map-side first, so
    repeated rows need no removing and a busy reviewer is one short list.
    """
    month = F.trunc(utc_day("created_at"), "month")
    months = reviews.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_reviewers"))
    whole = Window.partitionBy("cohort_month")  # one row per month: few
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_reviewers"))).over(whole)
    return counts.select("cohort_month", "months_later", size.alias("cohort_size"), "active_reviewers")
