"""Jobs that look for patterns in the reviews of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import campaigns, insights, listed, recommend, trust, versions
from reviewlake.session import new_run_dir
from reviewlake.sources.tables import load_table


def run_product_keywords(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """For every reviewed product, the words that set its reviews apart from those of
    other products, to show beside its rating."""
    return insights.product_keywords(load_table(spark, tables_dir, "reviews"), most)


def run_copied_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose text another account had already posted, with the review they copy,
    for moderators to look at."""
    return insights.copied_reviews(load_table(spark, tables_dir, "reviews"))


def run_reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reviewers came back in each month after that of their first review."""
    return insights.reviewer_retention(load_table(spark, tables_dir, "reviews"))


def run_recommend_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None, most: int = 10) -> DataFrame:
    """Products for every reviewer that they haven't reviewed yet, best first.

    First each reviewer's last review is hidden, to choose how much the learned fit
    counts beside a product's number of reviews. How many hidden products the lists
    and the plain lists of most reviewed products hold is written to ``report``."""
    run_dir = out_dir or new_run_dir(spark, "recommend_products")
    products, reviews = load_table(spark, tables_dir, "products"), load_table(spark, tables_dir, "reviews")
    numbers, pairs = recommend.reviewed_products(reviews)
    hidden = pairs.filter("is_last").join(products.select("product_id"), "product_id", "left_semi")
    found = recommend.found_by_weight(recommend.fit(products, numbers, pairs.filter("not is_last")), hidden, most)
    best = found.index(max(found))
    (spark.createDataFrame([(hidden.count(), found[best], found[0], recommend.WEIGHTS[best])],
                           "hidden bigint, found bigint, found_by_plain_lists bigint, weight double")
     .coalesce(1).write.json(f"{run_dir}/report"))
    return recommend.recommend(recommend.fit(products, numbers, pairs), numbers, recommend.WEIGHTS[best], most)


def run_trusted_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's score, with careless or fake ratings counting for less."""
    return trust.trusted_product_ratings(load_table(spark, tables_dir, "reviews"))


def run_product_version_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each version of a product was reviewed, so that a rewritten product can't live
    on old praise."""
    users, products, reviews, requests, updates = [
        load_table(spark, tables_dir, name) for name in ("users", "products", "reviews", "review_requests", "product_updates")]
    return versions.product_version_ratings(users, products, reviews, requests, updates)


def run_find_listed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product someone asks to list, those already listed under that name or one
    that looks like a misspelling of it."""
    return listed.find_listed_products(load_table(spark, tables_dir, "products"), load_table(spark, tables_dir, "product_requests"))


def run_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a product suddenly got far more reviews than usual, for moderators to look at."""
    return campaigns.review_bursts(load_table(spark, tables_dir, "reviews"))


def run_traded_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of product owners who review each other's products, for moderators to look at."""
    return campaigns.traded_reviews(load_table(spark, tables_dir, "products"), load_table(spark, tables_dir, "reviews"))
