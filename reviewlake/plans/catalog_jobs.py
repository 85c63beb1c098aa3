"""Catalog and rating jobs: each loads the snapshots from a tables folder and
returns the result DataFrame (lazy; nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import ratings
from reviewlake.sources.tables import load_table

# Defaults used when a job is run without its parameter.
DEFAULT_TOP_K = 10
DEFAULT_PRODUCT_ID = 1
DEFAULT_PRODUCT_TERM = "s"
DEFAULT_PRODUCT_PATTERN = "an"


def _pr(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, tables_dir, "products"), load_table(spark, tables_dir, "reviews")


def run_product_catalog(spark: SparkSession, tables_dir: str,
                        reviews_unique: bool = False) -> DataFrame:
    """Every product with review count and one-place truncated average.
    ``reviews_unique``: the reviews snapshot holds each review once."""
    return ratings.product_catalog(*_pr(spark, tables_dir), reviews_unique)


def run_top_rated_products(spark: SparkSession, tables_dir: str,
                           reviews_unique: bool = False) -> DataFrame:
    """The ranked catalog with positions: the site's flagship listing.
    ``reviews_unique``: the reviews snapshot holds each review once."""
    return ratings.top_rated_products(*_pr(spark, tables_dir), reviews_unique)


def run_top_rated_top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K,
                        reviews_unique: bool = False) -> DataFrame:
    """The first ``k`` products of the ranked catalog."""
    return ratings.top_rated_top_k(*_pr(spark, tables_dir), k, reviews_unique)


def run_product_with_rating(spark: SparkSession, tables_dir: str,
                            product_id: int = DEFAULT_PRODUCT_ID) -> DataFrame:
    """The catalog row of one product."""
    return ratings.product_with_rating(*_pr(spark, tables_dir), product_id)


def run_search_products(spark: SparkSession, tables_dir: str,
                        term: str = DEFAULT_PRODUCT_TERM) -> DataFrame:
    """Catalog rows whose name starts with a pattern, ignoring case."""
    return ratings.search_products(*_pr(spark, tables_dir), term)


def run_search_products_anywhere(spark: SparkSession, tables_dir: str,
                                 pattern: str = DEFAULT_PRODUCT_PATTERN) -> DataFrame:
    """Catalog rows whose name contains a match of a pattern, ignoring case."""
    return ratings.search_products_anywhere(*_pr(spark, tables_dir), pattern)


def run_product_rating_stats(spark: SparkSession, tables_dir: str,
                             reviews_unique: bool = False) -> DataFrame:
    """Per reviewed product id: count and one-place truncated average."""
    return ratings.product_rating_stats(load_table(spark, tables_dir, "reviews"), reviews_unique)


def run_average_rating_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed product id: two-place truncated average."""
    return ratings.average_rating_by_product(load_table(spark, tables_dir, "reviews"))


def run_product_average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: two-place truncated average, NULL without ratings."""
    return ratings.product_average_rating(*_pr(spark, tables_dir))


def run_product_written_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews carrying written text."""
    return ratings.product_written_counts(*_pr(spark, tables_dir))


def run_user_product_stats(spark: SparkSession, tables_dir: str,
                           user_id: str | None = None) -> DataFrame:
    """Per (reviewer, product id): latest time, count, truncated average."""
    return ratings.user_product_stats(load_table(spark, tables_dir, "reviews"), user_id)


def run_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (reviewer, existing product): activity with the product's owner."""
    return ratings.user_activity(*_pr(spark, tables_dir))


def run_user_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: written reviews, ratings and non-NULL messages."""
    return ratings.user_review_counts(load_table(spark, tables_dir, "users"),
                                      load_table(spark, tables_dir, "reviews"))


def run_approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed product id: estimated number of distinct reviewers."""
    return ratings.approx_distinct_reviewers(load_table(spark, tables_dir, "reviews"))


def run_product_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed product id: reviews at each rating 1 to 5, and others."""
    return ratings.product_rating_histogram(load_table(spark, tables_dir, "reviews"))


def run_monthly_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed product id and UTC month: count and truncated average."""
    return ratings.monthly_product_ratings(load_table(spark, tables_dir, "reviews"))


def run_reviewer_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's reviewers ranked by their written reviews."""
    return ratings.reviewer_leaderboard(load_table(spark, tables_dir, "users"),
                                        load_table(spark, tables_dir, "reviews"))
