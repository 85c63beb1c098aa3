"""The distinct-reviewer estimate stays within 5% of the exact count."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlake.plans import catalog_jobs
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_distinct_reviewers_within_bound(spark, folder):
    tables = os.path.join(data_root(), folder)
    est = catalog_jobs.run_approx_distinct_reviewers(spark, tables)
    exact = (spark.read.parquet(f"{tables}/reviews.parquet").groupBy("reviews_product_id")
             .agg(F.count_distinct("user_id").alias("exact")))
    rows = est.join(exact, "reviews_product_id", "full").collect()
    assert rows and all(r.reviewers is not None and r.exact is not None for r in rows)
    assert all(abs(r.reviewers - r.exact) <= 0.05 * r.exact and r.reviewers >= 1 for r in rows)


def test_products_with_few_reviewers_stay_within_bound(spark):
    from reviewlake.operators.ratings import approx_distinct_reviewers
    rows = (spark.range(4000).withColumn("exact", 10 + F.col("id") % 11)
            .select(F.col("id").alias("reviews_product_id"), "exact", F.explode(F.expr("sequence(1, exact)")).alias("k"))
            .withColumn("user_id", F.md5(F.concat_ws("-", "reviews_product_id", "k"))))
    exact = rows.groupBy("reviews_product_id").agg(F.first("exact").alias("exact"))
    wrong = approx_distinct_reviewers(rows).join(exact, "reviews_product_id").filter("abs(reviewers - exact) > 0.05 * exact")
    assert wrong.count() == 0
