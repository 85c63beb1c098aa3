"""Re-running a stopped job applies nothing twice; streams match batch
results and resume without counting anything twice."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import ratings
from reviewlake.plans import read_jobs, stream_jobs
from tests.compare import spark_rows


@pytest.mark.parametrize("order", [("whole", "part"), ("part", "whole")])
def test_a_file_without_a_declared_column_is_refused(spark, small_tables, out_dir, order):
    from reviewlake.sources.tables import SchemaMismatch, load_table
    reviews = spark.read.parquet(f"{small_tables}/reviews.parquet").limit(50).coalesce(1)
    for kind in order:
        (reviews if kind == "whole" else reviews.drop("rating")).write.mode("append").parquet(f"{out_dir}/reviews.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, out_dir, "reviews")


def test_write_snapshot_round_trip(spark, small_tables, out_dir):
    src = spark.read.parquet(f"{small_tables}/reviews.parquet")
    back = read_jobs.run_write_snapshot(spark, small_tables, os.path.join(out_dir, "snap"))
    assert spark_rows(back) == spark_rows(src)
    assert src.schema == back.schema


def _split_tables(spark, small_tables, target, parts=3):
    """A tables folder whose reviews are stored as several files."""
    reviews = spark.read.parquet(f"{small_tables}/reviews.parquet")
    reviews.repartition(parts).write.parquet(f"{target}/reviews.parquet")
    for name in ("users", "products"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return reviews


def test_live_ratings_stream_equals_batch_and_resumes(spark, small_tables, out_dir):
    tables = os.path.join(out_dir, "tables")
    reviews = _split_tables(spark, small_tables, tables)
    run = os.path.join(out_dir, "run")
    want = spark_rows(ratings.product_rating_stats(reviews))
    assert spark_rows(stream_jobs.run_live_product_ratings(spark, tables, run)) == want
    # Restart with nothing new: same result.
    assert spark_rows(stream_jobs.run_live_product_ratings(spark, tables, run)) == want
    # A late file repeating some reviews adds nothing; new reviews count once.
    extra = reviews.limit(50).union(reviews.limit(5).withColumn("review_id", F.col("review_id") + 10**9))
    extra.write.mode("append").parquet(f"{tables}/reviews.parquet")
    want2 = spark_rows(ratings.product_rating_stats(spark.read.parquet(f"{tables}/reviews.parquet")))
    assert spark_rows(stream_jobs.run_live_product_ratings(spark, tables, run)) == want2


def test_request_journal_holds_every_request_once(spark, small_tables, out_dir):
    journal = stream_jobs.run_request_log_ingest(spark, small_tables, out_dir)
    total = sum(spark.read.parquet(f"{small_tables}/{n}.parquet").count() for n in (
        "signup_requests", "login_requests", "profile_patches", "product_requests",
        "review_requests", "review_updates", "product_updates", "review_deletes",
        "product_deletes"))
    assert journal.count() == total == journal.select("seq").distinct().count()
    again = stream_jobs.run_request_log_ingest(spark, small_tables, out_dir)
    assert again.count() == total


def _split_log(spark, small_tables, target, name, parts=3):
    """A tables folder whose ``name`` log is stored as several files, in seq
    ranges, beside single-file copies of the snapshots."""
    import time
    log = spark.read.parquet(f"{small_tables}/{name}.parquet")
    bounds = log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    # Written one after another, as a log arrives: file order is seq order.
    for low, high in zip(edges, edges[1:]):
        part = log
        if low is not None:
            part = part.filter(log.seq > low)
        if high is not None:
            part = part.filter(log.seq <= high)
        part.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
        time.sleep(1.1)
    for table in ("users", "products", "reviews"):
        spark.read.parquet(f"{small_tables}/{table}.parquet").write.parquet(
            f"{target}/{table}.parquet")


def test_unique_snapshot_skips_dedup_with_same_result(spark, small_tables, out_dir):
    from reviewlake.operators.ratings import product_catalog
    from reviewlake.sources.tables import load_table
    repaired = read_jobs.run_dedupe_reviews(spark, small_tables, os.path.join(out_dir, "r"))
    products = load_table(spark, small_tables, "products")
    checked = product_catalog(products, repaired)
    trusted = product_catalog(products, repaired, unique=True)
    assert spark_rows(trusted) == spark_rows(checked)

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert exchanges(trusted) < exchanges(checked)


def test_unique_switch_agrees_for_user_and_product_rollups(spark, small_tables, out_dir):
    from reviewlake.operators import documents, ratings
    from reviewlake.sources.tables import load_table
    repaired = read_jobs.run_dedupe_reviews(spark, small_tables, os.path.join(out_dir, "r"))
    users = load_table(spark, small_tables, "users")
    products = load_table(spark, small_tables, "products")
    pairs = [
        (ratings.user_activity(products, repaired), ratings.user_activity(products, repaired, True)),
        (ratings.user_review_counts(users, repaired),
         ratings.user_review_counts(users, repaired, True)),
        (ratings.product_written_counts(products, repaired),
         ratings.product_written_counts(products, repaired, True)),
        (documents.user_detail(users, products, repaired),
         documents.user_detail(users, products, repaired, True)),
        (documents.product_detail(users, products, repaired),
         documents.product_detail(users, products, repaired, True)),
        (documents.product_review_summary(products, repaired),
         documents.product_review_summary(products, repaired, True)),
    ]
    for checked, trusted in pairs:
        assert spark_rows(trusted) == spark_rows(checked)
