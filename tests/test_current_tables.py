"""Tables kept current by streams: readable after every batch, whatever the batches."""

import os

from pyspark.sql import functions as F

from reviewlake.operators import changes
from reviewlake.operators.ratings import distinct_reviews
from reviewlake.plans import stream_jobs
from reviewlake.schemas import PUBLIC_USER_COLUMNS, REVIEW_COLUMNS
from reviewlake.sources.current import CurrentTable
from reviewlake.sources.tables import load_table
from tests.compare import spark_rows
from tests.conftest import data_root

REVIEW_PARTS = ["user_id", "reviews_product_id", "review_message", "rating"]


def scattered(spark, tables, target, logs, others):
    """Copies of the tables whose logs lie in three files each, in no order."""
    for log in logs:
        rows = spark.read.parquet(f"{tables}/{log}.parquet")
        for part in range(3):
            rows.filter(F.pmod(F.hash("seq"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{target}/{log}.parquet")
    for name in others:
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return target


def test_current_reviews_equal_applying_the_logs_at_once(spark, out_dir):
    tables = os.path.join(data_root(), "odd")
    users, products, reviews, new, updates, deletes = (load_table(spark, tables, n) for n in (
        "users", "products", "reviews", "review_requests", "review_updates", "review_deletes"))
    want, _ = changes.changed_reviews(distinct_reviews(reviews), users, products, new, updates, deletes)
    split = scattered(spark, tables, f"{out_dir}/tables", ["review_requests", "review_updates", "review_deletes"],
                      ["users", "products", "reviews"])
    runs = [stream_jobs.run_current_reviews_stream(spark, tables, f"{out_dir}/whole"),
            stream_jobs.run_current_reviews_stream(spark, split, f"{out_dir}/split", files_per_batch=1),
            stream_jobs.run_current_reviews_stream(spark, split, f"{out_dir}/split", files_per_batch=1)]  # goes on: nothing new
    for got in runs:
        assert got.columns == REVIEW_COLUMNS
        assert spark_rows(got.select(*REVIEW_PARTS)) == spark_rows(want.select(*REVIEW_PARTS))
        assert got.select("review_id").distinct().count() == got.count()
    refused = [stream_jobs.current_reviews(spark, f"{out_dir}/{run}").rejected() for run in ("whole", "split")]
    assert spark_rows(refused[0]) == spark_rows(refused[1]) != []


def test_current_reviews_are_readable_after_every_batch(spark, small_tables, out_dir, monkeypatch):
    counts = []
    split = scattered(spark, small_tables, f"{out_dir}/tables", ["review_requests"], ["users", "products", "reviews"])
    for log in ("review_updates", "review_deletes"):
        spark.read.parquet(f"{small_tables}/{log}.parquet").limit(0).write.parquet(f"{split}/{log}.parquet")
    table = stream_jobs.current_reviews(spark, f"{out_dir}/run")
    sink = CurrentTable.sink

    def watched(self, split):
        write = sink(self, split)

        def then_read(batch, batch_id):
            write(batch, batch_id)
            counts.append(table.read().count())
        return then_read

    monkeypatch.setattr(CurrentTable, "sink", watched)
    final = stream_jobs.run_current_reviews_stream(spark, split, f"{out_dir}/run", files_per_batch=1)
    assert counts == sorted(counts) and len(set(counts)) >= 3 and counts[-1] == final.count()


def test_merging_into_a_new_base_changes_nothing(spark, small_tables, out_dir):
    split = scattered(spark, small_tables, f"{out_dir}/tables", ["review_requests", "review_updates", "review_deletes"],
                      ["users", "products", "reviews"])
    want = stream_jobs.run_current_reviews_stream(spark, small_tables, f"{out_dir}/a").select(*REVIEW_PARTS)
    got = stream_jobs.run_current_reviews_stream(spark, split, f"{out_dir}/b", files_per_batch=1,
                                                 merge_after=1).select(*REVIEW_PARTS)
    assert len(os.listdir(f"{out_dir}/b/reviews/bases")) > 2
    assert spark_rows(got) == spark_rows(want)


def test_current_users_equal_applying_the_logs_at_once(spark, out_dir):
    tables = os.path.join(data_root(), "odd")
    users, signups, edits = (load_table(spark, tables, n) for n in ("users", "signup_requests", "profile_patches"))
    created = changes.signup_batch(users, signups, "any")
    want = changes.profile_edit_batch(created.table, edits).table.select(*PUBLIC_USER_COLUMNS[1:])
    split = scattered(spark, tables, f"{out_dir}/tables", ["signup_requests", "profile_patches"], ["users"])
    for run, source, files in (("whole", tables, None), ("split", split, 1), ("split", split, 1)):
        got = stream_jobs.run_current_users_stream(spark, source, f"{out_dir}/{run}", files_per_batch=files)
        assert got.columns == PUBLIC_USER_COLUMNS
        assert spark_rows(got.drop("user_id")) == spark_rows(want)
        assert got.select("user_id").distinct().count() == got.count()
    refused = [stream_jobs.refused_user_requests(stream_jobs.current_users(spark, f"{out_dir}/{run}")) for run in ("whole", "split")]
    assert spark_rows(refused[0]) == spark_rows(refused[1]) != []
    assert stream_jobs.current_users(spark, f"{out_dir}/split").read().filter("signup_seq is not null and password is null").count() == 0
