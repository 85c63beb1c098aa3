"""Streaming jobs: read a table or log as a stream, keep results current as
data arrives, and return the final result read back from what the stream wrote.

Each job checkpoints under its run folder, so running it again on the same
folder resumes where it stopped: no request is lost or applied twice.
A micro-batch takes all files that have arrived since the last one, so that
requests waiting together are settled in ``seq`` order whatever their files;
``files_per_batch`` bounds it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import changes
from reviewlake.operators.changes import assess_signups, new_accounts, run_clock
from reviewlake.schemas import PUBLIC_USER_COLUMNS, REQUEST_LOGS, REVIEW_COLUMNS
from reviewlake.session import new_run_dir
from reviewlake.sources.current import CurrentTable, committed_folders
from reviewlake.sources.tables import (commit_attempt, committed_attempt, high_water_of,
                                       load_table, new_attempt, run_salt, table_path)
from reviewlake.streaming import current
from reviewlake.streaming import operators as ops
from reviewlake.streaming.sources import stream_table


def _until_caught_up(df: DataFrame, run_dir: str, name: str, mode: str,
                     sink: Callable[[DataFrame, int], None] | None = None,
                     path: str | None = None) -> None:
    writer = (df.writeStream.outputMode(mode).trigger(availableNow=True)
              .option("checkpointLocation", f"{run_dir}/_checkpoints/{name}"))
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    writer.start().awaitTermination()


def _append_batch(path: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return sink


def _once_per_batch(spark: SparkSession, run_dir: str,
                    write: Callable[[DataFrame, int, str], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch sink whose outputs are committed exactly once per batch
    id: they go to a fresh attempt folder, and a commit marker naming it is
    written last. A batch replayed after a failure finds its marker and is
    skipped, or, if it never committed, writes a new attempt beside the old."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        folder = f"{run_dir}/batches/{batch_id:012d}"
        if committed_attempt(spark, folder) is not None:
            return
        name, attempt = new_attempt(folder)
        write(batch, batch_id, attempt)
        commit_attempt(spark, folder, name)
    return sink


def _committed(spark: SparkSession, run_dir: str, output: str,
               before: int | None = None) -> DataFrame | None:
    """Union of one output over committed micro-batches (optionally only
    those with a lower batch id). Only the list of committed attempt folders,
    one name per batch, passes through the Spark driver."""
    paths = [f"{folder}/{output}" for batch, folder in committed_folders(spark, f"{run_dir}/batches").items()
             if before is None or batch < before]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def run_live_product_ratings(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per-product review counts and one-place truncated averages, updated
    after every arrival batch of reviews."""
    run_dir = out_dir or new_run_dir(spark, "live_product_ratings")
    reviews = stream_table(spark, tables_dir, "reviews", files_per_batch)
    totals = ops.review_totals_stream(reviews)
    updates = f"{run_dir}/updates"
    _until_caught_up(totals, run_dir, "ratings", "update",
                     lambda b, i: _append_batch(updates)(ops.ratings_view(b), i))
    return ops.latest_per_key(spark.read.parquet(updates), ["reviews_product_id"])


def run_daily_review_counts_stream(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Reviews per product and UTC day, late arrivals counted in their day."""
    run_dir = out_dir or new_run_dir(spark, "daily_review_counts_stream")
    reviews = stream_table(spark, tables_dir, "reviews", files_per_batch)
    counts = ops.daily_counts_stream(reviews)
    updates = f"{run_dir}/updates"
    _until_caught_up(counts, run_dir, "daily", "update", _append_batch(updates))
    return ops.latest_per_key(spark.read.parquet(updates), ["reviews_product_id", "day"])


def run_review_requests_stream(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Type and check review requests as they arrive; accepted reviews are
    appended to the reviews table (``reviews`` of each committed batch),
    rejected requests quarantined with reasons (``quarantine``).

    Each micro-batch is checked like a batch of the log: users and products
    are probed with the batch's distinct keys, never shuffled to it. Ids are
    the snapshot's high-water mark plus ``seq``, so they never collide."""
    run_dir = out_dir or new_run_dir(spark, "review_requests_stream")
    reviews_path = table_path(tables_dir, "reviews")
    hw = high_water_of(spark, reviews_path, "review_id")
    users = load_table(spark, tables_dir, "users")
    products = load_table(spark, tables_dir, "products")
    reviews = load_table(spark, tables_dir, "reviews")

    def write(batch: DataFrame, batch_id: int, attempt: str) -> None:
        change = changes.insert_reviews(reviews, users, products, batch, run_clock(), hw)
        change.returning.write.parquet(f"{attempt}/reviews")
        change.outcome.write.parquet(f"{attempt}/outcome")
        (batch.join(change.rejected, "seq")
         .write.parquet(f"{attempt}/quarantine"))
        change.release()

    requests = stream_table(spark, tables_dir, "review_requests", files_per_batch)
    _until_caught_up(requests, run_dir, "requests", "append",
                     _once_per_batch(spark, run_dir, write))
    return _committed(spark, run_dir, "outcome")


def run_signup_requests_stream(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Validate signups as they arrive; emails taken by stored accounts or by
    signups accepted in earlier micro-batches (kept on disk, so across
    restarts) are refused; accepted accounts are appended to the users table
    (``accounts`` of each committed batch). Within a micro-batch the lowest
    ``seq`` of an email wins."""
    run_dir = out_dir or new_run_dir(spark, "signup_requests_stream")
    users = load_table(spark, tables_dir, "users")
    salt = run_salt(spark, run_dir)

    def write(batch: DataFrame, batch_id: int, attempt: str) -> None:
        known = users.select("email")
        earlier = _committed(spark, run_dir, "accounts", before=batch_id)
        if earlier is not None:
            known = known.unionByName(earlier.select("email"))
        assessed = assess_signups(known, batch, salt).persist()
        new_accounts(assessed).write.parquet(f"{attempt}/accounts")
        assessed.select("seq", "status", "user_id").write.parquet(f"{attempt}/outcome")
        assessed.unpersist()

    requests = stream_table(spark, tables_dir, "signup_requests", files_per_batch)
    _until_caught_up(requests, run_dir, "signups", "append",
                     _once_per_batch(spark, run_dir, write))
    return _committed(spark, run_dir, "outcome")


def run_profile_patches_stream(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Keep accounts current as profile edits arrive, allowing only each
    account's own caller; returns the touched accounts in final form."""
    run_dir = out_dir or new_run_dir(spark, "profile_patches_stream")
    users = load_table(spark, tables_dir, "users")
    patches = stream_table(spark, tables_dir, "profile_patches", files_per_batch)
    state = ops.accepted_patch_state(patches)
    updates = f"{run_dir}/users_updates"
    _until_caught_up(state, run_dir, "patches", "update",
                     lambda b, i: _append_batch(updates)(ops.overlay_users(users, b), i))
    return ops.latest_per_key(spark.read.parquet(updates), ["user_id"]).select(*PUBLIC_USER_COLUMNS)


def run_request_log_ingest(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Merge the nine request logs, read as streams, into one journal."""
    run_dir = out_dir or new_run_dir(spark, "request_log_ingest")
    streams = [ops.journal_rows(stream_table(spark, tables_dir, name, files_per_batch), name)
               for name in REQUEST_LOGS]
    journal = reduce(lambda a, b: a.unionByName(b), streams)
    _until_caught_up(journal, run_dir, "journal", "append", path=f"{run_dir}/journal")
    return spark.read.parquet(f"{run_dir}/journal")


def _stream_logs(spark: SparkSession, tables_dir: str, names: list[str], files_per_batch: int | None) -> DataFrame:
    """Several request logs as one stream, told apart by ``log``."""
    streams = [stream_table(spark, tables_dir, name, files_per_batch).withColumn("log", F.lit(name)) for name in names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def current_reviews(spark: SparkSession, run_dir: str) -> CurrentTable:
    """The reviews table of a run of :func:`run_current_reviews_stream`, to be read at
    any time, also while the stream runs."""
    return CurrentTable(spark, f"{run_dir}/reviews", current.CURRENT_REVIEWS, current.REVIEW_CHANGES, current.merge_reviews)


def run_current_reviews_stream(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None,
                               files_per_batch: int | None = None,
                               merge_after: int = 16) -> DataFrame:
    """Keep one readable reviews table while new reviews, overwrites and deletes stream
    in; every read of :func:`current_reviews` shows all requests applied by then.

    An overwrite or delete reaches the stored reviews only, whenever it arrives; the
    highest ``seq`` of a review's overwrites wins. Refused requests are kept with
    their reasons."""
    run_dir = out_dir or new_run_dir(spark, "current_reviews_stream")
    table = current_reviews(spark, run_dir)
    table.merge_after = merge_after
    table.start(current.first_reviews(load_table(spark, tables_dir, "reviews")))
    split = current.split_review_requests(
        load_table(spark, tables_dir, "users"), load_table(spark, tables_dir, "products"),
        high_water_of(spark, table_path(tables_dir, "reviews"), "review_id"))
    _until_caught_up(_stream_logs(spark, tables_dir, current.REVIEW_LOGS, files_per_batch), run_dir, "reviews",
                     "append", table.sink(split))
    return table.read().select(*REVIEW_COLUMNS)


def current_users(spark: SparkSession, run_dir: str) -> CurrentTable:
    """The users table of a run of :func:`run_current_users_stream`, passwords included."""
    return CurrentTable(spark, f"{run_dir}/users", current.CURRENT_USERS, current.USER_CHANGES, current.merge_users)


def refused_user_requests(table: CurrentTable) -> DataFrame:
    """Every refused signup and profile edit so far: ``seq`` and ``reason``."""
    return table.rejected().unionByName(current.overtaken_signups(table.changes("accounts")))


def run_current_users_stream(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None,
                             files_per_batch: int | None = None,
                             merge_after: int = 16) -> DataFrame:
    """Keep one readable users table while signups and profile edits stream in.

    Of all signups with one email the lowest ``seq`` gets the account, even if it
    arrives last; per edited field the highest ``seq`` wins. Passwords stay in the
    table; the result has the public columns."""
    run_dir = out_dir or new_run_dir(spark, "current_users_stream")
    users = load_table(spark, tables_dir, "users")
    table = current_users(spark, run_dir)
    table.merge_after = merge_after
    table.start(current.first_users(users))
    _until_caught_up(_stream_logs(spark, tables_dir, current.USER_LOGS, files_per_batch), run_dir, "users",
                     "append", table.sink(current.split_user_requests(users, run_salt(spark, run_dir))))
    return table.read().select(*PUBLIC_USER_COLUMNS)
