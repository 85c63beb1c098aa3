"""Replay all nine request logs against the snapshots under a tables folder,
writing the next users, products and reviews snapshots and every request's
outcome. Re-running on the same run folder returns the committed result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.changes import run_clock
from reviewlake.operators.replay import replay_request_logs
from reviewlake.schemas import REQUEST_LOGS
from reviewlake.session import new_run_dir
from reviewlake.sources.tables import (commit_attempt, committed_attempt, high_water_of,
                                       load_table, new_attempt, next_high_water, run_salt, table_path,
                                       write_snapshot)


def run_replay_request_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            run_time: datetime | None = None) -> DataFrame:
    """Returns one row per request of every log: seq, log_name, status."""
    run_dir = out_dir or new_run_dir(spark, "replay_request_logs")
    done = committed_attempt(spark, run_dir)
    if done is None:
        name, attempt = new_attempt(run_dir)
        phw = high_water_of(spark, table_path(tables_dir, "products"), "product_id")
        rhw = high_water_of(spark, table_path(tables_dir, "reviews"), "review_id")
        logs = {n: load_table(spark, tables_dir, n) for n in REQUEST_LOGS}
        result = replay_request_logs(load_table(spark, tables_dir, "users"),
                                     load_table(spark, tables_dir, "products"),
                                     load_table(spark, tables_dir, "reviews"),
                                     logs, phw, rhw, run_salt(spark, run_dir), run_clock(run_time))
        write_snapshot(result.users, f"{attempt}/users", "user_id")
        write_snapshot(result.products, f"{attempt}/products", "product_id",
                       next_high_water(phw, result.new_product_ids, "product_id"))
        write_snapshot(result.reviews, f"{attempt}/reviews", "review_id",
                       next_high_water(rhw, result.new_review_ids, "review_id"))
        result.outcome.write.parquet(f"{attempt}/outcome")
        commit_attempt(spark, run_dir, name)
        done = f"{run_dir}/{name}"
    return spark.read.parquet(f"{done}/outcome")
