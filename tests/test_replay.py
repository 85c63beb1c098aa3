"""Replaying interleaved logs: each request sees the state its predecessors
left. Request bodies are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlake.operators.replay import replay_request_logs
from reviewlake.schemas import REQUEST_LOGS
from tests.fixture import fixture_tables, uid


def logs_from(spark, rows):
    now = dt.datetime(2025, 1, 2)
    out = {}
    for name, schema in REQUEST_LOGS.items():
        fields = schema.names[2:]
        data = [(seq, now, *[body.get(f) for f in fields]) for seq, n, body in rows if n == name]
        out[name] = spark.createDataFrame(data, schema)
    return out


@pytest.fixture(scope="module")
def replayed(spark):
    users, products, reviews = fixture_tables(spark)
    rows = [
        (1, "product_deletes", {"product_id": "3"}),
        (2, "review_requests", {"reviews_product_id": "3", "user_id": uid(1), "rating": "4"}),
        (3, "review_deletes", {"review_id": "4"}),
        (4, "review_deletes", {"review_id": "5"}),
        (5, "product_deletes", {"product_id": "2"}),
        (6, "review_updates", {"review_id": "1", "review_message": "fine", "rating": "3"}),
        (7, "review_updates", {"review_id": "4", "rating": "1"}),
        (8, "product_updates", {"product_id": "2", "product_name": "N", "product_description": "d"}),
        (9, "login_requests", {"email": "ada@example.com", "password": "x"}),
        (10, "signup_requests", {"first_name": "C", "last_name": "D", "email": "cd@example.com",
                                 "password": "p"}),
        (11, "login_requests", {"email": "cd@example.com", "password": "x"}),
        (12, "review_requests", {"reviews_product_id": "1", "user_id": uid(3), "rating": "5"}),
        (13, "product_deletes", {"product_id": "1"}),
        (14, "profile_patches", {"actor_id": uid(3), "user_id": uid(3), "first_name": "Bea"}),
        (15, "review_deletes", {"review_id": "4"}),
        (16, "review_deletes", {"review_id": "7"}),
    ]
    return replay_request_logs(users, products, reviews, logs_from(spark, rows), 3, 5, "salt")


def test_outcomes(replayed):
    got = {r.seq: r.status for r in replayed.outcome.collect()}
    assert got == {1: "deleted", 2: "unknown product", 3: "accepted", 4: "accepted",
                   5: "deleted", 6: "accepted", 7: "not_found", 8: "not_found", 9: "matched",
                   10: "accepted", 11: "matched", 12: "accepted", 13: "has_reviews",
                   14: "accepted", 15: "not_found", 16: "not_found"}


def test_snapshots(replayed):
    assert sorted(r.product_id for r in replayed.products.collect()) == [1]
    reviews = {r.review_id: r for r in replayed.reviews.collect()}
    assert sorted(reviews) == [1, 2, 3, 17]
    assert (reviews[1].review_message, reviews[1].rating) == ("fine", 3)
    users = {r.email: r for r in replayed.users.collect()}
    assert "cd@example.com" in users and users["bo@example.com"].first_name == "Bea"
    assert replayed.users.filter(F.col("password").isNull()).count() == 0


def _only(spark, tables, keep):
    from reviewlake.sources.tables import load_table
    return {n: (load_table(spark, tables, n) if n == keep else
                spark.createDataFrame([], schema)) for n, schema in REQUEST_LOGS.items()}


@pytest.mark.parametrize("log_name", ["review_requests", "product_deletes", "review_updates",
                                      "signup_requests"])
def test_single_log_replay_matches_batch_job(spark, small_tables, log_name):
    from reviewlake.operators import changes
    from reviewlake.sources.tables import load_table
    users, products, reviews = (load_table(spark, small_tables, n)
                                for n in ("users", "products", "reviews"))
    phw = products.agg(F.max("product_id")).first()[0]
    rhw = reviews.agg(F.max("review_id")).first()[0]
    clock = changes.run_clock(dt.datetime(2025, 1, 1))
    result = replay_request_logs(users, products, reviews, _only(spark, small_tables, log_name),
                                 phw, rhw, "salt", clock)
    status = {r.seq: r.status for r in result.outcome.collect()}
    log = load_table(spark, small_tables, log_name)
    if log_name == "review_requests":
        batch = changes.insert_reviews(reviews, users, products, log, clock, rhw)
        assert {r.seq for r in batch.outcome.collect() if r.accepted} == \
            {s for s, v in status.items() if v == "accepted"}
        assert sorted(result.reviews.collect()) == sorted(batch.table.collect())
    elif log_name == "product_deletes":
        batch = changes.delete_products(products, reviews, log)
        assert {r.seq: r.outcome for r in batch.outcome.collect()} == status
        assert sorted(result.products.collect()) == sorted(batch.table.collect())
    elif log_name == "review_updates":
        batch = changes.update_reviews(reviews, log)
        assert {r.seq for r in batch.outcome.collect() if r.accepted} >= \
            {s for s, v in status.items() if v == "accepted"}
        assert sorted(result.reviews.collect()) == sorted(batch.table.collect())
    else:
        batch = changes.signup_batch(users, log, "salt")
        assert {r.seq: r.status for r in batch.outcome.collect()} == status
        assert sorted(result.users.collect()) == sorted(batch.table.collect())
