"""Batch changes over the hand-made fixture. Request bodies are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from reviewlake.operators import changes, ratings
from reviewlake.schemas import REQUEST_LOGS
from tests.fixture import fixture_tables, uid


@pytest.fixture(scope="module")
def tables(spark):
    return fixture_tables(spark)


def log(spark, name, rows):
    now = dt.datetime(2025, 1, 2)
    fields = REQUEST_LOGS[name].names[2:]
    data = [(seq, now, *[body.get(f) for f in fields]) for seq, body in rows]
    return spark.createDataFrame(data, REQUEST_LOGS[name])


def by_seq(df, col):
    return {r.seq: r[col] for r in df.collect()}


def test_signups(spark, tables):
    users, _, _ = tables
    base = {"first_name": "N", "last_name": "M", "password": "p"}
    req = log(spark, "signup_requests", [
        (1, {**base, "email": "ada@example.com"}),
        (2, {**base, "email": "ADA@example.com"}),
        (3, {**base, "email": "new@example.com"}),
        (4, {**base, "email": "new@example.com"}),
        (5, {**base, "email": "bad+tag@example.com"}),
        (6, {**base, "email": "x@example.com", "password": ""}),
        (7, {**base, "email": "long@example.com", "first_name": "n" * 256}),
        (8, {**base, "email": "long@example.com"}),
    ])
    ch = changes.signup_batch(users, req, "salt")
    status = by_seq(ch.outcome, "status")
    assert status == {1: "User already exist!", 2: "accepted", 3: "accepted",
                      4: "User already exist!", 5: "Invalid Email", 6: "Missing Credentials",
                      7: "Value Too Long", 8: "accepted"}
    assert ch.table.count() == 6
    assert "password" not in ch.outcome.columns and "password" not in ch.returning.columns
    ids = [r.user_id for r in ch.outcome.collect() if r.user_id]
    assert len(set(ids)) == 3 and all(i[14] == "4" for i in ids)


def test_product_inserts(spark, tables):
    users, products, _ = tables
    req = log(spark, "product_requests", [
        (10, {"user_id": uid(1).upper(), "product_name": "Cup", "product_description": "d"}),
        (11, {"user_id": uid(1), "product_name": "n" * 151, "product_description": "d"}),
        (12, {"user_id": uid(9), "product_name": "Cup", "product_description": "d"}),
        (13, {"user_id": uid(2), "product_name": "n" * 150 + "   ", "product_description": ""}),
    ])
    ch = changes.insert_products(products, users, req)
    accepted = by_seq(ch.outcome, "accepted")
    assert accepted == {10: True, 11: False, 12: False, 13: True}
    new = {r.product_id: r for r in ch.returning.collect()}
    assert new[13].product_image == "" and new[13].user_id == uid(1)
    assert len(new[16].product_name) == 150
    assert all(pid > 3 for pid in new)


@pytest.mark.parametrize("rating", ["0", "6", "x", None, "4.5", "３"])
def test_review_insert_rejects_bad_ratings(spark, tables, rating):
    users, products, reviews = tables
    req = log(spark, "review_requests", [
        (1, {"reviews_product_id": "1", "user_id": uid(1), "rating": rating})])
    assert by_seq(changes.insert_reviews(reviews, users, products, req).outcome, "accepted") == {1: False}


def test_review_insert_unknown_product_and_id_above_deleted(spark, tables):
    users, products, reviews = tables
    deleted = changes.delete_reviews(reviews, log(spark, "review_deletes", [(1, {"review_id": "5"})]))
    high = reviews.agg({"review_id": "max"}).first()[0]
    req = log(spark, "review_requests", [
        (2, {"reviews_product_id": "99", "user_id": uid(1), "rating": "3"}),
        (3, {"reviews_product_id": " 2 ", "user_id": uid(3), "rating": " 4 ", "review_message": ""})])
    ch = changes.insert_reviews(deleted.table, users, products, req, high_water=high)
    out = {r.seq: (r.accepted, r.review_id) for r in ch.outcome.collect()}
    assert out[2] == (False, None)
    assert out[3][0] and out[3][1] > 5
    assert ch.returning.first().review_message == ""


def test_profile_edits(spark, tables):
    users, _, _ = tables
    req = log(spark, "profile_patches", [
        (1, {"actor_id": uid(1), "user_id": uid(1), "bio_description": ""}),
        (2, {"actor_id": uid(2), "user_id": uid(1), "first_name": "Mallory"}),
        (3, {"actor_id": None, "user_id": uid(3), "first_name": "Nobody"}),
    ])
    ch = changes.profile_edit_batch(users, req)
    got = {r.user_id: r for r in ch.returning.collect()}
    assert list(got) == [uid(1)]
    assert got[uid(1)].bio_description == "" and got[uid(1)].first_name == "Ada"
    assert by_seq(ch.rejected, "reason") == {2: "authorization denied", 3: "authorization denied"}


@pytest.mark.parametrize("null_as_empty, want", [(False, [1, 3]), (True, [1, 2])])
def test_guarded_patches(spark, tables, null_as_empty, want):
    users, _, _ = tables
    body = {"first_name": "X", "last_name": "Y", "bio_description": "Z"}
    req = log(spark, "profile_patches", [(n, {**body, "user_id": uid(n)}) for n in (1, 2, 3)])
    ch = changes.patch_users_guarded(users, req, null_as_empty)
    assert sorted(r.user_id for r in ch.returning.collect()) == [uid(n) for n in want]


def test_guarded_patches_later_ones_are_rejected(spark, tables):
    users, _, _ = tables
    req = log(spark, "profile_patches", [(1, {"user_id": uid(1), "display_picture": None}),
                                         (2, {"user_id": uid(1), "first_name": ""})])
    ch = changes.patch_users_guarded(users, req)
    assert by_seq(ch.rejected, "reason") == {2: "later patch for this user"}


def test_sequential_guard_sees_earlier_patches(spark, tables):
    users, _, _ = tables
    # First patch blanks U2's bio (NULL -> '', applies); the second sets it
    # back to 'b' but carries only non-blank fields, so its guard is false;
    # the third blanks the first name and applies.
    req = log(spark, "profile_patches", [
        (1, {"user_id": uid(2), "first_name": "adam", "last_name": "Reed", "bio_description": "",
             "display_picture": "p", "cover_photo": "c"}),
        (2, {"user_id": uid(2), "first_name": "a", "last_name": "b", "bio_description": "b",
             "display_picture": "p", "cover_photo": "c"}),
        (3, {"user_id": uid(2), "first_name": "", "last_name": "b", "bio_description": "b",
             "display_picture": "p", "cover_photo": "c"}),
    ])
    ch = changes.patch_users_guarded_sequential(users, req)
    row = ch.returning.first()
    assert (row.first_name, row.last_name, row.bio_description) == ("", "b", "b")


def test_review_updates(spark, tables):
    _, _, reviews = tables
    req = log(spark, "review_updates", [
        (1, {"review_id": "1", "review_message": "ok", "rating": "2"}),
        (2, {"review_id": "1", "review_message": None, "rating": "3"}),
        (3, {"review_id": "99", "rating": "3"}),
        (4, {"review_id": "2", "rating": "7"}),
    ])
    ch = changes.update_reviews(reviews, req)
    rows = ch.returning.collect()
    assert [(r.review_id, r.review_message, r.rating, r.created_at.date().isoformat())
            for r in rows] == [(1, None, 3, "2024-01-01")]
    assert by_seq(ch.rejected, "reason") == {4: "invalid rating"}


def test_product_update_needs_description(spark, tables):
    _, products, _ = tables
    req = log(spark, "product_updates", [(1, {"product_id": "1", "product_name": "New"})])
    ch = changes.update_products(products, req)
    assert ch.returning.count() == 0 and ch.rejected.count() == 1


def test_delete_review_then_catalog(spark, tables):
    _, products, reviews = tables
    ch = changes.delete_reviews(reviews, log(spark, "review_deletes", [(1, {"review_id": "3"}),
                                                                        (2, {"review_id": "x"})]))
    assert [r.review_id for r in ch.returning.collect()] == [3]
    row = ratings.product_catalog(products, ch.table).filter("product_id = 1").first()
    assert (row["count"], row.average_rating) == (2, Decimal("5.0"))
    assert by_seq(ch.rejected, "reason") == {2: "invalid review_id"}


def test_product_deletes(spark, tables):
    _, products, reviews = tables
    req = log(spark, "product_deletes", [(1, {"product_id": "1"}), (2, {"product_id": "3"}),
                                         (3, {"product_id": "3"}), (4, {"product_id": "7"}),
                                         (5, {"product_id": "1.0"})])
    ch = changes.delete_products(products, reviews, req)
    assert by_seq(ch.outcome, "outcome") == {1: "has_reviews", 2: "deleted", 3: "not_found",
                                             4: "not_found", 5: "invalid_id"}
    assert sorted(r.product_id for r in ch.table.collect()) == [1, 2]
    assert [r.product_id for r in ch.returning.collect()] == [3]


@pytest.mark.parametrize("span", [1, 2, 1 << 20])
def test_sequential_chunks_give_the_same_result(spark, tables, span):
    users, _, _ = tables
    body = {"first_name": "adam", "last_name": "Reed", "display_picture": "p", "cover_photo": "c"}
    req = log(spark, "profile_patches", [
        (1, {**body, "user_id": uid(2), "bio_description": ""}),
        (2, {**body, "user_id": uid(2), "first_name": "a", "bio_description": "b"}),
        (3, {**body, "user_id": uid(2), "first_name": "", "bio_description": "b"}),
        (4, {"user_id": uid(1), "first_name": "Ann"}),
        (5, {"user_id": uid(3), "first_name": "B", "last_name": "C", "bio_description": "",
             "display_picture": "", "cover_photo": ""}),
    ])
    got = {r.user_id: (r.first_name, r.bio_description) for r in
           changes.patch_users_guarded_sequential(users, req, chunk_rows=span).returning.collect()}
    assert got == {uid(2): ("", "b"), uid(1): ("Ann", "hi")}


def test_own_profile_edits_split(spark):
    req = log(spark, "profile_patches", [
        (1, {"actor_id": uid(1), "user_id": uid(1)}),
        (2, {"actor_id": uid(1), "user_id": uid(2)}),
        (3, {"actor_id": None, "user_id": uid(3)}),
        (4, {"actor_id": "0000000a-0000-4000-8000-00000000000b".upper(),
             "user_id": "0000000a-0000-4000-8000-00000000000b"}),
    ])
    allowed, denied = changes.own_profile_edits(req)
    assert [r.seq for r in allowed.collect()] == [1]
    assert sorted(r.seq for r in denied.collect()) == [2, 3, 4]
