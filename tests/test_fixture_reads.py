"""Reads over the hand-made fixture, with answers worked out by hand."""

from decimal import Decimal

import pytest

from reviewlake.operators import documents, lookups, paging, ratings
from tests.fixture import fixture_tables, uid


@pytest.fixture(scope="module")
def tables(spark):
    return fixture_tables(spark)


def test_catalog_and_ranking(tables):
    users, products, reviews = tables
    top = ratings.top_rated_products(products, reviews).orderBy("position").collect()
    assert [(r.product_id, r["count"], r.average_rating, r.position) for r in top] == [
        (1, 3, Decimal("4.6"), 1), (2, 2, Decimal("2.5"), 2), (3, None, None, 3)]
    assert top[2].reviews_product_id is None


def test_top_k(tables):
    _, products, reviews = tables
    rows = ratings.top_rated_top_k(products, reviews, 2).collect()
    assert sorted((r.product_id, r.position) for r in rows) == [(1, 1), (2, 2)]


def test_two_place_average(tables):
    _, products, reviews = tables
    got = {r.product_id: r.average_rating
           for r in ratings.product_average_rating(products, reviews).collect()}
    assert got == {1: Decimal("4.66"), 2: Decimal("2.50"), 3: None}


def test_user_counts(tables):
    users, _, reviews = tables
    got = {r.user_id: (r.rating_count, r.message_count, r.written_count)
           for r in ratings.user_review_counts(users, reviews).collect()}
    assert got[uid(2)] == (4, 3, 2)
    assert got[uid(3)] == (0, 0, 0)


def test_written_counts(tables):
    _, products, reviews = tables
    got = {r.product_id: r["count"] for r in ratings.product_written_counts(products, reviews).collect()}
    assert got == {1: 1, 2: 1, 3: 0}


def test_user_activity_owner_is_user_id(tables):
    _, products, reviews = tables
    rows = ratings.user_activity(products, reviews).filter(f"reviewer_id = '{uid(2)}'").collect()
    got = {r.product_id: (r["count"], r.average_rating, r.latest_review_date.date().isoformat(),
                          r.user_id) for r in rows}
    assert got == {1: (2, Decimal("5.0"), "2024-01-02", uid(1)),
                   2: (2, Decimal("2.5"), "2024-01-05", uid(1))}


def test_users_with_products(tables):
    users, products, _ = tables
    rows = lookups.users_with_products(users, products).collect()
    assert sorted((r.user_id, r.product_id) for r in rows if r.product_id) == [
        (uid(1), 1), (uid(1), 2), (uid(2), 3)]
    assert [(r.user_id, r.product_id) for r in rows if r.product_id is None] == [(uid(3), None)]


@pytest.mark.parametrize("term, want", [
    ("AD", [1, 2]), ("ada s", [1]), ("stone", []), (".*adams", [3]),
])
def test_search_users(tables, term, want):
    users, _, _ = tables
    got = sorted(r.user_id for r in lookups.search_users(users, term).collect())
    assert got == [uid(n) for n in want]


def test_search_products(tables):
    _, products, reviews = tables
    assert sorted(r.product_id for r in ratings.search_products(products, reviews, "z").collect()) == [1, 3]
    assert sorted(r.product_id for r in
                  ratings.search_products_anywhere(products, reviews, "z").collect()) == [1, 2, 3]


def test_search_with_malformed_pattern_fails(tables):
    users, _, _ = tables
    with pytest.raises(Exception):
        lookups.search_users(users, "(").collect()


@pytest.mark.parametrize("page, rows", [(1, [1, 2]), (2, [3]), (3, None)])
def test_offset_page(tables, page, rows):
    import json
    users, _, _ = tables
    got = paging.users_offset_page(users, page, 2).collect()
    assert len(got) == 1 and got[0]["count"] == 3
    if rows is None:
        assert got[0].rows is None
    else:
        parsed = json.loads(got[0].rows)
        assert [p["user_id"] for p in parsed] == [uid(n) for n in rows]
        assert "password" not in parsed[0] and "cover_photo" in parsed[0]


def test_first_and_next_page(tables):
    users, _, _ = tables
    assert [r.user_id for r in paging.users_first_page(users, 2).orderBy("position").collect()] == \
        [uid(1), uid(2)]
    assert [r.user_id for r in paging.users_next_page(users, uid(2).upper(), 2).collect()] == [uid(3)]


def test_keyset_walk_covers_every_user_once(tables):
    users, _, _ = tables
    got = {r.user_id: r.page for r in paging.users_keyset_walk(users, 2).collect()}
    assert got == {uid(1): 1, uid(2): 1, uid(3): 2}


def test_rows_as_json_is_null_without_rows(tables):
    users, _, _ = tables
    assert paging.rows_as_json(users.filter("1 = 0"), "user_id").first().rows is None


def test_user_detail_document(tables):
    users, products, reviews = tables
    docs = {r.user_id: r for r in documents.user_detail(users, products, reviews).collect()}
    d2 = docs[uid(2)]
    assert [a.product_id for a in d2.activity] == [1, 2]
    assert d2.userReviewsCount["count"] == 2 and d2.userRatingsCount["count"] == 4
    d3 = docs[uid(3)]
    assert d3.activity == [] and d3.userReviewsCount["count"] == 0
    assert "password" not in d3.user.asDict()


def test_product_detail_document(tables):
    users, products, reviews = tables
    docs = {r.product_id: r for r in documents.product_detail(users, products, reviews).collect()}
    assert [x.review_id for x in docs[1].productReviews] == [1, 2, 3]
    assert docs[1].productReviews[0].first_name == "adam"
    assert docs[1].productReviewCount["count"] == 1
    assert docs[3].product["count"] is None and docs[3].productReviewCount["count"] == 0
    assert docs[3].productReviews == []


def test_product_review_summary(tables):
    _, products, reviews = tables
    docs = {r.product_id: r for r in documents.product_review_summary(products, reviews).collect()}
    assert docs[1].results == 3 and docs[1].avgRating[0].average_rating == Decimal("4.66")
    assert docs[3].results == 0 and docs[3].reviews == [] and docs[3].avgRating[0].average_rating is None


@pytest.mark.parametrize("span", [1, 3, 1000])
def test_running_total_matches_cumulative_sum(spark, span):
    from reviewlake.operators.positions import running_total
    rows = [("a", s, v) for s, v in zip(range(1, 11), [1, -1, 2, 0, 5, -3, 1, 1, 0, 2])]
    rows += [("b", 4, 7), ("b", 9, -7)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = {(r.k, r.seq): r.total for r in running_total(df, "k", "seq", "v", "total", span).collect()}
    want, acc = {}, {}
    for k, s, v in sorted(rows):
        acc[k] = acc.get(k, 0) + v
        want[(k, s)] = acc[k]
    assert got == want


@pytest.mark.parametrize("page", [1, 2, 3, 50])
def test_offset_page_is_that_one_of_all_pages(tables, page):
    users, _, _ = tables
    every = {r.page: r.rows for r in paging.users_all_pages(users, 2).collect()}
    [got] = paging.users_offset_page(users, page, 2).collect()
    assert (got["count"], got.rows) == (users.count(), every.get(page))
