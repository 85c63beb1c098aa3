"""Nested documents, flattened, equal the flat queries' reference SQL."""

import os

import pytest

from reviewlake.operators.reference import reference_sql
from reviewlake.plans import read_jobs
from tests.compare import duck_connect, duck_rows, norm
from tests.conftest import data_root


def sorted_rows(rows):
    import json
    return sorted((tuple(norm(x) for x in r) for r in rows), key=json.dumps)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_user_detail(spark, folder):
    docs = read_jobs.run_user_detail(spark, folder).collect()
    con = duck_connect(folder)
    activity = [(d.user_id, a.product_id, a.product_name, a.product_description, a.product_image,
                 a["count"], a.average_rating, a.latest_review_date, a.user_id)
                for d in docs for a in d.activity]
    # Documents exist for accounts only; reviewers missing from users drop out.
    want = duck_rows(con, "SELECT * FROM (" + reference_sql("user_activity") + ") x "
                     "WHERE reviewer_id IN (SELECT user_id FROM users)")
    assert sorted_rows(activity) == want
    counts = duck_rows(con, "SELECT user_id, written_count, rating_count FROM ("
                       + reference_sql("user_review_counts") + ")")
    assert sorted_rows((d.user_id, d.userReviewsCount["count"], d.userRatingsCount["count"])
                       for d in docs) == counts
    for d in docs:
        ids = [a.product_id for a in d.activity]
        assert ids == sorted(ids) and d.user.user_id == d.user_id


def test_product_detail(spark, folder):
    docs = read_jobs.run_product_detail(spark, folder).collect()
    con = duck_connect(folder)
    assert sorted_rows(tuple(d.product) for d in docs) == duck_rows(con, reference_sql("product_catalog"))
    flat = [tuple(r) for d in docs for r in d.productReviews]
    want = duck_rows(con, "SELECT * FROM (" + reference_sql("reviews_with_author") + ") x "
                     "WHERE reviews_product_id IN (SELECT product_id FROM products)")
    assert sorted_rows(flat) == want
    assert sorted_rows((d.product_id, d.productReviewCount["count"]) for d in docs) == \
        duck_rows(con, reference_sql("product_written_counts"))


def test_product_review_summary(spark, folder):
    docs = read_jobs.run_product_review_summary(spark, folder).collect()
    con = duck_connect(folder)
    flat = [tuple(r) for d in docs for r in d.reviews]
    want = duck_rows(con, "SELECT * FROM (" + reference_sql("reviews_of_product") + ") x "
                     "WHERE reviews_product_id IN (SELECT product_id FROM products)")
    assert sorted_rows(flat) == want
    assert sorted_rows((d.product_id, d.avgRating[0].average_rating) for d in docs) == \
        duck_rows(con, reference_sql("product_average_rating"))
    assert all(d.results == len(d.reviews) for d in docs)


@pytest.mark.parametrize("size, span", [(7, 1 << 20), (3, 50)])
def test_product_review_pages_cover_each_review_once(spark, folder, size, span):
    import json
    from reviewlake.operators.documents import product_review_pages
    from reviewlake.sources.tables import load_table
    users, reviews = load_table(spark, folder, "users"), load_table(spark, folder, "reviews")
    pages = product_review_pages(users, reviews, size, chunk_span=span).collect()
    con = duck_connect(folder)
    want = duck_rows(con, reference_sql("reviews_with_author"))
    seen, by_product = [], {}
    for p in pages:
        rows = json.loads(p.rows)
        assert len(rows) == p.reviews <= size
        by_product.setdefault(p.reviews_product_id, []).append((p.page, [r["review_id"] for r in rows]))
        seen += [r["review_id"] for r in rows]
    assert sorted(seen) == sorted(w[0] for w in want)
    for pid, ps in by_product.items():
        ps.sort()
        assert [n for n, _ in ps] == list(range(1, len(ps) + 1))
        ids = [i for _, chunk in ps for i in chunk]
        assert ids == sorted(ids)


def test_owner_product_documents(spark, folder, out_dir):
    docs = read_jobs.run_owner_product_documents(spark, folder, os.path.join(out_dir, "docs"))
    docs = docs.collect()
    con = duck_connect(folder)
    flat = [tuple(p) for d in docs for p in d.data.products]
    assert sorted_rows(flat) == duck_rows(con, reference_sql("products_by_owner"))
    for d in docs:
        ids = [p.product_id for p in d.data.products]
        assert d.status == "success" and d.results == len(ids) and ids == sorted(ids)
        assert all(p.user_id == d.user_id for p in d.data.products)
