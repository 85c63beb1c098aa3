"""Trusted scores and forgiving name search against plain one-at-a-time versions."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import listed
from reviewlake.operators.listed import find_listed_products
from reviewlake.operators.trust import trusted_product_ratings
from tests.conftest import data_root


def settled_scores(ratings):
    """Scores from (user, product, rating) rows, starting far from the plain means."""
    scores = {p: 1.0 for _, p, _ in ratings}
    for _ in range(300):
        n, far = defaultdict(int), defaultdict(float)
        for user, p, rating in ratings:
            n[user] += 1
            far[user] += (rating - scores[p]) ** 2
        top, bottom = defaultdict(float), defaultdict(float)
        for user, p, rating in ratings:
            weight = math.sqrt((n[user] + 5) / (far[user] + 20))
            top[p] += weight * rating
            bottom[p] += weight
        scores = {p: top[p] / bottom[p] for p in scores}
    return scores


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trusted_scores_equal_a_plain_loop_from_another_start(spark, folder):
    reviews = spark.read.parquet(os.path.join(data_root(), folder, "reviews.parquet"))
    rows = {r.review_id: (r.user_id, r.reviews_product_id, r.rating) for r in reviews.collect() if r.rating in (1, 2, 3, 4, 5)}
    want, counts = settled_scores(list(rows.values())), defaultdict(int)
    for _, p, _ in rows.values():
        counts[p] += 1
    got = {r.reviews_product_id: r for r in trusted_product_ratings(reviews).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[p].score - want[p]) < 1e-8 and got[p].rating_count == counts[p] for p in want)


def test_careless_reviewer_counts_for_less_and_no_reviews_give_no_rows(spark):
    rows = [(i, f"u{i % 6}", i // 6, 5 if i % 6 else 1) for i in range(60)]
    reviews = spark.createDataFrame(rows, "review_id long, user_id string, reviews_product_id long, rating int")
    assert all(r.score > 26 / 6 + 0.05 for r in trusted_product_ratings(reviews).collect())
    assert trusted_product_ratings(reviews.filter("false")).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def compared(name):
    return " ".join(w for w in (name or "").lower().replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w)


def nearest(products, requests):
    found = set()
    for seq, wanted in requests:
        w = compared(wanted)
        near = []
        for product_id, name in products:
            c = compared(name)
            if w and c and abs(len(w) - len(c)) <= 2 and (edits := distance(w, c)) <= min(2, len(w) // 4):
                near.append((edits, product_id, name))
        found |= {(seq, i + 1, product_id, name, edits) for i, (edits, product_id, name) in enumerate(sorted(near)[:5])}
    return found


def test_name_search_equals_comparing_all_names(spark):
    names = ["Lamp", "lamp ", "Lomp", "Lam", "amp", "Oak  Lamp", "Oak\tLampe", "Oka Lamp", "Oak Lamp é", "Oak Lamp", "OAK LAMP", "oak lam",
             "Soap", "So", "", " ", None, "aaaaaaaa", "aaaaaaa", "aaaaaaaaaa", "baaaaaaab", "aaaabaaaa", "x" * 300, "x" * 150 + "y" + "x" * 148]
    # Every name with one and two letters left out, put in or replaced at regular places.
    base = "tall oak lamp"
    names += [base[:i] + a + base[i + d:] for i in range(len(base)) for a in ("", "q") for d in (0, 1)]
    names += [base[:i] + a + base[i + d:j] + b + base[j + 1:] for i in range(0, 12, 2) for j in range(i + 1, 13, 3)
              for a, d, b in (("", 1, "q"), ("q", 0, ""), ("qz", 0, base[j]), ("", 1, ""))]
    rows = list(enumerate(names))
    products = spark.createDataFrame(rows, "product_id long, product_name string")
    requests = spark.createDataFrame(rows, "seq long, product_name string")
    got = {tuple(r) for r in find_listed_products(products, requests).collect()}
    assert got == nearest(rows, rows)


def test_only_nearly_equal_names_are_looked_up_together(spark):
    names = ["oakrim kettle", "oukrim ketle", "velzan kettle", "thospu kettle", "morqui kettle"]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    found = [set(r[0]) for r in frame.select(listed._remainders(F.col("name"), F.lit(2))).collect()]
    met = {(i, j) for i in range(5) for j in range(i) if found[i] & found[j]}
    assert met == {(1, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_name_search_on_tables(spark, folder):
    tables = os.path.join(data_root(), folder)
    products, requests = spark.read.parquet(f"{tables}/products.parquet"), spark.read.parquet(f"{tables}/product_requests.parquet")
    got = [tuple(r) for r in find_listed_products(products, requests).collect()]
    want = nearest([(r.product_id, r.product_name) for r in products.collect()], [(r.seq, r.product_name) for r in requests.collect()])
    assert len(got) == len(want) and set(got) == want
