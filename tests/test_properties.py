"""A batch equals its requests applied one at a time in seq order.

Logs are generated (made-up ids, ratings and messages, malformed ones
included) and compared with a plain sequential simulation.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlake.operators import changes
from reviewlake.schemas import PRODUCTS, REQUEST_LOGS, REVIEWS

NOW = dt.datetime(2025, 1, 1)
ID_TEXT = st.sampled_from(["1", "2", "3", "4", " 2 ", "+3", "9", "x", "", "2.0", None])
RATING_TEXT = st.sampled_from(["1", "3", "5", " 4 ", "0", "6", "x", None])
MESSAGE = st.sampled_from([None, "", " ", "ok", "fine"])
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def parse_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    return int(t) if body.isascii() and body.isdigit() else None


def review_rows():
    return [(i, "u", 1 + i % 2, f"m{i}", 3, NOW) for i in range(1, 5)] + [(2, "u", 1, "m2", 3, NOW)]


@SETTINGS
@given(st.lists(st.tuples(ID_TEXT, MESSAGE, RATING_TEXT), max_size=8))
def test_review_updates_equal_one_at_a_time(spark, log):
    reviews = spark.createDataFrame(review_rows(), REVIEWS)
    req = spark.createDataFrame([(seq, NOW, rid, msg, rating) for seq, (rid, msg, rating)
                                 in enumerate(log, start=1)], REQUEST_LOGS["review_updates"])
    state = {r[0]: (r[3], r[4]) for r in review_rows()}
    touched = set()
    for rid, msg, rating in log:
        key, value = parse_int(rid), parse_int(rating)
        if key is None or value is None or not 1 <= value <= 5:
            continue
        if key in state:
            state[key] = (msg, value)
            touched.add(key)
    got = {r.review_id: (r.review_message, r.rating)
           for r in changes.update_reviews(reviews, req).table.collect()}
    assert got == state
    returned = changes.update_reviews(reviews, req).returning.collect()
    assert sorted(r.review_id for r in returned) == sorted(touched)


@SETTINGS
@given(st.lists(ID_TEXT, max_size=8))
def test_product_deletes_equal_one_at_a_time(spark, log):
    products = spark.createDataFrame([(i, "o", f"p{i}", "d", "", NOW) for i in (1, 2, 3, 4)],
                                     PRODUCTS)
    reviews = spark.createDataFrame([(1, "u", 1, None, 5, NOW), (2, "u", 3, None, 4, NOW)],
                                    REVIEWS)
    req = spark.createDataFrame([(seq, NOW, pid) for seq, pid in enumerate(log, start=1)],
                                REQUEST_LOGS["product_deletes"])
    alive, reviewed = {1, 2, 3, 4}, {1, 3}
    want = {}
    for seq, text in enumerate(log, start=1):
        pid = parse_int(text)
        if pid is None:
            want[seq] = "invalid_id"
        elif pid not in alive:
            want[seq] = "not_found"
        elif pid in reviewed:
            want[seq] = "has_reviews"
        else:
            alive.discard(pid)
            want[seq] = "deleted"
    ch = changes.delete_products(products, reviews, req)
    assert {r.seq: r.outcome for r in ch.outcome.collect()} == want
    assert sorted(r.product_id for r in ch.table.collect()) == sorted(alive)
