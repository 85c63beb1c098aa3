"""A hand-made eleven-row fixture whose answers are worked out by hand.

All names, emails and hashes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from reviewlake.schemas import PRODUCTS, REVIEWS, USERS


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + "T00:00:00")


def fixture_tables(spark):
    users = spark.createDataFrame([
        (uid(1), "Ada", "Stone", "ada@example.com", "h1", None, "a.png", "hi"),
        (uid(2), "adam", "Reed", "adam@example.com", "h2", None, None, None),
        (uid(3), "Bo", "Adams", "bo@example.com", "h3", "", "", ""),
    ], USERS)
    products = spark.createDataFrame([
        (1, uid(1), "Zest Tea", "tea", "t.png", ts("2023-12-01")),
        (2, uid(1), "Fizz Cola", "cola", "", ts("2023-12-02")),
        (3, uid(2), "zinc Mug", "mug", "m.png", ts("2023-12-03")),
    ], PRODUCTS)
    reviews = spark.createDataFrame([
        (1, uid(2), 1, "good", 5, ts("2024-01-01")),
        (2, uid(2), 1, "", 5, ts("2024-01-02")),
        (3, uid(1), 1, None, 4, ts("2024-01-03")),
        (4, uid(2), 2, " ", 2, ts("2024-01-04")),
        (5, uid(2), 2, None, 3, ts("2024-01-05")),
    ], REVIEWS)
    return users, products, reviews
