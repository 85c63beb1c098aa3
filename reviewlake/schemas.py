"""Fixed schemas of the three snapshots and the request logs, with the
constraints the site's database declared for them."""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


USERS = StructType(
    [StructField("user_id", StringType(), True)]
    + _strings("first_name", "last_name", "email", "password",
               "cover_photo", "display_picture", "bio_description"))

PRODUCTS = StructType([
    StructField("product_id", LongType(), True),
    StructField("user_id", StringType(), True),
    StructField("product_name", StringType(), True),
    StructField("product_description", StringType(), True),
    StructField("product_image", StringType(), True),
    StructField("created_at", TimestampType(), True),
])

REVIEWS = StructType([
    StructField("review_id", LongType(), True),
    StructField("user_id", StringType(), True),
    StructField("reviews_product_id", LongType(), True),
    StructField("review_message", StringType(), True),
    StructField("rating", IntegerType(), True),
    StructField("created_at", TimestampType(), True),
])

SNAPSHOTS = {"users": USERS, "products": PRODUCTS, "reviews": REVIEWS}

# Primary key (first column) of each snapshot.
KEYS = {"users": "user_id", "products": "product_id", "reviews": "review_id"}

# Public account columns: everything but the password hash.
PUBLIC_USER_COLUMNS = ["user_id", "first_name", "last_name", "email",
                       "cover_photo", "display_picture", "bio_description"]

PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]
REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]

# NOT NULL columns of the database schema.
REQUIRED = {
    "users": ["user_id", "first_name", "last_name", "email", "password"],
    "products": PRODUCT_COLUMNS,
    "reviews": ["review_id", "user_id", "reviews_product_id", "rating", "created_at"],
}

# VARCHAR(n) limits in characters; excess made only of trailing spaces is cut.
MAX_LENGTHS = {
    "users": {"first_name": 255, "last_name": 255, "email": 255, "password": 255},
    "products": {"product_name": 150, "product_image": 250},
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("products", "user_id", "users", "user_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("reviews", "reviews_product_id", "products", "product_id"),
]

RATING_MIN, RATING_MAX = 1, 5


def _log(*names: str) -> StructType:
    return StructType([StructField("seq", LongType(), True),
                       StructField("received_at", TimestampType(), True)] + _strings(*names))


# Raw request logs: every client field is nullable text.
REQUEST_LOGS = {
    "signup_requests": _log("first_name", "last_name", "email", "password",
                            "cover_photo", "display_picture"),
    "login_requests": _log("email", "password"),
    "profile_patches": _log("actor_id", "user_id", "first_name", "last_name",
                            "bio_description", "display_picture", "cover_photo"),
    "product_requests": _log("user_id", "product_name", "product_description", "product_image"),
    "review_requests": _log("reviews_product_id", "user_id", "review_message", "rating"),
    "review_updates": _log("review_id", "review_message", "rating"),
    "product_updates": _log("product_id", "product_name", "product_description"),
    "review_deletes": _log("review_id"),
    "product_deletes": _log("product_id"),
}

# What a catalog refresh leaves for the next one; a product may have several rows.
CATALOG_TOTALS = StructType([StructField(name, LongType(), True) for name in (
    "total_id", "product_id", "review_count", "rated_count", "rating_sum")])

ALL_TABLES = {**SNAPSHOTS, **REQUEST_LOGS, "catalog_totals": CATALOG_TOTALS}

PATCH_FIELDS = ["first_name", "last_name", "bio_description", "display_picture", "cover_photo"]
