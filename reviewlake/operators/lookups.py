"""Key lookups, owner/product listings, name search and flat joins.

Every lookup is also defined for all keys at once; one key is a filter that
Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.expressions import parse_uuid, search_name, starts_with_pattern
from reviewlake.operators.ratings import distinct_reviews
from reviewlake.schemas import PRODUCT_COLUMNS, PUBLIC_USER_COLUMNS, REVIEW_COLUMNS


def public_profiles(users: DataFrame, user_id: str | None = None) -> DataFrame:
    """Public account columns (never the password), optionally one id."""
    if user_id is not None:
        users = users.filter(F.col("user_id") == F.lit(user_id))
    return users.select(*PUBLIC_USER_COLUMNS)


def user_by_id(users: DataFrame, user_id: str) -> DataFrame:
    """Zero or one account for an id text; ids are matched lower-cased and an
    id that is not hyphenated UUID text gives no row."""
    wanted = parse_uuid(F.lit(user_id))
    return users.filter(F.col("user_id") == wanted).select(*PUBLIC_USER_COLUMNS)


def users_by_email(users: DataFrame, email: str) -> DataFrame:
    """Every account whose stored email equals ``email`` exactly."""
    return users.filter(F.col("email") == F.lit(email)).select(*PUBLIC_USER_COLUMNS)


def products_by_owner(products: DataFrame, owner: str | None = None) -> DataFrame:
    """Products with a non-NULL owner, or those of one owner (exact match)."""
    p = products.filter(F.col("user_id").isNotNull())
    if owner is not None:
        p = p.filter(F.col("user_id") == F.lit(owner))
    return p.select(*PRODUCT_COLUMNS)


def reviews_of_product(reviews: DataFrame, product_id: int | None = None) -> DataFrame:
    """Each review once, whatever its message or rating; optionally one product."""
    if product_id is not None:
        reviews = reviews.filter(F.col("reviews_product_id") == F.lit(product_id).cast("bigint"))
    return distinct_reviews(reviews).select(*REVIEW_COLUMNS)


def reviews_with_author(reviews: DataFrame, users: DataFrame,
                        product_id: int | None = None) -> DataFrame:
    """Each review with its author's first name and picture (NULL when the
    author is unknown). The flat form of a product's review list."""
    r = reviews_of_product(reviews, product_id)
    authors = users.select(F.col("user_id").alias("_author"), "first_name", "display_picture")
    joined = r.join(authors, r["user_id"] == authors["_author"], "left")
    return joined.select(*[r[c] for c in REVIEW_COLUMNS], "first_name", "display_picture")


def users_with_products(users: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (account, owned product); an account owning nothing keeps
    one row with NULL product fields. ``display_name`` is 'first last'.

    Products drive the join (an owner of very many products is then the
    streamed, splittable side, not a buffered one); accounts without a
    product are added by an anti join.
    """
    u = users.select("user_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                     .alias("display_name"), "email", "cover_photo", "display_picture")
    p = products.select(F.col("user_id").alias("_owner"), "product_id", "product_name",
                        "product_description")
    owned = p.join(u, p["_owner"] == u["user_id"], "inner").drop("_owner")
    lonely = (u.join(p, u["user_id"] == p["_owner"], "left_anti")
              .select("*", F.lit(None).cast("bigint").alias("product_id"),
                      F.lit(None).cast("string").alias("product_name"),
                      F.lit(None).cast("string").alias("product_description")))
    cols = ["user_id", "display_name", "email", "cover_photo", "display_picture", "product_id",
            "product_name", "product_description"]
    return owned.select(*cols).unionByName(lonely.select(*cols))


def search_users(users: DataFrame, term: str) -> DataFrame:
    """Accounts whose 'first last' (lower-cased) matches ``^term.*`` ignoring
    case; the term is a regular expression used unescaped."""
    name = search_name("first_name", "last_name")
    return (users.filter(starts_with_pattern(name, term))
            .select("user_id", "first_name", "last_name", "display_picture"))
