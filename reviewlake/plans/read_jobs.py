"""Lookup, listing, paging, document and audit jobs over a tables folder.

Each job returns its result as a lazy DataFrame. Jobs that also publish files
(documents, reports, repaired snapshots) write them into a fresh run folder
under the session's checkpoint folder, or ``out_dir`` when given, and return
the rows read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import documents, lookups, paging, quality
from reviewlake.operators.ratings import distinct_reviews
from reviewlake.schemas import PUBLIC_USER_COLUMNS, REVIEWS
from reviewlake.session import new_run_dir
from reviewlake.sources.documents import write_json_lines, write_status_document
from reviewlake.sources.tables import (high_water_of, load_table, read_declared, table_path,
                                       write_snapshot)

# Defaults used when a job is run without its parameter.
DEFAULT_USER_TERM = "a"
DEFAULT_PAGE_SIZE = 25
DEFAULT_PAGE = 3
DEFAULT_CURSOR = "80000000-0000-4000-8000-000000000000"


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, tables_dir, n) for n in ("users", "products", "reviews")}


# ---------------------------------------------------------------- lookups

def run_user_public_profiles(spark: SparkSession, tables_dir: str,
                             user_id: str | None = None) -> DataFrame:
    """Public profile of every account (or of one id)."""
    return lookups.public_profiles(load_table(spark, tables_dir, "users"), user_id)


def run_user_by_id(spark: SparkSession, tables_dir: str, user_id: str | None = None) -> DataFrame:
    """One account by id. Without an id, looks up the first account in id
    order, which is read from the table itself."""
    users = load_table(spark, tables_dir, "users")
    if user_id is None:
        first = users.agg(F.min("user_id").alias("_first"))
        return (users.join(first, users["user_id"] == first["_first"], "left_semi")
                .select(*PUBLIC_USER_COLUMNS))
    return lookups.user_by_id(users, user_id)


def run_users_by_email(spark: SparkSession, tables_dir: str, email: str | None = None) -> DataFrame:
    """Accounts with exactly one email. Without an email, uses the address
    held by the most accounts (ties: the smallest)."""
    users = load_table(spark, tables_dir, "users")
    if email is None:
        ranked = (users.filter(F.col("email").isNotNull()).groupBy("email")
                  .agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.col("_n").desc(), F.col("email")).limit(1)
                  .select(F.col("email").alias("_wanted")))
        return (users.join(F.broadcast(ranked), users["email"] == ranked["_wanted"], "left_semi")
                .select(*PUBLIC_USER_COLUMNS))
    return lookups.users_by_email(users, email)


def run_products_by_owner(spark: SparkSession, tables_dir: str,
                          owner: str | None = None) -> DataFrame:
    """Products of every owner (or of one)."""
    return lookups.products_by_owner(load_table(spark, tables_dir, "products"), owner)


def run_reviews_of_product(spark: SparkSession, tables_dir: str,
                           product_id: int | None = None) -> DataFrame:
    """Reviews of every product (or of one), each once."""
    return lookups.reviews_of_product(load_table(spark, tables_dir, "reviews"), product_id)


def run_reviews_with_author(spark: SparkSession, tables_dir: str,
                            product_id: int | None = None) -> DataFrame:
    """Reviews with their author's first name and picture."""
    return lookups.reviews_with_author(load_table(spark, tables_dir, "reviews"),
                                       load_table(spark, tables_dir, "users"), product_id)


def run_users_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts paired with their products."""
    return lookups.users_with_products(load_table(spark, tables_dir, "users"),
                                       load_table(spark, tables_dir, "products"))


def run_search_users(spark: SparkSession, tables_dir: str,
                     term: str = DEFAULT_USER_TERM) -> DataFrame:
    """Accounts whose 'first last' name starts with a pattern."""
    return lookups.search_users(load_table(spark, tables_dir, "users"), term)


# ---------------------------------------------------------------- paging

def run_users_first_page(spark: SparkSession, tables_dir: str,
                         size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """First page of accounts in id order."""
    return paging.users_first_page(load_table(spark, tables_dir, "users"), size)


def run_users_next_page(spark: SparkSession, tables_dir: str, after: str = DEFAULT_CURSOR,
                        size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Keyset page after a cursor id."""
    return paging.users_next_page(load_table(spark, tables_dir, "users"), after, size)


def run_users_offset_page(spark: SparkSession, tables_dir: str, page: int = DEFAULT_PAGE,
                          size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One numbered page as JSON with the total count."""
    return paging.users_offset_page(load_table(spark, tables_dir, "users"), page, size)


def run_users_keyset_walk(spark: SparkSession, tables_dir: str,
                          size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Page number of every account when walking all keyset pages."""
    return paging.users_keyset_walk(load_table(spark, tables_dir, "users"), size)


def run_users_all_pages(spark: SparkSession, tables_dir: str, size: int = DEFAULT_PAGE_SIZE,
                        out_dir: str | None = None) -> DataFrame:
    """Every page as JSON, written as JSON files and read back."""
    out = out_dir or new_run_dir(spark, "users_all_pages")
    write_json_lines(paging.users_all_pages(load_table(spark, tables_dir, "users"), size), out)
    return spark.read.schema("page bigint, count bigint, rows string").json(out)


def run_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and distinct keys per snapshot."""
    t = _tables(spark, tables_dir)
    return paging.table_row_counts(t["users"], t["products"], t["reviews"])


# ---------------------------------------------------------------- documents

def run_users_listing_export(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Every account without its password, also published as one status
    document ``{status, results, data: {users: [...]}}`` with NULLs kept."""
    out = out_dir or new_run_dir(spark, "users_listing_export")
    listing = lookups.public_profiles(load_table(spark, tables_dir, "users"))
    write_status_document(listing, "user_id", "users", f"{out}/document")
    return listing


def run_owner_product_documents(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """One status document per product owner, also written as JSON lines."""
    out = out_dir or new_run_dir(spark, "owner_product_documents")
    docs = documents.owner_product_documents(load_table(spark, tables_dir, "products"))
    write_json_lines(docs, out)
    return docs


def run_user_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile document of every account."""
    t = _tables(spark, tables_dir)
    return documents.user_detail(t["users"], t["products"], t["reviews"])


def run_product_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail document of every product."""
    t = _tables(spark, tables_dir)
    return documents.product_detail(t["users"], t["products"], t["reviews"])


def run_product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review list, count and two-place average of every product."""
    t = _tables(spark, tables_dir)
    return documents.product_review_summary(t["products"], t["reviews"])


def run_product_review_pages(spark: SparkSession, tables_dir: str,
                             size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every product's reviews with authors, in JSON pages of ``size``."""
    t = _tables(spark, tables_dir)
    return documents.product_review_pages(t["users"], t["reviews"], size)


# ---------------------------------------------------------------- validation and audits

def run_validate_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First validation failure of each signup request."""
    return quality.validate_signups(load_table(spark, tables_dir, "signup_requests"))


def run_validate_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First validation failure of each login request."""
    return quality.validate_logins(load_table(spark, tables_dir, "login_requests"))


def run_login_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each login attempt resolved to an account or a failure status."""
    return quality.login_batch(load_table(spark, tables_dir, "users"),
                               load_table(spark, tables_dir, "login_requests"))


def run_coerce_review_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review requests."""
    return quality.coerce_review_requests(load_table(spark, tables_dir, "review_requests"))


def run_email_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored accounts with a missing or rule-breaking email."""
    return quality.email_rule_audit(load_table(spark, tables_dir, "users"))


def run_shared_email_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails held by several accounts and the account a login picks."""
    return quality.shared_email_accounts(load_table(spark, tables_dir, "users"))


def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns."""
    return quality.check_not_null(_tables(spark, tables_dir))


def run_check_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values over their character limits."""
    return quality.check_max_length(_tables(spark, tables_dir))


def run_check_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings outside 1 to 5."""
    return quality.check_rating_range(load_table(spark, tables_dir, "reviews"))


def run_check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or NULL keys."""
    return quality.check_primary_key(_tables(spark, tables_dir))


def run_check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References naming no parent row."""
    return quality.check_foreign_key(_tables(spark, tables_dir))


def run_integrity_audit(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Violation counts per table and check, written as a report table."""
    out = out_dir or new_run_dir(spark, "integrity_audit")
    quality.integrity_audit(_tables(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def run_dedupe_reviews(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Keep each review once; write the repaired snapshot to a new folder."""
    out = out_dir or new_run_dir(spark, "dedupe_reviews")
    path = table_path(tables_dir, "reviews")
    repaired = distinct_reviews(load_table(spark, tables_dir, "reviews"))
    write_snapshot(repaired, out, "review_id", high_water_of(spark, path, "review_id"))
    return read_declared(spark, out, REVIEWS)


def run_clean_reviews_snapshot(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Split reviews into a clean snapshot and a quarantine with reasons."""
    out = out_dir or new_run_dir(spark, "clean_reviews_snapshot")
    t = _tables(spark, tables_dir)
    assessed = quality.review_quarantine(t["users"], t["products"], t["reviews"])
    assessed.write.parquet(f"{out}/assessed")
    assessed = spark.read.parquet(f"{out}/assessed")
    clean = assessed.filter(~F.col("quarantined")).select(*REVIEWS.names)
    write_snapshot(clean, f"{out}/clean", "review_id",
                   high_water_of(spark, table_path(tables_dir, "reviews"), "review_id"))
    assessed.filter("quarantined").write.parquet(f"{out}/quarantine")
    return assessed.select("review_id", "quarantined", "reasons")


# ---------------------------------------------------------------- sources

def run_load_reviews_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored review under the declared schema, refusing files whose
    columns or types differ."""
    return load_table(spark, tables_dir, "reviews")


def run_write_snapshot(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Copy the reviews snapshot to a new folder (never over the source),
    with its id high-water mark, and read it back."""
    out = out_dir or new_run_dir(spark, "write_snapshot")
    path = table_path(tables_dir, "reviews")
    write_snapshot(load_table(spark, tables_dir, "reviews"), out, "review_id",
                   high_water_of(spark, path, "review_id"))
    return read_declared(spark, out, REVIEWS)
