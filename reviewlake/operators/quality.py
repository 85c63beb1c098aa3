"""Request validation, account matching and integrity audits of the snapshots.

The database's constraints no longer hold everywhere once the snapshots have
travelled through the data lake; these jobs find the rows that break them.
Existence checks against a parent table first reduce the child to its
distinct key values (partial aggregation, so a hot key costs one row per
partition), find the orphans among those, and only then flag child rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.expressions import (all_present, is_blank, is_valid_email,
                                              parse_int, parse_long, parse_uuid, too_long)
from reviewlake.operators.ratings import distinct_reviews
from reviewlake.schemas import (FOREIGN_KEYS, KEYS, MAX_LENGTHS, RATING_MAX, RATING_MIN,
                                REQUIRED)

MISSING = "Missing Credentials"
INVALID_EMAIL = "Invalid Email"
NO_ACCOUNT = "User Doesn't exists!"
MATCHED = "matched"

def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_signups(requests: DataFrame) -> DataFrame:
    """``reason``: the first failing check (missing credentials, then email
    shape), NULL when the signup passes both."""
    present = all_present("email", "first_name", "last_name", "password")
    reason = (F.when(~present, F.lit(MISSING))
              .when(~is_valid_email("email"), F.lit(INVALID_EMAIL)))
    return requests.select("seq", reason.alias("reason"))


def validate_logins(requests: DataFrame) -> DataFrame:
    """As :func:`validate_signups`, on email and password."""
    return requests.select("seq", login_failure().alias("reason"))


def login_failure() -> Column:
    """The first failing check of a login with ``email`` and ``password``."""
    return (F.when(~all_present("email", "password"), F.lit(MISSING))
            .when(~is_valid_email("email"), F.lit(INVALID_EMAIL)))


def login_accounts(users: DataFrame, emails: DataFrame) -> DataFrame:
    """For each requested email: the lowest ``user_id`` holding it exactly.

    Accounts are first narrowed to the requested emails (a semi join), then
    reduced per email with partial aggregation, so an email shared by very
    many accounts still moves one row per partition.
    """
    wanted = emails.select(F.col("email").alias("_email")).filter(F.col("_email").isNotNull())
    held = users.join(wanted, users["email"] == wanted["_email"], "left_semi")
    return held.groupBy("email").agg(F.min("user_id").alias("login_user_id"))


def login_batch(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Each login attempt resolved to an account: validation first, then the
    first account (lowest id) with exactly that email. Passwords are not
    compared: this is account matching, not authentication."""
    checked = requests.select("seq", "email", login_failure().alias("reason"))
    accounts = login_accounts(users, checked)
    joined = checked.join(accounts.withColumnRenamed("email", "_acct_email"),
                          F.col("email") == F.col("_acct_email"), "left")
    status = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("login_user_id").isNull(), F.lit(NO_ACCOUNT))
              .otherwise(F.lit(MATCHED)))
    return joined.select("seq", status.alias("status"),
                         F.when(status == MATCHED, F.col("login_user_id")).alias("user_id"))


def email_rule_audit(users: DataFrame) -> DataFrame:
    """Stored accounts whose email is missing or would fail the email rule."""
    reason = (F.when(is_blank("email"), F.lit("missing"))
              .when(~is_valid_email("email"), F.lit("invalid")))
    return (users.select("user_id", "email", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def shared_email_accounts(users: DataFrame) -> DataFrame:
    """Emails stored on two or more accounts (exact text), with the account
    a login by that email resolves to."""
    return (users.filter(F.col("email").isNotNull())
            .groupBy("email").agg(F.count(F.lit(1)).alias("accounts"),
                                  F.min("user_id").alias("login_user_id"))
            .filter(F.col("accounts") > 1))


def coerce_review_requests(requests: DataFrame) -> DataFrame:
    """Typed review requests: product id as bigint, user id as lower-case
    UUID text, rating as int (range not checked); NULL where the text cannot
    be typed, and ``typed`` only when all three could."""
    pid, uid, rating = (parse_long("reviews_product_id"), parse_uuid("user_id"),
                        parse_int("rating"))
    return requests.select(
        "seq", pid.alias("reviews_product_id"), uid.alias("user_id"), rating.alias("rating"),
        "review_message",
        (pid.isNotNull() & uid.isNotNull() & rating.isNotNull()).alias("typed"))


# ---------------------------------------------------------------- audits

def _row_id(df: DataFrame, table: str) -> F.Column:
    return df[KEYS[table]].cast("string")


def _violations(df: DataFrame, table: str, named: list[tuple[str, F.Column]],
                extra: dict[str, F.Column] | None = None) -> DataFrame:
    """One pass over ``df``: each row's violating column names (from
    ``named`` pairs of name and condition) exploded into one row each; rows
    without a violation produce nothing."""
    found = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]),
                     lambda x: x.isNotNull())
    cols = [F.lit(table).alias("table_name"), _row_id(df, table).alias("row_id")]
    exploded = df.select(*cols, F.explode(found).alias("column_name"),
                         *[c.alias(n) for n, c in (extra or {}).items()])
    return exploded


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row id, column) for each NULL in a required column; '' passes.
    One scan per table."""
    parts = [_violations(tables[t], t, [(c, F.col(c).isNull()) for c in cols])
             for t, cols in REQUIRED.items()]
    return _union_all(parts).distinct()


def check_max_length(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row id, column, stored length) for each value longer than its
    limit once trailing spaces are dropped. NULLs never violate. One scan per
    table."""
    parts = []
    for table, limits in MAX_LENGTHS.items():
        df = tables[table]
        lengths = F.map_from_arrays(F.array(*[F.lit(c) for c in limits]),
                                    F.array(*[F.length(c) for c in limits]))
        found = _violations(df, table, [(c, too_long(c, n)) for c, n in limits.items()],
                            {"_lengths": lengths})
        parts.append(found.select("table_name", "row_id", "column_name",
                                  F.element_at("_lengths", F.col("column_name")).alias("length")))
    return _union_all(parts).distinct()


def check_rating_range(reviews: DataFrame) -> DataFrame:
    """Each review id once with its non-NULL rating outside 1 to 5."""
    bad = reviews.filter(F.col("rating").isNotNull()
                         & ~F.col("rating").between(RATING_MIN, RATING_MAX))
    return bad.select("review_id", "rating").distinct()


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values stored on more than one row, and one row per table with
    NULL keys (``key_value`` NULL); ``rows`` counts the rows."""
    parts = []
    for table, key in KEYS.items():
        df = tables[table]
        counted = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows"))
        parts.append(counted.filter(F.col("key_value").isNull() | (F.col("rows") > 1))
                     .select(F.lit(table).alias("table_name"), "key_value", "rows"))
    return _union_all(parts)


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` with no parent row."""
    values = child.select(F.col(column).alias("_value")).filter(F.col("_value").isNotNull()).distinct()
    keys = parent.select(F.col(parent_column).alias("_pkey"))
    return values.join(keys, values["_value"] == keys["_pkey"], "left_anti")


def flag_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                 flag: str) -> DataFrame:
    """``child`` with boolean ``flag``: its ``column`` names no parent row.

    The orphan set is usually small and AQE broadcasts it when its measured
    size allows; otherwise the join is an ordinary shuffle join.
    """
    orphans = orphan_keys(child, column, parent, parent_column).withColumn(flag, F.lit(True))
    joined = child.join(orphans, child[column] == orphans["_value"], "left")
    return joined.drop("_value").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, row id, column, value) for each non-NULL reference that names
    no parent row; equality is exact. Each child table is flagged in one pass
    against the (small) sets of its orphan values."""
    parts = []
    for table in ("users", "products", "reviews"):
        refs = [(column, parent, parent_column)
                for child, column, parent, parent_column in FOREIGN_KEYS if child == table]
        if not refs:
            continue
        key = KEYS[table]
        flagged = tables[table].select(key, *[column for column, _, _ in refs])
        for column, parent, parent_column in refs:
            flagged = flag_orphans(flagged, column, tables[parent], parent_column,
                                   f"_orphan_{column}")
        found = F.filter(F.array(*[
            F.when(F.col(f"_orphan_{column}"),
                   F.struct(F.lit(column).alias("column_name"),
                            F.col(column).cast("string").alias("value")))
            for column, _, _ in refs]), lambda x: x.isNotNull())
        parts.append(flagged.select(F.lit(table).alias("table_name"),
                                    F.col(key).cast("string").alias("row_id"),
                                    F.explode(found).alias("_v"))
                     .select("table_name", "row_id", "_v.column_name", "_v.value"))
    return _union_all(parts).distinct()


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, check) for every check that applies to the
    table, zero counts included: distinct rows (by key) for row checks;
    repeated key values, plus one if any key is NULL, for primary keys.

    One keyed pass per table: each row is reduced to violation flags, and a
    single aggregation by key yields the copies of each key and whether any
    copy breaks a row check; foreign keys use the orphan key values.
    """
    counts = []
    for table, key in KEYS.items():
        df = tables[table]
        not_null = F.lit(False)
        for c in REQUIRED[table]:
            not_null = not_null | F.col(c).isNull()
        flags = {"not_null": not_null}
        if table in MAX_LENGTHS:
            too = F.lit(False)
            for c, limit in MAX_LENGTHS[table].items():
                too = too | too_long(c, limit)
            flags["max_length"] = too
        if table == "reviews":
            flags["rating_range"] = (F.col("rating").isNotNull()
                                     & ~F.col("rating").between(RATING_MIN, RATING_MAX))
        for fk_table, column, parent, parent_column in FOREIGN_KEYS:
            if fk_table == table:
                df = flag_orphans(df, column, tables[parent], parent_column, f"_fk_{column}")
        fk_cols = [c for c in df.columns if c.startswith("_fk_")]
        if fk_cols:
            any_fk = F.lit(False)
            for c in fk_cols:
                any_fk = any_fk | F.col(c)
            flags["foreign_key"] = any_fk
        names = list(flags)
        per_key = (df.select(F.col(key).alias("_key"), *[c.alias(n) for n, c in flags.items()])
                   .groupBy("_key").agg(F.count(F.lit(1)).alias("_copies"),
                                        *[F.max(n).alias(n) for n in names]))
        present = F.col("_key").isNotNull()
        summary = per_key.agg(
            *[F.count_if(present & F.col(n)).alias(n) for n in names],
            (F.count_if(present & (F.col("_copies") > 1))
             + F.max(F.when(~present, 1).otherwise(0))).alias("primary_key"))
        # One row per check from one summary row, so each table is read once.
        counts.append(summary.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("check_name"),
                     F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations"))
            for n in names + ["primary_key"]])).alias("_row")).select("_row.*"))
    return _union_all(counts)


def applicable_checks() -> list[tuple[str, str]]:
    """The (table, check) pairs the schema declares constraints for."""
    pairs = []
    for table in ("users", "products", "reviews"):
        pairs.append((table, "not_null"))
        if table in MAX_LENGTHS:
            pairs.append((table, "max_length"))
        if table == "reviews":
            pairs.append((table, "rating_range"))
        pairs.append((table, "primary_key"))
        if any(fk[0] == table for fk in FOREIGN_KEYS):
            pairs.append((table, "foreign_key"))
    return pairs


def review_quarantine(users: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each review once with ``quarantined`` and its ``reasons``, in order:
    rating_null, rating_range, unknown_user, unknown_product."""
    r = distinct_reviews(reviews)
    r = flag_orphans(r, "user_id", users, "user_id", "_unknown_user")
    r = flag_orphans(r, "reviews_product_id", products, "product_id", "_unknown_product")
    reasons = F.filter(F.array(
        F.when(F.col("rating").isNull(), F.lit("rating_null")),
        F.when(F.col("rating").isNotNull() & ~F.col("rating").between(RATING_MIN, RATING_MAX),
               F.lit("rating_range")),
        F.when(F.col("_unknown_user"), F.lit("unknown_user")),
        F.when(F.col("_unknown_product"), F.lit("unknown_product"))), lambda x: x.isNotNull())
    return (r.withColumn("reasons", reasons)
            .withColumn("quarantined", F.size("reasons") > 0)
            .drop("_unknown_user", "_unknown_product"))
