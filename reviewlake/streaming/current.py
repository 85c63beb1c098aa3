"""The current reviews and users tables: how one micro-batch of raw requests is split
into changes, and how changes are merged into the table.

Each rule is a least or greatest ``seq``, so neither the order in which requests arrive
nor their split into batches matters.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reviewlake.functions.expressions import parse_long, parse_rating
from reviewlake.operators import changes
from reviewlake.operators.ratings import distinct_reviews
from reviewlake.schemas import PATCH_FIELDS, REVIEW_COLUMNS, REVIEWS, USERS

REVIEW_LOGS = ["review_requests", "review_updates", "review_deletes"]
USER_LOGS = ["signup_requests", "profile_patches"]
SEQ = LongType()

# ---------------------------------------------------------------- reviews

#: ``changed_seq`` is the latest overwrite applied; ``posted_seq`` is set for reviews that
#: came as requests. Overwrites and deletes only reach the others.
CURRENT_REVIEWS = StructType(REVIEWS.fields + [StructField("changed_seq", SEQ), StructField("posted_seq", SEQ)])
REVIEW_CHANGES = {
    "posted": StructType(REVIEWS.fields + [StructField("posted_seq", SEQ)]),
    "overwritten": "review_id bigint, seq bigint, review_message string, rating int",
    "deleted": "review_id bigint",
}


def first_reviews(reviews: DataFrame) -> DataFrame:
    """The stored reviews, each once, as the first base."""
    return distinct_reviews(reviews).select(
        *REVIEW_COLUMNS, F.lit(None).cast(SEQ).alias("changed_seq"), F.lit(None).cast(SEQ).alias("posted_seq"))


def split_review_requests(users: DataFrame, products: DataFrame, high_water: int) -> Callable[[DataFrame], dict[str, DataFrame]]:
    """For micro-batches of the three review logs, told apart by ``log``. Stored reviews
    aren't read here; new ids lie above ``high_water``."""
    def split(batch: DataFrame) -> dict[str, DataFrame]:
        requests, updates, deletes = (batch.filter(F.col("log") == log) for log in REVIEW_LOGS)
        none = batch.sparkSession.createDataFrame([], REVIEWS)
        added = changes.insert_reviews(none, users, products, requests, changes.run_clock(), high_water)
        typed = updates.select(parse_long("review_id").alias("review_id"), "seq", "review_message", parse_rating("rating").alias("rating"))
        deleted, deletes_told = changes.valid_delete_ids(deletes, "review_id")
        refused = [added.rejected, *[told.filter("reason is not null").select("seq", "reason")
                                     for told in (changes.review_update_winners(updates)[1], deletes_told)]]
        return {"posted": added.returning.withColumn("posted_seq", F.col("review_id") - high_water),
                "overwritten": _latest_overwrites(typed.filter("review_id is not null and rating is not null")),
                "deleted": deleted.select(F.col("_id").alias("review_id")),
                "rejected": reduce(DataFrame.unionByName, refused)}
    return split


def _latest_overwrites(overwrites: DataFrame) -> DataFrame:
    return (overwrites.groupBy("review_id").agg(F.max(F.struct("seq", "review_message", "rating")).alias("latest"))
            .select("review_id", "latest.*"))


def merge_reviews(base: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """The stored reviews less the deleted ones, each with its latest overwrite, and the
    posted ones."""
    latest = _latest_overwrites(new["overwritten"]).select(
        F.col("review_id").alias("_of"), "seq", F.col("review_message").alias("_message"), F.col("rating").alias("_rating"))
    gone = new["deleted"].distinct().select(F.col("review_id").alias("_gone"))
    joined = (base.join(latest, F.col("review_id") == F.col("_of"), "left")
              .join(gone, F.col("review_id") == F.col("_gone"), "left")
              .filter("_gone is null or posted_seq is not null"))
    later = F.col("posted_seq").isNull() & (F.col("seq") > F.coalesce("changed_seq", F.lit(-1)))
    taken = {"review_message": "_message", "rating": "_rating", "changed_seq": "seq"}
    kept = joined.select(*[F.when(later, F.col(taken[c])).otherwise(F.col(c)).alias(c) if c in taken else F.col(c)
                           for c in CURRENT_REVIEWS.names])
    return kept.unionByName(new["posted"].withColumn("changed_seq", F.lit(None).cast(SEQ)))


# ---------------------------------------------------------------- users

#: ``signup_seq`` is set for accounts that came as requests, ``<field>_seq`` for fields
#: that a profile edit has set.
CURRENT_USERS = StructType(USERS.fields + [StructField("signup_seq", SEQ)] + [StructField(f"{f}_seq", SEQ) for f in PATCH_FIELDS])
_VALUE = StructType([StructField("seq", SEQ), StructField("value", StringType())])
USER_CHANGES = {
    "accounts": StructType(USERS.fields + [StructField("signup_seq", SEQ)]),
    "edited": StructType([StructField("user_id", StringType())] + [StructField(f, _VALUE) for f in PATCH_FIELDS]),
}


def _without_edits(accounts: DataFrame) -> DataFrame:
    return accounts.select(*USERS.names, "signup_seq", *[F.lit(None).cast(SEQ).alias(f"{f}_seq") for f in PATCH_FIELDS])


def first_users(users: DataFrame) -> DataFrame:
    """The stored accounts as the first base."""
    return _without_edits(users.withColumn("signup_seq", F.lit(None).cast(SEQ)))


def split_user_requests(users: DataFrame, salt: str) -> Callable[[DataFrame], dict[str, DataFrame]]:
    """For micro-batches of signups and profile edits, told apart by ``log``. Signups are
    checked against the stored accounts and each other here, and against those of other
    batches when the table is merged."""
    def split(batch: DataFrame) -> dict[str, DataFrame]:
        signups, edits = (batch.filter(F.col("log") == log) for log in USER_LOGS)
        assessed = changes.assess_signups(users, signups, salt)
        accepted = assessed.filter(F.col("status") == changes.ACCEPTED).select("seq", F.col("user_id").alias("_id"))
        accounts = (changes.new_accounts(assessed).join(accepted, F.col("user_id") == F.col("_id"))
                    .withColumnRenamed("seq", "signup_seq").drop("_id"))
        told = changes.profile_edit_reasons(edits)
        set_ = [F.max(F.when(F.col(f).isNotNull(), F.struct("seq", F.col(f).alias("value")))).alias(f) for f in PATCH_FIELDS]
        return {"accounts": accounts, "edited": told.filter("reason is null").groupBy("user_id").agg(*set_),
                "rejected": assessed.filter(F.col("status") != changes.ACCEPTED).select("seq", F.col("status").alias("reason"))
                .unionByName(told.filter("reason is not null").select("seq", "reason"))}
    return split


def merge_users(base: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """Stored accounts and, for each new email, the earliest signup, with the latest
    value of every edited field."""
    signups = base.filter("signup_seq is not null").unionByName(_without_edits(new["accounts"]))
    first = (signups.groupBy("email").agg(F.min_by(F.struct(*CURRENT_USERS.names), "signup_seq").alias("account"))
             .select("account.*"))
    edits = (new["edited"].groupBy(F.col("user_id").alias("_of"))
             .agg(*[F.max(f).alias(f"_{f}") for f in PATCH_FIELDS]))
    joined = base.filter("signup_seq is null").unionByName(first).join(edits, F.col("user_id") == F.col("_of"), "left")

    def column(name: str) -> Column:
        field = name.removesuffix("_seq")
        if field not in PATCH_FIELDS:
            return F.col(name)
        later = F.col(f"_{field}.seq") > F.coalesce(f"{field}_seq", F.lit(-1))
        return F.when(later, F.col(f"_{field}")["value" if name == field else "seq"]).otherwise(F.col(name)).alias(name)

    return joined.select(*[column(c) for c in CURRENT_USERS.names])


def overtaken_signups(accounts: DataFrame) -> DataFrame:
    """Signups accepted in their own batch whose email an earlier one turned out to hold."""
    first = accounts.groupBy(F.col("email").alias("_email")).agg(F.min("signup_seq").alias("_first"))
    return (accounts.join(first, F.col("email") == F.col("_email")).filter("signup_seq > _first")
            .select(F.col("signup_seq").alias("seq"), F.lit(changes.USER_EXISTS).alias("reason")))
