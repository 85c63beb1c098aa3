"""Replay of all nine request logs, interleaved by ``seq``, against the three
snapshots: the next users, products and reviews snapshots plus an outcome
for every request.

A request sees the state left by every request with a lower ``seq``: an
account, product or review exists for it only if it was stored or created
by an earlier accepted request and not deleted by an earlier one. Instead of
stepping through the log one request at a time, each rule is expressed over
the whole log with "existed since" and "deleted at" sequence numbers:

- accounts: stored ones exist since 0, accepted signups since their ``seq``;
- products: stored since 0, accepted inserts since their ``seq``; a product
  is deleted at the first delete request that finds it with no live review;
- reviews: stored since 0, accepted inserts since their ``seq``, deleted at
  the first valid delete request after that.

Whether a product delete finds live reviews is a running count of review
inserts and deletes per product, computed only for products that someone
asked to delete.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.expressions import (parse_long, parse_rating, parse_uuid, too_long)
from reviewlake.operators.changes import (ACCEPTED, DENIED, TOO_LONG, assess_signups,
                                          last_non_null, new_accounts, run_clock)
from reviewlake.operators.positions import running_total
from reviewlake.operators.quality import MATCHED, NO_ACCOUNT, login_accounts, validate_logins
from reviewlake.operators.ratings import distinct_reviews
from reviewlake.schemas import PATCH_FIELDS, PRODUCT_COLUMNS, REVIEW_COLUMNS, USERS
from reviewlake.session import work_root


@dataclass
class Replay:
    users: DataFrame
    products: DataFrame
    reviews: DataFrame
    outcome: DataFrame          # seq, log_name, status
    new_review_ids: DataFrame   # review_id of appended reviews
    new_product_ids: DataFrame  # product_id of appended products


def _cut(df: DataFrame) -> DataFrame:
    """Write a log-sized intermediate once to a fresh folder under the
    session's checkpoint folder and read it back. Several later steps read
    it; cutting its lineage keeps their plans small, and a lost executor's
    work is re-read instead of recomputed."""
    spark = df.sparkSession
    folder = f"{work_root(spark).rstrip('/')}/replay/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def _outcome(df: DataFrame, log_name: str, status: Column) -> DataFrame:
    return df.select("seq", F.lit(log_name).alias("log_name"), status.alias("status"))


def _since(df: DataFrame, key: str, since: Column) -> DataFrame:
    return df.select(F.col(key).alias("_key"), since.cast("bigint").alias("_since"))


def _exists_at(requests: DataFrame, req_key: str, since: DataFrame, flag: str,
               deleted: DataFrame | None = None) -> DataFrame:
    """``requests`` with ``flag``: the key existed when the request arrived
    (created at a lower seq and, with ``deleted``, not deleted before)."""
    s = since.withColumnRenamed("_key", f"_{flag}_k").withColumnRenamed("_since", f"_{flag}_s")
    j = requests.join(s, requests[req_key] == s[f"_{flag}_k"], "left")
    alive = F.col(f"_{flag}_s").isNotNull() & (F.col(f"_{flag}_s") < F.col("seq"))
    if deleted is not None:
        d = deleted.withColumnRenamed("_key", f"_{flag}_dk").withColumnRenamed("_at", f"_{flag}_at")
        j = j.join(d, j[req_key] == d[f"_{flag}_dk"], "left")
        alive = alive & (F.col(f"_{flag}_at").isNull() | (F.col(f"_{flag}_at") > F.col("seq")))
    return (j.withColumn(flag, alive)
            .drop(f"_{flag}_k", f"_{flag}_s", f"_{flag}_dk", f"_{flag}_at"))


def replay_request_logs(users: DataFrame, products: DataFrame, reviews: DataFrame,
                        logs: dict[str, DataFrame], product_high_water: int,
                        review_high_water: int, salt: str,
                        created_at: Column | None = None) -> Replay:
    created_at = created_at if created_at is not None else run_clock()
    outcomes = []

    # ------------------------------------------------------------ accounts
    signups = _cut(assess_signups(users, logs["signup_requests"], salt))
    outcomes.append(_outcome(signups, "signup_requests", F.col("status")))
    created = new_accounts(signups).join(
        signups.select(F.col("user_id").alias("_u"), F.col("seq").alias("_since")),
        F.col("user_id") == F.col("_u")).drop("_u")
    accounts_since = _since(users, "user_id", F.lit(0)).unionByName(
        created.select(F.col("user_id").alias("_key"), F.col("_since").cast("bigint")))
    accounts = users.select(*USERS.names).unionByName(created.select(*USERS.names))

    # Logins: stored accounts always precede a login; a new account (at most
    # one per email, since a signup needs an unused email) only if earlier.
    logins = logs["login_requests"].select("seq", "email", "password")
    reasons = validate_logins(logins).withColumnRenamed("seq", "_lseq")
    stored_match = login_accounts(users, logins).withColumnRenamed("email", "_se")
    new_match = created.select(F.col("email").alias("_ne"), F.col("user_id").alias("_nuid"),
                               F.col("_since").alias("_nsince"))
    lj = (logins.join(reasons, logins["seq"] == reasons["_lseq"])
          .join(stored_match, F.col("email") == F.col("_se"), "left")
          .join(new_match, F.col("email") == F.col("_ne"), "left"))
    found = (F.col("login_user_id").isNotNull()
             | F.coalesce(F.col("_nsince") < F.col("seq"), F.lit(False)))
    outcomes.append(_outcome(lj, "login_requests",
                             F.when(F.col("reason").isNotNull(), F.col("reason"))
                             .when(~found, F.lit(NO_ACCOUNT)).otherwise(F.lit(MATCHED))))

    # Profile edits: own caller, fields within 255, account existing then.
    patches = logs["profile_patches"]
    allowed = F.coalesce(F.col("actor_id") == F.col("user_id"), F.lit(False))
    long_field = F.lit(False)
    for f in PATCH_FIELDS:
        long_field = long_field | too_long(f, 255)
    patches = _exists_at(patches, "user_id", accounts_since, "_known")
    p_status = (F.when(~allowed, F.lit(DENIED)).when(long_field, F.lit(TOO_LONG))
                .when(~F.col("_known"), F.lit("unknown user")).otherwise(F.lit(ACCEPTED)))
    patches = patches.withColumn("_status", p_status)
    outcomes.append(_outcome(patches, "profile_patches", F.col("_status")))
    latest = (patches.filter(F.col("_status") == ACCEPTED)
              .groupBy(F.col("user_id").alias("_pu"))
              .agg(*[c.alias("_new_" + f) for c, f in zip(last_non_null(PATCH_FIELDS),
                                                          PATCH_FIELDS)]))
    uj = accounts.join(latest, accounts["user_id"] == latest["_pu"], "left")
    next_users = uj.select(*[F.coalesce(F.col("_new_" + c), F.col(c)).alias(c)
                             if c in PATCH_FIELDS else F.col(c) for c in USERS.names])

    # ------------------------------------------------------------ products
    preq = logs["product_requests"].select(
        "seq", parse_uuid("user_id").alias("_owner"), "product_name", "product_description",
        F.coalesce("product_image", F.lit("")).alias("_image"))
    preq = _exists_at(preq, "_owner", accounts_since, "_owner_known")
    pin_reason = (F.when(F.col("_owner").isNull(), F.lit("invalid user id"))
                  .when(~F.col("_owner_known"), F.lit("unknown user"))
                  .when(F.col("product_name").isNull(), F.lit("missing product name"))
                  .when(too_long("product_name", 150), F.lit(TOO_LONG))
                  .when(F.col("product_description").isNull(), F.lit("missing product description"))
                  .when(too_long("_image", 250), F.lit(TOO_LONG)))
    preq = (preq.withColumn("_reason", pin_reason)
            .withColumn("_phw", F.lit(int(product_high_water)).cast("bigint")))
    outcomes.append(_outcome(preq, "product_requests",
                             F.coalesce(F.col("_reason"), F.lit(ACCEPTED))))
    preq = _cut(preq)
    new_products = preq.filter(F.col("_reason").isNull()).select(
        (F.col("_phw") + F.col("seq")).alias("product_id"), F.col("_owner").alias("user_id"),
        F.substring("product_name", 1, 150).alias("product_name"), "product_description",
        F.substring("_image", 1, 250).alias("product_image"), created_at.alias("created_at"),
        F.col("seq").alias("_since"))
    products_since = _since(products, "product_id", F.lit(0)).unionByName(
        new_products.select(F.col("product_id").alias("_key"), F.col("_since").cast("bigint")))

    # ------------------------------------------------------------ reviews
    rreq = logs["review_requests"].select(
        "seq", parse_long("reviews_product_id").alias("_pid"), parse_uuid("user_id").alias("_uid"),
        parse_rating("rating").alias("_rating"), "review_message")
    rreq = _exists_at(rreq, "_pid", products_since, "_product_known")
    rreq = _exists_at(rreq, "_uid", accounts_since, "_user_known")
    rin_reason = (F.when(F.col("_pid").isNull(), F.lit("invalid product id"))
                  .when(~F.col("_product_known"), F.lit("unknown product"))
                  .when(F.col("_uid").isNull(), F.lit("invalid user id"))
                  .when(~F.col("_user_known"), F.lit("unknown user"))
                  .when(F.col("_rating").isNull(), F.lit("invalid rating")))
    rreq = _cut(rreq.withColumn("_reason", rin_reason)
                .withColumn("_rhw", F.lit(int(review_high_water)).cast("bigint")))
    candidates = rreq.filter(F.col("_reason").isNull()).select(
        (F.col("_rhw") + F.col("seq")).alias("review_id"), F.col("_uid").alias("user_id"),
        F.col("_pid").alias("reviews_product_id"), "review_message",
        F.col("_rating").alias("rating"), created_at.alias("created_at"),
        F.col("seq").alias("_since"))

    stored = distinct_reviews(reviews, ["reviews_product_id"])
    reviews_since = (_since(stored, "review_id", F.lit(0))
                     .unionByName(candidates.select(F.col("review_id").alias("_key"),
                                                    F.col("_since").cast("bigint"))))
    review_product = (stored.select(F.col("review_id").alias("_rk"), "reviews_product_id")
                      .unionByName(candidates.select(F.col("review_id").alias("_rk"),
                                                     "reviews_product_id")))
    rdel = logs["review_deletes"].select("seq", parse_long("review_id").alias("_rid"))
    rdel = _exists_at(rdel, "_rid", reviews_since, "_review_known")
    rdel = _cut(rdel)
    review_deleted = (rdel.filter("_review_known").groupBy(F.col("_rid").alias("_key"))
                      .agg(F.min("seq").alias("_at")))

    # Product deletes: a running count of live reviews per product, over the
    # products someone asked to delete.
    pdel = logs["product_deletes"].select("seq", parse_long("product_id").alias("_pid"))
    pdel = _exists_at(pdel, "_pid", products_since, "_product_known")
    asked = pdel.filter("_product_known").select(F.col("_pid").alias("_ask")).distinct()
    stored_live = (stored.join(asked, stored["reviews_product_id"] == asked["_ask"], "left_semi")
                   .groupBy("reviews_product_id").agg(F.count(F.lit(1)).alias("_stored")))
    ins_events = (candidates.join(asked, candidates["reviews_product_id"] == asked["_ask"],
                                  "left_semi")
                  .select("reviews_product_id", F.col("_since").alias("seq"),
                          F.lit(1).alias("_delta"), F.lit(False).alias("_is_delete")))
    del_events = (review_deleted.join(review_product, F.col("_key") == F.col("_rk"))
                  .join(asked, F.col("reviews_product_id") == asked["_ask"], "left_semi")
                  .select("reviews_product_id", F.col("_at").alias("seq"),
                          F.lit(-1).alias("_delta"), F.lit(False).alias("_is_delete")))
    pdel_events = (pdel.filter("_product_known")
                   .select(F.col("_pid").alias("reviews_product_id"), "seq",
                           F.lit(0).alias("_delta"), F.lit(True).alias("_is_delete")))
    timeline = ins_events.unionByName(del_events).unionByName(pdel_events)
    timeline = (running_total(timeline, "reviews_product_id", "seq", "_delta", "_net")
                .join(stored_live, "reviews_product_id", "left")
                .withColumn("_live", F.coalesce("_stored", F.lit(0)) + F.col("_net")))
    product_deleted = _cut(timeline.filter(F.col("_is_delete") & (F.col("_live") == 0))
                           .groupBy(F.col("reviews_product_id").alias("_key"))
                           .agg(F.min("seq").alias("_at")))
    pj = pdel.join(product_deleted, pdel["_pid"] == product_deleted["_key"], "left")
    outcomes.append(_outcome(pj, "product_deletes",
                             F.when(F.col("_pid").isNull(), F.lit("invalid_id"))
                             .when(~F.col("_product_known"), F.lit("not_found"))
                             .when(F.col("_at") < F.col("seq"), F.lit("not_found"))
                             .when(F.col("_at") == F.col("seq"), F.lit("deleted"))
                             .otherwise(F.lit("has_reviews"))))

    # Review inserts are final once their product was not deleted before them.
    rj = rreq.join(product_deleted.withColumnRenamed("_key", "_dk"),
                   F.col("_pid") == F.col("_dk"), "left")
    late = F.col("_at").isNotNull() & (F.col("_at") < F.col("seq"))
    # A product deleted before the request is unknown to it; that check
    # comes before the user and rating checks.
    rin_status = (F.when(F.col("_pid").isNotNull() & F.col("_product_known") & late,
                         F.lit("unknown product"))
                  .otherwise(F.coalesce(F.col("_reason"), F.lit(ACCEPTED))))
    outcomes.append(_outcome(rj, "review_requests", rin_status))
    accepted_new = (candidates.join(product_deleted, candidates["reviews_product_id"] ==
                                    product_deleted["_key"], "left")
                    .filter(F.col("_at").isNull() | (F.col("_at") > F.col("_since")))
                    .drop("_key", "_at"))
    # Reviews that finally exist: stored ones and inserts whose product was
    # still there. A delete naming a refused insert found nothing.
    final_since = (_since(stored, "review_id", F.lit(0))
                   .unionByName(accepted_new.select(F.col("review_id").alias("_key"),
                                                    F.col("_since").cast("bigint"))))
    rdel_final = _exists_at(rdel, "_rid", final_since, "_final_known")
    first_delete = review_deleted.withColumnRenamed("_key", "_fk").withColumnRenamed("_at", "_fat")
    rdel_final = rdel_final.join(first_delete, F.col("_rid") == F.col("_fk"), "left")
    outcomes.append(_outcome(rdel_final, "review_deletes",
                             F.when(F.col("_rid").isNull(), F.lit("invalid review_id"))
                             .when(~F.col("_final_known"), F.lit("not_found"))
                             .when(F.col("seq") > F.col("_fat"), F.lit("not_found"))
                             .otherwise(F.lit(ACCEPTED))))

    # Review updates: valid id and rating, review alive when the update came.
    rupd = logs["review_updates"].select("seq", parse_long("review_id").alias("_rid"),
                                         parse_rating("rating").alias("_rating"),
                                         "review_message")
    rupd = _exists_at(rupd, "_rid", final_since, "_alive", review_deleted)
    ru_status = (F.when(F.col("_rid").isNull(), F.lit("invalid review id"))
                 .when(F.col("_rating").isNull(), F.lit("invalid rating"))
                 .when(~F.col("_alive"), F.lit("not_found")).otherwise(F.lit(ACCEPTED)))
    rupd = rupd.withColumn("_status", ru_status)
    outcomes.append(_outcome(rupd, "review_updates", F.col("_status")))
    ru_win = (rupd.filter(F.col("_status") == ACCEPTED).groupBy("_rid")
              .agg(F.max_by(F.struct(F.col("review_message").alias("_msg"),
                                     F.col("_rating").alias("_new_rating")), "seq").alias("_w"))
              .select("_rid", "_w._msg", "_w._new_rating"))

    all_reviews = reviews.select(*REVIEW_COLUMNS).unionByName(accepted_new.select(*REVIEW_COLUMNS))
    kept = all_reviews.join(review_deleted, all_reviews["review_id"] == review_deleted["_key"],
                            "left_anti")
    kj = kept.join(ru_win, kept["review_id"] == ru_win["_rid"], "left")
    hit = F.col("_rid").isNotNull()
    next_reviews = kj.select(
        "review_id", "user_id", "reviews_product_id",
        F.when(hit, F.col("_msg")).otherwise(F.col("review_message")).alias("review_message"),
        F.when(hit, F.col("_new_rating")).otherwise(F.col("rating")).alias("rating"),
        "created_at")

    # Product updates: valid id, name and description, product alive then.
    pupd = logs["product_updates"].select("seq", parse_long("product_id").alias("_pid"),
                                          "product_name", "product_description")
    pupd = _exists_at(pupd, "_pid", products_since, "_alive", product_deleted)
    pu_status = (F.when(F.col("_pid").isNull(), F.lit("invalid product id"))
                 .when(F.col("product_name").isNull(), F.lit("missing product name"))
                 .when(F.col("product_description").isNull(), F.lit("missing product description"))
                 .when(too_long("product_name", 150), F.lit(TOO_LONG))
                 .when(~F.col("_alive"), F.lit("not_found")).otherwise(F.lit(ACCEPTED)))
    pupd = pupd.withColumn("_status", pu_status)
    outcomes.append(_outcome(pupd, "product_updates", F.col("_status")))
    pu_win = (pupd.filter(F.col("_status") == ACCEPTED).groupBy(F.col("_pid").alias("_upid"))
              .agg(F.max_by(F.struct(F.substring("product_name", 1, 150).alias("_name"),
                                     F.col("product_description").alias("_desc")), "seq")
                   .alias("_w"))
              .select("_upid", "_w._name", "_w._desc"))
    all_products = products.select(*PRODUCT_COLUMNS).unionByName(
        new_products.select(*PRODUCT_COLUMNS))
    live_products = all_products.join(
        product_deleted, all_products["product_id"] == product_deleted["_key"], "left_anti")
    lp = live_products.join(pu_win, live_products["product_id"] == pu_win["_upid"], "left")
    uhit = F.col("_upid").isNotNull()
    next_products = lp.select(
        "product_id", "user_id",
        F.when(uhit, F.col("_name")).otherwise(F.col("product_name")).alias("product_name"),
        F.when(uhit, F.col("_desc")).otherwise(F.col("product_description"))
        .alias("product_description"),
        "product_image", "created_at")

    outcome = outcomes[0]
    for o in outcomes[1:]:
        outcome = outcome.unionByName(o)
    return Replay(next_users, next_products, next_reviews, outcome,
                  accepted_new.select("review_id"), new_products.select("product_id"))
