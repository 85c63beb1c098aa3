"""Batches of table changes: validate, resolve per key, apply.

Each operator takes a snapshot and a request log and returns a
:class:`Change`: the next snapshot (``table``), the affected rows
(``returning``), the per-request outcome (``outcome``) and the refused
requests with a reason (``rejected``). Applying a batch equals applying its
requests one at a time in ``seq`` order.

Per-key winners are chosen with aggregates (``min``/``max_by``), which reduce
map-side, so a key named by a large share of the log is never gathered in one
task. Existence checks narrow the (large) parent table to the requested keys
with a semi join before joining back to the (smaller) log. New serial ids are
``high_water + seq``: distinct, above every id ever stored, increasing with
``seq``, computed without a global sort, and identical on a re-run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.expressions import (all_present, cut_to, derived_uuid, is_blank,
                                              is_distinct, is_valid_email, keep_if_null,
                                              parse_long, parse_rating, parse_uuid, too_long)
from reviewlake.operators.quality import INVALID_EMAIL, MISSING
from reviewlake.operators.positions import running_total
from reviewlake.operators.ratings import distinct_reviews
from reviewlake.schemas import (PATCH_FIELDS, PRODUCT_COLUMNS, PUBLIC_USER_COLUMNS,
                                REVIEW_COLUMNS, USERS)

USER_EXISTS = "User already exist!"
TOO_LONG = "Value Too Long"
ACCEPTED = "accepted"
DENIED = "authorization denied"


@dataclass
class Change:
    """Result of applying one batch. ``added`` holds rows appended under new
    serial ids (None when the batch adds none); ``cached`` lists frames the
    batch persisted so that its outputs share one evaluation."""
    table: DataFrame
    returning: DataFrame
    outcome: DataFrame
    rejected: DataFrame
    added: DataFrame | None = None
    cached: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def run_clock(when: datetime | None = None) -> Column:
    """One creation time for a whole run, fixed as a literal so that every
    row and every re-computation sees the same value."""
    stamp = when or datetime.now(timezone.utc)
    return F.lit(stamp).cast("timestamp")


def present_keys(parent: DataFrame, parent_col: str, requests: DataFrame, req_col: str,
                 flag: str) -> DataFrame:
    """Requested key values that exist in ``parent``, with ``flag`` = true.

    The parent is probed with the distinct requested values (a semi join the
    planner can broadcast when the measured request side is small), so the
    parent is never shuffled to the requests.
    """
    wanted = (requests.select(F.col(req_col).alias("_want"))
              .filter(F.col("_want").isNotNull()).distinct())
    found = parent.select(F.col(parent_col).alias("_have")).join(
        wanted, F.col("_have") == F.col("_want"), "left_semi")
    return found.distinct().select(F.col("_have").alias(f"_{flag}_key"),
                                   F.lit(True).alias(flag))


def with_presence(requests: DataFrame, req_col: str, parent: DataFrame, parent_col: str,
                  flag: str) -> DataFrame:
    keys = present_keys(parent, parent_col, requests, req_col, flag)
    joined = requests.join(keys, requests[req_col] == keys[f"_{flag}_key"], "left")
    return joined.drop(f"_{flag}_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _high_water(high_water: int | None, table: DataFrame, key: str) -> Column:
    """The id high-water mark as a literal: given, or the table's largest id."""
    if high_water is None:
        high_water = table.agg(F.max(key)).first()[0] or 0
    return F.lit(int(high_water)).cast("bigint")


def _split(outcome: DataFrame, reason: str = "reason") -> DataFrame:
    return outcome.filter(F.col(reason).isNotNull()).select("seq", F.col(reason).alias("reason"))


# ---------------------------------------------------------------- reviews

def insert_reviews(reviews: DataFrame, users: DataFrame, products: DataFrame,
                   requests: DataFrame, created_at: Column | None = None,
                   high_water: int | None = None) -> Change:
    """Type and check new reviews, give accepted ones ids above the high-water
    mark and append them. Repeat reviews and reviews of one's own product
    are allowed; identical requests under different ``seq`` each count."""
    created_at = created_at if created_at is not None else run_clock()
    typed = requests.select(
        "seq", parse_long("reviews_product_id").alias("_pid"), parse_uuid("user_id").alias("_uid"),
        parse_rating("rating").alias("_rating"), "review_message")
    typed = with_presence(typed, "_pid", products, "product_id", "_product_known")
    typed = with_presence(typed, "_uid", users, "user_id", "_user_known")
    reason = (F.when(F.col("_pid").isNull(), F.lit("invalid product id"))
              .when(~F.col("_product_known"), F.lit("unknown product"))
              .when(F.col("_uid").isNull(), F.lit("invalid user id"))
              .when(~F.col("_user_known"), F.lit("unknown user"))
              .when(F.col("_rating").isNull(), F.lit("invalid rating")))
    assessed = (typed.withColumn("reason", reason)
                .withColumn("_hw", _high_water(high_water, reviews, "review_id")).persist())
    accepted = F.col("reason").isNull()
    outcome = assessed.select("seq", accepted.alias("accepted"),
                              F.when(accepted, F.col("_hw") + F.col("seq")).alias("review_id"),
                              "reason")
    new_rows = assessed.filter(accepted).select(
        (F.col("_hw") + F.col("seq")).alias("review_id"), F.col("_uid").alias("user_id"),
        F.col("_pid").alias("reviews_product_id"), "review_message",
        F.col("_rating").alias("rating"), created_at.alias("created_at"))
    return Change(reviews.select(*REVIEW_COLUMNS).unionByName(new_rows), new_rows, outcome,
                  _split(outcome), added=new_rows, cached=(assessed,))


def review_update_winners(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winning accepted update per review id, per-request outcome)."""
    typed = updates.select("seq", parse_long("review_id").alias("_rid"),
                           parse_rating("rating").alias("_rating"), "review_message")
    reason = (F.when(F.col("_rid").isNull(), F.lit("invalid review id"))
              .when(F.col("_rating").isNull(), F.lit("invalid rating")))
    assessed = typed.withColumn("reason", reason)
    winners = (assessed.filter(F.col("reason").isNull()).groupBy("_rid")
               .agg(F.max_by(F.struct(F.col("review_message").alias("_msg"),
                                      F.col("_rating").alias("_new_rating")), "seq").alias("_w"))
               .select("_rid", "_w._msg", "_w._new_rating"))
    outcome = assessed.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    return winners, outcome


def apply_review_updates(reviews: DataFrame, winners: DataFrame) -> DataFrame:
    """Overwrite message and rating of updated reviews (all stored copies);
    a missing message becomes NULL. Adds boolean ``_updated``."""
    joined = reviews.join(winners, reviews["review_id"] == winners["_rid"], "left")
    hit = F.col("_rid").isNotNull()
    return joined.select(
        "review_id", "user_id", "reviews_product_id",
        F.when(hit, F.col("_msg")).otherwise(F.col("review_message")).alias("review_message"),
        F.when(hit, F.col("_new_rating")).otherwise(F.col("rating")).alias("rating"),
        "created_at", hit.alias("_updated"))


def update_reviews(reviews: DataFrame, updates: DataFrame) -> Change:
    """Accepted overwrites (valid id and rating) replace both message and
    rating; the highest ``seq`` per review wins; unknown ids change nothing."""
    winners, outcome = review_update_winners(updates)
    applied = apply_review_updates(reviews, winners)
    table = applied.drop("_updated")
    returning = distinct_reviews(applied.filter("_updated").drop("_updated"))
    return Change(table, returning, outcome, _split(outcome))


def valid_delete_ids(deletes: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(distinct valid ids named, per-request outcome)."""
    typed = deletes.select("seq", parse_long(column).alias("_id"))
    reason = F.when(F.col("_id").isNull(), F.lit(f"invalid {column}"))
    assessed = typed.withColumn("reason", reason)
    ids = assessed.filter(F.col("reason").isNull()).select("_id").distinct()
    return ids, assessed.select("seq", F.col("_id").alias(column), "reason")


def delete_reviews(reviews: DataFrame, deletes: DataFrame) -> Change:
    """Delete by id; the removed reviews are returned once each, even when
    the snapshot stores a review twice. Unknown ids change nothing."""
    ids, outcome = valid_delete_ids(deletes, "review_id")
    table = reviews.join(ids, reviews["review_id"] == ids["_id"], "left_anti")
    returning = distinct_reviews(reviews.join(ids, reviews["review_id"] == ids["_id"], "left_semi"))
    return Change(table, returning.select(*REVIEW_COLUMNS), outcome, _split(outcome))


# ---------------------------------------------------------------- products

def insert_products(products: DataFrame, users: DataFrame, requests: DataFrame,
                    created_at: Column | None = None,
                    high_water: int | None = None) -> Change:
    """Check owner, name, description and image, then append accepted
    products with ids above the high-water mark and one creation time.
    A missing image is stored as ''; values are cut to their limits."""
    created_at = created_at if created_at is not None else run_clock()
    typed = requests.select("seq", parse_uuid("user_id").alias("_uid"), "product_name",
                            "product_description",
                            F.coalesce("product_image", F.lit("")).alias("_image"))
    typed = with_presence(typed, "_uid", users, "user_id", "_owner_known")
    reason = (F.when(F.col("_uid").isNull(), F.lit("invalid user id"))
              .when(~F.col("_owner_known"), F.lit("unknown user"))
              .when(F.col("product_name").isNull(), F.lit("missing product name"))
              .when(too_long("product_name", 150), F.lit(TOO_LONG))
              .when(F.col("product_description").isNull(), F.lit("missing product description"))
              .when(too_long("_image", 250), F.lit(TOO_LONG)))
    assessed = (typed.withColumn("reason", reason)
                .withColumn("_hw", _high_water(high_water, products, "product_id")).persist())
    accepted = F.col("reason").isNull()
    outcome = assessed.select("seq", accepted.alias("accepted"),
                              F.when(accepted, F.col("_hw") + F.col("seq")).alias("product_id"),
                              "reason")
    new_rows = assessed.filter(accepted).select(
        (F.col("_hw") + F.col("seq")).alias("product_id"), F.col("_uid").alias("user_id"),
        cut_to("product_name", 150).alias("product_name"), "product_description",
        cut_to("_image", 250).alias("product_image"), created_at.alias("created_at"))
    return Change(products.select(*PRODUCT_COLUMNS).unionByName(new_rows), new_rows, outcome,
                  _split(outcome), added=new_rows, cached=(assessed,))


def delete_products(products: DataFrame, reviews: DataFrame, deletes: DataFrame) -> Change:
    """Delete products by id in ``seq`` order, refusing any that still has
    reviews (no cascade). Outcomes: invalid_id, not_found (unknown or already
    deleted by an earlier request), has_reviews, deleted."""
    typed = deletes.select("seq", parse_long("product_id").alias("product_id"))
    typed = with_presence(typed, "product_id", products, "product_id", "_exists")
    typed = with_presence(typed, "product_id", reviews, "reviews_product_id", "_reviewed")
    deletable = typed.filter(F.col("_exists") & ~F.col("_reviewed"))
    first = deletable.groupBy(F.col("product_id").alias("_fid")).agg(F.min("seq").alias("_first"))
    assessed = typed.join(first, typed["product_id"] == first["_fid"], "left").persist()
    outcome_col = (F.when(F.col("product_id").isNull(), F.lit("invalid_id"))
                   .when(~F.col("_exists"), F.lit("not_found"))
                   .when(F.col("_reviewed"), F.lit("has_reviews"))
                   .when(F.col("seq") == F.col("_first"), F.lit("deleted"))
                   .otherwise(F.lit("not_found")))
    outcome = assessed.select("seq", "product_id", outcome_col.alias("outcome"))
    gone = assessed.filter(F.col("seq") == F.col("_first")).select(F.col("_fid").alias("_id"))
    table = products.join(gone, products["product_id"] == gone["_id"], "left_anti")
    returning = products.join(gone, products["product_id"] == gone["_id"], "left_semi")
    rejected = outcome.filter(F.col("outcome") != "deleted").select(
        "seq", F.col("outcome").alias("reason"))
    return Change(table, returning, outcome, rejected, cached=(assessed,))


def update_products(products: DataFrame, updates: DataFrame) -> Change:
    """Overwrite name (cut to 150) and description by id; NULL in either, an
    invalid id or an over-long name rejects; the highest ``seq`` wins."""
    typed = updates.select("seq", parse_long("product_id").alias("_pid"), "product_name",
                           "product_description")
    reason = (F.when(F.col("_pid").isNull(), F.lit("invalid product id"))
              .when(F.col("product_name").isNull(), F.lit("missing product name"))
              .when(F.col("product_description").isNull(), F.lit("missing product description"))
              .when(too_long("product_name", 150), F.lit(TOO_LONG)))
    assessed = typed.withColumn("reason", reason)
    winners = (assessed.filter(F.col("reason").isNull()).groupBy("_pid")
               .agg(F.max_by(F.struct(cut_to("product_name", 150).alias("_name"),
                                      F.col("product_description").alias("_desc")), "seq")
                    .alias("_w"))
               .select("_pid", "_w._name", "_w._desc"))
    joined = products.join(winners, products["product_id"] == winners["_pid"], "left")
    hit = F.col("_pid").isNotNull()
    applied = joined.select(
        "product_id", "user_id",
        F.when(hit, F.col("_name")).otherwise(F.col("product_name")).alias("product_name"),
        F.when(hit, F.col("_desc")).otherwise(F.col("product_description"))
        .alias("product_description"),
        "product_image", "created_at", hit.alias("_updated"))
    outcome = assessed.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    return Change(applied.drop("_updated"), applied.filter("_updated").drop("_updated"),
                  outcome, _split(outcome))


# ---------------------------------------------------------------- users

def assess_signups(users: DataFrame, requests: DataFrame,
                   salt: str) -> DataFrame:
    """Each signup with its ``status`` and, when accepted, a new ``user_id``.

    Checks in order, first failure wins: missing credentials, email shape,
    email taken (stored on ``users`` or by an earlier accepted signup), a
    value over 255 characters. Per email, the first candidate whose values
    fit is accepted and every later one finds the email taken; that winner
    is a per-email ``min(seq)``, an aggregate that reduces map-side. Ids are
    version-4 UUIDs hashed from the run's random ``salt`` and ``seq``, so a
    re-run or a replayed micro-batch creates no account twice and no other run
    gives the same ids.
    """
    base = requests.select(
        "seq", "first_name", "last_name", "email", "password", "cover_photo", "display_picture",
        F.when(~all_present("email", "first_name", "last_name", "password"), F.lit(MISSING))
        .when(~is_valid_email("email"), F.lit(INVALID_EMAIL)).alias("_pre"))
    base = with_presence(base, "email", users, "email", "_taken")
    length_bad = (too_long("first_name", 255) | too_long("last_name", 255)
                  | too_long("email", 255) | too_long("password", 255))
    base = base.withColumn("_too_long", length_bad)
    candidates = base.filter(F.col("_pre").isNull() & ~F.col("_taken"))
    first_ok = (candidates.filter(~F.col("_too_long")).groupBy(F.col("email").alias("_e"))
                .agg(F.min("seq").alias("_first_ok")))
    assessed = base.join(first_ok, base["email"] == first_ok["_e"], "left")
    status = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(F.col("_taken"), F.lit(USER_EXISTS))
              .when(F.col("_first_ok").isNotNull() & (F.col("seq") > F.col("_first_ok")),
                    F.lit(USER_EXISTS))
              .when(F.col("_too_long"), F.lit(TOO_LONG))
              .otherwise(F.lit(ACCEPTED)))
    assessed = assessed.withColumn("status", status)
    return assessed.withColumn(
        "user_id", F.when(F.col("status") == ACCEPTED, derived_uuid(salt, F.col("seq"))))


def new_accounts(assessed: DataFrame) -> DataFrame:
    """Users rows for accepted signups: values as sent, cut to 255
    characters, no bio."""
    return assessed.filter(F.col("status") == ACCEPTED).select(
        "user_id", *[cut_to(c, 255).alias(c) for c in ("first_name", "last_name", "email",
                                                        "password")],
        "cover_photo", "display_picture", F.lit(None).cast("string").alias("bio_description"))


def signup_batch(users: DataFrame, requests: DataFrame,
                 salt: str) -> Change:
    """Validate signups, refuse emails already taken, create accounts for
    the rest (see :func:`assess_signups`). Passwords go to the users table
    only, never to the outcome or the returned rows."""
    assessed = assess_signups(users, requests, salt).persist()
    outcome = assessed.select("seq", "status", "user_id")
    new_rows = new_accounts(assessed)
    table = users.select(*USERS.names).unionByName(new_rows)
    rejected = outcome.filter(F.col("status") != ACCEPTED).select(
        "seq", F.col("status").alias("reason"))
    return Change(table, new_rows.select(*PUBLIC_USER_COLUMNS), outcome, rejected,
                  cached=(assessed,))


def last_non_null(fields: list[str]) -> list[Column]:
    """Per field: the value of the highest-``seq`` row where it is not NULL."""
    return [F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("seq"), F.col(f).alias("v"))))
            .getField("v").alias(f) for f in fields]


def own_profile_edits(patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(allowed, denied) profile edits: an edit is allowed only when a caller
    is present and is the account being edited (exact text)."""
    allowed = F.coalesce(F.col("actor_id") == F.col("user_id"), F.lit(False))
    return (patches.filter(allowed),
            patches.filter(~allowed).select("seq", F.lit(DENIED).alias("reason")))


def profile_edit_reasons(patches: DataFrame) -> DataFrame:
    """``patches`` with the ``reason`` for which each is refused, NULL if it isn't."""
    allowed = F.coalesce(F.col("actor_id") == F.col("user_id"), F.lit(False))
    long_field = F.lit(False)
    for f in PATCH_FIELDS:
        long_field = long_field | too_long(f, 255)
    return patches.withColumn("reason", F.when(~allowed, F.lit(DENIED)).when(long_field, F.lit(TOO_LONG)))


def profile_edit_batch(users: DataFrame, patches: DataFrame) -> Change:
    """Profile edits allowed only to the account's own caller; NULL keeps a
    field, '' overwrites it; email and password never change.

    A request is denied unless ``actor_id`` equals ``user_id`` exactly; a
    field over 255 characters (trailing spaces dropped) rejects it; for each
    user and field the highest-``seq`` accepted non-NULL value wins.
    """
    assessed = profile_edit_reasons(patches)
    latest = (assessed.filter(F.col("reason").isNull())
              .groupBy(F.col("user_id").alias("_uid")).agg(*[c.alias("_new_" + f) for c, f in
                                                            zip(last_non_null(PATCH_FIELDS),
                                                                PATCH_FIELDS)]))
    joined = users.join(latest, users["user_id"] == latest["_uid"], "left")
    hit = F.col("_uid").isNotNull()
    cols = [keep_if_null("_new_" + c, c).alias(c) if c in PATCH_FIELDS else F.col(c)
            for c in USERS.names]
    applied = joined.select(*cols, hit.alias("_touched"))
    outcome = assessed.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    return Change(applied.drop("_touched"),
                  applied.filter("_touched").select(*PUBLIC_USER_COLUMNS),
                  outcome, _split(outcome))


def guard(null_as_empty: bool, prefix: str = "_p_") -> Column:
    """True when some patched field is blank (NULL or '') and distinct
    (NULL-safe) from the stored value; with ``null_as_empty`` a NULL patch
    value is compared as ''."""
    out = F.lit(False)
    for f in PATCH_FIELDS:
        patch = F.col(prefix + f)
        compared = F.coalesce(patch, F.lit("")) if null_as_empty else patch
        out = out | (is_blank(patch) & is_distinct(compared, F.col(f)))
    return out


def patch_users_guarded(users: DataFrame, patches: DataFrame,
                        null_as_empty: bool = False) -> Change:
    """The draft guarded profile update: only each user's lowest-``seq``
    patch with a valid id counts (later ones are rejected), and it applies
    only when :func:`guard` holds against the stored row."""
    typed = patches.select("seq", parse_uuid("user_id").alias("_uid"),
                           *[F.col(f).alias("_p_" + f) for f in PATCH_FIELDS])
    valid = typed.filter(F.col("_uid").isNotNull())
    first = valid.groupBy(F.col("_uid").alias("_fuid")).agg(F.min("seq").alias("_first"))
    ranked = valid.join(first, valid["_uid"] == first["_fuid"]).drop("_fuid")
    chosen = ranked.filter(F.col("seq") == F.col("_first")).drop("_first")
    joined = users.join(chosen, users["user_id"] == chosen["_uid"], "left")
    applies = F.col("_uid").isNotNull() & guard(null_as_empty)
    cols = [F.when(applies, F.coalesce(F.col("_p_" + c), F.col(c))).otherwise(F.col(c)).alias(c)
            if c in PATCH_FIELDS else F.col(c) for c in USERS.names]
    applied = joined.select(*cols, applies.alias("_applied"))
    reason = (F.when(F.col("_uid").isNull(), F.lit("invalid user id"))
              .when(F.col("seq") > F.col("_first"), F.lit("later patch for this user")))
    outcome = (typed.join(first, typed["_uid"] == first["_fuid"], "left")
               .select("seq", reason.alias("reason")))
    rejected = outcome.filter(F.col("reason").isNotNull())
    return Change(applied.drop("_applied"),
                  applied.filter("_applied").select(*PUBLIC_USER_COLUMNS), outcome, rejected)


# The guard of a patch reads only the shape of each field: NULL, '' or
# another value. A user's state is therefore one of 3^5 shapes, and a patch
# acts as a function on those 243 shapes; composing such functions is
# associative, which lets one user's patches be split into bounded chunks.
SHAPE_NULL, SHAPE_EMPTY, SHAPE_VALUE = 0, 1, 2
SHAPE_STATES = 3 ** len(PATCH_FIELDS)


def shape_of(c: Column) -> Column:
    return (F.when(c.isNull(), F.lit(SHAPE_NULL)).when(c == "", F.lit(SHAPE_EMPTY))
            .otherwise(F.lit(SHAPE_VALUE)))


def shape_code(cols: list[Column]) -> Column:
    """One int for the shapes of the five fields (base-3 digits)."""
    code = F.lit(0)
    for i, c in enumerate(cols):
        code = code + shape_of(c) * F.lit(3 ** i)
    return code


def _digit(code: Column, i: int) -> Column:
    """The i-th field's shape in a state code (its base-3 digit)."""
    return (code / F.lit(3 ** i)).cast("int") % F.lit(3)


def _fires(state: Column, patch: Column, n_fields: int) -> Column:
    """The guard: some field is patched NULL over a non-NULL value, or ''
    over anything but ''."""
    out = F.lit(False)
    for i in range(n_fields):
        s_i, p_i = _digit(state, i), _digit(patch, i)
        out = (out | ((p_i == SHAPE_NULL) & (s_i != SHAPE_NULL))
               | ((p_i == SHAPE_EMPTY) & (s_i != SHAPE_EMPTY)))
    return out


def _step(state: Column, patch: Column, n_fields: int) -> Column:
    """The state after one patch: unchanged unless the guard fires; then each
    field takes the patch's shape, or keeps its own where the patch is NULL."""
    moved = F.lit(0)
    for i in range(n_fields):
        s_i, p_i = _digit(state, i), _digit(patch, i)
        moved = moved + F.when(p_i == SHAPE_NULL, s_i).otherwise(p_i) * F.lit(3 ** i)
    return F.when(_fires(state, patch, n_fields), moved).otherwise(state)


def patch_users_guarded_sequential(users: DataFrame, patches: DataFrame,
                                   chunk_rows: int = 1024) -> Change:
    """Every guarded patch in arrival order per user, each guard tested
    against the state after the user's earlier applied patches.

    The recurrence is sequential per user, but it only moves through the 243
    field-shape states, so it runs as a parallel scan, entirely in Spark's
    higher-order functions: each user's patches are ranked (a two-level
    running count) and cut into chunks of ``chunk_rows``; each chunk is
    composed into a 243-entry state function; each user's chunk functions
    are chained to find every chunk's entry state; and each chunk is replayed
    from it to mark the patches that fire. No list holds more than
    ``chunk_rows`` patches (or one function per chunk of a user). Final
    field values are then the highest-``seq`` fired non-NULL values.
    """
    n = len(PATCH_FIELDS)
    typed = patches.select("seq", parse_uuid("user_id").alias("_uid"),
                           *[F.col(f).alias("_p_" + f) for f in PATCH_FIELDS])
    stored = users.select(F.col("user_id").alias("_suid"),
                          shape_code([F.col(f) for f in PATCH_FIELDS]).alias("_s0"))
    paired = (typed.join(stored, typed["_uid"] == stored["_suid"], "inner").drop("_suid")
              .withColumn("_pshape", shape_code([F.col("_p_" + f) for f in PATCH_FIELDS]))
              .withColumn("_one", F.lit(1)))
    ranked = running_total(paired, "_uid", "seq", "_one", "_rank")
    steps = ranked.select("_uid", "seq", "_pshape", "_s0",
                          ((F.col("_rank") - 1) / F.lit(chunk_rows)).cast("bigint").alias("_chunk"))

    chunks = steps.groupBy("_uid", "_chunk").agg(
        F.sort_array(F.collect_list(F.struct("seq", "_pshape"))).alias("_ps"),
        F.first("_s0").alias("_start"))
    identity = F.sequence(F.lit(0), F.lit(SHAPE_STATES - 1))
    functions = chunks.select("_uid", "_chunk", "_start", "_ps", F.aggregate(
        "_ps", identity,
        lambda acc, p: F.transform(acc, lambda s: _step(s, p["_pshape"], n))).alias("_f"))

    start = F.struct(F.col("_start").alias("state"),
                     F.array().cast("array<int>").alias("entries"))
    chained = (functions.groupBy("_uid")
               .agg(F.sort_array(F.collect_list(F.struct("_chunk", "_f"))).alias("_cs"),
                    F.first("_start").alias("_start"))
               .select("_uid", "_cs", F.aggregate(
                   "_cs", start,
                   lambda acc, c: F.struct(
                       F.element_at(c["_f"], acc["state"] + 1).alias("state"),
                       F.concat(acc["entries"], F.array(acc["state"])).alias("entries")))
                   .alias("_r")))
    entries = chained.select("_uid", F.explode(F.arrays_zip(
        F.transform("_cs", lambda c: c["_chunk"]).alias("_chunk"),
        F.col("_r.entries").alias("_entry"))).alias("_e")).select(
            "_uid", F.col("_e._chunk").alias("_chunk"), F.col("_e._entry").alias("_entry"))

    replay_start = F.struct(F.col("_entry").alias("state"),
                            F.array().cast("array<boolean>").alias("fired"))
    fired = (functions.join(entries, ["_uid", "_chunk"])
             .select(F.col("_ps.seq").alias("_seqs"), F.aggregate(
                 "_ps", replay_start,
                 lambda acc, p: F.struct(
                     _step(acc["state"], p["_pshape"], n).alias("state"),
                     F.concat(acc["fired"], F.array(_fires(acc["state"], p["_pshape"], n)))
                     .alias("fired"))).alias("_r"))
             .select(F.explode(F.arrays_zip(F.col("_seqs").alias("seq"),
                                            F.col("_r.fired").alias("applied"))).alias("_a"))
             .select(F.col("_a.seq").alias("seq"), F.col("_a.applied").alias("_applied")))

    applied = paired.join(fired.filter("_applied").select("seq"), "seq", "left_semi")
    latest = applied.groupBy(F.col("_uid").alias("_cuid")).agg(
        *[F.max(F.when(F.col("_p_" + f).isNotNull(), F.struct(F.col("seq"), F.col("_p_" + f)
                                                                .alias("v")))).getField("v")
          .alias("_n_" + f) for f in PATCH_FIELDS])
    joined = users.join(latest, users["user_id"] == latest["_cuid"], "left")
    hit = F.col("_cuid").isNotNull()
    cols = [F.coalesce(F.col("_n_" + c), F.col(c)).alias(c) if c in PATCH_FIELDS
            else F.col(c) for c in USERS.names]
    applied_rows = joined.select(*cols, hit.alias("_hit"))
    outcome = typed.select("seq", F.when(F.col("_uid").isNull(), F.lit("invalid user id"))
                           .alias("reason"))
    return Change(applied_rows.drop("_hit"),
                  applied_rows.filter("_hit").select(*PUBLIC_USER_COLUMNS),
                  outcome, _split(outcome))


# ---------------------------------------------------------------- catalog refresh

def changed_reviews(reviews: DataFrame, users: DataFrame, products: DataFrame,
                    new_reviews: DataFrame, updates: DataFrame, deletes: DataFrame,
                    created_at: Column | None = None,
                    high_water: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(next reviews snapshot, the accepted new reviews): stored reviews
    minus valid deletes, with accepted updates applied, plus accepted new
    reviews."""
    kept = delete_reviews(reviews, deletes).table
    winners, _ = review_update_winners(updates)
    updated = apply_review_updates(kept, winners).drop("_updated")
    inserted = insert_reviews(reviews, users, products, new_reviews, created_at, high_water)
    table = updated.unionByName(inserted.returning)
    return table, inserted.returning


def review_change_rows(reviews: DataFrame, deletes: DataFrame, updates: DataFrame,
                       inserted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(removed, added) reviews of one run of changes, each review once, as
    ``reviews_product_id`` and ``rating``: stored versions of deleted or
    overwritten reviews are removed; overwritten versions of reviews not
    deleted, and inserted reviews, are added.

    Only stored rows whose id a request names are read back (a semi join
    with the named ids), so the work follows the size of the logs.
    """
    deleted, _ = valid_delete_ids(deletes, "review_id")
    winners, _ = review_update_winners(updates)
    named = deleted.select(F.col("_id").alias("_named")).unionByName(
        winners.select(F.col("_rid").alias("_named"))).distinct()
    old = distinct_reviews(
        reviews.join(named, reviews["review_id"] == named["_named"], "left_semi"),
        ["reviews_product_id", "rating"])
    survivors = old.join(deleted, old["review_id"] == deleted["_id"], "left_anti")
    rewritten = survivors.join(winners, survivors["review_id"] == winners["_rid"]).select(
        "reviews_product_id", F.col("_new_rating").alias("rating"))
    added = rewritten.unionByName(inserted.select("reviews_product_id", "rating"))
    return old.select("reviews_product_id", "rating"), added
