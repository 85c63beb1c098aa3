"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.schemas import RATING_MAX, RATING_MIN

# The site's email rule, rewritten without the nested optional separator that
# backtracks exponentially; it accepts the same strings. \w is ASCII-only in
# Java regular expressions, and \A ... \z rejects a trailing newline.
EMAIL_PATTERN = r"\A\w+(?:[.-]\w+)*@\w+(?:[.-]\w+)*\.\w{2,3}\z"
EMAIL_MAX_LENGTH = 255

# Hyphenated 8-4-4-4-12 hexadecimal UUID text, any case.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Optional sign then ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_ratio(total: str | Column, n: str | Column, places: int) -> Column:
    """``total / n`` cut toward zero to ``places`` decimals, NULL when ``n`` is 0.

    Exact: an integral division of ``total * 10^places`` by ``n`` followed by a
    decimal shift, so 14/3 gives 4.6 (one place) or 4.66 (two), 23/5 gives
    4.60, and 29,999 fives with one four give 4.99, never 5.00.
    """
    scale = 10 ** places
    numerator = _col(total).cast("bigint") * F.lit(scale)
    denominator = F.nullif(_col(n).cast("bigint"), F.lit(0))
    # a - a % b is an exact multiple of b (% keeps the dividend's sign), so the
    # decimal quotient below is the integer part of a / b, cut toward zero.
    exact_multiple = (numerator - numerator % denominator).cast("decimal(38,0)")
    cut = (exact_multiple / denominator.cast("decimal(38,0)")).cast("decimal(38,0)")
    return (cut / F.lit(scale)).cast(f"decimal({2 + places},{places})")


def rating_sums(rating: str | Column = "rating") -> list[Column]:
    """Mergeable partial aggregates of a rating: sum and count of non-NULL values."""
    r = _col(rating)
    return [F.sum(r.cast("bigint")).alias("rating_sum"), F.count(r).alias("rated")]


def search_name(first: str | Column, last: str | Column) -> Column:
    """lower(first) || ' ' || lower(last); NULL if either name is NULL."""
    return F.concat(F.lower(_col(first)), F.lit(" "), F.lower(_col(last)))


def matches_ignore_case(c: str | Column, pattern: str) -> Column:
    """Unanchored regular-expression match ignoring case, non-ASCII letters
    folded too, with '.' crossing newlines."""
    return _col(c).rlike("(?ius)" + pattern)


def starts_with_pattern(c: str | Column, term: str) -> Column:
    """The search rule ``^term.*``, ignoring case; the term is a pattern."""
    return matches_ignore_case(c, "^" + term + ".*")


def keep_if_null(new: str | Column, old: str | Column) -> Column:
    """NULL keeps the old value; '' replaces it."""
    return F.coalesce(_col(new), _col(old))


def has_text(c: str | Column) -> Column:
    """Neither NULL nor ''; white space alone counts as text."""
    return F.coalesce(_col(c) != F.lit(""), F.lit(False))


def is_blank(c: str | Column) -> Column:
    """NULL or ''."""
    return F.coalesce(_col(c), F.lit("")) == F.lit("")


def is_distinct(a: str | Column, b: str | Column) -> Column:
    """NULL-safe inequality: NULL vs NULL equal, NULL vs '' distinct."""
    return ~_col(a).eqNullSafe(_col(b))


def is_valid_email(c: str | Column) -> Column:
    """The site's email rule; false for NULL and for values over 255 chars.

    The length gate comes first so that no long value reaches the matcher.
    """
    e = _col(c)
    return F.coalesce(
        F.when(F.length(e) <= EMAIL_MAX_LENGTH, e.rlike(EMAIL_PATTERN)).otherwise(F.lit(False)),
        F.lit(False))


def all_present(*cols: str | Column) -> Column:
    """Every field is neither NULL nor ''."""
    out = F.lit(True)
    for c in cols:
        out = out & ~is_blank(c)
    return out


def parse_long(c: str | Column) -> Column:
    """Id text to bigint: spaces trimmed, optional sign and ASCII digits within
    64-bit range; anything else ('4.5', 'x', '', full-width digits) is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_int(c: str | Column) -> Column:
    """As :func:`parse_long`, into a 32-bit integer."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_rating(c: str | Column) -> Column:
    """A rating text that is a valid integer from 1 to 5, else NULL."""
    v = parse_int(c)
    return F.when(v.between(RATING_MIN, RATING_MAX), v)


def parse_uuid(c: str | Column) -> Column:
    """Hyphenated UUID text of exactly 36 characters, lower-cased; else NULL."""
    u = _col(c)
    return F.when(u.rlike(UUID_PATTERN), F.lower(u))


def too_long(c: str | Column, limit: int) -> Column:
    """Longer than ``limit`` characters once trailing spaces are dropped."""
    return F.coalesce(F.length(F.rtrim(_col(c))) > F.lit(limit), F.lit(False))


def cut_to(c: str | Column, limit: int) -> Column:
    """Store at most ``limit`` characters, as a VARCHAR(n) column does."""
    return F.substring(_col(c), 1, limit)


def derived_uuid(namespace: str, key: str | Column) -> Column:
    """A version-4 shaped UUID derived from a hash of ``namespace`` and ``key``.

    Deterministic, so a retried task or a re-run produces the same id for the
    same request and no account is ever created twice.
    """
    h = F.sha2(F.concat(F.lit(namespace + ":"), _col(key).cast("string")), 256)
    variant = F.substring(F.lit("89ab"),
                          (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)),
                       F.substring(h, 21, 12))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day_micros = F.lit(86_400_000_000)
    days = ((micros - F.pmod(micros, day_micros)) / day_micros).cast("int")
    return F.date_from_unix_date(days)
