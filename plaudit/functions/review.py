"""Column expressions for normalizing and filtering typed reviews."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.schema import KEY_COLUMN

SECONDS_PER_DAY = 86_400
MAX_VALID_EPOCH_SECONDS = 4_102_444_799  # 2099-12-31 23:59:59 UTC
NUM_FOLDS = 5


def all_not_null(*columns: str) -> Column:
    """Check whether all ``columns`` are non-null. Unlike ``dropna``, this does not treat NaN as missing."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def normalized_language() -> Column:
    """Return the author's language in lowercase, or ``unknown`` if it is null."""
    return F.coalesce(F.lower("lang"), F.lit("unknown"))


def is_english() -> Column:
    """Check whether the author's selected language is English, ignoring case."""
    return F.lower("lang") == "english"


def review_date() -> Column:
    """Return the UTC creation date regardless of session time zone; null for placeholder or out-of-range timestamps."""
    created_at = F.col("timestamp_created")
    utc_date = F.date_from_unix_date(F.floor(created_at / SECONDS_PER_DAY).cast("int"))
    return F.when(created_at.between(1, MAX_VALID_EPOCH_SECONDS), utc_date)


def is_finite_non_negative(column: str) -> Column:
    """Check whether a numeric column, such as playtime, is finite and non-negative."""
    return (F.col(column) >= 0) & (F.col(column) < float("inf"))


def fold() -> Column:
    """Return the review's zero-based cross-validation fold, which is stable as the table grows."""
    return F.pmod(KEY_COLUMN, F.lit(NUM_FOLDS)).cast("int")


def is_held_out() -> Column:
    """Check whether the review belongs to the held-out test set."""
    return fold() == 0
