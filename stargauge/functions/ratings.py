"""Column expressions for star ratings, which the library always stores as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATINGS = ("1", "2", "3", "4", "5")
N_CLASSES = len(RATINGS)


def is_valid_rating(column: str = "stars") -> Column:
    """Return whether the value, cast to string, is exactly one of the five ratings. Null input returns null."""
    return F.col(column).cast("string").isin(*RATINGS)


def parse_rating(column: str = "stars") -> Column:
    """Cast a valid rating to an integer. Any other value becomes null."""
    return F.when(is_valid_rating(column), F.col(column).try_cast("int"))


def is_correct() -> Column:
    """Return whether ``predicted_stars`` equals ``stars``, or false if either is null."""
    return F.expr("coalesce(predicted_stars = stars, false)")


def star_error() -> Column:
    """Return the absolute error between ``predicted_stars`` and ``stars``."""
    return F.abs(parse_rating("predicted_stars") - parse_rating("stars"))
