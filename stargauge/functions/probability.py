"""Serialization and loss functions for class probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.ratings import N_CLASSES

# Probabilities are clipped to this minimum before taking the logarithm.
PROBABILITY_FLOOR = 1e-15

_NUMBER = r"\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def format_probabilities(probabilities: Column | str) -> Column:
    """Format an array as the string ``[p0,p1,...]``. The values round-trip to the same doubles."""
    formatted_values = F.transform(probabilities, lambda value: value.cast("string"))
    return F.concat(F.lit("["), F.array_join(formatted_values, ","), F.lit("]"))


def parse_probabilities(text: Column | str, n_classes: int = N_CLASSES) -> Column:
    """Parse ``[p0,p1,...]`` into an array. Return null unless it has exactly ``n_classes`` unsigned numbers."""
    pattern = rf"^\[{_NUMBER}(?:,{_NUMBER}){{{n_classes - 1}}}\]\z"
    numbers = F.split(F.btrim(text, F.lit("[]")), ",")
    return F.when(
        F.regexp_like(text, F.lit(pattern)), numbers.try_cast("array<double>")
    )


def clipped_log(probability: Column) -> Column:
    """Return the natural log of a probability clipped to ``PROBABILITY_FLOOR``. Null is treated as 0."""
    return F.log(F.greatest(probability, F.lit(PROBABILITY_FLOOR)))


def log_loss(probabilities: Column | str, class_index: Column) -> Column:
    """Return the negative log probability of the true class."""
    return -clipped_log(F.get(probabilities, class_index))


def brier_score(probabilities: Column | str, class_index: Column) -> Column:
    """Return the sum of squared errors between the probabilities and the one-hot true label."""
    errors = F.transform(
        probabilities, lambda p, i: p - (i == class_index).cast("double")
    )
    return F.aggregate(errors, F.lit(0.0), lambda acc, error: acc + error * error)


def class_rank(probabilities: Column | str, class_index: Column) -> Column:
    """Return a class's 1-based rank by descending probability. Ties go to the lower class index."""
    class_prob = F.get(probabilities, class_index)
    higher_ranked = F.filter(
        probabilities,
        lambda p, i: (p > class_prob) | ((p == class_prob) & (i < class_index)),
    )
    return F.size(higher_ranked) + 1
