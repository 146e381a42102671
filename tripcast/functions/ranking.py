"""Expressions that rank classes from an array of probabilities. Class indices are 0-based, in label order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    size,
    sort_array,
    struct,
    transform,
)


def likeliest_class(probabilities: Column) -> Column:
    """Return the index of the most probable class (argmax). Ties go to the lowest index."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def top_k_classes(probabilities: Column, k: int) -> Column:
    """Return the top `k` (probability, class_index) pairs in descending order. Ties rank the higher index first."""
    pairs = transform(
        probabilities,
        lambda p, i: struct(p.alias("probability"), i.alias("class_index")),
    )
    return F.slice(sort_array(pairs, asc=False), 1, k)


def rank_of_class(probabilities: Column, class_index: Column) -> Column:
    """Return the 1-based rank of the class, using the same ordering as `top_k_classes`."""
    class_prob = probabilities[class_index]
    return size(
        F.filter(
            probabilities,
            lambda p, i: (p > class_prob) | ((p == class_prob) & (i >= class_index)),
        )
    )
