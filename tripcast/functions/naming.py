"""Expressions that build feature names from categorical values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, translate

# The slug used for null values, and the maximum lengths of a short name's column prefix and slug.
NULL_SLUG = "nan"
SHORT_PREFIX_LENGTH = 5
SHORT_SLUG_LENGTH = 10


def slugify(value: Column) -> Column:
    """Lowercase the value, replace spaces and slashes with underscores, and remove parentheses and hyphens."""
    return coalesce(lower(translate(value, " /()-", "__")), lit(NULL_SLUG))


def full_name(column_name: Column, value: Column) -> Column:
    """Return `<column>_<slug>`. Names can collide; see `tripcast.operators.vocabulary.with_feature_names`."""
    return concat_ws("_", column_name, slugify(value))


def short_name(column_name: Column, value: Column) -> Column:
    """Return the truncated name that legacy models expect: five characters of the column and ten of the slug."""
    return concat_ws(
        "_",
        column_name.substr(1, SHORT_PREFIX_LENGTH),
        slugify(value).substr(1, SHORT_SLUG_LENGTH),
    )
