"""Column helpers for missing values, outliers, literals and ratios."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    map_from_arrays,
    nanvl,
    try_divide,
    try_element_at,
    when,
)

NOT_PROVIDED = "not provided"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark otherwise sorts NaN above every number and propagates it through sums."""
    return nanvl(column, lit(None).cast("double"))


def fill_zero(column: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(nan_to_null(column), lit(0.0))


def fill_not_provided(column: Column | str) -> Column:
    """Replace null with 'not provided', so that missing values are counted as their own category."""
    return coalesce(column, lit(NOT_PROVIDED))


def present(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this filter is pushed down into Parquet scans."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def nullify_outliers(column: Column, lower_bound: float, upper_bound: float) -> Column:
    """Keep values strictly between the bounds. All others, including the bounds and NaN, become null."""
    return when((column > lower_bound) & (column < upper_bound), column)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def sum_if(condition: Column, column: Column | str) -> Column:
    """Sum `column` over the rows that match `condition`, returning 0 if none do."""
    return coalesce(
        F.sum(when(condition, col(column) if isinstance(column, str) else column)),
        lit(0),
    )


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string, since `F.lit` would make a JVM call per element."""
    return from_json(
        lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def lookup_code(codes: Mapping[str, int], key: Column) -> Column:
    """Look up `key` in `codes`, returning null if it is absent. The lookup is a linear scan, so keep `codes` small."""
    code_map = map_from_arrays(
        array_literal(codes, "string"), array_literal(codes.values(), "int")
    )
    return try_element_at(code_map, key)


def null_safe_join_condition(left: str, right: str, join_keys: Sequence[str]) -> Column:
    """Build a null-safe equi-join condition between the DataFrames aliased as `left` and `right`."""
    return reduce(
        operator.and_,
        (
            col(f"{left}.{name}").eqNullSafe(col(f"{right}.{name}"))
            for name in join_keys
        ),
    )
