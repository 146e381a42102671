"""Exact column-level profiling of raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when
from pyspark.sql.types import DataType, NumericType

from tripcast.functions.values import nan_to_null, sum_if
from tripcast.operators.small import create_local_df
from tripcast.schemas import REAL, TEXT

_COLUMN_KEY = ("table_name", "column_name")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with counts, min/max and maximum string length. NaN counts as missing.

    Columns of the same data type are aggregated together, so each is read once and compared in its native type.
    """
    spark = next(iter(tables.values())).sparkSession
    data_types = dict.fromkeys(
        field.dataType for table in tables.values() for field in table.schema
    )
    zero_counts = (
        (name, column, 0) for name, table in tables.items() for column in table.columns
    )
    counts = create_local_df(
        spark, zero_counts, "table_name string, column_name string, n bigint"
    )
    for data_type in data_types:
        counts = counts.unionByName(
            _value_counts(tables, data_type), allowMissingColumns=True
        )
    is_present = col("present")
    return counts.groupBy(*_COLUMN_KEY).agg(
        F.sum("n").alias("n_rows"),
        sum_if(~is_present, "n").alias("n_missing"),
        count_if(is_present).alias("n_distinct"),
        F.max(when(is_present, col("n")).otherwise(0)).alias("top_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max("length").alias("max_length"),
    )


def _value_counts(tables: Mapping[str, DataFrame], data_type: DataType) -> DataFrame:
    unpivoted_tables = (
        table.unpivot([], columns, "column_name", "value").withColumn(
            "table_name", lit(name)
        )
        for name, table in tables.items()
        if (
            columns := [
                field.name for field in table.schema if field.dataType == data_type
            ]
        )
    )
    value, null = col("value"), lit(None)
    return (
        reduce(DataFrame.union, unpivoted_tables)
        .groupBy(
            *_COLUMN_KEY,
            (nan_to_null(value) if data_type == REAL else value).alias("value"),
        )
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "present": value.isNotNull(),
                "number": (value if isinstance(data_type, NumericType) else null).cast(
                    "double"
                ),
                "length": (length(value) if data_type == TEXT else null).cast("int"),
            }
        )
        .drop("value")
    )
