"""Aggregation of the activity log into per-user counts and device rankings.

Every rollup starts with a grouped sum, which Spark partially aggregates within each input split. This limits skew:
a bot that accounts for a third of the log shuffles only one row per value and split, and later per-user steps see
at most one row per value.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, lit, when

from tripcast.functions.values import (
    NOT_PROVIDED,
    fill_not_provided,
    fill_zero,
    present,
)
from tripcast.operators.vocabulary import PAIR_COLUMNS, melt
from tripcast.schemas import ACTION_COLUMNS

PRIMARY, SECONDARY = 1, 2
DEVICE_COLUMNS = ("primary_device", "secondary_device")
SECONDS_COLUMNS = ("primary_secs", "secondary_secs")

# The log has nearly as many groups as rows, and in memory they take about 30x its size on disk. Small partitions keep
# the aggregation from spilling. The first-level hash map is meant for low-cardinality keys, so it would only add misses.
SUMMING_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def deduplicate_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns once per event. Redeliveries are exact duplicates, so they collapse before the shuffle."""
    return events_df.select("event_id", *columns).distinct().drop("event_id")


def active_ids(log_df: DataFrame) -> DataFrame:
    """Return the `id` of every user with at least one log row."""
    return (
        log_df.filter(present("user_id")).select(col("user_id").alias("id")).distinct()
    )


def with_has_activity(users_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add `has_activity`: whether the user appears in the log."""
    active_df = active_ids(log_df).withColumn("has_activity", lit(True))
    return users_df.join(active_df, "id", "left").fillna({"has_activity": False})


def unpivot_actions(log_df: DataFrame, *keep: str) -> DataFrame:
    """Unpivot the action columns into (column_name, value) rows, filling nulls with 'not provided'."""
    return melt(log_df.fillna(NOT_PROVIDED, list(ACTION_COLUMNS)), ACTION_COLUMNS, keep)


def action_counts(log_df: DataFrame) -> DataFrame:
    """Count each user's action values as (id, column_name, value, amount). Missing user ids become 'not provided'."""
    actions_df = unpivot_actions(
        log_df.withColumn("id", fill_not_provided("user_id")), "id"
    )
    return actions_df.groupBy("id", *PAIR_COLUMNS).agg(
        count("*").cast("double").alias("amount")
    )


def device_totals(log_df: DataFrame) -> DataFrame:
    """Sum each user's time per device as (id, device_type, secs). Missing seconds count as 0; negatives are included."""
    valid_df = log_df.filter(present("user_id", "device_type")).withColumnRenamed(
        "user_id", "id"
    )
    return valid_df.groupBy("id", "device_type").agg(
        F.sum(fill_zero("secs_elapsed")).alias("secs")
    )


def aggregate_activity(log_df: DataFrame, *by: str) -> DataFrame:
    """Compute `action_counts` and `device_totals` in one aggregation. Totals have `column_name` 'device_type'."""
    column_exprs = {
        "id": fill_not_provided("user_id"),
        "device_type": when(present("user_id"), col("device_type")),
    }
    filled_df = log_df.withColumns(column_exprs).fillna(
        NOT_PROVIDED, list(ACTION_COLUMNS)
    )
    unpivoted_df = melt(
        filled_df, [*ACTION_COLUMNS, "device_type"], [*by, "id", "secs_elapsed"]
    )
    amount = F.sum(
        when(col("column_name") == "device_type", fill_zero("secs_elapsed")).otherwise(
            1.0
        )
    )
    return (
        unpivoted_df.filter(present("value"))
        .groupBy(*by, "id", *PAIR_COLUMNS)
        .agg(amount.alias("amount"))
    )


class ActivityAggregates(NamedTuple):
    """The log aggregates needed to build features: `action_counts` and `top_devices`."""

    counts: DataFrame
    leading: DataFrame

    @classmethod
    def of(cls, aggregates_df: DataFrame) -> Self:
        """Split the output of `aggregate_activity`, which should be materialised because both parts read it."""
        is_device_total = col("column_name") == "device_type"
        totals_df = (
            aggregates_df.filter(is_device_total)
            .select("id", "value", "amount")
            .toDF("id", "device_type", "secs")
        )
        return cls(aggregates_df.filter(~is_device_total), top_devices(totals_df))


def device_rank() -> Column:
    """Dense-rank each user's devices by descending total seconds, starting at 1. Tied devices share a rank."""
    return dense_rank().over(Window.partitionBy("id").orderBy(desc("secs")))


def top_devices(totals_df: DataFrame) -> DataFrame:
    """Return (id, device_type, secs, place) for each user's primary and secondary devices, including ties."""
    return totals_df.withColumn("place", device_rank()).filter(
        col("place") <= SECONDARY
    )


def device_features(top_devices_df: DataFrame) -> DataFrame:
    """Return device features in the `action_counts` schema: an indicator per top device and the seconds per rank."""

    def column_name_by_rank(columns: tuple[str, str]) -> Column:
        return (
            when(col("place") == PRIMARY, columns[0])
            .otherwise(columns[1])
            .alias("column_name")
        )

    flags_df = top_devices_df.select(
        "id",
        column_name_by_rank(DEVICE_COLUMNS),
        col("device_type").alias("value"),
        lit(1.0).alias("amount"),
    )
    seconds_df = top_devices_df.filter(col("secs") != 0).select(
        "id", column_name_by_rank(SECONDS_COLUMNS), col("secs").alias("amount")
    )
    return flags_df.unionByName(seconds_df.distinct(), allowMissingColumns=True)


def device_pairs(top_devices_df: DataFrame) -> DataFrame:
    """Return one row per user and (primary, secondary) device pair. A user has multiple rows only when totals tie."""

    def select_rank(rank: int) -> DataFrame:
        devices_df = top_devices_df.filter(col("place") == rank).select(
            "id", "device_type", "secs"
        )
        return devices_df.toDF(
            "id", DEVICE_COLUMNS[rank - 1], SECONDS_COLUMNS[rank - 1]
        )

    return select_rank(PRIMARY).join(select_rank(SECONDARY), "id", "left")
