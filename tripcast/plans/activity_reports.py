"""Reports on user activity and device usage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    row_number,
)

from tripcast.functions.values import (
    NOT_PROVIDED,
    nan_to_null,
    fill_not_provided,
    present,
    sum_if,
)
from tripcast.operators.activity import (
    PRIMARY,
    SECONDS_COLUMNS,
    device_pairs,
    device_totals,
    top_devices,
)
from tripcast.operators.ordering import exact_medians
from tripcast.operators.small import broadcast_if_small
from tripcast.schemas import LABEL
from tripcast.session import materialize
from tripcast.sources.inputs import Source, read_table, read_users


def user_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's primary and secondary device by time spent, with the seconds on each. Ties add rows."""
    pairs = device_pairs(
        materialize(top_devices(device_totals(read_table(spark, source, "sessions"))))
    )
    users = read_users(spark, source).select("split", "id")
    return (
        users.join(pairs, "id", "left")
        .fillna(0.0, list(SECONDS_COLUMNS))
        .select("split", *pairs.columns)
    )


def device_ties(spark: SparkSession, source: Source) -> DataFrame:
    """Count users per split by the number of devices tied for primary and for secondary.

    `extra_rows` is the number of rows the ties add to a table with one row per user and device pair. `n_untimed`
    counts users whose primary device has zero seconds, which makes their ranking uninformative.
    """
    ranked_devices = top_devices(device_totals(read_table(spark, source, "sessions")))
    tie_counts = ranked_devices.groupBy("id").agg(
        count_if(col("place") == PRIMARY).cast("int").alias("n_primary"),
        count_if(col("place") != PRIMARY).cast("int").alias("n_secondary"),
        F.max("secs").alias("primary_secs"),
    )
    rows_per_user = greatest("n_primary", lit(1)).cast("bigint") * greatest(
        "n_secondary", lit(1)
    )
    return (
        read_users(spark, source)
        .join(tie_counts, "id", "left")
        .fillna(0, ["n_primary", "n_secondary"])
        .groupBy("split", "n_primary", "n_secondary")
        .agg(
            count("*").alias("n_users"),
            count_if(col("primary_secs") == 0).alias("n_untimed"),
            F.sum(rows_per_user - 1).alias("extra_rows"),
        )
    )


def device_switch_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate users' first device type against their primary device by time spent.

    A user with tied primary devices is counted under each, but only once in the denominator of `share`.
    """
    ranked_devices = top_devices(device_totals(read_table(spark, source, "sessions")))
    is_first_tie = (
        row_number().over(Window.partitionBy("id").orderBy("device_type")) == 1
    )
    primary_devices = ranked_devices.filter(col("place") == PRIMARY).withColumn(
        "is_first_tie", is_first_tie
    )
    users = read_users(spark, source).select(
        "id", fill_not_provided("first_device_type").alias("first_device_type")
    )
    pair_counts = (
        users.join(primary_devices, "id")
        .groupBy("first_device_type", col("device_type").alias("primary_device"))
        .agg(count("*").alias("n_users"), count_if("is_first_tie").alias("n_once"))
    )
    share = col("n_users") / F.sum("n_once").over(
        Window.partitionBy("first_device_type")
    )
    return pair_counts.withColumn("share", share).drop("n_once")


def action_usage_by_destination(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the reach and lift of each action by destination.

    `reach` is the fraction of the destination's active users who took the action, and `lift` is its ratio to the
    reach among all active users. Both count distinct users, so repeated actions have no effect.
    """
    sessions = (
        read_table(spark, source, "sessions")
        .withColumnRenamed("user_id", "id")
        .fillna({"action": NOT_PROVIDED})
    )
    # The second grouping set adds a row per user with a null action, so one scan also counts the active users.
    user_counts = sessions.groupingSets(
        [["id", "action"], ["id"]], "id", "action"
    ).count()
    label_counts = materialize(
        user_counts.join(
            read_table(spark, source, "train_users").select("id", LABEL), "id"
        )
        .groupBy("action", LABEL)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_users"))
        .withColumn("n_any_label", F.sum("n_users").over(Window.partitionBy("action")))
    )
    active_counts = label_counts.filter(col("action").isNull()).select(
        LABEL, "n_users", "n_any_label"
    )
    reach = col("n_users") / col("n_active")
    lift = reach / (col("n_any_label") / col("n_all_active"))
    usage = label_counts.filter(col("action").isNotNull()).join(
        active_counts.toDF(LABEL, "n_active", "n_all_active"), LABEL
    )
    return usage.select(
        "action", LABEL, "n_rows", "n_users", reach.alias("reach"), lift.alias("lift")
    )


def user_activity_summary(
    spark: SparkSession, source: Source, *, large_from: int = 100_000
) -> DataFrame:
    """Compute per-user row counts, distinct actions and devices, and duration statistics, to help detect bots.

    The median is exact. To handle skew, users with at least `large_from` distinct durations are ranked across
    multiple tasks. The session log is scanned twice: once for durations and once for actions and devices.
    """
    sessions = read_table(spark, source, "sessions").filter(present("user_id"))
    durations = materialize(
        sessions.groupBy("user_id", nan_to_null("secs_elapsed").alias("secs")).count()
    )
    duration_stats = durations.groupBy("user_id").agg(
        F.sum("count").alias("n_rows"),
        sum_if(present("secs"), "count").alias("n_timed"),
        coalesce(F.sum(col("secs") * col("count")), lit(0.0)).alias("total_secs"),
        F.max("secs").alias("max_secs"),
    )
    action_devices = sessions.select("user_id", "action", "device_type").distinct()
    distinct_counts = action_devices.groupBy("user_id").agg(
        count_distinct("action").alias("n_actions"),
        count_distinct("device_type").alias("n_devices"),
    )
    skewed_users = broadcast_if_small(
        durations.groupBy("user_id")
        .count()
        .filter(col("count") >= large_from)
        .select("user_id")
    )
    medians = exact_medians(
        durations.filter(present("secs")), "user_id", "secs", skewed_users
    ).toDF("user_id", "median_secs")
    columns = (
        "user_id",
        "n_rows",
        "n_actions",
        "n_devices",
        "n_timed",
        "total_secs",
        "median_secs",
        "max_secs",
    )
    return (
        duration_stats.join(distinct_counts, "user_id")
        .join(medians, "user_id", "left")
        .select(*columns)
    )
