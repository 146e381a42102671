"""Historical end-of-day snapshots of user activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tripcast.functions.values import fill_zero, sum_if


def daily_snapshots(events: DataFrame) -> DataFrame:
    """Return each user's running totals and primary device at the end of every `day` on which they have an event.

    Events are pre-aggregated, so each user's windows process at most one row per day and device, even for bots.
    """
    per_device = events.groupBy("user_id", "day", "device_type").agg(
        count("*").alias("n"), F.sum(fill_zero("secs_elapsed")).alias("secs")
    )
    user_window = Window.partitionBy("user_id")
    device_window = Window.partitionBy("user_id", "device_type").orderBy("day")
    ranked = per_device.withColumn(
        "day_no", dense_rank().over(user_window.orderBy("day"))
    )
    running_totals = ranked.withColumns(
        {
            "n_so_far": F.sum("n").over(device_window),
            "secs_so_far": F.sum("secs").over(device_window),
            "holds_until": coalesce(
                lead("day_no").over(device_window) - 1,
                F.max("day_no").over(user_window),
            ),
        }
    )
    # Forward-fill each device's totals across the user's later active days, until the device is used again.
    forward_filled = running_totals.withColumn(
        "snapshot_no", explode(sequence("day_no", "holds_until"))
    )
    has_device = col("device_type").isNotNull()
    running_secs = col("secs_so_far")
    return (
        forward_filled.groupBy("user_id", "snapshot_no")
        .agg(
            F.max("day").alias("snapshot_date"),
            sum_if(col("day_no") == col("snapshot_no"), "n").alias("n_new"),
            F.sum("n_so_far").alias("n_events"),
            F.sum(running_secs).alias("total_secs"),
            min_by(
                "device_type", when(has_device, struct(-running_secs, "device_type"))
            ).alias("primary_device"),
            coalesce(F.max(when(has_device, running_secs)), lit(0.0)).alias(
                "primary_secs"
            ),
        )
        .drop("snapshot_no")
    )
