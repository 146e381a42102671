"""Point-in-time aggregation of user activity, without joining every event to every as-of timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
)

from tripcast.operators.activity import aggregate_activity, deduplicate_events
from tripcast.operators.ordering import with_running_total
from tripcast.operators.small import broadcast_if_small
from tripcast.operators.vocabulary import PAIR_COLUMNS
from tripcast.schemas import SESSIONS
from tripcast.session import materialize

# Maximum number of as-of timestamps per user and value in one window partition, to limit skew.
STEPS_PER_BLOCK = 100_000


def aggregate_activity_as_of(
    as_of_times: DataFrame, log: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply `aggregate_activity` per distinct (id, moment) to the user's full log and the feed received by then.

    A user's as-of timestamps and events are sorted together, across multiple tasks if needed, to assign each event
    the index (`step`) of the first timestamp at or after its arrival. Each event is aggregated once at that step,
    and cumulative sums carry it forward to later steps.
    """
    cutoffs = as_of_times.select(
        col("id").alias("user_id"), "moment", lit(1).alias("is_moment")
    ).distinct()
    user_ids = broadcast_if_small(cutoffs.select("user_id").distinct())
    events = deduplicate_events(
        feed.join(user_ids, "user_id", "left_semi"), "received_at", *SESSIONS.names
    )
    arrivals = events.withColumnRenamed("received_at", "moment").withColumn(
        "is_moment", lit(0)
    )
    combined = cutoffs.unionByName(arrivals, allowMissingColumns=True)
    timeline = materialize(
        with_running_total(
            combined, ["user_id"], ["moment", "is_moment"], col("is_moment")
        )
    )
    steps = (
        timeline.filter("is_moment = 1")
        .select("user_id", "moment", "running")
        .toDF("id", "moment", "step")
    )

    feed_events = timeline.filter("is_moment = 0 AND running < total").withColumn(
        "step", col("running") + 1
    )
    log_events = log.join(user_ids, "user_id", "left_semi").withColumn("step", lit(1))
    sums = aggregate_activity(
        log_events.unionByName(feed_events.select(*log_events.columns)), "step"
    )
    sums = materialize(
        sums.join(steps.groupBy("id").agg(F.max("step").alias("last")), "id")
    )
    return (
        _running_sums(sums)
        .join(steps, ["id", "step"])
        .select("id", "moment", *PAIR_COLUMNS, "amount")
    )


def _running_sums(sums: DataFrame) -> DataFrame:
    """Compute each value's running total per step up to the user's `last`, seeding each block with the prior total."""
    block, last_block = (
        expr(f"{name} div {STEPS_PER_BLOCK}") for name in ("step", "last")
    )
    total = F.sum("amount").alias("amount")
    per_block = (
        sums.filter(block < last_block)
        .groupBy("id", *PAIR_COLUMNS, "last", (block + 1).alias("step"))
        .agg(total)
    )
    block_offsets = _forward_fill_totals(per_block, last_block).withColumn(
        "step", col("step") * STEPS_PER_BLOCK
    )
    seeded_sums = (
        sums.unionByName(block_offsets)
        .groupBy("id", *PAIR_COLUMNS, "last", "step")
        .agg(total)
    )
    return _forward_fill_totals(
        seeded_sums, least("last", (block + 1) * STEPS_PER_BLOCK - 1)
    )


def _forward_fill_totals(sums: DataFrame, end_step: Column) -> DataFrame:
    """Compute running totals by step and forward-fill the missing steps through `end_step`."""
    step_window = Window.partitionBy("id", *PAIR_COLUMNS, end_step).orderBy("step")
    fill_steps = sequence(
        "step", coalesce(lead("step").over(step_window) - 1, end_step)
    )
    running_totals = sums.withColumns(
        {"amount": F.sum("amount").over(step_window), "step": fill_steps}
    )
    return running_totals.withColumn("step", explode("step"))
