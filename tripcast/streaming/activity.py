"""Streaming jobs over the live activity feed. Each event is counted once, despite late or duplicate delivery.

Deduplication keeps every event ID in state. A job's `forget_after` sets the state TTL; see `deduplicate_stream`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, pmod, xxhash64

from tripcast.functions.dates import hour_start
from tripcast.functions.values import (
    NOT_PROVIDED,
    fill_not_provided,
    fill_zero,
    present,
)
from tripcast.operators.activity import SECONDARY, unpivot_actions, device_totals
from tripcast.operators.small import create_local_df
from tripcast.operators.updates import add_device_totals
from tripcast.operators.vocabulary import PAIR_COLUMNS, melt
from tripcast.schemas import ACTION_COLUMNS, SESSIONS
from tripcast.session import materialize, new_scratch_path
from tripcast.sources.inputs import Source, fingerprint, read_table
from tripcast.sources.tables import Table
from tripcast.streaming.runtime import (
    deduplicate_stream,
    open_stream,
    run_for_each_batch,
    run_parquet_sink,
    run_upsert_sink,
)


def stream_land_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    forget_after: str | None = None,
    files_per_day: int | None = None,
) -> DataFrame:
    """Append live events to `<output>/log` exactly once, partitioned by event date.

    Each micro-batch writes at most `files_per_day` files per date partition (default: one per four cluster cores).
    """
    output = output or new_scratch_path(spark, "landed-feed")
    events_df = _events(
        spark,
        source,
        output,
        ["event_time", "received_at", *SESSIONS.names],
        forget_after,
    )
    dated_df = events_df.select(
        "event_id",
        col("event_time").cast("date").alias("event_date"),
        *events_df.columns[1:],
    )
    salt = pmod(
        xxhash64("event_id"),
        files_per_day or max(1, spark.sparkContext.defaultParallelism // 4),
    )
    return run_parquet_sink(
        dated_df.repartition("event_date", salt),
        output,
        "log",
        partition_by=["event_date"],
    )


def stream_action_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    forget_after: str | None = None,
) -> DataFrame:
    """Maintain per-user counts of actions, action types and action details in `<output>/counts`."""
    output = output or new_scratch_path(spark, "action-counts")
    events_df = _events(
        spark, source, output, ["event_time", "user_id", *ACTION_COLUMNS], forget_after
    )
    counts_df = (
        unpivot_actions(
            events_df.fillna({"user_id": NOT_PROVIDED}), "user_id", "event_time"
        )
        .groupBy("user_id", *PAIR_COLUMNS)
        .agg(count("*").alias("n"), F.max("event_time").alias("last_event_time"))
    )
    return run_upsert_sink(counts_df, output, "counts", ["user_id", *PAIR_COLUMNS])


def stream_device_ranks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    forget_after: str | None = None,
) -> DataFrame:
    """Maintain each user's primary and secondary device.

    `<output>/devices` stores the total time and rank of every device, since a device can re-enter the top two.
    Each micro-batch upserts the rows of the affected users. Returns the top two devices per user.
    """
    output = output or new_scratch_path(spark, "device-ranks")
    events_df = _events(
        spark, source, output, ["user_id", "device_type", "secs_elapsed"], forget_after
    )
    devices_table = Table(spark, f"{output}/devices", key=["id"], clustered=True)
    if not devices_table.exists():
        devices_table.replace(
            create_local_df(
                spark, [], "id string, device_type string, secs double, place int"
            )
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = materialize(device_totals(batch_df))
        devices_table.add(
            add_device_totals(devices_table.read_matching(totals_df), totals_df),
            batch_id,
        )

    run_for_each_batch(events_df, output, upsert_batch)
    top_devices_df = devices_table.read().filter(col("place") <= SECONDARY)
    return top_devices_df.select(
        col("id").alias("user_id"), "device_type", "place", "secs"
    )


def stream_hourly_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    forget_after: str | None = None,
) -> DataFrame:
    """Aggregate traffic by hour and device in `<output>/hours` to detect logging gaps. Late events update their hour.

    Distinct users are counted exactly without keeping a set per hour: visits are deduplicated by hour, device and
    user, then counted alongside the events. `forget_after` also expires the visit state, so a user whose events for
    one hour arrive further apart than that is counted twice in `n_users`, even without duplicate events.
    """
    output = output or new_scratch_path(spark, "hourly-activity")
    key_cols = ["hour_start", "device_type"]
    feed_df = open_stream(spark, source, "session_feed", output).withColumns(
        {
            "hour_start": hour_start(col("event_time")),
            "device_type": fill_not_provided("device_type"),
        }
    )
    events_df = feed_df.select(*key_cols, "user_id", "event_id", "secs_elapsed")
    visits_df = feed_df.select(*key_cols, "user_id").filter(present("user_id"))
    is_event = col("event_id").isNotNull()
    hourly_df = (
        deduplicate_stream(
            events_df.unionByName(visits_df, allowMissingColumns=True),
            [*key_cols, "user_id", "event_id"],
            forget_after,
        )
        .groupBy(*key_cols)
        .agg(
            count_if(is_event).alias("n_events"),
            count_if(~is_event).alias("n_users"),
            count_if(col("user_id").isNull()).alias("n_anonymous"),
            F.sum(fill_zero("secs_elapsed")).alias("total_secs"),
        )
    )
    return run_upsert_sink(hourly_df, output, "hours", key_cols)


def stream_unseen_categories(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Track actions and devices missing from the training data in `<output>/unseen`, as a signal to refit.

    Known values are filtered out before deduplication, so only the few events with unseen values are kept in state.
    """
    output = output or new_scratch_path(spark, "unseen-categories")

    def unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
        filled_df = df.fillna(NOT_PROVIDED, list(ACTION_COLUMNS))
        return melt(filled_df, [*ACTION_COLUMNS, "device_type"], id_cols).filter(
            present("value")
        )

    known_table = Table(spark, f"{output}/known")
    known_table.replace_once(
        fingerprint(spark, source, ["sessions"]),
        lambda: unpivot_categories(read_table(spark, source, "sessions")).distinct(),
    )
    live_df = unpivot_categories(
        open_stream(spark, source, "session_feed", output), "event_id", "event_time"
    )
    unseen_df = (
        deduplicate_stream(
            live_df.join(known_table.read_lookup(), list(PAIR_COLUMNS), "left_anti"),
            ["event_id", "column_name"],
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").alias("n_events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return run_upsert_sink(unseen_df, output, "unseen", PAIR_COLUMNS)


def _events(
    spark: SparkSession,
    source: Source,
    output: str,
    columns: list[str],
    forget_after: str | None,
) -> DataFrame:
    feed_df = open_stream(spark, source, "session_feed", output)
    return deduplicate_stream(
        feed_df.select("event_id", *columns), ["event_id"], forget_after
    )
