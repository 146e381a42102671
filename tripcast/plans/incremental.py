"""Jobs that incrementally update the stored users, features, vocabulary and rankings."""

import itertools
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tripcast.functions.values import present
from tripcast.models.destination import DestinationModel
from tripcast.operators.activity import (
    SECONDARY,
    SUMMING_SETTINGS,
    action_counts,
    unpivot_actions,
    active_ids,
    device_features,
    device_rank,
    device_totals,
    deduplicate_events,
)
from tripcast.operators.ordering import with_row_number
from tripcast.operators.small import broadcast_if_small
from tripcast.operators.snapshots import daily_snapshots
from tripcast.operators.splits import pack_extra_columns
from tripcast.operators.updates import (
    add_device_totals,
    latest_versions,
    newer_versions,
)
from tripcast.operators.vocabulary import PAIR_COLUMNS, with_feature_names
from tripcast.plans.scoring import encode_for_scoring, prepare_scoring
from tripcast.schemas import SESSIONS, TIME, TRAIN_USERS, WHOLE
from tripcast.session import materialize, new_scratch_path, preferring
from tripcast.sources.feed import FeedStore
from tripcast.sources.inputs import Source, read_table
from tripcast.sources.tables import Table


def merge_user_updates(users: Table, updates: DataFrame) -> None:
    """Upsert one batch of full user records. Only versions newer than the stored ones are written."""
    users.add(newer_versions(latest_versions(updates), users.read_matching(updates)))


def upsert_users(
    spark: SparkSession, source: Source, output: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Merge corrected profiles, late bookings and new users into the labelled users stored in `<output>/users`.

    Updates are applied in arrival order in `batches` batches; the result does not depend on the batch boundaries.
    `origin` indicates whether a user was kept, updated or inserted.
    """
    users = Table(
        spark,
        f"{output or new_scratch_path(spark, 'users')}/users",
        key=["id"],
        clustered=True,
    )
    if not users.exists():
        null_cols = {
            "update_id": lit(None).cast(WHOLE),
            "updated_at": lit(None).cast(TIME),
        }
        users.replace(
            read_table(spark, source, "train_users").withColumns(
                {**null_cols, "origin": lit("kept")}
            )
        )
    updates = read_table(spark, source, "user_updates")
    boundaries = updates.approxQuantile(
        "update_id", [i / batches for i in range(batches)], 0.01
    )[1:]
    for low, high in itertools.pairwise(
        [-math.inf, *sorted(set(boundaries)), math.inf]
    ):
        merge_user_updates(
            users, updates.filter((col("update_id") > low) & (col("update_id") <= high))
        )
    return users.read().select(*TRAIN_USERS.names, "origin", "update_id")


def upsert_session_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge the feed into the stored activity features, one arrival date at a time.

    Daily counts are appended to `<output>/counts` as increments, without reading the table. `<output>/devices`
    stores the total and rank of every device, since any can move up in rank; rows for each day's users are replaced.
    The log is read only to initialize these two tables. Later runs read only new feed files, whichever dates they
    cover, and deduplicate their events against `<output>/feed`. Returns (id, feature, value), like
    `session_features`.
    """
    output = output or new_scratch_path(spark, "activity-features")
    feed = FeedStore(spark, f"{output}/feed")
    feed.take_in(source)

    counts = Table(spark, f"{output}/counts", key=["id", *PAIR_COLUMNS], additive=True)
    with preferring(spark, SUMMING_SETTINGS):
        if not counts.exists():
            counts.replace(action_counts(read_table(spark, source, "sessions")))
        for batch, events in feed.pending_days(counts):
            counts.add(action_counts(events), batch)

    devices = Table(spark, f"{output}/devices", key=["id"], clustered=True)
    if not devices.exists():
        devices.replace(
            device_totals(read_table(spark, source, "sessions")).withColumn(
                "place", device_rank()
            )
        )
    for batch, events in feed.pending_days(devices):
        new_totals = device_totals(events)
        devices.add(
            add_device_totals(devices.read_matching(new_totals), new_totals), batch
        )

    top_devices = device_features(devices.read().filter(col("place") <= SECONDARY))
    return _to_named_features(
        counts.read().union(top_devices), counts.read_increments().union(top_devices)
    )


def append_new_values(vocabulary: Table, feed: DataFrame) -> None:
    """Append the feed's unseen values to the vocabulary at the next free positions, ordered by first arrival date."""
    added_on = F.min("received_at").cast("date").alias("added_on")
    first_seen = (
        unpivot_actions(feed, "received_at").groupBy(*PAIR_COLUMNS).agg(added_on)
    )
    existing = vocabulary.read()
    vocabulary.add(
        _assign_positions(
            first_seen.join(existing, list(PAIR_COLUMNS), "left_anti"), existing.count()
        )
    )


def extend_vocabulary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Add newly seen actions to the count vocabulary in `<output>/vocabulary`, preserving existing positions."""
    vocabulary = Table(
        spark, f"{output or new_scratch_path(spark, 'count-vocabulary')}/vocabulary"
    )
    if not vocabulary.exists():
        initial_values = unpivot_actions(
            read_table(spark, source, "sessions")
        ).distinct()
        vocabulary.replace(
            _assign_positions(
                initial_values.withColumn("added_on", lit(None).cast("date")), 0
            )
        )
    append_new_values(vocabulary, read_table(spark, source, "session_feed"))
    return vocabulary.read()


def refresh_rankings(
    source: Source, feed: FeedStore, model: DestinationModel, rankings: Table
) -> None:
    """Rescore users with events since the last refresh on the combined log and feed, and replace their rankings."""
    spark = feed.spark
    latest_batch = feed.take_in(source)
    if latest_batch <= rankings.last_number():
        return
    stale = rankings.read_matching(
        active_ids(feed.events(after=rankings.last_number()))
    ).filter(col("rank") == 1)
    test_users = pack_extra_columns(
        read_table(spark, source, "test_users", further=True)
    )
    users = materialize(
        test_users.join(broadcast_if_small(stale.select("id")), "id", "left_semi")
    )
    log = read_table(spark, source, "sessions").unionByName(
        feed.events().select(*SESSIONS.names)
    )
    refreshed = model.rank(encode_for_scoring(users, log, model.layout))
    rankings.add(refreshed.withColumn("rescored", lit(True)), latest_batch)


def rescore_active_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Refresh the top-five lists in `<output>/rankings` only for users with new activity, without retraining.

    The first run scores all users with the model at `model_path`, or trains one if no path is given. The model is
    saved to `<output>/model` and reused for every refresh, so old and new rankings stay comparable.
    """
    output = output or new_scratch_path(spark, "rankings")
    rankings = Table(spark, f"{output}/rankings", key=["id"], clustered=True)
    if not rankings.exists():
        model, users = prepare_scoring(spark, source, output, model_path)
        if model_path:
            model.save(spark, f"{output}/model")
        rankings.replace(
            materialize(model.rank(users).withColumn("rescored", lit(False)))
        )
    model = DestinationModel.load(spark, f"{output}/model")
    refresh_rankings(source, FeedStore(spark, f"{output}/feed"), model, rankings)
    return rankings.read()


def backfill_daily_snapshots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill point-in-time snapshots of each user's activity totals and primary device as of the end of each day.

    Overwrites only the daily partitions of `<output>/snapshots` in the date range (all dates by default) and
    returns the full table. Partitions in the range that no longer have events are cleared.
    Events are assigned to days by arrival time, so a completed day never changes.
    """
    feed = read_table(spark, source, "session_feed").withColumn(
        "day", col("received_at").cast("date")
    )
    received = feed.filter(col("day") <= last_day) if last_day else feed
    events = deduplicate_events(
        received.filter(present("user_id")),
        "user_id",
        "day",
        "device_type",
        "secs_elapsed",
    )
    rebuilt = daily_snapshots(events)
    in_range = col("snapshot_date").between(
        lit(str(first_day or date.min)), lit(str(last_day or date.max))
    )
    path = f"{output or new_scratch_path(spark, 'snapshots')}/snapshots"
    snapshots = Table(
        spark, path, key=["snapshot_date"], partition_by=["snapshot_date"]
    )
    stale = snapshots.read().filter(in_range) if snapshots.exists() else None
    snapshots.add(
        rebuilt.filter(in_range).hint("rebalance", "snapshot_date"), clearing=stale
    )
    return snapshots.read()


def _to_named_features(amounts: DataFrame, values: DataFrame) -> DataFrame:
    """Return (id, feature, value). Names are resolved on read, as a new value can change an existing name's suffix."""
    names = broadcast_if_small(
        with_feature_names(
            values.select(*PAIR_COLUMNS).filter(present("value")).distinct()
        )
    )
    joined = amounts.join(names, list(PAIR_COLUMNS), "left")
    return joined.select(
        "id",
        coalesce("name", "column_name").alias("feature"),
        col("amount").alias("value"),
    )


def _assign_positions(values: DataFrame, offset: int) -> DataFrame:
    numbered = with_row_number(
        values.withColumn("all", lit(0)), ["all"], ["added_on", *PAIR_COLUMNS], "number"
    )
    return numbered.select(
        *PAIR_COLUMNS,
        (col("number") + offset - 1).cast("int").alias("position"),
        "added_on",
    )
