"""Tests that incremental jobs match a full recompute, however their input is batched, replayed or interrupted."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    action,
    counting_scans,
    append_input_tables,
    event,
    to_sorted_rows,
    user,
)
from tripcast.plans import incremental
from tripcast.sources.feed import FeedStore
from tripcast.sources.tables import Table


def version(update_id: int, day: int, row: dict) -> dict:
    return {"update_id": update_id, "updated_at": datetime(2023, 10, day), **row}


def test_late_arriving_update_does_not_overwrite_newer_record(spark, inputs, output):
    initial_updates = [
        version(1, 5, user("a", age=45.0)),
        version(2, 5, user("new", age=25.0)),
    ]
    source = append_input_tables(
        inputs, train_users=[user("a"), user("b")], user_updates=initial_updates
    )
    incremental.upsert_users(spark, source, output, batches=1)
    late_updates = [
        version(3, 2, user("a", age=42.0)),
        version(4, 6, user("new", age=None)),
    ]

    for _ in range(2):
        result = incremental.upsert_users(
            spark,
            append_input_tables(inputs / "late", user_updates=late_updates),
            output,
            batches=2,
        )

    assert to_sorted_rows(result.select("id", "age", "origin", "update_id")) == [
        ("a", 45.0, "updated", 1),
        ("b", 30.0, "kept", None),
        ("new", None, "inserted", 4),
    ]


def test_partial_and_out_of_order_days_are_merged_exactly_once(spark, inputs, output):
    initial_events = [
        event(n, time, action("a"))
        for n, time in enumerate(["2023-10-02", "2023-10-04", "2023-10-05 12:00"])
    ]
    late_events = [
        event(n, time, action("a"))
        for n, time in enumerate(["2023-10-01", "2023-10-03", "2023-10-05 13:00"], 3)
    ]
    source = append_input_tables(inputs, sessions=[], session_feed=initial_events)
    incremental.upsert_session_features(spark, source, output)

    result = incremental.upsert_session_features(
        spark,
        append_input_tables(inputs, session_feed=initial_events + late_events),
        output,
    )

    assert ("a", "action_show", 6.0) in to_sorted_rows(result)


def test_ingest_reads_only_new_files_and_event_ids_for_affected_days(
    spark, inputs, output
):
    feed_store = FeedStore(spark, output)
    feed_store.take_in(
        append_input_tables(
            inputs,
            session_feed=[event(n, "2023-10-01", action("a")) for n in range(100)],
        )
    )

    with counting_scans(spark, 100) as scans:
        assert (
            feed_store.take_in(
                append_input_tables(
                    inputs, session_feed=[event(100, "2023-10-02", action("b"))]
                )
            )
            == 1
        )

    assert not scans and to_sorted_rows(
        feed_store.events(after=0).select("event_id")
    ) == [(100,)]


def test_extending_vocabulary_preserves_existing_indices(spark, inputs, output):
    source = append_input_tables(
        inputs,
        sessions=[action("a")],
        session_feed=[event(1, "2023-10-01", action("a", action="zoom"))],
    )
    before = to_sorted_rows(incremental.extend_vocabulary(spark, source, output))
    assert (
        to_sorted_rows(incremental.extend_vocabulary(spark, source, output)) == before
    )

    append_input_tables(
        inputs, session_feed=[event(2, "2023-10-02", action("a", action="ask"))]
    )

    after = to_sorted_rows(incremental.extend_vocabulary(spark, source, output))
    assert after == [("action", "ask", 4, date(2023, 10, 2)), *before]


def test_backfill_overwrites_only_the_target_partition(spark, inputs, output):
    source = append_input_tables(
        inputs,
        session_feed=[
            event(day, f"2023-10-0{day} 23:59:59", action("a")) for day in (1, 2, 3)
        ],
    )
    incremental.backfill_daily_snapshots(spark, source, output)
    append_input_tables(inputs, session_feed=[event(4, "2023-10-01", action("a"))])

    backfill_date = date(2023, 10, 2)
    result = incremental.backfill_daily_snapshots(
        spark, source, output, first_day=backfill_date, last_day=backfill_date
    )

    assert [
        n_events
        for _, n_events in to_sorted_rows(result.select("snapshot_date", "n_events"))
    ] == [1, 3, 3]
    rewritten_dir = Path(Table(spark, f"{output}/snapshots").folders()[-1])
    assert [path.name for path in rewritten_dir.glob("snapshot*")] == [
        "snapshot_date=2023-10-02"
    ]


def test_backfill_clears_partition_whose_events_were_deleted(spark, inputs, output):
    events = [event(day, f"2023-10-0{day}", action("a")) for day in (1, 2, 3)]
    incremental.backfill_daily_snapshots(
        spark, append_input_tables(inputs / "all", session_feed=events), output
    )

    reduced_source = append_input_tables(inputs / "fewer", session_feed=events[:1])
    backfill_date = date(2023, 10, 2)
    result = incremental.backfill_daily_snapshots(
        spark, reduced_source, output, first_day=backfill_date, last_day=backfill_date
    )

    assert to_sorted_rows(result.select("snapshot_date", "n_events")) == [
        (date(2023, 10, 1), 1),
        (date(2023, 10, 3), 3),
    ]
