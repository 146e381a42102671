"""Streaming jobs neither lose nor duplicate records across restarts, redeliveries and late-arriving data."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    action,
    assert_matches_sql,
    append_input_tables,
    event,
    to_sorted_rows,
    sample_data_dir,
    stopping,
    user,
)
from tripcast.sources.csv_lines import accepted_rows, quarantined_lines
from tripcast.sources.tables import Table
from tripcast.statements import load_statement
from tripcast.streaming import activity
from tripcast.streaming.csv_files import stream_session_files
from tripcast.streaming.users import stream_user_features

FIRST_BATCH = [
    event(1, "2023-10-09 10:00", action("a", "Phone", 5.0)),
    event(2, "2023-10-09 10:30", action("a", "Laptop", 6.0, action="new")),
    event(3, "2023-10-09 11:00", action("a", "Watch", 7.0)),
]
SECOND_BATCH = [
    *FIRST_BATCH[1:],
    event(
        4,
        "2023-10-09 10:59",
        action("a", "Phone", 4.0, action="new"),
        received="2023-12-24",
    ),
    event(5, "2020-01-01 00:00", action(None, None, None)),
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def delete_last_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_ignores_late_stale_user_update(spark, inputs, output):
    newer = {"update_id": 1, "updated_at": datetime(2023, 10, 5), **user("a", age=45.0)}
    older = {"update_id": 2, "updated_at": datetime(2023, 10, 4), **user("a", age=44.0)}
    stream_user_features(
        spark, append_input_tables(inputs, user_updates=[newer]), output
    )
    delete_last_commit(output)

    result_df = stream_user_features(
        spark, append_input_tables(inputs, user_updates=[older]), output
    )

    assert to_sorted_rows(result_df.select("id", "update_id", "age")) == [
        ("a", 1, 45.0)
    ]


def test_streams_single_file_in_multiple_batches_and_preserves_session_conf(
    spark, output
):
    source = sample_data_dir("sf0.001")
    original_conf = spark.conf.getAll

    for _ in range(2):
        result_df = activity.stream_land_feed(spark, source, output, files_per_day=1)

    assert_matches_sql(result_df, load_statement("landed_feed"), source)
    assert len(list(Path(output).glob("checkpoint/commits/[0-9]"))) == 3
    assert len(list(Path(output).glob("log/event_date=2023-10-03/*.parquet"))) == 3
    assert spark.conf.getAll == original_conf


def test_loads_csv_files_exactly_once_after_failure_between_writes(
    spark, tmp_path, output
):
    # The malformed line is synthetic test data.
    source = {"session_csv_lines": f"{tmp_path}/*.csv"}
    (tmp_path / "1.csv").write_text('user_id,action\na,show,,,Phone,2.5\na,"open\n')
    with stopping(Table, "add", after=1), pytest.raises(StreamingQueryException):
        stream_session_files(spark, source, output)
    (tmp_path / "2.csv").write_text("b,show,,,Phone,-1\n")
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(tmp_path / "2.csv", (old_mtime, old_mtime))

    ledger_df = stream_session_files(spark, source, output)

    first_uri, second_uri = (f"file:{tmp_path}/{number}.csv" for number in (1, 2))
    assert to_sorted_rows(ledger_df) == [
        (first_uri, 3, 1, 1, 1, 2.5),
        (second_uri, 1, 0, 0, 1, -1.0),
    ]
    lines_df = Table(spark, f"{output}/lines").read()
    assert to_sorted_rows(accepted_rows(lines_df).select("user_id")) == [("a",), ("b",)]
    assert to_sorted_rows(quarantined_lines(lines_df).drop("line_id")) == [
        (first_uri, 'a,"open', "bad_quotes")
    ]


def test_deduplication_ttl_expires_old_ids_but_still_counts_late_events(
    spark, inputs, output
):
    def ingest_and_count(events: list[dict]) -> int:
        source = append_input_tables(inputs, session_feed=events)
        counts_df = activity.stream_action_counts(
            spark, source, output, forget_after="1 millisecond"
        )
        return sum(
            row.n for row in counts_df.filter("column_name = 'action_type'").collect()
        )

    assert ingest_and_count([FIRST_BATCH[0]] * 2) == 1
    assert ingest_and_count([FIRST_BATCH[0], SECOND_BATCH[-1]]) == 2
    assert ingest_and_count([FIRST_BATCH[0]]) == 3
