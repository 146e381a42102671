"""Tests for the command-line interface."""

import pytest

from tests.support import action, append_input_tables, event, to_sorted_rows
from tripcast.cli import main
from tripcast.sources.tables import Table


def test_runs_job_with_options_and_writes_result(spark, inputs, output):
    source = append_input_tables(
        inputs,
        session_feed=[event(day, f"2023-10-0{day}", action("a")) for day in (1, 2)],
    )
    path_args = [
        "--table",
        f"session_feed={source}/session_feed",
        "--output",
        output,
        "--result",
        f"{output}/result",
    ]

    main(["backfill_daily_snapshots", *path_args, "--set", "first_day=2023-10-02"])

    assert to_sorted_rows(
        Table(spark, f"{output}/result").read().select("user_id", "n_events")
    ) == [("a", 2)]


@pytest.mark.parametrize(
    "arguments", [["age_histogram"], ["age_histogram", "inputs", "--set", "colour=1"]]
)
def test_rejects_invalid_arguments_before_running_job(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
