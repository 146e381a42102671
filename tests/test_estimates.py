"""Tests for sketch estimates against exact counts, on a session log large enough to force approximation."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    action,
    assert_same_rows,
    append_input_tables,
    event,
    to_sorted_rows,
    user,
    count_versions,
)
from tripcast.plans import estimates
from tripcast.schemas import ACTION_COLUMNS

N_ROWS = 120_000


@pytest.fixture(scope="module")
def log() -> pd.DataFrame:
    """Build a skewed log: one bot with a third of the rows, three IDs near the reporting threshold, and about 40,000 light users."""
    rng = np.random.default_rng(0)
    row_fractions = {
        "robot": 1 / 3,
        "": 0.0051,
        "borderline": 0.005,
        "modest": 0.0039,
        None: 0.01,
    }
    frequent_ids = [
        id
        for id, fraction in row_fractions.items()
        for _ in range(round(fraction * N_ROWS))
    ]
    ids = rng.permutation(
        frequent_ids
        + rng.integers(0, 50_000, N_ROWS - len(frequent_ids)).astype(str).tolist()
    )
    return pd.DataFrame(
        {
            "user_id": ids,
            "action": rng.choice(
                ["show", "Show", "", None], N_ROWS, p=[0.9, 0.08, 0.0199, 0.0001]
            ),
            "action_type": None,
            "action_detail": np.where(pd.isna(ids), "anonymous", "page"),
            "device_type": rng.choice(
                ["Phone", "Watch", None], N_ROWS, p=[0.9, 0.0001, 0.0999]
            ),
            "secs_elapsed": np.where(
                rng.random(N_ROWS) < 0.02,
                np.nan,
                rng.lognormal(5, 2, N_ROWS).round() - 3,
            ),
        }
    )


@pytest.fixture(scope="module")
def tables(log) -> dict[str, list[dict]]:
    feed = [
        event(n, "2023-10-01", action(str(45_000 + n), action="show"))
        for n in range(10_000)
    ]
    users = {
        "train_users": [user("a"), user("b")],
        "test_users": [user("a", gender="", language=None)],
    }
    return {"sessions": log.to_dict("records"), "session_feed": feed, **users}


@pytest.fixture(scope="module")
def source(tables, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("large")
    for part in range(4):
        append_input_tables(
            input_dir, **{name: rows[part::4] for name, rows in tables.items()}
        )
    return str(input_dir)


@pytest.fixture(autouse=True)
def several_merge_groups(monkeypatch):
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 2)


def test_vocabulary_sizes_are_within_tolerance(spark, source, log):
    actual = {
        name: sizes
        for name, *sizes in estimates.approx_vocabulary_sizes(spark, source).collect()
    }

    assert (len(actual), actual["id"], actual["gender"], actual["language"]) == (
        16,
        [3, 2],
        [3, 2],
        [2, 1],
    )
    for name in ("user_id", *ACTION_COLUMNS, "device_type"):
        assert actual[name] == [
            log[name].count(),
            pytest.approx(log[name].nunique(), rel=0.03),
        ]


def test_users_per_action_are_within_tolerance(spark, source, tables, log):
    actual = (
        estimates.approx_users_per_action(spark, source)
        .toPandas()
        .set_index(["column_name", "value"])
    )

    feed = pd.DataFrame(tables["session_feed"])
    for column, rows in {
        "users_log": log,
        "users_feed": feed,
        "users_all": pd.concat([log, feed]),
    }.items():
        unpivoted = rows.melt("user_id", ACTION_COLUMNS).fillna(
            {"value": "not provided"}
        )
        exact_counts = unpivoted.groupby(["variable", "value"]).user_id.nunique()
        assert exact_counts.index.isin(actual.index).all()
        np.testing.assert_allclose(
            actual[column], exact_counts.reindex(actual.index, fill_value=0), rtol=0.03
        )


def test_new_events_are_merged_into_stored_sketches(spark, inputs, output):
    table_paths = {
        "sessions": f"{append_input_tables(inputs, sessions=[action('a')])}/sessions"
    }

    for day, ids in enumerate(["ab", "bc"]):
        feed_dir = append_input_tables(
            inputs / str(day),
            session_feed=[event(ord(id), "2023-10-01", action(id)) for id in ids],
        )
        actual = estimates.approx_users_per_action(
            spark, table_paths | {"session_feed": f"{feed_dir}/session_feed"}, output
        )

    assert ("action", "show", 1, 3, 3) in to_sorted_rows(actual)
    assert count_versions(f"{output}/summaries/sessions") == 1


def test_distinct_counts_ignore_duplicates_and_row_order(spark, source, tables, inputs):
    duplicated_source = append_input_tables(
        inputs, **{name: rows[::-1] + rows[::2] for name, rows in tables.items()}
    )

    for job in (estimates.approx_vocabulary_sizes, estimates.approx_users_per_action):
        assert_same_rows(
            job(spark, duplicated_source).drop("n_present"),
            job(spark, source).drop("n_present"),
        )


def test_duration_quantiles_are_within_rank_tolerance(spark, source, log):
    actual = estimates.approx_duration_quantiles(spark, source).collect()

    durations = (
        log.fillna({"device_type": "not provided"}).groupby("device_type").secs_elapsed
    )
    assert len(actual) == 3 * len(estimates.PERCENTS)
    for device_type, percent, n, secs in actual:
        values = durations.get_group(device_type).dropna()
        target_rank = n * percent / 100
        tolerance = 0.001 * n + 1
        assert n == len(values) and (values == secs).any()
        assert (
            (values < secs).sum() + 1 - tolerance
            <= target_rank
            <= (values <= secs).sum() + tolerance
        )


def test_heavy_users_finds_heavy_hitters(spark, source, log):
    actual = to_sorted_rows(estimates.heavy_users(spark, source))

    counts = log.user_id.value_counts()
    heavy_hitters = ("", "borderline", "robot")
    assert actual == [
        (id, pytest.approx(counts[id], abs=0.0003 * N_ROWS), counts.sum())
        for id in heavy_hitters
    ]


def test_heavy_users_is_empty_when_all_user_ids_are_null(spark, inputs):
    assert estimates.heavy_users(
        spark, append_input_tables(inputs, sessions=[action(None)])
    ).isEmpty()
