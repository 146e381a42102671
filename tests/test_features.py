"""Tests for cleaning and encoding against hand-computed cases, and for the feature jobs' output tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    SimulatedCrash,
    action,
    assert_same_rows,
    csv_lines,
    append_input_tables,
    to_sorted_rows,
    stopping,
    read_output_table,
    user,
    count_versions,
)
from tripcast.encoders import count_encode, from_wide, one_hot_encode
from tripcast.operators import statistics, vectors
from tripcast.operators.cleaning import (
    active_calendar_features,
    calendar_features,
    clean,
)
from tripcast.operators.layout import COUNT, FLAG, NUMBER, Feature, Layout
from tripcast.operators.small import create_local_df
from tripcast.plans.encodings import (
    assemble_features,
    count_encode_events,
    one_hot_short_names,
)
from tripcast.plans.features import (
    MalformedDateError,
    clean_users,
    feature_table,
    feature_table_from_csv,
    session_features,
)
from tripcast.sources.feature_tables import FeatureSet
from tripcast.sources.inputs import read_table
from tripcast.sources.tables import Table

LAYOUT = Layout(
    [
        Feature("age", NUMBER, "age"),
        Feature("a.b`c", FLAG, "x", "1"),
        Feature("n, m", COUNT, "y", "2"),
    ]
)


def cleaned(spark, inputs, rows):
    return clean(
        read_table(spark, append_input_tables(inputs, train_users=rows), "train_users")
    ).orderBy("id")


def test_age_bounds_are_exclusive(spark, inputs):
    ages = [15.0, 15.5, 89.0, 90.0, 2014.0, None, math.nan]

    result = cleaned(
        spark, inputs, [user(str(n), age=age) for n, age in enumerate(ages)]
    ).collect()

    assert [row.age for row in result] == [-1, 15.5, 89, -1, -1, -1, -1]


def test_day_differences_are_floored_in_both_directions(spark, inputs):
    cases = {
        ("2014-01-01", 20140101043255): (2, -1, 0),
        ("2014-01-01", 20140101000000): (2, 0, 0),
        (None, 20140330235959): (6, 0, 0),
        ("2014-04-02", 20140330120000): (2, 2, -3),
    }
    rows = [
        user(str(n), date_account_created=day, timestamp_first_active=time)
        for n, (day, time) in enumerate(cases)
    ]
    features = calendar_features() | active_calendar_features()
    feature_names = (
        "day_account_created",
        "created_less_active",
        "days_first_activity_after_creation",
    )

    result = (
        cleaned(spark, inputs, rows)
        .select(*(features[name] for name in feature_names))
        .collect()
    )

    assert list(map(tuple, result)) == list(cases.values())


def test_strict_mode_fails_before_writing(spark, inputs, output):
    source = append_input_tables(
        inputs, train_users=[user("a", date_account_created=None)], test_users=[]
    )
    clean_users(spark, source, output, strict=True)
    append_input_tables(inputs, test_users=[user("b", timestamp_first_active=2022)])

    with pytest.raises(MalformedDateError, match="User b of the test split"):
        clean_users(spark, source, output, strict=True)
    assert count_versions(f"{output}/users") == 1


def test_short_name_collision_resolves_to_last_seen_value(spark, inputs, output):
    train = [
        user("1", first_browser="Mobile Browser B", gender=None),
        user("2", first_browser="Mobile Browser A"),
    ]
    source = append_input_tables(
        inputs,
        train_users=train,
        test_users=[user("0", first_browser="Mobile Browser B")],
    )

    one_hot_short_names(spark, source, output)

    wide_df = Table(spark, f"{output}/wide").read()
    assert to_sorted_rows(wide_df.select("id", "first_mobile_bro", "gende_nan")) == [
        ("0", 0, 0),
        ("1", 0, 0),
        ("2", 1, 0),
    ]


def test_session_features_include_top_devices_and_action_counts(spark, inputs, output):
    sessions = [
        *(
            action("u1", *usage)
            for usage in [("Phone", 10.0), ("Phone", 20.0), ("Tablet", 1.0)]
        ),
        action("u1", "Desktop", 5.0, action=None),
        *(
            action("u2", *usage)
            for usage in [("Phone", 7.0), ("Desktop", 7.0), ("Tablet", 3.0)]
        ),
        action("u3", "Phone", None, action=None),
        action("u4", None, 9.0),
        action(None, "Phone", 4.0),
    ]

    session_features(spark, append_input_tables(inputs, sessions=sessions), output)

    device_cols = [
        "primary_device_phone",
        "primary_device_desktop",
        "secondary_device_desktop",
        "secondary_device_tablet",
    ]
    metric_cols = [
        "primary_secs",
        "secondary_secs",
        "action_show",
        "action_not_provided",
    ]
    assert to_sorted_rows(
        Table(spark, f"{output}/wide").read().select("id", *device_cols, *metric_cols)
    ) == [
        ("not provided", 0, 0, 0, 0, 0, 0, 1, 0),
        ("u1", 1, 0, 1, 0, 30, 5, 3, 1),
        ("u2", 1, 1, 0, 1, 7, 3, 3, 0),
        ("u3", 1, 0, 0, 0, 0, 0, 0, 1),
        ("u4", 0, 0, 0, 0, 0, 0, 1, 0),
    ]


def test_wide_table_matches_returned_features(spark, sample, output, monkeypatch):
    monkeypatch.setattr(vectors, "MAX_DENSE_CELLS", 50_000)

    long_df = feature_table(spark, sample, output)

    wide_pdf = Table(spark, f"{output}/wide").read().toArrow().to_pandas()
    assert list(wide_pdf) == [
        "split",
        "id",
        "country_destination",
        *Layout.load(spark, f"{output}/layout").names,
    ]
    melted = wide_pdf.drop(columns="country_destination").melt(["split", "id"])
    assert sorted(
        melted[melted.value != 0].itertuples(index=False, name=None)
    ) == sorted(to_sorted_rows(long_df))


def test_count_encoding_supports_over_10000_distinct_values(spark, inputs, output):
    events = [{"user_id": n % 2, "event_type": f"{n:05}"} for n in range(10_001)]

    count_encode_events(spark, append_input_tables(inputs, events=events), output)

    wide_table = read_output_table(spark, f"{output}/wide")
    assert wide_table.column_names == [
        "user_id",
        *(f"event_type_{n:05}" for n in range(10_001)),
    ]
    assert to_sorted_rows(wide_table.select([0, 1, 2, 10_001])) == [
        (0, 1, 0, 1),
        (1, 0, 1, 0),
    ]


def test_from_wide_rejects_table_with_no_layout_columns(spark):
    df = create_local_df(
        spark, [("a", {2: 4.0})], "id string, features map<int, double>"
    )

    with pytest.raises(ValueError, match="none of the layout's 3 columns"):
        from_wide(df, ["id"], LAYOUT)


@pytest.mark.parametrize("form", ["parquet", "csv"])
def test_feature_table_uses_extra_numeric_columns_and_custom_age_bounds(
    spark, tmp_path, output, form
):
    extra_cols = {
        "a.b c": [-1.5, math.nan],
        "split": [2, 0],
        "primary_secs": [3, 4],
        "remark": ["x", "1"],
    }
    train = pd.DataFrame([user("a", age=18.0), user("b", age=19.0)]).assign(
        date_first_booking="", **extra_cols
    )
    test = pd.DataFrame([user("c", age=80.0)]).assign(date_first_booking="", visits=7)
    for name, users in {"train_users": train, "test_users": test}.items():
        getattr(users, f"to_{form}")(tmp_path / f"{name}.{form}")

    feature_table(
        spark,
        append_input_tables(tmp_path, sessions=[action("a")]),
        output,
        age_bounds=(18, 80),
    )

    layout = Layout.load(spark, f"{output}/layout")
    names = ["a.b c", "primary_secs-2", "split-2", "visits"]
    assert layout.features[0].bounds == [18, 80] and layout.names[-5:] == [
        "signup_method_password",
        *names,
    ]
    assert to_sorted_rows(
        read_output_table(spark, f"{output}/wide").select(
            ["id", "age", "primary_secs", *names]
        )
    ) == [
        ("a", -1, 1, -1.5, 3, 2, 0),
        ("b", 19, 0, 0, 4, 0, 0),
        ("c", -1, 0, 0, 0, 0, 7),
    ]


def test_vectors_round_trip_through_column_names_with_special_characters(spark):
    sparse_rows = [("a", {0: -1.5, 2: 4.0}), ("b", {1: 1.0}), ("c", {})]
    df = create_local_df(spark, sparse_rows, "id string, features map<int, double>")

    assert_same_rows(from_wide(FeatureSet(df, LAYOUT).wide(), ["id"], LAYOUT).rows, df)


def test_encoders_fit_new_layout_or_reuse_existing_layout(spark):
    train_df = create_local_df(
        spark, [(1, "x", 7), (1, "X", None), (2, "x", 7)], "k int, a string, b int"
    )
    new_df = create_local_df(
        spark, [(3, "x", 8), (3, "x", 7), (None, "x", 7)], "k int, a string, b int"
    )

    one_hot = one_hot_encode(train_df, ["a", "b"])
    counts = count_encode(train_df, "k", ["a", "b"])

    assert (
        one_hot.wide().columns == counts.wide().columns == ["k", "a_x", "a_x-2", "b_7"]
    )
    assert to_sorted_rows(counts.wide()) == [(1, 1, 1, 1), (2, 0, 1, 1)]
    assert to_sorted_rows(
        count_encode(new_df, "k", ["a", "b"], counts.layout).wide()
    ) == [(3, 0, 2, 1)]
    assert to_sorted_rows(
        one_hot_encode(new_df, ["a", "b"], one_hot.layout).wide()
    ) == [(3, 0, 1, 0), (3, 0, 1, 1), (None, 0, 1, 1)]


def test_vectors_are_reindexed_by_feature_name(spark):
    df = create_local_df(
        spark, [({0: 30.0, 1: 1.0, 2: 4.0},)], "features map<int, double>"
    )
    target_layout = Layout(
        [LAYOUT.features[2], Feature("absent", NUMBER, "absent"), LAYOUT.features[0]]
    )

    assert df.select(
        vectors.reindex_vector(col("features"), LAYOUT, target_layout)
    ).first()[0] == {0: 4.0, 2: 30.0}


def test_assembled_vectors_are_mllib_vectors_in_the_stored_layout(
    spark, inputs, output
):
    source = append_input_tables(
        inputs,
        train_users=[user("a", age=44.0)],
        test_users=[],
        sessions=[action("a"), action("a")],
    )

    returned_row = assemble_features(spark, source, output).first()

    df, layout = FeatureSet.load(spark, f"{output}/assembled")
    vector = df.first().features
    assert (vector.size, list(vector.indices), list(vector.values)) == returned_row[3:]
    assert (
        vector[layout.names.index("age")],
        vector[layout.names.index("action_show")],
    ) == (44, 2)


def test_csv_job_resumes_from_completed_stages(spark, inputs, output):
    source = append_input_tables(
        inputs,
        user_csv_lines=csv_lines(
            "train_users_1.csv", ["a,2022-1-3,20220103100000,,MALE,33"]
        ),
        session_csv_lines=csv_lines("sessions_1.csv", ["a,show,view,page,Phone,2"]),
    )
    with stopping(FeatureSet, "save", after=1), pytest.raises(SimulatedCrash):
        feature_table_from_csv(spark, source, output)

    resumed_df = feature_table_from_csv(spark, source, output)

    assert [
        count_versions(f"{output}/{stage}")
        for stage in ("users", "sessions", "activity", "vectors", "wide")
    ] == [1] * 5
    assert_same_rows(resumed_df, feature_table_from_csv(spark, source))


@pytest.mark.parametrize("tile", [3, 1_024])
def test_correlations_match_the_dense_matrix(spark, monkeypatch, tile):
    monkeypatch.setattr(statistics, "TILE", tile)
    dense = np.random.default_rng(0).poisson(0.8, (300, 11)).astype(float)
    dense[:, 4] = 0.1
    sparse_rows = (
        ({index: value for index, value in enumerate(row) if value},)
        for row in dense.tolist()
    )

    result = statistics.correlations(
        create_local_df(spark, sparse_rows, "features map<int, double>")
    ).collect()

    assert len(result) == 10 * 9 // 2
    for a, b, n_both, correlation in result:
        assert n_both == np.count_nonzero(dense[:, a] * dense[:, b])
        assert correlation == pytest.approx(np.corrcoef(dense[:, a], dense[:, b])[0, 1])


def test_correlations_with_many_sparse_features(spark):
    correlated_pairs = [({20 * n: 1.0, 20 * n + 7: 3.0},) for n in range(10_000)]

    result = statistics.correlations(
        create_local_df(spark, [*correlated_pairs, ({},)], "features map<int, double>")
    ).collect()

    assert sorted(row[:3] for row in result) == [
        (20 * n, 20 * n + 7, 1) for n in range(10_000)
    ]
    assert min(row.correlation for row in result) == pytest.approx(1)
    assert (
        statistics.correlations(
            create_local_df(spark, [({},)], "features map<int, double>")
        ).count()
        == 0
    )
