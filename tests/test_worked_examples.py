"""Check the reports, encodings and their output tables against hand-computed results for six users."""

from datetime import datetime
from math import sqrt

import pytest

from tests.support import (
    action,
    assert_rows,
    csv_lines,
    append_input_tables,
    event,
    read_output_table,
    user,
)
from tripcast.cli import find_jobs
from tripcast.operators.layout import Layout
from tripcast.sources.versions import load_document

JOBS = find_jobs()
MAP_ACTION = {"action": "map", "action_detail": "map"}


def country(
    code: str, distance: float, language: str, language_distance: float
) -> dict:
    columns = (
        "country_destination",
        "distance_km",
        "destination_language",
        "language_levenshtein_distance",
    )
    return dict(zip(columns, (code, distance, language, language_distance)))


def population_row(code: str, bucket: str, gender: str, thousands: float) -> dict:
    return {
        "country_destination": code,
        "age_bucket": bucket,
        "gender": gender,
        "population_in_thousands": thousands,
    }


def update(update_id: int, updated_at: str, row: dict) -> dict:
    return {
        "update_id": update_id,
        "updated_at": datetime.fromisoformat(updated_at),
        **row,
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    no_booking = {"country_destination": "NBK"}
    return append_input_tables(
        tmp_path_factory.mktemp("worked"),
        train_users=[
            user(
                "a",
                age=31.0,
                date_first_booking="2022-03-10",
                first_browser="Mobile Browser A",
            ),
            user(
                "b",
                age=33.0,
                date_first_booking="2022-3-2",
                first_browser="Mobile Browser B",
                gender="MALE",
            ),
            user("c", age=None, gender=None, language=None, **no_booking),
            user(
                "d",
                age=90.0,
                gender="MALE",
                language="vor",
                date_account_created="2022-04-01",
                **no_booking,
            ),
        ],
        test_users=[
            user("a", first_device_type=None),
            user(
                "e",
                gender="OTHER",
                date_account_created=None,
                timestamp_first_active=None,
            ),
        ],
        sessions=[
            *[action("a", "Phone", 10.0)] * 2,
            action("a", "Laptop", 20.0, **MAP_ACTION),
            action("a", "Watch", 5.0),
            action("c", "Phone", None),
            action("e", "Phone", -3.0, **MAP_ACTION),
            action("x", None, 7.0, action="Show"),
            action(None, "Phone", 4.0),
        ],
        session_feed=[
            *[
                event(
                    1,
                    "2023-10-01 10:00",
                    action("c", "Watch", 2.0),
                    received="2023-10-01 11:00",
                )
            ]
            * 3,
            event(
                2,
                "2023-10-01 23:00",
                action("c", "Phone", 9.0, **MAP_ACTION),
                received="2023-10-02 23:00:01",
            ),
            event(3, "2023-10-02 10:00", action("x"), received="2023-10-02 09:59:59.5"),
        ],
        user_updates=[
            update(1, "2023-10-01 10:59", user("c")),
            *[update(2, "2023-10-01 11:00", user("c"))] * 2,
            update(3, "2023-10-05 00:00", user("c", country_destination="QR")),
            update(4, "2023-10-05 00:00", user("new")),
        ],
        countries=[country("XU", 0.0, "qan", 0.0), country("QR", 900.0, "vor", 40.0)],
        age_gender_buckets=[
            population_row("XU", "30-34", "female", 30.0),
            population_row("XU", "30-34", "male", 10.0),
            population_row("XU", "35-39", "male", 60.0),
            population_row("QR", "30-34", "male", 0.0),
        ],
        events=[
            {"user_id": user_id, "event_type": event_type}
            for user_id, event_type in [
                (0, "buy"),
                (0, "buy"),
                (-1, "Buy"),
                (-1, None),
                (5, None),
                (None, "view"),
            ]
        ],
        # The malformed line is synthetic test data.
        user_csv_lines=csv_lines(
            "u.csv", ["id,rest", "a,,1,,MALE,33.5,,0", "b,,2,,NA,old", 'c,"open']
        ),
    )


def test_correlation_requires_positive_threshold(spark, source):
    with pytest.raises(ValueError, match="above 0"):
        JOBS["count_feature_correlation"](spark, source, at_least=0)


def test_user_features(spark, source, output):
    result_df = JOBS["user_features"](spark, source, output).filter("id IN ('d', 'e')")

    assert_rows(
        result_df.drop("flags"),
        [
            ("test", "e", 30.0, *[None] * 11),
            ("train", "d", -1.0, 4, 4, 2, 2022, 10, 4, 3, 1, 2022, 27, "NBK"),
        ],
    )
    wide = read_output_table(spark, f"{output}/wide")
    flags = Layout.load(spark, f"{output}/layout").names
    assert (
        wide.column_names == [*result_df.drop("flags").columns, *flags]
        and len(flags) == 15
    )
    [user_d] = (row for row in wide.to_pylist() if row["id"] == "d")
    assert result_df.filter("id = 'd'").first().flags.split() == [
        name for name in flags if user_d[name]
    ]
    assert (user_d["gender_female"], user_d["gender_male"], user_d["language_vor"]) == (
        0,
        1,
        1,
    )


def test_feature_table_active(spark, source, output):
    result_df = JOBS["feature_table_active"](spark, source, output)

    wide = read_output_table(spark, f"{output}/wide")
    device_columns = [
        "primary_device_laptop",
        "primary_device_phone",
        "secondary_device_watch",
        "primary_secs",
    ]
    other_columns = [
        "action_show-2",
        "day_first_active",
        "days_first_activity_after_creation",
    ]
    assert_rows(
        wide.select(["split", "id", "copy_no", *device_columns, *other_columns]),
        [
            ("test", "a", 1, 1, 0, 1, 20.0, 3, 4.0, 0.0),
            ("test", "a", 2, 0, 1, 1, 20.0, 3, 4.0, 0.0),
            ("test", "e", 1, 0, 1, 0, -3.0, 0, 0.0, 0.0),
            ("train", "a", 1, 1, 0, 1, 20.0, 3, 4.0, 0.0),
            ("train", "a", 2, 0, 1, 1, 20.0, 3, 4.0, 0.0),
            ("train", "c", 1, 0, 1, 0, 0.0, 1, 4.0, 0.0),
        ],
    )
    assert not {"country_destination", "created_less_active"} & set(wide.column_names)
    assert_rows(
        result_df.filter("id = 'c' AND feature LIKE 'primary%'"),
        [("train", "c", 1, "primary_device_phone", 1.0)],
    )


def test_feature_table_short_names(spark, inputs, output):
    sessions = [
        action("1", "Tablet Model B"),
        action("2", "Tablet Model A", 5.0),
        action("2", "Tablet Model B"),
    ]
    source = append_input_tables(
        inputs,
        train_users=[user("1", gender=None)],
        test_users=[user("2")],
        sessions=sessions,
    )

    JOBS["feature_table_short_names"](spark, source, output)

    flags = ["prima_tablet_mod", "secon_tablet_mod", "gende_female", "gende_nan"]
    wide = read_output_table(spark, f"{output}/wide")
    assert_rows(
        wide.select(["id", *flags, "action_show"]),
        [("1", 0, 0, 0, 0, 1), ("2", 1, 1, 1, 0, 2)],
    )
    value_by_name = {
        feature.name: feature.value
        for feature in Layout.load(spark, f"{output}/layout")
    }
    assert [value_by_name[flag] for flag in flags] == [
        "Tablet Model A",
        "Tablet Model B",
        "FEMALE",
        None,
    ]


def test_prune_features(spark, source, output):
    result_df = JOBS["prune_features"](spark, source, output, min_percent=30)

    assert_rows(
        result_df.filter(
            "feature LIKE 'action%' OR feature IN ('age', 'gender_other', 'signup_app_web')"
        ),
        [
            ("action_detail_map", 1, "rare", None, None),
            ("action_detail_page", 2, "kept", None, 0),
            ("action_map", 1, "duplicate", "action_detail_map", None),
            ("action_show-2", 2, "duplicate", "action_detail_page", None),
            ("action_type_view", 2, "kept", None, 1),
            ("age", 4, "kept", None, 2),
            ("gender_other", 0, "constant", None, None),
            ("signup_app_web", 4, "constant", None, None),
        ],
    )
    selected_features = [
        row.feature
        for row in result_df.filter("verdict = 'kept'").orderBy("position").collect()
    ]
    wide = read_output_table(spark, f"{output}/wide")
    assert (
        wide.column_names[3:]
        == selected_features
        == Layout.load(spark, f"{output}/layout").names
    )
    assert_rows(
        wide.select(["id", "action_type_view"]),
        [("a", 4), ("a", 4), ("b", 0), ("c", 1), ("d", 0), ("e", 1)],
    )


def test_category_vocabulary(spark, source, output):
    result_df = JOBS["category_vocabulary"](spark, source, output)

    assert_rows(
        result_df.filter("column_name = 'gender'").drop("column_name"),
        [
            (1, "FEMALE", 1, 1, "gender_female", "gende_female"),
            (2, "MALE", 2, 0, "gender_male", "gende_male"),
            (3, None, 1, 0, "gender_nan", "gende_nan"),
            (4, "OTHER", 0, 1, "gender_other", "gende_other"),
        ],
    )
    assert read_output_table(spark, f"{output}/vocabulary").num_rows == 18


def test_count_encode_events(spark, source, output):
    result_df = JOBS["count_encode_events"](spark, source, output)

    capitalized, lowercase = feature_names = ["event_type_buy", "event_type_buy-2"]
    assert_rows(
        result_df,
        [
            (-1, capitalized, 1),
            (-1, lowercase, 0),
            (0, capitalized, 0),
            (0, lowercase, 2),
        ],
    )
    wide = read_output_table(spark, f"{output}/wide")
    assert wide.column_names == ["user_id", *feature_names]
    assert_rows(wide, [(-1, 1, 0), (0, 0, 2)])


def test_device_seconds_pivot(spark, source, output):
    result_df = JOBS["device_seconds_pivot"](spark, source, output)

    assert_rows(
        result_df.filter("user_id = 'e' OR device_type = 'Phone'"),
        [
            ("a", "Phone", True, 20.0, 20.0),
            ("c", "Phone", True, 0.0, 0.0),
            ("e", "Laptop", False, 0.0, -3.0),
            ("e", "Phone", True, -3.0, -3.0),
            ("e", "Watch", False, 0.0, -3.0),
        ],
    )
    wide = read_output_table(spark, f"{output}/wide").drop_columns("max_secs")
    assert wide.column_names == [
        "user_id",
        "device_type_laptop",
        "device_type_phone",
        "device_type_watch",
    ]
    assert_rows(
        wide, [("a", 20.0, 20.0, 5.0), ("c", 0.0, 0.0, 0.0), ("e", 0.0, -3.0, 0.0)]
    )


def test_align_scoring_features(spark, source, output):
    expected_bits = "11100110010111"

    assert_rows(
        JOBS["align_scoring_features"](spark, source, output),
        [("e", expected_bits, 1, 0)],
    )

    wide = read_output_table(spark, f"{output}/wide")
    assert wide.column_names == ["id", *Layout.load(spark, f"{output}/layout").names]
    assert_rows(wide, [("e", *map(int, expected_bits))])


def test_label_encode(spark, source, output):
    result_df = JOBS["label_encode"](spark, source, output)

    assert_rows(
        result_df,
        [("a", 1, "XU", 2), ("b", 1, "XU", 2), ("c", 0, "NBK", 2), ("d", 0, "NBK", 2)],
    )
    assert load_document(spark, f"{output}/labels") == {"labels": ["NBK", "XU"]}
