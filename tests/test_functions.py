"""Tests for column expressions against hand-computed cases."""

import csv
import io
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tripcast.functions.csv_fields import is_well_quoted, split_fields
from tripcast.functions.dates import (
    hour_start,
    parse_compact_time,
    parse_day,
    seconds_between,
)
from tripcast.functions.naming import full_name, short_name
from tripcast.functions.ranking import likeliest_class, rank_of_class, top_k_classes
from tripcast.operators.small import create_local_df


def evaluate(spark, column_fn, data_type: str, values) -> list:
    df = create_local_df(spark, ([value] for value in values), f"x {data_type}")
    return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()


def test_parse_day_accepts_only_year_month_day_with_optional_padding(spark):
    valid = {
        "2014-01-05": date(2014, 1, 5),
        "2014-1-5": date(2014, 1, 5),
        "2020-2-29": date(2020, 2, 29),
    }
    invalid = [
        "2021-2-29",
        "2014-01",
        "2014-01-05 ",
        "2014-01-05T00",
        "+2014-01-05",
        "0000-01-01",
        "5/1/2014",
        None,
    ]

    assert evaluate(spark, parse_day, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_compact_time_requires_valid_14_digit_timestamp(spark):
    valid = {
        20140101043255: datetime(2014, 1, 1, 4, 32, 55),
        99991231235959: datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        20140101,
        201401010432550,
        20140101043260,
        20140101240000,
        20140230000000,
        -(2**63),
        None,
    ]

    result = evaluate(spark, parse_compact_time, "bigint", [*valid, *invalid])

    assert result == [*valid.values(), *[None] * len(invalid)]


def test_time_arithmetic_ignores_dst_in_session_time_zone(spark):
    dst_gap_time = datetime(2023, 10, 1, 2, 30, 0, 250_000)
    midnight = lit("2023-10-01").cast("timestamp_ntz")

    assert evaluate(spark, hour_start, "timestamp_ntz", [dst_gap_time]) == [
        datetime(2023, 10, 1, 2)
    ]
    assert evaluate(
        spark, lambda x: seconds_between(midnight, x), "timestamp_ntz", [dst_gap_time]
    ) == [9000.25]


def test_feature_names_are_normalized(spark):
    values = ["-unknown-", "Desktop (Other)", "Other/Unknown", "-1", "ÉCRAN", None]
    column = lit("first_device")

    assert evaluate(spark, lambda x: short_name(column, x), "string", values) == [
        "first_unknown",
        "first_desktop_ot",
        "first_other_unkn",
        "first_1",
        "first_écran",
        "first_nan",
    ]
    assert (
        evaluate(spark, lambda x: full_name(column, x), "string", values)[1]
        == "first_device_desktop_other"
    )


def test_ties_break_to_first_class_for_prediction_and_last_class_for_ranking(spark):
    probabilities = [[0.05, 0.2, 0.2, 0.1, 0.15, 0.3], [0.4, 0.4, 0.2]]

    def evaluate_on_probabilities(column_fn) -> list:
        return evaluate(spark, column_fn, "array<double>", probabilities)

    assert evaluate_on_probabilities(likeliest_class) == [5, 0]
    assert evaluate_on_probabilities(lambda x: top_k_classes(x, 5)["class_index"]) == [
        [5, 2, 1, 4, 3],
        [1, 0, 2],
    ]
    assert evaluate_on_probabilities(lambda x: rank_of_class(x, lit(1))) == [3, 1]


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ é'), min_size=1, max_size=6), min_size=10, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()

    fields = evaluate(
        spark, lambda x: when(is_well_quoted(x), split_fields(x)), "string", lines
    )

    assert fields == records


def test_split_fields_handles_million_character_line(spark):
    line = '"' + 'a""' * 300_000 + '"' + ",b" * 50_000

    [fields] = evaluate(
        spark, lambda x: when(is_well_quoted(x), split_fields(x)), "string", [line]
    )

    assert fields == ['a"' * 300_000, *["b"] * 50_000]
