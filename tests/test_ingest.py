"""Tests for reading Parquet and CSV inputs and loading malformed files. The malformed lines are synthetic."""

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import (
    action,
    assert_same_rows,
    csv_lines,
    append_input_tables,
    to_sorted_rows,
    user,
)
from tripcast.plans.ingest import csv_scan_sessions, csv_scan_users
from tripcast.plans.quality import validate_sessions, validate_users
from tripcast.session import preferring
from tripcast.sources.csv_lines import accepted_rows, quarantined_lines
from tripcast.sources.inputs import SchemaError, fingerprint, read_table
from tripcast.sources.tables import Table
from tripcast.sources.versions import load_document


def test_csv_export_round_trips_to_source_table(spark, inputs, tmp_path):
    rows = [
        user("a", signup_flow=None, first_browser='Plume "Lite", beta'),
        user("b", gender=" MALE ", age=None),
    ]
    source_df = read_table(
        spark, append_input_tables(inputs, train_users=rows), "train_users"
    )
    export_pdf = source_df.toPandas().assign(extra=1)
    export_pdf[export_pdf.columns[::-1]].to_csv(
        tmp_path / "train_users_1.csv", index=False, na_rep="NA"
    )

    assert_same_rows(read_table(spark, str(tmp_path), "train_users"), source_df)


def test_csv_reader_fails_on_text_in_numeric_column(spark, tmp_path):
    (tmp_path / "log.csv").write_text("user_id,event_type \nseven,click\n")

    with pytest.raises(PySparkException, match="user_id is not a bigint: seven"):
        read_table(spark, {"events": str(tmp_path / "log.csv")}, "events").collect()


@pytest.mark.parametrize(
    ("lines", "flaw"),
    [
        ("1,click,extra", "too many fields"),
        ('1,"open', "bad quotes"),
        ('1,"two\nlines"', "bad quotes"),
    ],
)
def test_csv_reader_fails_on_malformed_line_even_when_columns_are_pruned(
    spark, tmp_path, lines, flaw
):
    (tmp_path / "log.csv").write_text(f"user_id,event_type\n2,view\n{lines}\n")
    events_df = read_table(spark, {"events": str(tmp_path / "log.csv")}, "events")

    for df in (events_df, events_df.where("user_id = 2")):
        with pytest.raises(PySparkException, match=f"log.csv has a line with {flaw}"):
            df.count()


def test_csv_reader_accepts_valid_edge_cases_but_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "events_1.csv").write_bytes(
        b'\xef\xbb\xbf"user_id",event_type\r\n1,"a,""b"" \\"\r\n\r\n2\r\n"3",#\r\n'
    )
    assert to_sorted_rows(read_table(spark, str(tmp_path), "events")) == [
        (1, 'a,"b" \\'),
        (2, None),
        (3, "#"),
    ]

    (tmp_path / "events_2.csv").write_text("event_type,user_id\n4,5\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        read_table(spark, str(tmp_path), "events").collect()


def test_errors_identify_missing_table_missing_column_or_type_mismatch(spark, tmp_path):
    pd.DataFrame([action("a")]).drop(columns="action").to_csv(tmp_path / "sessions.csv")
    pd.DataFrame({"user_id": ["7"], "event_type": ["click"]}).to_parquet(
        tmp_path / "events.parquet"
    )
    pd.DataFrame([user("a")]).to_parquet(tmp_path / "train_users.parquet")

    for name, error, message in [
        ("countries", FileNotFoundError, "countries"),
        ("sessions", SchemaError, "lacks the column.* action"),
        ("train_users", SchemaError, "lacks the column.* date_first_booking"),
        ("events", SchemaError, "user_id as string"),
    ]:
        with pytest.raises(error, match=message):
            read_table(spark, str(tmp_path), name)


def test_fingerprint_changes_only_when_its_inputs_change(spark, inputs):
    source = append_input_tables(inputs, sessions=[action("a")])
    before = fingerprint(spark, source, ["sessions"])

    assert (
        fingerprint(
            spark, append_input_tables(inputs, test_users=[user("a")]), ["sessions"]
        )
        == before
    )
    assert (
        fingerprint(
            spark, append_input_tables(inputs, sessions=[action("a")]), ["sessions"]
        )
        != before
    )


def test_malformed_lines_in_csv_files_are_quarantined_and_counted(
    spark, tmp_path, output
):
    (tmp_path / "train_users_1.csv").write_text(
        'id,date_account_created\na,2022-1-1\n\nb,"open\nc,,soon\n'
    )

    csv_scan_users(spark, {"user_csv_lines": f"{tmp_path}/*_users_*.csv"}, output)

    lines_df = Table(spark, f"{output}/lines").read()
    assert to_sorted_rows(
        accepted_rows(lines_df).select("id", "date_account_created")
    ) == [("a", "2022-1-1")]
    assert to_sorted_rows(quarantined_lines(lines_df).drop("line_id")) == [
        (f"file:{tmp_path}/train_users_1.csv", 'b,"open', "bad_quotes"),
        (f"file:{tmp_path}/train_users_1.csv", "c,,soon", "bad_number"),
    ]
    assert (
        load_document(spark, f"{output}/report")["summary"]
        == "5 lines: 1 accepted, 2 rejected, 2 skipped"
    )


def test_reloading_a_file_replaces_its_accepted_and_quarantined_rows(
    spark, inputs, output
):
    initial_lines = csv_lines("1.csv", ["a,old", 'a,"open']) + csv_lines(
        "2.csv", ["b,kept"], 10
    )
    csv_scan_sessions(
        spark,
        append_input_tables(inputs / "first", session_csv_lines=initial_lines),
        output,
    )

    corrected_source = append_input_tables(
        inputs / "second", session_csv_lines=csv_lines("1.csv", ["a,new"])
    )
    result = csv_scan_sessions(spark, corrected_source, output)

    assert to_sorted_rows(result.select("status", "user_id", "action")) == [
        ("ok", "a", "new"),
        ("ok", "b", "kept"),
    ]


def test_rows_and_line_ids_of_each_csv_file_are_stable_across_loads(
    spark, tmp_path, output
):
    def load_day(day: str, user_ids: str):
        (tmp_path / day).mkdir(exist_ok=True)
        (tmp_path / day / "sessions_1.csv").write_text(
            "".join(f"{value},show\n" for value in ["user_id", *user_ids])
        )
        loaded_df = csv_scan_sessions(
            spark, {"session_csv_lines": f"{tmp_path}/{day}/*.csv"}, output
        )
        return loaded_df.select("line_id", "user_id")

    load_day("tuesday", "abcde")
    combined_rows = to_sorted_rows(load_day("monday", "f"))
    assert combined_rows == [*enumerate("abcde", 2), (100_000_000_002, "f")]

    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert to_sorted_rows(load_day("tuesday", "abcde")) == combined_rows


def test_reading_ingested_table_as_input_returns_only_current_accepted_rows(
    spark, inputs, output
):
    source = append_input_tables(
        inputs,
        session_csv_lines=csv_lines("1.csv", ["user_id,action", "a,show", 'b,"open']),
    )
    for _ in range(2):
        csv_scan_sessions(spark, source, output)

    sessions_df = read_table(spark, {"sessions": f"{output}/lines"}, "sessions")

    assert to_sorted_rows(sessions_df) == [("a", "show", None, None, None, None)]


def test_validation_saves_invalid_rows_and_unknown_user_ids(spark, inputs, output):
    users = [user("sound"), user("odd", age=2014.0, date_account_created="soon")]
    sessions = [action("sound"), action("stranger"), action("stranger"), action(None)]
    source = append_input_tables(
        inputs, train_users=users, test_users=[], sessions=sessions
    )

    validate_users(spark, source, output)
    validate_sessions(spark, source, output)

    [invalid_row] = Table(spark, f"{output}/offenders").read().collect()
    assert (invalid_row.id, invalid_row.age, invalid_row.rules) == (
        "odd",
        2014.0,
        ["bad_created", "age_outlier"],
    )
    assert (
        load_document(spark, f"{output}/report").items()
        >= {"bad_created": 1, "id_in_both": 0}.items()
    )
    assert to_sorted_rows(Table(spark, f"{output}/unknown_users").read()) == [
        ("stranger", 2)
    ]
