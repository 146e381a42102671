"""Shared test helpers for building small inputs and comparing results."""

import io
import itertools
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripcast.schemas import TABLES
from tripcast.sources.tables import Table

_JOB_GROUP_COUNTER = itertools.count()


def sample_data_dir(scale: str) -> str:
    """Return the directory of sample tables for a scale factor such as 'sf0.001'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def user(id: str, **overrides) -> dict:
    """Build a valid user row, with `overrides` replacing the default values."""
    defaults = {
        "date_account_created": "2022-03-04",
        "timestamp_first_active": 20220304101500,
        "gender": "FEMALE",
        "age": 30.0,
        "signup_method": "password",
        "signup_flow": 0,
        "language": "qan",
        "affiliate_channel": "organic",
        "affiliate_provider": "other",
        "first_affiliate_tracked": "banner",
        "signup_app": "Web",
        "first_device_type": "Laptop",
        "first_browser": "Plume",
        "country_destination": "XU",
    }
    return {"id": id, **defaults, **overrides}


def action(
    user_id: str | None,
    device_type: str | None = "Phone",
    secs_elapsed: float | None = 1.0,
    **overrides,
) -> dict:
    """Build a session log row."""
    defaults = {"action": "show", "action_type": "view", "action_detail": "page"}
    return {
        "user_id": user_id,
        "device_type": device_type,
        "secs_elapsed": secs_elapsed,
        **defaults,
        **overrides,
    }


def event(event_id: int, occurred: str, row: dict, received: str | None = None) -> dict:
    """Build a session feed event from a session log row."""
    event_time, received_at = map(
        datetime.fromisoformat, (occurred, received or occurred)
    )
    return {
        "event_id": event_id,
        "event_time": event_time,
        "received_at": received_at,
        **row,
    }


def csv_lines(file_name: str, lines: Iterable[str], first_id: int = 0) -> list[dict]:
    """Build one raw-line row for each line of a CSV file."""
    return [
        {"line_id": n, "file_name": file_name, "raw_line": line}
        for n, line in enumerate(lines, first_id)
    ]


def append_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the named input tables in `folder`, and return the folder's path."""
    for name, rows in tables.items():
        table_dir = folder / name
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))
        pq.write_table(
            arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: type, method: str, after: int) -> Iterator[None]:
    """Patch `method` to run normally for the first `after` calls and raise `SimulatedCrash` on later ones."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) > after:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, wrapper):
        yield


def count_versions(path: str) -> int:
    """Return the number of versions written to the output at `path`."""
    return len(list(Path(path).glob("_versions/version=*")))


def read_output_table(spark: SparkSession, path: str) -> pa.Table:
    """Read an output table directly from its Parquet files with PyArrow. It must come from a single full write."""
    [folder] = Table(spark, path).folders()
    return pq.read_table(folder, partitioning=None)


@contextmanager
def counting_scans(spark: SparkSession, n_rows: int) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of the block's stages that scanned at least `n_rows` rows."""
    sc = spark.sparkContext
    scan_stages = []
    job_group = f"scans-{next(_JOB_GROUP_COUNTER)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield scan_stages
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stage_ids)
    scan_stages += [
        stage
        for stage in tracked_stages
        if store.lastStageAttempt(stage).inputRecords() >= n_rows
    ]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the input tables in `folder` and return the result."""
    with duckdb.connect() as conn:
        for name in TABLES:
            files = [
                *Path(folder).glob(f"{name}.parquet"),
                *Path(folder).glob(f"{name}/*.parquet"),
            ]
            if files:
                conn.read_parquet([str(file) for file in files]).create_view(name)
        return conn.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-nested columns with floating-point columns last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    flat_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            flat_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return list(
        zip(
            *(column.to_pylist() for column in table.sort_by(sort_keys).columns),
            strict=True,
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    assert_rows(actual, to_sorted_rows(expected))


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows, in `to_sorted_rows` order, equal `expected`, comparing floats with a tolerance."""
    actual_rows = to_sorted_rows(actual)
    for left, right in zip(actual_rows, expected):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, folder)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
