"""Locate input tables and read them with their declared schemas."""

import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    lit,
    raise_error,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField, StructType

from tripcast.functions.csv_fields import (
    is_well_quoted,
    null_if_missing,
    split_fields,
    split_header,
)
from tripcast.functions.values import column_named
from tripcast.operators.splits import union_users
from tripcast.schemas import (
    ACCEPTED,
    CSV_LINES,
    REAL,
    TABLES,
    TEXT,
    USER_UPDATES,
    WHOLE,
)
from tripcast.sources import files
from tripcast.sources.tables import Table

# Either a directory containing the tables by name, or a mapping from table name to path.
Source = str | Mapping[str, str]

_FILE_PATTERNS = ("{}.parquet", "{}", "{}.csv", "{}.csv.gz", "{}_[0-9]*.csv")
_CSV_EXTENSIONS = (".csv", ".csv.gz")

# With quoting disabled and a delimiter that never occurs in the data, Spark's CSV reader returns whole lines. It
# still strips each file's header and validates that the headers match.
_RAW_LINE_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "sep": "\x1f\x1e\x1d",
    "quote": "",
    "mode": "FAILFAST",
}

# Stored types accepted for each declared type because they can be cast losslessly.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float", "int", "smallint", "tinyint"),
    "timestamp_ntz": ("timestamp",),
}

# Never treated as extra columns: declared columns, those added by our loaders, and pandas' unnamed index column.
_RESERVED_COLUMNS = {*USER_UPDATES.names, *CSV_LINES.names, ""}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def resolve_table_path(spark: SparkSession, source: Source, name: str) -> str:
    """Return the path or glob pattern of the named table."""
    if isinstance(source, Mapping):
        return str(source[name])
    for pattern in _FILE_PATTERNS:
        location = f"{str(source).rstrip('/')}/{pattern.format(name)}"
        if files.exists(spark, location):
            return location
    raise FileNotFoundError(
        f"{source} holds no Parquet table or CSV file named {name}."
    )


def is_csv(location: str) -> bool:
    """Return whether a location refers to CSV files (with headers) rather than Parquet, based on its extension."""
    return location.rstrip("/").endswith(_CSV_EXTENSIONS)


def read_table(
    spark: SparkSession,
    source: Source,
    name: str,
    *,
    further: bool = False,
    only_files: Collection[str] | None = None,
) -> DataFrame:
    """Read an input's declared columns from CSV files with headers, Parquet, or a table published by another job.

    With `further`, any extra numeric columns are appended. `only_files` restricts the scan to the given paths, as
    returned by `list_files`; published tables are always read in full.
    """
    location = resolve_table_path(spark, source, name)
    schema = TABLES[name]
    file_filter = (
        lit(True)
        if only_files is None
        else col("_metadata.file_path").isin(*only_files)
    )
    if is_csv(location):
        return read_csv(spark, location, schema, further=further, where=file_filter)
    is_published = Table(spark, location).exists()
    df = (
        _filter_accepted_rows(Table(spark, location).read())
        if is_published
        else spark.read.parquet(location)
    )
    _require_types(location, df.schema, schema)
    if further:
        numeric_fields = (
            field
            for field in df.schema.toNullable()
            if isinstance(field.dataType, NumericType)
        )
        schema = StructType(
            [
                *schema,
                *(
                    field
                    for field in numeric_fields
                    if field.name not in _RESERVED_COLUMNS
                ),
            ]
        )
    if is_published:
        return df.to(schema)
    return (
        spark.read.schema(schema)
        .parquet(location)
        .where(file_filter)
        .select(*map(column_named, schema.names))
    )


def read_users(
    spark: SparkSession, source: Source, *, further: bool = False
) -> DataFrame:
    """Read train and test users and combine them with `union_users`. `further` includes extra numeric columns."""
    return union_users(
        *(
            read_table(spark, source, name, further=further)
            for name in ("train_users", "test_users")
        )
    )


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    *,
    further: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Read CSV files with a header and one record per line, matching columns to `schema` by name.

    Missing-value tokens and missing trailing fields become null. A line with too many fields or malformed quoting
    (e.g. from an embedded newline) fails the job regardless of which columns are selected. A value that cannot be
    cast fails it only if that column is used. For potentially malformed files, use `tripcast.sources.csv_lines`,
    which quarantines bad lines. With `further`, extra columns containing only numbers are appended as doubles.
    """
    lines_df = spark.read.options(**_RAW_LINE_CSV_OPTIONS).csv(location)
    header = split_header("".join(lines_df.columns))
    _require_columns(location, header, schema)
    line = column_named(lines_df.columns[0])
    filtered_df = lines_df if where is None else lines_df.where(where)
    # A generator expression is evaluated once per line and is never removed by column pruning.
    records_df = filtered_df.select(
        explode(array(_split_fields_strict(line, len(header)))).alias("fields")
    )
    string_cols = {
        name: null_if_missing(get("fields", header.index(name))) for name in header
    }
    extra_cols = [
        name for name in string_cols if further and name not in _RESERVED_COLUMNS
    ]
    if extra_cols:
        non_numeric_counts = records_df.agg(
            *(
                count(string_cols[name]) - count(string_cols[name].try_cast(REAL))
                for name in extra_cols
            )
        ).first()
        schema = StructType(
            [
                *schema,
                *(
                    StructField(name, REAL)
                    for name, n in zip(extra_cols, non_numeric_counts)
                    if not n
                ),
            ]
        )
    return records_df.select(
        *(
            _cast_strict(string_cols[field.name], field).alias(field.name)
            for field in schema
        )
    )


def list_files(spark: SparkSession, source: Source, names: Sequence[str]) -> DataFrame:
    """Return (file_path, file_size, file_modification_time) for each data file of the named inputs."""
    tables = [Table(spark, resolve_table_path(spark, source, name)) for name in names]
    locations = [
        location
        for table in tables
        for location in (table.folders() if table.exists() else [table.path])
    ]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(locations)
    )
    return files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def fingerprint(spark: SparkSession, source: Source, names: Sequence[str]) -> str:
    """Hash the input files' paths, sizes and modification times to distinguish a restart from a run on new data."""
    locations = [resolve_table_path(spark, source, name) for name in names]
    return digest(
        locations,
        list_files(spark, source, names).agg(bit_xor(xxhash64("*"))).first()[0],
    )


def digest(*settings: Any) -> str:
    """Return a short, deterministic hash of the given settings."""
    return hashlib.sha256(
        json.dumps(settings, sort_keys=True, default=repr).encode()
    ).hexdigest()[:16]


def _filter_accepted_rows(df: DataFrame) -> DataFrame:
    """Drop rejected and skipped lines from a table of parsed CSV lines. Other tables are returned unchanged."""
    return df.where(col("outcome") == ACCEPTED) if "outcome" in df.columns else df


def _split_fields_strict(line: Column, n_columns: int) -> Column:
    def raise_parse_error(reason: str) -> Column:
        return raise_error(
            concat_ws(
                " ", "_metadata.file_path", lit(f"has a line with {reason}:"), line
            )
        )

    def validate_field_count(fields: Column) -> Column:
        return when(
            size(fields) > n_columns, raise_parse_error("too many fields")
        ).otherwise(fields)

    fields = transform(array(split_fields(line)), validate_field_count)[0]
    return when(~is_well_quoted(line), raise_parse_error("bad quotes")).otherwise(
        fields
    )


def _cast_strict(text: Column, field: StructField) -> Column:
    if field.dataType == TEXT:
        return text
    # Tools that represent nullable integer columns as floats write the values with a trailing ".0".
    value = (
        regexp_replace(text, r"\.0+\z", "") if field.dataType == WHOLE else text
    ).try_cast(field.dataType)
    error_message = concat(
        lit(f"{field.name} is not a {field.dataType.simpleString()}: "), text
    )
    return when(
        text.isNotNull() & value.isNull(), raise_error(error_message)
    ).otherwise(value)


def _require_columns(
    location: str, actual_columns: Sequence[str], expected_schema: StructType
) -> None:
    missing = [name for name in expected_schema.names if name not in actual_columns]
    if missing:
        raise SchemaError(f"{location} lacks the column(s) {', '.join(missing)}.")


def _require_types(
    location: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    _require_columns(location, actual_schema.names, expected_schema)
    for field in expected_schema:
        actual_type = actual_schema[field.name].dataType.simpleString()
        expected_type = field.dataType.simpleString()
        if actual_type != expected_type and actual_type not in _NARROWER_TYPES.get(
            expected_type, ()
        ):
            raise SchemaError(
                f"{location} holds {field.name} as {actual_type}, but it must be {expected_type}."
            )
