"""Load potentially malformed CSV files, marking each line as accepted, rejected (with a reason) or skipped.

The input has one row per line, (line_id, file_name, raw_line), read from a table or from text files. Parsing is a
projection, so it needs no shuffle and works the same in batch and streaming queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripcast.functions.csv_fields import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_well_quoted,
    null_if_missing,
    split_fields,
)
from tripcast.operators.small import create_local_df
from tripcast.schemas import ACCEPTED, CSV_LINES, REAL, REJECTED, SKIPPED, TEXT, WHOLE
from tripcast.sources.inputs import Source, is_csv, resolve_table_path, read_table
from tripcast.sources.tables import Table

OK = "ok"
BAD_QUOTES = "bad_quotes"
TOO_MANY_FIELDS = "too_many_fields"
BAD_NUMBER = "bad_number"

_NUMBER_PATTERNS = {WHOLE: INTEGER_PATTERN, REAL: NUMBER_PATTERN}
_LINES_PER_FILE = 10**11
_FILE_NUMBERS_SCHEMA = "file_name string, file_no bigint"


def read_lines(
    spark: SparkSession, source: Source, name: str, file_registry: Table | None = None
) -> DataFrame:
    """Read the raw lines of the named input, either from a table of lines or directly from CSV files.

    For CSV files, `file_name` is the full path and `line_id` combines the file number with the line number.
    Files are numbered in path order. Pass a `file_registry` to keep file numbers stable across loads.
    """
    location = resolve_table_path(spark, source, name)
    return (
        _assign_line_ids(spark.read.text(location), file_registry)
        if is_csv(location)
        else read_table(spark, source, name)
    )


def to_lines_table(text_df: DataFrame, line_id: Column | None = None) -> DataFrame:
    """Convert batch or streaming text input to the `CSV_LINES` schema. Streaming lines cannot be assigned IDs."""
    line_id = lit(None).cast(WHOLE) if line_id is None else line_id
    return text_df.select(line_id, "_metadata.file_path", "value").toDF(
        *CSV_LINES.names
    )


def with_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Split each line into `fields` and add a `flaw` column with the reason to skip or reject it, if any."""
    line = col("raw_line")
    is_header = line.startswith(f"{schema.names[0]},")
    unparsable_reason = when((line == "") | is_header, SKIPPED).when(
        ~is_well_quoted(line), BAD_QUOTES
    )
    return (
        lines_df.withColumn("flaw", unparsable_reason)
        .withColumn("fields", when(col("flaw").isNull(), split_fields(line)))
        .withColumn(
            "flaw",
            coalesce("flaw", when(size("fields") > len(schema), TOO_MANY_FIELDS)),
        )
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines and add `status` and `outcome`. Accepted lines get typed values; rejected lines keep their text."""
    string_cols = (
        null_if_missing(get("fields", index)).alias(name)
        for index, name in enumerate(schema.names)
    )
    fields_df = with_fields(lines_df, schema).select(
        "line_id", "file_name", "raw_line", "flaw", *string_cols
    )
    numeric_errors = (
        when(~col(field.name).rlike(_NUMBER_PATTERNS[field.dataType]), BAD_NUMBER)
        for field in schema
        if field.dataType != TEXT
    )
    status = col("status")
    return fields_df.withColumn(
        "status", coalesce("flaw", *numeric_errors, lit(OK))
    ).select(
        "line_id",
        "file_name",
        "status",
        *(
            when(status == OK, col(field.name).try_cast(field.dataType)).alias(
                field.name
            )
            for field in schema
        ),
        when(~status.isin(OK, SKIPPED), col("raw_line")).alias("raw_line"),
        when(status == OK, ACCEPTED)
        .when(status == SKIPPED, SKIPPED)
        .otherwise(REJECTED)
        .alias("outcome"),
    )


def lines_table(spark: SparkSession, path: str, *, replace_files: bool) -> Table:
    """Return the table of parsed lines: `outcome=accepted` holds typed rows and `outcome=rejected` is the quarantine.

    A single write covers both partitions, so they are always consistent. With `replace_files`, reloading a file
    replaces its previously loaded lines.
    """
    return Table(
        spark,
        path,
        key=["file_name"] if replace_files else [],
        partition_by=["outcome"],
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted, typed rows with their source line ID and file name."""
    return parsed_df.filter(col("outcome") == ACCEPTED).drop(
        "status", "raw_line", "outcome"
    )


def quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, raw text and rejection reason."""
    rejected_df = parsed_df.filter(col("outcome") == REJECTED)
    return rejected_df.select(
        "line_id", "file_name", "raw_line", col("status").alias("reason")
    )


def _assign_line_ids(text_df: DataFrame, file_registry: Table | None) -> DataFrame:
    """Count the lines in each input split so that a second scan can assign line IDs without a shuffle.

    Only one row per split is collected and broadcast, which scales the same way as the scan's own plan.
    """
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    indexed_df = text_df.select(
        "value", "_metadata", split_id, monotonically_increasing_id().alias("scanned")
    )
    by_split = indexed_df.groupBy(
        "_metadata.file_path", "_metadata.file_block_start", "split"
    )
    split_stats = sorted(by_split.agg(F.min("scanned"), count("*")).collect())

    file_numbers = (
        dict(file_registry.read_or_empty(_FILE_NUMBERS_SCHEMA).collect())
        if file_registry
        else {}
    )
    new_paths = sorted({row.file_path for row in split_stats} - file_numbers.keys())
    new_file_numbers = {
        path: number for number, path in enumerate(new_paths, len(file_numbers))
    }
    if file_registry and new_file_numbers:
        file_registry.add(
            create_local_df(
                text_df.sparkSession, new_file_numbers.items(), _FILE_NUMBERS_SCHEMA
            )
        )

    next_id = {
        path: number * _LINES_PER_FILE + 1
        for path, number in (file_numbers | new_file_numbers).items()
    }
    offsets = []
    for path, _, split_id, first_index, n_lines in split_stats:
        offsets.append((split_id, next_id[path] - first_index))
        next_id[path] += n_lines
    joined_df = indexed_df.join(
        broadcast(
            create_local_df(text_df.sparkSession, offsets, "split bigint, shift bigint")
        ),
        "split",
    )
    return to_lines_table(joined_df, col("scanned") + col("shift"))
