"""Jobs that ingest raw CSV files, which may contain malformed lines, into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import StructType

from tripcast.functions.csv_fields import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    null_if_missing,
)
from tripcast.functions.values import array_literal
from tripcast.schemas import ACCEPTED, REJECTED, SESSIONS, SKIPPED, TRAIN_USERS
from tripcast.session import new_scratch_path
from tripcast.sources.csv_lines import lines_table, parse_lines, read_lines, with_fields
from tripcast.sources.inputs import Source
from tripcast.sources.tables import Table
from tripcast.sources.versions import publish_report


def load_lines(lines: DataFrame, schema: StructType, output: str) -> DataFrame:
    """Parse CSV lines into `<output>/lines`, replacing existing lines from the same files, and return the table.

    The stored lines of these files are then counted by outcome and reconciled against the input line count.
    """
    spark = lines.sparkSession
    table = lines_table(spark, f"{output}/lines", replace_files=True)
    table.add(parse_lines(lines, schema))
    stored = table.read()

    outcomes = (ACCEPTED, REJECTED, SKIPPED)
    expected = lines.groupBy("file_name").agg(count("*").alias("lines"))
    actual = stored.groupBy("file_name").agg(
        *(count_if(col("outcome") == name).alias(name) for name in outcomes)
    )
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("lines", *outcomes)
    )
    counts = expected.join(actual, "file_name", "left").agg(*totals).first().asDict()
    summary = "{lines} lines: {accepted} accepted, {rejected} rejected, {skipped} skipped".format(
        **counts
    )
    if counts["lines"] != sum(counts[name] for name in outcomes):
        raise RuntimeError(f"The stored lines do not add up to the input. {summary}.")
    publish_report(spark, f"{output}/report", summary, **counts)
    return stored


def csv_scan_users(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load labelled and unlabelled user files into one typed table, quarantining malformed lines.

    Returns each non-empty, non-header line with its status and, if the status is 'ok', its parsed values.
    """
    return _scan(
        spark,
        source,
        "user_csv_lines",
        TRAIN_USERS,
        output or new_scratch_path(spark, "users"),
    )


def csv_scan_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the activity log files into a typed table, quarantining malformed lines.

    Returns each non-empty, non-header line with its status and, if the status is 'ok', its parsed values.
    """
    return _scan(
        spark,
        source,
        "session_csv_lines",
        SESSIONS,
        output or new_scratch_path(spark, "sessions"),
    )


def csv_infer_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each user file's column types from all of its lines, to detect schema mismatches before a union.

    As in pandas, one missing value turns an integer column into 'double', and any text makes it 'string'.
    """
    parsed = with_fields(read_lines(spark, source, "user_csv_lines"), TRAIN_USERS)
    padded = concat("fields", array_repeat(lit(""), len(TRAIN_USERS) - size("fields")))
    cells = parsed.select(
        "file_name",
        posexplode(when(col("flaw").isNull(), padded)).alias("index", "text"),
    )
    text = null_if_missing(col("text"))
    value_type = (
        when(text.isNull(), "missing")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(text.rlike(NUMBER_PATTERN), "decimal")
        .otherwise("text")
    )
    value_types = ("missing", "integer", "decimal", "text")
    counts = (
        cells.withColumn("form", value_type)
        .groupBy("file_name", "index")
        .agg(
            *(count_if(col("form") == name).alias(f"n_{name}") for name in value_types)
        )
    )
    all_integers = col("n_missing") + col("n_decimal") == 0
    return counts.select(
        "file_name",
        array_literal(TRAIN_USERS.names, "string")[col("index")].alias("column_name"),
        when(col("n_text") > 0, "string")
        .when(all_integers, "bigint")
        .otherwise("double")
        .alias("inferred_type"),
        *(f"n_{name}" for name in value_types),
    )


def _scan(
    spark: SparkSession,
    source: Source,
    table_name: str,
    schema: StructType,
    output: str,
) -> DataFrame:
    stored = load_lines(
        read_lines(spark, source, table_name, Table(spark, f"{output}/files")),
        schema,
        output,
    )
    return stored.where(col("outcome") != SKIPPED).select(
        "line_id", "status", *schema.names
    )
