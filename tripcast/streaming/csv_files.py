"""Streaming ingestion of session activity CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tripcast.functions.values import fill_zero
from tripcast.schemas import ACCEPTED, REJECTED, SESSIONS, SKIPPED
from tripcast.session import new_scratch_path
from tripcast.sources.csv_lines import to_lines_table, lines_table, parse_lines
from tripcast.sources.inputs import Source, is_csv, resolve_table_path
from tripcast.sources.tables import Table
from tripcast.streaming.runtime import (
    file_stream_reader,
    open_stream,
    run_for_each_batch,
)


def stream_session_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Ingest new activity files into `<output>/lines` and return per-file load statistics from the ledger.

    `session_csv_lines` may be a CSV glob pattern, such as `landing/*.csv`, or a table of raw CSV lines.
    Accepted and quarantined rows are stored as in the batch loader. Each file is loaded exactly once.
    """
    output = output or new_scratch_path(spark, "session-files")
    input_path = resolve_table_path(spark, source, "session_csv_lines")
    if is_csv(input_path):
        raw_lines = to_lines_table(
            file_stream_reader(spark, files_per_batch).text(input_path)
        )
    else:
        raw_lines = open_stream(spark, source, "session_csv_lines", output)
    parsed_lines = parse_lines(raw_lines, SESSIONS)
    lines = lines_table(spark, f"{output}/lines", replace_files=False)
    ledger = Table(spark, f"{output}/ledger")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        lines.add(batch_df, batch_id)
        ledger.add(_count_lines_by_file(batch_df), batch_id)
        batch_df.unpersist()

    run_for_each_batch(parsed_lines, output, write_batch)
    ledger_df = ledger.read_or_empty(_count_lines_by_file(parsed_lines).schema.toDDL())
    return ledger_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in ledger_df.columns[1:])
    )


def _count_lines_by_file(parsed_lines: DataFrame) -> DataFrame:
    outcome = col("outcome")
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(outcome == SKIPPED).alias("n_skipped"),
        count_if(outcome == REJECTED).alias("n_rejected"),
        count_if(outcome == ACCEPTED).alias("n_loaded"),
        F.sum(fill_zero("secs_elapsed")).alias("total_secs"),
    )
