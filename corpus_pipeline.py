"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and tokenization.

Every stage takes the Spark session, the previous stage's output and the corpus directory. All but the last
preserve the input columns and update `n_chars` wherever the text was modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tripcast.llm.columns import sanitized_text
from tripcast.llm.corpus import (
    QUALITY_HOLD_OUT,
    read_corpus_table,
    read_training_labels,
)
from tripcast.llm.decontamination import find_contamination
from tripcast.llm.line_dedup import LineIndex
from tripcast.llm.pieces.model import load_piece_model
from tripcast.llm.quality_classifier import fit_rule_ensemble
from tripcast.llm.queries import token_digests
from tripcast.llm.simhash import drop_near_duplicates
from tripcast.llm.tokenization import round_trip
from tripcast.session import new_scratch_path
from tripcast.sources.scratch import Scratch, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text counts as empty; without labels, all rows are kept."""
    model = fit_rule_ensemble(
        docs, read_training_labels(spark, sf_dir, "quality", QUALITY_HOLD_OUT)
    )
    return docs.filter(model.probability(sanitized_text()) >= 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents from all but one of them. No rows are dropped, and null text stays null."""
    index = LineIndex(spark, new_scratch_path(spark, "lines"))
    index.insert(docs)
    return _unpack_with_updated_text(
        index.drop_common_lines(_pack_rows(docs)), col("n_dropped") > 0, col("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Texts without a match are unchanged."""
    scanned_df = find_contamination(
        _pack_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_with_updated_text(
        scanned_df.filter(~col("contaminated")), col("n_hit") > 0, col("cleaned")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count, and digests of the ids and decoded text. Null text has no tokens."""
    return round_trip(docs.select("doc_id", "text"), load_piece_model(spark)).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with Scratch(spark, "pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), final_name)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack the original columns into a struct so that columns added by an operator cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("original")
    )


def _unpack_with_updated_text(
    packed_df: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Restore the original columns of packed rows, updating `text` and `n_chars` where `is_changed` is true."""
    columns = {
        name: col("original")[name]
        for name in packed_df.schema["original"].dataType.names
    }
    columns["text"] = when(is_changed, new_text).otherwise(col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length(new_text)).otherwise(
            columns["n_chars"]
        )
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))
