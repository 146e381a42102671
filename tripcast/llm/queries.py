"""Queries that run each operator on all documents in a corpus folder, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    try_element_at,
)

from tripcast.llm.corpus import (
    LANGUAGE_HOLD_OUT,
    QUALITY_HOLD_OUT,
    TOXICITY_HOLD_OUT,
    HoldOut,
    read_corpus_table,
    read_training_labels,
)
from tripcast.llm.decontamination import find_contamination
from tripcast.llm.language_id import fit_language_model
from tripcast.llm.line_dedup import LineIndex
from tripcast.llm.pieces.model import load_piece_model
from tripcast.llm.quality_classifier import fit_rule_ensemble
from tripcast.llm.quality_rules import apply_quality_rules, fit_references
from tripcast.llm.simhash import near_duplicate_groups
from tripcast.llm.substring_dedup import remove_repeated_substrings
from tripcast.llm.token_shards import write_token_shards
from tripcast.llm.tokenization import round_trip
from tripcast.llm.toxicity import fit_toxicity_model
from tripcast.session import new_scratch_path


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_toxicity_model(
        docs, read_training_labels(spark, folder, "toxic", TOXICITY_HOLD_OUT)
    )
    return _select_predictions(model.score(docs), TOXICITY_HOLD_OUT)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = LANGUAGE_HOLD_OUT.contains()
    model = fit_language_model(docs.filter(~is_held_out))
    return model.predict(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_shards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write all documents to `output` as shuffled token shards, and return the index with one row per slot."""
    docs = read_corpus_table(spark, folder, "documents")
    return write_token_shards(
        docs,
        load_piece_model(spark, model_path),
        output or new_scratch_path(spark, "shards"),
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, and a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, table_name)
        for table_name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def line_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each document's dropped line count and a digest of the remaining text. Stores the index at `output`."""
    docs = read_corpus_table(spark, folder, "documents")
    index = LineIndex(spark, output or new_scratch_path(spark, "lines"))
    index.insert(docs)
    kept_digest = sha2("kept", 256).alias("kept_sha256")
    return index.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", kept_digest
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 100 bytes or more, and return each document's removed byte count and remaining text digest."""
    return remove_repeated_substrings(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        (octet_length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the source bytes spanned."""
    encoded = round_trip(
        read_corpus_table(spark, folder, "documents"),
        load_piece_model(spark, model_path),
    )
    bytes_spanned = coalesce(try_element_at("ends", lit(-1)) - get("starts", 0), lit(0))
    return encoded.select(
        "doc_id", *token_digests(), bytes_spanned.cast("long").alias("n_bytes_spanned")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, its distances from its language's histograms, and whether it passes the rules."""
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "lang", "text"
    )
    return apply_quality_rules(docs, fit_references(docs)).drop("lang", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out of training."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_rule_ensemble(
        docs, read_training_labels(spark, folder, "quality", QUALITY_HOLD_OUT)
    )
    return _select_predictions(model.score(docs), QUALITY_HOLD_OUT)


def token_digests() -> list[Column]:
    """Return columns for `n_tokens` and the SHA-256 digests of the comma-joined decimal `ids` and `decoded` text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _select_predictions(scored_df: DataFrame, hold_out: HoldOut) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        hold_out.contains().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
