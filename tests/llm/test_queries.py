"""End-to-end tests for the queries and the pipeline on a sample corpus."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, sample_data_dir
from tripcast.llm import queries, statements
from tripcast.llm.__main__ import main
from tripcast.llm.corpus import QUALITY_HOLD_OUT, read_training_labels
from tripcast.llm.pieces.model import DEFAULT_MODEL


def table(name: str, scale: str = "sf0.001") -> pd.DataFrame:
    return pd.read_parquet(Path(sample_data_dir(scale), f"{name}.parquet"))


def load_texts(name: str) -> list[tuple]:
    return list(table(name).iloc[:, :2].itertuples(index=False, name=None))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def token_digests(docs: list[tuple]) -> list[tuple]:
    tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    encoded = ((doc_id, tokenizer.encode(text or "")) for doc_id, text in docs)
    return [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


REFERENCE_IMPLEMENTATIONS = {
    "simhash_groups": lambda docs: [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force.simhash_groups(docs)
    ],
    "contamination": lambda docs: [
        (*counts, len(item_ids), sha256(",".join(item_ids)), contaminated)
        for *counts, item_ids, contaminated in brute_force.contamination(
            docs, load_texts("benchmark")
        )
    ],
    "line_dedup": lambda docs: [
        (*counts, sha256(deduped)) for *counts, deduped in brute_force.line_dedup(docs)
    ],
    "substring_dedup": lambda docs: [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for (doc_id, spans, deduped), (_, text) in zip(
            brute_force.substring_dedup(docs), docs
        )
    ],
    "piece_round_trip": token_digests,
    "quality_rules": lambda docs: [
        (doc_id, *brute_force.compute_text_counts(text)) for doc_id, text in docs
    ],
}


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_exact_query_matches_brute_force(spark, query):
    expected = REFERENCE_IMPLEMENTATIONS[query](sorted(load_texts("documents")))

    actual = to_sorted_rows(getattr(queries, query)(spark, sample_data_dir("sf0.001")))

    assert [row[: len(expected[0])] for row in actual] == expected


@pytest.mark.parametrize("query", ["contamination", "line_dedup"])
def test_cli_query_matches_reference_sql(spark, output, query):
    sql = getattr(statements, query.upper())

    main([query, sample_data_dir("sf0.001"), "--result", output])

    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, table(name))
        assert_same_rows(spark.read.parquet(output), conn.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    ("query", "hold_out", "predicted", "truth", "accuracy"),
    [
        (queries.toxicity, (5, 0), "predicted", "toxic", 0.95),
        (queries.quality_scores, (3, 1), "predicted", "quality", 0.98),
        (queries.language_id, (3, 1), "lang_pred", "lang", 0.98),
    ],
)
def test_model_meets_accuracy_threshold_on_held_out_documents(
    spark, query, hold_out, predicted, truth, accuracy
):
    ground_truth = table("documents", "sf0.01").merge(table("labels", "sf0.01"), "left")

    scored = (
        query(spark, sample_data_dir("sf0.01"))
        .toPandas()
        .merge(ground_truth, on="doc_id")
    )

    assert len(scored) == len(ground_truth) and scored.score.between(0, 1).all()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % hold_out[0] == hold_out[1]
        for doc_id in scored.doc_id
    ]
    test_set = scored[scored.held_out].dropna(subset=truth)
    assert (test_set[predicted] == test_set[truth]).mean() >= accuracy


def test_held_out_labels_do_not_leak_into_training(spark):
    training_labels_df = read_training_labels(
        spark, sample_data_dir("sf0.001"), "quality", QUALITY_HOLD_OUT
    )

    training_ids = {row.doc_id for row in training_labels_df.collect()}
    assert training_ids == {
        doc_id
        for doc_id in table("labels").doc_id
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    }


def test_shard_token_count_includes_all_tokens_and_eos_ids(spark):
    index = queries.token_shards(spark, sample_data_dir("sf0.001")).toPandas()

    assert index.n_tokens.sum() == sum(
        n_tokens + 1 for _, n_tokens, *_ in token_digests(load_texts("documents"))
    )


def test_each_stage_consumes_previous_stage_output(spark):
    sf_dir = sample_data_dir("sf0.001")
    quality_ids = {
        row.doc_id
        for row in queries.quality_scores(spark, sf_dir)
        .where("predicted = 1")
        .collect()
    }
    docs = [
        (doc_id, text)
        for doc_id, *_, text in brute_force.line_dedup(
            [doc for doc in load_texts("documents") if doc[0] in quality_ids]
        )
    ]
    deduped = [
        doc
        for doc, (doc_id, _, component_id) in zip(
            docs, brute_force.simhash_groups(docs)
        )
        if doc_id == component_id
    ]
    hits = {
        doc_id: n_hit
        for doc_id, _, n_hit, _, contaminated in brute_force.contamination(
            deduped, load_texts("benchmark")
        )
        if not contaminated
    }

    actual = to_sorted_rows(corpus_pipeline.run(spark, sf_dir).drop("ids"))

    assert len(load_texts("documents")) > len(docs) > len(deduped) > len(hits)
    full_text_digests = sorted(
        token_digests([doc for doc in deduped if doc[0] in hits])
    )
    is_unchanged = [
        (row[0], row == digests)
        for row, digests in zip(actual, full_text_digests, strict=True)
    ]
    assert is_unchanged == sorted((doc_id, not hits[doc_id]) for doc_id in hits)


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_stage_handles_edge_cases_and_empty_input_and_preserves_extra_columns(
    spark, stage
):
    footer = generate_text("footer", 12)
    passage = max((text for _, text in load_texts("benchmark")), key=len)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(n, 60)}\n{footer}" for n in range(5)),
        passage,
        f"{generate_text(0, 20_000)} {passage}",
    ]
    id_text_pairs = [*enumerate(texts, -50), (None, "no id"), *[(-1, "twice")] * 2]
    rows = [(doc_id, text, len(text or "")) for doc_id, text in id_text_pairs]
    extra_columns = ("kept", "score", "cleaned", "original", "ids")
    docs = with_conflicting_columns(
        documents(spark, rows, "n_chars long"), *extra_columns
    )
    _, run_stage = corpus_pipeline.STAGES[stage]

    result_df = run_stage(spark, docs, sample_data_dir("sf0.001"))

    assert run_stage(spark, docs.limit(0), sample_data_dir("sf0.001")).count() == 0
    if run_stage is corpus_pipeline.encode_pieces:
        assert collect_sorted_rows(result_df, *result_df.columns[:4]) == sort_by_id(
            token_digests([row[:2] for row in rows])
        )
        return
    actual = collect_sorted_rows(result_df, "doc_id", "text", "n_chars", *extra_columns)
    assert result_df.dtypes == docs.dtypes and all(
        row[2:] == (len(row[1] or ""), *["mine"] * 5) for row in actual
    )
    n_changed = sum(row[:3] not in rows for row in actual)
    assert (len(rows) - len(actual), n_changed) == [(0, 0), (0, 4), (3, 0), (1, 1)][
        stage
    ]
