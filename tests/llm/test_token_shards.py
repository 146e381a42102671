"""Tests for the keyed Feistel permutation and for round-tripping the token stream through shards."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    in_small_pieces,
    generate_text,
    with_conflicting_columns,
)
from tripcast.llm.feistel import FeistelPermutation
from tripcast.llm.pieces.model import load_piece_model
from tripcast.llm.token_shards import read_layout, read_sequences, write_token_shards

ROWS = [
    (None, "no id"),
    *[(-1, "twice")] * 2,
    *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 7 * n) for n in range(20))]),
]
SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 20}


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark)


@pytest.fixture(scope="module")
def written(spark, model, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("shards") / "epoch 0")
    index_df = write_token_shards(
        with_conflicting_columns(documents(spark, ROWS), "tie", "slot"),
        model,
        shard_dir,
        waves=2,
        **SHARD_OPTIONS,
    )
    return shard_dir, index_df.orderBy("slot").collect()


@given(st.integers(0, 3_000), st.text(max_size=5))
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)

    slots = permutation.forward(range(size))

    assert sorted(slots) == list(permutation.backward(slots)) == list(range(size))


def test_permutation_is_uncorrelated_depends_on_key_and_supports_large_sizes():
    slots_a, slots_b = (
        FeistelPermutation(5_000, key).forward(range(5_000)) for key in "ab"
    )
    large_permutation = FeistelPermutation(10**15, "a")

    assert (
        np.abs(
            np.corrcoef([slots_a[1:], slots_a[:-1], slots_b[1:], np.arange(4_999)])
            - np.eye(4)
        ).max()
        < 0.06
    )
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**15 - 1]))
    ) == [0, 10**15 - 1]
    with pytest.raises(ValueError, match="Only the numbers"):
        large_permutation.forward([-1])


def test_inverting_permutation_restores_tokens_in_doc_id_order(model, written):
    shard_dir, index_rows = written
    layout = read_layout(shard_dir)
    sequences = np.array(list(read_sequences(shard_dir)))

    stream = sequences[
        FeistelPermutation(layout.n_sequences, layout.key).forward(
            range(layout.n_sequences)
        )
    ].ravel()

    encoded = model.encode(pa.array([text or "" for _, text in ROWS])).to_pylist()
    doc_tokens = [
        (doc_id, token)
        for (doc_id, _), ids in zip(ROWS, encoded)
        for token in [*ids, model.end_id]
    ]
    assert stream.tolist() == [token for _, token in doc_tokens] + [model.end_id] * (
        -len(doc_tokens) % 64
    )
    for row in index_rows:
        sequence_tokens = doc_tokens[row.sequence * 64 :][:64]
        assert (row.n_tokens, set(row.doc_ids)) == (
            len(sequence_tokens),
            {doc_id for doc_id, _ in sequence_tokens},
        )


def test_slots_have_fixed_stride_and_reads_resume_from_any_slot(written):
    shard_dir, index_rows = written
    shards = [path.read_bytes() for path in sorted(Path(shard_dir).glob("shard-*"))]

    assert len(shards) > 2 and {len(content) for content in shards[:-1]} == {
        20 * 64 * 2
    }
    for slot, row in enumerate(index_rows):
        assert (row.slot, row.shard, row.byte_offset) == (
            slot,
            slot // 20,
            slot % 20 * 128,
        )
        assert (
            hashlib.sha256(shards[row.shard][row.byte_offset :][:128]).hexdigest()
            == row.sha256
        )
    for start in (19, 20, 33, len(index_rows)):
        assert (
            b"".join(map(bytes, read_sequences(shard_dir, start)))
            == b"".join(shards)[start * 128 :]
        )


def test_output_is_independent_of_partitions_batches_and_waves(
    spark, model, written, output
):
    with in_small_pieces(spark, 3):
        index_df = write_token_shards(
            documents(spark, ROWS[::-1]), model, output, waves=1, **SHARD_OPTIONS
        )

    assert index_df.orderBy("slot").collect() == written[1]


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, model, output
):
    assert write_token_shards(documents(spark, []), model, output).isEmpty()
    assert list(read_sequences(output)) == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ROWS), model, output)
