"""Write a corpus as binary token shards, pre-shuffled into training order.

Tokenized documents, each followed by the end-of-sequence (EOS) id, are concatenated in `doc_id` order and split into
fixed-length sequences. A keyed permutation assigns each sequence a slot (its position in training order), and each
shard stores a range of slots as headerless little-endian integers. A trainer reads the shards sequentially and needs
only a slot number to resume. The same documents and key produce identical bytes regardless of input partitioning.
"""

import hashlib
import itertools
import json
import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tripcast.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    map_partitions,
    lengths_to_offsets,
)
from tripcast.llm.columns import sanitized_text
from tripcast.llm.feistel import FeistelPermutation
from tripcast.llm.pieces.model import PieceModel
from tripcast.operators.small import create_local_df
from tripcast.sources import files
from tripcast.sources.scratch import Scratch

_MANIFEST_FILE = "manifest.json"
_TOKENS_SCHEMA = "part int, first long, n_tokens int, doc_id long, tokens binary"
_FRAGMENTS_SCHEMA = "slot long, first long, doc_id long, tokens binary"
_INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens int, doc_ids array<long>, sha256 string"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences (slots). The last sequence in the token stream is padded with the EOS id."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * self.token_bytes


def write_token_shards(
    docs: DataFrame,
    model: PieceModel,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 4,
) -> DataFrame:
    """Write the shards, the index and finally a manifest to `folder`, which must not exist, and return the index.

    The index has one row per slot: the sequence number in the token stream, its shard and byte offset, its unpadded
    token count, its document ids and the SHA-256 of its bytes. Shards are written in up to `waves` passes, so only a
    fraction of the tokens is shuffled at a time.

    Null or empty text contributes only the EOS id. Every row is written, including duplicates. Null ids sort first,
    and rows that share an id are ordered by a hash of their text. Empty input produces no shards.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard, waves) < 1 or model.end_id < 0:
        raise ValueError(
            "The sizes must be positive, and the model must have an end id."
        )
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    folder = files.qualify_path(spark, folder)
    dtype = "<u2" if model.n_ids <= 2**16 else "<u4"
    with Scratch(spark, "tokens") as scratch:
        tokens = scratch.store(_tokenize_in_order(docs, model, dtype))
        # A prefix sum of per-partition token counts converts partition-local offsets to global stream offsets.
        token_counts = dict(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())
        partition_offsets = lengths_to_offsets(
            [
                token_counts.get(partition_id, 0)
                for partition_id in range(max(token_counts, default=-1) + 1)
            ]
        )
        layout = ShardLayout(
            int(partition_offsets[-1]),
            sequence_length,
            sequences_per_shard,
            dtype,
            model.end_id,
            key,
        )
        index, shards_per_wave = create_local_df(spark, [], _INDEX_SCHEMA), max(
            1, math.ceil(layout.n_shards / waves)
        )
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.n_shards)
            )
            index = index.union(
                scratch.store(
                    _write_shard_range(
                        tokens, partition_offsets, layout, shards, folder
                    )
                )
            )
        index.write.parquet(f"{folder}/index")
    files.write_bytes(
        spark,
        f"{folder}/{_MANIFEST_FILE}",
        json.dumps(asdict(layout), indent=1).encode(),
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_layout(folder: str) -> ShardLayout:
    """Read the layout from the manifest of a completed shard folder, given as an absolute path or URI."""
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{path}/{_MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `start_slot`. Does not require a Spark session."""
    layout, (filesystem, path) = read_layout(folder), _resolve_filesystem(folder)
    for shard, slots in itertools.groupby(
        range(start_slot, layout.n_sequences),
        lambda slot: slot // layout.sequences_per_shard,
    ):
        with filesystem.open_input_file(_shard_path(path, shard)) as shard_file:
            shard_file.seek(
                max(0, start_slot - shard * layout.sequences_per_shard) * layout.stride
            )
            for _ in slots:
                yield np.frombuffer(shard_file.read(layout.stride), layout.dtype)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", folder))
    )


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shard-{shard:08d}.bin"


def _tokenize_in_order(docs: DataFrame, model: PieceModel, dtype: str) -> DataFrame:
    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in batches:
            ids = model.encode(batch["text"])
            stream = np.insert(
                ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:], model.end_id
            ).astype(dtype)
            offsets = lengths_to_offsets(ids.value_lengths().to_numpy() + 1)
            packed_tokens = to_binary_array(
                stream.view(np.uint8), offsets * stream.itemsize
            )
            yield [
                np.full(batch.num_rows, partition_id),
                batch_offset + offsets[:-1],
                np.diff(offsets),
                batch["doc_id"],
                packed_tokens,
            ]
            batch_offset += len(stream)

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    texts = texts.withColumn("tie", xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    return map_partitions(sorted_texts, tokenize_partition, _TOKENS_SCHEMA)


def _write_shard_range(
    tokens: DataFrame,
    partition_offsets: np.ndarray,
    layout: ShardLayout,
    shards: range,
    folder: str,
) -> DataFrame:
    """Write a range of shards, one per task, and return their index rows."""
    fragments = map_batches(
        tokens,
        lambda batch: _split_into_fragments(batch, partition_offsets, layout, shards),
        _FRAGMENTS_SCHEMA,
    )
    partition_id = (expr(f"slot div {layout.sequences_per_shard}") - shards.start).cast(
        "int"
    )
    sorted_fragments = fragments.repartitionById(
        len(shards), partition_id
    ).sortWithinPartitions("slot", "first")
    return map_partitions(
        sorted_fragments,
        lambda batches: _write_shards(batches, layout, folder),
        _INDEX_SCHEMA,
    )


def _split_into_fragments(
    batch: pa.RecordBatch,
    partition_offsets: np.ndarray,
    layout: ShardLayout,
    shards: range,
) -> Iterator[list]:
    """Split documents at sequence boundaries and yield the fragments whose slots fall within `shards`."""
    data, offsets = flatten_bytes(batch["tokens"])
    doc_starts = partition_offsets[batch["part"].to_numpy()] + batch["first"].to_numpy()
    first_sequence_ids = doc_starts // layout.sequence_length
    fragment_counts = (
        (doc_starts + batch["n_tokens"].to_numpy() - 1) // layout.sequence_length
        - first_sequence_ids
        + 1
    )
    row_idx = np.repeat(np.arange(batch.num_rows), fragment_counts)
    sequence_ids = (
        first_sequence_ids[row_idx]
        + np.arange(len(row_idx))
        - lengths_to_offsets(fragment_counts)[row_idx]
    )
    fragment_starts = np.maximum(
        sequence_ids * layout.sequence_length, doc_starts[row_idx]
    )
    fragments = to_binary_array(
        data,
        np.append(
            offsets[row_idx]
            + (fragment_starts - doc_starts[row_idx]) * layout.token_bytes,
            len(data),
        ),
    )
    slots = FeistelPermutation(layout.n_sequences, layout.key).forward(sequence_ids)
    shard_ids = slots // layout.sequences_per_shard
    selected = np.flatnonzero((shard_ids >= shards.start) & (shard_ids < shards.stop))
    yield [
        slots[selected],
        fragment_starts[selected],
        batch["doc_id"].take(row_idx[selected]),
        fragments.take(selected),
    ]


def _write_shards(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, folder: str
) -> Iterator[list]:
    """Write each shard to a per-attempt temporary file and then rename it, so task retries are idempotent."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    fragments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_fragments in itertools.groupby(
        fragments, lambda row: row[0] // layout.sequences_per_shard
    ):
        temp_path = f"{path}/_draft-{TaskContext.get().taskAttemptId()}-{shard}"
        index_rows = []
        with filesystem.open_output_stream(temp_path, buffer_size=2**20) as out:
            for slot, slot_fragments in itertools.groupby(
                shard_fragments, lambda row: row[0]
            ):
                _, fragment_starts, doc_ids, chunks = zip(*slot_fragments)
                tokens = b"".join(chunks)
                padded_tokens = tokens + padding[len(tokens) :]
                location = (
                    slot,
                    fragment_starts[0] // layout.sequence_length,
                    shard,
                    out.tell(),
                )
                index_rows.append(
                    (
                        *location,
                        len(tokens) // layout.token_bytes,
                        doc_ids,
                        hashlib.sha256(padded_tokens).hexdigest(),
                    )
                )
                out.write(padded_tokens)
        filesystem.move(temp_path, _shard_path(path, shard))
        yield list(zip(*index_rows))
