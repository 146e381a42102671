"""Deduplicate lines shared by many documents, using an incremental index that supports inserts and deletes.

The index stores digests rather than text and never modifies documents, so deletes are exact: a line that is no longer
common, or whose keeper (the document that retains it) was deleted, is restored when the original texts are refiltered.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, conv, lit, struct, substring, when

from tripcast.llm import cuckoo
from tripcast.llm.batches import map_batches, with_arrow_columns
from tripcast.llm.columns import unique_column_name, sanitized_text
from tripcast.sources.scratch import Scratch, stored
from tripcast.sources.tables import Table
from tripcast.sources.versions import current_version, find_version, save_document

_REFERENCES_SCHEMA = "key binary, doc_id long, held int"
_COUNTS_SCHEMA = "key binary, n_docs long, keeper long"
_FILTERS_SCHEMA = "shard int, content binary"
_DEDUP_RESULT_SCHEMA = "n_lines long, n_dropped long, kept string"
_MAX_LOAD_FACTOR = 0.85
_SORTABLE_KEY_DTYPE = np.dtype(f"S{cuckoo.KEY_DTYPE.itemsize}")
_BYTES_PER_LOOKUP_ENTRY = cuckoo.KEY_DTYPE.itemsize + 8


@dataclass(frozen=True)
class LineIndex:
    """An inverted index from lines to the documents that contain them, stored in three tables under `path`.

    A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. It is stored as
    its SHA-256 truncated to 128 bits. A key is common if it has at least `min_length` code points and occurs in at
    least `min_documents` documents.

    - `references` records which documents contain each key.
    - `counts` stores each key's exact document count and its keeper: the largest id among those documents.
    - `filters` stores one cuckoo filter of the common keys per shard. Up to `broadcast_bytes` of filters are broadcast
      to the tasks that read the texts, so only lines that match a filter, or whose shard was not broadcast, are looked
      up in `counts`. If the common keys and their keepers also fit within that limit, they are broadcast too, which
      avoids shuffling the texts.

    An update scans the stored digests but no previously indexed text, and writes only the references and counts that
    change. An interrupted update can be completed by retrying the call.
    """

    spark: SparkSession
    path: str
    min_length: int = 40
    min_documents: int = 5
    buckets_per_shard: int = 2**13
    broadcast_bytes: int = 2**25

    def __post_init__(self) -> None:
        if self.min_documents < 1 or self.buckets_per_shard.bit_count() != 1:
            raise ValueError(
                "min_documents must be positive, and buckets_per_shard a power of two."
            )
        saved_settings = find_version(self.spark, f"{self.path}/settings")
        if saved_settings and saved_settings.manifest != self._settings:
            raise ValueError(
                f"The index at {self.path} was built with {saved_settings.manifest}."
            )

    def insert(self, docs: DataFrame) -> None:
        """Index the lines of `docs`. Rows with the same id count as one document, so inserts are idempotent."""
        new_refs_df = self._keys_in(docs).distinct()
        if self._references.exists():
            new_refs_df = new_refs_df.join(
                self._live_references(), ["key", "doc_id"], "left_anti"
            )
        self._update(new_refs_df.withColumn("held", lit(1)))

    def delete(self, doc_ids: DataFrame) -> None:
        """Delete the documents listed in the `doc_id` column. Their texts are not needed; unknown ids are ignored."""
        deleted_refs_df = self._live_references().join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
        self._update(deleted_refs_df.select("key", "doc_id", lit(-1).alias("held")))

    def reference_counts(self) -> DataFrame:
        """Return (key, n_docs, keeper) for every key that occurs in at least one document."""
        return self._counts.read_or_empty(_COUNTS_SCHEMA).filter("n_docs > 0")

    def drop_common_lines(self, docs: DataFrame) -> DataFrame:
        """Add `n_lines`, `n_dropped` and `kept`: the text without the common lines whose keeper is another document.

        Texts are split and rejoined on line feeds; a null or empty text is one empty line. Rows with a null id are
        never indexed and keep all their lines.
        """
        filters = self._load_filters()
        text = sanitized_text().cast("binary")
        if filters and (keeper_lookup := self._load_keepers()):
            drop_fn = partial(
                _lookup_and_drop_lines, self.min_length, filters, *keeper_lookup
            )
            return with_arrow_columns(
                docs, drop_fn, _DEDUP_RESULT_SCHEMA, text, col("doc_id").cast("long")
            )
        duplicates_df = (
            self._keys_in(docs, filters)
            .join(self._common(), "key")
            .filter("doc_id != keeper")
        )
        drop_keys_df = stored(
            duplicates_df.groupBy("doc_id").agg(collect_set("key").alias("keys")),
            "common-lines",
        )
        temp_col = unique_column_name(docs, "_drops")
        # The keys to drop grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
        build_side_df = drop_keys_df.select(struct("*").alias(temp_col)).hint(
            "shuffle_hash"
        )
        joined_df = docs.join(
            build_side_df, col("doc_id") == col(temp_col).doc_id, "left"
        )
        return with_arrow_columns(
            joined_df, _drop_lines, _DEDUP_RESULT_SCHEMA, text, col(temp_col)["keys"]
        ).drop(temp_col)

    @property
    def _settings(self) -> dict[str, int]:
        return {
            name: getattr(self, name)
            for name in ("min_length", "min_documents", "buckets_per_shard")
        }

    @property
    def _references(self) -> Table:
        return Table(
            self.spark, f"{self.path}/references", key=("key", "doc_id"), additive=True
        )

    @property
    def _counts(self) -> Table:
        return Table(self.spark, f"{self.path}/counts", key=("key",))

    @property
    def _filters(self) -> Table:
        return Table(self.spark, f"{self.path}/filters")

    def _live_references(self) -> DataFrame:
        return self._references.read_or_empty(_REFERENCES_SCHEMA).filter("held > 0")

    def _common(self) -> DataFrame:
        return self.reference_counts().filter(col("n_docs") >= self.min_documents)

    def _keys_in(
        self, docs: DataFrame, filters: cuckoo.ShardedFilters | None = None
    ) -> DataFrame:
        min_length = self.min_length
        texts = docs.filter(col("doc_id").isNotNull()).select(
            "doc_id", sanitized_text().cast("binary").alias("text")
        )
        return map_batches(
            texts,
            lambda batch: _extract_line_keys(batch, min_length, filters),
            "key binary, doc_id long",
        )

    def _update(self, changes_df: DataFrame) -> None:
        """Apply reference changes to the index. References are written last, so a retry computes the same changes."""
        if not find_version(self.spark, f"{self.path}/settings"):
            save_document(self.spark, f"{self.path}/settings", self._settings)
        with Scratch(self.spark, "lines") as scratch:
            affected_refs_df = changes_df = scratch.store(changes_df)
            if self._references.exists():
                existing_refs_df = self._live_references().join(
                    changes_df.select("key").distinct(), "key", "left_semi"
                )
                affected_refs_df = (
                    existing_refs_df.unionByName(changes_df)
                    .groupBy("key", "doc_id")
                    .agg(F.sum("held").alias("held"))
                )
            keeper_id = F.max(when(col("held") > 0, col("doc_id")))
            previous_common_df = self._common()
            n_shards = self._current_shards()
            self._counts.add(
                affected_refs_df.groupBy("key").agg(
                    F.sum("held").alias("n_docs"), keeper_id.alias("keeper")
                )
            )
            self._update_filters(previous_common_df, n_shards)
            self._references.add(changes_df)

    def _current_shards(self) -> int:
        """Return the number of shards, or 0 if the filters are missing or stale relative to the counts table."""
        if not self._filters.exists():
            return 0
        metadata = self._filters.notes()
        return (
            metadata["n_shards"]
            if metadata["counts"]
            == current_version(self.spark, self._counts.path).number
            else 0
        )

    def _update_filters(self, previous_common_df: DataFrame, n_shards: int) -> None:
        """Insert newly common keys into the filters and remove keys that are no longer common.

        Filters that are missing, stale or over the maximum load factor are rebuilt at a target load factor of 50%.
        """
        common = self._common()
        n_buckets = self.buckets_per_shard
        min_shards = common.count() / (n_buckets * cuckoo.SLOTS_PER_BUCKET)
        edits = common.select("key", lit(1).alias("change"))
        if n_shards and min_shards <= n_shards * _MAX_LOAD_FACTOR:
            signed_keys_df = edits.union(previous_common_df.select("key", lit(-1)))
            edits = (
                signed_keys_df.groupBy("key")
                .agg(F.sum("change").alias("change"))
                .filter("change != 0")
            )
            filters = self._filters.read()
        else:
            n_shards = max(1, math.ceil(2 * min_shards))
            empty_filter = lit(cuckoo.create_filter(n_buckets).tobytes())
            filters = self.spark.range(n_shards).select(
                col("id").cast("int").alias("shard"), empty_filter.alias("content")
            )
        shard = conv(F.hex(substring("key", 1, 4)), 16, 10).cast("long") % n_shards
        edits_by_shard = edits.withColumn("shard", shard.cast("int")).groupBy("shard")
        metadata = {
            "n_shards": n_shards,
            "counts": current_version(self.spark, self._counts.path).number,
        }
        self._filters.replace(
            filters.groupBy("shard")
            .cogroup(edits_by_shard)
            .applyInArrow(_apply_filter_updates, _FILTERS_SCHEMA),
            notes=metadata,
        )

    def _load_filters(self) -> cuckoo.ShardedFilters | None:
        if not (n_shards := self._current_shards()):
            return None
        max_broadcast_shards = (
            self.broadcast_bytes // cuckoo.create_filter(self.buckets_per_shard).nbytes
        )
        filters_df = self._filters.read().filter(
            (col("shard") < max_broadcast_shards) & col("content").isNotNull()
        )
        return cuckoo.ShardedFilters(dict(filters_df.collect()), n_shards)

    def _load_keepers(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the sorted common keys and their keepers, or None if they and the filters exceed `broadcast_bytes`."""
        available_bytes = (
            self.broadcast_bytes
            - self._current_shards()
            * cuckoo.create_filter(self.buckets_per_shard).nbytes
        )
        common = self._common().select("key", "keeper")
        if common.count() * _BYTES_PER_LOOKUP_ENTRY > available_bytes:
            return None
        lookup_table = common.toArrow().sort_by("key")
        return (
            np.frombuffer(
                b"".join(lookup_table["key"].to_pylist()), _SORTABLE_KEY_DTYPE
            ),
            lookup_table["keeper"].to_numpy(),
        )


def _meets_min_length(key: bytes, min_length: int) -> bool:
    return len(key) >= 4 * min_length or len(key.decode()) >= min_length


def _hash_key(key: bytes) -> bytes:
    return hashlib.sha256(key).digest()[: cuckoo.KEY_DTYPE.itemsize]


def _extract_line_keys(
    batch: pa.RecordBatch, min_length: int, filters: cuckoo.ShardedFilters | None
) -> Iterator[list]:
    keys, doc_ids = [], []
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
        for key in dict.fromkeys(map(bytes.strip, text.lower().split(b"\n"))):
            if _meets_min_length(key, min_length):
                keys.append(_hash_key(key))
                doc_ids.append(doc_id)
    key_batch = pa.record_batch(
        {"key": pa.array(keys, pa.binary()), "doc_id": pa.array(doc_ids, pa.int64())}
    )
    yield (
        key_batch.filter(
            filters.may_hold(np.frombuffer(b"".join(keys), cuckoo.KEY_DTYPE))
        )
        if filters
        else key_batch
    ).columns


def _apply_filter_updates(shard: pa.Table, edits: pa.Table) -> pa.Table:
    """Apply a shard's edits to its filter. On overflow the filter becomes null, so lookups fall back to `counts`."""
    if content := shard["content"][0].as_py():
        table = cuckoo.deserialize_filter(content)
        is_insert = edits["change"].to_numpy() > 0
        keys = np.frombuffer(b"".join(edits["key"].to_pylist()), cuckoo.KEY_DTYPE)
        cuckoo.remove_keys(table, keys[~is_insert])
        content = (
            table.tobytes() if cuckoo.insert_keys(table, keys[is_insert]) else None
        )
    return pa.table(
        {"shard": shard["shard"], "content": pa.array([content], pa.binary())}
    )


def _drop_lines(texts: pa.Array, dropped_keys: pa.Array) -> list:
    n_lines, n_dropped, deduped_texts = [], [], []
    for text, keys in zip(texts.to_pylist(), dropped_keys.to_pylist()):
        lines, keys_to_drop = text.split(b"\n"), set(keys or ())
        retained_lines = (
            [
                line
                for line in lines
                if _hash_key(line.strip().lower()) not in keys_to_drop
            ]
            if keys_to_drop
            else lines
        )
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(retained_lines))
        deduped_texts.append(b"\n".join(retained_lines))
    return [n_lines, n_dropped, deduped_texts]


def _lookup_and_drop_lines(
    min_length: int,
    filters: cuckoo.ShardedFilters,
    common: np.ndarray,
    keepers: np.ndarray,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> list:
    """Like `_drop_lines`, but find the lines to drop by binary-searching the sorted `common` keys for filter hits."""
    output_texts = texts.to_pylist()
    ids = doc_ids.to_pylist()
    line_positions = []
    digests = []
    for row, text in enumerate(output_texts):
        if ids[row] is not None:
            for line_idx, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                if _meets_min_length(key, min_length):
                    line_positions.append((row, line_idx))
                    digests.append(_hash_key(key))
    keys = np.frombuffer(b"".join(digests), cuckoo.KEY_DTYPE)
    candidates = np.flatnonzero(filters.may_hold(keys))
    bounds = (
        common.searchsorted(keys.view(_SORTABLE_KEY_DTYPE)[candidates], side).tolist()
        for side in ("left", "right")
    )
    n_lines = [text.count(b"\n") + 1 for text in output_texts]
    dropped_lines = [set() for _ in output_texts]
    for candidate, start, end in zip(candidates.tolist(), *bounds):
        row, line_idx = line_positions[candidate]
        if start < end and keepers[start] != ids[row]:
            dropped_lines[row].add(line_idx)
    for row, line_indices in enumerate(dropped_lines):
        if line_indices:
            output_texts[row] = b"\n".join(
                line
                for line_idx, line in enumerate(output_texts[row].split(b"\n"))
                if line_idx not in line_indices
            )
    return [n_lines, list(map(len, dropped_lines)), output_texts]
