"""Versioned Parquet tables with atomic overwrite, append and upsert."""

import bisect
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from tripcast.functions.values import present, null_safe_join_condition
from tripcast.operators.small import collect_if_small, create_local_df
from tripcast.sources import files
from tripcast.sources.versions import (
    VERSION,
    current_version,
    find_version,
    publishing,
    read_manifest,
    version_path,
    list_versions,
    versions_root,
)

MAX_LAYERS = 12
MAX_BROADCAST_BYTES = 8 * 2**20
ADDED_ROWS_PER_TASK = 500_000

_NO_PROGRESS = {"batches": [], "last_number": -1, "notes": {}}


@dataclass(frozen=True)
class Table:
    """A merge-on-read table: a base layer from the last overwrite, plus delta layers for the batches added since.

    An append or upsert writes only its own rows as a new layer, so its cost scales with the batch rather than
    the table. With a `key`, all rows for a key come from the latest layer that contains it, unless the table
    is `additive`, in which case the non-key columns are summed across layers. A `clustered` table sorts its
    large layers by the first key column, which enables file skipping in `read_matching`.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    additive: bool = False
    clustered: bool = False

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return find_version(self.spark, self.path) is not None

    def batches(self) -> list[str]:
        """Return the string IDs of the committed batches."""
        return self._manifest()["batches"]

    def last_number(self) -> int:
        """Return the last committed numeric batch ID, or -1 if there is none."""
        return self._manifest()["last_number"]

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata recorded by the last overwrite."""
        return current_version(self.spark, self.path).manifest["notes"]

    def folders(self) -> list[str]:
        """Return each layer's directory. After an overwrite there is only one, which any Parquet reader can open."""
        layers = current_version(self.spark, self.path).manifest["layers"]
        return [version_path(self.path, layer[VERSION]) for layer in layers]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read_layers(current_version(self.spark, self.path).manifest)

    def read_increments(self) -> DataFrame:
        """Read an additive table's layers without aggregating. Returns the same keys as `read`, without a shuffle."""
        manifest = current_version(self.spark, self.path).manifest
        return self._read_layers(manifest | {"key": [], "additive": False})

    def read_lookup(self) -> DataFrame:
        """Read the current snapshot as a lookup table, with a broadcast hint if it is small enough.

        Otherwise the join shuffles both sides directly from storage, which lets Spark split skewed partitions.
        """
        total_bytes = sum(
            layer["bytes"]
            for layer in current_version(self.spark, self.path).manifest["layers"]
        )
        return (
            broadcast(self.read())
            if total_bytes <= MAX_BROADCAST_BYTES
            else self.read()
        )

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the current rows whose key appears in `rows` (a semi join).

        A small key set is broadcast to avoid shuffling the table, and files that cannot contain a match are skipped.
        """
        key_cols = list(self.key)
        keys_df = rows.select(*key_cols).filter(present(*key_cols)).distinct()
        if (local_keys := collect_if_small(keys_df)) is None:
            return self.read().join(keys_df, key_cols, "left_semi")
        manifest = current_version(self.spark, self.path).manifest
        key_values = sorted(local_keys[0].to_pylist())
        paths = [
            path
            for layer in manifest["layers"]
            for path in self._paths_holding(layer, key_values)
        ]
        broadcast_keys_df = broadcast(
            self.spark.createDataFrame(local_keys, keys_df.schema)
        )
        return self._read_layers(manifest, paths=paths).join(
            broadcast_keys_df, key_cols, "left_semi"
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with `schema` if the table does not exist."""
        return self.read() if self.exists() else create_local_df(self.spark, [], schema)

    def replace(
        self, rows: DataFrame, batch_id: str | None = None, notes: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        progress = _NO_PROGRESS | {
            "batches": [batch_id] if batch_id else [],
            "notes": notes or {},
        }
        return self._read_layers(self._write(rows, [], progress, sort=self.clustered))

    def replace_once(
        self, batch_id: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Overwrite the table with `build_df()` unless `batch_id` is already committed, and return the snapshot."""
        return (
            self.read()
            if batch_id in self.batches()
            else self.replace(build_df(), batch_id)
        )

    def add(
        self,
        rows: DataFrame,
        batch_id: str | int | None = None,
        clearing: DataFrame | None = None,
    ) -> None:
        """Append `rows`, or upsert them if the table has a key. Existing rows for keys in `clearing` are deleted too.

        Passing a `batch_id` makes the write idempotent. Numeric IDs must increase, so only the last one is stored.
        """
        previous_manifest = self._manifest()
        progress = {name: previous_manifest[name] for name in _NO_PROGRESS}
        if batch_id in previous_manifest["batches"] or (
            isinstance(batch_id, int) and batch_id <= previous_manifest["last_number"]
        ):
            return
        if (
            previous_manifest["layers"]
            and StructType.fromJson(previous_manifest["schema"]).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"The rows added to {self.path} must have its columns and types."
            )
        if batch_id is not None:
            progress |= (
                {"last_number": batch_id}
                if isinstance(batch_id, int)
                else {"batches": [*previous_manifest["batches"], batch_id]}
            )
        manifest = self._write(
            rows,
            previous_manifest["layers"],
            progress,
            clearing,
            sort=self.clustered and not previous_manifest["layers"],
        )
        if len(layers := manifest["layers"]) > MAX_LAYERS:
            start = _first_layer_to_merge([layer["bytes"] for layer in layers])
            compacted_df = self._read_layers(manifest, start)
            changed_keys_df = (
                self._changed_keys(manifest, layers[start:])
                if start and self._replaces_keys
                else None
            )
            rebalanced_df = (
                compacted_df
                if self.clustered
                else compacted_df.hint("rebalance", *self.partition_by)
            )
            self._write(
                rebalanced_df,
                layers[:start],
                progress,
                changed_keys_df,
                sort=self.clustered,
            )

    def unused_folders(self) -> list[str]:
        """Return directories of older versions that are no longer referenced, for a retention policy to delete."""
        current = current_version(self.spark, self.path)
        referenced_versions = {layer[VERSION] for layer in current.manifest["layers"]}
        older_versions = (
            number
            for number in list_versions(self.spark, self.path)
            if number < current.number
        )
        return [
            version_path(self.path, number)
            for number in older_versions
            if number not in referenced_versions
        ]

    @property
    def _replaces_keys(self) -> bool:
        return bool(self.key) and not self.additive

    def _manifest(self) -> dict:
        version = find_version(self.spark, self.path)
        return version.manifest if version else _NO_PROGRESS | {"layers": []}

    def _write(
        self,
        rows: DataFrame,
        existing_layers: list[dict],
        progress: dict,
        clearing: DataFrame | None = None,
        sort: bool = False,
    ) -> dict:
        with publishing(self.spark, self.path) as version:
            output_df = (
                rows.repartitionByRange(*self.key).sortWithinPartitions(*self.key)
                if sort
                else rows
            )
            output_df.write.parquet(
                version.folder, partitionBy=list(self.partition_by) or None
            )
            layer = {
                VERSION: version.number,
                "bytes": files.size_in_bytes(self.spark, version.folder),
            }
            if sort:
                version.manifest.update(
                    ranges=self._key_ranges(self._scan(rows.schema, [version.folder]))
                )
            if existing_layers and self._replaces_keys:
                keys_df = self._scan(rows.schema, [version.folder]).select(*self.key)
                keys_df = (
                    keys_df
                    if clearing is None
                    else keys_df.union(clearing.select(*self.key))
                )
                keys_df.distinct().withColumn(
                    "_newest", lit(version.number)
                ).write.parquet(self._keys_folder(layer))
                layer["key_bytes"] = files.size_in_bytes(
                    self.spark, self._keys_folder(layer)
                )
            version.manifest.update(
                schema=rows.schema.jsonValue(),
                key=list(self.key),
                additive=self.additive,
            )
            version.manifest.update(progress, layers=[*existing_layers, layer])
        return version.manifest

    def _read_layers(
        self, manifest: dict, start: int = 0, paths: list[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        key_cols = manifest["key"]
        layers = manifest["layers"][start:]
        layer_paths = [version_path(self.path, layer[VERSION]) for layer in layers]
        df = self._scan(schema, layer_paths if paths is None else paths)
        if layers[1:] and manifest["additive"]:
            sums = (
                F.sum(name).cast(schema[name].dataType).alias(name)
                for name in schema.names
                if name not in key_cols
            )
            # Keys repeat across layers rather than within one, so map-side aggregation would only cause spills.
            n_partitions = max(1, math.ceil(df.count() / ADDED_ROWS_PER_TASK))
            df = df.repartition(n_partitions, *key_cols).groupBy(*key_cols).agg(*sums)
        elif layers[1:] and key_cols:
            is_superseded = null_safe_join_condition("stored", "changed", key_cols) & (
                col(VERSION) < col("_newest")
            )
            changed_keys_df = self._changed_keys(manifest, layers[1:])
            df = df.alias("stored").join(
                changed_keys_df.alias("changed"), is_superseded, "left_anti"
            )
        df = df.drop(VERSION)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add(VERSION, "integer"))
        return reader.option("basePath", versions_root(self.path)).parquet(*paths)

    def _keys_folder(self, layer: dict) -> str:
        return f"{version_path(self.path, layer[VERSION])}/_changed/keys"

    def _changed_keys(self, manifest: dict, layers: list[dict]) -> DataFrame:
        """Read the keys upserted or deleted by `layers`, with each layer's version, from their sidecar files."""
        schema = StructType.fromJson(manifest["schema"])
        keys_schema = StructType([schema[name] for name in manifest["key"]]).add(
            "_newest", "integer"
        )
        keys_df = self.spark.read.schema(keys_schema).parquet(
            *map(self._keys_folder, layers)
        )
        return (
            broadcast(keys_df)
            if sum(layer["key_bytes"] for layer in layers) <= MAX_BROADCAST_BYTES
            else keys_df
        )

    def _key_ranges(self, rows: DataFrame) -> list[list]:
        """Return [file name, min, max] statistics of the first key column for each file."""
        first_key = self.key[0]
        file_stats_df = (
            rows.filter(present(first_key))
            .groupBy("_metadata.file_name")
            .agg(F.min(first_key), F.max(first_key))
        )
        return [list(row) for row in file_stats_df.collect()]

    def _paths_holding(self, layer: dict, key_values: list) -> list[str]:
        layer_path = version_path(self.path, layer[VERSION])
        ranges = read_manifest(self.spark, layer_path).get("ranges")
        if ranges is None:
            return [layer_path]
        candidate_files = (
            name
            for name, low, high in ranges
            if bisect.bisect_left(key_values, low) < bisect.bisect(key_values, high)
        )
        return [f"{layer_path}/{name}" for name in candidate_files]


def _first_layer_to_merge(sizes: list[int]) -> int:
    """Return the index of the first layer to compact.

    Old layers that are larger than all later layers combined are skipped to limit write amplification.
    """
    return next(
        (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
