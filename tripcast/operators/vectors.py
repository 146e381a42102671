"""Sparse feature vectors, and conversions between them and long, wide and MLlib formats.

A user has a few dozen non-zero features out of many hundreds. They are shuffled and joined as a single `features`
column, a map from layout position to amount, and are expanded to one column per feature only for writing.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    from_json,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    transform_keys,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tripcast.functions.values import (
    column_named,
    array_literal,
    fill_zero,
    null_safe_join_condition,
)
from tripcast.operators.layout import COUNT, FLAG, NUMBER, Layout
from tripcast.operators.small import collect_at_most, create_local_df
from tripcast.operators.vocabulary import PAIR_COLUMNS

FEATURES = "features"
MAX_DENSE_CELLS = 1_000_000

_COLUMN_TYPES = {NUMBER: DoubleType(), FLAG: IntegerType(), COUNT: LongType()}


def with_vector(rows: DataFrame, layout: Layout, columns: Collection[str]) -> DataFrame:
    """Add a `features` vector encoding `columns`, which may be numeric, categorical or maps from name to number.

    Null and unseen values produce no entry. Each categorical column is looked up with a broadcast hash join to its
    part of the layout, whose size was checked at fit time, so the cost per row does not grow with the vocabulary.
    """
    entries, flag_positions = [], defaultdict(dict)
    for position in layout.positions_of(columns):
        feature = layout.features[position]
        if feature.kind == NUMBER:
            numeric_col = (
                col(feature.column)
                if feature.value is None
                else col(feature.column)[feature.value]
            )
            entries.append(_entry(lit(position), fill_zero(numeric_col.cast("double"))))
        elif feature.value is not None:
            flag_positions[feature.column][feature.value] = position
    passthrough_cols = [column_named(name) for name in rows.columns if name != FEATURES]
    for i, (name, positions) in enumerate(flag_positions.items()):
        lookup = create_local_df(
            rows.sparkSession,
            positions.items(),
            f"_value_{i} string, _position_{i} int",
        )
        rows = rows.join(
            broadcast(lookup), col(name).cast("string") == col(f"_value_{i}"), "left"
        )
        entries.append(_entry(col(f"_position_{i}"), lit(1.0)))
    entry_array = array(*entries).cast("array<struct<position: int, amount: double>>")
    vector = map_from_entries(
        F.filter(
            entry_array, lambda entry: entry.position.isNotNull() & (entry.amount != 0)
        )
    )
    return rows.select(*passthrough_cols, vector.alias(FEATURES))


def assemble_vectors(amounts: DataFrame, key: str, layout: Layout) -> DataFrame:
    """Build one vector per key from (key, column_name, value, amount) rows. Pairs must be unique within a key.

    Pairs missing from the layout are ignored. The layout's size was checked at fit time, which bounds both the
    broadcast and the number of entries collected per key.
    """
    positions = broadcast(layout.to_frame(amounts.sparkSession))
    joined = amounts.alias("amounts").join(
        positions.alias("layout"),
        null_safe_join_condition("amounts", "layout", PAIR_COLUMNS),
    )
    entries = collect_list(_entry(col("position"), col("amount").cast("double")))
    return joined.groupBy(key).agg(map_from_entries(entries).alias(FEATURES))


def merge_vectors(*vectors: Column) -> Column:
    """Merge vectors with disjoint positions. A null vector, such as from an outer join, is treated as empty."""
    empty_vector = create_map().cast("map<int, double>")
    return map_concat(*(coalesce(vector, empty_vector) for vector in vectors))


def explode_vectors(rows: DataFrame, *keep: str) -> DataFrame:
    """Explode the vectors into one (position, amount) row per entry, retaining the `keep` columns."""
    return rows.select(*keep, explode(FEATURES).alias("position", "amount"))


def used_positions(rows: DataFrame, layout: Layout) -> list[int]:
    """Return the sorted positions that are set in at least one row."""
    position_rows = collect_at_most(
        explode_vectors(rows).select("position").distinct(), len(layout), "positions"
    )
    return sorted(row.position for row in position_rows)


def reindex_vector(vector: Column, source: Layout, target: Layout) -> Column:
    """Reindex a vector to the `target` layout by feature name. Unknown features are dropped and missing ones are 0."""
    position_by_name = {name: position for position, name in enumerate(target.names)}
    target_positions = array_literal(
        [position_by_name.get(name) for name in source.names], "int"
    )
    matched = map_filter(
        vector, lambda position, _: target_positions[position].isNotNull()
    )
    return transform_keys(matched, lambda position, _: target_positions[position])


def to_long(rows: DataFrame, keys: Sequence[str], layout: Layout) -> DataFrame:
    """Convert to long format, with one (keys, feature, value) row per vector entry."""
    feature_name = layout.name_at(col("position")).alias("feature")
    return explode_vectors(rows, *keys).select(
        *keys, feature_name, col("amount").alias("value")
    )


def to_wide(rows: DataFrame, layout: Layout) -> DataFrame:
    """Convert to wide format, with one column per feature and missing entries filled with 0.

    One scatter per Arrow batch fills all columns; a map lookup per column would scan each row hundreds of times.
    """
    feature_schema = StructType(
        [
            StructField(feature.name, _COLUMN_TYPES[feature.kind], False)
            for feature in layout
        ]
    )
    schema = StructType(
        [*(field for field in rows.schema if field.name != FEATURES), *feature_schema]
    )
    names = schema.names
    dtypes = [
        arrow_type.to_pandas_dtype()
        for arrow_type in to_arrow_schema(feature_schema).types
    ]
    chunk_size = max(1, MAX_DENSE_CELLS // len(names))

    def densify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            row, position, amount = to_coo_arrays(chunk[FEATURES])
            dense = np.zeros((len(dtypes), len(chunk)))
            dense[position, row] = amount
            columns = (
                column.astype(dtype)
                for column, dtype in zip(dense, dtypes, strict=True)
            )
            yield pa.record_batch(
                [*chunk.drop_columns(FEATURES).columns, *columns], names=names
            )

    return rows.mapInArrow(densify_batches, schema)


def to_ml_vector(vector: Column, size: int) -> Column:
    """Convert to an MLlib sparse vector. A JSON round trip is the only way to build one without leaving the JVM."""
    entries = sort_array(map_entries(vector))
    sparse_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["key"].alias("indices"),
        entries["value"].alias("values"),
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return from_json(
        to_json(struct(sparse_struct.alias("vector"))),
        wrapper_schema,
        {"mode": "FAILFAST"},
    )["vector"]


def to_coo_arrays(vectors: pa.MapArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an Arrow batch of vectors to COO (row, position, amount) arrays. Runs on the executors."""
    offsets = vectors.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    row = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    return (
        row,
        vectors.keys[entry_slice].to_numpy(),
        vectors.items[entry_slice].to_numpy(zero_copy_only=False),
    )


def _entry(position: Column, amount: Column) -> Column:
    return struct(position.alias("position"), amount.alias("amount"))
