"""Size-checked helpers to collect, broadcast and create small DataFrames, such as vocabularies and scores."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_LOOKUP_ROWS = 200_000
MAX_LOOKUP_BYTES = 16 * 2**20
_SIEVE_WORDS = 2**19


class CardinalityError(ValueError):
    """Raised when data that must fit in a schema or a model has too many distinct values."""


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `rows`, raising `CardinalityError` if there are more than `limit`. The result is never truncated."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise CardinalityError(f"Found more than {limit:,} {description}.")
    return collected


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if they exceed the broadcast row or byte limit."""
    table = rows.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    return (
        table
        if table.num_rows <= MAX_LOOKUP_ROWS and table.nbytes <= MAX_LOOKUP_BYTES
        else None
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly collect `rows` and mark them for a broadcast join if small enough; otherwise return them unchanged."""
    table = collect_if_small(rows)
    return (
        rows
        if table is None
        else broadcast(rows.sparkSession.createDataFrame(table, rows.schema))
    )


def prefilter_by_keys(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> DataFrame:
    """Keep rows whose `key` may be in the single column of `lookup_keys`, without shuffling `rows`.

    This is a single-hash Bloom filter, so false positives are possible. Each lookup key sets one bit in a
    broadcast bitmap whose size is bounded regardless of the number of keys.
    """

    def word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6), lit(_SIEVE_WORDS))

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), xxhash64(value).bitwiseAND(63).cast("int")
        )

    bitmap = lookup_keys.groupBy(word_index(lookup_keys[0]).alias("_word")).agg(
        bit_or(bit_mask(lookup_keys[0])).alias("_bits")
    )
    is_bit_set = (word_index(key) == col("_word")) & (
        bit_mask(key).bitwiseAND(col("_bits")) != 0
    )
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so that the join planner has size statistics for it."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
