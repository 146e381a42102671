"""Near-duplicate detection using SimHash fingerprints of word shingles."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64

from tripcast.llm.batches import with_arrow_columns
from tripcast.llm.columns import unique_column_name, sanitized_text
from tripcast.llm.components import connected_components
from tripcast.llm.hamming_trie import FINGERPRINT_BITS, find_near_duplicate_edges
from tripcast.sources.scratch import Scratch, stored

_HASH_SEED = 42
# Bit counts are summed as uint16, so shingles are processed in chunks to avoid overflow.
_SHINGLES_PER_CHUNK = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = 2**15,
) -> DataFrame:
    """Return one (doc_id, fingerprint, component_id) row per row of `docs`.

    Fingerprints within Hamming distance `max_distance` share an edge, and `component_id` is the smallest id in the
    document's connected component. Fingerprints are deduplicated before the search. `subtree_size` limits the number
    of fingerprints on each side of a comparison task and does not affect the result.

    Null or empty text has fingerprint 0, which is matched like any other. Rows that share an id are grouped
    independently by their text. Rows with a null id are grouped too; `component_id` is null only if every id in the
    group is null.
    """
    member_texts = docs.select(col("doc_id").alias("member"), "text")
    members, groups = _group_by_fingerprint(
        member_texts, shingle_words, max_distance, subtree_size
    )
    grouped = members.join(groups.drop("member"), "fingerprint")
    return grouped.select(
        col("member").alias("doc_id"), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = 2**15,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group: the one with the smallest id.

    Ties are broken by a hash of the text, and null ids sort last.
    """
    _, groups = _group_by_fingerprint(
        docs.select(_row_key().alias("member"), "text"),
        shingle_words,
        max_distance,
        subtree_size,
    )
    key_col = unique_column_name(docs, "_member")
    # Casting to string gives the join key the same type on both sides, so the join reuses the dropDuplicates shuffle.
    deduplicated = docs.withColumn(key_col, _row_key().cast("string")).dropDuplicates(
        [key_col]
    )
    representatives = groups.filter("member = first").select(
        col("first").cast("string").alias(key_col)
    )
    return deduplicated.join(representatives, key_col, "left_semi").drop(key_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is ASCII-lowercased and split
    on ASCII whitespace. A text with fewer than `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            itertools.repeat(_HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _row_key() -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _group_by_fingerprint(
    df: DataFrame, shingle_words: int, max_distance: int, subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return (member, fingerprint) per row, and each fingerprint's minimum `member` and group minimum `first`."""
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    fingerprinted = with_arrow_columns(
        df, compute_fingerprints, "fingerprint long", sanitized_text().cast("binary")
    )
    members = stored(fingerprinted.drop("text"), "fingerprints")
    with Scratch(df.sparkSession, "simhash") as scratch:
        fingerprints = scratch.store(
            members.groupBy("fingerprint").agg(F.min("member").alias("member"))
        )
        edges = find_near_duplicate_edges(
            fingerprints.select("fingerprint"), max_distance, scratch, subtree_size
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = scratch.store(fingerprints.join(components, "fingerprint", "left"))
        connected = labelled.filter(col("component").isNotNull())
        representatives = scratch.store(
            connected.groupBy("component").agg(F.min("member").alias("first"))
        )
        singletons = labelled.filter(col("component").isNull()).withColumn(
            "first", col("member")
        )
        return members, stored(
            singletons.unionByName(connected.join(representatives, "component")).drop(
                "component"
            ),
            "groups",
        )
