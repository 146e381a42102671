"""Language identification using per-language Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash functions and are stored
bit-sliced: a slot holds one bit per language, so three lookups and two ANDs test an n-gram against all languages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, pmod, xxhash64

from tripcast.llm.batches import (
    map_batches,
    map_partitions,
    splitmix64,
    with_arrow_columns,
)
from tripcast.llm.columns import sanitized_text
from tripcast.operators.small import collect_at_most, create_local_df
from tripcast.sources import files
from tripcast.sources.scratch import Scratch
from tripcast.sources.versions import current_version, publishing

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_SLOT_BITS, _N_PROBES = 20, 3
_CHARS_PER_CHUNK = 2**16
_SPACE = ord(" ")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending frequency, with their Bloom filters (eight per plane) and false-positive rates."""

    languages: Sequence[str]
    orders: Sequence[int]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved at `path`."""
        _, folder, manifest = current_version(spark, path)
        planes = np.frombuffer(
            files.read_bytes(spark, f"{folder}/filters"), np.uint8
        ).reshape(-1, 2**_SLOT_BITS)
        return cls(
            manifest["languages"],
            manifest["orders"],
            planes,
            np.array(manifest["false_positive_rates"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the filters and their metadata as a new version at `path`."""
        with publishing(spark, path) as version:
            files.write_bytes(spark, f"{version.folder}/filters", self.planes.tobytes())
            version.manifest.update(languages=self.languages, orders=self.orders)
            version.manifest.update(
                false_positive_rates=self.false_positive_rates.tolist()
            )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the language whose filter matches the most n-grams in the full text, and `score`.

        Hit counts are first corrected for each filter's expected false positives. The score is the predicted
        language's fraction of the hits across all languages. Null texts and texts without letters get `und` with
        score 0, as does every text if the model has no languages. Ties go to the more frequent language.
        """

        def predict_batch(texts: pa.Array) -> list:
            return list(zip(*map(self._identify, texts.to_pylist())))

        return with_arrow_columns(
            docs, predict_batch, "lang_pred string, score double", sanitized_text()
        )

    def _identify(self, text: str) -> tuple[str, float]:
        n_ngrams = 0
        mask_counts = np.zeros((len(self.planes), 256))
        for ngram_hashes in _hash_ngrams(text, self.orders):
            n_ngrams, slots = n_ngrams + len(ngram_hashes), _bloom_bit_positions(
                ngram_hashes
            )
            for plane, plane_counts in zip(self.planes, mask_counts):
                plane_counts += np.bincount(
                    np.bitwise_and.reduce([plane.take(slot) for slot in slots]),
                    minlength=256,
                )
        if not n_ngrams or not self.languages:
            return UNDETERMINED, 0.0
        # Multiplying the mask histogram by each mask's bits gives the hit counts of all languages at once.
        hits = (mask_counts @ _BYTE_TO_BITS).ravel()[: len(self.languages)]
        corrected_hits = np.maximum(hits - n_ngrams * self.false_positive_rates, 0) / (
            1 - self.false_positive_rates
        )
        best_idx = int(corrected_hits.argmax())
        return self.languages[best_idx], (
            float(corrected_hits[best_idx] / corrected_hits.sum())
            if corrected_hits[best_idx]
            else 0.0
        )


def fit_language_model(
    docs: DataFrame,
    orders: Sequence[int] = (2, 3, 5),
    documents_per_language: int = 10_000,
    min_rate: float = 4e-6,
    min_relative_rate: float = 0.25,
) -> LanguageModel:
    """Fit a model that predicts the `lang` column from the text. Rows with a null `lang` are ignored.

    Up to roughly `documents_per_language` documents are sampled per language, by a hash of their id and text. An
    n-gram is added to a language's filter if it meets two thresholds. It must make up at least `min_rate` of that
    language's n-grams, which bounds the filter's load. Its rate must also be at least `min_relative_rate` times its
    highest rate in any language, which excludes quoted foreign-language passages.
    """
    spark = docs.sparkSession
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast("string"), "text"
    )
    doc_counts = collect_at_most(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    doc_counts.sort(key=lambda row: (-row["count"], row.lang))
    sample_fractions = [
        (lang, lang_idx, documents_per_language / count)
        for lang_idx, (lang, count) in enumerate(doc_counts)
    ]
    indexed_df = labelled_df.join(
        broadcast(
            create_local_df(
                spark, sample_fractions, "lang string, language int, share double"
            )
        ),
        "lang",
    )
    sampled_df = indexed_df.filter(
        pmod(xxhash64("doc_id", "text"), 2**40) < col("share") * 2**40
    )

    with Scratch(spark, "ngrams") as scratch:
        counts_df = scratch.store(
            _count_ngrams(
                sampled_df.select("language", sanitized_text().alias("text")), orders
            )
        )
        totals_df = counts_df.groupBy("language").agg(F.sum("n").alias("total"))
        rates_df = counts_df.join(broadcast(totals_df), "language").withColumn(
            "rate", col("n") / col("total")
        )
        frequent_df = rates_df.filter(col("rate") >= min_rate)
        relative_rate = col("rate") / F.max("rate").over(Window.partitionBy("gram"))
        selected_df = frequent_df.withColumn("relative", relative_rate).filter(
            col("relative") >= min_relative_rate
        )
        filters = _build_bloom_filters(
            selected_df.select("language", "gram"), len(doc_counts)
        )
    planes = np.zeros((-(-len(doc_counts) // 8), 2**_SLOT_BITS), np.uint8)
    for language, packed_bits in enumerate(filters):
        planes[language // 8] |= (
            np.unpackbits(packed_bits, bitorder="little") << language % 8
        )
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / (2**_SLOT_BITS + 1)
    return LanguageModel(
        [row.lang for row in doc_counts], tuple(orders), planes, fill_ratios**_N_PROBES
    )


def _hash_ngrams(text: str, orders: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield character n-gram hashes of the lowercased, space-padded text, collapsing non-letter runs to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return
    normalized = np.where(is_letter, code_points, _SPACE)[
        is_letter | np.append(True, is_letter[:-1])
    ]
    for start in range(0, len(normalized), _CHARS_PER_CHUNK):
        chunk = normalized[start : start + _CHARS_PER_CHUNK + max(orders) - 1].astype(
            np.uint64
        )
        hashes_by_order = [chunk]
        for order in range(1, max(orders)):
            hashes_by_order.append(
                hashes_by_order[-1][:-1] * np.uint64(0x100000001B3) + chunk[order:]
            )
        yield splitmix64(
            np.concatenate(
                [hashes_by_order[order - 1][:_CHARS_PER_CHUNK] for order in orders]
            )
        )


def _bloom_bit_positions(ngram_hashes: np.ndarray) -> list[np.ndarray]:
    return [
        (ngram_hashes.view(np.int64) >> probe * _SLOT_BITS) & (2**_SLOT_BITS - 1)
        for probe in range(_N_PROBES)
    ]


def _count_ngrams(texts_df: DataFrame, orders: Sequence[int]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffers: dict[int, list[np.ndarray]] = {}
        n_buffered = 0
        for batch in batches:
            for language, text in zip(
                batch["language"].to_pylist(), batch["text"].to_pylist()
            ):
                for ngram_hashes in _hash_ngrams(text, orders):
                    buffers.setdefault(language, []).append(ngram_hashes)
                    if (n_buffered := n_buffered + len(ngram_hashes)) > 2**22:
                        yield from _count_buffered_ngrams(buffers)
                        buffers, n_buffered = {}, 0
        yield from _count_buffered_ngrams(buffers)

    partial_counts_df = map_partitions(
        texts_df, count_partition, "language int, gram long, n long"
    )
    return partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _count_buffered_ngrams(buffers: dict[int, list[np.ndarray]]) -> Iterator[list]:
    for language, chunks in buffers.items():
        ngram_hashes, counts = np.unique(np.concatenate(chunks), return_counts=True)
        yield [
            np.full(len(ngram_hashes), language),
            ngram_hashes.view(np.int64),
            counts,
        ]


def _build_bloom_filters(ngrams_df: DataFrame, n_languages: int) -> np.ndarray:
    """Build each language's Bloom filter as a row of bytes, OR-aggregating 64-bit words across all tasks."""

    def set_bits(batch: pa.RecordBatch) -> Iterator[list]:
        for slots in _bloom_bit_positions(batch["gram"].to_numpy()):
            yield [batch["language"], slots // 64, np.int64(1) << slots % 64]

    bits_df = map_batches(ngrams_df, set_bits, "language int, word int, bits long")
    aggregated = (
        bits_df.groupBy("language", "word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros((n_languages, 2**_SLOT_BITS // 64), "<i8")
    words[aggregated["language"].to_numpy(), aggregated["word"].to_numpy()] = (
        aggregated["bits"].to_numpy()
    )
    return words.view(np.uint8)
