"""Helpers for building small test corpora. All texts in these tests, including toxic and junk text, are synthetic."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripcast.operators.small import create_local_df

# Syllables and stop words of three synthetic languages.
LANGUAGES = {
    "ka": ("ka ri to mu na shi", "no wa ga"),
    "el": ("el lö ver sch ung ät", "der und ist"),
    "ру": ("ру до ка ли ст во", "и не на"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "1234 !?",
    "É İ ß 地図 😀",
    "a" * 3_000,
    "ha " * 2_000,
]


def generate_text(seed: object, n_words: int, language: str = "ka") -> str:
    """Generate sentences in a synthetic language. The output is deterministic for the same arguments."""
    rng, (syllables, stop_words) = random.Random(repr(seed)), map(
        str.split, LANGUAGES[language]
    )

    def generate_word(position: int) -> str:
        is_stop_word = rng.random() < 0.35
        word = (
            rng.choice(stop_words)
            if is_stop_word
            else "".join(rng.choices(syllables, k=rng.randint(2, 5)))
        )
        return (
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(n_words)))


def generate_low_quality_text(seed: int) -> str:
    """Generate text with one of three defects: excess symbols, a repeated uppercase phrase or a repeated word."""
    words = generate_text(seed, 120).split()
    variants = [
        " ".join(f"{word}$$$" for word in words),
        "!! ".join(words[:15] * 8).upper(),
        f"{words[1]} " * 120,
    ]
    return variants[seed % 3]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) plus any `extra_schema` columns, coalesced to two partitions."""
    return create_local_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).coalesce(2)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, label) rows."""
    return create_local_df(spark, rows, "doc_id long, label int").coalesce(1)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus some whose names collide with the operators' internal columns."""
    return docs.withColumns(
        dict.fromkeys([*names, "_fields", "key", "count", "a.b"], lit("mine"))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` in `sort_by_id` order, asserting that the `with_conflicting_columns` defaults are unchanged."""
    rows = df.collect()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in {"_fields", "key", "count", "a.b"} & set(df.columns)
    )
    return sort_by_id(tuple(row[name] for name in columns) for row in rows)


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by id, nulls first, breaking ties on the remaining fields."""
    return sorted(rows, key=lambda row: (row[0] is not None, row[0], repr(row)))


@contextmanager
def in_small_pieces(spark: SparkSession, rows_per_batch: int) -> Iterator[None]:
    """Simulate a large input with several shuffle partitions, small Arrow batches and no automatic broadcast joins."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
