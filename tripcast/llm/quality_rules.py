"""Flag texts that are outliers for their language, using only built-in Spark functions.

Each text's histograms of character classes and of its language's most frequent words are compared with the corpus-wide
distributions by Jensen-Shannon distance, which ranges from 0 (identical distributions) to 1 (no overlap).
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    find_in_set,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    log2,
    map_from_entries,
    octet_length,
    posexplode,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tripcast.functions.values import array_literal
from tripcast.llm.columns import (
    CHARACTER_CLASSES,
    with_struct_fields,
    bind_once,
    make_struct,
    parse_text,
    sanitized_text,
)
from tripcast.operators.small import collect_at_most

MAX_LANGUAGES = 1_000
_REFERENCE_SCHEMA = "struct<lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>"
# Texts with a higher symbol-to-character ratio are markup or noise, and would distort the reference distributions.
_MAX_REFERENCE_SYMBOL_RATIO = 0.02


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions of character classes and common words. The last word bin covers all other words."""

    lang: str | None
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to pass the quality rules.

    Small samples deviate from the reference by chance, so each squared distance threshold is increased by
    `chance_factor` times the divergence expected from sampling noise. No distance is computed below `min_words`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    chance_factor: float = 2.0


def fit_references(
    docs: DataFrame,
    n_common_words: int = 24,
    min_language_words: int = 1_000,
    min_words: int = QualityThresholds.min_words,
) -> list[LanguageReference]:
    """Fit a reference for each `lang` value, including null, that has at least `min_language_words` words.

    Uses all texts with at least `min_words` words and a low symbol ratio. Common words never contain a comma.
    """
    if not 1 <= n_common_words <= 127:
        raise ValueError("n_common_words must lie between 1 and 127.")
    n_characters = sum(col("classes")[name] for name in CHARACTER_CLASSES)
    prose_df = with_struct_fields(
        docs.select(col("lang").cast("string"), "text"), parse_text(sanitized_text())
    ).filter(
        (size("words") >= min_words)
        & (col("classes.symbols") <= _MAX_REFERENCE_SYMBOL_RATIO * n_characters)
    )
    # Compute totals in the same aggregation as the word counts. Their keys start with a space, so no word collides.
    totals = {
        " ": size("words"),
        **{f" {name}": col("classes")[name] for name in CHARACTER_CLASSES},
    }
    terms_df = prose_df.select(
        "lang", "words", array(*totals.values()).alias("totals")
    ).select(
        "lang",
        "totals",
        posexplode(concat(array_literal(totals, "string"), "words")).alias(
            "at", "term"
        ),
    )
    counts_df = terms_df.groupBy("lang", "term").agg(
        F.sum(coalesce(get("totals", "at"), lit(1))).alias("n")
    )
    # Spark pushes the rank limit down, keeping only each task's top rows before it ranks a whole language.
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(
            ~col("term").startswith(" "), desc("n"), "term"
        )
    )
    ranked_df = counts_df.filter(~col("term").contains(",")).withColumn("rank", rank)
    top_terms_by_lang = ranked_df.filter(
        col("rank") <= len(totals) + n_common_words
    ).groupBy("lang")
    languages_df = top_terms_by_lang.agg(
        map_from_entries(collect_list(struct("term", "n"))).alias("counts")
    )
    eligible_df = languages_df.filter(col("counts")[" "] >= max(min_language_words, 1))
    rows = collect_at_most(eligible_df, MAX_LANGUAGES, "languages")
    return [
        _build_reference(*row)
        for row in sorted(rows, key=lambda row: (-row.counts[" "], row.lang or ""))
    ]


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add full-text counts, distances from the language reference and pass/fail flags, without a shuffle.

    Words are split on ASCII whitespace. The counts are `n_words`, `word_chars` (code points in words), `n_symbols`
    (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in a
    repeated trigram). `base_failed` flags texts that are too short or too repetitive, and `kept` flags the remaining
    texts whose `class_distance` and `word_distance` are within the thresholds.

    If `lang` is null or has no reference, the nearest reference is used. If there are no references or the text is
    too short, the distances are null and only the counts are checked. Null text has no words and fails.
    """
    all_references = from_json(
        lit(json.dumps([asdict(reference) for reference in references])),
        f"array<{_REFERENCE_SCHEMA}>",
    )
    lang_references = F.filter(
        all_references, lambda reference: reference.lang == col("lang").cast("string")
    )
    candidates = when(size(lang_references) > 0, lang_references).otherwise(
        all_references
    )

    def compute_metrics(words: Column, lines: Column, class_counts: Column) -> Column:
        histogram = array(*(class_counts[name] for name in CHARACTER_CLASSES))
        n_characters = sum(class_counts[name] for name in CHARACTER_CLASSES)
        comparisons = transform(
            candidates,
            lambda reference: _compare_to_reference(
                words, histogram, reference, thresholds
            ),
        )
        return make_struct(
            n_words=size(words).cast("long"),
            word_chars=(n_characters - class_counts.spaces - class_counts.breaks).cast(
                "long"
            ),
            n_symbols=class_counts.symbols.cast("long"),
            n_dup_lines=(size(lines) - size(array_distinct(lines))).cast("long"),
            n_repeat_words=count_repeated_words(words).cast("long"),
            nearest=when(
                size(words) >= max(thresholds.min_words, 1), array_min(comparisons)
            ),
        )

    def apply_thresholds(metrics: Column) -> Column:
        failed = (metrics.n_words < thresholds.min_words) | (
            100 * metrics.n_repeat_words
            > thresholds.max_repeat_percent * metrics.n_words
        )
        return make_struct(
            **{
                name: metrics[name]
                for name in (
                    "n_words",
                    "word_chars",
                    "n_symbols",
                    "n_dup_lines",
                    "n_repeat_words",
                )
            },
            base_failed=failed,
            kept=~failed & coalesce(metrics.nearest.excess <= 1, lit(True)),
            class_distance=metrics.nearest.class_distance,
            word_distance=metrics.nearest.word_distance,
        )

    metrics_col = bind_once(
        parse_text(sanitized_text()),
        lambda parsed: compute_metrics(parsed.words, parsed.lines, parsed.classes),
    )
    return with_struct_fields(docs, bind_once(metrics_col, apply_thresholds))


def count_repeated_words(words: Column) -> Column:
    """Count the words that belong to a trigram occurring more than once. Duplicates are found by sorting."""

    def slice_from(items: Column, offset: int) -> Column:
        return F.slice(items, offset + 1, size(words) - 2)

    def build_trigram_keys(hashes: Column) -> Column:
        bigram_hashes = zip_with(
            slice_from(hashes, 0),
            slice_from(hashes, 1),
            lambda a, b: shiftleft(a, 1).bitwiseXOR(b),
        )
        trigram_hashes = zip_with(
            bigram_hashes,
            slice_from(hashes, 2),
            lambda ab, c: shiftleft(ab, 1).bitwiseXOR(c),
        )
        return transform(
            trigram_hashes,
            lambda trigram_hash, start: shiftleft(trigram_hash, 32).bitwiseOR(start),
        )

    def lookup_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return make_struct(
            run=array_join(F.slice(words, start + 1, 3), " "), start=start
        )

    # Sorting packed (32-bit hash, position) keys is cheap, and leaves few candidates to compare as strings.
    keys = bind_once(transform(words, lambda word: crc32(word)), build_trigram_keys)
    candidates = array_distinct(
        _find_duplicates(keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0)
    )
    duplicates = _find_duplicates(
        transform(candidates, lookup_trigram), lambda a, b: a.run == b.run
    )
    positions = flatten(
        transform(
            duplicates, lambda trigram: sequence(trigram.start, trigram.start + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(positions))).otherwise(0)


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between a histogram and a distribution."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_divergence(counts: Column, total: Column) -> Column:
        return (
            _sum(
                zip_with(
                    counts,
                    probabilities,
                    lambda n, q: kl_term(n / total, q) + kl_term(q, n / total),
                )
            )
            / 2
        )

    divergence = bind_once(
        counts,
        lambda histogram: bind_once(
            _sum(histogram), lambda total: compute_divergence(histogram, total)
        ),
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _build_reference(lang: str | None, counts: dict[str, int]) -> LanguageReference:
    n_words = counts[" "]
    class_counts = [counts[f" {name}"] for name in CHARACTER_CLASSES]
    common_words = sorted(
        (term for term in counts if " " not in term),
        key=lambda word: (-counts[word], word),
    )
    word_counts = [
        *map(counts.get, common_words),
        n_words - sum(map(counts.get, common_words)),
    ]
    return LanguageReference(
        lang,
        [n / sum(class_counts) for n in class_counts],
        common_words,
        [n / n_words for n in word_counts],
    )


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _find_duplicates(
    items: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the items that have a duplicate; some are listed twice. Equal items must be adjacent once sorted."""

    def match_adjacent(sorted_items: Column) -> Column:
        next_items = F.slice(sorted_items, 2, size(sorted_items))
        return zip_with(
            sorted_items, next_items, lambda a, b: when(is_equal(a, b), array(a, b))
        )

    return flatten(array_compact(bind_once(sort_array(items), match_adjacent)))


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Count each common word, with a final bin for all others. Words are encoded as single bytes for fast counting."""

    def encode_words(common_words_csv: Column) -> Column:
        return array_join(
            transform(words, lambda word: char(find_in_set(word, common_words_csv))), ""
        )

    def count_codes(encoded: Column) -> Column:
        codes = array_append(transform(common_words, lambda _, i: i + 1), 0)
        return transform(
            codes, lambda code: size(words) - octet_length(replace(encoded, char(code)))
        )

    return bind_once(
        bind_once(array_join(common_words, ","), encode_words), count_codes
    )


def _compare_to_reference(
    words: Column,
    class_counts: Column,
    reference: Column,
    thresholds: QualityThresholds,
) -> Column:
    """Return a struct of `excess` (the larger distance-to-threshold ratio), then both distances from the reference."""

    def adjust_threshold(threshold: float, n_bins: Column, n_items: Column) -> Column:
        return sqrt(
            threshold**2
            + thresholds.chance_factor * (n_bins - 1) / (8 * math.log(2) * n_items)
        )

    def score_distances(distances: Column) -> Column:
        excess = greatest(
            distances.classes
            / adjust_threshold(
                thresholds.max_class_distance, size(class_counts), _sum(class_counts)
            ),
            distances.words
            / adjust_threshold(
                thresholds.max_word_distance, size(reference.word_shares), size(words)
            ),
        )
        return make_struct(
            excess=excess,
            class_distance=distances.classes,
            word_distance=distances.words,
        )

    distances_col = make_struct(
        classes=jensen_shannon_distance(class_counts, reference.class_shares),
        words=jensen_shannon_distance(
            _word_histogram(words, reference.words), reference.word_shares
        ),
    )
    return bind_once(distances_col, score_distances)
