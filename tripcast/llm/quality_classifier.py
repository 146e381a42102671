"""Score text quality with a small, interpretable rule ensemble that compiles to native Spark expressions.

Boosted trees are fitted to statistics of labelled texts. Every path from a root is a candidate rule, and a lasso
selects and weights the rules (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    exp,
    greatest,
    length,
    lit,
    size,
    when,
    xxhash64,
    zip_with,
)

from tripcast.llm.columns import (
    CHARACTER_CLASSES,
    with_struct_fields,
    bind_once,
    make_struct,
    parse_text,
    sanitized_text,
)
from tripcast.llm.examples import collect_examples, sample_labelled_docs
from tripcast.llm.lasso import fit_lasso
from tripcast.llm.trees import (
    BoostedTrees,
    SplitCondition,
    Path,
    fit_trees,
    matches_path,
    parse_weighted_paths,
)
from tripcast.sources.versions import load_document, save_document

STATISTIC_NAMES = (
    "n_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
    *(f"share_of_{name}" for name in CHARACTER_CLASSES),
)


def text_statistics(text: Column) -> Column:
    """Return an array of statistics over the full text, in `STATISTIC_NAMES` order. All are 0 for an empty text."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def compute_statistics(
        words: Column, lines: Column, class_counts: Column
    ) -> Column:
        n_words = size(words)
        n_characters = sum(class_counts[name] for name in CHARACTER_CLASSES)
        bigram_hashes = zip_with(
            words,
            F.slice(words, 2, n_words),
            lambda word, next_word: xxhash64(word, next_word),
        )
        return array(
            n_words.cast("double"),
            safe_divide(
                n_characters - class_counts.spaces - class_counts.breaks, n_words
            ),
            safe_divide(size(F.filter(words, lambda word: length(word) <= 3)), n_words),
            safe_divide(size(array_distinct(words)), n_words),
            safe_divide(size(array_distinct(bigram_hashes)), n_words),
            safe_divide(n_words, size(lines)),
            safe_divide(size(array_distinct(lines)), size(lines)),
            *(
                safe_divide(class_counts[name], n_characters)
                for name in CHARACTER_CLASSES
            ),
        )

    return bind_once(
        parse_text(text),
        lambda parsed: compute_statistics(parsed.words, parsed.lines, parsed.classes),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model whose log-odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    rules: list[tuple[Path, float]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at `path`."""
        document = load_document(spark, path)
        return cls(document["intercept"], parse_weighted_paths(document["rules"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a document, including a human-readable description of its rules."""
        save_document(spark, path, {**vars(self), "in_words": self.describe()})

    def probability(self, text: Column) -> Column:
        """Return an expression for the probability that a text is good. Also works on streaming DataFrames."""

        def matches_rule(path: Path, statistics: Column) -> Column:
            return reduce(
                and_,
                (
                    (statistics[feature] > threshold) == above
                    for feature, above, threshold in path
                ),
            )

        def compute_log_odds(statistics: Column) -> Column:
            terms = [
                when(matches_rule(path, statistics), weight).otherwise(0.0)
                for path, weight in self.rules
            ]
            return aggregate(
                array(lit(self.intercept), *terms), lit(0.0), lambda acc, x: acc + x
            )

        return 1 / (1 + exp(-bind_once(text_statistics(text), compute_log_odds)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that the full text is good, without Python UDFs or a shuffle.

        Null text is scored as empty. Identical texts get the same score regardless of their ids.
        """
        return with_struct_fields(
            docs, make_struct(score=self.probability(sanitized_text()))
        )

    def describe(self) -> list[str]:
        """Return the rules as human-readable strings, sorted by descending absolute weight."""

        def format_condition(condition: SplitCondition) -> str:
            return f"{STATISTIC_NAMES[condition.feature]} {'>' if condition.above else '<='} {condition.threshold:.4g}"

        sorted_rules = sorted(self.rules, key=lambda rule: -abs(rule[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(format_condition, path))}"
            for path, weight in sorted_rules
        ]


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit on at most `max_examples` of the documents that `labels` (doc_id, label) marks as good (1) or bad (0).

    A higher `penalty` selects fewer rules. With only one class there are no rules and every score is the smoothed
    class prior; with no examples every score is 0.5.
    """
    sample_df = sample_labelled_docs(docs, labels, max_examples)
    features, targets, _ = collect_examples(
        sample_df.withColumn("features", text_statistics(col("text"))),
        len(STATISTIC_NAMES),
    )
    paths = extract_candidate_rules(
        fit_trees(features, targets, n_trees, max_depth), features
    )
    rule_matrix = (
        np.array([matches_path(path, features) for path in paths], bool)
        .reshape(len(paths), len(targets))
        .T
    )
    intercept, weights = fit_lasso(rule_matrix, targets, penalty)
    return RuleEnsemble(
        intercept,
        [(path, float(weight)) for path, weight in zip(paths, weights) if weight],
    )


def extract_candidate_rules(trees: BoostedTrees, features: np.ndarray) -> list[Path]:
    """Return the paths to all tree nodes, deduplicating those that match the same examples by keeping the shortest."""
    paths = {
        _simplify_path(path[:depth])
        for path, _ in trees.leaves
        for depth in range(1, len(path) + 1)
    }
    paths_by_coverage: dict[bytes, Path] = {}
    for path in sorted(paths, key=lambda path: (len(path), path)):
        paths_by_coverage.setdefault(
            np.packbits(matches_path(path, features)).tobytes(), path
        )
    return list(paths_by_coverage.values())


def _simplify_path(path: Path) -> Path:
    """Keep only the last condition for each feature and direction, which is always the tightest."""
    return tuple(
        sorted(
            {
                (condition.feature, condition.above): condition for condition in path
            }.values()
        )
    )
