"""Toxicity scoring using boosted trees over dense features, calibrated to probabilities."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    greatest,
    length,
    lit,
    pmod,
    sqrt,
    trim,
)

from tripcast.llm.batches import map_batches, is_run_start, with_arrow_columns
from tripcast.llm.calibration import IsotonicCurve, fit_isotonic
from tripcast.llm.columns import sanitized_text
from tripcast.llm.examples import collect_examples, sample_labelled_docs
from tripcast.llm.toxicity_features import (
    FEATURE_NAMES,
    WEAK,
    Lexicon,
    TokenizedBatch,
    extract_toxicity_features,
)
from tripcast.llm.trees import BoostedTrees, fit_trees, parse_weighted_paths
from tripcast.sources.scratch import Scratch
from tripcast.sources.versions import load_document, save_document

_N_FOLDS = 4
_MAX_TERM_LENGTH = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, boosted trees over its features, and a calibration curve from margins to probabilities."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved at `path`."""
        payload = load_document(spark, path)
        return cls(
            Lexicon(
                pa.array(payload["terms"], pa.string()),
                np.array(payload["confidences"]),
            ),
            BoostedTrees(payload["base"], parse_weighted_paths(payload["leaves"])),
            IsotonicCurve(*np.array(payload["calibration"])),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model at `path` as a versioned document."""
        lexicon = {
            "terms": self.lexicon.terms.to_pylist(),
            "confidences": self.lexicon.confidences.tolist(),
        }
        curve = [
            self.calibration.margins.tolist(),
            self.calibration.probabilities.tolist(),
        ]
        save_document(
            spark, path, {**lexicon, **vars(self.trees), "calibration": curve}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is toxic. Uses only the text and requires no shuffle.

        Null text is scored as empty text, whose features are all 0. Identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> list:
            features = extract_toxicity_features(
                texts, self.lexicon, np.full(len(texts), _N_FOLDS)
            )
            return [self.calibration(self.trees.margins(features))]

        return with_arrow_columns(docs, score_batch, "score double", sanitized_text())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    lexicon_size: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents that `labels` (doc_id, label) marks as toxic (1) or clean (0).

    The lexicon contains the `lexicon_size` words and stems most confidently associated with toxic text, in any
    language. To avoid target leakage between stages, the examples are split into folds: each example's features use
    the lexicon fitted on the other folds, and the calibration is fitted on out-of-fold tree margins.

    With no examples every score is 0, and with a single class every score equals that label.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.store(sample_labelled_docs(docs, labels, max_examples))
        sample = sample.withColumn("fold", pmod("draw", _N_FOLDS))
        lexicon = _fit_lexicon(sample, lexicon_size)

        def compute_features(texts: pa.Array, folds: pa.Array) -> list:
            return [list(extract_toxicity_features(texts, lexicon, folds.to_numpy()))]

        examples = with_arrow_columns(
            sample, compute_features, "features array<double>", col("text"), col("fold")
        )
        features, targets, sample_keys = collect_examples(examples, len(FEATURE_NAMES))
    oof_margins = np.zeros(len(targets))
    for fold in range(_N_FOLDS):
        is_held_out = sample_keys % _N_FOLDS == fold
        oof_margins[is_held_out] = fit_trees(
            features[~is_held_out], targets[~is_held_out], n_trees, max_depth
        ).margins(features[is_held_out])
    return ToxicityModel(
        lexicon,
        fit_trees(features, targets, n_trees, max_depth),
        fit_isotonic(oof_margins, targets),
    )


def _fit_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    """Fit the lexicon. Row `n` of its confidence matrix excludes fold `n`, and the last row uses all folds."""
    schema = ", ".join(
        [
            "term string",
            *(
                f"{label}_{n} long"
                for label in ("clean", "toxic")
                for n in range(_N_FOLDS)
            ),
        ]
    )
    counts = map_batches(sample.select("text", "label", "fold"), _count_terms, schema)
    valid_terms = counts.filter(length(trim("term")).between(1, _MAX_TERM_LENGTH))
    totals = valid_terms.groupBy("term").sum().toDF(*counts.columns)

    def count_excluding_fold(label: str, fold: int) -> Column:
        return sum(
            col(f"{label}_{other_fold}")
            for other_fold in range(_N_FOLDS)
            if other_fold != fold
        )

    lower_bounds = (
        _wilson_lower_bound(
            count_excluding_fold("toxic", fold), count_excluding_fold("clean", fold)
        )
        for fold in range(_N_FOLDS + 1)
    )
    scored_terms = totals.filter(count_excluding_fold("toxic", _N_FOLDS) > 1).select(
        "term", array(*lower_bounds).alias("confidences")
    )
    max_confidence = array_max("confidences")
    top_terms = (
        scored_terms.filter(max_confidence >= WEAK)
        .orderBy(max_confidence.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    confidences = (
        top_terms["confidences"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FOLDS + 1)
        .T
    )
    return Lexicon(
        top_terms["term"].combine_chunks(),
        np.where(confidences >= WEAK, confidences, 0),
    )


def _wilson_lower_bound(n_toxic: Column, n_clean: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2) for the toxic proportion."""
    spread = sqrt(n_toxic * n_clean / greatest(n_toxic + n_clean, lit(1)) + 1)
    return (n_toxic + 2 - 2 * spread) / (n_toxic + n_clean + 4)


def _count_terms(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield each term's document frequency within the batch, by label and fold."""
    tokens = TokenizedBatch(batch["text"])
    label_fold_idx = batch["label"].to_numpy() * _N_FOLDS + batch["fold"].to_numpy()
    for terms in map(pa.Array.dictionary_encode, tokens.terms()):
        term_row_keys = np.sort(
            terms.indices.to_numpy()[tokens.kind].astype(np.int64) * batch.num_rows
            + tokens.row
        )
        term_idx, row_idx = np.divmod(
            term_row_keys[is_run_start(term_row_keys)], batch.num_rows
        )
        n_terms = len(terms.dictionary)
        counts = np.bincount(
            label_fold_idx[row_idx] * n_terms + term_idx,
            minlength=2 * _N_FOLDS * n_terms,
        )
        yield [terms.dictionary, *counts.reshape(2 * _N_FOLDS, n_terms)]
