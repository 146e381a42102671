"""Tests for isotonic regression, boosted trees, the lasso and training data sampling."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, labels
from tripcast.llm.calibration import fit_isotonic
from tripcast.llm.examples import sample_labelled_docs
from tripcast.llm.lasso import fit_lasso
from tripcast.llm.trees import fit_trees, sigmoid


@given(
    st.lists(st.tuples(st.integers(0, 8), st.integers(0, 1)), min_size=1, max_size=30)
)
def test_isotonic_fit_matches_max_min_formula(points):
    margins, targets = np.array(points).T
    levels = np.unique(margins)

    def mean_target(low: int, high: int) -> float:
        return targets[(margins >= low) & (margins <= high)].mean()

    def expected_fit(level: int) -> float:
        return max(
            min(mean_target(low, high) for high in levels[levels >= level])
            for low in levels[levels <= level]
        )

    assert fit_isotonic(margins, targets)(levels) == pytest.approx(
        list(map(expected_fit, levels))
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)

    trees = fit_trees(features[:2_000], targets[:2_000], n_trees=40, max_depth=3)

    assert ((trees.margins(features[2_000:]) > 0) == targets[2_000:]).mean() > 0.98


def test_lasso_meets_optimality_conditions_and_drops_noise_features():
    rng, penalty = np.random.default_rng(0), 0.01
    features = rng.random((4_000, 12)) < 0.4
    targets = (
        rng.random(4_000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(int)

    intercept, weights = fit_lasso(features, targets, penalty)

    residuals = (targets - sigmoid(intercept + features @ weights)) / len(targets)
    assert (
        list(np.flatnonzero(weights)) == [0, 1]
        and np.abs(residuals @ features[:, 2:]).max() <= penalty
    )
    assert [residuals.sum(), *residuals @ features[:, :2]] == pytest.approx(
        [0, penalty, -penalty], abs=1e-5
    )


def test_sample_is_bounded_and_deduplicated_by_id_and_text(spark):
    docs = documents(
        spark,
        [
            *[(1, "a")] * 3,
            (2, "b"),
            (3, "b"),
            (4, "b"),
            (5, None),
            (6, "c"),
            (7, "d"),
            (None, "e"),
        ],
    )
    labels_df = labels(
        spark,
        [
            (1, 0),
            (1, 1),
            (2, 0),
            (3, 0),
            (4, 1),
            (5, 0),
            (6, None),
            (7, 2),
            (8, 1),
            (None, 1),
        ],
    )

    assert {
        row.text: row.label
        for row in sample_labelled_docs(docs, labels_df, 99).collect()
    } == {"a": 1, "b": 0, "": 0}
    assert sample_labelled_docs(docs, labels_df, 1).count() == 1
