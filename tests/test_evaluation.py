"""Tests for evaluation metrics on a stored table of predicted probabilities, against hand-computed results."""

import math

import pytest

from tests.support import append_input_tables, to_sorted_rows, user
from tripcast.operators.small import create_local_df
from tripcast.plans import evaluation
from tripcast.sources.tables import Table

# Maps user ID to (true label, predicted probability of class A); P(B) = 1 - P(A).
USERS = {"1": ("A", 0.75), "2": ("A", 0.5), "3": ("B", 0.5), "4": ("A", 0.0)}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("scores")
    source = append_input_tables(
        base_dir,
        train_users=[
            user(id, country_destination=label) for id, (label, _) in USERS.items()
        ],
    )
    rows = [
        row for id, (_, p) in USERS.items() for row in [(id, "A", p), (id, "B", 1 - p)]
    ]
    Table(spark, f"{base_dir}/scores").replace(
        create_local_df(spark, rows, "id string, country string, probability double")
    )
    return lambda job: to_sorted_rows(
        job(spark, source, scores_path=f"{base_dir}/scores")
    )


def test_log_loss_clips_zero_probability(run):
    total_loss_a = -math.log(0.75 * 0.5 * 1e-15)
    total_loss_b = math.log(2)

    assert run(evaluation.log_loss) == [
        pytest.approx(("A", 3, total_loss_a / 3, (total_loss_a + total_loss_b) / 4)),
        pytest.approx(("B", 1, total_loss_b, (total_loss_a + total_loss_b) / 4)),
    ]


def test_ranking_quality_breaks_ties_by_descending_class(run):
    rank_2_discount = 1 / math.log2(3)

    assert run(evaluation.ranking_quality)[:2] == [
        (1, 0.5, 0.5, 0.75, 0.75),
        pytest.approx(
            (2, 1, (2 + 2 * rank_2_discount) / 4, 1, (3 + rank_2_discount) / 4)
        ),
    ]


def test_confusion_matrix_breaks_ties_by_ascending_class(run):
    assert run(evaluation.confusion_matrix) == [
        ("A", "A", 2, 2 / 3, 2 / 3, 0.5),
        ("A", "B", 1, 1 / 3, 1.0, 0.5),
        ("B", "A", 1, 1.0, 1 / 3, 0.5),
        ("B", "B", 0, 0.0, 0.0, 0.5),
    ]


def test_probability_of_one_falls_in_last_calibration_bin(run):
    assert run(evaluation.calibration_table)[3:] == [
        ("B", 2, 1, 0.25, 0),
        ("B", 5, 2, 0.5, 0.5),
        ("B", 9, 1, 1, 0),
    ]


def test_auc_counts_ties_as_half(run):
    assert run(evaluation.class_auc) == [("A", 3, 1, 0.5), ("B", 1, 3, 0.5)]
