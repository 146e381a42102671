"""Tests for tuning, training, scoring and experiments on synthetic users whose destination follows a known rule."""

import numpy as np
import pandas as pd
import pytest

from tests.support import action, append_input_tables, to_sorted_rows, user
from tripcast.models.boosting import _ModelGroup
from tripcast.models.destination import Parameters
from tripcast.models.splitting import Regularisation
from tripcast.plans import experiments
from tripcast.plans.incremental import rescore_active_users
from tripcast.sources.inputs import read_table
from tripcast.sources.tables import Table
from tripcast.sources.versions import load_document
from tripcast.streaming.users import stream_score_users

FAST_PARAMS = Parameters(learning_rate=0.6, max_depth=2, n_estimators=6)
N_TRAIN, N_TEST = 300, 30


def expected_destination(n: int) -> str:
    """Return the label for user n: NBK (no booking) if age is null, QR if they viewed the map, otherwise XU."""
    return ("NBK", "QR", "XU")[n % 3]


def make_synthetic_tables() -> dict[str, list[dict]]:
    def make_user(n: int) -> dict:
        age = None if expected_destination(n) == "NBK" else 20.0 + n % 7
        first_active = 20220304101500 + 10**10 * (n % 5 == 0)
        return user(
            f"{n:03}",
            age=age,
            timestamp_first_active=first_active,
            country_destination=expected_destination(n),
        )

    user_indices = range(N_TRAIN + N_TEST)
    return {
        "train_users": [
            *map(make_user, user_indices[:N_TRAIN]),
            user("only one", country_destination="other"),
        ],
        "test_users": [
            *map(make_user, user_indices[N_TRAIN:]),
            make_user(0),
            {"id": "blank"},
        ],
        "sessions": [
            action(
                f"{n:03}", action="map" if expected_destination(n) == "QR" else "show"
            )
            for n in user_indices
        ],
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return append_input_tables(
        tmp_path_factory.mktemp("planted"), **make_synthetic_tables()
    )


def get_top_predictions(rankings_df) -> dict[str, str]:
    return dict(to_sorted_rows(rankings_df.where("rank = 1").select("id", "country")))


EXPECTED_PREDICTIONS = {
    str(n): expected_destination(n) for n in range(N_TRAIN, N_TRAIN + N_TEST)
}


def test_predictions_change_only_when_seed_changes(spark, source):
    runs = [Regularisation(), Regularisation(), Regularisation(seed=1)]

    result = experiments.training_stability(
        spark, source, parameters=FAST_PARAMS, runs=runs, n_folds=2
    ).toPandas()

    assert list(result.n_users) == [151, 150] * 3 and (result.accuracy > 0.6).all()
    assert (
        list(result["shift"] > 0) == list(result.seed == 1)
        and (result.agreement[:4] == 1).all()
    )


def test_only_the_user_in_a_singleton_class_is_misranked(spark, source):
    result = experiments.model_ranking_quality(spark, source, parameters=FAST_PARAMS)

    ranked_last_metrics = [
        (False, k, float(k >= 4), pytest.approx((k >= 4) / np.log2(5)))
        for k in range(1, 6)
    ]
    assert to_sorted_rows(result) == [
        *ranked_last_metrics,
        *((True, k, 1.0, 1.0) for k in range(1, 6)),
    ]


def test_time_holdout_trains_on_earlier_users_and_scores_later_users(
    spark, inputs, output
):
    append_input_tables(inputs, **make_synthetic_tables())
    holdout_user = user(
        "late", timestamp_first_active=20230101000000, country_destination="new"
    )
    source = append_input_tables(inputs, train_users=[holdout_user])

    rankings_df = experiments.time_holdout_top5(
        spark, source, output, parameters=FAST_PARAMS
    )

    assert get_top_predictions(rankings_df).keys() == {
        "late",
        *(f"{n:03}" for n in range(0, N_TRAIN, 5)),
    }
    assert rankings_df.where("country = 'new'").isEmpty()
    assert load_document(spark, f"{output}/report")["accuracy"] == round(60 / 61, 3)


def test_ablation_shows_user_and_activity_features_are_both_needed(spark, source):
    by_feature_set = (
        experiments.session_feature_ablation(spark, source, parameters=FAST_PARAMS)
        .toPandas()
        .groupby("feature_set")
    )

    accuracy = by_feature_set.accuracy.mean()
    assert (
        accuracy["both"] > 0.95
        and 0.55 < accuracy["user"] < 0.75
        and 0.55 < accuracy["activity"] < 0.75
    )
    assert set(by_feature_set.n_users.sum()) == {N_TRAIN}
    np.testing.assert_allclose(by_feature_set.majority_share.mean(), 1 / 3)


def test_informative_features_have_highest_importance(spark, source):
    result = (
        experiments.feature_importance(spark, source, parameters=FAST_PARAMS)
        .toPandas()
        .set_index("feature")
    )

    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance.is_monotonic_decreasing
    )
    assert result.importance[["age", "action_map", "action_show"]].sum() > 0.95
    assert result.n_splits["gender_female"] == 0
