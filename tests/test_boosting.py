"""Tests for the distributed booster: parity with a brute-force reference, determinism, recovery and resource use."""

import math
import pickle
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, create_map, desc, lit, when

from tripcast.models import boosting, histograms, inference
from tripcast.models.binning import Bins, fit_bins
from tripcast.models.boosting import Booster
from tripcast.models.destination import read_forests, write_forests
from tripcast.models.forest import Forest
from tripcast.models.inference import explain, learning_curves, predict
from tripcast.models.splitting import FitSpec, Regularisation
from tripcast.operators.small import create_local_df
from tripcast.session import preferring
from tripcast.sources.versions import current_version

N_ROWS, N_FEATURES, N_CLASSES = 400, 6, 3
NO_SUBSAMPLING = Regularisation(row_share=1, feature_share=1, max_bins=N_ROWS)

_rng = np.random.default_rng(0)
DENSE_FEATURES = (
    _rng.integers(-4, 6, (N_ROWS, N_FEATURES))
    / 2
    * (_rng.random((N_ROWS, N_FEATURES)) < 0.7)
)
LABELS = np.digitize(
    DENSE_FEATURES[:, 0]
    + DENSE_FEATURES[:, 1] * (DENSE_FEATURES[:, 2] < 0)
    + _rng.normal(0, 0.4, N_ROWS),
    [-0.5, 0.8],
)


def make_training_df(spark, dense_features, labels):
    rows = (
        (
            str(n),
            label,
            n % 3,
            {index: value for index, value in enumerate(row) if value},
        )
        for n, (row, label) in enumerate(zip(dense_features, labels, strict=True))
    )
    return create_local_df(
        spark, rows, "id string, label int, fold int, features map<int, double>"
    ).coalesce(2)


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, DENSE_FEATURES.tolist(), LABELS.tolist())


@pytest.fixture(scope="module")
def forest(rows):
    return grow(rows, [FitSpec(3, 0.3, held_out=0)], 4)[0]


def grow(rows, fit_specs, n_rounds, regularisation=Regularisation(), start=None):
    with Booster(
        rows, N_CLASSES, N_FEATURES, fit_specs, regularisation, start
    ) as booster:
        return booster.grow_to(n_rounds)


def probabilities(rows, forest) -> np.ndarray:
    return np.array([row.probabilities for row in predict(rows, forest).collect()])


def assert_identical(actual_forest, expected_forest):
    for actual, expected in zip(actual_forest, expected_forest, strict=True):
        np.testing.assert_array_equal(actual, expected)


def brute_force_tree(x, gradient, hessian, depth) -> np.ndarray:
    """Fit a tree by trying every threshold of every feature at each node, and return each row's Newton step."""

    def node_score(mask) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    candidate_splits = (
        [column > threshold for column in x.T for threshold in np.unique(column)]
        if depth
        else []
    )
    valid_splits = [
        mask
        for mask in candidate_splits
        if min(hessian[mask].sum(), hessian[~mask].sum()) >= 1
    ]
    best_split = max(
        valid_splits,
        key=lambda mask: node_score(mask) + node_score(~mask),
        default=None,
    )
    steps = np.full(len(x), -gradient.sum() / (hessian.sum() + 1))
    if best_split is not None and node_score(best_split) + node_score(
        ~best_split
    ) > node_score(slice(None)):
        for mask in (best_split, ~best_split):
            steps[mask] = brute_force_tree(
                x[mask], gradient[mask], hessian[mask], depth - 1
            )
    return steps


def brute_force_probabilities(depth, learning_rate, n_rounds) -> np.ndarray:
    scores = np.zeros((N_ROWS, N_CLASSES))
    for _ in range(n_rounds + 1):
        p = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        for k in range(N_CLASSES):
            scores[:, k] += learning_rate * brute_force_tree(
                DENSE_FEATURES,
                p[:, k] - (LABELS == k),
                2 * p[:, k] * (1 - p[:, k]),
                depth,
            )
    return p


def test_matches_brute_force_without_subsampling(rows):
    deep, shallow = grow(rows, [FitSpec(3, 0.3), FitSpec(1, 0.5)], 3, NO_SUBSAMPLING)

    np.testing.assert_allclose(
        probabilities(rows, deep), brute_force_probabilities(3, 0.3, 3), atol=1e-4
    )
    np.testing.assert_allclose(
        probabilities(rows, shallow), brute_force_probabilities(1, 0.5, 3), atol=1e-4
    )


def test_model_is_independent_of_partitioning_and_merge_strategy(
    spark, rows, forest, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_SCORES_PER_TASK", 250)
    monkeypatch.setattr(boosting, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(boosting, "MERGE_FAN_IN", 3)

    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        [actual] = grow(rows.orderBy(desc("id")), [FitSpec(3, 0.3, held_out=0)], 4)

    assert_identical(actual, forest)


def test_histograms_over_memory_budget_are_aggregated_in_multiple_passes(
    rows, forest, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_HISTOGRAM_BYTES", 1)

    assert_identical(grow(rows, [FitSpec(3, 0.3, held_out=0)], 2)[0], forest.cut(2))


def test_model_is_independent_of_other_fits_and_held_out_labels(rows, forest):
    relabelled_df = rows.withColumn(
        "label", when(col("fold") == 0, 1).otherwise(col("label"))
    )

    restricted, unrestricted = grow(
        relabelled_df,
        [FitSpec(4, 0.1, positions=(1, 3)), FitSpec(3, 0.3, held_out=0)],
        4,
    )

    assert_identical(unrestricted, forest)
    assert set(restricted.feature.ravel()) == {-1, 1, 3}


def test_concurrent_folds_return_models_in_input_order(rows):
    fit_specs = [
        FitSpec(2, 0.3, held_out=1),
        FitSpec(2, 0.3, held_out=0),
        FitSpec(1, 0.1, held_out=1),
    ]

    for fit_spec, actual in zip(fit_specs, grow(rows, fit_specs, 2), strict=True):
        assert_identical(actual, grow(rows, [fit_spec], 2)[0])


def test_resuming_from_saved_forest_gives_identical_model(spark, rows, forest, output):
    write_forests(spark, output, [forest.cut(2)])

    [resumed] = grow(
        rows,
        [FitSpec(3, 0.3, held_out=0)],
        4,
        start=read_forests(spark, current_version(spark, output)),
    )

    assert_identical(resumed, forest)


def test_cache_eviction_does_not_change_model(spark, rows, forest, monkeypatch):
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 2)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs

    with Booster(rows, N_CLASSES, N_FEATURES, [FitSpec(3, 0.3, held_out=0)]) as booster:
        for n_rounds in range(1, 5):
            [actual] = booster.grow_to(n_rounds)
            for rdd in get_cached_rdds().values():
                rdd.unpersist(True)

    assert_identical(actual, forest)


def test_rdds_are_unpersisted_after_fit(spark, rows):
    n_cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())

    grow(rows, [FitSpec(1, 0.3)], 3)

    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= n_cached_before


def test_each_tree_subsamples_about_half_of_rows_and_features(forest):
    hessian_per_row = 2 * (1 / 3) * (2 / 3)

    assert forest.cover[0, 0, 0] / hessian_per_row == pytest.approx(
        N_ROWS * 2 / 3 / 2, rel=0.2
    )
    assert (
        max(len(set(tree) - {-1}) for trees in forest.feature for tree in trees)
        == N_FEATURES / 2
    )


def test_learning_curves_match_predictions(rows, forest):
    curve = {
        point.round_no: point
        for point in learning_curves(rows, [(forest, [0])]).collect()
    }

    p = probabilities(rows, forest.cut(3))[::3]
    y_true = LABELS[::3]
    assert (curve[3].n_users, curve[3].n_right) == (
        len(y_true),
        (p.argmax(axis=1) == y_true).sum(),
    )
    assert curve[3].log_loss == pytest.approx(
        -np.log(p[np.arange(len(y_true)), y_true]).mean()
    )
    assert (
        curve[4].log_loss
        < curve[1].log_loss
        < curve[0].log_loss
        == pytest.approx(math.log(N_CLASSES))
    )


def test_contributions_sum_to_predicted_class_score(rows, forest):
    def raw_score(x, k) -> float:
        total = 0.0
        for feature, threshold, value in zip(
            forest.feature[:, k], forest.threshold[:, k], forest.value[:, k]
        ):
            node = 0
            while feature[node] >= 0:
                node = 2 * node + 1 + (x[feature[node]] > threshold[node])
            total += value[node]
        return total

    explanations = explain(rows, forest).collect()

    assert [row.class_index for row in explanations] == probabilities(
        rows, forest
    ).argmax(axis=1).tolist()
    for x, row in zip(DENSE_FEATURES, explanations, strict=True):
        assert row.baseline + sum(row.contributions.values()) == pytest.approx(
            raw_score(x, row.class_index), abs=1e-5
        )
    assert (
        np.argmax(
            [
                sum(row.contributions.get(p, 0) for row in explanations)
                for p in range(N_FEATURES)
            ]
        )
        == 0
    )


@pytest.mark.parametrize(
    "amounts", [[0.0], [math.inf, -math.inf, math.nan, 1e-320, -1e-320, 1e308, 0.1]]
)
def test_extreme_or_missing_features_give_valid_probabilities(spark, amounts):
    edge_case_df = make_training_df(
        spark,
        [[amount] for amount in amounts] * 30,
        [n % 2 for n in range(len(amounts))] * 30,
    )

    p = probabilities(
        edge_case_df, grow(edge_case_df, [FitSpec(3, 0.3)], 2, NO_SUBSAMPLING)[0]
    )

    np.testing.assert_allclose(p.sum(axis=1), 1)
    assert (p[:, 2] < 1 / N_CLASSES).all()


def test_continuous_feature_gets_equal_frequency_bins(spark):
    values = np.random.default_rng(1).lognormal(5, 3, 4_000)

    bins = fit_bins(
        make_training_df(spark, values[:, None].tolist(), [0] * len(values)),
        len(values),
        1,
        16,
    )

    np.testing.assert_allclose(
        np.bincount(np.searchsorted(bins.upper, values)), [250] * 16, atol=5
    )


@pytest.mark.parametrize(
    ("level", "slots"),
    [(0, [[0, -1, -1], [1, -1, -1]]), (1, [[-1, -1, 0], [-1, -1, 1]])],
)
def test_derivatives_packed_into_int64_sum_exactly_over_many_rows(level, slots):
    n_rows, n_blocks = 30_000, 10
    vectors = pa.array([[(0, 1.0)]] * n_rows, pa.map_(pa.int32(), pa.float64()))
    batch = pa.record_batch(
        {
            "seed": np.arange(n_rows),
            "label": np.zeros(n_rows, np.int16),
            "features": vectors,
        }
    )
    bins = Bins(*map(np.array, ([0], [1.0], [0.0], [0], [1])))
    sampling_spec = [([0], np.ones((2, 2), bool))], np.uint64(1), 1
    binned = histograms.pack_block(
        batch.append_column("seen", pa.repeat(True, n_rows)), bins, [Forest.empty(2, 1)]
    )
    scored = histograms.select_rows(binned, 0, [0], 2, sampling_spec)

    partials = histograms.sum_nodes(
        [scored] * n_blocks,
        bins,
        level,
        np.array([[[0, -1, -1]] * 2]),
        np.array([slots]),
    )

    assert histograms.BlockSample(*scored[2][0]).derivatives.dtype == np.int64
    derivatives_per_row = np.array([[-0.5 + 0.5j] * 2, [0.5 + 0.5j] * 2])
    np.testing.assert_array_equal(
        histograms.merge_partial_histograms(partials, (2, 2)),
        derivatives_per_row * n_rows * n_blocks,
    )


def test_blocks_are_cached_deserialized_with_disk_fallback(spark, rows):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    existing_rdd_ids = set(get_cached_rdds())

    with Booster(rows, N_CLASSES, N_FEATURES, [FitSpec(1, 0.3)]) as booster:
        booster.grow_to(1)
        storage_levels = [
            rdd.getStorageLevel()
            for rdd_id, rdd in get_cached_rdds().items()
            if rdd_id not in existing_rdd_ids
        ]

    assert storage_levels and all(
        level.deserialized() and level.useDisk() for level in storage_levels
    )


def test_partition_count_bounds_task_size_and_is_multiple_of_cores():
    assert (
        boosting._choose_num_partitions(5 * boosting.MAX_SCORES_PER_TASK, cores=4) == 8
    )


def test_folds_share_binned_rows_and_train_round_robin(rows, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_CONCURRENT_FOLDS", 1)
    group_cls = boosting._ModelGroup

    with (
        mock.patch.object(
            boosting, "cached_blocks", wraps=boosting.cached_blocks
        ) as cached_blocks_spy,
        mock.patch.object(
            group_cls, "_grow_round", autospec=True, side_effect=group_cls._grow_round
        ) as grow_round_spy,
    ):
        grow(rows, [FitSpec(1, 0.3, held_out=fold) for fold in range(3)], 2)

    call_order = [call.args[0] for call in grow_round_spy.call_args_list]
    assert (
        cached_blocks_spy.call_count == 1
        and call_order[:3] == call_order[3:]
        and len(set(call_order)) == 3
    )


def test_contributions_are_computed_in_bounded_batches(rows, forest, monkeypatch):
    expected = explain(rows, forest).toArrow().to_pylist()
    monkeypatch.setattr(
        inference, "MAX_DENSE_CELLS", 10 * len(np.unique(forest.feature))
    )
    monkeypatch.setattr(
        type(rows),
        "mapInArrow",
        lambda self, func, _: list(func(self.toArrow().to_batches())),
    )

    batches = explain(rows, forest)

    assert (
        max(map(len, batches)) == 10
        and pa.Table.from_batches(batches).to_pylist() == expected
    )


def make_sampled_flag_block(n_rows, feature_subsets):
    """Return bins for 20 binary features and a sampled block with all of them set, with one model per feature subset."""
    positions = np.arange(20)
    vectors = pa.array(
        [[(position, 1.0) for position in positions]] * n_rows,
        pa.map_(pa.int32(), pa.float64()),
    )
    columns = {
        "seed": np.arange(n_rows),
        "label": np.zeros(n_rows, np.int16),
        "features": vectors,
    }
    batch = pa.record_batch(columns | {"seen": pa.repeat(True, n_rows)})
    bins = Bins(positions, np.ones(20), np.zeros(20), positions, positions + 1)
    feature_masks = [
        ([model], np.tile([*np.isin(positions, subset), True], (2, 1)))
        for model, subset in enumerate(feature_subsets)
    ]
    binned = histograms.pack_block(
        batch, bins, [Forest.empty(2, 1)] * len(feature_subsets)
    )
    return bins, histograms.select_rows(
        binned, 0, range(len(feature_subsets)), 2, (feature_masks, np.uint64(1), 1)
    )


def test_unpickled_derivatives_use_numpy_scatter_add_fast_path_dtype():
    bins, scored = make_sampled_flag_block(10, [range(20)])
    splits = np.array([[[0, -1, -1]] * 2])
    slots = np.array([[[-1, -1, 0], [-1, -1, 1]]])

    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        partials = list(
            histograms.sum_nodes(
                [pickle.loads(pickle.dumps(scored))], bins, 1, splits, slots
            )
        )

    assert add_spy.at.called and all(
        call.args[2].dtype is np.dtype(np.int64) for call in add_spy.at.call_args_list
    )
    np.testing.assert_array_equal(
        histograms.merge_partial_histograms(partials, (2, 21)),
        [[-5 + 5j] * 21, [5 + 5j] * 21],
    )


def test_block_sample_is_pruned_to_model_feature_subset():
    _, (_, _, samples) = make_sampled_flag_block(10, [[3, 7], range(20)])

    subset_sample, full_sample = (histograms.BlockSample(*fields) for fields in samples)

    assert subset_sample.strips.tolist() == [[3, 7, 20, 21, 21, 21, 21, 21]] * 10
    assert [
        len(histograms.Block(*sample.block).rows)
        for sample in (subset_sample, full_sample)
    ] == [30, 210]


def test_stale_scores_are_unpersisted_after_root_histograms_are_aggregated(
    rows, monkeypatch
):
    states_by_group = {}
    still_cached = []
    original_sum = boosting._ModelGroup._sum

    def sum_spy(group, trees, nodes, level):
        states_by_group.setdefault(group, set()).add(group._state)
        if level:
            still_cached.extend(
                state.is_cached for state in states_by_group[group] - {group._state}
            )
        return original_sum(group, trees, nodes, level)

    monkeypatch.setattr(boosting._ModelGroup, "_sum", sum_spy)
    grow(rows, [FitSpec(2, 0.3, held_out=fold) for fold in range(3)], 3)

    assert still_cached and not any(still_cached)


def test_blocks_exceed_default_arrow_batch_size_unless_configured(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    large_df = spark.range(24_000).withColumns(
        {"label": lit(0), "features": create_map(lit(0), lit(1.0))}
    )

    def count_blocks_per_task() -> float:
        with Booster(large_df, N_CLASSES, N_FEATURES, [FitSpec(1, 0.3)]) as booster:
            return booster._blocks.count() / booster._blocks.getNumPartitions()

    assert count_blocks_per_task() == 1 and spark.conf.get(config_key, None) is None
    with preferring(spark, {config_key: "5000"}):
        assert count_blocks_per_task() == 3


def test_histogram_passes_exclude_scores_and_checkpoints_exclude_samples(
    rows, monkeypatch
):
    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", 2)

    with Booster(rows, N_CLASSES, N_FEATURES, [FitSpec(2, 0.3)]) as booster:
        booster.grow_to(2)
        [group] = booster._cohorts
        checkpointed = group._state.collect()

        assert group._state.isCheckpointed() and not any(
            samples for _, _, samples in checkpointed
        )
        assert sum(scores.size for _, scores, _ in checkpointed) == N_ROWS * N_CLASSES
        assert {tuple(map(len, record)) for record in group._sampled.collect()} == {
            (0, 0, 1)
        }
