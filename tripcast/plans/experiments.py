"""Boosted-tree experiments: out-of-sample evaluation, ablation, loss curves, feature importance and stability."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, col, count, count_if, lit, zip_with

from tripcast.functions.ranking import likeliest_class
from tripcast.functions.values import safe_divide
from tripcast.models.destination import DestinationModel, Parameters
from tripcast.models.labels import RANKING_COLUMNS, explode_probabilities
from tripcast.models.metrics import ranking_measures
from tripcast.models.splitting import Regularisation
from tripcast.models.tuning import N_FOLDS, Folded, grow_saving
from tripcast.operators.activity import active_ids, with_has_activity
from tripcast.operators.cleaning import FIRST_ACTIVE
from tripcast.operators.features import ACTIVITY_COLUMNS
from tripcast.operators.small import collect_at_most, create_local_df
from tripcast.operators.splits import filter_labelled
from tripcast.operators.vectors import FEATURES, used_positions
from tripcast.plans.features import MODEL_INPUTS, build_features
from tripcast.plans.training import train_model
from tripcast.schemas import LABEL
from tripcast.session import materialize, new_scratch_path
from tripcast.sources.inputs import Source, digest, fingerprint, read_table
from tripcast.sources.tables import Table
from tripcast.sources.versions import publish_report

# The default settings, followed by a different seed, no row subsampling and no feature subsampling.
STABILITY_RUNS = (
    Regularisation(),
    Regularisation(seed=1),
    Regularisation(row_share=1),
    Regularisation(feature_share=1),
)


def out_of_fold_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    parameters: Parameters = Parameters(),
    regularisation: Regularisation = Regularisation(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute out-of-fold class probabilities for every labelled user and write them to `<output>/scores`."""
    output = output or new_scratch_path(spark, "out-of-fold")
    cv_data = _build_cv_features(spark, source, output, n_folds, regularisation)
    scored = cv_data.score_out_of_fold(parameters)
    is_actual = (col("class_index") == col("label")).alias("is_actual")
    scores = explode_probabilities(scored, cv_data.labels).select(
        "id", "country", "fold", is_actual, "probability"
    )
    return Table(spark, f"{output}/scores").replace(scores)


def model_ranking_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    parameters: Parameters = Parameters(),
    regularisation: Regularisation = Regularisation(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Evaluate the model's out-of-fold top-five rankings, separately for users with and without activity.

    The hyperparameter search optimises accuracy, but the final output is a ranked list, and many users have no
    session data. Returns (has_activity, k, hit_rate, ndcg), for comparison with the `ranking_quality` baselines.
    """
    cv_data = _build_cv_features(
        spark,
        source,
        output or new_scratch_path(spark, "ranking-quality"),
        n_folds,
        regularisation,
    )
    scored = with_has_activity(
        cv_data.score_out_of_fold(parameters), read_table(spark, source, "sessions")
    )
    return ranking_measures(scored, by=["has_activity"])


def time_holdout_top5(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    held_out_from: int = 20230101000000,
    parameters: Parameters = Parameters(),
    regularisation: Regularisation = Regularisation(),
) -> DataFrame:
    """Backtest the model: train on users first active before `held_out_from` and rank destinations for the rest.

    Returns (id, rank, country, probability, actual), and reports the accuracy and the top-five hit rate.
    """
    output = output or new_scratch_path(spark, "time-holdout")
    features_df, layout = build_features(spark, source, output)
    holdout_ids = (
        read_table(spark, source, "train_users")
        .filter(col(FIRST_ACTIVE) >= held_out_from)
        .select("id")
    )
    train_df = materialize(
        filter_labelled(features_df).join(holdout_ids, "id", "left_anti")
    )
    holdout_df = (
        filter_labelled(features_df)
        .join(holdout_ids, "id", "left_semi")
        .select("id", col(LABEL).alias("actual"), FEATURES)
    )
    if train_df.isEmpty():
        ranked = create_local_df(spark, [], f"{RANKING_COLUMNS}, actual string")
    else:
        model = DestinationModel.fit(train_df, layout, parameters, regularisation)
        ranked = model.rank(holdout_df).select(
            "id", "rank", "country", "probability", "actual"
        )
    rankings = Table(spark, f"{output}/rankings").replace(ranked)

    is_first = col("rank") == 1
    is_hit = col("country") == col("actual")
    metric_aggs = (
        F.round(safe_divide(count_if(condition), count_if(is_first)), 3)
        for condition in (is_first & is_hit, is_hit)
    )
    accuracy, hit_rate = rankings.agg(*metric_aggs).first()
    summary = f"Held-out accuracy: {accuracy}, top-five hit rate: {hit_rate}"
    publish_report(
        spark, f"{output}/report", summary, accuracy=accuracy, hit_rate=hit_rate
    )
    return rankings


def session_feature_ablation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    parameters: Parameters = Parameters(),
    regularisation: Regularisation = Regularisation(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Measure the value of session data by cross-validating on active users with user features, activity features and both."""
    cv_data = _build_cv_features(
        spark,
        source,
        output or new_scratch_path(spark, "ablation"),
        n_folds,
        regularisation,
    )
    active_users = active_ids(read_table(spark, source, "sessions"))
    cv_data = cv_data._replace(
        rows=materialize(cv_data.rows.join(active_users, "id", "left_semi"))
    )
    activity_positions = cv_data.layout.positions_of(ACTIVITY_COLUMNS)
    feature_sets = {
        "user": sorted(set(range(len(cv_data.layout))) - set(activity_positions)),
        "activity": activity_positions,
        "both": None,
    }
    trials = [(name, fold) for name in feature_sets for fold in cv_data.folds]
    with cv_data.booster(
        [parameters.as_fit(fold, feature_sets[name]) for name, fold in trials]
    ) as booster:
        forests = booster.grow_to(parameters.n_estimators)
    curves = cv_data.measure(
        [(forest, [fold]) for forest, (_, fold) in zip(forests, trials, strict=True)]
    )

    fold_counts = (
        cv_data.rows.groupBy("fold", "label")
        .count()
        .groupBy("fold")
        .agg(F.sum("count"), F.max("count"))
    )
    fold_stats = {
        fold: (n_users, n_majority / n_users)
        for fold, n_users, n_majority in collect_at_most(fold_counts, n_folds, "folds")
    }
    results = []
    for trial, (name, fold) in enumerate(trials):
        point = (
            curves.get((trial, parameters.n_estimators))
            if len(fold_stats) > 1
            else None
        )
        metrics = (
            (point.n_right / point.n_users, point.log_loss) if point else (None, None)
        )
        results.append((name, fold, *fold_stats.get(fold, (0, None)), *metrics))
    schema = "feature_set string, fold int, n_users bigint, majority_share double, accuracy double, log_loss double"
    return create_local_df(spark, results, schema)


def boosting_loss_curve(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    parameters: Parameters = Parameters(
        learning_rate=0.1, max_depth=4, n_estimators=50
    ),
    regularisation: Regularisation = Regularisation(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute training and validation log loss per boosting round, to choose the number of rounds.

    The last fold is held out for validation. Training is checkpointed to `<output>/growing` so that an interrupted
    run can resume. The final model is truncated at the lowest validation loss and saved to `<output>/model`.
    """
    output = output or new_scratch_path(spark, "loss-curve")
    run_id = fingerprint(spark, source, MODEL_INPUTS)
    cv_data = _build_cv_features(spark, source, output, n_folds, regularisation, run_id)
    *train_folds, valid_fold = cv_data.folds
    run_id = digest(run_id, regularisation, n_folds)
    [[forest]] = grow_saving(
        cv_data,
        [parameters.as_fit(valid_fold)],
        [parameters.n_estimators],
        f"{output}/growing",
        run_id,
    )
    curves = cv_data.measure([(forest, train_folds), (forest, [valid_fold])])

    points = []
    for round_no in range(1, forest.rounds + 1):
        valid_point = curves.get((1, round_no))
        valid_metrics = (
            (valid_point.log_loss, valid_point.n_right / valid_point.n_users)
            if valid_point
            else (None, None)
        )
        points.append((round_no, curves[0, round_no].log_loss, *valid_metrics))
    best_round, *_ = min(points, key=lambda point: point[2] or 0)
    best_parameters = parameters._replace(n_estimators=best_round)
    best_model = DestinationModel(
        forest.cut(best_round),
        cv_data.layout,
        cv_data.labels,
        best_parameters,
        regularisation,
    )
    best_model.save(spark, f"{output}/model")
    schema = "round_no int, train_loss double, valid_loss double, valid_accuracy double, is_best boolean"
    return create_local_df(
        spark, ((*point, point[0] == best_round) for point in points), schema
    )


def feature_importance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    parameters: Parameters = Parameters(),
    regularisation: Regularisation = Regularisation(),
) -> DataFrame:
    """Rank the features present in the training data by their share of the total split gain."""
    features, model = train_model(
        spark,
        source,
        output or new_scratch_path(spark, "importance"),
        parameters,
        regularisation,
    )
    (n_splits, importance), names = model.split_statistics(), model.layout.names
    positions = used_positions(filter_labelled(features.rows), features.layout)
    ranked_positions = sorted(
        positions, key=lambda position: (-importance[position], names[position])
    )
    rows = (
        (names[p], int(n_splits[p]), float(importance[p]), rank)
        for rank, p in enumerate(ranked_positions, start=1)
    )
    return create_local_df(
        spark, rows, "feature string, n_splits bigint, importance double, rank int"
    )


def training_stability(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    parameters: Parameters = Parameters(),
    runs: Sequence[Regularisation] = STABILITY_RUNS,
    n_folds: int = 5,
) -> DataFrame:
    """Measure how out-of-fold predictions vary with the seed or subsampling alone, to separate real gains from noise.

    Returns one row per run and fold. `agreement` is the fraction of users whose predicted class matches the first
    run's, and `shift` is the mean total variation distance between a user's probabilities and the first run's.
    """
    cv_data = _build_cv_features(
        spark, source, output or new_scratch_path(spark, "stability"), n_folds, runs[0]
    )
    run_scores = [
        cv_data._replace(regularisation=regularisation).score_out_of_fold(parameters)
        for regularisation in runs
    ]
    all_scores = reduce(
        DataFrame.union,
        (df.withColumn("run", lit(run)) for run, df in enumerate(run_scores)),
    )
    probs = col("probabilities")
    baseline_probs = col("first")
    l1_distance = aggregate(
        zip_with(probs, baseline_probs, lambda p, q: F.abs(p - q)),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    metrics_df = (
        all_scores.join(run_scores[0].select("id", probs.alias("first")), "id")
        .groupBy("run", "fold")
        .agg(
            count("*"),
            avg((likeliest_class(probs) == col("label")).cast("double")),
            avg(
                (likeliest_class(probs) == likeliest_class(baseline_probs)).cast(
                    "double"
                )
            ),
            avg(l1_distance / 2),
        )
    )
    metrics_by_run_fold = {
        (run, fold): values
        for run, fold, *values in collect_at_most(
            metrics_df, len(runs) * n_folds, "folds"
        )
    }

    def build_row(run: int, fold: int) -> tuple:
        n_users, *metrics = metrics_by_run_fold.get((run, fold), [0])
        has_train_and_valid_rows = n_users and len(metrics_by_run_fold) > len(runs)
        sampling_params = runs[run].row_share, runs[run].feature_share, runs[run].seed
        return (
            run,
            fold,
            *sampling_params,
            n_users,
            *(metrics if has_train_and_valid_rows else [None] * 3),
        )

    schema = """run int, fold int, row_sampling double, feature_sampling double, seed int, n_users bigint,
        accuracy double, agreement double, shift double"""
    return create_local_df(
        spark,
        (build_row(run, fold) for run in range(len(runs)) for fold in cv_data.folds),
        schema,
    )


def _build_cv_features(
    spark: SparkSession,
    source: Source,
    output: str,
    n_folds: int,
    regularisation: Regularisation,
    run_id: str | None = None,
) -> Folded:
    features_df, layout = build_features(spark, source, output, run_id)
    return Folded.of(filter_labelled(features_df), layout, n_folds, regularisation)
