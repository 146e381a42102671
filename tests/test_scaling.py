"""Tests for query plan properties that only matter at scale: pruning, shuffles, broadcasts and data skew."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    action,
    counting_scans,
    append_input_tables,
    get_physical_plan,
    user,
)
from tripcast.models.segment_rates import SegmentRates
from tripcast.operators import activity
from tripcast.operators.activity import aggregate_activity, device_totals
from tripcast.operators.features import encode_users, fit_one_hot_layout
from tripcast.plans import diagnostics
from tripcast.plans.activity_reports import user_activity_summary
from tripcast.plans.diagnostics import count_feature_correlation
from tripcast.plans.features import (
    feature_table,
    feature_table_active,
    session_features,
    summed,
)
from tripcast.schemas import CATEGORICAL_COLUMNS
from tripcast.session import preferring
from tripcast.sources import tables
from tripcast.sources.inputs import read_table, read_users
from tripcast.sources.tables import Table
from tripcast.streaming.runtime import deduplicate_stream
from tripcast.streaming.users import stream_score_users


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Simulate cluster-scale planning: disable automatic broadcasts and lower the skew threshold to 10 KB."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with preferring(spark, spark_conf):
        yield


def test_user_encoding_uses_broadcast_hash_joins_without_shuffle(spark, sample):
    users_df = read_users(spark, sample)

    plan = get_physical_plan(
        encode_users(users_df, fit_one_hot_layout(users_df), ["id"])
    )

    assert (
        plan.count("BroadcastHashJoin")
        == plan.count("Exchange")
        == len(CATEGORICAL_COLUMNS)
    )
    assert "element_at" not in plan and "date_first_booking" not in plan


def test_sessions_are_partially_aggregated_before_single_shuffle(spark, sample):
    sessions_df = read_table(spark, sample, "sessions")

    plan = get_physical_plan(aggregate_activity(sessions_df))

    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1
        and "partial_sum" in plan.partition("Exchange")[2]
    )
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(device_type)]"
        in get_physical_plan(device_totals(sessions_df))
    )


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [
        (feature_table, 1),
        (session_features, 1),
        (feature_table_active, 1),
        (count_feature_correlation, 1),
        (user_activity_summary, 2),
    ],
)
def test_session_scan_count_per_job(spark, inputs, job, n_scans):
    source = append_input_tables(
        inputs, train_users=[user("a")], test_users=[], sessions=[action("a")] * 1_000
    )

    with counting_scans(spark, 1_000) as scans:
        job(spark, source).collect()

    assert len(scans) == n_scans


def test_reading_an_upserted_table_does_not_shuffle_its_rows(spark, output):
    table = Table(spark, output, key=["id"])
    table.replace(spark.range(1_000))
    table.add(spark.range(5))

    assert "SortMergeJoin" not in get_physical_plan(table.read())


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin(skew=true)")],
)
def test_lookup_uses_broadcast_join_when_small_and_skew_join_otherwise(
    spark, output, monkeypatch, limit, expected
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", limit)
    language = when(col("id") % 2 == 0, "hot").otherwise(
        (col("id") % 1_000).cast("string")
    )
    constant_cols = dict.fromkeys(
        ["gender", "signup_app", "country_destination"], lit("x")
    )
    users_df = spark.range(0, 100_000, 1, 8).withColumns(
        {"language": language, **constant_cols}
    )

    scored_df = SegmentRates.fit(users_df).save(output).predict(users_df)

    assert scored_df.toArrow().num_rows == 100_000
    assert expected in get_physical_plan(scored_df)


def test_events_are_partially_deduplicated_before_shuffle(spark, output):
    spark.range(0, 30_000, 1, 1).select(lit(7).alias("event_id")).write.parquet(
        f"{output}/feed"
    )
    stream_df = deduplicate_stream(
        spark.readStream.schema("event_id int").parquet(f"{output}/feed"), ["event_id"]
    )

    query = (
        stream_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{output}/state")
    )
    query.awaitTermination()

    [state] = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 1 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_device_ranking_is_materialized_once_for_session_aggregates(spark, inputs):
    source = append_input_tables(
        inputs, sessions=[action("a", "Phone", 2.0), action("a", "Watch", 1.0)]
    )

    with summed(read_table(spark, source, "sessions")) as aggregates:
        assert "Window" not in get_physical_plan(aggregates.leading)
        assert sorted(aggregates.leading.collect()) == [
            ("a", "Phone", 2.0, 1),
            ("a", "Watch", 1.0, 2),
        ]


def test_additive_layers_are_aggregated_only_after_shuffle_with_bounded_task_size(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "ADDED_ROWS_PER_TASK", 100)
    table = Table(spark, output, key=["id"], additive=True)
    for n_rows in (1_000, 100):
        table.add(spark.range(n_rows).withColumn("amount", lit(1)))

    assert "Aggregate" not in get_physical_plan(table.read()).partition("Exchange")[2]
    assert table.read().rdd.getNumPartitions() == 11
    assert sorted(table.read().collect()) == [(n, 1 + (n < 100)) for n in range(1_000)]
    assert (
        "Exchange" not in get_physical_plan(table.read_increments())
        and table.read_increments().count() == 1_100
    )


def test_training_and_stream_scoring_share_one_session_aggregation(spark, inputs):
    source = append_input_tables(
        inputs,
        train_users=[user("a")],
        test_users=[user("b")],
        sessions=[action("a"), action("b")],
    )

    with mock.patch.object(activity, "melt", wraps=activity.melt) as melt_spy:
        assert stream_score_users(spark, source).collect() == [("b", 1, "XU", 1.0)]

    assert melt_spy.call_count == 1


def test_correlation_job_aggregates_counts_over_small_input_partitions(
    spark, inputs, monkeypatch
):
    for i in range(12):
        source = append_input_tables(inputs, sessions=[action(str(i))])
    partition_counts = []

    def action_counts_spy(sessions_df):
        partition_counts.append(sessions_df.rdd.getNumPartitions())
        return activity.action_counts(sessions_df)

    monkeypatch.setattr(diagnostics, "action_counts", action_counts_spy)
    # Raise the file open cost so the planner treats each file as 16 MB.
    with preferring(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        count_feature_correlation(spark, source)

    assert (
        partition_counts == [12]
        and spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    )
