"""Approximate aggregations using sketches. Each scans its input once and shuffles only bounded-size summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tripcast.functions.values import (
    array_literal,
    nan_to_null,
    fill_not_provided,
    present,
)
from tripcast.operators.activity import unpivot_actions
from tripcast.operators.ordering import value_at_rank
from tripcast.operators.vocabulary import PAIR_COLUMNS
from tripcast.schemas import ACTION_COLUMNS, CATEGORICAL_COLUMNS
from tripcast.session import new_scratch_path, preferring
from tripcast.sources.inputs import Source, fingerprint, read_table, read_users
from tripcast.sources.tables import Table

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_BITS = 14

PERCENTS = (1, 25, 50, 75, 95, 99)

# A sketch's relative rank error is at most 1 / QUANTILE_ACCURACY. Sampling it at QUANTILE_POINTS evenly spaced
# quantiles adds at most half their spacing to the error.
QUANTILE_ACCURACY = 2_500
QUANTILE_POINTS = 2_000

# Tracking this many ids overestimates each count by at most 0.022% of the total row count.
TRACKED_USERS = 10_000

TASKS_PER_MERGE = 1_000

# By default, Spark falls back to sort-based aggregation above 128 groups, which would sort every input row.
_KEEP_SKETCHES_IN_MEMORY = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def approx_vocabulary_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of id and categorical columns, which determines the shape of the encoded tables."""

    def estimate_cardinalities(df: DataFrame, columns: list[str]) -> DataFrame:
        partial_aggs = (
            struct(count(name).alias("n"), _hll_sketch(name).alias("sketch"))
            for name in columns
        )
        final_aggs = (
            struct(
                lit(name).alias("column_name"),
                coalesce(F.sum(f"{name}.n"), lit(0)).alias("n_present"),
                _estimate_distinct(hll_union_agg(f"{name}.sketch")).alias(
                    "approx_distinct"
                ),
            )
            for name in columns
        )
        bucket_sketches = (
            df.groupBy(_merge_bucket()).agg(*partial_aggs).toDF("group", *columns)
        )
        return bucket_sketches.agg(array(*final_aggs).alias("sizes")).select(
            inline("sizes")
        )

    user_cardinalities = estimate_cardinalities(
        read_users(spark, source), ["id", *CATEGORICAL_COLUMNS]
    )
    return user_cardinalities.union(
        estimate_cardinalities(
            read_table(spark, source, "sessions"),
            ["user_id", *ACTION_COLUMNS, "device_type"],
        )
    )


def sketch_users_per_action(sessions: DataFrame) -> DataFrame:
    """Return (column_name, value, users) with an HLL sketch of the user ids for each action, type and detail."""
    return (
        unpivot_actions(sessions, "user_id")
        .groupBy(*PAIR_COLUMNS, _merge_bucket())
        .agg(_hll_sketch("user_id").alias("users"))
        .groupBy(*PAIR_COLUMNS)
        .agg(hll_union_agg("users").alias("users"))
    )


def approx_users_per_action(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct users per count feature in the session log, the session feed and both combined.

    Estimates come from the sketches in `<output>/summaries`. Later runs are incremental: unchanged inputs are
    skipped and changed ones are merged into their existing sketches, so the feed only needs to contain new activity.
    """
    output = output or new_scratch_path(spark, "action-users")
    summaries = []
    for name in ("sessions", "session_feed"):
        table = Table(spark, f"{output}/summaries/{name}")
        batch_id = fingerprint(spark, source, [name])
        if batch_id not in table.batches():
            sketches = sketch_users_per_action(read_table(spark, source, name))
            if table.exists():
                sketches = (
                    sketches.union(table.read())
                    .groupBy(*PAIR_COLUMNS)
                    .agg(hll_union_agg("users").alias("users"))
                )
            with preferring(spark, _KEEP_SKETCHES_IN_MEMORY):
                table.replace(sketches, batch_id)
        summaries.append(table.read().withColumn(name, col("users")))
    sketch_columns = {
        "users_log": "sessions",
        "users_feed": "session_feed",
        "users_all": "users",
    }
    estimates = (
        _estimate_distinct(hll_union_agg(column, True)).alias(name)
        for name, column in sketch_columns.items()
    )
    return (
        DataFrame.unionByName(*summaries, allowMissingColumns=True)
        .groupBy(*PAIR_COLUMNS)
        .agg(*estimates)
    )


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate action duration quantiles per device, for choosing outlier bounds on the long-tailed distribution."""
    sessions = read_table(spark, source, "sessions")
    durations = sessions.select(
        fill_not_provided("device_type").alias("device_type"),
        nan_to_null("secs_elapsed").alias("secs"),
    )
    fractions_sql = ", ".join(
        f"{(point + 0.5) / QUANTILE_POINTS}D" for point in range(QUANTILE_POINTS)
    )
    percentile_agg = expr(
        f"percentile_approx(secs, array({fractions_sql}), {QUANTILE_ACCURACY})"
    )
    grouped = durations.filter(present("secs")).groupBy("device_type", _merge_bucket())
    bucket_quantiles = grouped.agg(
        count("*").alias("n"), percentile_agg.alias("points")
    )
    running_total = F.sum("n").over(Window.partitionBy("device_type").orderBy("secs"))
    points = bucket_quantiles.withColumn("secs", explode("points")).select(
        "device_type", "n", "secs"
    )
    ranked = points.withColumns(
        {
            "running": running_total,
            "total": F.sum("n").over(Window.partitionBy("device_type")),
        }
    )
    quantiles = array(
        *(value_at_rank("secs", col("total") * percent / 100) for percent in PERCENTS)
    )
    row_count = expr(f"sum(n) div {QUANTILE_POINTS}")
    device_quantiles = ranked.groupBy("device_type").agg(
        row_count.alias("n"), quantiles.alias("quantiles")
    )
    exploded_quantiles = explode(
        map_from_arrays(array_literal(PERCENTS, "int"), "quantiles")
    ).alias("percent", "secs")
    return device_quantiles.select("*", exploded_quantiles).select(
        "device_type", "percent", "n", "secs"
    )


def heavy_users(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Find users with at least `share` of the session rows, such as bots and shared accounts that skew count features.

    A frequent-items sketch never undercounts, so there are no false negatives; users just below `share` may be included.
    """
    user_ids = (
        read_table(spark, source, "sessions")
        .select("user_id")
        .filter(present("user_id"))
    )
    bucket_sketches = user_ids.groupBy(_merge_bucket()).agg(
        expr(f"approx_top_k_accumulate(user_id, {TRACKED_USERS})").alias("sketch"),
        count("*").alias("n"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_USERS}), {TRACKED_USERS})"
    # Group by a constant so that empty input yields no rows; a global aggregate would have no sketches to combine.
    merged = bucket_sketches.groupBy(lit("all")).agg(
        expr(top_k_sql).alias("frequent"), F.sum("n").alias("total_rows")
    )
    candidates = merged.select(inline("frequent"), "total_rows").toDF(
        "user_id", "approx_rows", "total_rows"
    )
    return candidates.filter(col("approx_rows") / col("total_rows") >= share)


def _merge_bucket() -> Column:
    """Bucket partitions for the first stage of a two-stage sketch merge, so that no single task reads every sketch."""
    return floor(spark_partition_id() / TASKS_PER_MERGE)


def _hll_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first so that empty strings are counted."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), HLL_BITS)


def _estimate_distinct(sketch: Column) -> Column:
    """Estimate the sketch's distinct count. The self-union selects the estimator that is independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
