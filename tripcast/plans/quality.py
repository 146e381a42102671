"""Data quality checks to run on the inputs before building features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from tripcast.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    parse_compact_time,
    parse_day,
    seconds_between,
)
from tripcast.functions.values import nan_to_null, nullify_outliers, safe_divide, sum_if
from tripcast.operators.cleaning import CREATED, FIRST_ACTIVE, MAX_AGE, MIN_AGE
from tripcast.operators.profiling import profile_tables
from tripcast.schemas import ACTION_COLUMNS, SESSIONS, TEST, TRAIN
from tripcast.session import materialize, new_scratch_path
from tripcast.sources.inputs import Source, read_table, read_users
from tripcast.sources.tables import Table
from tripcast.sources.versions import publish_report


def validate_users(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return (split, id, rule) for user rows that would fail a strict run or be silently changed by cleaning.

    The full invalid rows are written to `<output>/offenders` with the rules they violate.
    """
    output = output or new_scratch_path(spark, "user-validation")
    users = read_users(spark, source)
    created = col(CREATED)
    first_active = col(FIRST_ACTIVE)
    age = nan_to_null("age")
    rules = {
        "missing_created": created.isNull(),
        "bad_created": created.isNotNull() & parse_day(created).isNull(),
        "missing_first_active": first_active.isNull(),
        "bad_first_active": first_active.isNotNull()
        & parse_compact_time(first_active).isNull(),
        "age_outlier": age.isNotNull()
        & nullify_outliers(age, MIN_AGE, MAX_AGE).isNull(),
        "id_in_both": col("in_both"),
    }
    in_both = bool_or(col("split") == TRAIN) & bool_or(col("split") == TEST)
    overlapping_ids = (
        users.groupBy("id").agg(in_both.alias("in_both")).filter("in_both")
    )
    violations = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    checked = users.join(overlapping_ids, "id", "left").select(
        *users.columns, violations.alias("rules")
    )
    invalid_users = Table(spark, f"{output}/offenders").replace(
        checked.filter(size("rules") > 0)
    )

    count_exprs = (
        count_if(array_contains("rules", name)).alias(name) for name in rules
    )
    counts = invalid_users.agg(*count_exprs).first().asDict()
    publish_report(
        spark,
        f"{output}/report",
        ", ".join(f"{name}: {n}" for name, n in counts.items()),
        **counts,
    )
    return invalid_users.select("split", "id", explode("rules").alias("rule"))


def validate_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the log rows that the feature jobs would drop, impute or distort, and the users affected.

    Ids with no matching user are written to `<output>/unknown_users` with their row counts.
    """
    output = output or new_scratch_path(spark, "session-validation")
    row_count = col("count")
    secs = nan_to_null("secs_elapsed")
    row_checks = {
        "all": F.sum(row_count),
        "null_user": sum_if(col("user_id").isNull(), row_count),
        "null_device": sum_if(col("device_type").isNull(), row_count),
        "null_action": sum_if(
            greatest(*(isnull(name) for name in ACTION_COLUMNS)), row_count
        ),
        "missing_secs": sum_if(secs.isNull(), row_count),
        "negative_secs": sum_if(secs < 0, row_count),
        "repeated": F.sum(row_count - 1),
    }
    known_ids = (
        read_users(spark, source)
        .select(col("id").alias("user_id"), lit(True).alias("known"))
        .distinct()
    )
    is_unknown = col("user_id").isNotNull() & col("known").isNull()
    per_user = materialize(
        read_table(spark, source, "sessions")
        .groupBy(*SESSIONS.names)
        .count()
        .groupBy("user_id")
        .agg(*(count_expr.alias(name) for name, count_expr in row_checks.items()))
        .join(known_ids, "user_id", "left")
        .withColumn("unknown_user", when(is_unknown, col("all")).otherwise(0))
    )
    unknown_users = per_user.filter(is_unknown).select(
        "user_id", col("all").alias("n_rows")
    )
    Table(spark, f"{output}/unknown_users").replace(unknown_users)

    results = (
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum(name), lit(0)).alias("n_rows"),
            count_if((col(name) > 0) & col("user_id").isNotNull()).alias("n_users"),
            safe_divide(F.sum(name), F.sum("all")).alias("share"),
        )
        for name in (*row_checks, "unknown_user")
    )
    return per_user.agg(array(*results).alias("checks")).select(inline("checks"))


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile missing values, cardinality, skew, range and maximum string length for each user and log column."""
    return profile_tables(
        {
            name: read_table(spark, source, name)
            for name in ("train_users", "test_users", "sessions")
        }
    )


def late_event_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report arrival delays and duplicate deliveries by event date, to help decide when a day is complete."""
    events = (
        read_table(spark, source, "session_feed")
        .groupBy("event_id", "event_time", "received_at")
        .count()
    )
    delay = col("delay")
    event_date = col("event_time").cast("date")
    return (
        events.withColumn(
            "delay", seconds_between(col("event_time"), col("received_at"))
        )
        .groupBy(event_date.alias("event_date"))
        .agg(
            count("*").alias("n_events"),
            F.sum(col("count") - 1).alias("n_repeats"),
            count_if(delay < 0).alias("n_early"),
            count_if(delay > SECONDS_PER_HOUR).alias("n_over_hour"),
            count_if(delay > SECONDS_PER_DAY).alias("n_over_day"),
            count_if(col("received_at").cast("date") > event_date).alias(
                "n_after_midnight"
            ),
            F.max(delay).alias("max_delay_secs"),
        )
    )
