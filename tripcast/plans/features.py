"""Jobs that build model feature tables from raw users and the activity log.

Each job scans the log once. The aggregates are persisted for the duration of the job and reused to fit the layout
and encode the vectors.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    map_keys,
    row_number,
    sort_array,
    transform,
)
from pyspark.sql.types import StructType

from tripcast.encoders import one_hot_encode
from tripcast.operators.activity import (
    SUMMING_SETTINGS,
    DEVICE_COLUMNS,
    SECONDS_COLUMNS,
    ActivityAggregates,
    aggregate_activity,
    device_pairs,
)
from tripcast.operators.cleaning import (
    AGE_BOUNDS,
    active_calendar_features,
    calendar_features,
    clean,
)
from tripcast.operators.features import (
    join_activity,
    encode_activity,
    encode_users,
    fit_activity_layout,
    fit_layout,
    with_short_flag_names,
)
from tripcast.operators.vectors import FEATURES, assemble_vectors, with_vector
from tripcast.schemas import CATEGORICAL_COLUMNS, LABEL, SESSIONS, TRAIN_USERS
from tripcast.session import new_scratch_path, preferring
from tripcast.sources.csv_lines import (
    accepted_rows,
    lines_table,
    parse_lines,
    read_lines,
)
from tripcast.sources.feature_tables import FeatureSet
from tripcast.sources.inputs import Source, digest, fingerprint, read_table, read_users
from tripcast.sources.scratch import Scratch
from tripcast.sources.tables import Table

MODEL_INPUTS = ("train_users", "test_users", "sessions")


class MalformedDateError(ValueError):
    """Raised in strict mode when a non-null value is not a valid date or timestamp."""


@contextmanager
def summed(log: DataFrame | ActivityAggregates) -> Iterator[ActivityAggregates]:
    """Aggregate the log in one scan and persist the result until exit. Precomputed aggregates are yielded as is."""
    if isinstance(log, ActivityAggregates):
        yield log
        return
    with preferring(log.sparkSession, SUMMING_SETTINGS), Scratch(
        log.sparkSession, "activity"
    ) as scratch:
        counts, top_devices = ActivityAggregates.of(
            scratch.store(aggregate_activity(log))
        )
        yield ActivityAggregates(counts, scratch.store(top_devices))


def clean_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
    age_bounds: Sequence[float] = AGE_BOUNDS,
) -> DataFrame:
    """Union train and test users, parse and backfill dates, nullify age outliers and fill missing values.

    Writes `<output>/users`. Malformed dates are flagged; with `strict`, they fail the job before anything is written.
    """
    cleaned = clean(read_users(spark, source), age_bounds)
    if strict and (
        invalid_row := cleaned.filter("malformed").select("split", "id").first()
    ):
        raise MalformedDateError(
            f"User {invalid_row.id} of the {invalid_row.split} split has a malformed date."
        )
    return Table(
        spark, f"{output or new_scratch_path(spark, 'clean-users')}/users"
    ).replace(cleaned)


def user_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    age_bounds: Sequence[float] = AGE_BOUNDS,
) -> DataFrame:
    """Encode users as calendar features and one-hot flags, using a shared vocabulary for both splits.

    Writes `<output>/wide` and `<output>/layout`. Each returned row lists its set flags in a space-delimited column.
    """
    output = output or new_scratch_path(spark, "user-features")
    cleaned = clean(read_users(spark, source), age_bounds)
    calendar = calendar_features()
    base_cols = ["split", "id", "age", *calendar]
    encoded = one_hot_encode(
        cleaned.withColumns(calendar).select(*base_cols, LABEL, *CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
    )
    encoded.save_wide(f"{output}/wide")
    encoded.layout.save(spark, f"{output}/layout")
    flags = array_join(
        sort_array(transform(map_keys(FEATURES), encoded.layout.name_at)), " "
    )
    return encoded.rows.select(*base_cols, flags.alias("flags"), LABEL)


def session_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Aggregate the log by id into top devices and counts of each action, action type and action detail.

    Writes `<output>/vectors` and `<output>/wide`, and returns one (id, feature, value) row per non-zero feature.
    """
    output = output or new_scratch_path(spark, "session-features")
    with summed(read_table(spark, source, "sessions")) as activity:
        layout = fit_activity_layout(activity)
        features = FeatureSet(encode_activity(activity, layout), layout).save(
            f"{output}/vectors"
        )
    features.save_wide(f"{output}/wide")
    return features.long("id")


def write_vectors(
    users: DataFrame,
    log: DataFrame | ActivityAggregates,
    output: str,
    age_bounds: Sequence[float] = AGE_BOUNDS,
    *,
    short_names: bool = False,
    run: str | None = None,
) -> FeatureSet:
    """Fit a layout on unioned raw users and write (split, id, country_destination, features) to `<output>/vectors`."""
    with summed(log) as activity:
        layout = fit_layout(users, activity, age_bounds)
        layout = (
            with_short_flag_names(layout, users, activity) if short_names else layout
        )
        vectors = join_activity(
            encode_users(users, layout, ["split", "id", LABEL]),
            encode_activity(activity, layout),
        )
        return FeatureSet(vectors, layout).save(f"{output}/vectors", run)


def build_features(
    spark: SparkSession,
    source: Source,
    output: str,
    run: str | None = None,
    age_bounds: Sequence[float] = AGE_BOUNDS,
    activity: ActivityAggregates | None = None,
) -> FeatureSet:
    """Run `write_vectors` on the source's users and log. This is the first stage of every model.

    If `run` is given and `<output>/vectors` was written by the same run, the existing table is reused.
    Pass `activity` if the source's log has already been aggregated.
    """
    run = run and digest(run, age_bounds)
    if run in Table(spark, f"{output}/vectors").batches():
        return FeatureSet.load(spark, f"{output}/vectors")
    users = read_users(spark, source, further=True)
    log = activity or read_table(spark, source, "sessions")
    return write_vectors(users, log, output, age_bounds, run=run)


def publish_features(features: FeatureSet, output: str) -> DataFrame:
    """Write `<output>/wide` and `<output>/layout`, and return one (split, id, feature, value) per non-zero feature."""
    features.save_wide(f"{output}/wide")
    features.layout.save(features.rows.sparkSession, f"{output}/layout")
    return features.long("split", "id")


def feature_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    age_bounds: Sequence[float] = AGE_BOUNDS,
) -> DataFrame:
    """Build the model input: profile and activity features for every user, with zeros for missing activity.

    Extra numeric columns in the user tables also become features. Writes `<output>/vectors`, `<output>/wide` and
    `<output>/layout`, and returns one (split, id, feature, value) row per non-zero feature.
    """
    output = output or new_scratch_path(spark, "feature-table")
    return publish_features(
        build_features(spark, source, output, age_bounds=age_bounds), output
    )


def feature_table_short_names(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    age_bounds: Sequence[float] = AGE_BOUNDS,
) -> DataFrame:
    """Build the feature table with the short user and device flag names that legacy models expect.

    On a name collision, the flag maps to the value that appears last; `<output>/layout` records the mapping.
    The outputs and return value are otherwise the same as for `feature_table`.
    """
    output = output or new_scratch_path(spark, "short-feature-table")
    users = read_users(spark, source, further=True)
    log = read_table(spark, source, "sessions")
    return publish_features(
        write_vectors(users, log, output, age_bounds, short_names=True), output
    )


def feature_table_active(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    age_bounds: Sequence[float] = AGE_BOUNDS,
) -> DataFrame:
    """Build an unlabelled feature table for users with activity, using a separate set of calendar features.

    A user with tied devices gets one row per (primary, secondary) device pair, numbered by `copy_no`.
    Writes `<output>/vectors` and `<output>/wide`, and returns one row per user, `copy_no` and non-zero feature.
    """
    output = output or new_scratch_path(spark, "active-feature-table")
    users = read_users(spark, source, further=True)
    calendar = active_calendar_features()
    with summed(read_table(spark, source, "sessions")) as activity:
        layout = fit_layout(users, activity, age_bounds, calendar)
        user_vectors = encode_users(users, layout, ["split", "id"], calendar)
        active = join_activity(
            user_vectors, assemble_vectors(activity.counts, "id", layout), "inner"
        )

        copy_no = row_number().over(Window.partitionBy("id").orderBy(*DEVICE_COLUMNS))
        pairs = device_pairs(activity.leading).withColumn("copy_no", copy_no)
        devices = with_vector(
            pairs, layout, {*DEVICE_COLUMNS, *SECONDS_COLUMNS}
        ).select("id", "copy_no", FEATURES)
        vectors = (
            join_activity(active, devices)
            .fillna({"copy_no": 1})
            .select("split", "id", "copy_no", FEATURES)
        )
        features = FeatureSet(vectors, layout).save(f"{output}/vectors")
    features.save_wide(f"{output}/wide")
    return features.long("split", "id", "copy_no")


def feature_table_from_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    age_bounds: Sequence[float] = AGE_BOUNDS,
) -> DataFrame:
    """Build the feature table, one row per user line, from user and activity CSVs that may have malformed lines.

    The stages are `users` and `sessions` (typed rows and quarantine), `activity`, `vectors` and `wide`.
    A rerun with the same files and `output` skips completed stages.
    """
    output = output or new_scratch_path(spark, "csv-feature-table")
    run = digest(
        fingerprint(spark, source, ["user_csv_lines", "session_csv_lines"]), age_bounds
    )

    def ingest(stage: str, name: str, schema: StructType) -> DataFrame:
        table = lines_table(spark, f"{output}/{stage}", replace_files=False)
        return accepted_rows(
            table.replace_once(
                run, lambda: parse_lines(read_lines(spark, source, name), schema)
            )
        )

    def is_complete(stage: str) -> bool:
        return run in Table(spark, f"{output}/{stage}").batches()

    users = ingest("users", "user_csv_lines", TRAIN_USERS)
    log = ingest("sessions", "session_csv_lines", SESSIONS)
    if not is_complete("activity"):
        with summed(log) as activity:
            layout = fit_layout(users, activity, age_bounds)
            FeatureSet(encode_activity(activity, layout), layout).save(
                f"{output}/activity", run
            )
    if not is_complete("vectors"):
        # User lines may have duplicate or null ids, so the join key can be skewed here.
        activity_vectors = Table(spark, f"{output}/activity").read_lookup()
        layout = FeatureSet.load(spark, f"{output}/activity").layout
        vectors = join_activity(
            encode_users(users, layout, ["line_id", "id", LABEL]), activity_vectors
        )
        FeatureSet(vectors, layout).save(f"{output}/vectors", run)
    features = FeatureSet.load(spark, f"{output}/vectors")
    if not is_complete("wide"):
        features.save_wide(f"{output}/wide", run)
    return features.long("line_id", "id")
