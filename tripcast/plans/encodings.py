"""Vocabularies and standalone encodings, for inspecting features or as input to other models."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    count,
    isnull,
    lit,
    map_entries,
    map_values,
    posexplode,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from tripcast.encoders import count_encode, one_hot_encode
from tripcast.functions.naming import full_name, short_name
from tripcast.functions.values import array_literal, present
from tripcast.models.labels import decode_label, encode_label, fit_labels
from tripcast.operators.activity import unpivot_actions, device_totals
from tripcast.operators.cleaning import fill_missing_affiliate
from tripcast.operators.features import (
    category_value_counts,
    fit_one_hot_layout,
    fit_short_name_layout,
)
from tripcast.operators.layout import COUNT, FLAG, NUMBER, Layout
from tripcast.operators.ordering import with_row_number
from tripcast.operators.splits import filter_labelled, to_score
from tripcast.operators.vectors import (
    FEATURES,
    assemble_vectors,
    reindex_vector,
    to_ml_vector,
    used_positions,
)
from tripcast.operators.vocabulary import (
    PAIR_COLUMNS,
    distinct_values,
    melt,
    with_feature_names,
)
from tripcast.plans.features import build_features
from tripcast.schemas import CATEGORICAL_COLUMNS
from tripcast.session import new_scratch_path
from tripcast.sources.feature_tables import FeatureSet
from tripcast.sources.inputs import Source, read_table, read_users
from tripcast.sources.tables import Table
from tripcast.sources.versions import load_document, save_document


def category_vocabulary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """List the distinct values of each categorical user column with their counts, first-seen order and feature names.

    Includes nulls. Writes the result to `<output>/vocabulary`.
    """
    value_counts = with_row_number(
        category_value_counts(read_users(spark, source)),
        ["column_name"],
        ["first_row"],
        "first_seen",
    )
    vocabulary = with_feature_names(value_counts).select(
        "column_name",
        col("first_seen").cast("int"),
        "value",
        "train_rows",
        "test_rows",
        col("name").alias("feature_name"),
        short_name(col("column_name"), col("value")).alias("short_name"),
    )
    return Table(
        spark, f"{output or new_scratch_path(spark, 'vocabulary')}/vocabulary"
    ).replace(vocabulary)


def one_hot_short_names(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """One-hot encode users with shortened flag names, for compatibility with legacy models.

    When short names collide, the last value wins, ordered by column and then by first appearance. The other values
    get no flag. Writes `<output>/wide` and returns a (split, id, flag) row for each flag set to 1.
    """
    users = read_users(spark, source)
    layout = fit_short_name_layout(category_value_counts(users))
    encoded = one_hot_encode(
        fill_missing_affiliate(users).select("split", "id", *CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
        layout,
    )
    encoded.save_wide(f"{output or new_scratch_path(spark, 'short-names')}/wide")
    return encoded.long("split", "id").select(
        "split", "id", col("feature").alias("flag")
    )


def feature_name_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find values whose short flag names or full count feature names collide, with the row count for each."""

    def count_and_name_values(
        df: DataFrame, kind: str, name_fn: Callable[[Column, Column], Column]
    ) -> DataFrame:
        value_counts = (
            df.filter(present("value"))
            .groupBy(*PAIR_COLUMNS)
            .agg(count("*").alias("n_rows"))
        )
        return value_counts.withColumns(
            {"kind": lit(kind), "name": name_fn(col("column_name"), col("value"))}
        )

    flag_features = count_and_name_values(
        melt(fill_missing_affiliate(read_users(spark, source)), CATEGORICAL_COLUMNS),
        FLAG,
        short_name,
    )
    count_features = count_and_name_values(
        unpivot_actions(read_table(spark, source, "sessions")), COUNT, full_name
    )
    n_sharing = count("*").over(Window.partitionBy("kind", "name")).cast("int")
    all_features = flag_features.union(count_features).select(
        *PAIR_COLUMNS, "kind", "name", n_sharing.alias("n_sharing"), "n_rows"
    )
    return all_features.filter(col("n_sharing") > 1)


def count_encode_events(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count-encode an event log with integer keys, returning a count per user and event type, including zeros.

    Writes `<output>/vectors` and `<output>/wide`.
    """
    output = output or new_scratch_path(spark, "event-counts")
    counts = count_encode(
        read_table(spark, source, "events"), "user_id", ["event_type"]
    ).save(f"{output}/vectors")
    counts.save_wide(f"{output}/wide")
    exploded_features = posexplode(array_literal(counts.layout.names, "string")).alias(
        "position", "feature"
    )
    event_count = coalesce(try_element_at(FEATURES, "position"), lit(0)).cast("bigint")
    return counts.rows.select("*", exploded_features).select(
        "user_id", "feature", event_count.alias("n")
    )


def device_seconds_pivot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Pivot each user's total seconds by device type, with 0 for unused devices, and add the per-user maximum.

    Writes `<output>/vectors` and `<output>/wide`.
    """
    output = output or new_scratch_path(spark, "device-seconds")
    sessions = read_table(spark, source, "sessions")
    layout = Layout.fit(
        distinct_values(sessions.filter(present("user_id")), ["device_type"]),
        {"device_type": NUMBER},
    )
    totals = melt(
        device_totals(sessions).withColumnRenamed("secs", "amount"),
        ["device_type"],
        ["id", "amount"],
    )
    vectors = assemble_vectors(totals, "id", layout).select(
        col("id").alias("user_id"),
        array_max(map_values(FEATURES)).alias("max_secs"),
        FEATURES,
    )
    feature_set = FeatureSet(vectors, layout).save(f"{output}/vectors")
    feature_set.save_wide(f"{output}/wide")
    device_types = array_literal([feature.value for feature in layout], "string")
    secs = try_element_at(FEATURES, "position")
    return feature_set.rows.select(
        "*", posexplode(device_types).alias("position", "device_type")
    ).select(
        "user_id",
        "device_type",
        secs.isNotNull().alias("used"),
        coalesce(secs, lit(0.0)).alias("secs"),
        "max_secs",
    )


def align_scoring_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """One-hot encode the test users with the training layout, preserving feature order and dropping unseen values.

    The layout is saved to `<output>/layout` and reloaded before use; the encoded table is written to `<output>/wide`.
    Returns each user's flags as a bit string, with counts of their unseen and null values.
    """
    output = output or new_scratch_path(spark, "aligned-features")
    users = fill_missing_affiliate(read_users(spark, source))
    fit_one_hot_layout(filter_labelled(users)).save(spark, f"{output}/layout")
    layout = Layout.load(spark, f"{output}/layout")
    n_null = sum(isnull(name).cast("int") for name in CATEGORICAL_COLUMNS)
    test_users = to_score(users).select(
        "id", n_null.alias("n_null"), *CATEGORICAL_COLUMNS
    )
    encoded = (
        one_hot_encode(test_users, CATEGORICAL_COLUMNS, layout)
        .save(f"{output}/vectors")
        .rows
    )
    FeatureSet(encoded.drop("n_null"), layout).save_wide(f"{output}/wide")
    bits = transform(
        array_literal(range(len(layout)), "int"),
        lambda position: when(
            try_element_at(FEATURES, position).isNull(), "0"
        ).otherwise("1"),
    )
    n_dropped = len(CATEGORICAL_COLUMNS) - col("n_null") - size(FEATURES)
    return encoded.select(
        "id", array_join(bits, "").alias("bits"), n_dropped.alias("n_dropped"), "n_null"
    )


def label_encode(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Encode labels as class indices in sorted order, then decode them with the mapping saved to `<output>/labels`."""
    path = f"{output or new_scratch_path(spark, 'labels')}/labels"
    users = read_table(spark, source, "train_users")
    labels = fit_labels(users)
    save_document(spark, path, {"labels": labels})
    decoded = decode_label(load_document(spark, path)["labels"], col("code"))
    encoded = users.select("id", encode_label(labels).alias("code"))
    return encoded.withColumns({"decoded": decoded, "n_classes": lit(len(labels))})


def assemble_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assemble each user's features into an MLlib vector with the encoded label, for use with any MLlib estimator.

    The layout contains the features present for at least one user, sorted by name. Writes `<output>/assembled` with
    that layout, and returns each vector as its ascending indices (`positions`) and their values (`amounts`).
    """
    output = output or new_scratch_path(spark, "assembled-features")
    features_df, source_layout = build_features(spark, source, output)
    layout = Layout(
        sorted(
            source_layout.features[position]
            for position in used_positions(features_df, source_layout)
        )
    )
    assembled = features_df.select(
        "split",
        "id",
        encode_label(fit_labels(features_df)).alias("label_code"),
        reindex_vector(col(FEATURES), source_layout, layout).alias(FEATURES),
    )
    vectors = assembled.withColumn(FEATURES, to_ml_vector(col(FEATURES), len(layout)))
    Table(spark, f"{output}/assembled").replace(
        vectors, notes={"layout": layout.to_records()}
    )
    return assembled.withColumn("entries", sort_array(map_entries(FEATURES))).select(
        "split",
        "id",
        "label_code",
        lit(len(layout)).alias("n_features"),
        col("entries.key").alias("positions"),
        col("entries.value").alias("amounts"),
    )
