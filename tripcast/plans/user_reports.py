"""Reports on user demographics, sign-ups and booking destinations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    lit,
    lower,
    struct,
    when,
)

from tripcast.functions.dates import parse_day
from tripcast.functions.values import (
    nan_to_null,
    fill_not_provided,
    safe_divide,
    sum_if,
)
from tripcast.operators.activity import with_has_activity
from tripcast.operators.cleaning import CREATED, MAX_AGE, MIN_AGE, age_bucket, clean
from tripcast.operators.ordering import value_at_rank
from tripcast.operators.vocabulary import PAIR_COLUMNS, melt
from tripcast.schemas import CATEGORICAL_COLUMNS, LABEL
from tripcast.sources.inputs import Source, read_table, read_users


def destination_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Report the class balance, with each destination's distance and language from the country lookup."""
    lookup = read_table(spark, source, "countries").select(
        LABEL, "distance_km", "destination_language"
    )
    label_counts = _count_users_by(read_table(spark, source, "train_users"), LABEL)
    destinations = label_counts.join(
        lookup.withColumn("in_lookup", lit(True)), LABEL, "full"
    )
    # Derive ranks from the distinct class sizes; N users produce at most sqrt(2N) of them.
    sizes = (
        label_counts.groupBy("n_users")
        .count()
        .agg(collect_list(struct("n_users", "count")))
        .scalar()
    )

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return aggregate(
            "sizes",
            lit(0).cast("bigint"),
            lambda acc, x: acc + x["count"] * term(x["n_users"]),
        )

    return (
        destinations.fillna({"n_users": 0, "in_lookup": False})
        .withColumn("sizes", sizes)
        .select(
            LABEL,
            "n_users",
            safe_divide("n_users", weighted_sum(lambda size: size)).alias("share"),
            (1 + weighted_sum(lambda size: (size > col("n_users")).cast("int")))
            .cast("int")
            .alias("rank"),
            "in_lookup",
            "distance_km",
            "destination_language",
        )
    )


def destination_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Break down destinations by each categorical column. `lift` above 1 indicates a positive association."""
    users = read_table(spark, source, "train_users")
    label_counts = users.groupBy(LABEL).count()
    overall = label_counts.select(
        LABEL,
        (col("count") / label_counts.agg(F.sum("count")).scalar()).alias("overall"),
    )
    unpivoted = melt(users, CATEGORICAL_COLUMNS, [LABEL]).withColumn(
        "value", fill_not_provided("value")
    )
    shares = _count_users_by(unpivoted, *PAIR_COLUMNS, LABEL).withColumn(
        "share", _share_within(*PAIR_COLUMNS)
    )
    return shares.join(overall, LABEL).select(
        *shares.columns, (col("share") / col("overall")).alias("lift")
    )


def destination_by_age_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the age and gender distribution of each destination's visitors with that of its population."""
    join_keys = [LABEL, "age_bucket", "gender"]
    users = read_table(spark, source, "train_users")
    visitors = _count_users_by(
        users,
        LABEL,
        age_bucket(col("age")).alias("age_bucket"),
        lower("gender").alias("gender"),
    )
    population = nan_to_null("population_in_thousands")
    buckets = (
        read_table(spark, source, "age_gender_buckets")
        .join(visitors, join_keys, "left")
        .fillna({"n_users": 0})
    )
    return buckets.select(
        *join_keys,
        "n_users",
        _share_within(LABEL).alias("user_share"),
        safe_divide(
            population, F.sum(population).over(Window.partitionBy(LABEL))
        ).alias("population_share"),
    )


def travel_by_language(spark: SparkSession, source: Source) -> DataFrame:
    """Report mean travel distance and the share of trips to same-language countries, by user language."""
    trips = _count_users_by(
        read_table(spark, source, "train_users"),
        fill_not_provided("language").alias("language"),
        LABEL,
    )
    countries = read_table(spark, source, "countries").withColumn(
        "is_country", lit(True)
    )
    n_travellers = sum_if(col("is_country"), "n_users")
    n_same_language = sum_if(col("destination_language") == col("language"), "n_users")

    def weighted_mean(column: str) -> Column:
        value = nan_to_null(column)
        return safe_divide(
            F.sum(value * col("n_users")), sum_if(value.isNotNull(), "n_users")
        )

    return (
        trips.join(countries, LABEL, "left")
        .groupBy("language")
        .agg(
            F.sum("n_users").alias("n_users"),
            n_travellers.alias("n_travellers"),
            safe_divide(n_same_language, n_travellers).alias("same_language_share"),
            weighted_mean("distance_km").alias("mean_distance_km"),
            weighted_mean("language_levenshtein_distance").alias(
                "mean_language_distance"
            ),
        )
    )


def signup_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly sign-ups, bookings and activity coverage, showing when the log starts and the labels end."""
    users = clean(
        read_users(spark, source).withColumn(
            "booked", col("date_first_booking").isNotNull()
        )
    )
    month = coalesce(
        col(CREATED).cast("date").cast("string").substr(1, 7), lit("unknown")
    )
    signups = users.select("split", "id", "booked", month.alias("month"))
    monthly = (
        with_has_activity(signups, read_table(spark, source, "sessions"))
        .groupBy("split", "month")
        .agg(
            count("*").alias("n_users"),
            count_if("booked").alias("n_booked"),
            count_if("has_activity").alias("n_active"),
        )
    )
    return monthly.withColumn(
        "running_users",
        F.sum("n_users").over(Window.partitionBy("split").orderBy("month")),
    )


def booking_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Report the days from sign-up to first booking per destination, with exact median and 90th percentile.

    `n_with_date` shows why using the booking date as a feature would leak the label: only users who booked have one.
    """
    booking_date = col("date_first_booking")
    lag = col("lag")
    lag_counts = (
        read_table(spark, source, "train_users")
        .groupBy(
            LABEL,
            datediff(parse_day(booking_date), parse_day(col(CREATED))).alias("lag"),
        )
        .agg(count("*").alias("n_users"), count(booking_date).alias("n_with_date"))
        .withColumn("n_lags", when(lag.isNotNull(), col("n_users")).otherwise(0))
    )
    # Each window partition has one row per distinct lag in days, so its size is bounded by the date range.
    window = Window.partitionBy(LABEL)
    n_lags = F.sum("n_lags")
    return (
        lag_counts.withColumns(
            {
                "running": n_lags.over(window.orderBy("lag")),
                "total": n_lags.over(window),
            }
        )
        .groupBy(LABEL)
        .agg(
            F.sum("n_users").alias("n_users"),
            F.sum("n_with_date").alias("n_with_date"),
            n_lags.alias("n_lags"),
            sum_if(lag < 0, "n_lags").alias("n_negative"),
            safe_divide(F.sum(lag * col("n_lags")), n_lags).alias("mean_days"),
            value_at_rank("lag", col("total") / 2).alias("median_days"),
            value_at_rank("lag", col("total") * 9 / 10).alias("p90_days"),
        )
    )


def age_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Report each split's raw ages in five-year buckets, and how many ages would be nullified as outliers."""
    age = nan_to_null("age")
    bucket = (
        when(age.isNull(), "missing")
        .when(age <= MIN_AGE, "too_low")
        .when(age >= MAX_AGE, "too_high")
        .otherwise(age_bucket(age))
    )
    histogram = (
        read_users(spark, source)
        .groupBy("split", bucket.alias("band"))
        .agg(count("*").alias("n_users"), count("date_first_booking").alias("n_booked"))
    )
    return histogram.select(
        "split", "band", "n_users", _share_within("split").alias("share"), "n_booked"
    )


def _count_users_by(users: DataFrame, *group_cols: Column | str) -> DataFrame:
    return users.groupBy(*group_cols).agg(count("*").alias("n_users"))


def _share_within(*partition_cols: str) -> Column:
    return safe_divide(
        "n_users", F.sum("n_users").over(Window.partitionBy(*partition_cols))
    )
