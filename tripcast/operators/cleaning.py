"""User cleaning and calendar features. Both are projections, so they work on batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofmonth,
    floor,
    hour,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from tripcast.functions.dates import parse_compact_time, parse_day, whole_days_between
from tripcast.functions.values import nullify_outliers

CREATED = "date_account_created"
FIRST_ACTIVE = "timestamp_first_active"

# Default exclusive bounds for a valid age. Jobs can override them.
AGE_BOUNDS = MIN_AGE, MAX_AGE = 15, 90
UNKNOWN = -1


def fill_missing_affiliate(users: DataFrame) -> DataFrame:
    """Fill null `first_affiliate_tracked` values with a sentinel so they form their own category."""
    return users.fillna({"first_affiliate_tracked": str(UNKNOWN)})


def clean(users: DataFrame, age_bounds: Sequence[float] = AGE_BOUNDS) -> DataFrame:
    """Parse dates, treat ages on or outside the bounds as missing and fill missing values, keeping every row.

    A non-null date that fails to parse becomes null and sets `malformed`. A missing creation date falls back to
    the first-activity timestamp. The booking date is dropped to prevent label leakage.
    """
    created = parse_day(col(CREATED))
    first_active = parse_compact_time(col(FIRST_ACTIVE))
    invalid_created = col(CREATED).isNotNull() & created.isNull()
    invalid_first_active = col(FIRST_ACTIVE).isNotNull() & first_active.isNull()
    return fill_missing_affiliate(users.drop("date_first_booking")).withColumns(
        {
            CREATED: coalesce(created.cast("timestamp_ntz"), first_active),
            FIRST_ACTIVE: first_active,
            "age": coalesce(
                nullify_outliers(col("age"), *age_bounds), lit(float(UNKNOWN))
            ),
            "malformed": invalid_created | invalid_first_active,
        }
    )


def calendar_features() -> dict[str, Column]:
    """Return the model's ten calendar features for cleaned users. Day features are the day of week (Monday = 0)."""
    return {
        "day_account_created": weekday(CREATED),
        "month_account_created": month(CREATED),
        "quarter_account_created": quarter(CREATED),
        "year_account_created": year(CREATED),
        "hour_first_active": hour(FIRST_ACTIVE),
        "day_first_active": weekday(FIRST_ACTIVE),
        "month_first_active": month(FIRST_ACTIVE),
        "quarter_first_active": quarter(FIRST_ACTIVE),
        "year_first_active": year(FIRST_ACTIVE),
        "created_less_active": whole_days_between(col(FIRST_ACTIVE), col(CREATED)),
    }


def active_calendar_features() -> dict[str, Column]:
    """Return the active-user variant, which uses the first activity's day of month and days since account creation."""
    features = calendar_features()
    del features["created_less_active"]
    return features | {
        "day_first_active": dayofmonth(FIRST_ACTIVE),
        "days_first_activity_after_creation": whole_days_between(
            col(CREATED), col(FIRST_ACTIVE)
        ),
    }


def age_bucket(age: Column) -> Column:
    """Return the five-year age bucket, such as '15-19', or null if the age is missing or out of range."""
    bucket_start = floor(nullify_outliers(age, MIN_AGE, MAX_AGE) / 5) * 5
    return concat(
        bucket_start.cast("string"), lit("-"), (bucket_start + 4).cast("string")
    )
