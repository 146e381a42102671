"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
TIME = TimestampNTZType()

LABEL = "country_destination"
TRAIN, TEST = "train", "test"

# Map column holding the numeric user columns that are not in the schema, keyed by column name.
EXTRA_COLUMNS = "further_columns"

# Possible outcomes of parsing a raw CSV line.
ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEST_USERS = _build_schema(
    id=TEXT,
    date_account_created=TEXT,
    timestamp_first_active=WHOLE,
    date_first_booking=TEXT,
    gender=TEXT,
    age=REAL,
    signup_method=TEXT,
    signup_flow=WHOLE,
    language=TEXT,
    affiliate_channel=TEXT,
    affiliate_provider=TEXT,
    first_affiliate_tracked=TEXT,
    signup_app=TEXT,
    first_device_type=TEXT,
    first_browser=TEXT,
)
TRAIN_USERS = StructType([*TEST_USERS, StructField(LABEL, TEXT)])
SESSIONS = _build_schema(
    user_id=TEXT,
    action=TEXT,
    action_type=TEXT,
    action_detail=TEXT,
    device_type=TEXT,
    secs_elapsed=REAL,
)
SESSION_FEED = StructType(
    [*_build_schema(event_id=WHOLE, event_time=TIME, received_at=TIME), *SESSIONS]
)
USER_UPDATES = StructType(
    [*_build_schema(update_id=WHOLE, updated_at=TIME), *TRAIN_USERS]
)
CSV_LINES = _build_schema(line_id=WHOLE, file_name=TEXT, raw_line=TEXT)
COUNTRIES = _build_schema(
    country_destination=TEXT,
    lat_destination=REAL,
    lng_destination=REAL,
    distance_km=REAL,
    destination_km2=REAL,
    destination_language=TEXT,
    language_levenshtein_distance=REAL,
)
AGE_GENDER_BUCKETS = _build_schema(
    age_bucket=TEXT,
    country_destination=TEXT,
    gender=TEXT,
    population_in_thousands=REAL,
    year=REAL,
)
EVENTS = _build_schema(user_id=WHOLE, event_type=TEXT)

TABLES = {
    "train_users": TRAIN_USERS,
    "test_users": TEST_USERS,
    "sessions": SESSIONS,
    "session_feed": SESSION_FEED,
    "user_updates": USER_UPDATES,
    "user_csv_lines": CSV_LINES,
    "session_csv_lines": CSV_LINES,
    "countries": COUNTRIES,
    "age_gender_buckets": AGE_GENDER_BUCKETS,
    "events": EVENTS,
}

# The user columns that are one-hot encoded, in table order.
CATEGORICAL_COLUMNS = (
    "gender",
    "signup_method",
    "signup_flow",
    "language",
    "affiliate_channel",
    "affiliate_provider",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
)

# The log columns whose values are counted per user.
ACTION_COLUMNS = ("action", "action_type", "action_detail")
