"""Edge-case input rows for the jobs. All of them, including the malformed CSV lines, are synthetic test data."""

import math
from datetime import datetime

from tests.support import action, csv_lines, event, user

LONG_TEXT = 'very long, "quoted" text ' * 400


def edge_case_tables() -> dict[str, list[dict]]:
    """Return the edge-case rows for every input table, keyed by table name."""
    return {
        "train_users": _train_users(),
        "test_users": _test_users(),
        "sessions": _sessions(),
        "session_feed": _session_feed(),
        "user_updates": _user_updates(),
        "user_csv_lines": _user_lines(),
        "session_csv_lines": _session_lines(),
        "countries": [
            {"country_destination": "ZZ", "distance_km": 5.0},
            {
                "country_destination": "xu",
                "distance_km": math.nan,
                "language_levenshtein_distance": 3.0,
            },
        ],
        "age_gender_buckets": [
            {
                "country_destination": "xu",
                "age_bucket": "30-34",
                "gender": "female",
                "population_in_thousands": 0.0,
            },
            {
                "country_destination": "xu",
                "age_bucket": "30-34",
                "gender": "male",
                "population_in_thousands": math.nan,
            },
        ],
        "events": _events(),
    }


def _events() -> list[dict]:
    pairs = [
        (0, "Click"),
        (-1, "click"),
        (-1, "cli-ck"),
        (-1, ""),
        (None, "lost"),
        (-2, None),
    ]
    return [
        {"user_id": user_id, "event_type": event_type} for user_id, event_type in pairs
    ]


def _train_users() -> list[dict]:
    dates = [
        "2022-3-4",
        " 2022-03-04",
        "2022-03-04\n",
        "2022-02-29",
        "2020-02-29",
        "22-03-04",
        "2022-03",
        "",
        None,
    ]
    # 02:30 on 2 October 2022 falls in a daylight saving time gap in the test session's time zone.
    timestamps = [
        20221002023000,
        20220304101560,
        20220304240000,
        2022030410150,
        -2022030410150,
        10**18,
        0,
        None,
    ]
    ages = [15.0, 15.5, 89.99, 90.0, -3.0, math.nan, math.inf, -0.0, None]
    browsers = [
        "",
        " ",
        "nan",
        "NaN",
        "a.b`c",
        "a/b",
        "a b",
        "A-B",
        "(ab)",
        "ÉCRAN",
        "ｚ",
        "😀" * 12,
        LONG_TEXT,
        None,
    ]
    return [
        *(
            user(f"date-{n}", date_account_created=day, date_first_booking="2022-3-1")
            for n, day in enumerate(dates)
        ),
        *(
            user(f"time-{n}", timestamp_first_active=timestamp)
            for n, timestamp in enumerate(timestamps)
        ),
        *(user(f"age-{n}", age=age) for n, age in enumerate(ages)),
        *(user(f"browser-{n}", first_browser=name) for n, name in enumerate(browsers)),
        user("timeless", date_account_created=None, timestamp_first_active=None),
        user(
            "minus one",
            first_affiliate_tracked="-1",
            signup_flow=-1,
            language="not provided",
        ),
        user("not provided", country_destination="xu"),
        user("", country_destination="XU "),
        user("😀", country_destination="ｚ"),
        user("ｚ", country_destination="ｚ"),
        user("tied"),
        user("in both"),
        {"id": "blank", "country_destination": "NBK"},
    ]


def _test_users() -> list[dict]:
    return [
        user("in both", gender="MALE"),
        user('comma, "quote" ', language="new language", first_browser="a_b"),
        user("negative"),
        user("no device"),
        {"id": "blank too"},
    ]


def _sessions() -> list[dict]:
    tied_device_usage = [
        ("Phone", 7.0),
        ("phone", 7.0),
        ("Laptop", 3.0),
        ("", 3.0),
        ("Watch", 1.0),
    ]
    return [
        *(action("tied", device, secs) for device, secs in tied_device_usage),
        action("negative", "Phone", -5.0),
        action("negative", "Laptop", -2.5),
        action("in both", "Phone", None, action="type_x"),
        action("in both", "Laptop", math.nan, action_type="x"),
        action("in both", "Laptop", math.nan, action_type="x"),
        action("no device", None, 9.0, action="", action_detail=LONG_TEXT),
        action("not provided", "Phone", 4.0, action=None),
        action(None, "Only Anonymous", 4.0, action="only anonymous"),
        action("", "Phone", -0.0),
        {},
    ]


def _session_feed() -> list[dict]:
    rank_changes = [
        ("Phone", 5.0),
        ("Laptop", 6.0),
        ("Watch", 7.0),
        ("Phone", 2.0),
        ("Watch", -9.0),
    ]
    return [
        *[event(-1, "2023-10-01 02:30", action("tied", "Watch", 50.0, action="SHOW"))]
        * 40,
        event(-2, "2023-10-01 02:30", action("tied", "Watch", 50.0, action="SHOW")),
        event(
            -3,
            "2023-10-01 01:30",
            action("newcomer", None, math.nan),
            received="2023-10-01 02:30:00.000001",
        ),
        event(
            -4,
            "2023-10-02 00:00",
            action(None, "Kiosk", None, action=None),
            received="2023-10-01 23:59:59.5",
        ),
        event(
            -5, "2023-10-03 10:00", action("not provided"), received="2023-10-04 10:00"
        ),
        *(
            event(-10 - n, f"2023-10-0{n + 1} 12:00", action("restless", *usage))
            for n, usage in enumerate(rank_changes)
        ),
    ]


def _user_updates() -> list[dict]:
    def make_update(update_id: int, day: int, row: dict) -> dict:
        return {"update_id": update_id, "updated_at": datetime(2023, 10, day), **row}

    return [
        make_update(-9, 5, user("tied", age=41.0)),
        make_update(10**6, 2, user("tied", age=40.0)),
        make_update(-8, 3, user("fresh", gender="MALE")),
        *[make_update(10**6 + 1, 3, {"id": "fresh", "country_destination": "NBK"})] * 3,
    ]


def _user_lines() -> list[dict]:
    lines = [
        "id,date_account_created",
        "",
        ",",
        "id",
        "twice,2022-1-2,20220102030405,,MALE,33.5",
        "twice,2022-1-2,20220102030405,,MALE,33.5",
        '"id,",NA,"None","","a ""b"", c",-0,,007',
        "plus,,+1",
        "fraction,,1.0",
        "nineteen,,1234567890123456789",
        "dot,,,,,5.",
        "spaced,,,,, 5",
        "digits,,,,,٣",
        "full" + "," * 15,
        "overfull" + "," * 16,
        'in"side',
        '"after"wards',
        '"""',
        'long,,,,"' + LONG_TEXT.replace('"', '""') + '"',
    ]
    return csv_lines("awkward.csv", lines, 10**9) + csv_lines(
        "header_only.csv", ["id,"], 2 * 10**9
    )


def _session_lines() -> list[dict]:
    lines = [
        "user_id,action",
        " ",
        "twice,a,b,c,Phone,-2.50",
        ",a",
        "x,,,,,1e3",
        "x,,,,,1,",
        'x,"open',
        "twice,\\,'",
    ]
    return csv_lines("awkward.csv", lines, 10**9) + csv_lines("", [""], 2 * 10**9)
