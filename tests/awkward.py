"""Small randomized tables with a high proportion of edge cases.

All names, addresses and malformed lines are synthetic. Logs cluster on a few timestamps so that
ties, duplicates and period boundaries occur often. The data is skewed: one user has a third of
the logs.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

MAX_LONG_ID = 2**63 - 1
USER_IDS = [-3, 0, *range(2, 24), MAX_LONG_ID]
TEXTS = [
    *(
        None,
        "",
        " ",
        "-",
        "Ada",
        " ada ",
        "ADA",
        "\tada",
        "É",
        "é",
        "Bo",
        "ｚ",
        "🚚",
        "null",
        "#1",
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rcr",
        "crlf\r\n",
    ),
    "x" * 5000,
]
FAULT_TYPES = [
    fault + suffix
    for fault in ("DiagSync", "DiagMissing", "MalSync", "DiagPower")
    for suffix in ("", "Clear")
]
EVENT_TYPES = [
    *["Drive", "OnDuty", "Login"] * 8,
    *FAULT_TYPES * 3,
    *("malsyncclear", "DiagSyncClear ", "MalSyncClear||retry", "diagsync"),
    *TEXTS,
]
EDGE_CASE_READINGS = [
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.0,
        0.0,
        -0.0,
        -1.0,
        -1.0,
        -0.1,
        -214748364.8,
    ),
    *(429496729.5, 0.00025, 1e-9, 1e22, 0.1 + 0.2),
]
TIMES_OF_DAY = [
    *(timedelta(hours=hour) for hour in (0, 0, 1, 2, 2.5, 12, 23, 23.5)),
    timedelta(hours=3, minutes=30, microseconds=1),
    timedelta(days=1, microseconds=-1),
]
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)
CLOCK_RESET_TIMESTAMPS = [
    datetime(2000, 1, 1),
    datetime(1969, 12, 31, 23, 30),
    datetime(1, 2, 1),
]
EDGE_CASE_TIMESTAMPS = [None, *CLOCK_RESET_TIMESTAMPS, DST_GAP_TIMESTAMP]
ARRIVAL_DELAYS = [timedelta(hours=hours) for hours in (-5, 0, 0, 6, 24, 30, 400)]

HEADER = ",user_id,event_type,create_date,physical_odometer_km,odometer_km"
LINE_IDS = ["7", "7.0", "8", "", '"9"', "-4", str(MAX_LONG_ID), f"{MAX_LONG_ID}.0"]
LINE_TYPES = [
    "Drive",
    "Drive",
    "",
    '""',
    " Drive ",
    "MalSyncClear",
    '"a,""b"", c"',
    "back\\",
]
LINE_READINGS = ["0.0", "-0.0", "0", "-1.5", "12.25", ""]
MALFORMED_FIELDS = [
    *(
        "",
        " ",
        "17.5",
        "7.00",
        "1e3",
        "NaN",
        "n/a",
        " 7",
        "9" * 20,
        '"open',
        'a"b',
        "x,y",
        '"1,5"',
    ),
    *(
        "2023-02-30 10:00:00",
        "2023-11-20",
        "2023-11-20T10:00:00",
        "2023-11-20 24:00:00",
    ),
    *("2023-11-20 10:00:60", "2023-11-20 10:00:00.1234567", "0000-01-01 00:00:00", "٣"),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table."""
    rng = Random(seed)
    return {
        "history": _generate_history(rng),
        "users": [
            _generate_user(rng, user_id)
            for user_id in [1, *rng.sample(USER_IDS, 20), 77, 78]
        ],
        "accounts": [
            (1, 'Acme, "Inc."'),
            (2, None),
            (3, "-"),
            (4, ""),
            (5, "No users"),
        ],
        "extract_lines": _generate_extract_lines(rng),
        "user_extracts": _generate_user_extracts(rng),
        "runs": _runs(rng),
    }


def _generate_history(rng: Random) -> list[tuple]:
    def generate_reading(day: int) -> float | None:
        normal_reading = 1000 + 40.0 * day + rng.choice([0, 0.5, 10, 10.5, 300])
        return rng.choice(EDGE_CASE_READINGS) if rng.random() < 0.6 else normal_reading

    rows = []
    for _ in range(1500):
        other_ids = [None, *USER_IDS]
        user_id = (
            1
            if rng.random() < 1 / 3
            else other_ids[int(rng.random() ** 3 * len(other_ids))]
        )
        day = rng.randrange(27)
        event_time = datetime(2024, 1, 2) + timedelta(day) + rng.choice(TIMES_OF_DAY)
        created_at = (
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.04 else event_time
        )
        values = (
            user_id,
            rng.choice(EVENT_TYPES),
            created_at,
            generate_reading(day),
            generate_reading(day),
        )
        num_copies = rng.choice([1, 1, 1, 1, 2, 4])
        rows += [
            (*values, event_time + rng.choice(ARRIVAL_DELAYS))
            for _ in range(num_copies)
        ]
    received_at = datetime(2024, 1, 15)
    rows += [
        (90, "Drive", received_at, -1.0, 5.0, received_at),
        (91, "Drive", None, 0.0, 5.0, received_at),
    ]
    rows += [(77, "Drive", datetime(2024, 1, 5), 9.0, 9.0, received_at)]
    rng.shuffle(rows)
    return rows


def _generate_user(rng: Random, user_id: int) -> tuple:
    first_name = rng.choice(TEXTS)
    last_name = rng.choice(TEXTS[:8])
    email = rng.choice([*TEXTS, f"user{user_id}@example.com"])
    return (
        user_id,
        first_name,
        last_name,
        email,
        rng.choice([1, 1, 1, 1, 2, 3, 4, 99, None]),
    )


def _generate_user_extracts(rng: Random) -> list[tuple]:
    rows = []
    for user_id in [1, *USER_IDS[:-3]]:
        versions = [_generate_user(rng, user_id)] * 3 + [_generate_user(rng, user_id)]
        for day in (3, 4, 10, 17, 18, 24):
            snapshot_row = (*rng.choice(versions), date(2024, 1, day))
            rows += [snapshot_row] * rng.choice([0, 1, 1, 1, 2])
    return rows


def _generate_extract_lines(rng: Random) -> list[tuple]:
    rows = []
    for extract_date in (date(2023, 11, day) for day in (10, 20, 21, 24)):
        for file_name in (f"{extract_date}/a.csv", f"{extract_date}/b.csv"):
            rows.append((file_name, 1, extract_date, HEADER))
            for line_no in range(2, 150):
                day = extract_date - timedelta(rng.choice([-1, 0, 1, 4, 4, 4, 5, 8, 9]))
                timestamps = (
                    f"{day} 00:00:00{fraction}" for fraction in ("", ".0", ".25")
                )
                created_at = rng.choice(["", *timestamps])
                fields = [
                    str(line_no),
                    rng.choice(LINE_IDS),
                    rng.choice(LINE_TYPES),
                    created_at,
                ]
                fields += [rng.choice(LINE_READINGS), "5.0"]
                if rng.random() < 0.3:
                    fields[rng.randrange(6)] = rng.choice(MALFORMED_FIELDS)
                num_fields = rng.choice([6] * 20 + [0, 3])
                rows.append(
                    (file_name, line_no, extract_date, ",".join(fields[:num_fields]))
                )
    return [*rows, ("header-only.csv", 1, date(2023, 11, 26), HEADER)]


def _runs(rng: Random) -> list[tuple]:
    rows = []
    for run_id in range(30):
        day = datetime(2024, 1, rng.randrange(2, 27))
        started_at = day + timedelta(hours=rng.choice([0, 6, 12]))
        outcome = rng.choice(["ok", "ok", "OK", "failed", None])
        rows.append((run_id, day.date(), started_at, None, outcome))
    return rows
