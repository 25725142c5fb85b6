"""Synthetic test data for a small fleet, covering every boundary condition in the rules.

All names are fictional, and the malformed files and invalid values are intentional.
"""

import math
import random
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from tests.support import parse_ts

START = parse_ts("2024-10-25 20:00")
NOW = parse_ts("2024-11-05 12:50")
PARIS = ZoneInfo("Europe/Paris")

# The last two names sort differently by code point than by UTF-16 code unit.
KNOWN_NAMES = [
    "VELMORAC 1",
    "X 1",
    "X 10",
    "x 1",
    "X 1 ",
    'ST "B", 2',
    "A.B",
    "ÉTANG 1",
    "`Q` 1",
    "TIME",
    "Y 1",
    "Y 2",
    "Y 3",
    "Y 4",
    "Ａ 1",
    "𝐀 1",
]
NEW_NAMES = ["NEW 1", "NEW, 2", " NEW 3", "Ｚ 1", "𝐙 1"]
NOMINALS = [1000.0, 1000.0, 900.0, 3.0, 0.0, -50.0, None, math.nan] + [1000.0] * 8
LOCATIONS = ["NORTH", "NORTH", "NORTH", "north", "A/B, C", "Unknown", None, ""]
DATES = [date(1965, 3, 1), date(1994, 11, 5), date(2023, 1, 1), date(2030, 1, 1), None]
CHARACTERISTICS = [
    '{"series": "K9"}',
    '{"notes": {"series": "no"}, "series": " k\\u00e9 "}',
    '{"series": null}',
    '{"series": "K9", "cool',
    '{"series": "K9"} and more',
    "{'series': 'K9'}",
    "[]",
    "{}",
    None,
]
VALUES = [
    0.0,
    -0.0,
    -7.5,
    0.6,
    199.875,
    200.0,
    800.0,
    800.0,
    950.5,
    1000.0,
    1200.0,
    1200.5,
    -9000.0,
    None,
    math.nan,
    math.inf,
]
STEPS = [1, 59, 120, 121, 900, 3599, 3600, 3600, 3600, 3601, 10800, 10801]
COUNTRIES = ["FR", "FR", "FR", "FR", "BE", "fr"]
TYPES = [
    "Nuclear",
    "Nuclear",
    "Nuclear",
    " NUCLEAR ",
    "non-nuclear",
    "Fossil Gas",
    "",
    None,
]
METRICS = [
    "Actual Aggregated",
    "Actual Consumption",
    " actual CONSUMPTION ",
    "consumption",
    None,
]
CELLS = [
    "1.0",
    "2",
    "2.0",
    " 3.5 ",
    "-7.0",
    "+4",
    ".5",
    "6.",
    "1e3",
    "0.0",
    "-0",
    "",
    "",
    " ",
    "nan",
    "-NaN",
    "+nan",
    "n/e",
    "inf",
    "5d",
    "1_000",
    "812,5",
    "1e999",
    "0x10",
    "\t8",
    'a"b',
    "٣",
]
BAD_TIMES = [
    "2024-02-30 00:00:00",
    "2024-10-27 24:00:00",
    "2024-10-27 02:00",
    " 2024-10-27 02:00:00",
    "2024-10-27 02:00:00+0100",
    "2024-10-27 02:00:60",
    "",
    "soon",
]


def _generate_units(rng: random.Random) -> list[tuple]:
    return [
        (
            2 * index,
            name,
            rng.choice(LOCATIONS),
            rng.choice(TYPES),
            rng.choice(DATES),
            rng.choice(CHARACTERISTICS),
            nominal,
        )
        for index, (name, nominal) in enumerate(zip(KNOWN_NAMES, NOMINALS, strict=True))
    ]


def _generate_timestamps(
    rng: random.Random, start: datetime, steps: int
) -> list[datetime]:
    """Generate ascending timestamps, many of them aligned to the hour."""
    timestamps = {start}
    for _ in range(steps):
        start += timedelta(seconds=rng.choice(STEPS))
        if rng.random() < 0.4:
            start = start.replace(minute=0, second=0) + timedelta(hours=1)
        timestamps.add(start)
    return sorted(timestamps)


def _generate_production(rng: random.Random) -> list[tuple]:
    """Generate two periods of readings further apart than the download cap, plus a final snapshot."""
    latest = parse_ts("2024-10-30 23:01")
    readings = {}
    for unit_id in [*range(0, 24, 2), 28, 30, 31, 77]:
        value = 900.0
        lag = timedelta(seconds=rng.choice([0, 0, 0, 0, 1, 120, 121, 90000]))
        early_timestamps = _generate_timestamps(rng, parse_ts("2024-10-01 22:00"), 4)
        for ts in [
            *early_timestamps,
            *_generate_timestamps(rng, START, 45),
            latest - lag,
        ]:
            value = value if rng.random() < 0.6 else rng.choice(VALUES)
            readings[unit_id, min(ts, latest)] = value
    ids = rng.sample(range(1, 5000), len(readings))
    return [
        (reading_id, *key, value)
        for reading_id, (key, value) in zip(ids, readings.items())
    ]


def _generate_feed(rng: random.Random) -> list[tuple]:
    starts = [
        "2024-10-03 00:00",
        "2024-10-12 00:00",
        "2024-10-21 05:00",
        "2024-10-30 23:02",
    ]
    timestamps = [
        ts for start in starts for ts in _generate_timestamps(rng, parse_ts(start), 6)
    ]
    timestamps += [
        *_generate_timestamps(rng, START, 50),
        *_generate_timestamps(rng, NOW - timedelta(hours=2), 4),
        NOW,
    ]
    feed = []
    for _ in range(900):
        name, ts = rng.choice(KNOWN_NAMES + NEW_NAMES), rng.choice(timestamps)
        for _ in range(rng.choice([1, 1, 2, 5])):
            delay = timedelta(seconds=rng.choice([-60, 600, 600, 7200, 7200.5, 300000]))
            labels = rng.choice(COUNTRIES), rng.choice(TYPES), rng.choice(METRICS)
            feed += [(name, *labels, ts, rng.choice(VALUES), ts + delay)] * rng.choice(
                [1, 1, 2]
            )
    return feed


def _generate_arrivals(rng: random.Random, production: list[tuple]) -> list[tuple]:
    arrivals = []
    for ts in _generate_timestamps(rng, parse_ts("2024-10-28 12:00"), 60):
        for unit_id in rng.choices([0, 0, 2, 4, 6, 8, 12, 16, 18, 24, 99, None], k=8):
            is_late = rng.random() < 0.15
            key = rng.choice(production)[1:3] if is_late else (unit_id, ts)
            key = (unit_id, None) if rng.random() < 0.03 else key
            row = (3 * len(arrivals) - 50, *key, rng.choice(VALUES), ts)
            arrivals += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(arrivals)
    return arrivals


def _random_timestamp_string(
    rng: random.Random, ts: datetime, naive_probability: float
) -> str:
    local_ts = ts.astimezone(PARIS)
    if rng.random() < naive_probability:
        wall_time, offset = local_ts, ""
    else:
        shifted_ts = ts - timedelta(hours=3, minutes=30)
        wall_time, offset = rng.choice(
            [(local_ts, f"{local_ts:%:z}"), (ts, "Z"), (shifted_ts, "-03:30")]
        )
    fraction = rng.choice(["", "", ".999999999"])
    return (
        f"{wall_time:%Y-%m-%d}{rng.choice(' T')}{wall_time:%H:%M:%S}{fraction}{offset}"
    )


def _format_csv_line(rng: random.Random, fields: list[str | None]) -> str:
    def format_field(field: str) -> str:
        needs_quotes = "," in field or '"' in field or rng.random() < 0.05
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(format_field(field or "") for field in fields)


def _generate_extract(rng: random.Random, is_raw: bool, n_rows: int) -> str:
    n_columns = rng.randint(0, 7)
    if is_raw:
        names = rng.choices(rng.sample([*KNOWN_NAMES, *NEW_NAMES, ""], 4), k=n_columns)
        types = rng.choices(TYPES, k=n_columns + 1)
        metrics = rng.choices(METRICS, k=n_columns)
        csv_rows = [["", *names], ["x", *types], ["x", *metrics[1:]]]
    else:
        csv_rows = [["TIME", *rng.sample([*KNOWN_NAMES, *NEW_NAMES, ""], n_columns)]]
    ts = parse_ts("2024-10-26 23:00")
    naive_probability = rng.choice([0, 0.5, 1])
    for _ in range(n_rows):
        cells = rng.choices(CELLS, k=max(0, n_columns + rng.choice([0, 0, 0, -2, 1])))
        csv_rows.append([_random_timestamp_string(rng, ts, naive_probability), *cells])
        ts += timedelta(
            seconds=rng.choice([0, 1800, 3600, 3600]) if n_rows < 20 else 30
        )
    if n_rows and rng.random() < 0.3:
        csv_rows.append(
            [rng.choice(["2024-10-29 06:00:00", "2024-10-02 12:00:00Z"]), "5"]
        )
    if not is_raw and rng.random() < 0.3:
        csv_rows.append(["2024-03-31 02:30:00", "6"])
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    return line_ending.join(
        _format_csv_line(rng, row) for row in csv_rows
    ) + rng.choice(["", line_ending])


def _generate_files(rng: random.Random, suffix: str) -> list[tuple]:
    is_raw = suffix == "_output.csv"
    texts = [
        _generate_extract(rng, is_raw, n_rows) for n_rows in [0, 400, 400, *[6] * 20]
    ]
    texts += [texts[4], None, "", "\r\n\n", "time,X 1\n", ",X 1\n,Nuclear"]
    texts += [
        f"{_generate_extract(rng, is_raw, 2)}\n{invalid_ts},1"
        for invalid_ts in BAD_TIMES
    ]
    rng.shuffle(texts)
    names = [
        f"{rng.choice(['', '_', 'É '])}{index}{suffix}" for index in range(len(texts))
    ]
    files = [
        (name, START + timedelta(minutes=rng.randint(0, 9)), text)
        for name, text in zip(names, texts)
    ]
    return [*files, (f"other{suffix.upper()}", NOW, _generate_extract(rng, is_raw, 3))]


def _low_state_files() -> list[tuple]:
    texts = [
        '["X 1", "X 1", null, "gone"]',
        '[\n "\\u00c9TANG 1",\n "Y 1"\n]',
        '["Y 2", "Y',
        '["Y 3"] x',
        '{"name": "Y 4"}',
        '"Y 4"',
        "['Y 4']",
        "[]",
        "",
        None,
    ]
    return [(f"{index}.json", START, text) for index, text in enumerate(texts)]


def _generate_unit_updates(rng: random.Random) -> list[tuple]:
    def choose_or_none(values: list) -> object:
        return rng.choice(values) if rng.random() < 0.4 else None

    timestamps = [START, START, NOW, NOW + timedelta(seconds=1), None]
    return [
        (
            update_id,
            rng.choice([*KNOWN_NAMES, *NEW_NAMES, None]),
            rng.choice(timestamps),
            choose_or_none(LOCATIONS),
            choose_or_none(TYPES),
            choose_or_none(DATES),
            choose_or_none(NOMINALS),
        )
        for update_id in range(70)
    ]


def _generate_fetch_requests(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    def choose_time_bound() -> datetime | None:
        return rng.choice(feed)[4] if rng.random() < 0.9 else None

    requests = [
        (
            rng.choice(["FR", "FR", "BE", "fr", "DE", None]),
            rng.choice(["HIST", "NORM", None]),
            choose_time_bound(),
            choose_time_bound(),
        )
        for _ in range(25)
    ]
    century_request = ("FR", "HIST", parse_ts("2000-01-01"), parse_ts("2100-01-01"))
    requests += [century_request, century_request, ("FR", "NORM", START, START)]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    production = _generate_production(rng)
    feed = _generate_feed(rng)
    return {
        "units": _generate_units(rng),
        "production": production,
        "feed": feed,
        "arrivals": _generate_arrivals(rng, production),
        "raw_extracts": _generate_files(rng, "_output.csv"),
        "filtered_extracts": _generate_files(rng, "_filtered.csv"),
        "low_state_files": _low_state_files(),
        "unit_updates": _generate_unit_updates(rng),
        "fetch_requests": _generate_fetch_requests(rng, feed),
    }
