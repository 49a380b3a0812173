"""A small snapshot of edge cases for the tests. All data is synthetic, including the malformed payloads."""

import datetime as dt
import json
import math
import random

from skyledger.functions.payload import VARIABLES
from skyledger.functions.weather import VALID_RANGES
from tests.support import raw_file_path

STATIONS = [
    ("velmora", 10.0, 179.95, "Eastland", 'Velmóra, "Old" Town'),
    ("ostrevin", 10.0, -179.95, "Eastland", " Ostrevin\\ "),
    ("calvessa", 10.1, -179.9, "Eastland", "Calvessa\nȚărm"),
    ("tirnovale", 10.0, 179.95, "Eastland", ""),
    ("sun_vale", 10.3, -179.85, "Westland", "Sun Vale"),
    ("007", 10.5, -179.8, "Westland", "Seven"),
    ("a=b%c d", 89.95, 0.0, "Pole", "Escaped"),
    ("ｚ", 89.95, 180.0, "Pole", "Wide"),
    ("𝐚", 89.9, 90.0, "Pole", "Astral"),
    ("silent", -40.0, 20.0, "Southland", "Never reports"),
]
CITIES = [station[0] for station in STATIONS[:-1]] + ["Ostrevin", "velmora ", ""]
WEATHER_CODES = [
    (0, "Mostly bright", "Clear"),
    (3, "Zénith, grey", "Cloudy"),
    (61, "rain", "Rain"),
    (63, "rain", "Rain"),
]
DATES = [
    dt.date.fromisoformat(start_date) + dt.timedelta(offset)
    for start_date, num_days in [
        ("2021-12-31", 2),
        ("2022-09-30", 2),
        ("2023-10-26", 8),
        ("2024-02-28", 2),
        ("2024-03-31", 1),
        ("2024-08-02", 2),
        ("2024-09-01", 2),
        ("2024-10-01", 2),
        ("2024-10-25", 8),
    ]
    for offset in range(num_days)
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "stations": STATIONS,
        "weather_codes": WEATHER_CODES,
        "readings": _readings(rng),
        "raw_files": _generate_raw_files(rng),
        "fetch_responses": _generate_responses(rng),
        "selections": _generate_selections(rng),
        "job_runs": _generate_job_runs(rng),
        "recent_readings": _generate_recent_readings(rng),
    }


def _random_value(rng: random.Random, column: str) -> float | None:
    if column == "weather_code":
        return rng.choice([0, 0, 3, 61, 63, 42, None])
    low, high = VALID_RANGES[column]
    if rng.random() < 0.12:
        return rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -math.inf,
                low,
                high,
                low - 0.1,
                high + 0.1,
                -0.04,
            ]
        )
    typical_max = {
        "precipitation_mm": rng.choice([0, 0, 3]),
        "wind_speed_kmh": rng.choice([2, 30, 70]),
    }
    return round(
        rng.uniform(low, typical_max.get(column, high)), rng.choice([0, 1, 1, 2, 3])
    )


def _random_timestamps(rng: random.Random, date: dt.date) -> list[dt.datetime]:
    hours = sorted(rng.sample(range(24), rng.choice([1, 2, 4, 19, 20, 24, 24])))
    times = [dt.datetime.combine(date, dt.time(hour)) for hour in hours]
    half_hours = [
        time + dt.timedelta(minutes=30) for time in times if rng.random() < 0.1
    ]
    return (
        times
        + half_hours
        + [rng.choice(times)] * rng.choice([0, 0, 1, 2, 22, 23, 24, 30])
    )


def _readings(rng: random.Random) -> list[tuple]:
    rows = []
    for city in CITIES:
        for date in rng.sample(DATES, 22):
            null_column = rng.choice([None] * 12 + list(VALID_RANGES))
            for time in _random_timestamps(rng, date):
                fetched_at = rng.choice(
                    [None, *(time + dt.timedelta(days) for days in (1, 7, 8, 400))]
                )
                coordinates = [rng.choice([None, 0.0, 10.5]) for _ in range(2)]
                values = [
                    None if column == null_column else _random_value(rng, column)
                    for column in VARIABLES.values()
                ]
                rows.append((city, time, fetched_at, *coordinates, *values))
    rng.shuffle(rows)
    rows = [(index - 100, *row) for index, row in enumerate(rows)]
    return rows + rng.sample(rows, 200) + [rows[0]] * 40


def _generate_recent_readings(rng: random.Random) -> list[tuple]:
    """Generate mostly repeated sensor values from the last days of the history on, with a few far-future outliers."""
    rows = []
    for city in CITIES:
        values, time = [
            _random_value(rng, column) for column in VARIABLES.values()
        ], dt.datetime(2024, 10, 30)
        for _ in range(rng.choice([20, 150, 150])):
            time += dt.timedelta(
                minutes=rng.choice([0, 30, 60, 60, 60, 60, 60, 120, 121])
            )
            new_values = [_random_value(rng, column) for column in VARIABLES.values()]
            values = [
                new if rng.random() < 0.1 else old
                for old, new in zip(values, new_values)
            ]
            rows.append(
                (
                    city,
                    time + dt.timedelta(400 * (rng.random() < 0.02)),
                    None,
                    None,
                    None,
                    *values,
                )
            )
    return [(index - 1000, *row) for index, row in enumerate(rows)] * 2


def _random_payload_body(
    rng: random.Random, date: dt.date, metadata: dict | None
) -> str:
    times = [
        time.isoformat(timespec=rng.choice(["minutes", "seconds"]))
        for time in _random_timestamps(rng, date)
    ]
    hourly = {"time": times} | {
        name: [_random_value(rng, column) for _ in times]
        for name, column in VARIABLES.items()
    }
    hourly["weather_code"][0] = rng.choice([61.9, -0.5, math.nan])
    payload = {
        "latitude": rng.choice([0, 10.5]),
        "longitude": 20.5,
        "hourly_units": {},
        "hourly": hourly,
    }
    fault = rng.randrange(20)
    if fault < 4:
        target = payload if fault < 2 else hourly
        key = rng.choice(list(target))
        target.pop(key) if fault % 2 else target.update({key: None})
    elif fault < 6:
        key = rng.choice(list(hourly))
        hourly[key] = rng.choice([[], hourly[key][:-1], hourly[key] * 2])
    elif fault < 8:
        times[0] = rng.choice(
            [
                None,
                "",
                "2024-02-30T07:00",
                f"{date}T25:00",
                f"{date} 07:00",
                f"{date}T07:00Z",
            ]
        )
    text = json.dumps(
        payload | ({"_metadata": metadata} if metadata else {}),
        indent=rng.choice([None, 1]),
    )
    malformed_bodies = [
        "",
        "null",
        "{}",
        "<html></html>",
        text[:-1],
        f"{text} x",
        f"{text}{text}",
        f"[{text}]",
    ]
    return rng.choice(malformed_bodies) if fault in (8, 9, 10) else f" {text}\n"


def _generate_raw_files(rng: random.Random) -> list[tuple]:
    bodies = {
        "loose_1.json": _random_payload_body(rng, DATES[-1], None),
        "raw/manual/_x.json": _random_payload_body(rng, DATES[0], None),
    }
    for city in CITIES:
        for date in DATES[-8:] + DATES[4:6]:
            path = raw_file_path(city, date)
            wrong_date_path = raw_file_path(city, date + dt.timedelta(1)).replace(
                ".json", "_late.json"
            )
            for name in (
                path,
                wrong_date_path,
                path.replace(".json", "_copy1.json"),
                f"{path}.tmp",
                f"{path}.d/deep.json",
            ):
                if rng.random() < (0.7 if name == path else 0.1):
                    metadata = rng.choice(
                        [{"city": city}] * 5 + [None, {"city": ""}, {"city": None}]
                    )
                    bodies[name] = _random_payload_body(rng, date, metadata)
    offsets = [
        dt.timedelta(0),
        dt.timedelta(microseconds=-1),
        *(dt.timedelta(days) for days in (-30, 70, 80, 81)),
    ]
    return [
        (path, dt.datetime(2024, 8, 10) + rng.choice(offsets), body)
        for path, body in bodies.items()
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch_id in range(160):
        date = rng.choice(DATES[-3:])
        status = rng.choice([200] * 6 + [503, None])
        fetched_at = dt.datetime.combine(date, dt.time(23, 30)) + dt.timedelta(
            rng.choice([1, 7, 8, 8])
        )
        rows.append(
            (
                fetch_id,
                rng.choice(CITIES),
                date,
                fetched_at,
                status,
                status and _random_payload_body(rng, date, None),
            )
        )
    for fetch_id, response in enumerate(
        [(None, None), (429, "{}"), (200, None), (200, "[]")] * 3, start=len(rows)
    ):
        rows.append(
            (
                fetch_id,
                rng.choice(CITIES[:5]),
                DATES[-5],
                dt.datetime(2024, 11, 1),
                *response,
            )
        )
    return rows + rows[:20]


def _random_city_list(rng: random.Random) -> list[str | None]:
    return rng.choices(
        [*CITIES, "velmora", "nowhere", None], k=rng.choice([0, 1, 2, 5, 20])
    )


def _generate_selections(rng: random.Random) -> list[tuple]:
    dates = [*DATES, None, None, dt.date(1990, 1, 1), dt.date(2090, 1, 1)]
    presets = ["all", "last_7", "last_30", "other"] + ["custom"] * 6
    seasons = ["All", "All", "Winter", "Spring", "Summer", "Autumn", "autumn"]
    return [
        (
            selection_id,
            _random_city_list(rng),
            rng.choice(presets),
            *rng.choices(dates, k=2),
            rng.choice(seasons),
        )
        for selection_id in range(120)
    ]


def _generate_job_runs(rng: random.Random) -> list[tuple]:
    def random_step(name: str) -> tuple | None:
        status = rng.choice(
            ["SUCCEEDED"] * 4 + ["FAILED", "SKIPPED", "succeeded", None]
        )
        record = (
            name,
            status,
            rng.choice([0, 1, 3, None]),
            rng.choice([1.005, 0.1, 2.675, None]),
            None,
        )
        return record if rng.random() < 0.9 else None

    rows = []
    for run_id in range(80):
        started_at = dt.datetime(2024, 10, rng.randint(1, 25), rng.choice([0, 23]))
        step_names = ["Ingest", "Validate", "ETL", "RefreshCatalog"][
            : rng.choice([0, 2, 3, 4, 4, 4])
        ]
        finished_at = rng.choice([started_at, started_at, None])
        rows.append(
            (
                run_id,
                rng.choice(DATES),
                _random_city_list(rng),
                started_at,
                finished_at,
                [*map(random_step, step_names)],
            )
        )
    return rows
