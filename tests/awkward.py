"""A small edge-case dataset. The malformed JSON and out-of-range values are synthetic test data."""

from __future__ import annotations

import datetime as dt
import json
import random
from math import inf, nan
from pathlib import Path

from tests.building import (
    make_api_reading,
    at,
    city,
    to_epoch_seconds,
    make_message,
    make_observation,
    payload,
    record,
    make_upload,
    write_tables,
)

COMPOSED, DECOMPOSED = "Peña", "Peña"
EDGE_CASE_NAMES = [
    "L'Isle/Norte",
    "zelvarra",
    "Zelvarra ",
    COMPOSED,
    DECOMPOSED,
    "007",
    "",
    "a=b%20*",
]
LONG_NAME = "Llan" * 100
NAMES = ["Zelvarra", "Orquivel", LONG_NAME, *EDGE_CASE_NAMES]

# The weeks starting on these dates cover leap days, year boundaries, a DST transition and the dates
# that queries filter on.
START_DATES = [
    "2023-02-27",
    "2024-02-27",
    "2024-10-09",
    "2024-10-22",
    "2024-11-02",
    "2024-12-30",
]
START_DATES += ["2025-02-27", "2025-10-08", "2025-10-21"]


def _make_observations(rng: random.Random) -> list[dict]:
    def sample_value(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def make_random_observation(name: str, event_time: dt.datetime) -> dict:
        temp = round(rng.gauss(12, 3), 1)
        speed = round(rng.weibullvariate(5, 2), 1)
        return make_observation(
            name,
            event_time,
            timezone_off=sample_value(0, -39600, 19800, 43200, 2**31 - 1, -(2**31)),
            lat=sample_value(rng.random(), None, nan),
            lon=sample_value(rng.random(), None, -inf),
            temp=sample_value(temp, None, nan, inf, -273.15, 0.0, -0.0, 290.0),
            humidity=sample_value(rng.randrange(101), None, 20, 80, 255),
            pressure=sample_value(rng.randrange(980, 1030), None, 0, -5, 2**31 - 1),
            wind_speed=sample_value(speed, None, nan, inf, -9999.0, 2.5),
            wind_deg=sample_value(rng.randrange(361), None, 345, 360, 15, 999, -1),
            clouds_pct=sample_value(rng.randrange(101), None, 0, 19, 20, 100, 113),
            rain_1h=sample_value(0.0, 1.5, nan),
            snow_1h=sample_value(0.0, 0.5, inf),
            weather_main=sample_value(
                "Clouds", None, "", "Unknown", "clouds", "a_b", "a", "x" * 2000
            ),
            weather_desc=sample_value(
                "c", None, "", "Unknown", "b_c", COMPOSED, DECOMPOSED
            ),
            uv_index=sample_value(None, 0.0, 7.5, nan),
            src_system=sample_value("manual", "airbyte"),
        )

    rows = []
    for name in NAMES:
        is_hot_key = name in ("Zelvarra", "Orquivel")
        for start_date in START_DATES if is_hot_key else rng.sample(START_DATES, 3):
            offsets = rng.sample(range(7 * 48), 110 if is_hot_key else 6)
            rows += [
                make_random_observation(
                    name, at(start_date) + dt.timedelta(minutes=30 * n)
                )
                for n in offsets
            ]

    null_fields = dict.fromkeys(
        ["lat", "temp", "pressure", "clouds_pct", "weather_main", "humidity"]
    )
    return [
        *rows,
        *(
            make_observation("Blank", f"2025-10-{day}T12:00", **null_fields)
            for day in range(10, 18)
        ),
        *(
            make_observation("Stuck", f"2025-10-{day}T02:00")
            for day in range(10, 20)
            if day != 14
        ),
        make_observation("Stuck", "2024-10-10T02:00"),
        make_observation("Ancient", "1969-12-31T23:59:59.999999"),
        make_observation("Ancient", "1970-01-01T00:00:00.000001", temp=17.0),
        make_observation("Orquivel", "2022-02-01T00:00", etl_run_ts=at("2025-10-24")),
        make_observation(
            "Newcomer",
            "2025-11-05T10",
            weather_main="Hail",
            etl_run_ts=at("2025-11-06"),
        ),
    ]


def _make_api_readings() -> list[dict]:
    noon = "2025-10-23T12:00"
    evening = at("2025-10-23T23:00")
    null_fields = dict.fromkeys(
        ["timezone", "coord", "main", "wind", "clouds", "weather"]
    )
    out_of_range = {
        "temp": inf,
        "feels_like": nan,
        "humidity": 2**31,
        "pressure": -(2**63),
    }
    variants = [
        dict(temp=1.0),
        dict(temp=2.0, extracted_at=evening),
        dict(temp=None, extracted_at=evening),
        dict(temp=4.0),
        *(
            dict(dt=epoch)
            for epoch in (None, -1, 0, to_epoch_seconds(noon) * 1000, 2**63 - 1)
        ),
        *(dict(dt=epoch, timezone=0) for epoch in (253402300799, 253402300800)),
        dict(dt=to_epoch_seconds("2025-10-21T03:15")),
        dict(dt=to_epoch_seconds("2025-09-30T23:59:59"), **null_fields),
        dict(
            dt=to_epoch_seconds(noon) + 1,
            main=out_of_range,
            wind={"speed": nan, "deg": 2**40},
            weather=[],
        ),
        dict(
            dt=to_epoch_seconds(noon) + 2,
            rain={"_3h": 4.0},
            snow={"_1h": 0.5},
            weather=[None],
        ),
        dict(
            dt=to_epoch_seconds(noon) + 3,
            rain={"_1h": nan},
            weather=[{"main": "A"}, {"main": "B"}],
        ),
        dict(sync_date=dt.date(2025, 10, 28), dt=None),
    ]
    rows = [
        make_api_reading(n, "Zelvarra", noon, **changes)
        for n, changes in enumerate(variants)
    ]
    for name in [*NAMES, "Nowhere"]:
        for day in (21, 22, 23, 24):
            for time in ("06:00", "13:15", "23:59"):
                rows.append(
                    make_api_reading(
                        len(rows), name, f"2025-10-{day}T{time}", len(rows) / 8
                    )
                )
    return rows + rows[:3]


def _make_uploads() -> list[dict]:
    noon_record = record("2024-10-10T12:00")
    later_record = record("2024-10-10T13:00", "21.5")
    mistyped_fields = {
        "temp": "n/a",
        "feels_like": True,
        "humidity": "61.9",
        "pressure": -1000.9,
    }
    flat_fields = {
        "lat": "3.5",
        "lon": 4,
        "rain": {"1h": "n/a", "_1h": 0.25},
        "snow": {"1h": 1, "_1h": 2},
    }
    contents = [
        [noon_record, later_record, record("2024-10-10T12:00", 22.0)],
        {"list": [record("2024-10-10T13:00", 23.0)]},
        {
            "any name": [
                7,
                record("2025-10-22T00:00"),
                None,
                "text",
                [noon_record],
                json.dumps(noon_record),
                {},
            ]
        },
        record("2025-10-09T01:00", main=mistyped_fields, coord=None, **flat_fields),
        record(
            "2025-10-09T02:00",
            main=5,
            wind=[1],
            clouds="none",
            weather={"main": "X"},
            **flat_fields,
        ),
        record(
            "2025-10-09T03:00",
            dt=f"{to_epoch_seconds('2025-10-09T03:00')}.9",
            timezone=1e12,
            weather=[3],
        ),
        record(
            "2025-10-09T04:00",
            1e2,
            Extra={"a.b": [[1, None], {"c": [True]}], "": 1, "x:1": 2},
        ),
        [
            record("2025-10-09T05:00", dt=epoch)
            for epoch in (None, "soon", -0.5, 1.76e12)
        ],
        {"cnt": 1, "list": [noon_record]},
        {"weather": [{"main": "Lone"}]},
        {"list": noon_record},
        *("", "  ", "[]", "{}", "null", "42", '"text"', "export failed"),
        json.dumps([noon_record, later_record])[:-30],
        json.dumps([noon_record]) + " trailing",
        json.dumps(noon_record) + "\n" + json.dumps(later_record),
        '\r\n{"d\\u0074":\t1700000000, "weather": [{"main": "Ni\\u00f1o \\"wet\\""}]}\r\n',
    ]
    rows = [
        make_upload(n - 1, "Zelvarra", content) for n, content in enumerate(contents)
    ]
    rows.append(
        make_upload(
            -(2**63), "Zelvarra", [record("2024-10-10T12:00", 24.0)], "2025-11-02"
        )
    )
    rows.append(make_upload(2**63 - 1, "Orquivel", "only a broken file", "2025-09-15"))
    return rows + [
        make_upload(100 + n, name, [noon_record, later_record])
        for n, name in enumerate([*NAMES[1:], "X"])
    ]


def _make_messages(rng: random.Random) -> list[dict]:
    noon = "2025-10-23T12:00"
    timestamps = [
        "2025-10-23T09:00:00-03:00",
        "2025-10-24T01:30:00+14:00",
        "2025-02-30T00:00:00Z",
        "",
    ]
    timestamps += [
        "2025-10-23T12:00:00",
        "2025-10-23T24:00:00Z",
        "2025-10-23T12:00:00.5Z",
        "pending",
    ]
    timestamps += [
        "2025-10-23 12:00:00Z",
        "2025-10-23T12:00:00Z\n",
        "2031-01-01T00:00:00Z",
        None,
    ]
    payloads = [
        None,
        "",
        "{}",
        "[]",
        "null",
        "42",
        "not json",
        f"[{payload('Zelvarra', noon)}]",
    ]
    payloads += [payload("Zelvarra", noon)[:end] for end in (-1, -8, 25)]
    payloads += [
        payload("Zelvarra", noon) + suffix for suffix in (" x", "}", "{}", " \n")
    ]
    payloads += [
        payload("Zelvarra", noon, datetime_utc=timestamp) for timestamp in timestamps
    ]
    payloads += [payload(name, noon) for name in (None, *NAMES, "Nowhere", "Blank")]
    payloads += [
        payload("Orquivel", noon, ts=poll_time)
        for poll_time in (None, "5", -1, 2**62, 2**70)
    ]
    payloads += [
        payload(
            "Orquivel",
            "2025-10-22T01:00",
            temp_c="n/a",
            humidity="55",
            lat=[1],
            lon={"a": 1},
        ),
        payload(
            "Orquivel", "2025-10-22T02:00", source=None, humidity=55.9, pressure=1e12
        ),
        payload(
            "Orquivel",
            "2025-10-22T03:00",
            wind_speed=True,
            temp_c="NaN",
            pad="x" * 20_000,
        ),
    ]
    rows = [
        dict(message_id=n, received_at=at(noon), payload=text)
        for n, text in enumerate(payloads)
    ]

    for start_time in ("2025-10-18T23:00", "2025-10-25T23:00"):
        for minutes in rng.sample(range(0, 240, 2), 45):
            poll_time = at(start_time) + dt.timedelta(minutes=minutes)
            event_time = poll_time.replace(minute=poll_time.minute // 10 * 10)
            poll_fields = dict(
                ts=to_epoch_seconds(poll_time) * 1000, temp_c=minutes / 7
            )
            message = make_message(len(rows), "Zelvarra", event_time, **poll_fields)
            delay = dt.timedelta(hours=rng.choice([0, 0, 0, 0, 2, 50]))
            rows.append(message | {"received_at": poll_time + delay})
    for day in ("2025-10-19", "2025-10-26"):
        rows.append(make_message(len(rows), "Orquivel", day))
    rng.shuffle(rows)
    return rows


def write(data_dir: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        data_dir,
        cities=[
            city(name, api_stream="same", upload_prefix="same")
            for name in [*NAMES, "Silent"]
        ],
        observations=_make_observations(rng),
        api_readings=_make_api_readings(),
        history_uploads=_make_uploads(),
        weather_messages=_make_messages(rng),
    )
