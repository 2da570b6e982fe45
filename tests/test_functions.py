"""Check column expressions against hand-computed expected values."""

from __future__ import annotations

import datetime as dt
import json
from math import inf, nan

import pytest
from pyspark.sql.functions import array, col, lit, unix_seconds

from gustlake.functions import clock, documents, energy, keys, numeric
from gustlake.schemas import PAYLOAD
from gustlake.sources import files
from tests.building import payload


def apply(spark, column_fn, schema: str, rows: list) -> list:
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = spark.createDataFrame(tuples, schema)
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def test_parse_number_accepts_only_decimal_strings(spark):
    texts = [
        "21.5",
        " -3 ",
        "1e3",
        ".5",
        "72F",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "true",
        "",
        None,
    ]
    texts += ["-inf", "72F\n", "1,5", "٣"]
    numbers = apply(spark, numeric.parse_number, "text string", texts)
    assert numbers == [21.5, -3, 1000, 0.5] + [None] * 12


def test_unit_scale_is_always_between_zero_and_one(spark):
    cases = {
        (3.0, 2.0, 6.0): 0.25,
        (1.0, 2.0, 6.0): 0,
        (9.0, 2.0, 6.0): 1,
        (None, 2.0, 6.0): 0,
        (nan, 2.0, 6.0): 0,
        (5.0, 2.0, 2.0): 0,
        (5.0, None, 6.0): 0,
    }
    schema = "value double, low double, high double"
    assert apply(spark, numeric.unit_scale, schema, [*cases]) == [*cases.values()]


def test_percent_change_is_null_for_null_or_near_zero_baseline(spark):
    rows = [(0.75, 0.5), (0.5, 0.0), (0.5, 9e-7), (0.5, None)]
    changes = apply(spark, numeric.percent_change, "a double, b double", rows)
    assert changes == [50, None, None, None]


def test_bin_lower_bound_is_inclusive(spark):
    def to_bin_label(value):
        return numeric.bin_label(numeric.finite_or_null(value), (2.5, 5.0))

    values = [-9.0, 2.49, 2.5, 5.0, None, nan, inf]
    expected = ["<2.5", "<2.5", "2.5-5.0", "5.0+", None, None, None]
    assert apply(spark, to_bin_label, "speed double", values) == expected
    with pytest.raises(ValueError, match="ascend"):
        numeric.bin_label(lit(1), (5, 5))


def test_air_density_and_wind_power(spark):
    air_readings = [(1013, 15.0), (1013, -273.15), (None, 15.0), (0, 15.0)]
    densities = apply(
        spark, energy.air_density, "pressure int, temp double", air_readings
    )
    assert densities == [pytest.approx(1.22472, abs=1e-5), None, None, 0]

    wind_readings = [
        (1.2, 10.0),
        (None, 10.0),
        (None, 0.0),
        (1.2, None),
        (1.2, -9999.0),
        (1.2, 1e200),
    ]
    powers = apply(
        spark, energy.usable_wind_power, "density double, speed double", wind_readings
    )
    assert powers == [pytest.approx(216), None, 0, 0, 0, None]


def test_utc_hour_is_unambiguous_across_dst_transition(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")

    def to_utc_hour(seconds):
        return clock.utc_hour(clock.from_epoch_seconds(seconds))

    assert apply(
        spark, to_utc_hour, "dt bigint", [1699160400, 1699164000, 1699164000000]
    ) == [5, 6, None]


def test_parse_iso_timestamp_requires_valid_datetime_and_offset(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    valid = [
        "2025-03-09T02:30:00Z",
        "2024-02-29T23:59:59-00:30",
        "0001-01-01T12:00:00+05:45",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        "soon",
        None,
    ]
    invalid += [
        f"2025-01-01T00:00:00{offset}"
        for offset in ("", "z", "+24:00", "+01:60", "+0100")
    ]

    def to_epoch_seconds(text):
        return unix_seconds(clock.parse_iso_timestamp(text))

    expected = [dt.datetime.fromisoformat(text).timestamp() for text in valid]
    assert apply(
        spark, to_epoch_seconds, "text string", valid + invalid
    ) == expected + [None] * len(invalid)


def test_year_earlier_handles_leap_years(spark):
    dates = [dt.date(2024, 2, 29), dt.date(2025, 2, 28)]
    expected = [dt.date(2023, 2, 28), dt.date(2024, 2, 28)]
    assert apply(spark, clock.year_earlier, "date date", dates) == expected


def test_weather_key_is_unique_per_pair_and_treats_null_as_unknown(spark):
    pairs = [
        ("a_b", "c"),
        ("a", "b_c"),
        ("", "a"),
        ("a", ""),
        (None, "a"),
        ("Unknown", "a"),
    ]
    actual = apply(spark, keys.weather_key, "main string, description string", pairs)
    assert len(set(actual)) == 5 and actual[-1] == actual[-2]


def test_uris_resolve_to_arrow_paths(monkeypatch):
    assert (
        files.resolve_arrow_path("file:/lake/Peña%20Alta+%25/day=01/a")[1]
        == "/lake/Peña Alta+%/day=01/a"
    )
    monkeypatch.setattr(
        files, "_arrow_store", lambda *args: (args, "bucket" if "s3" in args else "/")
    )
    assert files.resolve_arrow_path("s3a://bucket/a") == (("s3", "bucket"), "bucket/a")
    assert files.resolve_arrow_path("hdfs://node:8020/a") == (
        ("hdfs", "node:8020"),
        "/a",
    )


def test_json_validation_matches_strict_parser(spark):
    # Corrupt the message by truncating it at every position and dropping or duplicating characters.
    text = payload("Peña", "2025-10-23T12:00", temp_c="n/a", extra=[1, {"a": None}])
    mutations = [text[:pos] for pos in range(len(text) + 1)]
    for step in (1, -1):
        mutations += [
            text[:pos] + text[pos + step :] for pos in range(1, len(text) + 1)
        ]
    mutations += [
        text.replace('"', "'"),
        text + text,
        text + ',"more":1',
        text + ',"is_whole":true}',
    ]

    def is_valid(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    def get_validity_flags(candidate):
        parsed = documents.parse_object(candidate, PAYLOAD), documents.split_records(
            candidate
        )
        return array(*(result.isNotNull() for result in parsed))

    actual = dict(
        zip(
            mutations,
            apply(spark, get_validity_flags, "text string", mutations),
            strict=True,
        )
    )
    assert actual == {candidate: [is_valid(candidate)] * 2 for candidate in mutations}
