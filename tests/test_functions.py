"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import hashlib
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    NON_DEFAULT_CONF,
    at,
    evaluate_column_function,
    create_df,
    session_with_conf,
)
from veilhouse.functions import masks, parsing, text, times


@pytest.fixture(scope="module", params=[{}, NON_DEFAULT_CONF], ids=["usual", "unusual"])
def session(spark, request):
    return session_with_conf(spark, request.param)


def test_parse_whole_part_truncates_decimals_and_nulls_invalid_input(session):
    expected = {
        "4": 4,
        " 4 ": 4,
        "4.5": 4,
        "4.": 4,
        "+3": 3,
        "02": 2,
        "-2.9": -2,
        "-0.5": 0,
    }
    expected |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["five", "", "1e1", ".5", "2147483648", "\uff14", "\t4", "4\n", None]
    )
    assert (
        evaluate_column_function(session, parsing.parse_whole_part, expected)
        == expected
    )


def test_parse_integer_rejects_decimals(session):
    expected = {" +04 ": 4, "4.0": None, "4.": None, "99999999999": None, "4 4": None}
    assert (
        evaluate_column_function(session, parsing.parse_integer, expected) == expected
    )


def test_parse_instant_validates_dates_and_defaults_to_utc(session):
    expected = {
        "2024-03-05": at("2024-03-05"),
        " 2024-03-05T10:00:00 ": at("2024-03-05 10:00"),
        "2024-03-05 10:00:00Z": at("2024-03-05 10:00"),
        "2024-03-05 10:00:00+0200": at("2024-03-05 08:00"),
        "2024-02-29 23:00:00-05:30": at("2024-03-01 04:30"),
    }
    invalid = [
        "05/03/2024",
        "2023-02-29",
        "2024-03-05 25:00:00",
        "2024",
        "2024-3-5",
        "now",
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [*invalid, "2024-03-05 10:00", "2024-03-05\n", "2024-03-05Z"]
    )
    assert (
        evaluate_column_function(session, parsing.parse_instant, expected) == expected
    )


TIMEZONE_STRATEGY = st.integers(-14 * 60, 14 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
TIMESTAMP_STRATEGY = st.datetimes(
    datetime(2, 1, 1), datetime(9998, 12, 31), timezones=TIMEZONE_STRATEGY
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(TIMESTAMP_STRATEGY, min_size=20, max_size=40))
def test_parse_instant_round_trips_iso_timestamps(spark, timestamps):
    truncated = [ts.replace(microsecond=0) for ts in timestamps]
    expected = {ts.isoformat(): ts.astimezone(UTC) for ts in truncated}
    assert evaluate_column_function(spark, parsing.parse_instant, expected) == expected


def test_day_and_month_truncation_use_utc(session):
    days = {at("2025-03-31 23:59:59.999999"): date(2025, 3, 31), None: None}
    days[at("1969-12-31 23:59:59.5")] = date(1969, 12, 31)
    months = {ts: day and day.replace(day=1) for ts, day in days.items()}
    assert evaluate_column_function(session, times.utc_day, days, "timestamp") == days
    assert (
        evaluate_column_function(session, times.utc_month, days, "timestamp") == months
    )


def test_hash_mask_does_not_normalize_input(spark):
    inputs = ["a@post.example", "A@post.example ", "é", ""]
    expected = {value: hashlib.sha256(value.encode()).hexdigest() for value in inputs}
    assert evaluate_column_function(
        spark, masks.hashed, [*inputs, None]
    ) == expected | {None: None}


def test_redaction_also_masks_null_and_empty_values(spark):
    assert set(
        evaluate_column_function(spark, masks.redacted, ["Ada", "", None]).values()
    ) == {"[REDACTED]"}


def test_standard_ip_mask_hides_at_most_three_trailing_digits(spark):
    expected = {
        "10.1.2.3": "10.1.2.***",
        "10.1.2.250": "10.1.2.***",
        "10.1.2.1234": "10.1.2.1***",
    }
    expected |= {
        value: value for value in ("2001:db8::ff", "10.1.2.3 ", "10.1.2.3\n", "", None)
    }
    assert (
        evaluate_column_function(spark, masks.last_digits_hidden, expected) == expected
    )


def test_strict_ip_mask_redacts_non_ipv4_values(spark):
    expected = dict.fromkeys(
        ["2001:db8::ff", "10.1.2.3:80", "10.1.2.3\n", ""], "[REDACTED]"
    )
    expected |= {"999.1.2.3": "999.1.2.***", None: None}
    assert (
        evaluate_column_function(spark, masks.subnet_or_redacted, expected) == expected
    )


def test_canonical_email_only_trims_whitespace_and_lowercases_ascii(spark):
    expected = {"\t A.B+C@Post.example\r\n": "a.b+c@post.example", "ÉVA@x": "Éva@x"}
    assert evaluate_column_function(spark, text.canonical_email, expected) == expected


def test_shape_of_maps_value_to_character_pattern(spark):
    assert evaluate_column_function(spark, text.shape_of, [" 4/5 Oké"]) == {
        " 4/5 Oké": " 9/9 aaé"
    }


def test_row_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("a:1", "b"),
        ("a", "1:b"),
        ("-1", ""),
    ]
    df = create_df(spark, pairs + pairs, "x string, y string")
    assert df.select(text.row_digest(df.schema, ["x", "y"])).distinct().count() == len(
        pairs
    )
