"""Date parsing and date arithmetic.

A string parses only if it fully matches the expected format and is a valid date or time in the years
1900 to 2199; anything else becomes null. Timestamps are ``timestamp_ntz``, and nothing here depends on
the session's time zone or ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwatch.functions.text import is_full_match

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = "(?:19|20|21)[0-9]{2}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = r"[0-9]{1,2}\.[0-9]{1,2}\." + _YEAR_PATTERN
_TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PADDED_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Maps each date format token to its timestamp field and the regex that matches it.
_FORMAT_FIELDS = {
    "yyyy": ("year", _YEAR_PATTERN),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[01][0-9]|2[0-3]"),
    "H": ("hour", "[01]?[0-9]|2[0-3]"),
    "mm": ("minute", "[0-5][0-9]"),
    "ss": ("second", "[0-5][0-9]"),
}
_FIELD_DEFAULTS = {
    "year": None,
    "month": 1,
    "day": 1,
    "hour": 0,
    "minute": 0,
    "second": 0,
}

_EPOCH_1900 = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"

# Spreadsheet serial dates for 1900-01-01 and 2200-01-01, in days since 1899-12-30.
_FIRST_SERIAL_DAY = 2
_END_SERIAL_DAY = 109_575


def parse_day_first(text: Column) -> Column:
    """Parse ``d.M.yyyy``, optionally followed by ``H:mm:ss``, as a timestamp."""
    year_first = F.regexp_replace(text, r"\A([0-9]+)\.([0-9]+)\.([0-9]+)", "$3-$2-$1")
    return F.when(
        is_full_match(text, f"{_DAY_FIRST_DATE_PATTERN}(?: {_TIME_PATTERN})?"),
        year_first.try_cast("timestamp_ntz"),
    )


def parse_intake(text: Column) -> Column:
    """Parse a day-first date, or a bare year interpreted as 1 January, as a timestamp."""
    return F.when(
        is_full_match(text, _YEAR_PATTERN), text.try_cast("timestamp_ntz")
    ).otherwise(parse_day_first(text))


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date."""
    return F.when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by ``HH:mm:ss``, as a timestamp."""
    return F.when(
        is_full_match(text, f"{_ISO_DATE_PATTERN}(?: {_PADDED_TIME_PATTERN})?"),
        text.try_cast("timestamp_ntz"),
    )


def parse_with_format(text: Column, date_format: str) -> Column:
    """Parse a timestamp using a format such as ``dd.MM.yyyy[ HH:mm:ss]``.

    Supported tokens are ``yyyy``, ``MM``, ``M``, ``dd``, ``d``, ``HH``, ``H``, ``mm`` and ``ss``. Brackets mark an
    optional section. Other symbols and ``T`` are matched literally.
    """
    pattern, group_indexes = "", {}
    for token in re.findall("|".join([*_FORMAT_FIELDS, "."]), date_format):
        if token in _FORMAT_FIELDS and _FORMAT_FIELDS[token][0] not in group_indexes:
            field, field_pattern = _FORMAT_FIELDS[token]
            group_indexes[field] = len(group_indexes) + 1
            pattern += f"({field_pattern})"
        elif token.isascii() and token.isalpha() and token != "T":
            raise ValueError(
                f"{token!r} is unknown or repeated in the date format {date_format!r}"
            )
        else:
            pattern += {"[": "(?:", "]": ")?"}.get(token) or re.escape(token)
    if "year" not in group_indexes or date_format.count("[") != date_format.count("]"):
        raise ValueError(
            f"the date format {date_format!r} needs yyyy and matching brackets"
        )

    def extract_field(field: str, default: int | None) -> Column:
        extracted = (
            F.regexp_extract(text, rf"\A{pattern}\z", group_indexes[field])
            if field in group_indexes
            else F.lit("")
        )
        return F.coalesce(extracted.try_cast("int"), F.lit(default))

    field_values = (
        extract_field(field, default) for field, default in _FIELD_DEFAULTS.items()
    )
    return F.when(is_full_match(text, pattern), F.try_make_timestamp_ntz(*field_values))


def parse_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse ``text`` using the first of ``formats`` that yields a valid timestamp."""
    return F.coalesce(
        *(parse_with_format(text, date_format) for date_format in formats)
    )


def readable_clock(text: Column) -> Column:
    """Return ``text`` if it is a valid ``H:mm:ss`` time of day, otherwise null."""
    return F.when(is_full_match(text, _TIME_PATTERN), text)


def combine_date_time(date_text: Column, time_text: Column) -> Column:
    """Combine a ``yyyy-MM-dd`` string and an ``H:mm:ss`` string into a timestamp."""
    is_valid = parse_iso_date(date_text).isNotNull() & is_full_match(
        time_text, _TIME_PATTERN
    )
    return F.when(
        is_valid, F.concat(date_text, F.lit(" "), time_text).try_cast("timestamp_ntz")
    )


def from_serial_days(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the nearest second."""
    seconds = F.round(days * SECONDS_PER_DAY)
    in_range = (seconds >= _FIRST_SERIAL_DAY * SECONDS_PER_DAY) & (
        seconds < _END_SERIAL_DAY * SECONDS_PER_DAY
    )
    elapsed = F.when(in_range, seconds.try_cast("long")) * F.expr("INTERVAL 1 SECOND")
    return F.expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'") + elapsed


def start_of_day(date: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return date.cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def periods_between(start: Column, end: Column, days: int = 1) -> Column:
    """Return the number of periods of ``days`` x 24 hours from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / (days * SECONDS_PER_DAY))


def to_interval_since_1900(timestamp: Column) -> Column:
    """Convert a timestamp to an interval since 1900, which unlike a timestamp can be negated and divided."""
    return timestamp - F.expr(_EPOCH_1900)


def from_interval_since_1900(interval: Column) -> Column:
    """Convert an interval since 1900 back to a timestamp. Inverse of ``to_interval_since_1900``."""
    return F.expr(_EPOCH_1900) + interval


def time_bucket_start(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the start of the fixed-size time bucket containing ``timestamp``. Buckets are aligned to 1900-01-01."""
    bucket_index = F.floor(
        to_interval_since_1900(timestamp).cast("long") / bucket_size.total_seconds()
    )
    return from_interval_since_1900(bucket_index * F.lit(bucket_size))


def next_month_start(timestamp: Column) -> Column:
    """Return the first day of the month following ``timestamp``."""
    return F.date_add(F.last_day(timestamp.cast("date")), 1)
