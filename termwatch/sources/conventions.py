"""Per-source overrides for date formats and extra column types."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.functions import dates
from termwatch.functions.sql import quoted
from termwatch.functions.text import parse_as

ColumnParser = Callable[[Column], Column]

# Default parser for each column that may contain date or time strings.
_DEFAULT_PARSERS: Mapping[str, Mapping[str, ColumnParser]] = {
    "targets": dict.fromkeys(
        ("global_start_date", "start_date", "end_date"), dates.parse_iso_timestamp
    ),
    "assessments": {"period": dates.parse_day_first},
    "swipes": {"swipe_date": dates.parse_iso_date, "swipe_time": dates.readable_clock},
    "admissions": {
        "dob": dates.parse_day_first,
        "year_enrollment": dates.parse_intake,
        "office_enrollment_date": dates.parse_day_first,
    },
}
_EXTRA_COLUMN_TYPES = (
    "string",
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp_ntz",
)


@dataclass(frozen=True)
class SourceConventions:
    """Parsing configuration for source tables.

    ``date_formats`` lists formats per source and column. The first matching format is used; see
    ``parse_with_format`` for the pattern syntax. ``extra_columns`` maps undeclared columns of the
    targets table to their data types.
    """

    date_formats: Mapping[str, Mapping[str, Sequence[str]]] = field(
        default_factory=dict
    )
    extra_columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for source, columns in self.date_formats.items():
            for name, formats in columns.items():
                if name not in _DEFAULT_PARSERS.get(source, ()) or name == "swipe_time":
                    raise ValueError(f"{source}.{name} is not a date column")
                if isinstance(formats, str) or not formats:
                    raise ValueError(f"give a list of formats for {source}.{name}")
        if not set(self.extra_columns.values()) <= set(_EXTRA_COLUMN_TYPES):
            raise ValueError(
                f"an extra column is one of: {', '.join(_EXTRA_COLUMN_TYPES)}"
            )

    def date_readers(self, source: str) -> dict[str, ColumnParser]:
        """Return the parser for each of a source's date and time columns."""
        formats_by_column = self.date_formats.get(source, {})
        parsers = {
            name: partial(dates.parse_formats, formats=formats)
            for name, formats in formats_by_column.items()
        }
        if "swipe_date" in formats_by_column:
            parsers["swipe_date"] = lambda text: dates.parse_formats(
                text, formats_by_column["swipe_date"]
            ).cast("date")
        return {**_DEFAULT_PARSERS.get(source, {}), **parsers}

    def swipe_moment(self, date_text: Column, time_text: Column) -> Column:
        """Combine a swipe's date and time strings into a timestamp."""
        if "swipe_date" in self.date_formats.get("swipes", ()):
            date_text = self.date_readers("swipes")["swipe_date"](date_text).cast(
                "string"
            )
        return dates.combine_date_time(date_text, time_text)

    def with_typed_extras(self, targets: DataFrame) -> DataFrame:
        """Cast the extra columns present in ``targets`` to their configured types; unparseable values become null."""
        column_types = {
            name: dtype
            for name, dtype in self.extra_columns.items()
            if name in targets.columns
        }
        parsed_columns = {
            name: parse_as(F.col(quoted(name)).cast("string"), dtype)
            for name, dtype in column_types.items()
        }
        return targets.withColumns(parsed_columns) if parsed_columns else targets


DEFAULT_CONVENTIONS = SourceConventions()
