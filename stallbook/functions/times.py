"""Order timestamps as wall-clock time, unaffected by time zones, offsets or session settings."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.columns import ColumnOrName, as_column, reusable
from stallbook.functions.text import extract_and_convert, full_match_pattern

_YEAR_PATTERN = (
    r"(?:2[01]\d\d|167[89]|16[89]\d|1[7-9]\d\d|22[0-5]\d|226[01])"  # 1678 to 2261
)
_TIME_12H_PATTERN = r" (?:0?[1-9]|1[0-2]):\d\d:\d\d [AP]M"
_TIME_24H_PATTERN = r"(?: \d\d?:\d\d(?::\d\d)?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"
_TIMEZONE_PATTERN = r"(?: (?:[ECMP][SD]T|UTC|GMT))?"
_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def _parse_iso(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def _parse_year_first(text: Column) -> Column:
    return _parse_iso(F.replace(F.upper(text), F.lit("/"), F.lit("-")))


def _parse_month_first(text: Column) -> Column:
    return _parse_iso(F.regexp_replace(text, r"^(\d+)/(\d+)/(\d+)", "$3-$1-$2"))


def _parse_named_month(text: Column) -> Column:
    month = F.find_in_set(F.lower(text.substr(1, 3)), F.lit(_MONTH_NAMES))
    year_month_day = F.concat_ws("-", F.lit("$2"), month, F.lit("$1"))
    return _parse_iso(F.regexp_replace(text, r"^... (\d+), (\d+)", year_month_day))


def _with_12_hour_clock(
    parser: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    """Wrap a parser to handle an AM/PM suffix, where 12 AM is midnight and 12 PM is noon."""

    def parse_12_hour(text: Column) -> Column:
        half_day_offset = F.upper(text).endswith("PM").cast("int") - text.contains(
            " 12:"
        ).cast("int")
        return parser(F.left(text, F.length(text) - 3)) + half_day_offset * F.expr(
            "INTERVAL 12 HOURS"
        )

    return parse_12_hour


# Maps each supported pattern to a parser that rewrites it for Spark's cast. Unlike parsing with a
# format string, the cast does not depend on the time zone or parser configuration.
_TIMESTAMP_PARSERS = {
    rf"([a-z]{{3}} \d\d?, {_YEAR_PATTERN}{_TIME_12H_PATTERN})": _with_12_hour_clock(
        _parse_named_month
    ),
    rf"({_YEAR_PATTERN}(?:-\d\d?-|/\d\d?/)\d\d?{_TIME_24H_PATTERN})": _parse_year_first,
    rf"(\d\d?/\d\d?/{_YEAR_PATTERN}{_TIME_12H_PATTERN})": _with_12_hour_clock(
        _parse_month_first
    ),
    rf"(\d\d?/\d\d?/{_YEAR_PATTERN}{_TIME_24H_PATTERN})": _parse_month_first,
    rf"({_YEAR_PATTERN}-\d\d?-\d\d?T\d\d?:\d\d:\d\d){_UTC_OFFSET_PATTERN}": _parse_year_first,
}


@reusable
def wall_clock(cell: ColumnOrName) -> Column:
    """Parse a timestamp in any marketplace format (month before day), or return null."""
    candidates = (
        extract_and_convert(
            cell, "(?i)" + full_match_pattern(pattern + _TIMEZONE_PATTERN), parser
        )
        for pattern, parser in _TIMESTAMP_PARSERS.items()
    )
    return F.coalesce(*candidates)


@reusable
def month_in(cell: ColumnOrName) -> Column:
    """Parse a yyyy-MM month from a timestamp or a string like '2025-3', or return null."""
    month_start = extract_and_convert(
        cell, full_match_pattern(rf"({_YEAR_PATTERN}-\d\d?)"), _parse_iso
    )
    return month_of(F.coalesce(month_start, wall_clock(cell)))


def to_calendar_date(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date, or a yyyy-MM month to its first day."""
    return as_column(time).cast("date")


@reusable
def month_of(time: ColumnOrName) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return F.substring(to_calendar_date(time).cast("string"), 1, 7)


def to_month_index(month: ColumnOrName) -> Column:
    """Convert a yyyy-MM month to an integer index that increases by one each month."""
    return F.year(to_calendar_date(month)) * 12 + F.month(to_calendar_date(month))


def start_of_day(day: date) -> Column:
    """Return a `timestamp_ntz` literal for midnight at the start of `day`."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the wall-clock seconds since 1970-01-01, with no time zone conversion."""
    return (as_column(time) - start_of_day(date(1970, 1, 1))).cast("long")
