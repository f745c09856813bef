"""Date and time expressions. Timestamps are timezone-naive UTC, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    hour,
    lit,
    regexp_extract,
    replace,
    unix_date,
)

_DATE = r"\d{4}(?:-\d\d(?:-\d\d)?)?\z"
_DATE_AND_TIME = r"\d{4}-\d\d-\d\dT\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_OFFSET = r"Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?"
_ISO_8601 = rf"\A({_DATE_AND_TIME}|{_DATE})({_OFFSET})?\z"


def _parse_local_timestamp(text: Column) -> Column:
    return regexp_extract(text, _ISO_8601, 1).try_cast("timestamp_ntz")


def iso_date(text: Column) -> Column:
    """Parse the date from an ISO 8601 string, ignoring any offset.

    A missing month or day defaults to 1. Invalid input returns null.
    """
    return _parse_local_timestamp(text).cast("date")


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp.

    Partial values resolve to the start of their period, and a missing offset means UTC. Invalid input returns null.
    """
    source_tz = concat(
        lit("UTC"), replace(regexp_extract(text, _ISO_8601, 2), lit("Z"))
    )
    return convert_timezone(source_tz, lit("UTC"), _parse_local_timestamp(text))


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def hours_since_epoch(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch. The result is monotonic, so it can be used for time bucketing."""
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp)
