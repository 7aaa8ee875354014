"""Helpers for epoch milliseconds, dates and local time, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from heliolake.functions.numbers import floor_div

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
ARRIVAL_MS = "unix_millis(arrived_at)"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_LAST_DAY = (datetime(9999, 12, 31, tzinfo=timezone.utc) - _EPOCH).days
_TIMESTAMP_LIMIT_MS = 2**63 // 1000


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime to a SQL timestamp literal."""
    return f"timestamp_micros({epoch_micros(dt)}L)"


def fits_timestamp(epoch_ms: str, margin_ms: int = DAY_MS) -> str:
    """Check that a time, plus or minus a margin, fits in a timestamp. Faulty clocks can report any value."""
    limit = _TIMESTAMP_LIMIT_MS - margin_ms
    return f"({epoch_ms} BETWEEN -{limit}L AND {limit}L)"


def partition_date(epoch_ms: str) -> str:
    """Return the UTC partition date, clamped between 1970-01-01 and 9999-12-31."""
    epoch_day = f"greatest(0, least({_LAST_DAY}, {floor_div(epoch_ms, DAY_MS)}))"
    return f"date_from_unix_date(int({epoch_day}))"


def partition_hour(epoch_ms: str) -> str:
    """Return the :func:`partition_date` with the UTC hour, such as ``2024-03-31T07``."""
    hour = _two_digits(f"pmod({epoch_ms}, {DAY_MS}L) div {HOUR_MS}")
    return f"concat({partition_date(epoch_ms)}, 'T', {hour})"


def in_partition_dates(epoch_ms: str, days: Iterable[date]) -> str:
    """Check whether :func:`partition_date` is in ``days``, using ranges to allow predicate pushdown."""
    epoch_days = {(day - _EPOCH.date()).days for day in days}
    start_days = sorted(
        epoch_day for epoch_day in epoch_days if epoch_day - 1 not in epoch_days
    )
    end_days = sorted(
        epoch_day for epoch_day in epoch_days if epoch_day + 1 not in epoch_days
    )
    ranges = []
    for start_day, end_day in zip(start_days, end_days):
        lower_bound = (
            f"{epoch_ms} >= {start_day * DAY_MS}L" if start_day > 0 else "true"
        )
        upper_bound = (
            f"{epoch_ms} < {(end_day + 1) * DAY_MS}L" if end_day < _LAST_DAY else "true"
        )
        ranges.append(f"{lower_bound} AND {upper_bound}")
    return f"({' OR '.join(ranges) or 'false'})"


def time_range_predicate(timestamp: str, first_ms: int, last_ms: int) -> str:
    """Build a pushdown predicate covering at least ``first_ms`` to ``last_ms``, inclusive.

    Out-of-range bounds from faulty clocks are omitted, because Spark overflows converting them for the reader.
    """
    valid_range = range(_LAST_DAY * DAY_MS)
    lower_bound = (
        f"{timestamp} >= timestamp_millis({first_ms}L)"
        if first_ms in valid_range
        else "true"
    )
    upper_bound = (
        f"{timestamp} < timestamp_millis({last_ms + 1}L)"
        if last_ms in valid_range
        else "true"
    )
    return f"{lower_bound} AND {upper_bound}"


def zone_or_utc(zone: str) -> str:
    """Return the time zone ID in a column, or ``UTC`` if it is null or invalid."""
    return f"coalesce(try_reflect('java.time.ZoneId', 'of', {zone}), 'UTC')"


def to_local_ms(epoch_ms: str, zone: str) -> str:
    """Convert epoch milliseconds to local time in ``zone``, as milliseconds since 1970-01-01 00:00."""
    local_ms = f"unix_millis(from_utc_timestamp(timestamp_millis({epoch_ms}), {zone}))"
    return f"if({fits_timestamp(epoch_ms)}, {local_ms}, null)"


def to_local_date(local_ms: str) -> str:
    """Return the date of a :func:`to_local_ms` value."""
    return f"date_from_unix_date(int({floor_div(local_ms, DAY_MS)}))"


def format_time(local_ms: str) -> str:
    """Format a :func:`to_local_ms` value as ``HH:mm:ss``."""
    hours, minutes, seconds = (
        _two_digits(f"pmod({local_ms}, {period}L) div {unit}")
        for period, unit in (
            (DAY_MS, HOUR_MS),
            (HOUR_MS, MINUTE_MS),
            (MINUTE_MS, SECOND_MS),
        )
    )
    return f"concat({hours}, ':', {minutes}, ':', {seconds})"


def format_datetime(local_ms: str) -> str:
    """Format a :func:`to_local_ms` value as ``dd.MM.yyyy HH:mm:ss``."""
    day, month, year = (
        f"{field}({to_local_date(local_ms)})" for field in ("day", "month", "year")
    )
    return f"concat({_two_digits(day)}, '.', {_two_digits(month)}, '.', {year}, ' ', {format_time(local_ms)})"


def _two_digits(number: str) -> str:
    return f"lpad(string({number}), 2, '0')"
