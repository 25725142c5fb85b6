"""Timestamp arithmetic, parsing and formatting.

Timestamps are absolute instants throughout. A time zone matters only for parsing and formatting,
and is always passed explicitly, so results do not depend on ``spark.sql.session.timeZone``.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column

HOUR = 3600
DAY = 24 * HOUR
DAYS_PER_YEAR = 365.25

_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = rf"(?!0000)\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29"
_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
# Matches a valid date, a space or T, a time, optional fractional seconds and an optional offset.
TIME_PATTERN = (
    rf"(?:{_DATE})[ T]{_HOURS_MINUTES}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOURS_MINUTES})?"
)

_DST_SHIFT = timedelta(hours=1)
_WALL_CLOCK_LENGTH = len("2024-01-01 00:00:00")


def to_seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return duration // timedelta(seconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Reject naive datetimes, which depend on the system time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt)


def shift_time(ts: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by an elapsed duration, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + duration // timedelta(microseconds=1))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as a double, negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed time in fractional days of 86,400 seconds."""
    return seconds_between(start, end) / DAY


def slot(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def next_hour_slot(ts: ColumnOrName) -> Column:
    """Return the index of the first whole UTC hour at or after a timestamp."""
    return F.ceil(F.unix_seconds(ts) / HOUR)


def hour_slot_to_timestamp(hour_slot: ColumnOrName) -> Column:
    """Convert an hourly bucket index to its start timestamp."""
    return F.timestamp_seconds(as_column(hour_slot) * HOUR)


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return hour_slot_to_timestamp(slot(ts, HOUR))


def is_whole_hour(ts: ColumnOrName) -> Column:
    """Check whether a timestamp falls exactly on a UTC hour boundary."""
    return F.unix_micros(ts) % (HOUR * 1_000_000) == 0


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(ts, DAY).cast("int"))


def week_start(ts: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week")


def local_date(ts: ColumnOrName, zone: str) -> Column:
    """Return a timestamp's calendar date in the given time zone."""
    return utc_date(F.from_utc_timestamp(ts, zone))


def hour_of_day(ts: ColumnOrName, zone: str) -> Column:
    """Return a timestamp's local hour (0-23) in the given time zone."""
    return F.pmod(slot(F.from_utc_timestamp(ts, zone), HOUR), F.lit(DAY // HOUR))


def local_midnight(day: ColumnOrName, zone: str) -> Column:
    """Return the timestamp at which a date starts in the given time zone."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(F.unix_date(day).cast("long") * DAY), zone
    )


def age_years(
    install_date: ColumnOrName, as_of: ColumnOrName, whole_days: bool = False
) -> Column:
    """Return years from a date's UTC midnight to ``as_of``, optionally counting whole days only."""
    as_of_epoch_days = slot(as_of, DAY) if whole_days else F.unix_seconds(as_of) / DAY
    return (as_of_epoch_days - F.unix_date(install_date)) / DAYS_PER_YEAR


def to_local_time(ts: ColumnOrName, zone: str) -> Column:
    """Convert a timestamp to local time in ``zone``, as a second-precision ``TIMESTAMP_NTZ``."""
    since_epoch = F.unix_seconds(F.from_utc_timestamp(ts, zone)) * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def normalize_iso_separator(text: ColumnOrName) -> Column:
    """Use ``T`` as the date/time separator, leaving fractional seconds and offset unchanged."""
    return F.replace(text, F.lit(" "), F.lit("T"))


def format_iso_time(ts: ColumnOrName, zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in the given time zone."""
    return normalize_iso_separator(to_local_time(ts, zone).cast("string"))


def format_iso_time_with_offset(ts: ColumnOrName, zone: str) -> Column:
    """An instant in a zone with the offset in force, like ``2024-10-27T02:00:00+01:00``."""
    offset = F.unix_seconds(F.from_utc_timestamp(ts, zone)) - F.unix_seconds(ts)
    hours, minutes = (
        F.lpad(F.floor(part).cast("string"), 2, "0")
        for part in (F.abs(offset) / HOUR, F.abs(offset) % HOUR / 60)
    )
    sign = F.when(offset < 0, "-").otherwise("+")
    return F.concat(format_iso_time(ts, zone), sign, hours, F.lit(":"), minutes)


def format_extract_label(
    mode: ColumnOrName, start: ColumnOrName, end: ColumnOrName, zone: str
) -> Column:
    """Build an extract's label, ``<mode>_<start>_to_<end>``, with local ``yyyyMMddHHmm`` bounds."""
    start_label, end_label = (
        F.substring(
            F.translate(format_iso_time(bound, zone), "-T:", ""), 1, len("yyyyMMddHHmm")
        )
        for bound in (start, end)
    )
    return F.concat(mode, F.lit("_"), start_label, F.lit("_to_"), end_label)


def wall_clock(text: ColumnOrName) -> Column:
    """Parse the date and wall-clock time of a timestamp string as if they were UTC."""
    return F.concat(F.substring(text, 1, _WALL_CLOCK_LENGTH), F.lit("Z")).try_cast(
        "timestamp"
    )


def format_wall_clock(text: ColumnOrName) -> Column:
    """Format a timestamp string as ``yyyy-MM-ddTHH:mm:ss``, ignoring its fraction and offset."""
    return normalize_iso_separator(F.substring(text, 1, _WALL_CLOCK_LENGTH))


def parse_utc_offset(text: ColumnOrName) -> Column:
    """Parse a timestamp string's trailing offset as seconds east of UTC; null if it has none."""
    text = as_column(text)
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    abs_offset = hours * HOUR + minutes * 60
    sign = F.substring(text, -6, 1)
    return (
        F.when(text.endswith("Z"), 0)
        .when(sign == "+", abs_offset)
        .when(sign == "-", -abs_offset)
    )


def resolve_dst(wall_clock: ColumnOrName, already_reached: Column, zone: str) -> Column:
    """Classify a :func:`wall_clock` value as ``plain``, ``skipped``, ``first`` or ``second``.

    An ambiguous time in the autumn DST overlap resolves to its second occurrence if the wall clock
    has not advanced. ``already_reached`` signals this: an earlier row in the same series has an
    equal or later wall-clock time.
    """
    wall_clock = as_column(wall_clock)
    earliest_ts = F.to_utc_timestamp(wall_clock, zone)
    return (
        F.when(F.from_utc_timestamp(earliest_ts, zone) != wall_clock, "skipped")
        .when(
            F.from_utc_timestamp(shift_time(earliest_ts, _DST_SHIFT), zone)
            != wall_clock,
            "plain",
        )
        .when(already_reached, "second")
        .otherwise("first")
    )


def localize(
    wall_clock: ColumnOrName, dst_resolution: ColumnOrName, zone: str
) -> Column:
    """Convert a local :func:`wall_clock` value to UTC, using standard time in a DST gap."""
    earliest_ts = F.to_utc_timestamp(wall_clock, zone)
    is_second_occurrence = as_column(dst_resolution) == "second"
    return F.when(is_second_occurrence, shift_time(earliest_ts, _DST_SHIFT)).otherwise(
        earliest_ts
    )


def apply_offset(wall_clock: ColumnOrName, offset: ColumnOrName) -> Column:
    """Convert a :func:`wall_clock` value to UTC using a :func:`parse_utc_offset` result."""
    return F.timestamp_seconds(F.unix_seconds(wall_clock) - as_column(offset))
