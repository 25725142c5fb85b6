"""Monitoring rules: fleet selection and thresholds."""

from dataclasses import dataclass
from datetime import date, timedelta

# Placeholders that a load writes to the unit registry for unknown attributes.
UNKNOWN = "Unknown"
EMPTY_CHARACTERISTICS = "{}"

# The two fetch modes, as they appear in extract labels.
HISTORY_MODE = "HIST"
NORMAL_MODE = "NORM"


@dataclass(frozen=True)
class Rules:
    """Settings shared by all operators and jobs. The defaults monitor the French nuclear fleet.

    Attributes:
        country: Country code to fetch from the feed.
        zone: The fleet's time zone, used for timestamps without an offset, labels and local dates.
        production_type: A series is monitored if its type contains this string (case-insensitive).
        low_ratio: Output strictly below this fraction of nominal power is low.
        gap: Consecutive timestamps strictly further apart than this count as a gap.
        max_fetch: Maximum time range of a single historical download.
        lookback: Lookback window of a normal download when there is no timestamp to resume from.
        resume_margin: Offset from the last known timestamp at which a normal download starts.
        freshness: A unit is silent once it lags the fleet's latest timestamp by more than this.
        fresh_all_day: Count any reading on the local date of the freshness cutoff as fresh.
        placeholder_date: Default installation date for units registered by a load.
        dated_folders: Save downloads in one subfolder per UTC date, allowing parallel listing.
    """

    country: str = "FR"
    zone: str = "Europe/Paris"
    production_type: str = "nuclear"
    low_ratio: float = 0.2
    gap: timedelta = timedelta(hours=3)
    max_fetch: timedelta = timedelta(hours=240)
    lookback: timedelta = timedelta(hours=2)
    resume_margin: timedelta = timedelta(minutes=1)
    freshness: timedelta = timedelta(minutes=2)
    fresh_all_day: bool = False
    placeholder_date: date = date(2023, 1, 1)
    dated_folders: bool = False


DEFAULT_RULES = Rules()
