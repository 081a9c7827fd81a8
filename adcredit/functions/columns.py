"""Column expressions shared by every job: the input rules as predicates.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is pushed down to the Parquet scan where possible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The closed set of event types the reports count, in report order.
EVENT_TYPES: tuple[str, ...] = ("click", "visit", "purchase")

# Timeline type given to impressions.
IMPRESSION = "impression"

# Default de-duplication window: a repeat within this many seconds of the
# last kept event of its (advertiser, user, type) is dropped (inclusive).
DEDUP_WINDOW_SECONDS = 60

EVENT_COLUMNS: tuple[str, ...] = ("ts", "event_id", "advertiser_id", "user_id", "event_type")
IMPRESSION_COLUMNS: tuple[str, ...] = ("ts", "advertiser_id", "creative_id", "user_id")
TIMELINE_COLUMNS: tuple[str, ...] = ("ts", "advertiser_id", "user_id", "event_type")

# De-duplication groups and attribution pairs.
DEDUP_KEY: tuple[str, ...] = ("advertiser_id", "user_id", "event_type")
PAIR_KEY: tuple[str, ...] = ("advertiser_id", "user_id")

# A well-formed user id: a lower-case 8-4-4-4-12 hexadecimal UUID.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def all_not_null(*names: str) -> Column:
    """True when none of the named columns is null."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def any_null(*names: str) -> Column:
    return ~all_not_null(*names)


def is_known_event_type(col: str | Column = "event_type") -> Column:
    """Exact, byte-for-byte membership in the closed set (no trim, no case folding)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*EVENT_TYPES)


def is_clean_event() -> Column:
    """An events row every report may use: no nulls and a known type."""
    return all_not_null(*EVENT_COLUMNS) & is_known_event_type()


def is_clean_impression() -> Column:
    """An impressions row every report may use: no nulls (creative included)."""
    return all_not_null(*IMPRESSION_COLUMNS)


def c_or(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: str | Column = "ts") -> Column:
    """UTC calendar date of an integer Unix-seconds column, independent of session time zone."""
    days = F.floor(c_or(ts).cast("long") / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: str | Column = "ts") -> Column:
    """Start of the UTC hour holding an integer Unix-seconds column, as a timestamp."""
    c = c_or(ts).cast("long")
    return F.timestamp_seconds(c - F.pmod(c, F.lit(3600)))
