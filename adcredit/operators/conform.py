"""Binding raw rows to the events and impressions schemas.

Every field of both inputs is required. File sources do not enforce
nullability, so the check is an explicit predicate: rows that fail it are
marked with a reason (and can be written to a quarantine) instead of being
silently coerced. Values are never trimmed or re-cased: ``'Click'`` and
``'click '`` are unknown types, and an upper-cased user id is another user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import (
    EVENT_COLUMNS,
    IMPRESSION_COLUMNS,
    IMPRESSION,
    TIMELINE_COLUMNS,
    any_null,
    is_clean_event,
    is_clean_impression,
    is_known_event_type,
)

NULL_FIELD = "null_field"
UNKNOWN_EVENT_TYPE = "unknown_event_type"


def clean_events(events: DataFrame) -> DataFrame:
    """Events rows without nulls whose type is exactly click, visit or purchase."""
    return events.where(is_clean_event()).select(*EVENT_COLUMNS)


def clean_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions rows without nulls."""
    return impressions.where(is_clean_impression()).select(*IMPRESSION_COLUMNS)


def event_reason():
    """null_field, else unknown_event_type, else null (valid)."""
    return (
        F.when(any_null(*EVENT_COLUMNS), F.lit(NULL_FIELD))
        .when(~is_known_event_type(), F.lit(UNKNOWN_EVENT_TYPE))
        .otherwise(F.lit(None).cast("string"))
    )


def impression_reason():
    return F.when(any_null(*IMPRESSION_COLUMNS), F.lit(NULL_FIELD)).otherwise(
        F.lit(None).cast("string")
    )


def conform_events(events: DataFrame, quarantine_path: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Every events row with a ``reason`` column; optionally writes failures to a quarantine."""
    marked = events.select(*EVENT_COLUMNS, event_reason().alias("reason"))
    if quarantine_path is not None:
        marked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    return marked


def conform_impressions(
    impressions: DataFrame, quarantine_path: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Every impressions row with a ``reason`` column; optionally writes failures to a quarantine."""
    marked = impressions.select(*IMPRESSION_COLUMNS, impression_reason().alias("reason"))
    if quarantine_path is not None:
        marked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    return marked


def impressions_to_timeline(impressions: DataFrame) -> DataFrame:
    """Clean impressions as timeline rows typed ``impression``; the creative is dropped, repeats kept."""
    return clean_impressions(impressions).select(
        "ts", "advertiser_id", "user_id", F.lit(IMPRESSION).alias("event_type")
    )


def events_to_timeline(events: DataFrame) -> DataFrame:
    """Event rows (already clean) as timeline rows: the event id is dropped."""
    return events.select(*TIMELINE_COLUMNS)
