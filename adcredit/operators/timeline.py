"""Timelines: kept (or raw) events and impressions as one stream of typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adcredit.functions.columns import DEDUP_WINDOW_SECONDS
from adcredit.operators.conform import clean_events, events_to_timeline, impressions_to_timeline
from adcredit.operators.dedup import deduplicate_events


def merge_timeline(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """UNION ALL of clean events (not de-duplicated, event id dropped) and impression rows."""
    return events_to_timeline(clean_events(events)).unionByName(impressions_to_timeline(impressions))


def build_timeline(events: DataFrame, impressions: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Kept events plus every clean impression typed ``impression``.

    De-duplication runs before the union and never sees impressions, so an
    unattributed event can still suppress a repeat that follows an impression.
    """
    kept = deduplicate_events(clean_events(events), window_seconds, keep_event_id=False)
    return events_to_timeline(kept).unionByName(impressions_to_timeline(impressions))
