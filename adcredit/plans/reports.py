"""End-to-end attribution plans over DataFrames: tables in, reports out.

The caller owns the session and the inputs; nothing here collects to the
driver. Each function builds one lazy plan, so both reports share a single
scan, de-duplication and attribution when acted on together (the stacked
form), and Spark reuses identical exchanges inside one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import DEDUP_WINDOW_SECONDS, EVENT_TYPES, PAIR_KEY
from adcredit.operators.attribution import (
    TYPE_COUNT,
    type_code,
    attribution_seconds,
    event_second_parts,
    impression_second_parts,
    timeline_seconds,
)
from adcredit.operators.conform import clean_events, clean_impressions, events_to_timeline
from adcredit.operators.dedup import by_pair, deduplicate_events
from adcredit.operators.reports import advertiser_cells, pair_counts, stacked_reports


def attributed_seconds(
    events: DataFrame,
    impressions: DataFrame,
    deduplicate: bool = True,
    window_seconds: int = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """The credit decision per (advertiser, user, second) from raw events and impressions tables."""
    ev = clean_events(events)
    if deduplicate:
        # Kept events come out hash-partitioned by (advertiser, user).
        event_parts = event_second_parts(deduplicate_events(ev, window_seconds, keep_event_id=False))
    else:
        # Repeats stay, but collapse to per-second counts before the shuffle.
        rows = events_to_timeline(ev)
        event_parts = by_pair(
            rows.groupBy(*PAIR_KEY, "ts").agg(
                *[F.count_if(F.col("event_type") == F.lit(t)).alias(TYPE_COUNT[t]) for t in EVENT_TYPES],
                F.min(type_code(F.col("event_type"))).alias("first_code"),
                F.lit(0).cast("long").alias("n_impressions"),
                F.lit(None).cast("int").alias("min_creative_id"),
            )
        )
    impression_parts = by_pair(impression_second_parts(clean_impressions(impressions)))
    return attribution_seconds(timeline_seconds(event_parts, impression_parts))


def report_cells(events: DataFrame, impressions: DataFrame, deduplicate: bool = True, **apart: Column) -> DataFrame:
    """advertiser_id, event_type, events, users: three cells per advertiser in the timeline.

    With ``apart``, expressions over a pair, each advertiser has such cells for each of their values.
    """
    return advertiser_cells(pair_counts(attributed_seconds(events, impressions, deduplicate)), **apart)


def attribution_reports(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Both reports, stacked: report, advertiser_id, event_type, count."""
    return stacked_reports(report_cells(events, impressions))


def reports_from_seconds(att_seconds: DataFrame) -> DataFrame:
    return stacked_reports(advertiser_cells(pair_counts(att_seconds)))


def restrict_to_advertiser(df: DataFrame, advertiser_id: int) -> DataFrame:
    """Attribution never crosses advertisers, so this filter is safe at the scan."""
    return df.where(F.col("advertiser_id") == F.lit(advertiser_id))
