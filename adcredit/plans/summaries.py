"""One row per advertiser and user in place of all their old rows, without changing any later report.

What old rows still decide is little: an ad that no event has used yet, the last
kept event of each type, which may suppress repeats, and the counts so far. A
summary holds just that. To go on from it, its ad and events are put back as
rows in front of the newer ones, and the usual rules run over both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import EVENT_COLUMNS, EVENT_TYPES, IMPRESSION_COLUMNS, PAIR_KEY
from adcredit.operators.reports import advertiser_cells, stacked_reports
from adcredit.plans.campaigns import PLURALS
from adcredit.plans.reports import attributed_seconds

LAST = {t: f"last_{t}_ts" for t in EVENT_TYPES}


def _summary(events: DataFrame, impressions: DataFrame) -> DataFrame:
    of_type = {t: F.col(f"n_{t}") > 0 for t in EVENT_TYPES}
    last_ad = F.max(F.when(F.col("n_impressions") > 0, F.col("ts")))
    return attributed_seconds(events, impressions).groupBy(*PAIR_KEY).agg(
        # Ads come last within their second, so an ad in the last second is the last row.
        F.when(last_ad == F.max("ts"), last_ad).alias("open_impression_ts"),
        *(F.max(F.when(of_type[t], F.col("ts"))).alias(LAST[t]) for t in EVENT_TYPES),
        *(F.count_if(F.col("attributed_type") == t).alias(PLURALS[t]) for t in EVENT_TYPES),
    )


def _continued(summary: DataFrame, events: DataFrame, impressions: DataFrame) -> DataFrame:
    """The summary of all rows behind ``summary`` and the newer ones given."""
    kept = F.array(*(F.struct(F.col(LAST[t]).alias("ts"), F.lit(t).alias("event_type")) for t in EVENT_TYPES))
    kept = summary.select(*PAIR_KEY, F.lit("").alias("event_id"), F.inline(kept)).where("ts is not null")
    ads = summary.select(*PAIR_KEY, F.lit(0).alias("creative_id"), F.col("open_impression_ts").alias("ts")).where("ts is not null")
    now = _summary(events.select(*EVENT_COLUMNS).unionByName(kept), impressions.select(*IMPRESSION_COLUMNS).unionByName(ads))
    before = summary.select(*PAIR_KEY, *(F.col(name).alias(f"{name}_before") for name in PLURALS.values()))
    totals = {name: F.col(name) + F.coalesce(f"{name}_before", F.lit(0)) for name in PLURALS.values()}
    return now.join(before, list(PAIR_KEY), "left").withColumns(totals).select(*now.columns)


def summarize_history(events: DataFrame, impressions: DataFrame, before_ts: int) -> DataFrame:
    """The summary of all rows before ``before_ts``, one row per advertiser and user.

    open_impression_ts is the time of the last row if that is an ad, else null;
    last_click_ts and so on are the last kept events, null if none; clicks,
    visits and purchases count attributed events.
    """
    older = F.col("ts") < before_ts
    return _summary(events.where(older), impressions.where(older))


def move_summary(summary: DataFrame, events: DataFrame, impressions: DataFrame, from_ts: int, to_ts: int) -> DataFrame:
    """The summary of all rows before ``to_ts``, from that of the rows before ``from_ts`` and those in between."""
    between = (F.col("ts") >= from_ts) & (F.col("ts") < to_ts)
    return _continued(summary, events.where(between), impressions.where(between))


def reports_from_summary(summary: DataFrame, events: DataFrame, impressions: DataFrame, from_ts: int) -> DataFrame:
    """Both attribution reports, stacked, over all time, from the summary of the rows before ``from_ts`` and newer rows alone."""
    newer = F.col("ts") >= from_ts
    pairs = _continued(summary, events.where(newer), impressions.where(newer))
    return stacked_reports(advertiser_cells(pairs.withColumnsRenamed({plural: t for t, plural in PLURALS.items()})))
