"""Runnable queries over a folder of stored tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``ad_events``, ``ad_impressions``, ``campaign_bookings``, ``feed_lines``,
``published_daily_counts``) and returns a lazy DataFrame. They are thin bindings of the operators and
plans in this package to those tables; queries that write files put them in a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.functions.columns import DEDUP_WINDOW_SECONDS, EVENT_TYPES, IMPRESSION, TIMELINE_COLUMNS
from adcredit.operators import conform as C
from adcredit.operators import dedup as D
from adcredit.operators import timeline as T
from adcredit.operators.reports import (
    count_of_events as _count_of_events,
    count_of_users as _count_of_users,
    count_of_users_with_zeros as _count_of_users_with_zeros,
    pair_counts,
    stacked_reports,
    user_attribution_counts as _user_attribution_counts,
)
from adcredit.plans import analytics as A
from adcredit.plans import audiences as AUDIENCE
from adcredit.plans import campaigns as CAMP
from adcredit.plans import credit_models as CREDIT
from adcredit.plans import erasure as ERASE
from adcredit.plans import exposure as EXP
from adcredit.plans import propensity as PROP
from adcredit.plans import published as PUB
from adcredit.plans import report_history as HISTORY
from adcredit.plans import summaries as SUMMARY
from adcredit.plans import traffic as TRAFFIC
from adcredit.plans.ingest import ingest_feed_lines
from adcredit.plans.reports import attributed_seconds, report_cells, restrict_to_advertiser
from adcredit.plans.reports import attribution_reports as _attribution_reports
from adcredit.sources import feed as FEED
from adcredit.sources import sinks, storage
from adcredit.sources.tables import (
    read_ad_events,
    read_ad_impressions,
    read_campaign_bookings,
    read_feed_lines,
    read_published_daily_counts,
    read_table,
)

LOG = logging.getLogger(__name__)

DEFAULT_ADVERTISER = 17
DEFAULT_PERIOD = (1772928000, 1773532800)
CRAWLER = "0b5e7a11-c0de-4bad-9f00-00000000feed"
DEFAULT_CUTOFF = 1773532800
WEEK_SECONDS = 604_800
DEFAULT_RUN_AT = _dt.datetime(2026, 3, 29, 0, 0, 0)


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_ad_events(spark, base_dir), read_ad_impressions(spark, base_dir)


# ------------------------------------------------------------------ de-duplication


def deduplicate_events(spark: SparkSession, base_dir: str, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    return D.deduplicate_events(C.clean_events(read_ad_events(spark, base_dir)), window_seconds)


def flag_event_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.flag_event_bursts(C.clean_events(read_ad_events(spark, base_dir)))


def removed_duplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.removed_duplicate_events(C.clean_events(read_ad_events(spark, base_dir)))


def dedup_counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dedup_counts_by_type(C.clean_events(read_ad_events(spark, base_dir)))


def dedup_window_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.dedup_window_sweep(C.clean_events(read_ad_events(spark, base_dir)))


# ------------------------------------------------------------------ timeline and attribution


def impressions_to_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.impressions_to_timeline(read_ad_impressions(spark, base_dir))


def merge_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.merge_timeline(*_inputs(spark, base_dir))


def build_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.build_timeline(*_inputs(spark, base_dir))


def attribute_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attribute_events(*_inputs(spark, base_dir))


def user_attribution_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _user_attribution_counts(pair_counts(attributed_seconds(*_inputs(spark, base_dir))))


def count_of_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _count_of_events(report_cells(*_inputs(spark, base_dir)))


def count_of_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _count_of_users(report_cells(*_inputs(spark, base_dir)))


def count_of_users_with_zeros(spark: SparkSession, base_dir: str) -> DataFrame:
    return _count_of_users_with_zeros(report_cells(*_inputs(spark, base_dir)))


def attribution_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return _attribution_reports(*_inputs(spark, base_dir))


def reports_from_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports over the merged timeline without de-duplication."""
    return stacked_reports(report_cells(*_inputs(spark, base_dir), deduplicate=False))


def advertiser_attribution_report(spark: SparkSession, base_dir: str, advertiser_id: int = DEFAULT_ADVERTISER) -> DataFrame:
    ev, im = _inputs(spark, base_dir)
    return _attribution_reports(restrict_to_advertiser(ev, advertiser_id), restrict_to_advertiser(im, advertiser_id))


def attribution_report_for_period(
    spark: SparkSession, base_dir: str, start_ts: int = DEFAULT_PERIOD[0], end_ts: int = DEFAULT_PERIOD[1]
) -> DataFrame:
    return A.attribution_report_for_period(*_inputs(spark, base_dir), start_ts, end_ts)


def attributed_event_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attributed_event_details(*_inputs(spark, base_dir))


def attribution_by_creative(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attribution_by_creative(*_inputs(spark, base_dir))


def attribution_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attribution_rate(*_inputs(spark, base_dir))


def time_to_attribution_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.time_to_attribution_stats(*_inputs(spark, base_dir))


def approx_time_to_attribution_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_time_to_attribution_quantiles(*_inputs(spark, base_dir))


def impression_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.impression_utilization(*_inputs(spark, base_dir))


def advertiser_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.advertiser_reach(*_inputs(spark, base_dir))


def approx_advertiser_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.approx_advertiser_reach(read_ad_impressions(spark, base_dir))


def approx_count_of_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """count_of_users with a sketch's estimate of the users of each non-empty cell."""
    uc = _user_attribution_counts(pair_counts(attributed_seconds(*_inputs(spark, base_dir))))
    return (
        uc.where(F.col("count") > 0)
        .groupBy("advertiser_id", "event_type")
        .agg(A.distinct_users().alias("users_estimate"))
    )


def cross_type_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.cross_type_user_counts(*_inputs(spark, base_dir))


def pivoted_attribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.pivoted_attribution_report(*_inputs(spark, base_dir))


def attribution_report_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attribution_report_rollup(*_inputs(spark, base_dir))


def dedup_effect_on_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.dedup_effect_on_reports(*_inputs(spark, base_dir))


def attribution_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attribution_outcomes(*_inputs(spark, base_dir))


def hourly_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.hourly_event_counts(*_inputs(spark, base_dir))


def daily_attribution_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.daily_attribution_report(*_inputs(spark, base_dir))


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.daily_volume(*_inputs(spark, base_dir))


def top_advertisers_by_attributed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_advertisers_by_attributed_events(*_inputs(spark, base_dir))


def top_users_per_advertiser(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_users_per_advertiser(*_inputs(spark, base_dir))


def hot_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.hot_key_report(*_inputs(spark, base_dir))


def user_timelines(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.user_timelines(*_inputs(spark, base_dir))


def impression_frequency_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.impression_frequency_distribution(read_ad_impressions(spark, base_dir))


def report_invariant_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.report_invariant_checks(*_inputs(spark, base_dir))


def purchase_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair: the fitted chance of an attributed purchase, with its train/held-out split and label."""
    scored, _ = PROP.purchase_propensity(*_inputs(spark, base_dir))
    return scored


# ------------------------------------------------------------------ exposure


def reports_from_supplied_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both reports of one ready timeline: all complete events of a known type, typed impressions included, and all impressions."""
    events, impressions = _inputs(spark, base_dir)
    rows = events.select(*TIMELINE_COLUMNS).where(F.col("event_type").isin(*EVENT_TYPES, IMPRESSION))
    timeline = rows.unionByName(impressions.select("ts", "advertiser_id", "user_id", F.lit(IMPRESSION).alias("event_type")))
    return EXP.reports_from_timeline(timeline.dropna())


def attribution_by_hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return EXP.attribution_by_hour_of_day(*_inputs(spark, base_dir))


def attribution_by_exposure_number(spark: SparkSession, base_dir: str) -> DataFrame:
    return EXP.attribution_by_exposure_number(*_inputs(spark, base_dir))


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return EXP.conversion_funnel(*_inputs(spark, base_dir))


def late_event_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return EXP.late_event_impact(read_feed_lines(spark, base_dir))


def advertiser_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return AUDIENCE.advertiser_audience_overlap(read_ad_impressions(spark, base_dir))


def time_to_conversion_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return AUDIENCE.time_to_conversion_survival(*_inputs(spark, base_dir))


def frequency_cap_simulation(spark: SparkSession, base_dir: str) -> DataFrame:
    return TRAFFIC.frequency_cap_simulation(*_inputs(spark, base_dir))


def automated_traffic_report(
    spark: SparkSession, base_dir: str, span_seconds: int = TRAFFIC.DAY_SECONDS, max_impressions: int = 100, output_dir: str | None = None
) -> DataFrame:
    """Lists automated users, and writes both reports without them under ``output_dir`` (default: a fresh folder)."""
    events, impressions = _inputs(spark, base_dir)
    automated = storage.materialize(TRAFFIC.automated_users(impressions, span_seconds, max_impressions))
    restated = storage.materialize(TRAFFIC.reports_without(events, impressions, automated))
    sinks.write_reports_parquet(restated, output_dir or storage.scratch_dir(spark, "reports_without_automated"), "errorifexists")
    return TRAFFIC.automated_traffic_report(events, impressions, automated)


# ------------------------------------------------------------------ campaigns and credit models


def attribution_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return CAMP.attribution_by_campaign(*_inputs(spark, base_dir), read_campaign_bookings(spark, base_dir))


def booking_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return CAMP.booking_delivery_audit(read_ad_impressions(spark, base_dir), read_campaign_bookings(spark, base_dir))


def campaign_removal_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return CREDIT.campaign_removal_effects(*_inputs(spark, base_dir), read_campaign_bookings(spark, base_dir))


def attribution_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return CREDIT.attribution_model_comparison(*_inputs(spark, base_dir))


# ------------------------------------------------------------------ history and erasure


def report_history_by_landing_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the reports of every landing date of feed_lines in a fresh folder and returns them all."""
    return HISTORY.add_landing_dates(spark, read_feed_lines(spark, base_dir), storage.scratch_dir(spark, "report-history"))


def erase_users_and_restate_reports(spark: SparkSession, base_dir: str, user_ids: tuple[str, ...] = (CRAWLER,)) -> DataFrame:
    """Stores both tables in a fresh folder, erases the users there, and compares the reports; the tables of ``base_dir`` stay as they are."""
    tables = ERASE.UserTables(spark, storage.scratch_dir(spark, "user-tables"))
    tables.replace(*(read_table(spark, base_dir, name) for name in ERASE.TABLES))
    return ERASE.erase_and_restate(tables, list(user_ids))


def summarize_history_before_cutoff(spark: SparkSession, base_dir: str, cutoff_ts: int = DEFAULT_CUTOFF, output_dir: str | None = None) -> DataFrame:
    """Summarizes all rows before the cut-off under ``output_dir`` (default: a fresh folder) and returns the stored summary.

    The summary is stored as of a week earlier first and then moved on, as a
    weekly job would. Both reports are written beside it, from the summary and newer rows alone.
    """
    events, impressions = _inputs(spark, base_dir)
    out, week_before = output_dir or storage.scratch_dir(spark, "history-summary"), cutoff_ts - WEEK_SECONDS
    first, final = (f"{out}/before_{ts}" for ts in (week_before, cutoff_ts))
    SUMMARY.summarize_history(events, impressions, week_before).write.parquet(first)
    SUMMARY.move_summary(spark.read.parquet(first), events, impressions, week_before, cutoff_ts).write.parquet(final)
    summary = spark.read.parquet(final)
    sinks.write_reports_parquet(storage.materialize(SUMMARY.reports_from_summary(summary, events, impressions, cutoff_ts)), f"{out}/reports", "errorifexists")
    return summary


# ------------------------------------------------------------------ data quality


def conform_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks every events row; failing rows are also written to a quarantine folder."""
    quarantine = storage.scratch_dir(spark, "events_quarantine")
    C.conform_events(read_ad_events(spark, base_dir), quarantine_path=quarantine, mode="errorifexists")
    return C.conform_events(read_ad_events(spark, base_dir))


def conform_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    quarantine = storage.scratch_dir(spark, "impressions_quarantine")
    C.conform_impressions(read_ad_impressions(spark, base_dir), quarantine_path=quarantine, mode="errorifexists")
    return C.conform_impressions(read_ad_impressions(spark, base_dir))


def unknown_event_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.unknown_event_types(read_ad_events(spark, base_dir))


def conflicting_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.conflicting_event_ids(read_ad_events(spark, base_dir))


def case_variant_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.case_variant_user_ids(*_inputs(spark, base_dir))


def event_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.event_quality_profile(*_inputs(spark, base_dir))


# ------------------------------------------------------------------ landed feeds


def _warn_of_malformed(lines: DataFrame, feed: str) -> None:
    malformed = FEED.count_malformed(lines, feed)
    if malformed:
        LOG.warning("%d malformed %s lines are left out; quarantine_bad_feed_lines lists them", malformed, feed)


def read_events_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed events lines; logs a warning with the number of malformed ones."""
    lines = read_feed_lines(spark, base_dir)
    _warn_of_malformed(lines, FEED.EVENTS_FEED)
    return FEED.read_events_csv(lines)


def read_impressions_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed impressions lines; logs a warning with the number of malformed ones."""
    lines = read_feed_lines(spark, base_dir)
    _warn_of_malformed(lines, FEED.IMPRESSIONS_FEED)
    return FEED.read_impressions_csv(lines)


def quarantine_bad_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return FEED.quarantine_bad_feed_lines(read_feed_lines(spark, base_dir))


def feed_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return FEED.feed_file_audit(read_feed_lines(spark, base_dir))


def ingest_feed_to_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads feed_lines into typed tables (by landing date) and a rejected-lines table in a fresh folder."""
    return ingest_feed_lines(spark, read_feed_lines(spark, base_dir), storage.scratch_dir(spark, "ingest"))


def late_landing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return FEED.late_landing_report(read_feed_lines(spark, base_dir))


# ------------------------------------------------------------------ report files


def write_reports_parquet(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Writes both reports as Parquet datasets under ``output_dir`` (default: a fresh folder) and reads them back."""
    out = output_dir or storage.scratch_dir(spark, "reports_parquet")
    stacked = storage.materialize(_attribution_reports(*_inputs(spark, base_dir)))
    paths = sinks.write_reports_parquet(stacked, out, mode)
    return sinks.read_reports_parquet(spark, paths)


def write_reports_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes count_of_events.csv and count_of_users.csv in a fresh folder and reads them back."""
    out = storage.scratch_dir(spark, "reports_csv")
    paths = sinks.write_reports_csv(spark, _attribution_reports(*_inputs(spark, base_dir)), out)
    return sinks.read_reports_csv(spark, paths)


# ------------------------------------------------------------------ published report


def latest_published_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return PUB.latest_published_counts(read_published_daily_counts(spark, base_dir))


def published_vs_recomputed_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    ev, im = _inputs(spark, base_dir)
    return PUB.published_vs_recomputed_diff(read_published_daily_counts(spark, base_dir), ev, im)


def upsert_published_daily_counts(spark: SparkSession, base_dir: str, run_at: _dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Publishes the stored table in a fresh folder, merges today's rows into it, and reads the merged version."""
    table = storage.scratch_dir(spark, "published_daily_counts")
    PUB.publish(spark, read_published_daily_counts(spark, base_dir), table)
    ev, im = _inputs(spark, base_dir)
    return PUB.upsert_published_table(spark, table, ev, im, run_at)

