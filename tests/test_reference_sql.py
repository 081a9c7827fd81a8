"""Every query with a reference SQL statement matches it row for row on the stored sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from adcredit import jobs
from adcredit.plans import sql as S
from adcredit.sources import feed_sql as FS

from helpers import compare_with_sql, duck

CASES = {
    "deduplicate_events": S.DEDUPLICATE_EVENTS_SQL,
    "flag_event_bursts": S.FLAG_EVENT_BURSTS_SQL,
    "removed_duplicate_events": S.REMOVED_DUPLICATE_EVENTS_SQL,
    "dedup_counts_by_type": S.DEDUP_COUNTS_BY_TYPE_SQL,
    "dedup_window_sweep": S.DEDUP_WINDOW_SWEEP_SQL,
    "impressions_to_timeline": S.IMPRESSIONS_TO_TIMELINE_SQL,
    "merge_timeline": S.MERGE_TIMELINE_SQL,
    "build_timeline": S.BUILD_TIMELINE_SQL,
    "attribute_events": S.ATTRIBUTE_EVENTS_SQL,
    "user_attribution_counts": S.USER_ATTRIBUTION_COUNTS_SQL,
    "count_of_events": S.COUNT_OF_EVENTS_SQL,
    "count_of_users": S.COUNT_OF_USERS_SQL,
    "count_of_users_with_zeros": S.COUNT_OF_USERS_WITH_ZEROS_SQL,
    "attribution_reports": S.ATTRIBUTION_REPORTS_SQL,
    "reports_from_timeline": S.REPORTS_FROM_TIMELINE_SQL,
    "advertiser_attribution_report": S.ADVERTISER_ATTRIBUTION_REPORT_SQL,
    "attribution_report_for_period": S.ATTRIBUTION_REPORT_FOR_PERIOD_SQL,
    "attributed_event_details": S.ATTRIBUTED_EVENT_DETAILS_SQL,
    "attribution_by_creative": S.ATTRIBUTION_BY_CREATIVE_SQL,
    "attribution_rate": S.ATTRIBUTION_RATE_SQL,
    "time_to_attribution_stats": S.TIME_TO_ATTRIBUTION_STATS_SQL,
    "impression_utilization": S.IMPRESSION_UTILIZATION_SQL,
    "advertiser_reach": S.ADVERTISER_REACH_SQL,
    "cross_type_user_counts": S.CROSS_TYPE_USER_COUNTS_SQL,
    "pivoted_attribution_report": S.PIVOTED_ATTRIBUTION_REPORT_SQL,
    "attribution_report_rollup": S.ATTRIBUTION_REPORT_ROLLUP_SQL,
    "dedup_effect_on_reports": S.DEDUP_EFFECT_ON_REPORTS_SQL,
    "attribution_outcomes": S.ATTRIBUTION_OUTCOMES_SQL,
    "hourly_event_counts": S.HOURLY_EVENT_COUNTS_SQL,
    "daily_attribution_report": S.DAILY_ATTRIBUTION_REPORT_SQL,
    "daily_volume": S.DAILY_VOLUME_SQL,
    "top_advertisers_by_attributed_events": S.TOP_ADVERTISERS_BY_ATTRIBUTED_EVENTS_SQL,
    "top_users_per_advertiser": S.TOP_USERS_PER_ADVERTISER_SQL,
    "hot_key_report": S.HOT_KEY_REPORT_SQL,
    "impression_frequency_distribution": S.IMPRESSION_FREQUENCY_DISTRIBUTION_SQL,
    "unknown_event_types": S.UNKNOWN_EVENT_TYPES_SQL,
    "conflicting_event_ids": S.CONFLICTING_EVENT_IDS_SQL,
    "case_variant_user_ids": S.CASE_VARIANT_USER_IDS_SQL,
    "conform_events": S.CONFORM_EVENTS_SQL,
    "conform_impressions": S.CONFORM_IMPRESSIONS_SQL,
    "event_quality_profile": S.EVENT_QUALITY_PROFILE_SQL,
    "latest_published_counts": S.LATEST_PUBLISHED_COUNTS_SQL,
    "published_vs_recomputed_diff": S.PUBLISHED_VS_RECOMPUTED_DIFF_SQL,
    "read_events_csv": FS.READ_EVENTS_CSV_SQL,
    "read_impressions_csv": FS.READ_IMPRESSIONS_CSV_SQL,
    "quarantine_bad_feed_lines": FS.QUARANTINE_BAD_FEED_LINES_SQL,
    "feed_file_audit": FS.FEED_FILE_AUDIT_SQL,
    "ingest_feed_to_tables": FS.INGEST_FEED_TO_TABLES_SQL,
    "late_landing_report": FS.LATE_LANDING_REPORT_SQL,
    "user_timelines": S.USER_TIMELINES_SQL,
    "report_invariant_checks": S.REPORT_INVARIANT_CHECKS_SQL,
    "advertiser_audience_overlap": S.ADVERTISER_AUDIENCE_OVERLAP_SQL,
    "time_to_conversion_survival": S.TIME_TO_CONVERSION_SURVIVAL_SQL,
    "frequency_cap_simulation": S.FREQUENCY_CAP_SIMULATION_SQL,
    "automated_traffic_report": S.AUTOMATED_TRAFFIC_REPORT_SQL,
    "summarize_history_before_cutoff": S.SUMMARIZE_HISTORY_BEFORE_CUTOFF_SQL,
}


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    # The small copy with nulls, repeated rows and repeated keys, when it is present.
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf01, con, name):
    ok, why = compare_with_sql(getattr(jobs, name)(spark, sf01), con, CASES[name])
    assert ok, why


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    ok, why = compare_with_sql(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), CASES[name])
    assert ok, why
