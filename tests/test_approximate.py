"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adcredit import jobs
from adcredit.plans import analytics as A


def test_approx_user_counts_within_five_percent(spark, sf01):
    exact = {(r.advertiser_id, r.event_type): r["count"] for r in jobs.count_of_users(spark, sf01).collect()}
    approx = {(r.advertiser_id, r.event_type): r.users_estimate for r in jobs.approx_count_of_users(spark, sf01).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_reach_within_five_percent(spark, sf01):
    from adcredit.operators.conform import clean_impressions
    from adcredit.sources.tables import read_ad_impressions

    imp = clean_impressions(read_ad_impressions(spark, sf01))
    exact = {
        r.advertiser_id: (r.n, r.u)
        for r in imp.groupBy("advertiser_id").agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("u")).collect()
    }
    for r in jobs.approx_advertiser_reach(spark, sf01).collect():
        n, u = exact[r.advertiser_id]
        assert r.impressions == n
        assert abs(r.users_estimate - u) <= 0.05 * u


def test_small_groups_are_estimated_within_five_percent(spark):
    users = spark.range(2_500).selectExpr("cast(id as int) advertiser_id", "explode(sequence(1, 10 + id % 10)) n")
    served = users.selectExpr("1 ts", "advertiser_id", "1 creative_id", "concat(advertiser_id, '-', n) user_id")
    found = A.approx_advertiser_reach(served).collect()
    assert len(found) == 2_500 and all(abs(r.users_estimate - r.impressions) <= 0.05 * r.impressions for r in found)


def test_approx_quantiles_land_near_their_ranks(spark, sf01):
    delays = {}
    for r in jobs.attributed_event_details(spark, sf01).collect():
        delays.setdefault((r.advertiser_id, r.event_type), []).append(r.delay_seconds)
    for r in jobs.approx_time_to_attribution_quantiles(spark, sf01).collect():
        ds = sorted(delays[(r.advertiser_id, r.event_type)])
        n = len(ds)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, d in enumerate(ds) if d == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_invariant_checks_are_all_zero(spark, sf01):
    assert {r.check_name: r.violations for r in jobs.report_invariant_checks(spark, sf01).collect()} == {
        "users_exceed_events": 0,
        "attributed_exceed_impressions": 0,
        "kept_events_too_close": 0,
        "missing_type_rows": 0,
        "report_total_mismatch": 0,
    }


def test_each_invariant_fails_the_run_when_violated(spark):
    cells = "advertiser_id int, event_type string, events long, users long"
    kept = "ts int, advertiser_id int, user_id string, event_type string"
    good = [(1, "click", 2, 1), (1, "purchase", 0, 0), (1, "visit", 0, 0)]

    def check(cell_rows=good, attributed=2, impressions=2, times=(0, 61)):
        advertisers = spark.createDataFrame([(1, attributed, impressions)], "advertiser_id int, attributed long, impressions long")
        events = spark.createDataFrame([(ts, 1, "u", "click") for ts in times], kept)
        return A.require_no_violations(A.invariant_violations(spark.createDataFrame(cell_rows, cells), advertisers, events))

    assert check().count() == 5
    for name, broken in {
        "users_exceed_events": {"cell_rows": [(1, "click", 2, 3), *good[1:]]},
        "attributed_exceed_impressions": {"impressions": 1},
        "kept_events_too_close": {"times": (0, 60)},
        "missing_type_rows": {"cell_rows": good[:2]},
        "report_total_mismatch": {"attributed": 1},
    }.items():
        with pytest.raises(ValueError, match=rf"violated: {name} \(1\)$"):
            check(**broken)
