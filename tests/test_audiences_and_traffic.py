"""Audience, traffic and daily limit reports on hand-worked rows; summaries of old rows against the whole history."""

from __future__ import annotations

import pytest

from adcredit import jobs
from adcredit.plans import audiences, summaries, traffic
from adcredit.plans.reports import attribution_reports

from helpers import frames, rows_of
from test_exposure import tables
from test_random_model import random_rows


def test_shared_audiences(spark):
    _, impressions = tables(spark, (1, "a", "i1 i2"), (2, "a", "i1"), (1, "b", "i1"), (2, "b", "i5"), (3, "b", "i5"), (2, "B", "i1"), (4, "c", "i1"))
    assert rows_of(audiences.advertiser_audience_overlap(impressions)) == [(1, 2, 2, 3, 2, 2 / 3), (1, 3, 2, 1, 1, 1 / 2), (2, 3, 3, 1, 1, 1 / 3)]


def test_share_of_users_who_have_not_bought(spark):
    rows = tables(spark, (1, "a", "i0 p10"), (1, "b", "i10"), (1, "c", "p1 i2 p7"), (1, "d", "i0 p0"), (2, "e", "i3 p4"), (3, "f", "i20"), (4, "g", "p9"))
    found = {tuple(r)[:4]: r["unconverted_share"] for r in audiences.time_to_conversion_survival(*rows).collect()}
    # Only a buys: b is followed for 10 s, the purchase of c at 7 repeats that at 1, and d bought in the second of its first ad.
    assert found == {(1, 10, 4, 1): pytest.approx(0.75), (2, 1, 1, 1): 0.0}


def test_ads_in_any_span_of_a_user(spark):
    rows = tables(spark, (1, "bot", "i0 i0 i5 c6 i9 i10"), (2, "bot", "i9 p10"), (1, "human", "i0 i5 i10 i15 c16"), (3, "clicks", "c1"))
    automated = traffic.automated_users(rows[1], span_seconds=10, max_impressions=3)
    assert rows_of(traffic.automated_traffic_report(*rows, automated)) == [("bot", 5, 6, 2, 2)]
    assert traffic.automated_users(rows[1], span_seconds=10, max_impressions=5).count() == 0
    left = {tuple(r)[1:] for r in traffic.reports_without(*rows, automated).collect() if r["report"] == "count_of_events" and r["count"]}
    assert left == {(1, "click", 1)}


def test_few_users_are_left_out_without_a_shuffle_of_the_tables(spark):
    events, impressions = tables(spark, (1, "bot", "i0 c6"), (1, "human", "i0 c16"))
    listed = spark.createDataFrame([("bot",)], "user_id string").checkpoint()
    for report in (traffic.reports_without(events, impressions, listed), traffic.automated_traffic_report(events, impressions, listed.selectExpr("user_id", "1L peak_impressions"))):
        hints = report._jdf.queryExecution().analyzed().toString() + report._jdf.queryExecution().optimizedPlan().toString()
        assert "strategy=broadcast" in hints


def test_daily_limits(spark):
    # The visit loses its ad under a limit of one; the purchase is earned by the earlier ad instead; day two starts anew.
    rows = tables(spark, (1, "a", "i0 c1 i2 v3"), (1, "b", "i0 i5 p6"), (1, "c", "i0 i86400 c86401"), (2, "d", "c1"))
    found = traffic.frequency_cap_simulation(*rows, daily_caps=(1, 2))
    assert rows_of(found.select("advertiser_id", "daily_cap", "impressions", "impressions_saved", "attributed_events", "events_lost")) == [(1, 1, 6, 2, 4, 1), (1, 2, 6, 0, 4, 0)]


def test_a_summary_replaces_old_rows(spark):
    events, impressions = random_rows(5)
    rows = frames(spark, events, impressions)
    times = sorted(row[0] for row in events + impressions)
    cuts = [times[0], times[len(times) // 3], times[len(times) // 2] + 1, times[-1] + 1]
    whole = rows_of(attribution_reports(*rows))
    summary, before = summaries.summarize_history(*rows, cuts[0]), cuts[0]
    assert summary.count() == 0
    for cut in cuts[1:]:
        summary = summaries.move_summary(summary, *rows, before, cut).checkpoint()
        assert rows_of(summary) == rows_of(summaries.summarize_history(*rows, cut))
        assert rows_of(summaries.reports_from_summary(summary, *rows, cut)) == whole
        before = cut


def test_written_reports(spark, sf001, tmp_path):
    whole = rows_of(jobs.attribution_reports(spark, sf001))
    jobs.summarize_history_before_cutoff(spark, sf001, output_dir=f"{tmp_path}/summary")
    stored = [f"{tmp_path}/summary/reports/{name}" for name in ("count_of_events", "count_of_users")]
    assert sum(spark.read.parquet(path).count() for path in stored) == len(whole)
    users = jobs.automated_traffic_report(spark, sf001, output_dir=f"{tmp_path}/restated")
    lost = sum(r["attributed_events"] for r in users.collect())
    left = spark.read.parquet(f"{tmp_path}/restated/count_of_events").agg({"count": "sum"}).first()[0]
    assert left + lost == sum(row[3] for row in whole if row[0] == "count_of_events")
