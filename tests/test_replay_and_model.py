"""Hour-by-hour updates equal a full recomputation at every hour; the propensity model beats chance."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from adcredit.functions.columns import EVENT_TYPES
from adcredit.plans.incremental import CELLS, PairTimeline, hourly_changes, landing_hour, report_history, reports_as_of, update_reports
from adcredit.plans.job import reports_from_feed_lines
from adcredit.plans.propensity import held_out_auc, purchase_propensity
from adcredit.sources.tables import read_ad_events, read_ad_impressions, read_feed_lines
from adcredit.streaming.commit_log import CommitLog
from adcredit.streaming.reports_stream import IMPRESSION_KIND, pair_attribution_counts

from helpers import normalized


def test_report_after_each_checked_hour_equals_full_recomputation(spark, sf001, tmp_path):
    lines = read_feed_lines(spark, sf001)
    update_reports(spark, lines, str(tmp_path))
    history = report_history(spark, str(tmp_path))
    hours = sorted(r[0] for r in lines.select(landing_hour(F.col("file_name"))).distinct().collect())
    for hour in (hours[0], hours[len(hours) // 3], hours[len(hours) // 2], hours[-1]):
        landed = lines.where(landing_hour(F.col("file_name")) <= F.lit(hour))
        want = normalized(map(tuple, reports_from_feed_lines(landed).collect()))
        got = normalized(map(tuple, reports_as_of(history, hour).collect()))
        assert got == want, hour


def test_runs_with_a_late_file_and_an_interruption_equal_full_recomputation(spark, sf001, tmp_path, monkeypatch):
    lines, state = read_feed_lines(spark, sf001), str(tmp_path / "state")
    names = [r[0] for r in lines.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").collect()]
    late = F.col("file_name").isin(names[:3])
    hour = landing_hour(F.col("file_name"))

    def check(landed):
        want = normalized(map(tuple, reports_from_feed_lines(landed).collect()))
        assert normalized(map(tuple, update_reports(spark, landed, state).collect())) == want

    check(lines.where((hour < "2026031000") & ~late))
    with monkeypatch.context() as stopped:
        stopped.setattr(CommitLog, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            update_reports(spark, lines.where(~late), state)
    check(lines.where(~late))
    check(lines)
    runs = len(CommitLog(spark, state).committed())
    check(lines)
    assert len(CommitLog(spark, state).committed()) == runs == 3


def test_pair_timeline_grown_in_any_order_equals_one_pass():
    rng = np.random.default_rng(5)
    kinds = np.array([*EVENT_TYPES, IMPRESSION_KIND])
    for _ in range(200):
        n = int(rng.integers(1, 60))
        kind, ts = kinds[rng.integers(0, 4, n)], rng.integers(0, 400, n)
        pair = PairTimeline(60)
        for part in np.array_split(np.arange(n), int(rng.integers(1, 8))):
            pair.add(kind[part], ts[part])
        want = pair_attribution_counts({t: np.unique(ts[kind == t]) for t in EVENT_TYPES}, np.unique(ts[kind == IMPRESSION_KIND]), 60)
        assert {t: len(pair.credited[t]) for t in EVENT_TYPES} == want


def test_a_late_row_of_a_long_timeline_decides_only_what_follows_it_closely():
    pair, n = PairTimeline(60), 20_000
    pair.add(["impression"] * n + ["click"] * n, [*range(0, 200 * n, 200), *range(100, 200 * n, 200)])
    start = time.process_time()
    for second in range(150, 200_000, 200):
        pair.add(["visit"], [second])
    # Deciding all later events again for each of them takes over ten seconds.
    assert time.process_time() - start < 3
    assert pair.cells() == [1, n, 0, 0, 1, 0, 0]
    pair.add(["impression"], [120])
    assert pair.cells() == [1, n, 1, 0, 1, 1, 0]


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_a_task_walks_the_hours_of_many_pairs_at_once(spark, batch_rows):
    # A late visit takes the ad from a click; b and c can earn nothing; the ad of d is stored already.
    rows = [(1, "a", "00", "impression", 0), (1, "a", "01", "click", 10), (1, "a", "02", "visit", 5), (1, "b", "01", "click", 7)]
    rows += [(2, "c", "00", "impression", ts) for ts in range(5)] + [(3, "d", None, "impression", 0), (3, "d", "01", "click", 3)]
    seconds = spark.createDataFrame(rows, "advertiser_id int, user_id string, landing_hour string, kind string, ts int")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        changes = hourly_changes(seconds)
        found = {tuple(r)[:2]: {name: n for name, n in r.asDict().items() if name in CELLS and n} for r in changes.collect()}
    finally:
        spark.conf.set(setting, before)
    assert "FlatMapGroupsInPandas" not in changes._jdf.queryExecution().toString()
    assert found == {
        (1, "00"): {"pairs": 1},
        (1, "01"): {"pairs": 1, "e_click": 1, "u_click": 1},
        (1, "02"): {"e_click": -1, "u_click": -1, "e_visit": 1, "u_visit": 1},
        (2, "00"): {"pairs": 1},
        (3, "01"): {"e_click": 1, "u_click": 1},
    }


def test_propensity_beats_chance_on_held_out_pairs(spark, sf01):
    scored, _ = purchase_propensity(read_ad_events(spark, sf01), read_ad_impressions(spark, sf01))
    assert scored.where(F.col("purchase_probability").isNull()).count() == 0
    assert held_out_auc(scored) > 0.65
