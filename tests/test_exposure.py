"""Exposure reports on hand-worked timelines and against laws on stored tables; features, parsing and writing at their edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adcredit import jobs
from adcredit.plans import exposure
from adcredit.plans.job import landed_quarantine
from adcredit.plans.propensity import pair_features
from adcredit.sources.feed import EVENTS_FEED, parse_feed_lines
from adcredit.sources.landed import read_landed_lines

from helpers import shuffled_rows

TYPES = {"c": "click", "v": "visit", "p": "purchase", "i": "impression", "s": "signup"}


def timeline(spark, *pairs):
    """Rows of a timeline written as a type letter and a time: ``(1, "u", "c1 i2")``."""
    rows = [(int(x[1:]), adv, user, TYPES[x[0]]) for adv, user, text in pairs for x in text.split()]
    return spark.createDataFrame(rows, "ts int, advertiser_id int, user_id string, event_type string")


def tables(spark, *pairs):
    rows = timeline(spark, *pairs)
    events = rows.where("event_type <> 'impression'").withColumn("event_id", F.lit("e"))
    return events, rows.where("event_type = 'impression'").drop("event_type").withColumn("creative_id", F.lit(1))


def cells(df, *names):
    return {tuple(r[n] for n in names[:-1]): r[names[-1]] for r in df.collect()}


def test_reports_of_a_supplied_timeline(spark):
    found = cells(exposure.reports_from_timeline(timeline(spark, (1, "u", "c1 i2 v3 i4 c5 c6 p7"), (2, "u", "i8 i9 p10"))), "report", "advertiser_id", "event_type", "count")
    events = {k[1:]: n for k, n in found.items() if k[0] == "count_of_events"}
    assert events == {(1, "click"): 1, (1, "visit"): 1, (1, "purchase"): 0, (2, "click"): 0, (2, "visit"): 0, (2, "purchase"): 1}
    assert sum(k[0] == "count_of_users" for k in found) == 3


def test_an_unknown_type_after_an_impression_fails(spark):
    exposure.reports_from_timeline(timeline(spark, (1, "u", "s1 i2 c3 s4"))).collect()
    with pytest.raises(Exception, match="signup"):
        exposure.reports_from_timeline(timeline(spark, (1, "u", "i2 s3 c4"))).collect()


def test_hours_of_day(spark):
    found = exposure.attribution_by_hour_of_day(*tables(spark, (1, "u", "i10 i3599 c3600 i90000 p90001")))
    rows = {r["hour_of_day"]: tuple(r)[2:] for r in found.collect()}
    assert len(rows) == 24 and rows[0] == (0, 2, 1) and rows[1] == (2, 1, 1) and rows[2] == (0, 0, 0)


def test_exposure_numbers(spark):
    found = exposure.attribution_by_exposure_number(*tables(spark, (1, "a", "i1 i2 i2 c3 i4 i5"), (1, "b", "i1 p2"), (1, "c", "v1")))
    assert cells(found.select("exposure_number", F.struct("users", "attributed_events").alias("n")), "exposure_number", "n") == {
        (1,): (2, 1), (2,): (1, 0), (3,): (1, 1), (4,): (1, 0), (5,): (1, 0)
    }


def test_funnel(spark):
    found = exposure.conversion_funnel(*tables(spark, (1, "a", "i1 p2 c3 v4"), (1, "b", "i1 c1"), (1, "c", "i1 c2 v3 p4"), (2, "a", "c1")))
    assert cells(found, "advertiser_id", "stage", "users") == {
        (1, "impression"): 3, (1, "click"): 2, (1, "visit"): 2, (1, "purchase"): 1,
        (2, "impression"): 0, (2, "click"): 0, (2, "visit"): 0, (2, "purchase"): 0,
    }


def test_late_events(spark):
    def line(feed, hour, text):
        return feed, f"/in/2026-03-03/{feed}_{hour}.csv", text

    ts = 1772323200  # 2026-03-01 00:00
    rows = [
        line("impressions", "2026030100", f"{ts},1,5,u"),
        line("events", "2026030300", f"{ts + 10},a,1,u,click"),
        line("events", "2026030100", f"{ts + 20},b,1,u,visit"),
    ]
    feed = spark.createDataFrame([(i, f, n, 1, t) for i, (f, n, t) in enumerate(rows)], "line_id long, feed string, file_name string, line_no int, line string")
    found = {(r["report"], r["event_type"]): tuple(r)[2:] for r in exposure.late_event_impact(feed).collect()}
    assert len(found) == 6
    for report in ("count_of_events", "count_of_users"):
        assert found[report, "click"] == (1, 1, 1, 0, 1) and found[report, "visit"] == (1, 1, 0, 1, -1)
        assert found[report, "purchase"] == (1, 0, 0, 0, 0)
    assert exposure.late_event_impact(feed.limit(0)).count() == 6


def test_laws_on_stored_tables(spark, sf001):
    totals = dict(jobs.count_of_events(spark, sf001).groupBy("advertiser_id").agg(F.sum("count")).collect())
    hours = jobs.attribution_by_hour_of_day(spark, sf001)
    sums = hours.groupBy("advertiser_id").agg(F.sum("attributed_events"), F.sum("credited_impressions"), F.sum("impressions"), F.count("*")).collect()
    assert {r[0]: r[1] for r in sums} == {r[0]: r[2] for r in sums} == totals and {r[4] for r in sums} == {24}
    numbers = jobs.attribution_by_exposure_number(spark, sf001).groupBy("advertiser_id").agg(F.sum("attributed_events"), F.sum("users")).collect()
    assert {r[0]: r[1] for r in numbers} == {a: totals[a] for a in (r[0] for r in numbers)}
    assert {r[0]: r[2] for r in numbers} == {r[0]: r[3] for r in sums if r[3]}
    assert jobs.late_event_impact(spark, sf001).count() == 6
    assert jobs.reports_from_supplied_timeline(spark, sf001).count() > 0


def test_later_purchases_change_no_feature(spark):
    before = (1, "u", "i10 c11 i500 v600"), (1, "w", "i20")
    with_later = (1, "u", "i10 c11 i500 v600 i2000 p2001"), (1, "w", "i20 i3000 p3001 p9000")
    rows = [sorted(map(tuple, pair_features(*tables(spark, *t), 1000).drop("label").collect())) for t in (before, with_later)]
    assert rows[0] == rows[1] and len(rows[0]) == 2
    assert pair_features(*tables(spark, *with_later), 1000).where("label = 1").count() == 2


def test_integers_of_feed_lines(spark):
    fields = {"0001772323": True, "000001772323361": True, "-5": True, "2147483648": False, "1\r": False, "1\n": False, "9" * 40: False, "+1": False}
    rows = [(i, "events", "f", 1, f"{ts},e,1,u,click") for i, ts in enumerate(fields)]
    lines = spark.createDataFrame(rows, "line_id long, feed string, file_name string, line_no int, line string")
    found = cells(parse_feed_lines(lines, EVENTS_FEED), "line_id", "status")
    assert [found[i,] == "valid" for i in range(len(fields))] == list(fields.values())


def test_malformed_lines_are_reported(spark, sf001, caplog):
    jobs.read_events_csv(spark, sf001)
    assert "malformed events lines" in caplog.text


def test_reports_are_written_both_or_not_at_all(spark, sf001, tmp_path):
    (tmp_path / "count_of_users").mkdir()
    with pytest.raises(FileExistsError):
        jobs.write_reports_parquet(spark, sf001, str(tmp_path))
    assert [p.name for p in tmp_path.iterdir()] == ["count_of_users"]
    assert jobs.write_reports_parquet(spark, sf001, str(tmp_path), "overwrite").count() > 0


def test_lines_of_one_large_file_are_numbered_across_its_splits(spark, tmp_path):
    rows = [f"{i},e{i},1,u,click" for i in range(20_000)]
    bad = {0: "no event", 7_777: "oops", 7_778: "1;2", 19_999: "x"}  # made-up corrupt lines
    (tmp_path / "one.csv").write_text("\n".join(bad.get(i, row) for i, row in enumerate(rows)))
    (tmp_path / "two.csv").write_text("\nalso bad\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_landed_lines(spark, str(tmp_path), "events")
        assert lines.select("file_name", "line_id.split").distinct().count() > 20
        rejected = landed_quarantine(lines, "events")
        found = sorted((r["file_name"][-7:], r["line_no"]) for r in rejected.collect())
        assert found == [*(("one.csv", i + 1) for i in bad), ("two.csv", 2)]
        # Sums of splits and rejected lines are all that is shuffled.
        assert sum(shuffled_rows(rejected)) < 200
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
