"""Feed-line parsing rules, report files, the restart-safe job and the published-table upsert."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adcredit.plans import job
from adcredit.plans.ingest import ingest_feed_lines, ingested
from adcredit.plans.published import latest_published_counts, merge_daily_counts, publish, read_published
from adcredit.plans.reports import attribution_reports
from adcredit.sources import sinks, storage
from adcredit.sources.feed import parse_feed_lines

from helpers import frames, parse_script

def feed_frame(spark, feed, lines, file_name="landing/x/2026-03-02/x_2026030205_w000.csv"):
    rows = [(i, feed, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, feed string, file_name string, line_no int, line string")


# Made-up landed lines covering each parsing rule.
EVENT_LINES = {
    "1772323361,e1,26,u1,click": ("valid", 1772323361),
    "1772323361,e1,26,u1,click\r": ("valid", 1772323361),
    "\ufeff1772323361,e1,26,u1,visit": ("valid", 1772323361),
    '"1772323361","e1","26","u1","click"': ("valid", 1772323361),
    "": ("blank", None),
    "\r": ("blank", None),
    "ts,event_id,advertiser_id,user_id,event_type": ("malformed", None),
    "1772323361.5,e1,26,u1,click": ("malformed", None),
    "NaN,e1,26,u1,click": ("malformed", None),
    " 1772323361,e1,26,u1,click": ("malformed", None),
    "1772323361;e1;26;u1;click": ("malformed", None),
    "1772323361,e1,26,u1": ("malformed", None),
    "1772323361,e1,26,u1,click,extra": ("malformed", None),
    "99999999999,e1,26,u1,click": ("malformed", None),
    "-5,e1,-26,u1,click": ("valid", -5),
    ",e1,26,u1,click": ("null_field", None),
    "1772323361,,26,u1,click": ("null_field", 1772323361),
    "1772323361,e1,26,u1,Click": ("unknown_event_type", 1772323361),
    "1772323361,e1,26,u1,click ": ("unknown_event_type", 1772323361),
    "1772323361,e1,26,u1,impression": ("unknown_event_type", 1772323361),
}


def test_event_line_rules(spark):
    lines = list(EVENT_LINES)
    parsed = {r.line_id: (r.status, r.ts) for r in parse_feed_lines(feed_frame(spark, "events", lines), "events").collect()}
    for i, line in enumerate(lines):
        assert parsed[i] == EVENT_LINES[line], repr(line)


def test_impression_line_rules(spark):
    lines = ["1772323214,9,9017,u2", "1772323214,9,,u2", "1772323214,9,9017", "2026-03-01,9,9017,u2", " 1,2,3,u"]
    got = [r.status for r in parse_feed_lines(feed_frame(spark, "impressions", lines), "impressions").orderBy("line_id").collect()]
    assert got == ["valid", "null_field", "malformed", "malformed", "malformed"]


def test_report_csv_files_round_trip_and_refuse_overwrite(spark, tmp_path):
    ev, im = frames(spark, *parse_script("i0 c1 i2 v3"))
    stacked = attribution_reports(ev, im)
    out = str(tmp_path / "reports")
    paths = sinks.write_reports_csv(spark, stacked, out)
    assert sorted(os.path.basename(p) for p in paths.values()) == ["count_of_events.csv", "count_of_users.csv"]
    with open(paths["count_of_events"]) as fh:
        assert sorted(fh.read().splitlines()) == ["1,click,1", "1,purchase,0", "1,visit,1"]
    back = sorted(map(tuple, sinks.read_reports_csv(spark, paths).collect()))
    assert back == sorted(map(tuple, stacked.collect()))
    with pytest.raises(FileExistsError):
        sinks.write_reports_csv(spark, stacked, out)
    sinks.write_reports_csv(spark, stacked, out, header=True, overwrite=True)
    with open(paths["count_of_users"]) as fh:
        assert fh.readline().strip() == "advertiser_id,event_type,count"


def test_report_parquet_refuses_existing_target(spark, tmp_path):
    ev, im = frames(spark, *parse_script("i0 c1"))
    out = str(tmp_path / "pq")
    sinks.write_reports_parquet(attribution_reports(ev, im), out)
    with pytest.raises(Exception):
        sinks.write_reports_parquet(attribution_reports(ev, im), out)


def _land(root, feed, lines):
    folder = root / feed / "2026-03-02"
    folder.mkdir(parents=True)
    (folder / f"{feed}_2026030205_w000.csv").write_text("\n".join(lines) + "\n")
    return str(root / feed)


def test_job_publishes_once_detects_interrupted_runs_and_quarantines(spark, tmp_path):
    # Made-up landed feeds: one impression then a click and a visit for one user, plus bad lines.
    events = _land(tmp_path, "events", ["100,e1,1,u,click", "200,e2,1,u,visit", "oops", "300,e3,1,u,Visit"])
    impressions = _land(tmp_path, "impressions", ["50,1,7,u", "150,1,7,u", "150,1,,u"])
    out = str(tmp_path / "out")
    stale = job.run_paths(out, "00000000T000000-stopped")
    storage.write_text(spark, stale.csv_paths["count_of_events"], "1,click,999\n")
    run = job.run_attribution_job(spark, events, impressions, out)
    assert stale.run_id in run.superseded
    got = sorted(map(tuple, job.published_reports(spark, out).collect()))
    assert got == [
        ("count_of_events", 1, "click", 1),
        ("count_of_events", 1, "purchase", 0),
        ("count_of_events", 1, "visit", 1),
        ("count_of_users", 1, "click", 1),
        ("count_of_users", 1, "visit", 1),
    ]
    reasons = sorted(r.reason for r in spark.read.parquet(run.quarantine_path).collect())
    assert reasons == ["malformed", "null_field", "unknown_event_type"]
    with pytest.raises(FileExistsError):
        job.run_attribution_job(spark, events, impressions, out)
    again = job.run_attribution_job(spark, events, impressions, out, overwrite=True)
    assert job.published_run_id(spark, out) == again.run_id
    assert sorted(map(tuple, job.published_reports(spark, out).collect())) == got


def test_upsert_replaces_same_keys_and_keeps_others(spark, tmp_path):
    schema = (
        "report_date date, advertiser_id int, event_type string, count_of_events int, "
        "count_of_users int, published_at timestamp"
    )
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    t1, t2, t3 = (dt.datetime(2026, 3, d, 2) for d in (2, 3, 4))
    existing = spark.createDataFrame(
        [(d1, 1, "click", 5, 4, t1), (d1, 1, "click", 6, 5, t2), (d1, 1, "click", 6, 5, t2), (d2, 1, "click", 9, 9, t1)],
        schema,
    )
    assert sorted(tuple(r)[3:5] for r in latest_published_counts(existing).collect()) == [(6, 5), (9, 9)]
    fresh = spark.createDataFrame([(d1, 1, "click", 7, 6, t3)], schema)
    merged = merge_daily_counts(existing, fresh)
    assert sorted((r.report_date, r.count_of_events) for r in merged.collect()) == [(d1, 7), (d2, 9)]
    assert sorted(map(tuple, merge_daily_counts(merged, fresh).collect())) == sorted(map(tuple, merged.collect()))
    table = str(tmp_path / "published")
    publish(spark, existing, table)
    publish(spark, merge_daily_counts(read_published(spark, table), fresh), table)
    assert read_published(spark, table).count() == 2
    broken = fresh.withColumn("advertiser_id", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(Exception, match="made up for the test"):
        publish(spark, broken, table)
    assert read_published(spark, table).where(F.col("report_date") == F.lit(d1)).first().count_of_events == 7


def test_reingesting_a_landing_date_replaces_it_in_every_table(spark, tmp_path):
    # Made-up landed lines for two landing dates; later runs land corrections of the first date only.
    day1 = "landing/events/2026-03-02/events_2026030205_w000.csv"
    day2 = "landing/events/2026-03-03/events_2026030306_w000.csv"
    first = [(1, "events", day1, 1, "100,e1,1,u,click"), (2, "events", day1, 2, "broken"), (3, "events", day2, 1, "200,e3,1,u,click")]
    schema = "line_id long, feed string, file_name string, line_no int, line string"
    out = str(tmp_path / "ingest")

    def load(rows):
        counts = ingest_feed_lines(spark, spark.createDataFrame(rows, schema), out).collect()
        events = sorted((r.landing_date.day, r.event_id) for r in ingested(spark, out, "events").collect())
        rejected = sorted((r.landing_date.day, r.line_id, r.reason) for r in ingested(spark, out, "rejected").collect())
        return sorted((r.landing_date.day, r.loaded, r.rejected) for r in counts), events, rejected

    assert load(first) == ([(2, 1, 1), (3, 1, 0)], [(2, "e1"), (3, "e3")], [(2, 2, "malformed")])
    assert load(first[:1]) == ([(2, 1, 0)], [(2, "e1"), (3, "e3")], [])
    assert load(first[1:2]) == ([(2, 0, 1)], [(3, "e3")], [(2, 2, "malformed")])
    assert ingested(spark, out, "impressions").count() == 0


def test_conform_writes_failing_rows_to_a_quarantine(spark, tmp_path):
    from adcredit.operators.conform import conform_events, conform_impressions

    # Made-up rows: one valid, one with a null field, one with an unknown type.
    events, impressions = frames(
        spark,
        [(1, "a", 1, "u", "click"), (2, None, 1, "u", "click"), (3, "c", 1, "u", "Click")],
        [(1, 1, 7, "u"), (2, 1, None, "u")],
    )
    marked = conform_events(events, quarantine_path=str(tmp_path / "q_events"))
    assert sorted((r.ts, r.reason) for r in marked.collect()) == [
        (1, None), (2, "null_field"), (3, "unknown_event_type")
    ]
    quarantined = spark.read.parquet(str(tmp_path / "q_events"))
    assert sorted((r.ts, r.reason) for r in quarantined.collect()) == [(2, "null_field"), (3, "unknown_event_type")]
    conform_impressions(impressions, quarantine_path=str(tmp_path / "q_imp"))
    assert [(r.ts, r.reason) for r in spark.read.parquet(str(tmp_path / "q_imp")).collect()] == [(2, "null_field")]
