"""Reports by landing date equal the job over the lines landed by then; erasures are whole, final and repeatable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adcredit import jobs
from adcredit.plans import erasure
from adcredit.plans.incremental import landing_hour
from adcredit.plans.job import reports_from_feed_lines
from adcredit.plans.report_history import add_landing_dates, landing_dates, reports_by_landing_date
from adcredit.plans.reports import report_cells
from adcredit.sources import storage
from adcredit.sources.tables import read_ad_events, read_ad_impressions, read_feed_lines
from adcredit.streaming.commit_log import CommitLog

from helpers import EVENTS_SCHEMA, IMPRESSIONS_SCHEMA, normalized


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*") if p.is_file()}


def test_every_landing_date_keeps_its_reports(spark, sf001, tmp_path):
    lines, state = read_feed_lines(spark, sf001), str(tmp_path)
    day = F.to_date(F.substring(landing_hour(F.col("file_name")), 1, 8), "yyyyMMdd")
    days = sorted(r[0] for r in lines.select(day).distinct().collect())
    early = add_landing_dates(spark, lines.where(day < days[-3]), state).collect()
    stored = _files(tmp_path)
    history = add_landing_dates(spark, lines, state)
    assert landing_dates(spark, state) == days
    assert stored.items() <= _files(tmp_path).items()
    assert normalized(map(tuple, early)) == normalized(map(tuple, history.where(F.col("landing_date") < days[-3]).collect()))
    for date in (days[0], days[len(days) // 2], days[-2], days[-1]):
        want = reports_from_feed_lines(lines.where(day <= date))
        assert normalized(map(tuple, history.where(F.col("landing_date") == date).drop("landing_date").collect())) == normalized(map(tuple, want.collect()))
    again = add_landing_dates(spark, lines, state)
    assert again.count() == history.count()


def test_a_date_before_the_stored_ones_is_refused(spark, tmp_path):
    row = lambda i, day: (i, "events", f"x/events_202603{day}07_w0.csv", 1, f"{i},e,1,u,click")  # made-up landed lines
    lines = spark.createDataFrame([row(1, "05"), row(2, "07")], "line_id long, feed string, file_name string, line_no int, line string")
    add_landing_dates(spark, lines.where("line_id = 2"), str(tmp_path))
    with pytest.raises(ValueError, match="2026-03-05 landed before 2026-03-07"):
        add_landing_dates(spark, lines, str(tmp_path))
    assert reports_by_landing_date(spark, str(tmp_path)).select("landing_date").distinct().count() == 1


@pytest.fixture
def tables(spark, sf001, tmp_path):
    tables = erasure.UserTables(spark, str(tmp_path / "tables"))
    tables.replace(read_ad_events(spark, sf001), read_ad_impressions(spark, sf001))
    return tables


def _rows(tables):
    return [normalized(map(tuple, table.collect())) for table in tables.read()]


def test_erased_users_are_gone_and_nothing_else_is(tables, tmp_path):
    users = [r[0] for r in tables.read()[0].where("user_id is not null").select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    before, listed = _rows(tables), {u.lower() for u in users} | {jobs.CRAWLER}
    report = erasure.erase_and_restate(tables, [users[0].upper(), *users[1:], jobs.CRAWLER, "nobody"]).collect()
    kept = [[row for row in rows if (row[3] or "").lower() not in listed] for rows in before]
    after = _rows(tables)
    assert after == kept and len(after[1]) < len(before[1])
    assert all(r.events_before >= r.events_after >= 0 and r.users_before >= r.users_after >= 0 for r in report)
    assert sum(r.events_before for r in report) > sum(r.events_after for r in report)
    # No copy of the erased rows is left, and a second erasure writes nothing.
    assert len([p for p in (tmp_path / "tables/data").iterdir() if any(p.iterdir())]) == 1
    files = _files(tmp_path)
    assert tables.erase([jobs.CRAWLER]) == [] and _files(tmp_path) == files


def test_restated_reports_outlive_the_tables_they_describe(tables):
    restated = erasure.erase_and_restate(tables, [jobs.CRAWLER])
    left = report_cells(*tables.read()).collect()
    tables.erase([tables.read()[1].where("user_id is not null").first()["user_id"]])
    found = {(r.advertiser_id, r.event_type): (r.events_after, r.users_after) for r in restated.collect()}
    assert {cell: n for cell, n in found.items() if any(n)} == {(r.advertiser_id, r.event_type): (r.events, r.users) for r in left if r.events}


def test_both_sides_of_a_restatement_come_from_one_attribution(spark, tmp_path, monkeypatch):
    # Made-up rows: repeats, missing users, ids that differ in case only, and an advertiser with erased users alone.
    ads = [(10, 1, 5, "u"), (10, 1, 5, "u"), (10, 1, 5, "U"), (10, 1, 5, "v"), (10, 2, 5, "U"), (10, 1, 5, None)]
    events = [(20, "a", 1, "u", "click"), (20, "a", 1, "u", "click"), (20, "b", 1, "U", "click"), (20, "c", 1, "v", "click"), (20, "d", 2, "U", "visit"), (20, "e", 1, None, "click")]
    tables = erasure.UserTables(spark, str(tmp_path / "few"))
    tables.replace(spark.createDataFrame(events, EVENTS_SCHEMA), spark.createDataFrame(ads, IMPRESSIONS_SCHEMA))
    calls = []
    monkeypatch.setattr(erasure, "report_cells", lambda *rows, **apart: calls.append(1) or report_cells(*rows, **apart))
    found = {tuple(r) for r in erasure.erase_and_restate(tables, ["u"]).collect() if r.events_before}
    assert found == {(1, "click", 3, 1, 3, 1), (2, "visit", 1, 0, 1, 0)} and len(calls) == 1
    assert [sorted(r.user_id or "" for r in table.collect()) for table in tables.read()] == [["", "v"]] * 2


@pytest.mark.parametrize("step", ["impressions", "commit"])
def test_a_stopped_erasure_leaves_both_tables(tables, tmp_path, monkeypatch, step):
    before, files = _rows(tables), _files(tmp_path)
    if step == "commit":
        monkeypatch.setattr(CommitLog, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError('stopped')))
    else:
        is_listed = erasure.is_listed
        fails = lambda users: is_listed(users) | F.when(F.col("ts") >= 0, F.raise_error(F.lit("disk full"))).cast("boolean")
        monkeypatch.setattr(erasure, "is_listed", fails)
    with pytest.raises(Exception, match="disk full" if step == "impressions" else "stopped"):
        tables.erase([jobs.CRAWLER])
    assert _rows(tables) == before and _files(tmp_path) == files


def test_versions_of_earlier_runs_are_left_to_their_owner(spark, tables, tmp_path):
    later = erasure.UserTables(spark, str(tmp_path / "tables"))
    left = later.erase([jobs.CRAWLER])
    assert len(left) == 1 and storage.exists(spark, left[0])
