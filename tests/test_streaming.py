"""Streaming jobs over small arrival files, stopped and restarted from their checkpoints, equal the batch results."""

from __future__ import annotations

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from adcredit.operators.conform import clean_events
from adcredit.operators.dedup import deduplicate_events
from adcredit.plans.job import reports_from_feed_lines
from adcredit.streaming import dedup_stream, feed_stream, hourly_stream, reports_stream
from adcredit.streaming.hourly_stream import hourly_counts

from helpers import EVENTS_SCHEMA, normalized

LINES_SCHEMA = "line_id long, feed string, file_name string, line_no int, line string"


def _arrive(spark, rows, schema, folder, n_files, start, stop):
    """Writes files start..stop-1 of ``rows`` cut into ``n_files`` ordered pieces, one parquet file each."""
    size = (len(rows) + n_files - 1) // n_files
    for i in range(start, stop):
        part = rows[i * size:(i + 1) * size]
        out = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(out)
        name = [n for n in os.listdir(out) if n.endswith(".parquet")][0]
        os.rename(os.path.join(out, name), os.path.join(folder, f"{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))


def _run_in_two_halves(spark, rows, schema, tmp_path, start_fn, n_files=6):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for lo, hi in ((0, n_files // 2), (n_files // 2, n_files)):
        _arrive(spark, rows, schema, str(incoming), n_files, lo, hi)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(incoming))
        query = start_fn(stream)
        query.awaitTermination(300)
        assert not query.isActive and query.exception() is None


def _late_events(seed=5):
    # Made-up events landing out of time order, with repeats and a few invalid rows.
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        t = 1_772_323_200 + rng.randint(0, 20_000)
        rows.append((t, f"e{i:05d}", rng.randint(1, 3), f"u{rng.randint(0, 9)}", rng.choice(["click", "visit", "Click"])))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    return rows


def test_streaming_dedup_equals_batch_after_restart(spark, tmp_path):
    rows = _late_events()
    _run_in_two_halves(
        spark, rows, EVENTS_SCHEMA, tmp_path,
        lambda s: dedup_stream.start_deduplicate_events(spark, s, str(tmp_path / "sink"), str(tmp_path / "ckpt")),
    )
    got = normalized(map(tuple, dedup_stream.read_kept_events(spark, str(tmp_path / "sink")).collect()))
    want = normalized(map(tuple, deduplicate_events(clean_events(spark.createDataFrame(rows, EVENTS_SCHEMA))).collect()))
    assert got == want
    # Compacting the sink changes nothing that readers see.
    assert dedup_stream.kept_events_sink(spark, str(tmp_path / "sink")).compact() is not None
    assert normalized(map(tuple, dedup_stream.read_kept_events(spark, str(tmp_path / "sink")).collect())) == want


def test_a_batch_revises_only_the_hours_it_changes(spark, tmp_path):
    # A click every hour; then one just before that of hour 5, which suppresses it, and one that repeats that of hour 8.
    rows = [(3600 * hour, f"e{hour}", 1, "u", "click") for hour in range(10)]
    rows += [(3600 * 5 - 30, "late", 1, "u", "click"), (3600 * 8 + 1, "repeat", 1, "u", "click")]
    _run_in_two_halves(
        spark, rows, EVENTS_SCHEMA, tmp_path,
        lambda s: dedup_stream.start_deduplicate_events(spark, s, str(tmp_path / "sink"), str(tmp_path / "ckpt")),
    )
    kept = dedup_stream.read_kept_events(spark, str(tmp_path / "sink"))
    assert sorted(r["event_id"] for r in kept.collect()) == ["e0", "e1", "e2", "e3", "e4", "e6", "e7", "e8", "e9", "late"]
    last = spark.read.parquet(*dedup_stream.kept_events_sink(spark, str(tmp_path / "sink"))._append.log.committed()[-1][1:])
    assert {r["hour"] for r in last.collect()} == {4, 5, 6, 8}


def test_a_batch_takes_each_arriving_row_once(spark, tmp_path):
    # Made-up clicks with repeats, rows without a user, type or id, and a last file in which nothing is valid.
    rows = [(1000 + 45 * i, f"e{i % 7}", 1, ("u", None, "v", "u")[i % 4], ("click", "click", "visit", None)[i % 5 % 4]) for i in range(40)]
    rows += [*rows[:4], (5, None, 1, "u", "click"), *[(i, "e", None, "u", "click") for i in range(9)]]
    taken = spark.sparkContext.accumulator(0)

    def take(ts):
        taken.add(1)
        return ts

    stored = spark.sparkContext._jsc.getPersistentRDDs().size()
    _run_in_two_halves(
        spark, rows, EVENTS_SCHEMA, tmp_path,
        lambda s: dedup_stream.start_deduplicate_events(
            spark, s.withColumn("ts", F.udf(take, "int")("ts")), str(tmp_path / "sink"), str(tmp_path / "ckpt")
        ),
    )
    assert taken.value == len(rows)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == stored
    got = normalized(map(tuple, dedup_stream.read_kept_events(spark, str(tmp_path / "sink")).collect()))
    want = normalized(map(tuple, deduplicate_events(clean_events(spark.createDataFrame(rows, EVENTS_SCHEMA))).collect()))
    assert got == want


def test_all_groups_of_a_batch_are_decided_in_one_pass(spark):
    nothing = spark.createDataFrame([], dedup_stream.HOURLY_SCHEMA)
    first = dedup_stream.revised_hours(nothing, spark.createDataFrame([(7300, "b", 1, "u", "click"), (7330, "c", 1, "u", "click"), (9, "d", 2, "v", "visit")], EVENTS_SCHEMA))
    assert "InPandas" not in first._jdf.queryExecution().toString()
    assert {(r["event_id"], r["hour"], r["kept"]) for r in first.collect()} == {("b", 2, True), ("c", 2, False), ("d", 0, True)}
    late = spark.createDataFrame([(7250, "a", 1, "u", "click")], EVENTS_SCHEMA)
    revised = dedup_stream.revised_hours(first.where("user_id = 'u'"), late)
    assert {(r["event_id"], r["hour"], r["kept"]) for r in revised.collect()} == {("a", 2, True), ("b", 2, False), ("c", 2, True)}


def test_streaming_hourly_counts_equal_batch_after_restart(spark, tmp_path):
    rows = _late_events(6)
    _run_in_two_halves(
        spark, rows, EVENTS_SCHEMA, tmp_path,
        lambda s: hourly_stream.start_hourly_event_counts(spark, s, str(tmp_path / "sink"), str(tmp_path / "ckpt")),
    )
    got = normalized(map(tuple, hourly_stream.read_hourly_event_counts(spark, str(tmp_path / "sink")).collect()))
    want = normalized(map(tuple, hourly_counts(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()))
    assert got == want


def _feed_lines(seed=7):
    # Made-up landed lines of both feeds, arriving out of time order, with some bad lines.
    rng = random.Random(seed)
    out = []
    for i in range(500):
        t = 1_772_323_200 + rng.randint(0, 30_000)
        user = f"u{rng.randint(0, 7)}"
        adv = rng.randint(1, 2)
        hour = "2026030105"
        if rng.random() < 0.45:
            feed, line = "impressions", f"{t},{adv},{rng.randint(1, 3)},{user}"
        else:
            feed, line = "events", f"{t},e{i},{adv},{user},{rng.choice(['click', 'visit', 'purchase'])}"
        if rng.random() < 0.05:
            line = "garbage," + line
        out.append((i, feed, f"landing/{feed}/2026-03-01/{feed}_{hour}_w000.csv", i + 1, line))
    return out


def test_streaming_reports_equal_batch_after_restart(spark, tmp_path):
    rows = _feed_lines()
    _run_in_two_halves(
        spark, rows, LINES_SCHEMA, tmp_path,
        lambda s: reports_stream.start_attribution_reports(spark, s, str(tmp_path / "sink"), str(tmp_path / "ckpt")),
    )
    got = normalized(map(tuple, reports_stream.read_stream_reports(spark, str(tmp_path / "sink")).collect()))
    want = normalized(map(tuple, reports_from_feed_lines(spark.createDataFrame(rows, LINES_SCHEMA)).collect()))
    assert got == want


def test_repeated_and_odd_lines_keep_the_streamed_reports_right(spark, tmp_path):
    # Made-up landed lines that all land a second time, among blank lines and lines with an empty or unknown field.
    lines = [line for _, feed, _, _, line in _feed_lines(11)[:200]]
    odd = ["", "9,e,1,,click", "9,,1,u1,click", "9,e,1,u1,Click", "9,e,,u1,visit", "9,1,,u1", ",1,2,u1"]
    rows = [
        (i, feed, f"landing/{feed}/2026-03-01/{feed}_2026030105_w000.csv", i + 1, line)
        for i, line in enumerate([*lines, *odd, *lines])
        for feed in ["impressions" if line.count(",") == 3 else "events"]
    ]
    _run_in_two_halves(
        spark, rows, LINES_SCHEMA, tmp_path,
        lambda s: reports_stream.start_attribution_reports(spark, s, str(tmp_path / "sink"), str(tmp_path / "ckpt")),
        n_files=4,
    )
    got = normalized(map(tuple, reports_stream.read_stream_reports(spark, str(tmp_path / "sink")).collect()))
    want = normalized(map(tuple, reports_from_feed_lines(spark.createDataFrame(rows, LINES_SCHEMA)).collect()))
    assert got == want and got


def test_only_a_pair_that_changes_gives_a_row_and_new_state():
    class State:
        exists, get, updates = False, None, 0

        def update(self, value):
            self.exists, self.get, self.updates = True, value, self.updates + 1

    state, give = State(), reports_stream._pair_fn(60)
    arrive = lambda *rows: [tuple(row) for out in give((1, "u"), iter([pd.DataFrame(rows, columns=["kind", "ts"])]), state) for row in out.itertuples(index=False)]
    assert arrive(("impression", 10), ("click", 20)) == [(1, "u", 1, 0, 0, 0, 1, 0, 0)]
    assert arrive(("click", 20), ("impression", 10)) == [] and state.updates == 1
    assert arrive(("click", 25)) == [] and state.updates == 2
    assert arrive(("impression", 90), ("visit", 95)) == [(1, "u", 0, 1, 0, 0, 1, 1, 0)]


def test_streaming_ingest_loads_each_line_once(spark, tmp_path):
    rows = _feed_lines(8)
    _run_in_two_halves(
        spark, rows, LINES_SCHEMA, tmp_path,
        lambda s: feed_stream.start_feed_ingest(spark, s, str(tmp_path / "sink"), str(tmp_path / "ckpt")),
    )
    counts = feed_stream.ingest_counts(spark, str(tmp_path / "sink")).collect()
    assert sum(r.lines for r in counts) == len(rows)
    events = feed_stream.ingested_part(spark, str(tmp_path / "sink"), "events")
    impressions = feed_stream.ingested_part(spark, str(tmp_path / "sink"), "impressions")
    rejected = feed_stream.ingested_part(spark, str(tmp_path / "sink"), "rejected")
    assert events.count() + impressions.count() + rejected.count() == len(rows)
    assert rejected.select("line_id").distinct().count() == rejected.count()


def test_live_hourly_processing_equals_the_batch_job(spark, tmp_path):
    from adcredit.plans.incremental import process_landing_hours

    # Made-up landed lines split into three landing-hour files, processed one hour per micro-batch.
    rows = _feed_lines(9)
    batches = tmp_path / "hours"
    batches.mkdir()
    third = (len(rows) + 2) // 3
    for h in range(3):
        part = rows[h * third:(h + 1) * third]
        out = str(batches / f"h{h}")
        spark.createDataFrame(part, LINES_SCHEMA).coalesce(1).write.parquet(out)
        name = [n for n in os.listdir(out) if n.endswith(".parquet")][0]
        target = batches / f"2026030{h + 1}00.parquet"
        os.rename(os.path.join(out, name), target)
        os.utime(target, (1_700_000_000 + h, 1_700_000_000 + h))
    got = normalized(map(tuple, process_landing_hours(spark, str(batches), str(tmp_path / "state"), 300).collect()))
    want = normalized(map(tuple, reports_from_feed_lines(spark.createDataFrame(rows, LINES_SCHEMA)).collect()))
    assert got == want
