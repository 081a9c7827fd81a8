"""Hour-by-hour attribution that keeps both reports equal to a full recomputation.

Landed feed files arrive per landing hour. Late lines may carry times before
rows already processed, so a new line can change earlier keep and credit
decisions of its (advertiser, user) pair. Two modes share one rule set:

* live (``process_landing_hours``): every landing hour is one micro-batch of the
  streaming reports job (``adcredit.streaming.reports_stream``), suited to a job
  triggered as hours land;
* backlog (``update_reports``): each run takes the files that no earlier run has
  processed, whatever hour they belong to, and walks their landing hours in order.

A backlog run stores the distinct seconds it added (the state of each pair), the
names of its files and the reports after each hour, all in one new folder that a
small commit file makes visible. A run that stopped is never read, and its files
are taken up by the next one. Only pairs with new rows are loaded from the state.
Both rules look backwards only, and a short way: each hour decides again what
follows a pair's new seconds, until the kept events are those of before.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from adcredit.functions.columns import DEDUP_WINDOW_SECONDS, EVENT_TYPES, PAIR_KEY
from adcredit.operators.reports import stacked_reports
from adcredit.sources.feed import EVENTS_FEED, IMPRESSIONS_FEED, LANDING_HOUR_PATTERN, VALID, parse_feed_lines
from adcredit.streaming import ship_python_by_value
from adcredit.streaming.commit_log import CommitLog
from adcredit.streaming.reports_stream import (
    IMPRESSION_KIND,
    read_stream_reports,
    start_attribution_reports,
)

FEED_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("feed", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)


def landing_hour(file_name) -> F.Column:
    """The YYYYMMDDHH landing hour in a landed file's base name, as text."""
    return F.regexp_extract(file_name, LANDING_HOUR_PATTERN, 1)


def process_landing_hours(
    spark: SparkSession, batches_dir: str, state_dir: str, timeout_s: int | None = None
) -> DataFrame:
    """Processes every not yet processed landing-hour file under ``batches_dir`` in order; returns the reports.

    ``batches_dir`` holds one Parquet file of feed lines per landing hour whose
    modification times follow the hours, so the file source takes them in time
    order, one per micro-batch.
    """
    stream = spark.readStream.schema(FEED_LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(batches_dir)
    query = start_attribution_reports(spark, stream, f"{state_dir}/reports", f"{state_dir}/checkpoint")
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("landing hours were not all processed in time")
    if query.exception() is not None:
        raise query.exception()
    return read_stream_reports(spark, f"{state_dir}/reports")


CELLS = ["pairs", *[f"{p}_{t}" for p in ("e", "u") for t in EVENT_TYPES]]
HISTORY_SCHEMA = "advertiser_id int, run long, landing_hour string, " + ", ".join(f"{c} long" for c in CELLS)
CHANGE_SCHEMA = "advertiser_id int, landing_hour string, " + ", ".join(f"{c} long" for c in CELLS)


def _holds(ordered: list[int], value: int) -> bool:
    """Whether the list, which is in order, has the value."""
    at = bisect_left(ordered, value)
    return at < len(ordered) and ordered[at] == value


class PairTimeline:
    """One pair's distinct seconds per kind, the event seconds that are kept, all in order, and those that are credited.

    A new second is decided together with what depends on it, up to the place
    where the kept events are those of before. So a row that lands days late
    costs little more than one that lands in time, however long the timeline is.
    """

    def __init__(self, window_seconds: int):
        self.window_seconds = window_seconds
        self.seconds: dict[str, list[int]] = {kind: [] for kind in (*EVENT_TYPES, IMPRESSION_KIND)}
        self.kept: dict[str, list[int]] = {t: [] for t in EVENT_TYPES}
        self.credited: dict[str, set[int]] = {t: set() for t in EVENT_TYPES}

    def add(self, kinds: Iterable[str], times: Iterable[int]) -> None:
        """Add rows of any age."""
        arrived: dict[str, set[int]] = {}
        for kind, ts in zip(kinds, times, strict=True):
            arrived.setdefault(kind, set()).add(ts)
        changed: set[int] = set()
        shown: list[int] = []
        for kind, new in arrived.items():
            known = self.seconds[kind]
            fresh = sorted(ts for ts in new if not _holds(known, ts))
            if fresh:
                at = bisect_left(known, fresh[0])
                known[at:] = sorted([*known[at:], *fresh])
                if kind == IMPRESSION_KIND:
                    shown = fresh
                else:
                    changed |= self._keep(kind, fresh)
        # What an event earns depends on the ads since the event before it.
        again = changed | {self._next_event(second) for second in changed}
        i = 0
        while i < len(shown):
            event = self._next_event(shown[i])
            again.add(event)
            i = len(shown) if event is None else bisect_left(shown, event, i)
        for second in again - {None}:
            self._credit(second)

    def _keep(self, event_type: str, fresh: list[int]) -> set[int]:
        """Decide which events are kept now that the ``fresh`` seconds are there; returns those for which that changed."""
        kept, seconds, changed, i = self.kept[event_type], self.seconds[event_type], set(), 0
        while i < len(fresh):
            at = bisect_right(kept, fresh[i])
            if not at or fresh[i] > kept[at - 1] + self.window_seconds:
                chain, end, second = [], at, fresh[i]
                # From the first second that was kept before, all others follow as before.
                while second is not None and not (end < len(kept) and kept[end] == second):
                    chain.append(second)
                    after = bisect_right(seconds, second + self.window_seconds)
                    second = seconds[after] if after < len(seconds) else None
                    end = len(kept) if second is None else bisect_left(kept, second, end)
                changed.update(chain, kept[at:end])
                kept[at:end] = chain
                at += len(chain)
            i = bisect_right(fresh, kept[at - 1] + self.window_seconds, i)
        return changed

    def _next_event(self, second: int) -> int | None:
        """The first second after ``second`` with a kept event."""
        return min((kept[at] for kept in self.kept.values() if (at := bisect_right(kept, second)) < len(kept)), default=None)

    def _credit(self, second: int) -> None:
        """Decide again whether an event of this second is credited."""
        for credited in self.credited.values():
            credited.discard(second)
        # In one second events come by type, before impressions, so only the first of them can be credited.
        first = min((t for t, kept in self.kept.items() if _holds(kept, second)), default=None)
        impressions = self.seconds[IMPRESSION_KIND]
        ad = bisect_left(impressions, second) - 1
        if first is not None and ad >= 0:
            before = [kept[at - 1] for kept in self.kept.values() if (at := bisect_left(kept, second))]
            if not before or impressions[ad] >= max(before):
                self.credited[first].add(second)

    def cells(self) -> list[int]:
        """What the pair adds to its advertiser's report: itself, events per type, users per type."""
        events = [len(self.credited[t]) for t in EVENT_TYPES]
        return [int(any(self.seconds.values())), *events, *[int(n > 0) for n in events]]


def _starts(rows: pa.Table, *names: str) -> np.ndarray:
    """Where a row differs from the one before it in one of the columns; the first row does."""
    differs = np.zeros(len(rows), bool)
    differs[:1] = True
    for name in names:
        column = rows.column(name).combine_chunks()
        differs[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(differs)


def _whole_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by pair, in tables that cut no pair in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(_starts(pa.Table.from_batches([batch]), *PAIR_KEY)[-1])
        goes_on = held and all(held[-1].column(name)[-1] == batch.column(name)[0] for name in PAIR_KEY)
        if last or not goes_on:
            if held or last:
                yield pa.Table.from_batches([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pa.Table.from_batches(held)


def _walk_hours(window_seconds: int):
    """How each landing hour changes the cells of each pair, for batches of rows sorted by pair, stored rows first, and landing hour."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_pairs(batches):
            pairs, steps = _starts(rows, *PAIR_KEY), _starts(rows, *PAIR_KEY, "stored", "landing_hour")
            kinds, times = rows.column("kind").to_numpy(), rows.column("ts").to_numpy().astype(np.int64)
            stored = rows.column("stored").to_numpy()
            # A pair without an ad before an event earns nothing, whatever the order its rows land in.
            shown = kinds == IMPRESSION_KIND
            first_ad = np.minimum.reduceat(np.where(shown, times, np.iinfo(np.int64).max), pairs)
            last_event = np.maximum.reduceat(np.where(shown, -1 << 62, times), pairs)
            earns = first_ad < last_event
            new = pairs[~earns & ~stored[pairs]]
            at, changes = new.tolist(), [[1] + [0] * (len(CELLS) - 1)] * len(new)
            kinds, times, ends = kinds.tolist(), times.tolist(), [*steps.tolist(), len(rows)]
            for start, end in zip(pairs[earns], np.append(pairs, len(rows))[1:][earns]):
                pair, before = PairTimeline(window_seconds), [0] * len(CELLS)
                for i in range(np.searchsorted(steps, start), np.searchsorted(steps, end)):
                    step = slice(ends[i], ends[i + 1])
                    pair.add(kinds[step], times[step])
                    after = pair.cells()
                    if not stored[ends[i]] and after != before:
                        at.append(ends[i])
                        changes.append([now - then for now, then in zip(after, before)])
                    before = after
            changed = rows.select(["advertiser_id", "landing_hour"]).take(pa.array(at, pa.int64())).combine_chunks()
            cells = np.array(changes, np.int64).reshape(-1, len(CELLS)).T
            yield pa.record_batch([*(column.combine_chunks() for column in changed.columns), *map(pa.array, cells)], names=[*changed.column_names, *CELLS])

    return walk


def valid_timeline_rows(lines: DataFrame) -> DataFrame:
    """Distinct (pair, landing_hour, kind, ts) of valid feed rows; kind is the event type or impression.

    Only distinct seconds matter to de-duplication and credits, so repeats are
    dropped here, before any grouping (a partial aggregate per task).
    """
    parts = []
    for feed in (EVENTS_FEED, IMPRESSIONS_FEED):
        parsed = parse_feed_lines(lines.where(F.col("feed") == F.lit(feed)), feed).where(
            F.col("status") == F.lit(VALID)
        )
        kind = F.col("event_type") if feed == EVENTS_FEED else F.lit(IMPRESSION_KIND)
        parts.append(
            parsed.select(*PAIR_KEY, landing_hour(F.col("file_name")).alias("landing_hour"), kind.alias("kind"), "ts")
        )
    return parts[0].unionByName(parts[1]).distinct()


def hourly_changes(seconds: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """How each landing hour changes an advertiser's report cells.

    ``seconds`` has the columns of ``valid_timeline_rows``; rows without a
    landing hour are state, already part of the reports. A task takes many pairs
    at once, and walks through the hours of those alone that can earn an event.
    """
    ship_python_by_value()
    stored = F.col("landing_hour").isNull()
    rows = seconds.select(*PAIR_KEY, (~stored).cast("int").alias("is_new"), stored.alias("stored"), F.coalesce("landing_hour", F.lit("")).alias("landing_hour"), "kind", "ts")
    rows = rows.repartition(*PAIR_KEY).sortWithinPartitions(*PAIR_KEY, "is_new", "landing_hour").drop("is_new")
    changes = rows.mapInArrow(_walk_hours(window_seconds), CHANGE_SCHEMA)
    return changes.groupBy("advertiser_id", "landing_hour").agg(*[F.sum(c).alias(c) for c in CELLS])


def reports_as_of(history: DataFrame, hour: str | None = None) -> DataFrame:
    """The stacked reports after landing hour ``hour`` (after the last one processed when None)."""
    h = history if hour is None else history.where(F.col("landing_hour") <= F.lit(hour))
    latest = h.groupBy("advertiser_id").agg(F.max(F.struct("run", "landing_hour", *CELLS)).alias("cells"))
    cells = [
        F.struct(F.lit(t).alias("event_type"), F.col(f"cells.e_{t}").alias("events"), F.col(f"cells.u_{t}").alias("users"))
        for t in EVENT_TYPES
    ]
    return stacked_reports(latest.select("advertiser_id", F.inline(F.array(*cells))))


def report_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report cells after each landing hour of the latest run, and where earlier runs left the others."""
    committed = CommitLog(spark, state_dir).committed()
    if not committed:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{committed[-1][1]}/reports")


def update_reports(
    spark: SparkSession, lines: DataFrame, state_dir: str, window_seconds: int = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Process the files in ``lines`` that are new to ``state_dir``; returns the reports over all files so far.

    A file is processed once, by name; a late file of an old hour counts like
    any other. Two runs at once cannot both commit: the second one fails and
    leaves the state as it was.
    """
    log = CommitLog(spark, state_dir)
    committed = log.committed()
    new_lines = lines
    if committed:
        done = spark.read.parquet(*[f"{folder}/files" for _, folder in committed])
        new_lines = lines.join(done, "file_name", "left_anti")
    if new_lines.isEmpty():
        return reports_as_of(report_history(spark, state_dir))
    run = committed[-1][0] + 1 if committed else 1
    folder = log.new_folder(run)
    new_lines.select("file_name").distinct().write.parquet(f"{folder}/files")
    valid_timeline_rows(new_lines).write.parquet(f"{folder}/seconds")
    seconds = spark.read.parquet(f"{folder}/seconds")
    if committed:
        state = spark.read.parquet(*[f"{earlier}/seconds" for _, earlier in committed])
        touched = state.join(seconds.select(*PAIR_KEY).distinct(), list(PAIR_KEY), "left_semi")
        seconds = seconds.unionByName(touched.withColumn("landing_hour", F.lit(None).cast("string")))
    changes = hourly_changes(seconds, window_seconds).withColumn("run", F.lit(run).cast("long"))
    history = report_history(spark, state_dir)
    newest = history.groupBy("advertiser_id").agg(F.max(F.struct("run", "landing_hour", *CELLS)).alias("cells"))
    running = Window.partitionBy("advertiser_id").orderBy("run", "landing_hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = newest.select("advertiser_id", "cells.*").unionByName(changes)
    totals.select(
        "advertiser_id", "run", "landing_hour", *[F.sum(c).over(running).alias(c) for c in CELLS]
    ).write.parquet(f"{folder}/reports")
    log.commit(run, folder)
    return reports_as_of(report_history(spark, state_dir))
