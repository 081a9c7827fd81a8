"""The end-to-end batch job: two landed CSV feeds in, two report files out.

Steps: read both feed locations as text; parse them with the fixed positional
schemas (no header); reject malformed lines, rows with a null field and
unknown event types into a quarantine with reasons; de-duplicate, build the
timeline, attribute and count exactly as ``attribution_reports``; write
``count_of_events.csv`` and ``count_of_users.csv`` (headerless: advertiser_id,
event_type, count) and both reports as Parquet.

Restart safety. Every run writes into its own folder ``runs/<run_id>`` under
the output directory and marks it complete with ``_SUCCESS`` only after all
of its files are written. A run is then published by adding one small entry
to ``_published/`` (written to a temporary name and renamed, so it appears
whole or not at all). Readers take the latest published entry, so:

* both reports always come from the same complete run;
* a run that stopped at any point (even mid-file) is never visible; a rerun
  detects such folders (no ``_SUCCESS`` or never published) and simply
  publishes a fresh complete run in their place;
* nothing is deleted, so a crash during publication cannot lose the previous
  reports; the quarantine of a run is written once, inside its folder;
* an existing published output is not replaced unless ``overwrite=True``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.plans.reports import attribution_reports
from adcredit.sources import storage
from adcredit.sources.feed import BLANK, EVENTS_FEED, IMPRESSIONS_FEED, VALID, parse_feed_lines, valid_feed_rows
from adcredit.sources.landed import numbered, read_landed_lines
from adcredit.sources.sinks import (
    REPORT_NAMES,
    read_reports_csv,
    split_reports,
    write_reports_parquet,
    write_single_csv,
)

RUNS = "runs"
PUBLISHED = "_published"
SUCCESS = "_SUCCESS"


@dataclass
class JobRun:
    run_id: str
    run_dir: str
    csv_paths: dict[str, str]
    parquet_paths: dict[str, str]
    quarantine_path: str
    superseded: list[str] = field(default_factory=list)


def _new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def published_run_id(spark: SparkSession, output_dir: str) -> str | None:
    """The run id of the latest published run under ``output_dir``, if any."""
    entries = [n for n in storage.list_names(spark, f"{output_dir}/{PUBLISHED}") if not n.startswith(".")]
    if not entries:
        return None
    return storage.read_text(spark, f"{output_dir}/{PUBLISHED}/{max(entries)}").strip()


def incomplete_runs(spark: SparkSession, output_dir: str) -> list[str]:
    """Run folders left by runs that stopped before completing or publishing."""
    current = published_run_id(spark, output_dir)
    out = []
    for name in storage.list_names(spark, f"{output_dir}/{RUNS}"):
        done = storage.exists(spark, f"{output_dir}/{RUNS}/{name}/{SUCCESS}")
        if not done or (name != current and not _was_published(spark, output_dir, name)):
            out.append(name)
    return out


def _was_published(spark: SparkSession, output_dir: str, run_id: str) -> bool:
    return any(n.endswith(f"-{run_id}") for n in storage.list_names(spark, f"{output_dir}/{PUBLISHED}"))


def run_paths(output_dir: str, run_id: str) -> JobRun:
    run_dir = f"{output_dir.rstrip('/')}/{RUNS}/{run_id}"
    return JobRun(
        run_id=run_id,
        run_dir=run_dir,
        csv_paths={n: f"{run_dir}/{n}.csv" for n in REPORT_NAMES},
        parquet_paths={n: f"{run_dir}/parquet/{n}" for n in REPORT_NAMES},
        quarantine_path=f"{run_dir}/quarantine",
    )


def reports_from_feed_lines(lines: DataFrame) -> DataFrame:
    """The stacked reports over valid feed rows (the job's computation, without any writing)."""
    return attribution_reports(valid_feed_rows(lines, EVENTS_FEED), valid_feed_rows(lines, IMPRESSIONS_FEED))


def landed_quarantine(lines: DataFrame, feed: str) -> DataFrame:
    """Every rejected line of one feed's landed files, with its place and the reason; only these lines are shuffled."""
    rejected = parse_feed_lines(lines, feed).where(~F.col("status").isin(BLANK, VALID))
    return numbered(rejected.select("line_id", "feed", "file_name", "line_no", F.col("status").alias("reason")), lines)


def run_attribution_job(
    spark: SparkSession,
    events_location: str,
    impressions_location: str,
    output_dir: str,
    overwrite: bool = False,
    header: bool = False,
) -> JobRun:
    """Run the whole job once and publish its outputs; returns where they are."""
    output_dir = output_dir.rstrip("/")
    previous = published_run_id(spark, output_dir)
    if previous is not None and not overwrite:
        raise FileExistsError(f"{output_dir} already holds published reports (run {previous}); pass overwrite=True")
    stale = incomplete_runs(spark, output_dir)
    run = run_paths(output_dir, _new_run_id())
    run.superseded = stale
    events = read_landed_lines(spark, events_location, EVENTS_FEED)
    impressions = read_landed_lines(spark, impressions_location, IMPRESSIONS_FEED)
    rejected = landed_quarantine(events, EVENTS_FEED).unionByName(landed_quarantine(impressions, IMPRESSIONS_FEED))
    rejected.write.mode("errorifexists").parquet(run.quarantine_path)
    # The reports are computed once (a reliable checkpoint cuts the lineage);
    # every file below is written from that small materialised result.
    reports = attribution_reports(valid_feed_rows(events, EVENTS_FEED), valid_feed_rows(impressions, IMPRESSIONS_FEED))
    reports = storage.materialize(reports)
    write_reports_parquet(reports, f"{run.run_dir}/parquet")
    for name, table in split_reports(reports).items():
        write_single_csv(spark, table.orderBy("advertiser_id", "event_type"), run.csv_paths[name], header)
    storage.write_text(spark, f"{run.run_dir}/{SUCCESS}", run.run_id + "\n")
    seq = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    storage.write_text(spark, f"{output_dir}/{PUBLISHED}/{seq}-{run.run_id}", run.run_id + "\n")
    return run


def published_reports(spark: SparkSession, output_dir: str, header: bool = False) -> DataFrame:
    """The stacked reports of the latest published run, read back from its CSV files."""
    run_id = published_run_id(spark, output_dir)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {output_dir}")
    return read_reports_csv(spark, run_paths(output_dir, run_id).csv_paths, header)
