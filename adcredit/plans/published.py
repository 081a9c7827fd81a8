"""The published daily report: latest publication, reconciliation and upsert.

``published_daily_counts`` holds report rows loaded earlier into a reporting
store, with corrected re-publications (later ``published_at``) and exact
repeats. The latest publication of each (report_date, advertiser_id,
event_type) is taken with a struct ``max`` in one hash aggregate (no window,
no sort), so a day with many re-publications costs one partial aggregate per
task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.plans.analytics import daily_attribution_report
from adcredit.sources.tables import PUBLISHED_COLUMNS
from adcredit.streaming.commit_log import CommitLog

PUBLISHED_KEY = ("report_date", "advertiser_id", "event_type")

ONLY_PUBLISHED = "only_published"
ONLY_RECOMPUTED = "only_recomputed"
DIFFERS = "differs"


def latest_published_counts(published: DataFrame) -> DataFrame:
    """One row per key: latest published_at, then larger count_of_events, then larger count_of_users."""
    best = F.max(F.struct("published_at", "count_of_events", "count_of_users")).alias("best")
    return published.groupBy(*PUBLISHED_KEY).agg(best).select(
        *PUBLISHED_KEY,
        F.col("best.count_of_events").alias("count_of_events"),
        F.col("best.count_of_users").alias("count_of_users"),
        F.col("best.published_at").alias("published_at"),
    )


def published_vs_recomputed_diff(published: DataFrame, events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Cells where the current publication and a fresh recomputation disagree (or one side is missing)."""
    pub = latest_published_counts(published).select(
        *PUBLISHED_KEY,
        F.col("count_of_events").alias("published_events"),
        F.col("count_of_users").alias("published_users"),
    )
    dates = published.select("report_date").distinct()
    recomputed = (
        daily_attribution_report(events, impressions)
        .join(dates, on="report_date", how="left_semi")
        .select(
            *PUBLISHED_KEY,
            F.col("count_of_events").alias("recomputed_events"),
            F.col("count_of_users").alias("recomputed_users"),
        )
    )
    both = pub.join(recomputed, on=list(PUBLISHED_KEY), how="full_outer")
    status = (
        F.when(F.col("recomputed_events").isNull(), F.lit(ONLY_PUBLISHED))
        .when(F.col("published_events").isNull(), F.lit(ONLY_RECOMPUTED))
        .when(
            (F.col("published_events") != F.col("recomputed_events"))
            | (F.col("published_users") != F.col("recomputed_users")),
            F.lit(DIFFERS),
        )
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull())


def merge_daily_counts(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New rows replace existing rows of the same key; keys only in ``existing`` stay unchanged."""
    current = latest_published_counts(existing)
    kept = current.join(new_rows.select(*PUBLISHED_KEY), on=list(PUBLISHED_KEY), how="left_anti")
    return new_rows.select(*PUBLISHED_COLUMNS).unionByName(kept.select(*PUBLISHED_COLUMNS))


def fresh_daily_rows(events: DataFrame, impressions: DataFrame, run_at: _dt.datetime) -> DataFrame:
    """daily_attribution_report rows stamped with ``published_at = run_at``."""
    return daily_attribution_report(events, impressions).withColumn(
        "published_at", F.lit(run_at).cast("timestamp")
    ).select(*PUBLISHED_COLUMNS)


def upsert_published_daily_counts(
    published: DataFrame, events: DataFrame, impressions: DataFrame, run_at: _dt.datetime
) -> DataFrame:
    """The merged published table after loading today's recomputation at ``run_at``."""
    return merge_daily_counts(published, fresh_daily_rows(events, impressions, run_at))


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of the published table kept under ``table_dir``."""
    versions = CommitLog(spark, table_dir).committed()
    if not versions:
        raise FileNotFoundError(f"nothing was published under {table_dir}")
    return spark.read.parquet(versions[-1][1])


def publish(spark: SparkSession, rows: DataFrame, table_dir: str) -> DataFrame:
    """Make ``rows`` the published table under ``table_dir``.

    They are written to a folder of their own, and one small file then makes that
    folder the current version. Until then, and if anything fails, readers see the
    version before. Of two writers at once the second one fails.
    """
    log = CommitLog(spark, table_dir)
    versions = log.committed()
    number = versions[-1][0] + 1 if versions else 1
    folder = log.new_folder(number)
    rows.write.parquet(folder)
    log.commit(number, folder)
    return spark.read.parquet(folder)


def upsert_published_table(
    spark: SparkSession, table_dir: str, events: DataFrame, impressions: DataFrame, run_at: _dt.datetime
) -> DataFrame:
    """Merge fresh daily rows into the published table under ``table_dir``; returns its new version."""
    return publish(spark, upsert_published_daily_counts(read_published(spark, table_dir), events, impressions, run_at), table_dir)
