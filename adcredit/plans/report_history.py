"""Both attribution reports as they stood at the end of each landing date.

A line that lands late may change which events are kept or credited, so a report
can't be derived from the one of the day before alone. The stored state of the
hour-by-hour update is used instead: adding a landing date touches only the users
who have new lines, and writes what changed beside what is stored. The rows of
earlier dates are never written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import EVENT_TYPES
from adcredit.operators.reports import stacked_reports
from adcredit.plans.incremental import CELLS, HISTORY_SCHEMA, landing_hour, update_reports
from adcredit.streaming.commit_log import CommitLog


def _date(hour: Column) -> Column:
    return F.try_to_date(F.substring(hour, 1, 8), "yyyyMMdd")


def _stored(spark: SparkSession, state_dir: str, name: str) -> list[str]:
    return [f"{folder}/{name}" for _, folder in CommitLog(spark, state_dir).committed()]


def landing_dates(spark: SparkSession, state_dir: str) -> list:
    """The landing dates stored so far, in order."""
    files = _stored(spark, state_dir, "files")
    dates = spark.read.parquet(*files).select(_date(landing_hour(F.col("file_name"))).alias("d")).distinct().collect() if files else []
    return sorted(row["d"] for row in dates)


def add_landing_dates(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Store the reports of all landing dates in ``lines`` that ``state_dir`` does not have yet; returns those of every date.

    A date is added once, when all its files have landed. A date before the last
    stored one can no longer be added, since that would change stored reports.
    """
    stored = landing_dates(spark, state_dir)
    date = _date(landing_hour(F.col("file_name")))
    new = lines.where(~date.isin(stored)) if stored else lines.where(date.isNotNull())
    first = new.agg(F.min(date)).first()[0]
    if first is not None and stored and first < stored[-1]:
        raise ValueError(f"{first} landed before {stored[-1]}, whose reports are stored")
    update_reports(spark, new, state_dir)
    return reports_by_landing_date(spark, state_dir)


def reports_by_landing_date(spark: SparkSession, state_dir: str) -> DataFrame:
    """landing_date, report, advertiser_id, event_type and count, for every stored landing date."""
    dates = landing_dates(spark, state_dir)
    reports = _stored(spark, state_dir, "reports")
    history = spark.read.schema(HISTORY_SCHEMA).parquet(*reports) if reports else spark.createDataFrame([], HISTORY_SCHEMA)
    changed = history.groupBy("advertiser_id", _date(F.col("landing_hour")).alias("since")).agg(F.max(F.struct("run", "landing_hour", *CELLS)).alias("cells"))
    changed = changed.select("advertiser_id", "since", "cells.*")
    until = F.lead("since").over(Window.partitionBy("advertiser_id").orderBy("since"))
    holds = lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))
    all_dates = F.array(*map(F.lit, dates)).cast("array<date>")
    daily = changed.withColumn("until", until).select("advertiser_id", *CELLS, F.explode(F.filter(all_dates, holds)).alias("landing_date"))
    cells = [
        F.struct(F.lit(t).alias("event_type"), F.col(f"e_{t}").alias("events"), F.col(f"u_{t}").alias("users")) for t in EVENT_TYPES
    ]
    return stacked_reports(daily.select("landing_date", "advertiser_id", F.inline(F.array(*cells))), "landing_date")
