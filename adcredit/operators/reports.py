"""Per-user counts and the two attribution reports.

``pair_counts`` holds one row per (advertiser_id, user_id) in the timeline
with the number of attributed events of each type. Since a pair appears
once, "distinct users with a non-zero count" is a plain ``count_if`` over it:
no ``count_distinct`` and no per-advertiser list of users, so a huge
advertiser costs one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import EVENT_TYPES, PAIR_KEY

COUNT_OF_EVENTS = "count_of_events"
COUNT_OF_USERS = "count_of_users"


def pair_counts(att_seconds: DataFrame) -> DataFrame:
    """advertiser_id, user_id and one attributed-event count per type (long)."""
    return att_seconds.groupBy(*PAIR_KEY).agg(
        *[F.count_if(F.col("attributed_type") == F.lit(t)).alias(t) for t in EVENT_TYPES]
    )


def user_attribution_counts(pairs: DataFrame) -> DataFrame:
    """Three rows per pair (click, visit, purchase), zeros included; count is int."""
    rows = F.array(*[F.struct(F.lit(t).alias("event_type"), F.col(t).cast("int").alias("count")) for t in EVENT_TYPES])
    return pairs.select(*PAIR_KEY, F.inline(rows))


def advertiser_cells(pairs: DataFrame, **apart: Column) -> DataFrame:
    """Per advertiser and type: attributed events and distinct attributed users (three rows per advertiser).

    Pairs that differ in an expression of ``apart`` are counted in rows of their own, with its value under its name.
    """
    per_adv = pairs.groupBy("advertiser_id", *[value.alias(name) for name, value in apart.items()]).agg(
        *[F.sum(t).alias(f"e_{t}") for t in EVENT_TYPES],
        *[F.count_if(F.col(t) > 0).alias(f"u_{t}") for t in EVENT_TYPES],
    )
    cells = F.array(
        *[
            F.struct(F.lit(t).alias("event_type"), F.col(f"e_{t}").alias("events"), F.col(f"u_{t}").alias("users"))
            for t in EVENT_TYPES
        ]
    )
    return per_adv.select("advertiser_id", *apart, F.inline(cells))


def count_of_events(cells: DataFrame) -> DataFrame:
    """Every advertiser in the timeline times the three types; zero rows stay."""
    return cells.select("advertiser_id", "event_type", F.col("events").cast("int").alias("count"))


def count_of_users(cells: DataFrame) -> DataFrame:
    """Distinct users with a non-zero count per cell; cells without any are absent."""
    return cells.where(F.col("users") > 0).select(
        "advertiser_id", "event_type", F.col("users").cast("int").alias("count")
    )


def count_of_users_with_zeros(cells: DataFrame) -> DataFrame:
    """The unique-user report with a row for every advertiser and type, zeros included."""
    return cells.select("advertiser_id", "event_type", F.col("users").cast("int").alias("count"))


def stacked_reports(cells: DataFrame, *first: str) -> DataFrame:
    """Both reports in one frame: report, advertiser_id, event_type, count, behind the columns ``first`` of the cells.

    Built from one pass over the cells: each cell yields its count_of_events row
    and, when it has users, its count_of_users row.
    """
    rows = F.array(
        F.struct(F.lit(COUNT_OF_EVENTS).alias("report"), F.col("events").alias("count")),
        F.struct(F.lit(COUNT_OF_USERS).alias("report"), F.col("users").alias("count")),
    )
    return (
        cells.select(*first, "advertiser_id", "event_type", F.inline(rows))
        .where((F.col("report") == F.lit(COUNT_OF_EVENTS)) | (F.col("count") > 0))
        .select(*first, "report", "advertiser_id", "event_type", F.col("count").cast("int").alias("count"))
    )
