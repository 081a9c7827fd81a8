"""Loading landed feed lines into typed tables partitioned by landing date.

Under the output folder lie three tables: events, impressions and rejected (lines
that do not load, with the reason). Each load adds its rows in partitions of its
own, and last a line for every feed and landing date it covered in ``loads``.
``ingested`` reads, for each feed and date, the rows of the latest load only. So a
corrected date replaces the earlier one in all three tables at the same moment,
also where nothing is left of it, a load that stopped is never seen, and no file
is ever removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.sources.feed import (
    BLANK,
    EVENTS_FEED,
    IMPRESSIONS_FEED,
    VALID,
    feed_landing_counts,
    landing_date,
    parse_all_feeds,
)

REJECTED = "rejected"
LOADS = "loads"
SCHEMAS = {
    EVENTS_FEED: "ts int, event_id string, advertiser_id int, user_id string, event_type string",
    IMPRESSIONS_FEED: "ts int, advertiser_id int, creative_id int, user_id string",
    REJECTED: "line_id long, file_name string, line_no int, reason string",
}
COUNTS_SCHEMA = "feed string, landing_date date, lines long, loaded long, rejected long, blank long"


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def ingest_feed_lines(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Load ``lines`` into the tables under ``output_dir``; returns counts per (feed, landing_date).

    Every landing date that occurs in ``lines`` is replaced for its feed.
    """
    base = output_dir.rstrip("/")
    load = f"load={dt.datetime.now(dt.timezone.utc):r%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    parsed = parse_all_feeds(lines).withColumns({"landing_date": landing_date(F.col("file_name")), "reason": F.col("status")})
    valid = F.col("status") == VALID
    for table, rows in {
        EVENTS_FEED: parsed.where(valid & (F.col("feed") == EVENTS_FEED)),
        IMPRESSIONS_FEED: parsed.where(valid & (F.col("feed") == IMPRESSIONS_FEED)),
        REJECTED: parsed.where(~F.col("status").isin(BLANK, VALID)),
    }.items():
        # Gathers a date's rows in few files, and splits a date too large for one task.
        gathered = rows.select(*_columns(SCHEMAS[table]), "feed", "landing_date").hint("rebalance", "feed", "landing_date")
        gathered.write.partitionBy("feed", "landing_date").parquet(f"{base}/{table}/{load}")
    # One small file, so that it appears whole or not at all.
    feed_landing_counts(parsed).coalesce(1).write.parquet(f"{base}/{LOADS}/{load}")
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{base}/{LOADS}/{load}")


def ingested(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """The current rows of one table: events, impressions or rejected."""
    base = output_dir.rstrip("/")
    loads = spark.read.schema(f"{COUNTS_SCHEMA}, load string").parquet(f"{base}/{LOADS}")
    current = loads.groupBy("feed", "landing_date").agg(F.max("load").alias("load"))
    rows = spark.read.schema(f"{SCHEMAS[table]}, load string, feed string, landing_date date").parquet(f"{base}/{table}")
    same = [rows[c].eqNullSafe(current[c]) for c in ("load", "feed", "landing_date")]
    kept = rows.join(current, same, "left_semi").drop("load")
    return kept if table == REJECTED else kept.drop("feed")
