"""Readers for the stored Parquet tables the jobs start from.

Each reader selects the schema columns explicitly so Catalyst prunes every
other column at the scan, and so a table with extra columns still binds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcredit.functions.columns import EVENT_COLUMNS, IMPRESSION_COLUMNS

FEED_LINE_COLUMNS = ("line_id", "feed", "file_name", "line_no", "line")
PUBLISHED_COLUMNS = (
    "report_date",
    "advertiser_id",
    "event_type",
    "count_of_events",
    "count_of_users",
    "published_at",
)
BOOKING_COLUMNS = ("campaign_id", "creative_id", "from_ts", "to_ts")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """ad_events: ts int, event_id string, advertiser_id int, user_id string, event_type string."""
    return read_table(spark, base_dir, "ad_events", EVENT_COLUMNS)


def read_ad_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """ad_impressions: ts int, advertiser_id int, creative_id int, user_id string."""
    return read_table(spark, base_dir, "ad_impressions", IMPRESSION_COLUMNS)


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """feed_lines: one row per landed CSV line, with its file and position."""
    return read_table(spark, base_dir, "feed_lines", FEED_LINE_COLUMNS)


def read_published_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """published_daily_counts: report rows loaded earlier into the reporting store."""
    return read_table(spark, base_dir, "published_daily_counts", PUBLISHED_COLUMNS)


def read_campaign_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """campaign_bookings: the campaign that a creative is served for, by period."""
    return read_table(spark, base_dir, "campaign_bookings", BOOKING_COLUMNS)
