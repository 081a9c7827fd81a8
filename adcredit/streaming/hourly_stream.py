"""Hourly clean-event counts kept current while the events table streams in.

The stream is a plain streaming aggregation by (hour_start, advertiser_id,
event_type) without a watermark: rows may arrive days late and none may be
dropped, and the state holds one counter per hour, advertiser and type, which
grows with the time span, not with the data. Each micro-batch emits the
changed counters (update mode) and an exactly-once upsert sink replaces them
in the stored table. Restarting from the checkpoint resumes after the last
committed batch without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from adcredit.functions.columns import is_clean_event, utc_hour_start
from adcredit.streaming.commit_log import UpsertSink

HOURLY_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampType()),
        StructField("advertiser_id", IntegerType()),
        StructField("event_type", StringType()),
        StructField("events", LongType()),
    ]
)
HOURLY_KEY = ["hour_start", "advertiser_id", "event_type"]


def hourly_counts(events: DataFrame) -> DataFrame:
    """Clean events per UTC hour, advertiser and type (batch or streaming input)."""
    return (
        events.where(is_clean_event())
        .select(utc_hour_start("ts").alias("hour_start"), "advertiser_id", "event_type")
        .groupBy(*HOURLY_KEY)
        .agg(F.count(F.lit(1)).alias("events"))
    )


def start_hourly_event_counts(
    spark: SparkSession, events_stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    sink = UpsertSink(spark, sink_dir, HOURLY_KEY, HOURLY_SCHEMA)
    writer = (
        hourly_counts(events_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_event_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return UpsertSink(spark, sink_dir, HOURLY_KEY, HOURLY_SCHEMA).read()
