"""Streaming de-duplication whose final output equals the batch rule.

A late row can change which later rows of its group are kept (the anchor
moves only on kept rows), so kept rows cannot be emitted once and forgotten.
The table that the stream writes is therefore its state as well: per
(advertiser_id, user_id, event_type) and hour, the distinct seconds with their
smallest event id, and whether each is kept. A batch reads the groups that its
rows belong to and applies the batch rule to them, all groups at once.

It writes, whole, the hours that its rows fall in, and those that are entered
with another last kept second than before. The exactly-once sink appends them
tagged with the batch id, and readers take, per group and hour, the rows of the
latest batch that wrote it. So what a batch writes does not grow with a group's
history. While it runs, its rows and the seconds of their groups are stored on
the executors' disks, so that each is read or worked out once. No watermark:
nothing is dropped for lateness.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from adcredit.functions.columns import DEDUP_KEY, DEDUP_WINDOW_SECONDS, EVENT_COLUMNS, PAIR_KEY, is_clean_event
from adcredit.operators.dedup import by_pair, kept_event_seconds
from adcredit.streaming.commit_log import LatestPerKeySink

KEPT_SCHEMA = StructType(
    [
        StructField("ts", IntegerType()),
        StructField("event_id", StringType()),
        StructField("advertiser_id", IntegerType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
    ]
)
HOURLY_SCHEMA = StructType([*KEPT_SCHEMA.fields, StructField("hour", IntegerType()), StructField("kept", BooleanType())])
HOUR_SECONDS = 3600


def kept_positions(ts: np.ndarray, window_seconds: int) -> list[int]:
    """Positions kept by the rule in a sorted array of distinct seconds (jumps over each window)."""
    following = np.searchsorted(ts, ts + window_seconds, side="right")
    out = []
    i, n = 0, len(ts)
    while i < n:
        out.append(i)
        i = following.item(i)
    return out


def group_seconds(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per group and second of both: the smallest event id, whether it was kept, and whether ``arrived`` has it."""
    new = arrived.where(is_clean_event()).select(*EVENT_COLUMNS, F.lit(False).alias("kept"), F.lit(True).alias("arrived"))
    rows = by_pair(known.select(*EVENT_COLUMNS, "kept", F.lit(False).alias("arrived"))).unionByName(by_pair(new))
    return rows.groupBy(*DEDUP_KEY, "ts").agg(F.min("event_id").alias("event_id"), F.max("kept").alias("was_kept"), F.max("arrived").alias("arrived"))


def revised_hours(known: DataFrame, arrived: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """The hours that ``arrived`` events may change, whole, in the columns of HOURLY_SCHEMA.

    ``known`` has the same columns and all earlier seconds of the groups of ``arrived``.
    """
    seconds = group_seconds(known, arrived)
    kept = kept_event_seconds(seconds.select(*DEDUP_KEY, "ts"), window_seconds)
    nothing = {"event_id": F.lit(None).cast("string"), "was_kept": F.lit(False), "arrived": F.lit(False), "kept": F.lit(True)}
    decided = seconds.withColumn("kept", F.lit(False)).unionByName(kept.withColumns(nothing))
    decided = decided.groupBy(*DEDUP_KEY, F.floor(F.col("ts") / HOUR_SECONDS).cast("int").alias("hour"), "ts").agg(
        F.min("event_id").alias("event_id"), *(F.max(flag).alias(flag) for flag in ("was_kept", "arrived", "kept"))
    )
    group, hour = (Window.partitionBy(*DEDUP_KEY, *more).orderBy("hour", "ts") for more in ((), ("hour",)))
    last = lambda flag: F.max(F.when(F.col(flag), F.col("ts"))).over(group.rowsBetween(Window.unboundedPreceding, -1))
    entered = decided.withColumn("moved", ~last("was_kept").eqNullSafe(last("kept")))
    whole = hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    revised = entered.withColumn("revised", F.max("arrived").over(whole) | F.first("moved").over(whole))
    return revised.where("revised").select(*HOURLY_SCHEMA.names)


def kept_events_sink(spark: SparkSession, sink_dir: str) -> LatestPerKeySink:
    return LatestPerKeySink(spark, sink_dir, [*DEDUP_KEY, "hour"], HOURLY_SCHEMA)


def start_deduplicate_events(
    spark: SparkSession, events_stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    sink = kept_events_sink(spark, sink_dir)

    def revise(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(is_clean_event()).persist(StorageLevel.DISK_ONLY)
        known = sink.read(arrived.select(*PAIR_KEY).distinct())
        # revised_hours uses these seconds several times; Spark finds them stored and works them out once.
        seconds = group_seconds(known, arrived).persist(StorageLevel.DISK_ONLY)
        try:
            sink(revised_hours(known, arrived), batch_id)
        finally:
            seconds.unpersist()
            arrived.unpersist()

    writer = events_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(revise)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_kept_events(spark: SparkSession, sink_dir: str) -> DataFrame:
    return kept_events_sink(spark, sink_dir).read().where("kept").select(*KEPT_SCHEMA.names)
