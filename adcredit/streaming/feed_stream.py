"""Continuous ingestion of landed feed lines into typed tables and a quarantine.

Parsing is stateless, so each micro-batch is parsed once and written, through
the exactly-once commit log, as one folder holding four parts: the typed
``events`` and ``impressions`` rows and the ``rejected`` lines (each
partitioned by landing date), plus the batch's per (feed, landing_date) line
counts. A replayed batch is skipped once committed, and a batch that failed
half way is simply written again into a fresh folder, so every line lands
exactly once however often the stream stops and restarts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adcredit.sources.feed import (
    BLANK,
    EVENTS_FEED,
    FEED_COLUMNS,
    IMPRESSIONS_FEED,
    VALID,
    feed_landing_counts,
    landing_date,
    parse_all_feeds,
)
from adcredit.sources import storage
from adcredit.streaming.commit_log import AppendSink

PARTS = ("events", "impressions", "rejected", "counts")


def _write_batch(batch: DataFrame, folder: str) -> None:
    parsed = parse_all_feeds(batch).withColumn("landing_date", landing_date(F.col("file_name")))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for feed in (EVENTS_FEED, IMPRESSIONS_FEED):
            rows = parsed.where((F.col("feed") == F.lit(feed)) & (F.col("status") == F.lit(VALID)))
            rows.select(*FEED_COLUMNS[feed], "landing_date").write.partitionBy("landing_date").parquet(
                f"{folder}/{feed}"
            )
        parsed.where(~F.col("status").isin(BLANK, VALID)).select(
            "line_id", "feed", "file_name", "line_no", F.col("status").alias("reason"), "landing_date"
        ).write.partitionBy("landing_date").parquet(f"{folder}/rejected")
        feed_landing_counts(parsed).write.parquet(f"{folder}/counts")
    finally:
        parsed.unpersist()


def start_feed_ingest(
    spark: SparkSession, lines_stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        lines_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(AppendSink(spark, sink_dir, write=_write_batch))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_part(spark: SparkSession, sink_dir: str, part: str) -> DataFrame | None:
    """One part (events, impressions, rejected or counts) over all committed batches.

    Each batch folder is its own (partitioned) table root, so each is read on
    its own and the results are unioned; a batch that had no rows for the part
    wrote no data files and is skipped.
    """
    frames = []
    for _, folder in AppendSink(spark, sink_dir).log.committed():
        path = f"{folder}/{part}"
        if any(not n.startswith(("_", ".")) for n in storage.list_names(spark, path)):
            frames.append(spark.read.parquet(path))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def ingest_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per (feed, landing_date) counts over everything committed so far."""
    counts = ingested_part(spark, sink_dir, "counts")
    return counts.groupBy("feed", "landing_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("lines", "loaded", "rejected", "blank")]
    )
