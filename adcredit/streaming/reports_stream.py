"""Both attribution reports kept current while feed lines stream in.

Attribution has no look-back limit and a late row can change keep and credit
decisions of its (advertiser, user) pair, so per-pair state is required. The
state of a pair is small: the distinct seconds of its events per type and of
its impressions (one entry per second, bounded by the time span). When a
batch touches a pair, ``applyInPandasWithState`` recomputes that pair's
de-duplication and credits from its state and emits the pair's old and new
per-type counts. The sink then folds those *deltas* into a per-advertiser
cell table (events and users per type, plus how many pairs the advertiser
has), so a micro-batch costs work proportional to the pairs it touched, not
to all pairs. The cell table is published with the exactly-once commit log,
and the reports are read from it: every advertiser with a pair has its three
count_of_events rows, and count_of_users rows exist where users > 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from adcredit.functions.columns import DEDUP_WINDOW_SECONDS, EVENT_TYPES, PAIR_KEY
from adcredit.operators.reports import stacked_reports
from adcredit.sources.feed import EVENTS_FEED, IMPRESSIONS_FEED, valid_feed_rows
from adcredit.streaming import ship_python_by_value
from adcredit.streaming.commit_log import CommitLog
from adcredit.streaming.dedup_stream import kept_positions

# Per-pair delta emitted on every change: old and new attributed counts per type.
DELTA_SCHEMA = StructType(
    [
        StructField("advertiser_id", IntegerType()),
        StructField("user_id", StringType()),
        StructField("new_pair", IntegerType()),
        *[StructField(f"old_{t}", LongType()) for t in EVENT_TYPES],
        *[StructField(f"new_{t}", LongType()) for t in EVENT_TYPES],
    ]
)
STATE_SCHEMA = ", ".join(
    [*[f"{t}_ts array<int>" for t in EVENT_TYPES], "imp_ts array<int>", "counts array<bigint>"]
)
CELL_SCHEMA = StructType(
    [
        StructField("advertiser_id", IntegerType()),
        StructField("pairs", LongType()),
        *[StructField(f"e_{t}", LongType()) for t in EVENT_TYPES],
        *[StructField(f"u_{t}", LongType()) for t in EVENT_TYPES],
    ]
)
IMPRESSION_KIND = "impression"


def credited_seconds(
    kept: dict[str, np.ndarray], impression_seconds: np.ndarray, after_impression: bool = False
) -> dict[str, np.ndarray]:
    """The seconds at which one pair's kept events are credited, per type.

    ``after_impression`` says whether the last second before all of these held an impression.
    """
    secs = np.unique(np.concatenate([*kept.values(), impression_seconds]))
    has_imp = np.zeros(len(secs), dtype=bool)
    has_imp[np.searchsorted(secs, impression_seconds)] = True
    creditable = np.concatenate([[after_impression], has_imp[:-1]])
    credited = {}
    for t in sorted(EVENT_TYPES):  # tie order within a second: click, purchase, visit
        places = np.searchsorted(secs, kept[t])
        credited[t] = kept[t][creditable[places]]
        creditable[places] = False
    return credited


def pair_attribution_counts(
    event_seconds: dict[str, np.ndarray], impression_seconds: np.ndarray, window_seconds: int
) -> dict[str, int]:
    """Attributed events per type of one pair, from its distinct event seconds per type and impression seconds."""
    kept = {t: s[kept_positions(s, window_seconds)] for t, s in event_seconds.items()}
    return {t: len(s) for t, s in credited_seconds(kept, impression_seconds).items()}


def _pair_fn(window_seconds: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        chunks = list(batches)
        kinds, ts = (np.concatenate([chunk[name].to_numpy() for chunk in chunks]) for name in ("kind", "ts"))
        is_new = not state.exists
        *known, old = ([], [], [], [], [0] * len(EVENT_TYPES)) if is_new else state.get
        seconds = [np.asarray(s, dtype=np.int64) for s in known]
        for i, kind in enumerate((*EVENT_TYPES, IMPRESSION_KIND)):
            if len(add := ts[kinds == kind]):
                seconds[i] = np.union1d(seconds[i], add)
        if [len(s) for s in seconds] == [len(s) for s in known]:
            return  # only repeats of known seconds
        *events, impressions = seconds
        counts = pair_attribution_counts(dict(zip(EVENT_TYPES, events)), impressions, window_seconds)
        new = [counts[t] for t in EVENT_TYPES]
        state.update((*(s.tolist() for s in seconds), new))
        if is_new or new != list(old):
            yield pd.DataFrame(np.array([(*key, int(is_new), *old, *new)], dtype=object), columns=DELTA_SCHEMA.names)

    return fn


def timeline_rows_from_feed(lines_stream: DataFrame) -> DataFrame:
    """Valid feed rows as (advertiser_id, user_id, kind, ts); kind is the event type or ``impression``."""
    events = valid_feed_rows(lines_stream, EVENTS_FEED).select(
        *PAIR_KEY, F.col("event_type").alias("kind"), "ts"
    )
    impressions = valid_feed_rows(lines_stream, IMPRESSIONS_FEED).select(
        *PAIR_KEY, F.lit(IMPRESSION_KIND).alias("kind"), "ts"
    )
    return events.unionByName(impressions)


def pair_deltas_stream(lines_stream: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    ship_python_by_value()
    return timeline_rows_from_feed(lines_stream).groupBy(*PAIR_KEY).applyInPandasWithState(
        _pair_fn(window_seconds), DELTA_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


class ReportCellsSink:
    """foreachBatch sink folding per-pair deltas into the per-advertiser cell table, exactly once."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.log = CommitLog(spark, table_dir)

    def current(self) -> DataFrame:
        spark = self.log.spark
        committed = self.log.committed()
        if not committed:
            return spark.createDataFrame([], CELL_SCHEMA)
        return spark.read.schema(CELL_SCHEMA).parquet(committed[-1][1])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        changes = batch.select(
            "advertiser_id",
            F.col("new_pair").cast("long").alias("pairs"),
            *[(F.col(f"new_{t}") - F.col(f"old_{t}")).alias(f"e_{t}") for t in EVENT_TYPES],
            *[((F.col(f"new_{t}") > 0).cast("long") - (F.col(f"old_{t}") > 0).cast("long")).alias(f"u_{t}") for t in EVENT_TYPES],
        )
        key, *counts = CELL_SCHEMA.names
        merged = self.current().unionByName(changes).groupBy(key).agg(*[F.sum(name).alias(name) for name in counts])
        folder = self.log.new_folder(batch_id)
        merged.write.mode("errorifexists").parquet(folder)
        self.log.commit(batch_id, folder)

    def reports(self) -> DataFrame:
        cells = self.current().where(F.col("pairs") > 0)
        long_form = cells.select(
            "advertiser_id",
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(t).alias("event_type"),
                            F.col(f"e_{t}").alias("events"),
                            F.col(f"u_{t}").alias("users"),
                        )
                        for t in EVENT_TYPES
                    ]
                )
            ),
        )
        return stacked_reports(long_form)


def start_attribution_reports(
    spark: SparkSession, lines_stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        pair_deltas_stream(lines_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(ReportCellsSink(spark, sink_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_reports(spark: SparkSession, sink_dir: str) -> DataFrame:
    return ReportCellsSink(spark, sink_dir).reports()
