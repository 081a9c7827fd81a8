"""Event de-duplication: drop repeats of one user action within a window.

Rule. Within each (advertiser_id, user_id, event_type) group, rows are
ordered by ``ts`` then ``event_id``. The first row is kept; a later row is kept
exactly when its ``ts`` exceeds the ``ts`` of the *last kept* row by more than
``window_seconds`` (a gap of exactly the window is a repeat). The anchor moves
only on kept rows, so times 0, 40, 80, 120, 160 keep 0, 80 and 160.

Plan. Whether a row survives depends on which earlier rows survived, so no
fixed window frame expresses the rule. The work is split so that only the
part that is truly sequential is folded, and so a hot key cannot concentrate
data-volume-sized work in one task:

1. ``event_seconds``: collapse to one row per (group, second), keeping the
   smallest event id. At most one row per second can ever be kept, and the
   others at that second are repeats (gap 0). The aggregate has a map-side
   partial step, so a crawler firing thousands of rows in one second
   is reduced before the shuffle; afterwards a group holds at most one row per
   second of its time span, however much data arrives. The seconds are then
   hash-partitioned by (advertiser, user), the partitioning every later step
   shares.
2. ``_burst_frame``: ``lag`` over the group splits it into bursts wherever the
   gap to the previous second exceeds the window. A burst's first second is
   always kept, and a second within the window of its burst start is always
   dropped, so most rows are decided here without any fold.
3. The remaining "long burst" seconds (more than the window after their burst
   start) are dealt out by (group, burst, UTC day). A running count over a range
   frame gives each second the place of the next one that could be kept after
   it, so a higher-order ``aggregate`` jumps from kept second to kept second
   and never visits the rest. A burst's first day starts with a kept second. A
   later day is entered from an anchor before the day, so its first kept second
   is one of at most window + 1 candidates near the day start; each day records,
   per candidate, the last kept second of its chain (a transfer table), and a
   fold over a burst's small tables gives every day its entry. No array holds
   more than one day of seconds, and the days of one hot key run side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import DEDUP_KEY, DEDUP_WINDOW_SECONDS, EVENT_COLUMNS, PAIR_KEY

# Long bursts are split into chunks of this many seconds (one UTC day).
CHUNK_SECONDS = 86400


def event_seconds(clean_events: DataFrame) -> DataFrame:
    """One row per (advertiser_id, user_id, event_type, ts): the smallest event id and the row count."""
    return clean_events.groupBy(*DEDUP_KEY, "ts").agg(
        F.min("event_id").alias("event_id"), F.count(F.lit(1)).alias("rows")
    )


def pair_partitions(df: DataFrame) -> int:
    """Partition count for the shared (advertiser, user) partitioning: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def by_pair(df: DataFrame) -> DataFrame:
    """Hash-partition by (advertiser_id, user_id) with an explicit count.

    Every later per-group window, per-burst fold, per-second union and
    per-pair rollup is keyed by a superset of the pair, so they all reuse this
    one partitioning instead of shuffling again; the explicit count lets a
    union of two such inputs keep it.
    """
    return df.repartition(pair_partitions(df), *PAIR_KEY)


def _group_window() -> Window:
    return Window.partitionBy(*DEDUP_KEY).orderBy("ts")


def _burst_frame(seconds: DataFrame, window_seconds: int) -> DataFrame:
    """Adds prev_ts, is_start (first second of a burst) and burst_ts (its burst's first second)."""
    w = _group_window()
    prev_ts = F.lag("ts").over(w)
    framed = seconds.withColumn("prev_ts", prev_ts).withColumn(
        "is_start",
        F.col("prev_ts").isNull()
        | ((F.col("ts").cast("long") - F.col("prev_ts").cast("long")) > F.lit(window_seconds)),
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return framed.withColumn("burst_ts", F.max(F.when(F.col("is_start"), F.col("ts"))).over(running))


def _kept_places(xs: Column, first: Column, most: int) -> Column:
    """Places of the kept rows of ``xs`` (sorted structs with the place of the next row that can be kept), from ``first`` on."""
    start = F.struct(first.cast("int").alias("next"), F.array().cast("array<int>").alias("kept"))
    jump = lambda s: F.struct(F.element_at(xs, s["next"])["following"].alias("next"), F.array_append(s["kept"], s["next"]).alias("kept"))
    steps = F.sequence(F.lit(1), F.least(F.size(xs), F.lit(most)))
    return F.aggregate(steps, start, lambda s, _: F.when(s["next"] <= F.size(xs), jump(s)).otherwise(s))["kept"]


def _last_kept(xs: Column, first: Column, most: int) -> Column:
    """ts of the last row kept when ``first`` is the place of the first one."""
    start = F.struct(first.cast("int").alias("next"), F.lit(0).cast("int").alias("last"))
    jump = lambda s: F.struct(F.element_at(xs, s["next"])["following"].alias("next"), s["next"].alias("last"))
    steps = F.sequence(F.lit(1), F.least(F.size(xs), F.lit(most)))
    return F.element_at(xs, F.aggregate(steps, start, lambda s, _: F.when(s["next"] <= F.size(xs), jump(s)).otherwise(s))["last"])["ts"].cast("long")


def _transfer_table(xs: Column, chunk_start: Column, first_chunk: Column, window_seconds: int, most: int) -> Column:
    """Candidate entry rows of a chunk with the last kept ts of the chain each one starts.

    The anchor entering a later chunk is the last kept ts of earlier chunks, so
    it lies before the chunk start; the first row kept in the chunk is then the
    first row or a row right after one within the window of the chunk start:
    at most window_seconds + 1 candidates. The burst's first chunk is entered
    from the burst start, so only its first row qualifies.
    """
    early = F.size(F.filter(F.slice(xs, 1, window_seconds), lambda x: x["ts"].cast("long") < chunk_start + F.lit(window_seconds)))
    last = F.when(first_chunk, 1).otherwise(F.least(early + 1, F.size(xs)))
    entry = lambda place: F.struct(
        F.element_at(xs, place)["ts"].cast("long").alias("cand_ts"), _last_kept(xs, place, most).alias("exit_ts")
    )
    return F.transform(F.sequence(F.lit(1), last), entry)


def _entry_anchors(chunks: Column, burst_ts: Column, window_seconds: int) -> Column:
    """Per chunk (in order) the anchor entering it: a fold over the chunks' small transfer tables."""
    empty = F.array().cast("array<struct<chunk:bigint,anchor:bigint>>")

    def step(acc: Column, c: Column) -> Column:
        entry = F.try_element_at(
            F.filter(c["table"], lambda t: t["cand_ts"] > acc["a"] + F.lit(window_seconds)), F.lit(1)
        )
        visited = F.array_append(acc["out"], F.struct(c["chunk"].alias("chunk"), acc["a"].alias("anchor")))
        return F.struct(F.coalesce(entry["exit_ts"], acc["a"]).alias("a"), visited.alias("out"))

    init = F.struct(burst_ts.cast("long").alias("a"), empty.alias("out"))
    return F.aggregate(chunks, init, step)["out"]


def kept_event_seconds(
    seconds: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """The kept (group, second) rows of ``event_seconds`` output: key columns, ts (and event_id if present).

    Long bursts are cut into chunks of ``chunk_seconds`` (a UTC day by default)
    and dealt out to tasks by chunk, so a hot key's days are folded side by side.
    Chunks that depend on the one before compute a transfer table (candidate
    entry -> exit anchor); a fold over the burst's small tables gives each of them
    its entry. The output is hash-partitioned by (advertiser_id, user_id).
    """
    carried = [c for c in ("ts", "event_id") if c in seconds.columns]
    framed = _burst_frame(by_pair(seconds), window_seconds)
    starts = framed.where(F.col("is_start")).select(*DEDUP_KEY, *carried)
    ts, burst_ts = F.col("ts").cast("long"), F.col("burst_ts").cast("long")
    part = [*DEDUP_KEY, "burst_ts", "chunk"]
    long = framed.where(ts - burst_ts > F.lit(window_seconds)).withColumn("chunk", F.floor(ts / F.lit(chunk_seconds)).cast("long"))
    in_reach = Window.partitionBy(*part).orderBy(ts).rangeBetween(Window.unboundedPreceding, window_seconds)
    dealt = long.select(*part, *carried).repartition(pair_partitions(seconds), *part)
    chunks = (
        dealt.withColumn("following", F.count(F.lit(1)).over(in_reach).cast("int") + 1)
        .groupBy(*part)
        .agg(F.sort_array(F.collect_list(F.struct(*carried, "following"))).alias("xs"))
        .withColumn("first_chunk", F.col("chunk") == F.floor(burst_ts / F.lit(chunk_seconds)).cast("long"))
    )
    # Kept rows are more than a window apart, which bounds how many a chunk can have.
    most = chunk_seconds // (window_seconds + 1) + 1
    # A first chunk hands on an anchor only if its burst can go on: its last second lies within the window of the next chunk.
    last_ts = F.element_at("xs", -1).getField("ts").cast("long")
    goes_on = last_ts + F.lit(window_seconds) >= (F.col("chunk") + 1) * F.lit(chunk_seconds)
    table = _transfer_table(F.col("xs"), F.col("chunk") * F.lit(chunk_seconds), F.col("first_chunk"), window_seconds, most)
    tables = chunks.where(~F.col("first_chunk") | goes_on).select(*DEDUP_KEY, "burst_ts", F.struct("chunk", table.alias("table")).alias("t"))
    anchors = (
        tables.groupBy(*DEDUP_KEY, "burst_ts")
        .agg(F.sort_array(F.collect_list("t")).alias("ts_tables"))
        .select(*DEDUP_KEY, "burst_ts", F.inline(_entry_anchors(F.col("ts_tables"), F.col("burst_ts"), window_seconds)))
    )
    # A burst's first chunk starts with a kept row: the first one out of reach of the burst start.
    passed = F.filter(F.slice("xs", 1, window_seconds), lambda x: x["ts"].cast("long") <= F.col("anchor") + F.lit(window_seconds))
    entry = F.when(F.col("first_chunk"), 1).otherwise(F.size(passed) + 1)
    places = _kept_places(F.col("xs"), entry, most)
    kept = chunks.join(anchors, on=part, how="left").select(*DEDUP_KEY, F.inline(F.transform(places, lambda i: F.element_at("xs", i))))
    # Few rows are left here. Back on the pair partitioning, they keep the union and everything after it free of shuffles.
    return starts.unionByName(by_pair(kept.select(*DEDUP_KEY, *carried)))


def deduplicate_events(
    clean_events: DataFrame,
    window_seconds: int = DEDUP_WINDOW_SECONDS,
    keep_event_id: bool = True,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Kept events of clean events, five columns unchanged, one row per kept event.

    With ``keep_event_id=False`` the event id is neither aggregated nor carried
    (timelines drop it), and the result has four columns.
    """
    if keep_event_id:
        kept = kept_event_seconds(event_seconds(clean_events), window_seconds, chunk_seconds)
        return kept.select(*EVENT_COLUMNS)
    seconds = clean_events.groupBy(*DEDUP_KEY, "ts").agg(F.count(F.lit(1)).alias("rows"))
    return kept_event_seconds(seconds, window_seconds, chunk_seconds).select("ts", *DEDUP_KEY)


def seconds_with_kept(seconds: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Every (group, second) of ``event_seconds`` with a ``kept`` flag."""
    kept = kept_event_seconds(seconds, window_seconds).select(*DEDUP_KEY, "ts", F.lit(True).alias("kept"))
    return seconds.join(kept, on=[*DEDUP_KEY, "ts"], how="left").withColumn(
        "kept", F.coalesce(F.col("kept"), F.lit(False))
    )


def _row_multiset(clean_events: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity (exact repeats collapse before any shuffle-heavy step)."""
    return clean_events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def flag_event_bursts(clean_events: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Every clean event with ``in_window`` (within the window of the previous row) and ``burst`` number.

    Per-group ordering work runs on one row per second; rows sharing a second
    are joined back on (group, second), so a hot group is spread over seconds.
    The first row of a second (smallest event id) carries the cross-second gap
    test; every other row at that second is 0 s after its predecessor.
    """
    w = _group_window()
    secs = (
        event_seconds(clean_events)
        .withColumn("prev_ts", F.lag("ts").over(w))
        .withColumn(
            "first_in_window",
            F.col("prev_ts").isNotNull()
            & ((F.col("ts").cast("long") - F.col("prev_ts").cast("long")) <= F.lit(window_seconds)),
        )
        .withColumn(
            "burst",
            F.sum(F.when(F.col("first_in_window"), 0).otherwise(1)).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ).cast("int"),
        )
        .select(*DEDUP_KEY, "ts", F.col("event_id").alias("first_id"), "first_in_window", "burst")
    )
    rows = _row_multiset(clean_events).join(secs, on=[*DEDUP_KEY, "ts"])
    copies = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    is_first = (F.col("event_id") == F.col("first_id")) & (F.col("copy") == 1)
    return copies.select(
        *EVENT_COLUMNS,
        F.when(is_first, F.col("first_in_window")).otherwise(F.lit(True)).alias("in_window"),
        "burst",
    )


def removed_duplicate_events(clean_events: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Every clean event not kept, with the ts and event_id of the kept event that suppressed it."""
    running = _group_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_kept = F.when(F.col("kept"), F.struct(F.col("ts").alias("t"), F.col("event_id").alias("e")))
    anchored = seconds_with_kept(event_seconds(clean_events), window_seconds).withColumn(
        "anchor", F.last(last_kept, ignorenulls=True).over(running)
    )
    info = anchored.select(
        *DEDUP_KEY,
        "ts",
        F.col("event_id").alias("first_id"),
        "kept",
        F.col("anchor.t").alias("anchor_ts"),
        F.col("anchor.e").alias("anchor_event_id"),
    )
    rows = _row_multiset(clean_events).join(info, on=[*DEDUP_KEY, "ts"])
    kept_copy = F.when(F.col("kept") & (F.col("event_id") == F.col("first_id")), 1).otherwise(0)
    removed = rows.withColumn("removed", (F.col("copies") - kept_copy).cast("int")).where(F.col("removed") > 0)
    return removed.select(
        *EVENT_COLUMNS,
        "anchor_ts",
        "anchor_event_id",
        F.explode(F.array_repeat(F.lit(1), F.col("removed"))).alias("_copy"),
    ).drop("_copy")


def dedup_counts_by_type(clean_events: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS) -> DataFrame:
    """Per (advertiser_id, event_type): clean rows in, kept, and removed as repeats."""
    incoming = clean_events.groupBy("advertiser_id", "event_type").agg(F.count(F.lit(1)).alias("clean_events"))
    kept = (
        deduplicate_events(clean_events, window_seconds)
        .groupBy("advertiser_id", "event_type")
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    return (
        incoming.join(kept, on=["advertiser_id", "event_type"], how="left")
        .select(
            "advertiser_id",
            "event_type",
            "clean_events",
            F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
        )
        .withColumn("removed", F.col("clean_events") - F.col("kept"))
    )


SWEEP_WINDOWS: tuple[int, ...] = (0, 30, 60, 120, 300)


def dedup_window_sweep(clean_events: DataFrame, windows=SWEEP_WINDOWS) -> DataFrame:
    """Kept rows over all groups for each candidate window length (seconds are collapsed once)."""
    seconds = event_seconds(clean_events)
    parts = [
        kept_event_seconds(seconds, w).agg(F.count(F.lit(1)).alias("kept")).select(
            F.lit(w).cast("int").alias("window_seconds"), "kept"
        )
        for w in windows
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
