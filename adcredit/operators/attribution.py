"""Attribution: credit an event to the impression immediately before it.

Rule. Per (advertiser_id, user_id), timeline rows are ordered by ``ts``; at
equal ``ts`` events come before impressions and events order by type text
(click, purchase, visit). An event is attributed exactly when the row just
before it is an impression. One impression therefore credits at most one
event of any type, consecutive impressions do not queue up, there is no
look-back limit, and an impression in the same second as an event does not
credit it (it stays available to the next event).

Plan. Because impressions sort last within their second and events first,
the row before the first event of a second is the last row of the previous
non-empty second, and it is an impression exactly when that second holds any
impression. Every other event of a second follows another event. So the
timeline is first collapsed to one row per (advertiser, user, second) with
per-type counts (a hash aggregate whose partial step runs before the
shuffle, which absorbs a crawler's burst of same-second impressions), and a
single ``lag`` over that much smaller table decides every credit. No join,
no Python, and the per-pair window holds at most one row per second of the
pair's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import EVENT_TYPES, IMPRESSION, PAIR_KEY

# Column holding the number of timeline events of each type at a second.
TYPE_COUNT = {t: f"n_{t}" for t in EVENT_TYPES}


# Integer codes of the event types in timeline tie order (click, purchase, visit), so
# "first event of the second" is an integer min that hash aggregation can compute.
TYPE_ORDER = {t: i + 1 for i, t in enumerate(sorted(EVENT_TYPES))}


def type_code(col: Column) -> Column:
    code = F.lit(None).cast("int")
    for t, i in TYPE_ORDER.items():
        code = F.when(col == F.lit(t), F.lit(i)).otherwise(code)
    return code


def type_of_code(col: Column) -> Column:
    out = F.lit(None).cast("string")
    for t, i in TYPE_ORDER.items():
        out = F.when(col == F.lit(i), F.lit(t)).otherwise(out)
    return out


_SECOND_COLS = [*[TYPE_COUNT[t] for t in EVENT_TYPES], "first_code", "n_impressions", "min_creative_id"]


def event_second_parts(event_rows: DataFrame) -> DataFrame:
    """Event timeline rows (pair, ts, event_type) as per-second parts, one row per input row."""
    return event_rows.select(
        *PAIR_KEY,
        "ts",
        *[F.when(F.col("event_type") == F.lit(t), 1).otherwise(0).cast("long").alias(TYPE_COUNT[t]) for t in EVENT_TYPES],
        type_code(F.col("event_type")).alias("first_code"),
        F.lit(0).cast("long").alias("n_impressions"),
        F.lit(None).cast("int").alias("min_creative_id"),
    )


def impression_second_parts(impression_rows: DataFrame) -> DataFrame:
    """Impressions collapsed to one part per (pair, ts): how many and the smallest creative.

    A hash aggregate with a map-side partial step, so a crawler's flood of
    same-second impressions shrinks before it is shuffled.
    """
    creative = F.col("creative_id") if "creative_id" in impression_rows.columns else F.lit(None).cast("int")
    return impression_rows.groupBy(*PAIR_KEY, "ts").agg(
        *[F.lit(0).cast("long").alias(TYPE_COUNT[t]) for t in EVENT_TYPES],
        F.lit(None).cast("int").alias("first_code"),
        F.count(F.lit(1)).alias("n_impressions"),
        F.min(creative.cast("int")).alias("min_creative_id"),
    )


def timeline_seconds(event_parts: DataFrame, impression_parts: DataFrame) -> DataFrame:
    """One row per (advertiser_id, user_id, ts) of the timeline, from per-second parts.

    Output columns: the pair, ts, one count per event type, ``n_impressions``,
    ``first_event_type`` (the first event of the second in timeline order) and
    ``min_creative_id`` (smallest creative among the second's impressions).
    When both inputs are hash-partitioned by the pair with the same count, the
    union keeps that partitioning and this aggregate needs no shuffle.
    """
    parts = event_parts.select(*PAIR_KEY, "ts", *_SECOND_COLS).unionByName(
        impression_parts.select(*PAIR_KEY, "ts", *_SECOND_COLS)
    )
    return parts.groupBy(*PAIR_KEY, "ts").agg(
        *[F.sum(TYPE_COUNT[t]).alias(TYPE_COUNT[t]) for t in EVENT_TYPES],
        F.sum("n_impressions").alias("n_impressions"),
        type_of_code(F.min("first_code")).alias("first_event_type"),
        F.min("min_creative_id").alias("min_creative_id"),
    )


def _pair_window() -> Window:
    return Window.partitionBy(*PAIR_KEY).orderBy("ts")


def attribution_seconds(seconds: DataFrame) -> DataFrame:
    """Adds the credit decision to ``timeline_seconds`` output.

    New columns: ``attributed_type`` (type of the event credited at this
    second, or null), ``impression_ts`` (ts of the crediting impression),
    ``credited_creative_id`` (smallest creative at that ts) and
    ``prior_impression`` (some impression lies strictly before this second).
    """
    w = _pair_window()
    prev_imp = F.lag("n_impressions").over(w)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    credited = (prev_imp > 0) & F.col("first_event_type").isNotNull()
    return (
        seconds.withColumn("_credited", F.coalesce(credited, F.lit(False)))
        .withColumn("attributed_type", F.when(F.col("_credited"), F.col("first_event_type")))
        .withColumn("impression_ts", F.when(F.col("_credited"), F.lag("ts").over(w)))
        .withColumn("credited_creative_id", F.when(F.col("_credited"), F.lag("min_creative_id").over(w)))
        .withColumn("prior_impression", F.coalesce(F.max(F.col("n_impressions") > 0).over(before), F.lit(False)))
        .drop("_credited")
    )


def attributed_rows(att_seconds: DataFrame) -> DataFrame:
    """One row per attributed event: the pair, ts, event_type, impression_ts and the crediting creative."""
    return att_seconds.where(F.col("attributed_type").isNotNull()).select(
        "ts",
        *PAIR_KEY,
        F.col("attributed_type").alias("event_type"),
        "impression_ts",
        F.col("credited_creative_id").alias("creative_id"),
    )


def _typed_parts(include_impressions: bool) -> Column:
    parts = [F.struct(F.lit(t).alias("event_type"), F.col(TYPE_COUNT[t]).alias("n")) for t in sorted(EVENT_TYPES)]
    if include_impressions:
        parts.append(F.struct(F.lit(IMPRESSION).alias("event_type"), F.col("n_impressions").alias("n")))
    return F.array(*parts)


def expand_timeline(att_seconds: DataFrame, include_impressions: bool = True) -> DataFrame:
    """Back to one row per timeline row (repeats included) with an ``attributed`` flag.

    Within a second the rows come out in timeline order: events by type, then
    impressions. Only the first copy of the credited type is attributed.
    """
    typed = att_seconds.select("ts", *PAIR_KEY, "attributed_type", F.inline(_typed_parts(include_impressions)))
    rows = typed.where(F.col("n") > 0).select(
        "ts", *PAIR_KEY, "event_type", "attributed_type", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")
    )
    flag = F.coalesce((F.col("event_type") == F.col("attributed_type")) & (F.col("copy") == 1), F.lit(False))
    return rows.select("ts", *PAIR_KEY, "event_type", flag.alias("attributed"))


def attribute_timeline(timeline: DataFrame) -> DataFrame:
    """attribute_events over a timeline DataFrame (ts, advertiser_id, user_id, event_type)."""
    is_imp = F.col("event_type") == F.lit(IMPRESSION)
    secs = timeline_seconds(event_second_parts(timeline.where(~is_imp)), impression_second_parts(timeline.where(is_imp)))
    return expand_timeline(attribution_seconds(secs))
