"""Reports that relate ads shown to what users did next: by hour of day, by number of ads seen, as a funnel, and from a given timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import EVENT_TYPES, IMPRESSION, PAIR_KEY
from adcredit.plans.reports import attributed_seconds, report_cells, reports_from_seconds
from adcredit.sources.feed import EVENTS_FEED, FEED_COLUMNS, IMPRESSIONS_FEED, VALID, landing_hour_start, parse_feed_lines, valid_feed_rows

FUNNEL = (IMPRESSION, "click", "visit", "purchase")
DAY_SECONDS = 86_400


def reports_from_timeline(timeline: DataFrame) -> DataFrame:
    """Both attribution reports of a timeline (ts, advertiser_id, user_id, event_type), used as it is.

    Nothing is de-duplicated, and every row typed ``impression`` is an
    impression. Fails if an event of an unknown type directly follows one.
    """
    is_event = F.col("event_type") != IMPRESSION
    seconds = timeline.groupBy(*PAIR_KEY, "ts").agg(
        F.min(F.when(is_event, F.col("event_type"))).alias("first_type"), F.count_if(~is_event).alias("n_impressions")
    )
    after_impression = F.lag("n_impressions").over(Window.partitionBy(*PAIR_KEY).orderBy("ts")) > 0
    credited = F.when(F.col("first_type").isin(*EVENT_TYPES), F.col("first_type")).when(
        F.col("first_type").isNotNull(), F.raise_error(F.concat(F.lit("cannot credit an event of type "), "first_type")).cast("string")
    )
    return reports_from_seconds(seconds.withColumn("attributed_type", F.when(after_impression, credited)))


def attribution_by_hour_of_day(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Attributed events, impressions served and impressions credited per advertiser and UTC hour; 24 rows each."""
    hour = lambda ts: F.pmod(F.floor(F.col(ts) / 3600), F.lit(24)).cast("int")
    credited = F.col("attributed_type").isNotNull()
    parts = F.array(
        F.struct(hour("ts").alias("hour"), credited.cast("long").alias("e"), F.col("n_impressions").alias("i"), F.lit(0).cast("long").alias("c")),
        F.struct(hour("impression_ts").alias("hour"), F.lit(0).cast("long").alias("e"), F.lit(0).cast("long").alias("i"), credited.cast("long").alias("c")),
    )
    hours = attributed_seconds(events, impressions).select("advertiser_id", F.inline(parts)).where("hour is not null")
    hours = hours.groupBy("advertiser_id", "hour").agg(F.sum("e").alias("e"), F.sum("i").alias("i"), F.sum("c").alias("c"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", F.struct("e", "i", "c"))))  # 24 entries at most
    filled = hours.groupBy("advertiser_id").agg(by_hour.alias("found"))
    filled = filled.select("advertiser_id", "found", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    cell = F.try_element_at("found", F.col("hour_of_day"))
    count = lambda name: F.coalesce(cell[name], F.lit(0)).cast("long")
    return filled.select(
        "advertiser_id",
        "hour_of_day",
        count("e").alias("attributed_events"),
        count("i").alias("impressions"),
        count("c").alias("credited_impressions"),
    )


def attribution_by_exposure_number(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per advertiser and k: users who saw at least k of its ads, and events earned by a user's k-th ad.

    A pair adds one row at its total and one per attributed event. The gaps
    between these numbers are filled in afterwards, from a histogram.
    """
    pair = Window.partitionBy(*PAIR_KEY).orderBy("ts")
    seconds = attributed_seconds(events, impressions).withColumns(
        {"seen": F.sum("n_impressions").over(pair), "is_last": F.lead("ts").over(pair).isNull()}
    )
    marks = F.array(
        F.struct((F.col("seen") - F.col("n_impressions")).alias("k"), F.col("attributed_type").isNotNull().cast("long").alias("events"), F.lit(0).cast("long").alias("ends")),
        F.struct(F.col("seen").alias("k"), F.lit(0).cast("long").alias("events"), F.col("is_last").cast("long").alias("ends")),
    )
    marked = seconds.select("advertiser_id", F.inline(marks)).where("k > 0 and events + ends > 0")
    counts = marked.groupBy("advertiser_id", "k").agg(F.sum("events").alias("events"), F.sum("ends").alias("ends"))
    by_k = Window.partitionBy("advertiser_id").orderBy("k")
    at_least = F.sum("ends").over(Window.partitionBy("advertiser_id").orderBy(F.desc("k")))
    before = F.coalesce(F.lag("k").over(by_k), F.lit(0))
    steps = counts.withColumns({"users": at_least, "before": before})
    rows = steps.select("advertiser_id", "k", "events", "users", F.explode(F.sequence(F.col("before") + 1, F.col("k"))).alias("exposure_number"))
    attributed = F.when(F.col("exposure_number") == F.col("k"), F.col("events")).otherwise(0)
    return rows.select(
        "advertiser_id", "exposure_number", "users", attributed.alias("attributed_events"), (attributed / F.col("users")).alias("rate")
    )


def conversion_funnel(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per advertiser and stage: users with an ad, then a click, then a visit, then a purchase, each strictly later."""
    reached = attributed_seconds(events, impressions)
    pair = Window.partitionBy(*PAIR_KEY)
    earlier = None
    for stage in FUNNEL:
        happens = F.col("n_impressions" if stage == IMPRESSION else f"n_{stage}") > 0
        if earlier:
            happens = happens & (F.col("ts") > F.col(earlier))
        reached = reached.withColumn(f"at_{stage}", F.min(F.when(happens, F.col("ts"))).over(pair))
        earlier = f"at_{stage}"
    users = reached.groupBy(*PAIR_KEY).agg(*(F.max(f"at_{stage}").isNotNull().cast("long").alias(stage) for stage in FUNNEL))
    counts = users.groupBy("advertiser_id").agg(*(F.sum(stage).alias(stage) for stage in FUNNEL))
    return counts.select("advertiser_id", F.inline(F.array(*(F.struct(F.lit(s).alias("stage"), F.col(s).alias("users")) for s in FUNNEL))))


def late_event_impact(feed_lines: DataFrame) -> DataFrame:
    """How both reports change when events that landed over a day late are counted; one row per report and type."""
    parsed = parse_feed_lines(feed_lines.where(F.col("feed") == EVENTS_FEED), EVENTS_FEED).where(F.col("status") == VALID)
    late = F.coalesce(landing_hour_start(F.col("file_name")) - F.col("ts") > DAY_SECONDS, F.lit(False))
    impressions = valid_feed_rows(feed_lines, IMPRESSIONS_FEED)
    everything = report_cells(parsed.select(*FEED_COLUMNS[EVENTS_FEED]), impressions)
    in_time = report_cells(parsed.where(~late).select(*FEED_COLUMNS[EVENTS_FEED]), impressions)
    in_time = in_time.withColumnsRenamed({"events": "events_before", "users": "users_before"})
    cells = everything.join(in_time, ["advertiser_id", "event_type"], "left")
    pairs = F.array(
        *(
            F.struct(F.lit(f"count_of_{n}").alias("report"), F.col(n).alias("now"), F.coalesce(f"{n}_before", F.lit(0)).alias("before"))
            for n in ("events", "users")
        )
    )
    compared = cells.select("event_type", F.inline(pairs))
    names = F.array(*(F.struct(F.lit(t).alias("event_type"), F.lit(f"count_of_{n}").alias("report")) for t in EVENT_TYPES for n in ("events", "users")))
    always = feed_lines.sparkSession.range(1).select(F.inline(names)).selectExpr("event_type", "report", "cast(null as bigint) now", "cast(null as bigint) before")
    return (
        compared.unionByName(always)
        .groupBy("report", "event_type")
        .agg(
            F.count("now").alias("cells"),
            F.count_if(F.col("now") != F.col("before")).alias("changed"),
            F.count_if(F.col("now") > F.col("before")).alias("raised"),
            F.count_if(F.col("now") < F.col("before")).alias("lowered"),
            F.coalesce(F.sum(F.col("now") - F.col("before")), F.lit(0)).cast("long").alias("net_change"),
        )
    )
