"""Too many ads: users who cannot be human, and what a daily limit of ads per user would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import PAIR_KEY
from adcredit.operators.conform import clean_impressions
from adcredit.plans.reports import attributed_seconds, attribution_reports

DAY_SECONDS = 86_400
DAILY_CAPS = (1, 2, 3, 5, 10)
#: A list of at most so many users is sent to every task, so that the tables need not be shuffled to be joined with it.
BROADCAST_USERS = 1_000_000


def _listed(users: DataFrame) -> DataFrame:
    """The user_id of each of ``users``, to be broadcast if they are few."""
    ids = users.select("user_id")
    return F.broadcast(ids) if ids.count() <= BROADCAST_USERS else ids


def automated_users(impressions: DataFrame, span_seconds: int = DAY_SECONDS, max_impressions: int = 100) -> DataFrame:
    """Users served more than ``max_impressions`` ads within some ``span_seconds``: user_id and peak_impressions.

    Each ad enters the span in its own second and leaves it ``span_seconds``
    later, so one running sum per user gives the ads in every span.
    """
    seconds = clean_impressions(impressions).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    at = F.col("ts").cast("long")
    changes = F.array(F.struct(at.alias("at"), F.col("n")), F.struct((at + span_seconds).alias("at"), (-F.col("n")).alias("n")))
    in_span = F.sum("n").over(Window.partitionBy("user_id").orderBy("at"))
    spans = seconds.select("user_id", F.inline(changes)).select("user_id", in_span.alias("in_span"))
    return spans.groupBy("user_id").agg(F.max("in_span").alias("peak_impressions")).where(F.col("peak_impressions") > max_impressions)


def automated_traffic_report(events: DataFrame, impressions: DataFrame, automated: DataFrame) -> DataFrame:
    """What each user of ``automated`` (see automated_users) was served and has earned advertisers in attributed events."""
    listed = _listed(automated)
    theirs = (rows.join(listed, "user_id", "left_semi") for rows in (events, impressions))
    pairs = attributed_seconds(*theirs).groupBy(*PAIR_KEY).agg(F.sum("n_impressions").alias("n"), F.count("attributed_type").alias("attributed"))
    users = pairs.groupBy("user_id").agg(
        F.sum("n").alias("impressions"), F.count_if(F.col("n") > 0).alias("advertisers"), F.sum("attributed").alias("attributed_events")
    )
    return automated.join(users, "user_id").select("user_id", "peak_impressions", "impressions", "advertisers", "attributed_events")


def reports_without(events: DataFrame, impressions: DataFrame, users: DataFrame) -> DataFrame:
    """Both attribution reports, stacked, over the rows of everyone but ``users`` (user_id)."""
    listed = _listed(users)
    return attribution_reports(*(rows.join(listed, "user_id", "left_anti") for rows in (events, impressions)))


def frequency_cap_simulation(events: DataFrame, impressions: DataFrame, daily_caps: tuple[int, ...] = DAILY_CAPS) -> DataFrame:
    """Ads saved and attributed events lost if users saw at most so many ads of an advertiser per UTC day.

    One pass serves all limits. An event that is the first of its second is
    attributed if the last ad still shown before it is no older than the last
    event before it. The ads seen earlier on a day are those seen by the second
    less those seen by the start of the day, so that one order of a user's
    seconds, the one they are attributed in, serves everything.
    """
    pair = Window.partitionBy(*PAIR_KEY).orderBy("ts")
    earlier = pair.rowsBetween(Window.unboundedPreceding, -1)
    last = lambda condition: F.max(F.when(condition, F.col("ts"))).over(earlier)
    n, has_event, day = F.col("n_impressions"), F.col("first_event_type").isNotNull(), F.floor(F.col("ts") / DAY_SECONDS)
    seconds = attributed_seconds(events, impressions).withColumns(
        {"before": F.coalesce(F.sum("n_impressions").over(earlier), F.lit(0)), "new_day": ~day.eqNullSafe(F.lag(day).over(pair))}
    )
    seconds = seconds.withColumn("seen", F.col("before") - F.max(F.when(F.col("new_day"), F.col("before"))).over(pair))
    seconds = seconds.withColumns({"last_event": last(has_event)} | {f"last_ad_{cap}": last((n > 0) & (F.col("seen") < cap)) for cap in daily_caps})
    sums = [F.sum(n).alias("impressions"), F.count("attributed_type").alias("attributed_events")]
    for cap in daily_caps:
        shown, last_ad = F.greatest(F.least(cap - F.col("seen"), n), F.lit(0)), F.col(f"last_ad_{cap}")
        credited = has_event & (last_ad >= F.coalesce("last_event", last_ad))
        sums += [F.sum(n - shown).alias(f"saved_{cap}"), F.count_if(credited).alias(f"attributed_{cap}")]
    advertisers = seconds.groupBy("advertiser_id").agg(*sums).where("impressions > 0")
    rows = (
        F.struct(
            F.lit(cap).alias("daily_cap"),
            F.col("impressions"),
            F.col(f"saved_{cap}").alias("impressions_saved"),
            F.col("attributed_events"),
            (F.col("attributed_events") - F.col(f"attributed_{cap}")).alias("events_lost"),
        )
        for cap in daily_caps
    )
    return advertisers.select("advertiser_id", F.inline(F.array(*rows)))
