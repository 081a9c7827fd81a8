"""Audiences of advertisers: who they share, and how long after a first ad users buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import PAIR_KEY
from adcredit.operators.conform import clean_impressions
from adcredit.plans.reports import attributed_seconds
from adcredit.sources.storage import materialize


def advertiser_audience_overlap(impressions: DataFrame) -> DataFrame:
    """Users who saw ads of both advertisers, for each pair of advertisers with such users.

    Users who saw the same advertisers are counted first, so that pairs are
    formed once for each different set of advertisers, not for each user.
    """
    seen = clean_impressions(impressions).select(*PAIR_KEY).distinct()
    sets = seen.groupBy("user_id").agg(F.sort_array(F.collect_list("advertiser_id")).alias("advertisers"))
    sets = sets.groupBy("advertisers").agg(F.count(F.lit(1)).alias("users"))
    firsts = sets.select("users", "advertisers", F.posexplode("advertisers").alias("i", "advertiser_a"))
    others = F.slice("advertisers", F.col("i") + 2, F.size("advertisers"))
    pairs = firsts.select("users", "advertiser_a", F.explode(others).alias("advertiser_b"))
    shared = pairs.groupBy("advertiser_a", "advertiser_b").agg(F.sum("users").alias("shared_users"))
    sizes = seen.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("users"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("advertiser_id").alias(f"advertiser_{side}"), F.col("users").alias(f"users_{side}")), f"advertiser_{side}")
    either = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return shared.select("advertiser_a", "advertiser_b", "users_a", "users_b", "shared_users", (F.col("shared_users") / either).alias("overlap"))


def time_to_conversion_survival(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Share of each advertiser's users who have not bought within so many seconds of its first ad (Kaplan-Meier).

    Users without a purchase after their first ad count until the last second of
    the whole timeline. One row per advertiser and number of seconds after which
    someone bought. Everything behind the pairs works on counts by duration, so
    an advertiser has at most one row per second of the time covered.
    """
    first_ad = F.min(F.when(F.col("n_impressions") > 0, F.col("ts"))).over(Window.partitionBy(*PAIR_KEY))
    seconds = attributed_seconds(events, impressions).withColumn("first_ad", first_ad)
    buys = (F.col("n_purchase") > 0) & (F.col("ts") > F.col("first_ad"))
    pairs = seconds.groupBy(*PAIR_KEY).agg(
        F.min("first_ad").alias("first_ad"), F.min(F.when(buys, F.col("ts"))).alias("bought"), F.max("ts").alias("last_ts")
    )
    # Stored, since the last second of all pairs has to be known before any of them is counted.
    pairs = materialize(pairs.drop("user_id"))
    end = pairs.agg(F.max("last_ts")).scalar()
    followed = pairs.where("first_ad is not null").select(
        "advertiser_id", (F.coalesce("bought", end).cast("long") - F.col("first_ad")).alias("seconds"), "bought"
    )
    durations = followed.groupBy("advertiser_id", "seconds").agg(F.count(F.lit(1)).alias("pairs"), F.count("bought").alias("conversions"))
    by_advertiser = Window.partitionBy("advertiser_id")
    steps = durations.withColumn("at_risk", F.sum("pairs").over(by_advertiser.orderBy(F.desc("seconds")))).where("conversions > 0")
    # A product as a sum of logarithms; where all who are left convert, it is zero.
    log_share = F.sum(F.log1p(-F.col("conversions") / F.col("at_risk"))).over(by_advertiser.orderBy("seconds"))
    share = F.when(F.col("conversions") == F.col("at_risk"), 0.0).otherwise(F.exp(log_share))
    return steps.select("advertiser_id", "seconds", "at_risk", "conversions", share.alias("unconverted_share"))
