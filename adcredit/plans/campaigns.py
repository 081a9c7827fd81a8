"""Campaign reports: which campaign each ad was booked for when it was served, and what it earned.

Bookings of one creative may overlap. They are first turned into periods that
don't: at any time the booking that started last holds, and of those that
started together the largest campaign id. Each impression then falls in one
period of its creative at most, so the join adds no rows, and Spark broadcasts
the periods as long as they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import EVENT_TYPES
from adcredit.operators.attribution import attributed_rows
from adcredit.operators.conform import clean_impressions
from adcredit.plans.reports import attributed_seconds

PLURALS = {"click": "clicks", "visit": "visits", "purchase": "purchases"}


def campaign_periods(bookings: DataFrame) -> DataFrame:
    """All time, split for each creative of ``bookings`` where its campaign changes.

    Returns creative_id, from_ts (null: since ever), to_ts (the first second
    after the period; null: no end) and campaign_id (null: not booked). Repeated
    bookings and those that end as they start change nothing.
    """
    edges = F.array(F.lit(None).cast("int"), F.col("from_ts"), F.col("to_ts"))
    edges = bookings.select("creative_id", F.posexplode(edges).alias("i", "at")).where("i = 0 or at is not null").select("creative_id", "at").distinct()
    booked = bookings.where("to_ts is null or from_ts < to_ts").select(
        F.col("creative_id").alias("creative"), F.struct("from_ts", "campaign_id").alias("booking"), "to_ts"
    )
    holds = (F.col("creative_id") == F.col("creative")) & (F.col("booking.from_ts") <= F.col("at")) & (F.col("to_ts").isNull() | (F.col("at") < F.col("to_ts")))
    spans = edges.join(booked, holds, "left").groupBy("creative_id", "at").agg(F.max("booking")["campaign_id"].alias("campaign_id"))
    in_time = Window.partitionBy("creative_id").orderBy(F.col("at").asc_nulls_first())
    changes = spans.where("at is null").unionByName(
        spans.withColumn("before", F.lag("campaign_id").over(in_time)).where("at is not null and not (campaign_id <=> before)").drop("before")
    )
    return changes.select("creative_id", F.col("at").alias("from_ts"), F.lead("at").over(in_time).alias("to_ts"), "campaign_id")


def with_campaign(served: DataFrame, periods: DataFrame) -> DataFrame:
    """Each row of ``served`` (creative_id, ts and others) with the from_ts, to_ts and campaign_id of its period, null if it has none."""
    periods = periods.withColumnRenamed("creative_id", "creative")
    inside = (F.col("from_ts").isNull() | (F.col("from_ts") <= F.col("ts"))) & (F.col("to_ts").isNull() | (F.col("ts") < F.col("to_ts")))
    return served.join(periods, (F.col("creative_id") == F.col("creative")) & inside, "left").drop("creative")


def attribution_by_campaign(events: DataFrame, impressions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per advertiser and campaign with an impression: impressions served, attributed events by type, and their users.

    An event counts for the campaign that the credited ad was booked for when it
    was served; the campaign is null for ads that were not booked then.
    """
    periods = campaign_periods(bookings)
    cell, counts = ["advertiser_id", "campaign_id"], [*PLURALS.values(), "users"]
    served = with_campaign(clean_impressions(impressions), periods).groupBy(*cell).agg(F.count(F.lit(1)).alias("impressions"))
    credited = attributed_rows(attributed_seconds(events, impressions)).select(
        "advertiser_id", "user_id", "event_type", "creative_id", F.col("impression_ts").alias("ts")
    )
    users = with_campaign(credited, periods).groupBy(*cell, "user_id").agg(*(F.count_if(F.col("event_type") == t).alias(PLURALS[t]) for t in EVENT_TYPES))
    users = users.drop("user_id").withColumns({"users": F.lit(1), "impressions": F.lit(0)})
    rows = served.withColumns({name: F.lit(0) for name in counts}).unionByName(users)
    return rows.groupBy(*cell).agg(*(F.sum(name).alias(name) for name in ("impressions", *counts)))


def booking_delivery_audit(impressions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every period of every creative, with its campaign and how many ads were served in it.

    A creative that was served but never booked has one period without beginning,
    end or campaign.
    """
    period = ["creative_id", "from_ts", "to_ts", "campaign_id"]
    periods = campaign_periods(bookings)
    served = with_campaign(clean_impressions(impressions), periods).groupBy(*period).agg(F.count(F.lit(1)).alias("impressions"))
    return periods.withColumn("impressions", F.lit(0)).unionByName(served).groupBy(*period).agg(F.sum("impressions").alias("impressions"))
