"""Other ways to share out credit: by position in the run of ads before an event, and by what a campaign's removal would cost.

Both work on counts: repeated ads of one second are one row, and only sums by
creative or by pair of campaigns leave a user's history. So a crawler with
millions of impressions never becomes one list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import PAIR_KEY
from adcredit.operators.conform import clean_events, clean_impressions
from adcredit.operators.dedup import by_pair, deduplicate_events
from adcredit.plans.campaigns import campaign_periods, with_campaign

START, CONVERSION, NONE = "start", "conversion", "none"


def attribution_model_comparison(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Credit of each served creative if the last, the first or every impression before an attributed event earns it.

    Only the unbroken run of impressions directly before the event counts, back
    to the user's previous event. ``linear`` gives each impression of the run an
    equal part. Of several ads in the deciding second, the smallest creative_id
    earns the credit.
    """
    kept = deduplicate_events(clean_events(events), keep_event_id=False).select(*PAIR_KEY, "ts").distinct()
    served = clean_impressions(impressions).groupBy(*PAIR_KEY, "ts", "creative_id").agg(F.count(F.lit(1)).alias("n"))
    rows = by_pair(served).unionByName(kept, allowMissingColumns=True)
    # Backwards in time; events come before the impressions of their second.
    backwards = Window.partitionBy(*PAIR_KEY).orderBy(F.col("ts").desc(), F.col("n").isNull())
    following = F.min(F.when(F.col("n").isNull(), F.col("ts"))).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = rows.withColumn("event_ts", following).where("n is not null").groupBy(*PAIR_KEY, "event_ts", "creative_id")
    runs = runs.agg(F.sum("n").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    run = Window.partitionBy(*PAIR_KEY, "event_ts")
    runs = runs.withColumns({"total": F.sum("n").over(run), "run_first": F.min("first").over(run), "run_last": F.max("last").over(run)})
    earns = lambda side: F.col("creative_id") == F.min(F.when(F.col(side) == F.col(f"run_{side}"), F.col("creative_id"))).over(run)
    shares = runs.select("advertiser_id", "creative_id", "event_ts", (F.col("n") / F.col("total")).alias("share"), earns("first").alias("first"), earns("last").alias("last"))
    credited = F.col("event_ts").isNotNull()
    return shares.groupBy("advertiser_id", "creative_id").agg(
        F.count_if(credited & F.col("last")).alias("last_touch"),
        F.count_if(credited & F.col("first")).alias("first_touch"),
        F.sum(F.when(credited, F.col("share")).otherwise(0.0)).alias("linear"),
    )


def campaign_steps(events: DataFrame, impressions: DataFrame, bookings: DataFrame) -> DataFrame:
    """How often users went from one state to the next: advertiser_id, state, following and n.

    A user's path runs from ``start`` over the campaigns of the ads served before
    the first purchase to ``conversion``, or to ``none`` without a purchase. A
    campaign's state is its id behind a ``c``, a bare ``c`` for ads not booked.
    """
    bought = clean_events(events).where("event_type = 'purchase'").groupBy(*PAIR_KEY).agg(F.min("ts").alias("bought"))
    ads = with_campaign(clean_impressions(impressions), campaign_periods(bookings)).groupBy(*PAIR_KEY, "ts", "campaign_id").agg(F.count(F.lit(1)).alias("n"))
    ads = ads.join(bought, list(PAIR_KEY), "left").where("bought is null or ts < bought")
    path = Window.partitionBy(*PAIR_KEY).orderBy("ts", F.col("campaign_id").asc_nulls_first())
    state = F.concat(F.lit("c"), F.coalesce(F.col("campaign_id").cast("string"), F.lit("")))
    ads = ads.withColumn("state", state)
    end = F.when(F.col("bought").isNull(), NONE).otherwise(CONVERSION)
    ads = ads.withColumns({"next": F.coalesce(F.lead("state").over(path), end), "first": F.lag("state").over(path).isNull()})
    step = lambda start, to, n: F.struct(start.alias("state"), to.alias("following"), n.cast("long").alias("n"))
    steps = F.array(
        step(F.lit(START), F.col("state"), F.col("first")),
        step(F.col("state"), F.col("state"), F.col("n") - 1),
        step(F.col("state"), F.col("next"), F.lit(1)),
    )
    return ads.select("advertiser_id", F.inline(steps)).where("n > 0").groupBy("advertiser_id", "state", "following").agg(F.sum("n").alias("n"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Removal effect and credit of each campaign in one advertiser's steps; none without a conversion.

    A path without a campaign's conversions is one that never enters it, so its
    loss is the chance to enter it times the chance to convert from there.
    """
    counts = steps.pivot_table(index="state", columns="following", values="n", aggfunc="sum", fill_value=0)
    states = [state for state in counts.index if state != START]
    if CONVERSION not in counts:
        return pd.DataFrame({"advertiser_id": [], "state": [], "removal_effect": [], "credit": []}).astype({"state": object})
    chances = counts.div(counts.sum(axis=1), axis=0).reindex(columns=[*states, CONVERSION], fill_value=0)
    visits = np.linalg.inv(np.eye(len(states)) - chances.loc[states, states].to_numpy())
    converts = visits @ chances.loc[states, CONVERSION].to_numpy()
    first = chances.loc[START, states].to_numpy()
    effect = (first @ visits) / np.diag(visits) * converts / (first @ converts)
    effect[effect < 1e-9] = 0
    credit = counts[CONVERSION].sum() * effect / effect.sum()
    return pd.DataFrame({"advertiser_id": steps["advertiser_id"].iloc[0], "state": states, "removal_effect": effect, "credit": credit})


def campaign_removal_effects(events: DataFrame, impressions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each campaign's part in its advertiser's purchases, by how many would be lost without it.

    Users' paths form a Markov chain over campaigns. Per advertiser, only the
    counts of steps between campaigns reach the solver.
    """
    schema = "advertiser_id int, state string, removal_effect double, credit double"
    solved = campaign_steps(events, impressions, bookings).groupBy("advertiser_id").applyInPandas(removal_effects, schema)
    return solved.select("advertiser_id", F.expr("try_cast(substring(state, 2) as bigint)").alias("campaign_id"), "removal_effect", "credit")
