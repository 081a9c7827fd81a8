"""Plan guards for the core reports, and a hot key that must not stall de-duplication."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from adcredit.operators.conform import clean_events
from adcredit.operators.dedup import deduplicate_events, kept_event_seconds
from adcredit.plans.reports import attribution_reports
from adcredit.sources.tables import read_ad_events, read_ad_impressions

from helpers import EVENTS_SCHEMA, shuffled_rows
from test_random_model import model_dedup

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(attribution_reports(read_ad_events(spark, sf001), read_ad_impressions(spark, sf001)))
    assert not [n for n in FORBIDDEN if n in plan]


def test_reports_shuffle_each_input_row_twice_at_most(spark, sf01):
    events, impressions = read_ad_events(spark, sf01), read_ad_impressions(spark, sf01)
    shuffled = shuffled_rows(attribution_reports(events, impressions))
    # By second and by pair; what is left after that are the long bursts and a few report rows.
    assert 0 < sum(shuffled) < 2.2 * (events.count() + impressions.count())


def test_days_of_one_hot_key_are_dealt_out_to_tasks(spark):
    # Made-up crawler: one click per second for eight days.
    seconds = spark.range(8 * 86_400).selectExpr(
        "cast(1772323200 + id as int) ts", "int(id % 1) advertiser_id", "string(id % 1) user_id", "replace('click', string(id + 10)) event_type"
    )
    kept = kept_event_seconds(seconds)
    assert re.search(r"hashpartitioning\(advertiser_id#\d+, user_id#\d+, event_type#\d+, burst_ts#\d+, chunk#", _plan(kept))
    found = kept.select((F.col("ts") - 1_772_323_200).alias("second"))
    assert found.where("second % 61 != 0").count() == 0 and found.count() == -(-8 * 86_400 // 61)


def test_one_hot_key_with_a_multi_day_burst(spark):
    # Made-up crawler key: one click per second for 200,000 s (2.3 days, one unbroken burst),
    # plus 20 rows in each of its seconds for the first minute.
    n = 200_000
    base = spark.range(n).select(
        (F.lit(1_772_323_200) + F.col("id")).cast("int").alias("ts"),
        F.format_string("c-%07d", F.col("id")).alias("event_id"),
        F.lit(9).alias("advertiser_id"),
        F.lit("crawler").alias("user_id"),
        F.lit("click").alias("event_type"),
    )
    flood = spark.range(60 * 20).select(
        (F.lit(1_772_323_200) + (F.col("id") % 60)).cast("int").alias("ts"),
        F.format_string("f-%07d", F.col("id")).alias("event_id"),
        F.lit(9).alias("advertiser_id"),
        F.lit("crawler").alias("user_id"),
        F.lit("click").alias("event_type"),
    )
    events = base.unionByName(flood)
    t0 = time.perf_counter()
    kept = deduplicate_events(clean_events(events)).collect()
    elapsed = time.perf_counter() - t0
    rows = [tuple(r) for r in events.collect()]
    assert sorted(tuple(r) for r in kept) == sorted(model_dedup(rows))
    assert elapsed < 120
    assert EVENTS_SCHEMA.fieldNames() == events.columns
