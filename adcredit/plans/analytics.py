"""Reports and diagnostics derived from one attribution run.

Every function takes the raw ``ad_events`` and ``ad_impressions`` DataFrames
(or the per-second attribution table built from them) and returns a lazy
DataFrame. They all read the per-second credit table of
``adcredit.operators.attribution``: one row per (advertiser, user, second)
with per-type event counts, impression counts and the credit decision. That
table is small next to the inputs, carries everything the reports need, and
is hash-partitioned by (advertiser, user), so per-pair rollups reuse its
partitioning without another shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.functions.columns import (
    DEDUP_WINDOW_SECONDS,
    EVENT_COLUMNS,
    EVENT_TYPES,
    IMPRESSION,
    IMPRESSION_COLUMNS,
    PAIR_KEY,
    UUID_PATTERN,
    is_clean_event,
    is_clean_impression,
    is_known_event_type,
    utc_date,
    utc_hour_start,
)
from adcredit.functions.ranking import top_k_with_ties
from adcredit.operators.attribution import TYPE_COUNT, attributed_rows, expand_timeline
from adcredit.operators.conform import clean_events, clean_impressions
from adcredit.operators.dedup import deduplicate_events
from adcredit.operators.reports import (
    advertiser_cells,
    count_of_events,
    pair_counts,
    stacked_reports,
)
from adcredit.plans.reports import attributed_seconds, report_cells
from adcredit.sources.storage import materialize

# Outcome labels of a kept event.
ATTRIBUTED = "attributed"
NO_PRIOR_IMPRESSION = "no_prior_impression"
IMPRESSION_USED = "impression_used"


def _per_type(values) -> Column:
    """An array of one struct per event type, for ``inline``."""
    return F.array(*[values(t) for t in EVENT_TYPES])


# ---------------------------------------------------------------- attribution detail


def attribute_events(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """One row per timeline row (repeats included) with its ``attributed`` flag."""
    return expand_timeline(attributed_seconds(events, impressions))


def attributed_event_details(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each attributed event with the ts of the impression that earned it and the delay."""
    rows = attributed_rows(attributed_seconds(events, impressions))
    return rows.select(
        "ts",
        *PAIR_KEY,
        "event_type",
        "impression_ts",
        (F.col("ts").cast("long") - F.col("impression_ts").cast("long")).alias("delay_seconds"),
    )


def attribution_by_creative(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per (advertiser, creative) with clean impressions: impressions and credited events by type."""
    served = clean_impressions(impressions).groupBy("advertiser_id", "creative_id").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    credits = (
        attributed_rows(attributed_seconds(events, impressions))
        .groupBy("advertiser_id", "creative_id")
        .agg(*[F.count_if(F.col("event_type") == F.lit(t)).alias(f"{t}s") for t in EVENT_TYPES])
    )
    return served.join(credits, on=["advertiser_id", "creative_id"], how="left").select(
        "advertiser_id",
        "creative_id",
        "impressions",
        *[F.coalesce(F.col(f"{t}s"), F.lit(0)).alias(f"{t}s") for t in EVENT_TYPES],
    )


def attribution_rate(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Share of kept events that are attributed, per advertiser and type (cells with kept events)."""
    att = attributed_seconds(events, impressions)
    per_adv = att.groupBy("advertiser_id").agg(
        *[F.sum(TYPE_COUNT[t]).alias(f"k_{t}") for t in EVENT_TYPES],
        *[F.count_if(F.col("attributed_type") == F.lit(t)).alias(f"a_{t}") for t in EVENT_TYPES],
    )
    cells = per_adv.select(
        "advertiser_id",
        F.inline(
            _per_type(
                lambda t: F.struct(
                    F.lit(t).alias("event_type"),
                    F.col(f"k_{t}").alias("kept_events"),
                    F.col(f"a_{t}").alias("attributed"),
                )
            )
        ),
    )
    return cells.where(F.col("kept_events") > 0).withColumn(
        "rate", F.col("attributed").cast("double") / F.col("kept_events").cast("double")
    )


def _delays(events: DataFrame, impressions: DataFrame) -> DataFrame:
    return attributed_event_details(events, impressions).select("advertiser_id", "event_type", "delay_seconds")


def time_to_attribution_stats(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """n, min, max, mean and lower median of the impression-to-event delay per advertiser and type."""
    return _delays(events, impressions).groupBy("advertiser_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("delay_seconds").alias("min_delay"),
        F.max("delay_seconds").alias("max_delay"),
        F.avg("delay_seconds").cast("double").alias("avg_delay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay_seconds)").cast("long").alias("median_delay"),
    )


def approx_time_to_attribution_quantiles(events: DataFrame, impressions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delays per advertiser and type (rank error <= 1/accuracy)."""
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        _delays(events, impressions)
        .groupBy("advertiser_id", "event_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "advertiser_id",
            "event_type",
            "n",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
        )
    )


def impression_utilization(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per advertiser with clean impressions: impressions, credited impressions and their share."""
    att = attributed_seconds(events, impressions)
    per_adv = att.groupBy("advertiser_id").agg(
        F.sum("n_impressions").alias("impressions"),
        F.count_if(F.col("attributed_type").isNotNull()).alias("credited"),
    )
    return per_adv.where(F.col("impressions") > 0).select(
        "advertiser_id",
        "impressions",
        "credited",
        (F.col("credited").cast("double") / F.col("impressions").cast("double")).alias("share"),
    )


def _pair_summary(att: DataFrame) -> DataFrame:
    """Per pair: impressions, kept events, attributed events (reuses the pair partitioning)."""
    return att.groupBy(*PAIR_KEY).agg(
        F.sum("n_impressions").alias("impressions"),
        sum(F.sum(TYPE_COUNT[t]) for t in EVENT_TYPES).alias("events"),
        F.count_if(F.col("attributed_type").isNotNull()).alias("attributed"),
    )


def advertiser_reach(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per advertiser in the timeline: users reached by impressions, impressions, users with credit."""
    pairs = _pair_summary(attributed_seconds(events, impressions))
    return pairs.groupBy("advertiser_id").agg(
        F.count_if(F.col("impressions") > 0).alias("reached_users"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.count_if(F.col("attributed") > 0).alias("attributed_users"),
    )


def distinct_users(lg_k: int = 14) -> Column:
    """Estimate of distinct user ids by a HyperLogLog sketch of 2^lg_k cells: within 1% or so, and exact but for rare accidents in small groups."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double")


def approx_advertiser_reach(impressions: DataFrame) -> DataFrame:
    """Clean impressions and an estimate of distinct users per advertiser."""
    return clean_impressions(impressions).groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        distinct_users().alias("users_estimate"),
    )


def cross_type_user_counts(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """How summing unique users over types overstates distinct attributed users, per advertiser."""
    pairs = pair_counts(attributed_seconds(events, impressions))
    per_adv = pairs.groupBy("advertiser_id").agg(
        sum(F.count_if(F.col(t) > 0) for t in EVENT_TYPES).alias("sum_of_type_users"),
        F.count_if(sum(F.col(t) for t in EVENT_TYPES) > 0).alias("distinct_users"),
    )
    return per_adv.where(F.col("distinct_users") > 0).withColumn(
        "overlap", F.col("sum_of_type_users") - F.col("distinct_users")
    )


def pivoted_attribution_report(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Both reports pivoted to one row per advertiser (users 0 where the user report has no row)."""
    pairs = pair_counts(attributed_seconds(events, impressions))
    return pairs.groupBy("advertiser_id").agg(
        *[F.sum(t).cast("int").alias(f"{t}_events") for t in EVENT_TYPES],
        *[F.count_if(F.col(t) > 0).cast("int").alias(f"{t}_users") for t in EVENT_TYPES],
    )


def attribution_report_rollup(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Events and distinct attributed users per (advertiser, type), per advertiser, and in total."""
    pairs = pair_counts(attributed_seconds(events, impressions))
    any_type = sum(F.col(t) for t in EVENT_TYPES)
    per_adv = pairs.groupBy("advertiser_id").agg(
        *[F.sum(t).alias(f"e_{t}") for t in EVENT_TYPES],
        *[F.count_if(F.col(t) > 0).alias(f"u_{t}") for t in EVENT_TYPES],
        F.sum(any_type).alias("e_all"),
        F.count_if(any_type > 0).alias("u_all"),
    )
    null_type = F.lit(None).cast("string")
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("event_type"), F.col(f"e_{t}").alias("count_of_events"),
                     F.col(f"u_{t}").alias("count_of_users"))
            for t in EVENT_TYPES
        ],
        F.struct(null_type.alias("event_type"), F.col("e_all").alias("count_of_events"),
                 F.col("u_all").alias("count_of_users")),
    )
    detail = per_adv.select("advertiser_id", F.inline(rows))
    total = per_adv.agg(
        F.sum("e_all").alias("count_of_events"), F.sum("u_all").alias("count_of_users")
    ).select(F.lit(None).cast("int").alias("advertiser_id"), null_type.alias("event_type"),
             "count_of_events", "count_of_users")
    return detail.unionByName(total).select(
        "advertiser_id",
        "event_type",
        F.coalesce(F.col("count_of_events"), F.lit(0)).cast("long").alias("count_of_events"),
        F.coalesce(F.col("count_of_users"), F.lit(0)).cast("long").alias("count_of_users"),
    )


def attribution_report_for_period(
    events: DataFrame, impressions: DataFrame, start_ts: int, end_ts: int
) -> DataFrame:
    """Both reports counting only attributed events with start_ts <= ts < end_ts.

    Attribution runs over all history first (earlier impressions and kept
    events decide credits); the period filter applies to the credited rows.
    """
    att = attributed_seconds(events, impressions)
    in_period = (F.col("ts") >= F.lit(start_ts)) & (F.col("ts") < F.lit(end_ts))
    pairs = att.groupBy(*PAIR_KEY).agg(
        *[F.count_if(in_period & (F.col("attributed_type") == F.lit(t))).alias(t) for t in EVENT_TYPES]
    )
    return stacked_reports(advertiser_cells(pairs))


def dedup_effect_on_reports(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Attributed events per cell with and without de-duplication."""
    with_dedup = count_of_events(report_cells(events, impressions, True)).withColumnRenamed("count", "with_dedup")
    without = count_of_events(report_cells(events, impressions, False)).withColumnRenamed("count", "without_dedup")
    return with_dedup.join(without, on=["advertiser_id", "event_type"], how="left").select(
        "advertiser_id",
        "event_type",
        "with_dedup",
        F.coalesce(F.col("without_dedup"), F.lit(0)).alias("without_dedup"),
        (F.coalesce(F.col("without_dedup"), F.lit(0)) - F.col("with_dedup")).cast("int").alias("difference"),
    )


def attribution_outcomes(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Kept events per advertiser, type and outcome: attributed, no_prior_impression or impression_used."""
    att = attributed_seconds(events, impressions)

    def outcome_counts(t: str) -> Column:
        n = F.col(TYPE_COUNT[t])
        credited = F.when(F.col("attributed_type") == F.lit(t), 1).otherwise(0)
        rest = n - credited
        return F.array(
            F.struct(F.lit(t).alias("event_type"), F.lit(ATTRIBUTED).alias("outcome"), credited.alias("events")),
            F.struct(
                F.lit(t).alias("event_type"),
                F.when(F.col("prior_impression"), F.lit(IMPRESSION_USED)).otherwise(F.lit(NO_PRIOR_IMPRESSION)).alias(
                    "outcome"
                ),
                rest.alias("events"),
            ),
        )

    cells = att.select("advertiser_id", F.inline(F.concat(*[outcome_counts(t) for t in EVENT_TYPES])))
    return (
        cells.where(F.col("events") > 0)
        .groupBy("advertiser_id", "event_type", "outcome")
        .agg(F.sum("events").cast("long").alias("events"))
    )


def hourly_event_counts(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Kept and attributed events per UTC hour, advertiser and type (hours with kept events)."""
    att = attributed_seconds(events, impressions)
    typed = att.select(
        utc_hour_start("ts").alias("hour_start"),
        "advertiser_id",
        F.inline(
            _per_type(
                lambda t: F.struct(
                    F.lit(t).alias("event_type"),
                    F.col(TYPE_COUNT[t]).alias("n"),
                    F.when(F.col("attributed_type") == F.lit(t), 1).otherwise(0).alias("a"),
                )
            )
        ),
    )
    return (
        typed.where(F.col("n") > 0)
        .groupBy("hour_start", "advertiser_id", "event_type")
        .agg(F.sum("n").cast("long").alias("events"), F.sum("a").cast("long").alias("attributed"))
    )


def daily_attribution_report(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Attributed events and distinct attributed users per UTC day, advertiser and type."""
    rows = attributed_rows(attributed_seconds(events, impressions)).withColumn("report_date", utc_date("ts"))
    per_user = rows.groupBy("report_date", "advertiser_id", "event_type", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("report_date", "advertiser_id", "event_type").agg(
        F.sum("n").cast("int").alias("count_of_events"), F.count(F.lit(1)).cast("int").alias("count_of_users")
    )


def daily_volume(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Per UTC date: raw and clean events, kept events, clean impressions and attributed events."""
    zero = F.lit(0).cast("long")
    raw_ev = events.where(F.col("ts").isNotNull()).select(
        utc_date("ts").alias("event_date"),
        F.lit(1).cast("long").alias("raw_events"),
        F.when(is_clean_event(), 1).otherwise(0).cast("long").alias("clean_events"),
        zero.alias("kept_events"),
        zero.alias("impressions"),
        zero.alias("attributed"),
    )
    raw_im = impressions.where(F.col("ts").isNotNull()).select(
        utc_date("ts").alias("event_date"),
        zero.alias("raw_events"),
        zero.alias("clean_events"),
        zero.alias("kept_events"),
        F.when(is_clean_impression(), 1).otherwise(0).cast("long").alias("impressions"),
        zero.alias("attributed"),
    )
    att = attributed_seconds(events, impressions).where(
        F.col("attributed_type").isNotNull() | (sum(F.col(TYPE_COUNT[t]) for t in EVENT_TYPES) > 0)
    )
    from_att = att.select(
        utc_date("ts").alias("event_date"),
        zero.alias("raw_events"),
        zero.alias("clean_events"),
        sum(F.col(TYPE_COUNT[t]) for t in EVENT_TYPES).cast("long").alias("kept_events"),
        zero.alias("impressions"),
        F.when(F.col("attributed_type").isNotNull(), 1).otherwise(0).cast("long").alias("attributed"),
    )
    measures = ["raw_events", "clean_events", "kept_events", "impressions", "attributed"]
    return (
        raw_ev.unionByName(raw_im)
        .unionByName(from_att)
        .groupBy("event_date")
        .agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    )


# ---------------------------------------------------------------- rankings


def top_advertisers_by_attributed_events(events: DataFrame, impressions: DataFrame, k: int = 10) -> DataFrame:
    """Advertisers ranked by attributed events; rank <= k with ties at the cut."""
    per_adv = (
        attributed_seconds(events, impressions)
        .groupBy("advertiser_id")
        .agg(F.count_if(F.col("attributed_type").isNotNull()).alias("attributed"))
        .where(F.col("attributed") > 0)
    )
    return top_k_with_ties(per_adv, "attributed", k).select("advertiser_id", "attributed", "rank")


def top_users_per_advertiser(events: DataFrame, impressions: DataFrame, k: int = 5) -> DataFrame:
    """Per advertiser, the users with the most attributed events; rank <= k with ties."""
    pairs = pair_counts(attributed_seconds(events, impressions)).select(
        *PAIR_KEY, sum(F.col(t) for t in EVENT_TYPES).alias("attributed")
    )
    ranked = top_k_with_ties(pairs.where(F.col("attributed") > 0), "attributed", k, by=("advertiser_id",))
    return ranked.select("advertiser_id", "user_id", "attributed", "rank")


def hot_key_report(events: DataFrame, impressions: DataFrame, k: int = 20) -> DataFrame:
    """The (advertiser, user) pairs with the most timeline rows: the skew in per-pair ordering work."""
    pairs = _pair_summary(attributed_seconds(events, impressions)).select(
        *PAIR_KEY,
        F.col("events").cast("long").alias("events"),
        F.col("impressions").cast("long").alias("impressions"),
        (F.col("events") + F.col("impressions")).cast("long").alias("row_count"),
    )
    total = pairs.agg(F.sum("row_count")).scalar()
    ranked = top_k_with_ties(pairs, "row_count", k)
    return ranked.select(
        *PAIR_KEY,
        "events",
        "impressions",
        "row_count",
        (F.col("row_count").cast("double") / total.cast("double")).alias("share"),
        "rank",
    )


def user_timelines(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each pair's ordered timeline as one array of (ts, event_type, attributed), with its length.

    Rows are gathered per second first (one struct per second), sorted, and
    only then expanded, so the sort handles one entry per second; the final
    list is as long as the pair's timeline, which the output requires.
    """
    att = attributed_seconds(events, impressions)
    per_second = att.select(
        *PAIR_KEY,
        F.struct(
            F.col("ts").alias("ts"),
            *[F.col(TYPE_COUNT[t]).alias(TYPE_COUNT[t]) for t in EVENT_TYPES],
            F.col("n_impressions").cast("int").alias("n_impressions"),
            F.col("attributed_type").alias("attributed_type"),
        ).alias("sec"),
    )
    grouped = per_second.groupBy(*PAIR_KEY).agg(F.sort_array(F.collect_list("sec")).alias("secs"))

    def typed_entries(sec: Column, t: str) -> Column:
        def entry(i: Column) -> Column:
            credited = F.coalesce((sec["attributed_type"] == F.lit(t)) & (i == 1), F.lit(False))
            return F.struct(sec["ts"].alias("ts"), F.lit(t).alias("event_type"), credited.alias("attributed"))

        n = sec[TYPE_COUNT[t]].cast("int")
        # sequence(1, 0) counts down, so a type absent at this second needs an explicit empty list.
        copies = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        return F.transform(copies, entry)

    def expand(sec: Column) -> Column:
        imp = F.array_repeat(
            F.struct(sec["ts"].alias("ts"), F.lit(IMPRESSION).alias("event_type"), F.lit(False).alias("attributed")),
            sec["n_impressions"],
        )
        return F.concat(*[typed_entries(sec, t) for t in sorted(EVENT_TYPES)], imp)

    entries = F.flatten(F.transform(F.col("secs"), expand))
    return grouped.select(*PAIR_KEY, entries.alias("entries")).withColumn(
        "n_rows", F.size("entries").cast("long")
    )


def impression_frequency_distribution(impressions: DataFrame) -> DataFrame:
    """Per advertiser: how many users saw exactly k of its clean impressions."""
    per_user = clean_impressions(impressions).groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("k"))
    return per_user.groupBy("advertiser_id", F.col("k").alias("impressions_per_user")).agg(
        F.count(F.lit(1)).alias("users")
    )


# ---------------------------------------------------------------- data quality


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Rows per event_type value outside the closed set (byte for byte), null included."""
    return (
        events.where(F.col("event_type").isNull() | ~is_known_event_type())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def conflicting_event_ids(events: DataFrame) -> DataFrame:
    """Event ids carried by at least two different rows (nulls compare equal)."""
    distinct_rows = (
        events.where(F.col("event_id").isNotNull()).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        distinct_rows.groupBy("event_id")
        .agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; every other character is unchanged."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def case_variant_user_ids(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """User ids spelled in several letter cases across both tables."""
    ids = events.select("user_id").unionByName(impressions.select("user_id")).where(F.col("user_id").isNotNull())
    spellings = ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy(ascii_lower(F.col("user_id")).alias("user_key"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("row_count"))
        .where(F.col("spellings") >= 2)
    )


def _profile(df: DataFrame, table_name: str, columns, extra: dict[str, Column]) -> DataFrame:
    measures = {
        "rows": F.count(F.lit(1)),
        **{f"null_{c}": F.count_if(F.col(c).isNull()) for c in columns},
        **{k: F.count_if(v) for k, v in extra.items()},
    }
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).agg(F.count(F.lit(1))).scalar()
    stats = df.agg(*[v.cast("long").alias(k) for k, v in measures.items()]).withColumn(
        "distinct_rows", distinct.cast("long")
    )
    names = list(measures) + ["distinct_rows"]
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in names])),
    )


def event_quality_profile(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Rows, distinct rows, nulls per column and malformed values of both raw tables."""
    bad_user = F.col("user_id").isNotNull() & ~F.col("user_id").rlike(UUID_PATTERN)
    ev = _profile(
        events,
        "ad_events",
        EVENT_COLUMNS,
        {"bad_user_id": bad_user, "bad_event_type": F.col("event_type").isNotNull() & ~is_known_event_type()},
    )
    im = _profile(impressions, "ad_impressions", IMPRESSION_COLUMNS, {"bad_user_id": bad_user})
    return ev.unionByName(im)


# ---------------------------------------------------------------- invariants


def invariant_violations(cells: DataFrame, advertisers: DataFrame, kept: DataFrame) -> DataFrame:
    """check_name and violations of the laws the results must keep.

    ``cells`` are the report cells, ``advertisers`` has attributed events and
    impressions of each advertiser_id, ``kept`` the events that de-duplication keeps.
    """
    events = count_of_events(cells)
    by_time = Window.partitionBy("advertiser_id", "user_id", "event_type").orderBy("ts")
    gaps = kept.select((F.col("ts").cast("long") - F.lag("ts").over(by_time).cast("long")).alias("gap"))
    attributed = advertisers.agg(F.coalesce(F.sum("attributed"), F.lit(0))).scalar()
    checks = {
        "users_exceed_events": cells.agg(F.count_if(F.col("users") > F.col("events"))),
        "attributed_exceed_impressions": advertisers.agg(F.count_if(F.col("attributed") > F.col("impressions"))),
        "kept_events_too_close": gaps.agg(F.count_if(F.col("gap") <= DEDUP_WINDOW_SECONDS)),
        "missing_type_rows": events.groupBy("advertiser_id").count().agg(F.count_if(F.col("count") < len(EVENT_TYPES))),
        "report_total_mismatch": events.agg((F.coalesce(F.sum("count"), F.lit(0)) != attributed).cast("long")),
    }
    named = [df.toDF("violations").select(F.lit(name).alias("check_name"), "violations") for name, df in checks.items()]
    return reduce(DataFrame.unionByName, named)


def require_no_violations(checks: DataFrame) -> DataFrame:
    """The checks, computed at once; raises ValueError naming those that are violated."""
    checks = materialize(checks)
    violated = [f"{r.check_name} ({r.violations})" for r in checks.where("violations > 0").collect()]
    if violated:
        raise ValueError(f"attribution invariants violated: {', '.join(violated)}")
    return checks


def report_invariant_checks(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Violation counts of the laws the results must keep, all zero; any violation fails the run."""
    seconds = attributed_seconds(events, impressions)
    cells = materialize(advertiser_cells(pair_counts(seconds)))
    advertisers = seconds.groupBy("advertiser_id").agg(
        F.count("attributed_type").alias("attributed"), F.sum("n_impressions").alias("impressions")
    )
    kept = deduplicate_events(clean_events(events), keep_event_id=False)
    return require_no_violations(invariant_violations(cells, materialize(advertisers), kept))
