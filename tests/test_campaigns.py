"""Campaign reports and credit models against plain versions on random rows, hand-worked cases, and their laws on stored tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adcredit import jobs
from adcredit.plans import campaigns, credit_models

from helpers import frames
from test_random_model import model_dedup, random_rows

BOOKINGS = "campaign_id long, creative_id int, from_ts int, to_ts int"


@pytest.fixture(scope="module")
def history(spark):
    """Random events, impressions and bookings; creatives 1 to 3 are booked, 4 never, 9 never served."""
    events, impressions = random_rows(11)
    events, rng = [e for e in events if e[3] != "burst"], random.Random(4)
    starts = [rng.randint(0, 3000) for _ in range(30)]
    bookings = [(rng.randint(1, 5), rng.choice([1, 2, 3, 9]), t, rng.choice([None, t, t + rng.randint(1, 900)])) for t in starts]
    bookings += [(8, 1, 500, 900), (7, 1, 500, 700), bookings[0], (6, 5, 10, 10)]
    return events, impressions, bookings, (*frames(spark, events, impressions), spark.createDataFrame(bookings, BOOKINGS))


def _campaign(bookings, creative, ts):
    found = [(start, campaign) for campaign, c, start, end in bookings if c == creative and start <= ts and (end is None or ts < end)]
    return max(found)[1] if found else None


def _runs(events, impressions):
    """(advertiser, user, event, run of impressions directly before it) of each attributed event, in plain order."""
    pairs = defaultdict(list)
    for ts, _, advertiser, user, kind in model_dedup(events):
        pairs[advertiser, user].append((ts, 0, kind))
    for ts, advertiser, creative, user in impressions:
        pairs[advertiser, user].append((ts, 1, creative))
    for (advertiser, user), rows in pairs.items():
        run = []
        for ts, is_ad, what in sorted(rows):
            if is_ad:
                run.append((ts, what))
                continue
            if run:
                yield advertiser, user, what, run
            run = []


def test_credit_by_campaign_matches_a_plain_version(history):
    events, impressions, bookings, tables = history
    expected = defaultdict(lambda: [0, 0, 0, 0, set()])
    for ts, advertiser, creative, _ in impressions:
        expected[advertiser, _campaign(bookings, creative, ts)][0] += 1
    for advertiser, user, kind, run in _runs(events, impressions):
        last = run[-1][0]
        cell = expected[advertiser, _campaign(bookings, min(c for ts, c in run if ts == last), last)]
        cell[["click", "visit", "purchase"].index(kind) + 1] += 1
        cell[4].add(user)
    found = campaigns.attribution_by_campaign(*tables)
    assert found.columns == ["advertiser_id", "campaign_id", "impressions", "clicks", "visits", "purchases", "users"]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == {k: (*v[:4], len(v[4])) for k, v in expected.items()}


def test_periods_cover_all_time_and_count_every_ad(history):
    _, impressions, bookings, (_, served, booked) = history
    periods = defaultdict(list)
    for row in campaigns.booking_delivery_audit(served, booked).collect():
        periods[row["creative_id"]].append(row)
    assert set(periods) == {c for _, c, *_ in bookings} | {c for _, _, c, _ in impressions}
    for creative, rows in periods.items():
        rows.sort(key=lambda r: (r["from_ts"] is not None, r["from_ts"]))
        assert rows[0]["from_ts"] is None and rows[-1]["to_ts"] is None
        for row, following in zip(rows, rows[1:]):
            assert row["to_ts"] == following["from_ts"] and row["campaign_id"] != following["campaign_id"]
        for row in rows:
            start = -1 if row["from_ts"] is None else row["from_ts"]
            end = 10**9 if row["to_ts"] is None else row["to_ts"]
            for ts in {start, (start + end) // 2, end - 1}:
                assert _campaign(bookings, creative, ts) == row["campaign_id"]
            assert row["impressions"] == sum(c == creative and start <= ts < end for ts, _, c, _ in impressions)


def test_credit_models_match_a_plain_version(history):
    events, impressions, _, (event_table, served, _) = history
    expected = {(advertiser, creative): [0, 0, 0.0] for _, advertiser, creative, _ in impressions}
    for advertiser, _, _, run in _runs(events, impressions):
        for place, ts in enumerate((run[-1][0], run[0][0])):
            expected[advertiser, min(c for t, c in run if t == ts)][place] += 1
        for creative, n in Counter(c for _, c in run).items():
            expected[advertiser, creative][2] += n / len(run)
    found = credit_models.attribution_model_comparison(event_table, served).collect()
    assert {tuple(r)[:2]: list(tuple(r)[2:]) for r in found} == {k: pytest.approx(v) for k, v in expected.items()}


def _without(steps, campaign):
    """Chance to convert from the start if entering ``campaign`` leads to nothing, by following the chain for long."""
    total, at, converted = Counter(), {"start": 1.0}, 0.0
    for state, _, n in steps:
        total[state] += n
    for _ in range(3000):
        moved = Counter()
        for state, following, n in steps:
            moved[following] += at.get(state, 0) * n / total[state]
        converted += moved.pop("conversion", 0)
        moved.pop("none", None)
        moved.pop(campaign, None)
        at = moved
    return converted


def test_removal_effects_of_a_chain_with_a_loop():
    # start -> c1 (4 of 4); c1 -> c2 (3), c1 -> conversion (1); c2 -> c1 (1), c2 -> conversion (1), c2 -> none (1).
    steps = [("start", "c1", 4), ("c1", "c2", 3), ("c1", "conversion", 1), ("c2", "c1", 1), ("c2", "conversion", 1), ("c2", "none", 1)]
    table = pd.DataFrame([(5, *step) for step in steps], columns=["advertiser_id", "state", "following", "n"])
    found = credit_models.removal_effects(table).set_index("state")
    # From c1: x = 1/4 + 3/4 y, and from c2: y = 1/3 x + 1/3, so x = 2/3. Without c2 only 1/4 converts.
    assert found["removal_effect"].to_dict() == pytest.approx({"c1": 1.0, "c2": 1 - (1 / 4) / (2 / 3)})
    assert found["credit"].sum() == pytest.approx(2)


def test_removal_effects_match_following_the_chain(history):
    events, impressions, bookings, tables = history
    paths = defaultdict(list)
    bought = {}
    for ts, _, advertiser, user, kind in events:
        if kind == "purchase":
            bought[advertiser, user] = min(ts, bought.get((advertiser, user), ts))
    for ts, advertiser, creative, user in impressions:
        if ts < bought.get((advertiser, user), 10**9):
            campaign = _campaign(bookings, creative, ts)
            paths[advertiser, user].append((ts, campaign or 0))
    found = defaultdict(dict)
    for row in credit_models.campaign_removal_effects(*tables).collect():
        found[row["advertiser_id"]][row["campaign_id"]] = row
    converted = {pair[0] for pair in paths if pair in bought}
    assert set(found) == converted and converted
    for advertiser in converted:
        counts = Counter()
        for pair, path in paths.items():
            if pair[0] == advertiser:
                states = ["start", *(c for _, c in sorted(path)), "conversion" if pair in bought else "none"]
                counts.update(zip(states, states[1:]))
        steps = [(*states, n) for states, n in counts.items()]
        everything = _without(steps, None)
        rows = found[advertiser]
        assert set(rows) == {c or None for c, *_ in steps if c != "start"}
        for campaign, row in rows.items():
            assert row["removal_effect"] == pytest.approx(1 - _without(steps, campaign or 0) / everything, abs=1e-6)
        assert sum(r["credit"] for r in rows.values()) == pytest.approx(sum(n for _, following, n in steps if following == "conversion"))


def test_advertisers_without_a_purchase_share_out_nothing(spark):
    events, impressions = frames(spark, [(5, "e", 1, "u", "purchase")], [(1, 1, 1, "u"), (1, 2, 1, "u")])
    bookings = spark.createDataFrame([(7, 1, 0, None)], BOOKINGS)
    assert [tuple(r) for r in credit_models.campaign_removal_effects(events, impressions, bookings).collect()] == [(1, 7, 1.0, 1.0)]
    assert credit_models.campaign_removal_effects(events, impressions.where("advertiser_id = 2"), bookings).count() == 0


def test_laws_on_stored_tables(spark, sf001):
    attributed = {r["advertiser_id"]: r["n"] for r in jobs.count_of_events(spark, sf001).groupBy("advertiser_id").agg(F.sum("count").alias("n")).collect()}
    by_campaign = jobs.attribution_by_campaign(spark, sf001).groupBy("advertiser_id").agg(F.sum(F.expr("clicks + visits + purchases")).alias("n"))
    for row in by_campaign.collect():
        assert row["n"] == attributed[row["advertiser_id"]]
    models = jobs.attribution_model_comparison(spark, sf001).groupBy("advertiser_id").agg(*(F.sum(m).alias(m) for m in ("last_touch", "first_touch", "linear")))
    for row in models.collect():
        assert tuple(row)[1:] == pytest.approx((attributed[row["advertiser_id"]],) * 3)
