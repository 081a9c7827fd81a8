"""De-duplication and attribution against a plain sequential model on random inputs."""

from __future__ import annotations

import random

from adcredit.operators.conform import clean_events
from adcredit.operators.dedup import deduplicate_events
from adcredit.operators.reports import pair_counts
from adcredit.plans.reports import attributed_seconds

from helpers import frames

TYPES = ("click", "visit", "purchase")


def model_dedup(rows, window=60):
    """Sequential rule: per group, sort by (ts, event_id), keep first, then > window after last kept."""
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[3], r[4]), []).append(r)
    kept = []
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r[0], r[1]))
        anchor = None
        for r in rs:
            if anchor is None or r[0] - anchor > window:
                kept.append(r)
                anchor = r[0]
    return kept


def model_counts(kept, impressions):
    """Sequential attribution: order by ts, events before impressions, events by type; credit after an impression."""
    pairs = {}
    for ts, _, adv, user, etype in kept:
        pairs.setdefault((adv, user), []).append((ts, 0, etype))
    for ts, adv, _, user in impressions:
        pairs.setdefault((adv, user), []).append((ts, 1, "impression"))
    out = {}
    for key, rs in pairs.items():
        rs.sort()
        counts = dict.fromkeys(TYPES, 0)
        for prev, cur in zip(rs, rs[1:]):
            if prev[2] == "impression" and cur[2] != "impression":
                counts[cur[2]] += 1
        out[key] = counts
    return out


def random_rows(seed):
    rng = random.Random(seed)
    events, impressions = [], []
    n = 0
    for adv in range(3):
        for u in range(6):
            user = f"user-{u}"
            t = 0
            for _ in range(rng.randint(1, 60)):
                t += rng.choice([0, 0, 1, 5, 30, 59, 60, 61, 90, 400])
                if rng.random() < 0.35:
                    impressions.append((t, adv, rng.randint(1, 4), user))
                else:
                    n += 1
                    events.append((t, f"id-{rng.randint(0, 10**6):07d}", adv, user, rng.choice(TYPES)))
                    if rng.random() < 0.1:
                        events.append(events[-1])  # an exact repeat
    # Long unbroken bursts for one key, across the fold's block edges.
    for length, step in ((255, 7), (256, 13), (257, 29), (513, 41), (2000, 3)):
        base = 10**6 * length
        for i in range(length):
            events.append((base + i * step, f"b{length}-{i:05d}", 9, "burst", "click"))
    return events, impressions


def test_dedup_and_counts_match_sequential_model(spark):
    for seed in (1, 2, 3):
        events, impressions = random_rows(seed)
        ev, im = frames(spark, events, impressions)
        got = sorted(tuple(r) for r in deduplicate_events(clean_events(ev)).collect())
        want = sorted(model_dedup(events))
        assert got == want
        counts = {
            (r.advertiser_id, r.user_id): {t: r[t] for t in TYPES}
            for r in pair_counts(attributed_seconds(ev, im)).collect()
        }
        assert counts == model_counts(want, impressions)


def test_dedup_is_idempotent_and_gaps_exceed_window(spark):
    events, _ = random_rows(4)
    ev, _ = frames(spark, events, [])
    once = deduplicate_events(clean_events(ev))
    twice = deduplicate_events(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    by_key = {}
    for r in once.collect():
        by_key.setdefault((r.advertiser_id, r.user_id, r.event_type), []).append(r.ts)
    for ts in by_key.values():
        ts.sort()
        assert all(b - a > 60 for a, b in zip(ts, ts[1:]))


def test_long_bursts_split_into_chunks_match_the_model(spark):
    # Small chunks force bursts across many chunk boundaries, with dense and sparse runs.
    rng = random.Random(11)
    events = []
    for k in range(4):
        t = 0
        for i in range(1500):
            t += rng.choice([1, 1, 2, 7, 20, 45, 60, 61] if k % 2 else [0, 1, 30, 59, 60])
            events.append((t, f"id-{k}-{i:05d}", k, "hot", rng.choice(TYPES[:2])))
    ev, _ = frames(spark, events, [])
    want = sorted(model_dedup(events))
    for chunk_seconds in (97, 250, 1000):
        got = sorted(tuple(r) for r in deduplicate_events(clean_events(ev), chunk_seconds=chunk_seconds).collect())
        assert got == want, chunk_seconds
        for window in (0, 30, 120):
            got_w = sorted(
                tuple(r) for r in deduplicate_events(clean_events(ev), window, chunk_seconds=chunk_seconds).collect()
            )
            assert got_w == sorted(model_dedup(events, window)), (chunk_seconds, window)
