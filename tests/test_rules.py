"""The de-duplication and attribution rules on small hand-written timelines.

Notation: ``c50`` is a click at 50 s, ``v`` a visit, ``p`` a purchase and
``i`` an impression, all for one advertiser and one user unless stated.
Counts are written (click, visit, purchase).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adcredit.operators.conform import clean_events
from adcredit.operators.dedup import deduplicate_events, flag_event_bursts
from adcredit.plans.analytics import attribute_events
from adcredit.plans.reports import attribution_reports, report_cells

from helpers import frames, parse_script

T0 = 1450631400  # base time (Unix seconds) of the small worked examples


def kept_of(spark, script, window=60):
    ev, _ = frames(spark, *parse_script(script))
    rows = deduplicate_events(clean_events(ev), window).collect()
    return sorted((r.event_type[0] + str(r.ts)) for r in rows)


def counts_of(spark, script, deduplicate=True, advertiser=1):
    ev, im = frames(spark, *parse_script(script, advertiser))
    cells = {r.event_type: r.events for r in report_cells(ev, im, deduplicate).collect()}
    return tuple(cells.get(t, 0) for t in ("click", "visit", "purchase"))


def test_gap_checks_are_inclusive(spark):
    # Gaps of 0 and 16 s are within the window; 100 s is not.
    ev, _ = frames(spark, *parse_script("c50 c50 c66 c166"))
    flags = [r.in_window for r in flag_event_bursts(clean_events(ev)).orderBy("ts", "event_id").collect()]
    assert flags == [False, True, True, False]


def test_close_times_collapse_to_first(spark):
    assert kept_of(spark, f"c{T0 + 50} c{T0 + 52} c{T0 + 66}") == [f"c{T0 + 50}"]


def test_type_and_advertiser_separate_groups(spark):
    events = [
        (T0 + 50, "a", 1, "u", "click"),
        (T0 + 52, "b", 1, "u", "click"),
        (T0 + 64, "c", 1, "u", "click"),
        (T0 + 66, "d", 1, "u", "purchase"),
        (T0 + 60, "e", 2, "u", "click"),
    ]
    ev, _ = frames(spark, events, [])
    got = sorted((r.advertiser_id, r.event_type, r.ts) for r in deduplicate_events(clean_events(ev)).collect())
    assert got == [(1, "click", T0 + 50), (1, "purchase", T0 + 66), (2, "click", T0 + 60)]


def test_specification_dedup_example(spark):
    assert kept_of(spark, "c50 c52 p64 c66") == ["c50", "p64"]


@pytest.mark.parametrize(
    "script,kept,counts",
    [
        ("c0 c60", ["c0"], (0, 0, 0)),
        ("c0 c61", ["c0", "c61"], (0, 0, 0)),
        ("c0 c40 c80 c120 c160", ["c0", "c160", "c80"], (0, 0, 0)),
        ("c59 c61", ["c59"], (0, 0, 0)),
        ("c5 c5", ["c5"], (0, 0, 0)),
        ("c0 i10 c20", ["c0"], (0, 0, 0)),
        ("i0 c1 p2", ["c1", "p2"], (1, 0, 0)),
        ("i0 i1 c2 v3", ["c2", "v3"], (1, 0, 0)),
        ("i0 c1 i2 v3", ["c1", "v3"], (1, 1, 0)),
        ("i5 c5", ["c5"], (0, 0, 0)),
        ("i5 c5 v6", ["c5", "v6"], (0, 1, 0)),
        ("i0 v5 c5", ["c5", "v5"], (1, 0, 0)),
        ("i0 p31536000", ["p31536000"], (0, 0, 1)),
        ("i0", [], (0, 0, 0)),
        ("c0", ["c0"], (0, 0, 0)),
        ("c0 i10 c20 v30", ["c0", "v30"], (0, 1, 0)),
        ("i0 c1 i100 c101", ["c1", "c101"], (2, 0, 0)),
    ],
)
def test_edge_cases(spark, script, kept, counts):
    assert kept_of(spark, script) == sorted(kept)
    assert counts_of(spark, script) == counts


def test_smaller_event_id_survives_a_tie(spark):
    events = [(5, "b", 1, "u", "click"), (5, "a", 1, "u", "click"), (5, "a", 1, "u", "click")]
    ev, _ = frames(spark, events, [])
    assert [r.event_id for r in deduplicate_events(clean_events(ev)).collect()] == ["a"]


def test_unsorted_timeline_without_dedup(spark):
    assert counts_of(spark, "i2 i4 c1 v3 c5 p7 c6", deduplicate=False) == (1, 1, 0)


def test_six_counts_with_zeros(spark):
    a_ev, a_im = parse_script("c1 i2 v3 i4 c5 c6 p7", 1, "a")
    b_ev, b_im = parse_script("i8 i9 p10", 2, "b")
    ev, im = frames(spark, a_ev + b_ev, a_im + b_im)
    from adcredit.operators.reports import pair_counts, user_attribution_counts
    from adcredit.plans.reports import attributed_seconds

    rows = user_attribution_counts(pair_counts(attributed_seconds(ev, im, deduplicate=False))).collect()
    got = sorted((r.advertiser_id, r.user_id, r.event_type, r["count"]) for r in rows)
    assert got == sorted(
        [
            (1, "a", "click", 1), (1, "a", "visit", 1), (1, "a", "purchase", 0),
            (2, "b", "click", 0), (2, "b", "visit", 0), (2, "b", "purchase", 1),
        ]
    )


def test_specification_attribution_example(spark):
    a1_ev, a1_im = parse_script("c48 i50 c52 c68", 1, "A")
    b1_ev, _ = parse_script("c64", 1, "B")
    a2_ev, _ = parse_script("c66", 2, "A")
    ev, im = frames(spark, a1_ev + b1_ev + a2_ev, a1_im)
    without = {(r.advertiser_id, r.event_type): (r.events, r.users) for r in report_cells(ev, im, False).collect()}
    assert without[(1, "click")] == (1, 1)
    assert without[(2, "click")] == (0, 0)
    stacked = attribution_reports(ev, im).collect()
    assert sorted((r.report, r.advertiser_id, r["count"]) for r in stacked) == sorted(
        [("count_of_events", a, 0) for a in (1, 2) for _ in range(3)]
    )


def test_unknown_types_and_nulls_are_not_clean(spark):
    events = [
        (1, "a", 1, "u", "Click"),
        (2, "b", 1, "u", "click "),
        (3, "c", 1, "u", "impression"),
        (4, None, 1, "u", "click"),
        (5, "e", 1, "u", "click"),
    ]
    ev, im = frames(spark, events, [(0, 1, 7, "u")])
    assert [r.ts for r in clean_events(ev).collect()] == [5]
    # The rejected rows never reach the timeline, so they cannot use up the impression.
    assert counts_of_frames(ev, im) == (1, 0, 0)


def counts_of_frames(ev, im):
    cells = {r.event_type: r.events for r in report_cells(ev, im).collect()}
    return tuple(cells.get(t, 0) for t in ("click", "visit", "purchase"))


def test_attribute_events_keeps_repeated_impressions(spark):
    ev, im = frames(spark, *parse_script("i0 i0 c1 v1"))
    rows = attribute_events(ev, im).orderBy("ts", "event_type").collect()
    assert [(r.ts, r.event_type, r.attributed) for r in rows] == [
        (0, "impression", False),
        (0, "impression", False),
        (1, "click", True),
        (1, "visit", False),
    ]


def test_empty_inputs_give_empty_reports(spark):
    ev, im = frames(spark, [], [])
    assert attribution_reports(ev, im).count() == 0


def test_row_order_and_partitioning_do_not_matter(spark, sf001):
    from adcredit.sources.tables import read_ad_events, read_ad_impressions

    ev, im = read_ad_events(spark, sf001), read_ad_impressions(spark, sf001)
    base = sorted(tuple(r) for r in attribution_reports(ev, im).collect())
    shuffled = sorted(
        tuple(r)
        for r in attribution_reports(
            ev.repartition(7, F.rand(3)).orderBy(F.rand(5)), im.repartition(3, F.rand(1))
        ).collect()
    )
    assert base == shuffled
