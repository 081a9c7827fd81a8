"""Reference SQL (DuckDB dialect) stating what the attribution queries return.

These run over views named after the stored tables (``ad_events``,
``ad_impressions``, ...). They are a second, independent statement of each
rule, written the obvious row-by-row way, and the tests compare the Spark
plans against them. De-duplication is a recursive walk down each group's rows;
attribution is a ``lag`` over the full, un-collapsed timeline.
"""

from __future__ import annotations

CLEAN_CTES = """
clean_events AS (
  SELECT ts, event_id, advertiser_id, user_id, event_type FROM ad_events
  WHERE ts IS NOT NULL AND event_id IS NOT NULL AND advertiser_id IS NOT NULL
    AND user_id IS NOT NULL AND event_type IN ('click', 'visit', 'purchase')
),
clean_impressions AS (
  SELECT ts, advertiser_id, creative_id, user_id FROM ad_impressions
  WHERE ts IS NOT NULL AND advertiser_id IS NOT NULL AND creative_id IS NOT NULL AND user_id IS NOT NULL
)"""


def dedup_ctes(window_seconds: int = 60, name: str = "kept") -> str:
    """CTEs numbered_<name>, walk_<name> and <name>: the kept clean events for one window."""
    return f"""
numbered_{name} AS (
  SELECT *, row_number() OVER (
    PARTITION BY advertiser_id, user_id, event_type ORDER BY ts, event_id) AS rn
  FROM clean_events
),
walk_{name} AS (
  SELECT advertiser_id, user_id, event_type, rn, ts, event_id, CAST(ts AS BIGINT) AS anchor,
         event_id AS anchor_id, true AS kept
  FROM numbered_{name} WHERE rn = 1
  UNION ALL
  SELECT n.advertiser_id, n.user_id, n.event_type, n.rn, n.ts, n.event_id,
         CASE WHEN n.ts - w.anchor > {window_seconds} THEN CAST(n.ts AS BIGINT) ELSE w.anchor END,
         CASE WHEN n.ts - w.anchor > {window_seconds} THEN n.event_id ELSE w.anchor_id END,
         n.ts - w.anchor > {window_seconds}
  FROM walk_{name} w JOIN numbered_{name} n
    ON n.advertiser_id = w.advertiser_id AND n.user_id = w.user_id
   AND n.event_type = w.event_type AND n.rn = w.rn + 1
),
{name} AS (
  SELECT ts, event_id, advertiser_id, user_id, event_type, rn FROM walk_{name} WHERE kept
)"""


def timeline_ctes(event_source: str = "kept") -> str:
    """timeline, flagged, pairs, user_counts, count_of_events and count_of_users over ``event_source``."""
    return TIMELINE_TEMPLATE.replace("{event_source}", event_source)


TIMELINE_TEMPLATE = """
timeline AS (
  SELECT ts, advertiser_id, user_id, event_type FROM {event_source}
  UNION ALL
  SELECT ts, advertiser_id, user_id, 'impression' FROM clean_impressions
),
flagged AS (
  SELECT ts, advertiser_id, user_id, event_type,
    event_type <> 'impression' AND coalesce(lag(event_type) OVER (
      PARTITION BY advertiser_id, user_id
      ORDER BY ts, CASE WHEN event_type = 'impression' THEN 1 ELSE 0 END, event_type) = 'impression', false)
      AS attributed,
    lag(ts) OVER (
      PARTITION BY advertiser_id, user_id
      ORDER BY ts, CASE WHEN event_type = 'impression' THEN 1 ELSE 0 END, event_type) AS prev_ts
  FROM timeline
),
pairs AS (SELECT DISTINCT advertiser_id, user_id FROM timeline),
user_counts AS (
  SELECT p.advertiser_id, p.user_id, p.event_type, CAST(count(f.ts) AS INTEGER) AS count
  FROM (SELECT advertiser_id, user_id, unnest(['click', 'visit', 'purchase']) AS event_type FROM pairs) p
  LEFT JOIN flagged f
    ON f.advertiser_id = p.advertiser_id AND f.user_id = p.user_id
   AND f.event_type = p.event_type AND f.attributed
  GROUP BY p.advertiser_id, p.user_id, p.event_type
),
count_of_events AS (
  SELECT advertiser_id, event_type, CAST(sum(count) AS INTEGER) AS count FROM user_counts
  GROUP BY advertiser_id, event_type
),
count_of_users AS (
  SELECT advertiser_id, event_type, CAST(count(DISTINCT user_id) AS INTEGER) AS count FROM user_counts
  WHERE count <> 0 GROUP BY advertiser_id, event_type
)"""


def with_ctes(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(p.strip("\n") for p in parts) + "\n"


TIMELINE_CTES = timeline_ctes("kept")
BASE = with_ctes(CLEAN_CTES, dedup_ctes(60), TIMELINE_CTES)

DEDUPLICATE_EVENTS_SQL = with_ctes(CLEAN_CTES, dedup_ctes(60)) + (
    "SELECT ts, event_id, advertiser_id, user_id, event_type FROM kept"
)

BUILD_TIMELINE_SQL = BASE + "SELECT ts, advertiser_id, user_id, event_type FROM timeline"

MERGE_TIMELINE_SQL = with_ctes(CLEAN_CTES) + """
SELECT ts, advertiser_id, user_id, event_type FROM clean_events
UNION ALL
SELECT ts, advertiser_id, user_id, 'impression' FROM clean_impressions"""

IMPRESSIONS_TO_TIMELINE_SQL = with_ctes(CLEAN_CTES) + (
    "SELECT ts, advertiser_id, user_id, 'impression' AS event_type FROM clean_impressions"
)

ATTRIBUTE_EVENTS_SQL = BASE + "SELECT ts, advertiser_id, user_id, event_type, attributed FROM flagged"

USER_ATTRIBUTION_COUNTS_SQL = BASE + "SELECT advertiser_id, user_id, event_type, count FROM user_counts"

COUNT_OF_EVENTS_SQL = BASE + "SELECT advertiser_id, event_type, count FROM count_of_events"

COUNT_OF_USERS_SQL = BASE + "SELECT advertiser_id, event_type, count FROM count_of_users"

COUNT_OF_USERS_WITH_ZEROS_SQL = BASE + """
SELECT e.advertiser_id, e.event_type, CAST(coalesce(u.count, 0) AS INTEGER) AS count
FROM count_of_events e LEFT JOIN count_of_users u USING (advertiser_id, event_type)"""

STACKED_REPORTS_SELECT = """
SELECT 'count_of_events' AS report, advertiser_id, event_type, count FROM count_of_events
UNION ALL
SELECT 'count_of_users' AS report, advertiser_id, event_type, count FROM count_of_users"""

ATTRIBUTION_REPORTS_SQL = BASE + STACKED_REPORTS_SELECT

ATTRIBUTED_EVENT_DETAILS_SQL = BASE + """
SELECT ts, advertiser_id, user_id, event_type, prev_ts AS impression_ts,
       CAST(ts - prev_ts AS BIGINT) AS delay_seconds
FROM flagged WHERE attributed"""

# ---------------------------------------------------------------- shared extras

ATTRIBUTED_CTE = """
attributed AS (
  SELECT f.ts, f.advertiser_id, f.user_id, f.event_type, f.prev_ts AS impression_ts,
         CAST(f.ts - f.prev_ts AS BIGINT) AS delay_seconds
  FROM flagged f WHERE f.attributed
)"""

WITH_ATTRIBUTED = with_ctes(CLEAN_CTES, dedup_ctes(60), TIMELINE_CTES, ATTRIBUTED_CTE)


def _utc_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400) AS INTEGER))"


def _utc_hour(col: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({col} - ({col} % 3600) AS BIGINT)))"


# ---------------------------------------------------------------- de-duplication

FLAG_EVENT_BURSTS_SQL = with_ctes(CLEAN_CTES) + """
, ordered AS (
  SELECT *, lag(ts) OVER (PARTITION BY advertiser_id, user_id, event_type ORDER BY ts, event_id) AS prev_ts
  FROM clean_events
), flags AS (
  SELECT *, coalesce(ts - prev_ts <= 60, false) AS in_window FROM ordered
)
SELECT ts, event_id, advertiser_id, user_id, event_type, in_window,
  CAST(sum(CASE WHEN in_window THEN 0 ELSE 1 END) OVER (
    PARTITION BY advertiser_id, user_id, event_type ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS burst
FROM flags"""

REMOVED_DUPLICATE_EVENTS_SQL = with_ctes(CLEAN_CTES, dedup_ctes(60)) + """
SELECT ts, event_id, advertiser_id, user_id, event_type, CAST(anchor AS INTEGER) AS anchor_ts,
       anchor_id AS anchor_event_id
FROM walk_kept WHERE NOT kept"""

DEDUP_COUNTS_BY_TYPE_SQL = with_ctes(CLEAN_CTES, dedup_ctes(60)) + """
SELECT c.advertiser_id, c.event_type, c.clean_events, coalesce(k.kept, 0) AS kept,
       c.clean_events - coalesce(k.kept, 0) AS removed
FROM (SELECT advertiser_id, event_type, count(*) AS clean_events FROM clean_events GROUP BY ALL) c
LEFT JOIN (SELECT advertiser_id, event_type, count(*) AS kept FROM kept GROUP BY ALL) k
  USING (advertiser_id, event_type)"""

DEDUP_WINDOW_SWEEP_SQL = with_ctes(
    CLEAN_CTES, *[dedup_ctes(w, f"kept_{w}") for w in (0, 30, 60, 120, 300)]
) + "\nUNION ALL\n".join(
    f"SELECT CAST({w} AS INTEGER) AS window_seconds, count(*) AS kept FROM kept_{w}" for w in (0, 30, 60, 120, 300)
)

# ---------------------------------------------------------------- attribution reports

REPORTS_FROM_TIMELINE_SQL = with_ctes(CLEAN_CTES, timeline_ctes("clean_events")) + STACKED_REPORTS_SELECT

ADVERTISER_ATTRIBUTION_REPORT_SQL = (
    BASE + "SELECT * FROM (" + STACKED_REPORTS_SELECT + ") WHERE advertiser_id = 17"
)

ATTRIBUTION_REPORT_FOR_PERIOD_SQL = WITH_ATTRIBUTED + """
, in_period AS (SELECT * FROM attributed WHERE ts >= 1772928000 AND ts < 1773532800),
advertisers AS (SELECT DISTINCT advertiser_id FROM timeline),
cells AS (
  SELECT a.advertiser_id, t.event_type,
         CAST(count(p.ts) AS INTEGER) AS events, CAST(count(DISTINCT p.user_id) AS INTEGER) AS users
  FROM advertisers a CROSS JOIN (SELECT unnest(['click', 'visit', 'purchase']) AS event_type) t
  LEFT JOIN in_period p ON p.advertiser_id = a.advertiser_id AND p.event_type = t.event_type
  GROUP BY ALL
)
SELECT 'count_of_events' AS report, advertiser_id, event_type, events AS count FROM cells
UNION ALL
SELECT 'count_of_users', advertiser_id, event_type, users FROM cells WHERE users > 0"""

ATTRIBUTION_BY_CREATIVE_SQL = WITH_ATTRIBUTED + """
, imp_min AS (
  SELECT advertiser_id, user_id, ts, min(creative_id) AS creative_id FROM clean_impressions GROUP BY ALL
), credit AS (
  SELECT a.advertiser_id, m.creative_id, a.event_type
  FROM attributed a JOIN imp_min m
    ON m.advertiser_id = a.advertiser_id AND m.user_id = a.user_id AND m.ts = a.impression_ts
), served AS (
  SELECT advertiser_id, creative_id, count(*) AS impressions FROM clean_impressions GROUP BY ALL
)
SELECT s.advertiser_id, s.creative_id, s.impressions,
  count(c.event_type) FILTER (WHERE c.event_type = 'click') AS clicks,
  count(c.event_type) FILTER (WHERE c.event_type = 'visit') AS visits,
  count(c.event_type) FILTER (WHERE c.event_type = 'purchase') AS purchases
FROM served s LEFT JOIN credit c USING (advertiser_id, creative_id)
GROUP BY s.advertiser_id, s.creative_id, s.impressions"""

ATTRIBUTION_RATE_SQL = WITH_ATTRIBUTED + """
, k AS (SELECT advertiser_id, event_type, count(*) AS kept_events FROM kept GROUP BY ALL),
a AS (SELECT advertiser_id, event_type, count(*) AS attributed FROM attributed GROUP BY ALL)
SELECT k.advertiser_id, k.event_type, k.kept_events, coalesce(a.attributed, 0) AS attributed,
       CAST(coalesce(a.attributed, 0) AS DOUBLE) / k.kept_events AS rate
FROM k LEFT JOIN a USING (advertiser_id, event_type)"""

TIME_TO_ATTRIBUTION_STATS_SQL = WITH_ATTRIBUTED + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id, event_type ORDER BY delay_seconds) AS r,
         count(*) OVER (PARTITION BY advertiser_id, event_type) AS n
  FROM attributed
)
SELECT advertiser_id, event_type, max(n) AS n, min(delay_seconds) AS min_delay, max(delay_seconds) AS max_delay,
       avg(delay_seconds) AS avg_delay,
       max(delay_seconds) FILTER (WHERE r = CAST(ceil(n / 2.0) AS BIGINT)) AS median_delay
FROM ranked GROUP BY ALL"""

IMPRESSION_UTILIZATION_SQL = WITH_ATTRIBUTED + """
, i AS (SELECT advertiser_id, count(*) AS impressions FROM clean_impressions GROUP BY ALL),
a AS (SELECT advertiser_id, count(*) AS credited FROM attributed GROUP BY ALL)
SELECT i.advertiser_id, i.impressions, coalesce(a.credited, 0) AS credited,
       CAST(coalesce(a.credited, 0) AS DOUBLE) / i.impressions AS share
FROM i LEFT JOIN a USING (advertiser_id)"""

ADVERTISER_REACH_SQL = WITH_ATTRIBUTED + """
SELECT advertiser_id,
  (SELECT count(DISTINCT user_id) FROM clean_impressions i WHERE i.advertiser_id = t.advertiser_id) AS reached_users,
  (SELECT count(*) FROM clean_impressions i WHERE i.advertiser_id = t.advertiser_id) AS impressions,
  (SELECT count(DISTINCT user_id) FROM attributed a WHERE a.advertiser_id = t.advertiser_id) AS attributed_users
FROM (SELECT DISTINCT advertiser_id FROM timeline) t"""

CROSS_TYPE_USER_COUNTS_SQL = BASE + """
SELECT advertiser_id,
  (SELECT sum(count) FROM count_of_users u WHERE u.advertiser_id = d.advertiser_id) AS sum_of_type_users,
  d.distinct_users,
  (SELECT sum(count) FROM count_of_users u WHERE u.advertiser_id = d.advertiser_id) - d.distinct_users AS overlap
FROM (SELECT advertiser_id, count(DISTINCT user_id) AS distinct_users FROM user_counts WHERE count > 0
      GROUP BY advertiser_id) d"""

PIVOTED_ATTRIBUTION_REPORT_SQL = BASE + """
SELECT e.advertiser_id,
  CAST(max(e.count) FILTER (WHERE e.event_type = 'click') AS INTEGER) AS click_events,
  CAST(max(e.count) FILTER (WHERE e.event_type = 'visit') AS INTEGER) AS visit_events,
  CAST(max(e.count) FILTER (WHERE e.event_type = 'purchase') AS INTEGER) AS purchase_events,
  CAST(coalesce(max(u.count) FILTER (WHERE e.event_type = 'click'), 0) AS INTEGER) AS click_users,
  CAST(coalesce(max(u.count) FILTER (WHERE e.event_type = 'visit'), 0) AS INTEGER) AS visit_users,
  CAST(coalesce(max(u.count) FILTER (WHERE e.event_type = 'purchase'), 0) AS INTEGER) AS purchase_users
FROM count_of_events e LEFT JOIN count_of_users u USING (advertiser_id, event_type)
GROUP BY e.advertiser_id"""

ATTRIBUTION_REPORT_ROLLUP_SQL = BASE + """
SELECT advertiser_id, event_type, CAST(sum(count) AS BIGINT) AS count_of_events,
       count(DISTINCT CASE WHEN count > 0 THEN CAST(advertiser_id AS VARCHAR) || '|' || user_id END) AS count_of_users
FROM user_counts
GROUP BY ROLLUP (advertiser_id, event_type)"""

DEDUP_EFFECT_ON_REPORTS_SQL = with_ctes(
    CLEAN_CTES, dedup_ctes(60), TIMELINE_CTES,
    timeline_ctes("clean_events")
    .replace("timeline AS", "timeline_raw AS").replace("FROM timeline", "FROM timeline_raw")
    .replace("flagged", "flagged_raw").replace("pairs", "pairs_raw").replace("user_counts", "user_counts_raw")
    .replace("count_of_events", "count_of_events_raw").replace("count_of_users", "count_of_users_raw"),
) + """
SELECT d.advertiser_id, d.event_type, d.count AS with_dedup, coalesce(r.count, 0) AS without_dedup,
       CAST(coalesce(r.count, 0) - d.count AS INTEGER) AS difference
FROM count_of_events d LEFT JOIN count_of_events_raw r USING (advertiser_id, event_type)"""

ATTRIBUTION_OUTCOMES_SQL = BASE + """
, ev AS (
  SELECT f.*, (
    SELECT count(*) FROM clean_impressions i
    WHERE i.advertiser_id = f.advertiser_id AND i.user_id = f.user_id AND i.ts < f.ts) > 0 AS prior
  FROM flagged f WHERE f.event_type <> 'impression'
)
SELECT advertiser_id, event_type,
  CASE WHEN attributed THEN 'attributed' WHEN prior THEN 'impression_used' ELSE 'no_prior_impression' END AS outcome,
  count(*) AS events
FROM ev GROUP BY ALL"""

HOURLY_EVENT_COUNTS_SQL = BASE + f"""
SELECT {_utc_hour('ts')} AS hour_start, advertiser_id, event_type, count(*) AS events,
       count(*) FILTER (WHERE attributed) AS attributed
FROM flagged WHERE event_type <> 'impression' GROUP BY ALL"""

DAILY_ATTRIBUTION_REPORT_SQL = WITH_ATTRIBUTED + f"""
SELECT {_utc_date('ts')} AS report_date, advertiser_id, event_type,
       CAST(count(*) AS INTEGER) AS count_of_events, CAST(count(DISTINCT user_id) AS INTEGER) AS count_of_users
FROM attributed GROUP BY ALL"""

DAILY_VOLUME_SQL = WITH_ATTRIBUTED + f"""
, d AS (
  SELECT {_utc_date('ts')} AS event_date, 1 AS raw_events,
    CASE WHEN ts IS NOT NULL AND event_id IS NOT NULL AND advertiser_id IS NOT NULL AND user_id IS NOT NULL
         AND event_type IN ('click', 'visit', 'purchase') THEN 1 ELSE 0 END AS clean_events,
    0 AS kept_events, 0 AS impressions, 0 AS attributed
  FROM ad_events WHERE ts IS NOT NULL
  UNION ALL
  SELECT {_utc_date('ts')}, 0, 0, 0,
    CASE WHEN advertiser_id IS NOT NULL AND creative_id IS NOT NULL AND user_id IS NOT NULL THEN 1 ELSE 0 END, 0
  FROM ad_impressions WHERE ts IS NOT NULL
  UNION ALL
  SELECT {_utc_date('ts')}, 0, 0, 1, 0, 0 FROM kept
  UNION ALL
  SELECT {_utc_date('ts')}, 0, 0, 0, 0, 1 FROM attributed
)
SELECT event_date, CAST(sum(raw_events) AS BIGINT) AS raw_events, CAST(sum(clean_events) AS BIGINT) AS clean_events,
       CAST(sum(kept_events) AS BIGINT) AS kept_events, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(attributed) AS BIGINT) AS attributed
FROM d GROUP BY event_date"""

TOP_ADVERTISERS_BY_ATTRIBUTED_EVENTS_SQL = WITH_ATTRIBUTED + """
SELECT * FROM (
  SELECT advertiser_id, count(*) AS attributed,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM attributed GROUP BY advertiser_id
) WHERE rank <= 10"""

TOP_USERS_PER_ADVERTISER_SQL = WITH_ATTRIBUTED + """
SELECT * FROM (
  SELECT advertiser_id, user_id, count(*) AS attributed,
         CAST(rank() OVER (PARTITION BY advertiser_id ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM attributed GROUP BY advertiser_id, user_id
) WHERE rank <= 5"""

HOT_KEY_REPORT_SQL = BASE + """
SELECT * FROM (
  SELECT advertiser_id, user_id,
    count(*) FILTER (WHERE event_type <> 'impression') AS events,
    count(*) FILTER (WHERE event_type = 'impression') AS impressions,
    count(*) AS row_count,
    CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM timeline) AS share,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM timeline GROUP BY advertiser_id, user_id
) WHERE rank <= 20"""

IMPRESSION_FREQUENCY_DISTRIBUTION_SQL = with_ctes(CLEAN_CTES) + """
SELECT advertiser_id, k AS impressions_per_user, count(*) AS users
FROM (SELECT advertiser_id, user_id, count(*) AS k FROM clean_impressions GROUP BY ALL) GROUP BY ALL"""

# ---------------------------------------------------------------- data quality

UNKNOWN_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS row_count FROM ad_events
WHERE event_type IS NULL OR event_type NOT IN ('click', 'visit', 'purchase')
GROUP BY event_type"""

CONFLICTING_EVENT_IDS_SQL = """
SELECT event_id, sum(n) AS row_count, count(*) AS distinct_rows FROM (
  SELECT ts, event_id, advertiser_id, user_id, event_type, count(*) AS n FROM ad_events
  WHERE event_id IS NOT NULL GROUP BY ALL
) GROUP BY event_id HAVING count(*) >= 2"""

CASE_VARIANT_USER_IDS_SQL = """
WITH ids AS (
  SELECT user_id FROM ad_events WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id FROM ad_impressions WHERE user_id IS NOT NULL
), spell AS (SELECT user_id, count(*) AS n FROM ids GROUP BY user_id)
SELECT translate(user_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_key,
       count(*) AS spellings, sum(n) AS row_count
FROM spell GROUP BY 1 HAVING count(*) >= 2"""

CONFORM_EVENTS_SQL = """
SELECT ts, event_id, advertiser_id, user_id, event_type,
  CASE WHEN ts IS NULL OR event_id IS NULL OR advertiser_id IS NULL OR user_id IS NULL OR event_type IS NULL
       THEN 'null_field'
       WHEN event_type NOT IN ('click', 'visit', 'purchase') THEN 'unknown_event_type' END AS reason
FROM ad_events"""

CONFORM_IMPRESSIONS_SQL = """
SELECT ts, advertiser_id, creative_id, user_id,
  CASE WHEN ts IS NULL OR advertiser_id IS NULL OR creative_id IS NULL OR user_id IS NULL
       THEN 'null_field' END AS reason
FROM ad_impressions"""

_UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

EVENT_QUALITY_PROFILE_SQL = f"""
WITH e AS (SELECT * FROM ad_events), i AS (SELECT * FROM ad_impressions)
SELECT 'ad_events' AS table_name, measure, value FROM (
  SELECT
    count(*) AS "rows",
    (SELECT count(*) FROM (SELECT DISTINCT * FROM e)) AS distinct_rows,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE event_id IS NULL) AS null_event_id,
    count(*) FILTER (WHERE advertiser_id IS NULL) AS null_advertiser_id,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
    count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
    count(*) FILTER (WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '{_UUID}')) AS bad_user_id,
    count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('click', 'visit', 'purchase'))
      AS bad_event_type
  FROM e
) UNPIVOT (value FOR measure IN (*))
UNION ALL
SELECT 'ad_impressions', measure, value FROM (
  SELECT
    count(*) AS "rows",
    (SELECT count(*) FROM (SELECT DISTINCT * FROM i)) AS distinct_rows,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE advertiser_id IS NULL) AS null_advertiser_id,
    count(*) FILTER (WHERE creative_id IS NULL) AS null_creative_id,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
    count(*) FILTER (WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '{_UUID}')) AS bad_user_id
  FROM i
) UNPIVOT (value FOR measure IN (*))"""

# ---------------------------------------------------------------- published report

LATEST_PUBLISHED_COUNTS_SQL = """
SELECT report_date, advertiser_id, event_type, count_of_events, count_of_users, published_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY report_date, advertiser_id, event_type
    ORDER BY published_at DESC, count_of_events DESC, count_of_users DESC) AS r
  FROM published_daily_counts
) WHERE r = 1"""

PUBLISHED_VS_RECOMPUTED_DIFF_SQL = WITH_ATTRIBUTED + f"""
, pub AS ({LATEST_PUBLISHED_COUNTS_SQL}),
rec AS (
  SELECT * FROM (
    SELECT {_utc_date('ts')} AS report_date, advertiser_id, event_type,
           CAST(count(*) AS INTEGER) AS recomputed_events, CAST(count(DISTINCT user_id) AS INTEGER) AS recomputed_users
    FROM attributed GROUP BY ALL
  ) WHERE report_date IN (SELECT report_date FROM published_daily_counts)
)
SELECT coalesce(p.report_date, r.report_date) AS report_date,
       coalesce(p.advertiser_id, r.advertiser_id) AS advertiser_id,
       coalesce(p.event_type, r.event_type) AS event_type,
       p.count_of_events AS published_events, p.count_of_users AS published_users,
       r.recomputed_events, r.recomputed_users,
       CASE WHEN r.report_date IS NULL THEN 'only_published'
            WHEN p.report_date IS NULL THEN 'only_recomputed' ELSE 'differs' END AS status
FROM pub p FULL OUTER JOIN rec r
  ON p.report_date = r.report_date AND p.advertiser_id = r.advertiser_id AND p.event_type = r.event_type
WHERE r.report_date IS NULL OR p.report_date IS NULL
   OR p.count_of_events <> r.recomputed_events OR p.count_of_users <> r.recomputed_users"""

CLEAN_HOURLY_EVENT_COUNTS_SQL = with_ctes(CLEAN_CTES) + f"""
SELECT {_utc_hour('ts')} AS hour_start, advertiser_id, event_type, count(*) AS events
FROM clean_events GROUP BY ALL"""

UPSERT_PUBLISHED_DAILY_COUNTS_SQL = WITH_ATTRIBUTED + f"""
, fresh AS (
  SELECT {_utc_date('ts')} AS report_date, advertiser_id, event_type,
         CAST(count(*) AS INTEGER) AS count_of_events, CAST(count(DISTINCT user_id) AS INTEGER) AS count_of_users,
         TIMESTAMP '2026-03-29 00:00:00' AS published_at
  FROM attributed GROUP BY ALL
), current AS ({LATEST_PUBLISHED_COUNTS_SQL})
SELECT * FROM fresh
UNION ALL
SELECT c.report_date, c.advertiser_id, c.event_type, c.count_of_events, c.count_of_users,
       CAST(c.published_at AS TIMESTAMP) FROM current c
WHERE NOT EXISTS (
  SELECT 1 FROM fresh f
  WHERE f.report_date = c.report_date AND f.advertiser_id = c.advertiser_id AND f.event_type = c.event_type)"""

USER_TIMELINES_SQL = BASE + """
SELECT advertiser_id, user_id,
  list(struct_pack(ts := ts, event_type := event_type, attributed := attributed)
       ORDER BY ts, CASE WHEN event_type = 'impression' THEN 1 ELSE 0 END, event_type) AS entries,
  count(*) AS n_rows
FROM flagged GROUP BY advertiser_id, user_id"""

REPORT_INVARIANT_CHECKS_SQL = WITH_ATTRIBUTED + """
SELECT 'users_exceed_events' AS check_name, CAST(count(*) AS BIGINT) AS violations
FROM count_of_users u JOIN count_of_events e USING (advertiser_id, event_type) WHERE u.count > e.count
UNION ALL
SELECT 'attributed_exceed_impressions', CAST(count(*) AS BIGINT) FROM (
  SELECT a.advertiser_id,
    (SELECT count(*) FROM attributed x WHERE x.advertiser_id = a.advertiser_id) AS n_attr,
    (SELECT count(*) FROM clean_impressions i WHERE i.advertiser_id = a.advertiser_id) AS n_imp
  FROM (SELECT DISTINCT advertiser_id FROM timeline) a
) WHERE n_attr > n_imp
UNION ALL
SELECT 'kept_events_too_close', CAST(count(*) AS BIGINT) FROM (
  SELECT ts - lag(ts) OVER (PARTITION BY advertiser_id, user_id, event_type ORDER BY ts) AS gap FROM kept
) WHERE gap <= 60
UNION ALL
SELECT 'missing_type_rows', CAST(count(*) AS BIGINT) FROM (
  SELECT advertiser_id FROM count_of_events GROUP BY advertiser_id HAVING count(*) < 3
)
UNION ALL
SELECT 'report_total_mismatch',
  CAST(CASE WHEN (SELECT coalesce(sum(count), 0) FROM count_of_events) <> (SELECT count(*) FROM attributed)
       THEN 1 ELSE 0 END AS BIGINT)"""

# ---------------------------------------------------------------- audiences and traffic

ADVERTISER_AUDIENCE_OVERLAP_SQL = with_ctes(CLEAN_CTES) + """
, seen AS (SELECT DISTINCT advertiser_id, user_id FROM clean_impressions),
sizes AS (SELECT advertiser_id, count(*) AS users FROM seen GROUP BY advertiser_id),
shared AS (
  SELECT a.advertiser_id AS advertiser_a, b.advertiser_id AS advertiser_b, count(*) AS shared_users
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.advertiser_id < b.advertiser_id
  GROUP BY a.advertiser_id, b.advertiser_id
)
SELECT advertiser_a, advertiser_b, a.users AS users_a, b.users AS users_b, shared_users,
       shared_users / (a.users + b.users - shared_users) AS overlap
FROM shared JOIN sizes a ON a.advertiser_id = advertiser_a JOIN sizes b ON b.advertiser_id = advertiser_b"""

TIME_TO_CONVERSION_SURVIVAL_SQL = BASE + """
, starts AS (
  SELECT advertiser_id, user_id, min(ts) AS first_ad FROM timeline WHERE event_type = 'impression' GROUP BY ALL
), followed AS (
  SELECT s.advertiser_id, s.user_id, first_ad, min(t.ts) AS bought
  FROM starts s LEFT JOIN timeline t
    ON t.advertiser_id = s.advertiser_id AND t.user_id = s.user_id AND t.event_type = 'purchase' AND t.ts > first_ad
  GROUP BY ALL
), durations AS (
  SELECT advertiser_id, bought, CAST(coalesce(bought, (SELECT max(ts) FROM timeline)) - first_ad AS BIGINT) AS seconds
  FROM followed
), steps AS (
  SELECT advertiser_id, seconds, count(*) AS conversions FROM durations WHERE bought IS NOT NULL GROUP BY ALL
), risks AS (
  SELECT s.advertiser_id, s.seconds, s.conversions, count(*) AS at_risk
  FROM steps s JOIN durations d ON d.advertiser_id = s.advertiser_id AND d.seconds >= s.seconds GROUP BY ALL
)
SELECT advertiser_id, seconds, at_risk, conversions,
       product(1 - conversions / at_risk) OVER (PARTITION BY advertiser_id ORDER BY seconds) AS unconverted_share
FROM risks"""

FREQUENCY_CAP_SIMULATION_SQL = BASE + """
, caps AS (SELECT unnest([1, 2, 3, 5, 10]) AS daily_cap),
numbered_ads AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_id, user_id, floor(ts / 86400) ORDER BY ts) AS nth
  FROM clean_impressions
), capped AS (
  SELECT daily_cap, ts, advertiser_id, user_id, event_type FROM kept, caps
  UNION ALL
  SELECT daily_cap, ts, advertiser_id, user_id, 'impression' FROM numbered_ads, caps WHERE nth <= daily_cap
), decided AS (
  SELECT daily_cap, advertiser_id, event_type, lag(event_type) OVER (
    PARTITION BY daily_cap, advertiser_id, user_id
    ORDER BY ts, CASE WHEN event_type = 'impression' THEN 1 ELSE 0 END, event_type) AS before
  FROM capped
), under_cap AS (
  SELECT daily_cap, advertiser_id, count(*) FILTER (event_type = 'impression') AS shown,
         count(*) FILTER (event_type <> 'impression' AND before = 'impression') AS attributed
  FROM decided GROUP BY ALL
), without_cap AS (
  SELECT advertiser_id, count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (attributed) AS attributed
  FROM flagged GROUP BY advertiser_id
)
SELECT w.advertiser_id, daily_cap, impressions, impressions - shown AS impressions_saved,
       w.attributed AS attributed_events, w.attributed - u.attributed AS events_lost
FROM without_cap w JOIN under_cap u ON u.advertiser_id = w.advertiser_id WHERE impressions > 0"""

AUTOMATED_TRAFFIC_REPORT_SQL = BASE + """
, spans AS (
  SELECT user_id, advertiser_id, count(*) OVER (
    PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND 86399 FOLLOWING) AS in_span
  FROM clean_impressions
)
SELECT user_id, max(in_span) AS peak_impressions, count(*) AS impressions, count(DISTINCT advertiser_id) AS advertisers,
       (SELECT count(*) FROM flagged f WHERE f.user_id = s.user_id AND f.attributed) AS attributed_events
FROM spans s GROUP BY user_id HAVING max(in_span) > 100"""

SUMMARIZE_HISTORY_BEFORE_CUTOFF_SQL = BASE + """
SELECT advertiser_id, user_id,
  CASE WHEN max(ts) FILTER (event_type = 'impression') = max(ts) THEN max(ts) END AS open_impression_ts,
  max(ts) FILTER (event_type = 'click') AS last_click_ts,
  max(ts) FILTER (event_type = 'visit') AS last_visit_ts,
  max(ts) FILTER (event_type = 'purchase') AS last_purchase_ts,
  count(*) FILTER (event_type = 'click' AND attributed) AS clicks,
  count(*) FILTER (event_type = 'visit' AND attributed) AS visits,
  count(*) FILTER (event_type = 'purchase' AND attributed) AS purchases
FROM flagged WHERE ts < 1773532800 GROUP BY advertiser_id, user_id"""
