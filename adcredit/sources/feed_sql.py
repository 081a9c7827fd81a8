"""Reference SQL (DuckDB dialect) for the feed-line queries, over a ``feed_lines`` view.

A second, independent statement of the parsing rules in ``adcredit.sources.feed``
and of the batch job's output, used by the tests.
"""

from __future__ import annotations

from adcredit.plans.sql import STACKED_REPORTS_SELECT, dedup_ctes, timeline_ctes, with_ctes
from adcredit.sources.feed import FEED_SCHEMAS


def _unquote(x: str) -> str:
    return f"""(CASE WHEN length({x}) >= 2 AND starts_with({x}, '"') AND suffix({x}, '"')
                 THEN substr({x}, 2, length({x}) - 2) ELSE {x} END)"""


def _int_ok(x: str) -> str:
    return (
        f"({x} = '' OR (regexp_full_match({x}, '-?[0-9]+') "
        f"AND TRY_CAST({x} AS BIGINT) BETWEEN -2147483648 AND 2147483647))"
    )


def parse_ctes(feed: str) -> str:
    """CTEs lines_/fields_/typed_/status_<feed>; status_<feed> holds every line with status and typed columns."""
    schema = FEED_SCHEMAS[feed]
    n = len(schema)
    fields = ",\n    ".join(f"{_unquote(f'parts[{i + 1}]')} AS f{i}" for i in range(n))
    int_checks = " AND ".join(f"coalesce({_int_ok(f'f{i}')}, false)" for i, (_, is_int) in enumerate(schema) if is_int)
    typed = ",\n    ".join(
        f"CASE WHEN parses AND f{i} <> '' THEN {'CAST(f%d AS INTEGER)' % i if is_int else 'f%d' % i} END AS {name}"
        for i, (name, is_int) in enumerate(schema)
    )
    any_null = " OR ".join(f"{name} IS NULL" for name, _ in schema)
    unknown = (
        "WHEN event_type NOT IN ('click', 'visit', 'purchase') THEN 'unknown_event_type'" if feed == "events" else ""
    )
    return f"""
lines_{feed} AS (
  SELECT line_id, feed, file_name, line_no,
         CASE WHEN starts_with(l1, chr(65279)) THEN substr(l1, 2) ELSE l1 END AS norm
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS l1
        FROM feed_lines WHERE feed = '{feed}')
),
fields_{feed} AS (
  SELECT line_id, feed, file_name, line_no, norm = '' AS blank, len(parts) = {n} AS n_ok,
    {fields}
  FROM (SELECT *, string_split(norm, ',') AS parts FROM lines_{feed})
),
typed_{feed} AS (
  SELECT *,
    {typed}
  FROM (SELECT *, n_ok AND {int_checks} AS parses FROM fields_{feed})
),
status_{feed} AS (
  SELECT *, CASE WHEN blank THEN 'blank' WHEN NOT parses THEN 'malformed'
                 WHEN {any_null} THEN 'null_field' {unknown} ELSE 'valid' END AS status
  FROM typed_{feed}
)"""


PARSED = with_ctes(parse_ctes("events"), parse_ctes("impressions"))
ALL_LINES = """
all_status AS (
  SELECT line_id, feed, file_name, line_no, status, ts FROM status_events
  UNION ALL
  SELECT line_id, feed, file_name, line_no, status, ts FROM status_impressions
)"""
WITH_ALL = with_ctes(parse_ctes("events"), parse_ctes("impressions"), ALL_LINES)

READ_EVENTS_CSV_SQL = PARSED + """
SELECT line_id, ts, event_id, advertiser_id, user_id, event_type FROM status_events
WHERE status NOT IN ('blank', 'malformed')"""

READ_IMPRESSIONS_CSV_SQL = PARSED + """
SELECT line_id, ts, advertiser_id, creative_id, user_id FROM status_impressions
WHERE status NOT IN ('blank', 'malformed')"""

QUARANTINE_BAD_FEED_LINES_SQL = WITH_ALL + """
SELECT line_id, feed, file_name, line_no, status AS reason FROM all_status WHERE status NOT IN ('blank', 'valid')"""

FEED_FILE_AUDIT_SQL = WITH_ALL + """
SELECT file_name, any_value(feed) AS feed, count(*) AS lines,
  count(*) FILTER (WHERE status = 'blank') AS blank,
  count(*) FILTER (WHERE status = 'valid') AS loaded,
  count(*) FILTER (WHERE status NOT IN ('blank', 'valid')) AS rejected,
  min(ts) FILTER (WHERE status = 'valid') AS min_ts,
  max(ts) FILTER (WHERE status = 'valid') AS max_ts
FROM all_status GROUP BY file_name"""

INGEST_FEED_TO_TABLES_SQL = WITH_ALL + r"""
SELECT feed, CAST(regexp_extract(file_name, '/(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS landing_date,
  count(*) AS lines,
  count(*) FILTER (WHERE status = 'valid') AS loaded,
  count(*) FILTER (WHERE status NOT IN ('blank', 'valid')) AS rejected,
  count(*) FILTER (WHERE status = 'blank') AS blank
FROM all_status GROUP BY ALL"""

LATE_LANDING_REPORT_SQL = WITH_ALL + r"""
, hours AS (
  SELECT feed, ts,
    epoch(strptime(regexp_extract(file_name, '_(\d{10})(?:_[^/]*)?\.[^/.]*$', 1), '%Y%m%d%H')) AS hour_start
  FROM all_status WHERE status = 'valid'
)
SELECT feed, CAST(to_timestamp(hour_start) AT TIME ZONE 'UTC' AS DATE) AS landing_date, count(*) AS row_count,
  count(*) FILTER (WHERE hour_start - ts > 3600) AS late_hour,
  count(*) FILTER (WHERE hour_start - ts > 86400) AS late_day,
  CAST(max(hour_start - ts) AS BIGINT) AS max_lateness
FROM hours GROUP BY ALL"""

FEED_CLEAN_CTES = """
clean_events AS (
  SELECT ts, event_id, advertiser_id, user_id, event_type FROM status_events WHERE status = 'valid'
),
clean_impressions AS (
  SELECT ts, advertiser_id, creative_id, user_id FROM status_impressions WHERE status = 'valid'
)"""

ATTRIBUTION_JOB_SQL = (
    with_ctes(parse_ctes("events"), parse_ctes("impressions"), FEED_CLEAN_CTES, dedup_ctes(60), timeline_ctes("kept"))
    + STACKED_REPORTS_SELECT
)
