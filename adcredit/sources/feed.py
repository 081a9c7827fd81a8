"""Parsing landed CSV feed lines into typed events and impressions.

Both feeds land as headerless, comma-separated files with fixed positional
schemas:

* events: ``ts,event_id,advertiser_id,user_id,event_type``
* impressions: ``ts,advertiser_id,creative_id,user_id``

The lines are parsed with built-in string expressions, one line per row, so
parsing is a narrow, fully parallel projection that never fails the job: a
line that does not fit is classified (``malformed``), not thrown. Rules:

* one trailing carriage return and a leading byte-order mark are removed; a
  line that is then empty is blank and yields nothing;
* the line splits on every comma; a field wholly enclosed in double quotes
  loses them;
* the field count must match the schema exactly;
* integer fields are empty or ``-?[0-9]+`` within 32-bit range (no spaces,
  decimals, dates or ``NaN``); anything else makes the line malformed;
* an empty field becomes null; text fields are kept exactly, spaces included.

A parsed line is then ``valid`` when it has no null field and, for events, its
type is exactly click, visit or purchase; otherwise it is rejected with reason
``null_field`` or ``unknown_event_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcredit.functions.columns import EVENT_COLUMNS, IMPRESSION_COLUMNS, is_known_event_type

EVENTS_FEED = "events"
IMPRESSIONS_FEED = "impressions"

# Positional schemas of the two feeds: (column, is_integer).
FEED_SCHEMAS: dict[str, tuple[tuple[str, bool], ...]] = {
    EVENTS_FEED: (
        ("ts", True),
        ("event_id", False),
        ("advertiser_id", True),
        ("user_id", False),
        ("event_type", False),
    ),
    IMPRESSIONS_FEED: (
        ("ts", True),
        ("advertiser_id", True),
        ("creative_id", True),
        ("user_id", False),
    ),
}
FEED_COLUMNS = {EVENTS_FEED: EVENT_COLUMNS, IMPRESSIONS_FEED: IMPRESSION_COLUMNS}

BLANK = "blank"
MALFORMED = "malformed"
NULL_FIELD = "null_field"
UNKNOWN_EVENT_TYPE = "unknown_event_type"
VALID = "valid"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Landing date directory and landing hour in a landed file's path.
LANDING_DATE_PATTERN = r"/(\d{4}-\d{2}-\d{2})/"
LANDING_HOUR_PATTERN = r"_(\d{10})(?:_[^/]*)?\.[^/.]*$"


def normalized_line(line: Column) -> Column:
    """The line without one trailing carriage return and without a leading byte-order mark."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith("\ufeff"), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    return F.when(
        (F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
        field.substr(F.lit(2), F.length(field) - 2),
    ).otherwise(field)


def _int_ok(field: Column) -> Column:
    """Empty, or an optional minus and digits within 32-bit range, leading zeros included."""
    return (field == F.lit("")) | (
        field.rlike(r"^-?[0-9]+\z") & field.try_cast("long").between(F.lit(INT32_MIN), F.lit(INT32_MAX))
    )


def parse_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Classify and type every line of one feed.

    Input: feed_lines rows (line_id, feed, file_name, line_no, line) already
    restricted to ``feed``. Output: line_id, feed, file_name, line_no,
    ``status`` (blank, malformed, null_field, unknown_event_type or valid) and
    the typed feed columns (null unless the line parsed).
    """
    schema = FEED_SCHEMAS[feed]
    names = [n for n, _ in schema]
    norm = normalized_line(F.col("line"))
    split = lines.select("line_id", "feed", "file_name", "line_no", norm.alias("_norm")).select(
        "line_id",
        "feed",
        "file_name",
        "line_no",
        (F.col("_norm") == F.lit("")).alias("_blank"),
        F.split(F.col("_norm"), ",", -1).alias("_fields"),
    )
    fields = split.select(
        "line_id",
        "feed",
        "file_name",
        "line_no",
        "_blank",
        (F.size("_fields") == F.lit(len(schema))).alias("_n_ok"),
        *[_unquote(F.try_element_at(F.col("_fields"), F.lit(i + 1))).alias(f"_f{i}") for i in range(len(schema))],
    )
    parses = F.col("_n_ok")
    for i, (_, is_int) in enumerate(schema):
        if is_int:
            parses = parses & F.coalesce(_int_ok(F.col(f"_f{i}")), F.lit(False))
    typed = []
    for i, (name, is_int) in enumerate(schema):
        raw = F.col(f"_f{i}")
        value = F.when(raw != F.lit(""), raw.try_cast("int") if is_int else raw)
        typed.append(F.when(F.col("_parses"), value).alias(name))
    parsed = fields.withColumn("_parses", parses).select(
        "line_id", "feed", "file_name", "line_no", "_blank", "_parses", *typed
    )
    has_null = F.lit(False)
    for n in names:
        has_null = has_null | F.col(n).isNull()
    status = (
        F.when(F.col("_blank"), F.lit(BLANK))
        .when(~F.col("_parses"), F.lit(MALFORMED))
        .when(has_null, F.lit(NULL_FIELD))
    )
    if feed == EVENTS_FEED:
        status = status.when(~is_known_event_type(), F.lit(UNKNOWN_EVENT_TYPE))
    status = status.otherwise(F.lit(VALID))
    # The single-row inline is a barrier: filters on ``status`` stay above it
    # instead of being pushed below with the whole parse copied into them.
    row = F.struct(
        *[F.col(c) for c in ("line_id", "feed", "file_name", "line_no")],
        status.alias("status"),
        *[F.col(n) for n in names],
    )
    return parsed.select(F.inline(F.array(row)))


def parse_all_feeds(feed_lines: DataFrame) -> DataFrame:
    """Both feeds classified; typed columns are the union of the two schemas (null where absent)."""
    all_cols = ["ts", "event_id", "advertiser_id", "creative_id", "user_id", "event_type"]
    types = {"ts": "int", "event_id": "string", "advertiser_id": "int", "creative_id": "int",
             "user_id": "string", "event_type": "string"}
    parts = []
    for feed in (EVENTS_FEED, IMPRESSIONS_FEED):
        p = parse_feed_lines(feed_lines.where(F.col("feed") == F.lit(feed)), feed)
        parts.append(
            p.select(
                "line_id", "feed", "file_name", "line_no", "status",
                *[(F.col(c) if c in p.columns else F.lit(None).cast(types[c])).alias(c) for c in all_cols],
            )
        )
    return parts[0].unionByName(parts[1])


def read_feed_csv(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Parsed (not blank, not malformed) lines of one feed: line_id and the typed columns; nulls kept."""
    parsed = parse_feed_lines(feed_lines.where(F.col("feed") == F.lit(feed)), feed)
    return parsed.where(~F.col("status").isin(BLANK, MALFORMED)).select(
        "line_id", *[n for n, _ in FEED_SCHEMAS[feed]]
    )


def count_malformed(feed_lines: DataFrame, feed: str) -> int:
    """How many lines of one feed do not parse; blank ones are not counted."""
    return parse_feed_lines(feed_lines.where(F.col("feed") == F.lit(feed)), feed).where(F.col("status") == MALFORMED).count()


def read_events_csv(feed_lines: DataFrame) -> DataFrame:
    return read_feed_csv(feed_lines, EVENTS_FEED)


def read_impressions_csv(feed_lines: DataFrame) -> DataFrame:
    return read_feed_csv(feed_lines, IMPRESSIONS_FEED)


def valid_feed_rows(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed that load: the typed columns of the feed's schema only."""
    parsed = parse_feed_lines(feed_lines.where(F.col("feed") == F.lit(feed)), feed)
    return parsed.where(F.col("status") == F.lit(VALID)).select(*FEED_COLUMNS[feed])


def quarantine_bad_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Every non-blank line that does not load, with where it came from and why."""
    parsed = parse_all_feeds(feed_lines)
    return parsed.where(~F.col("status").isin(BLANK, VALID)).select(
        "line_id", "feed", "file_name", "line_no", F.col("status").alias("reason")
    )


def landing_date(file_name: Column) -> Column:
    """The YYYY-MM-DD directory in a landed file's path, as a date."""
    return F.to_date(F.regexp_extract(file_name, LANDING_DATE_PATTERN, 1), "yyyy-MM-dd")


def landing_hour_start(file_name: Column) -> Column:
    """Unix seconds of the start of the YYYYMMDDHH landing hour in a file's base name (UTC)."""
    digits = F.regexp_extract(file_name, LANDING_HOUR_PATTERN, 1)
    day = F.to_date(digits.substr(1, 8), "yyyyMMdd")
    hour = digits.substr(9, 2).try_cast("int")
    return F.unix_date(day).cast("long") * F.lit(86400) + hour.cast("long") * F.lit(3600)


def feed_file_audit(feed_lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by outcome and the time range loaded."""
    parsed = parse_all_feeds(feed_lines)
    loaded = F.col("status") == F.lit(VALID)
    return parsed.groupBy("file_name").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == F.lit(BLANK)).alias("blank"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(~F.col("status").isin(BLANK, VALID)).alias("rejected"),
        F.min(F.when(loaded, F.col("ts"))).alias("min_ts"),
        F.max(F.when(loaded, F.col("ts"))).alias("max_ts"),
    )


def feed_landing_counts(parsed: DataFrame) -> DataFrame:
    """Per (feed, landing_date): lines, loaded, rejected and blank."""
    return (
        parsed.withColumn("landing_date", landing_date(F.col("file_name")))
        .groupBy("feed", "landing_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == F.lit(VALID)).alias("loaded"),
            F.count_if(~F.col("status").isin(BLANK, VALID)).alias("rejected"),
            F.count_if(F.col("status") == F.lit(BLANK)).alias("blank"),
        )
    )


def late_landing_report(feed_lines: DataFrame) -> DataFrame:
    """How late valid rows land relative to their own timestamps, per feed and landing date."""
    parsed = parse_all_feeds(feed_lines).where(F.col("status") == F.lit(VALID))
    hour = landing_hour_start(F.col("file_name"))
    lateness = hour - F.col("ts").cast("long")
    return (
        parsed.select(
            "feed",
            F.date_from_unix_date(F.floor(hour / F.lit(86400)).cast("int")).alias("landing_date"),
            lateness.alias("lateness"),
        )
        .groupBy("feed", "landing_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("lateness") > 3600).alias("late_hour"),
            F.count_if(F.col("lateness") > 86400).alias("late_day"),
            F.max("lateness").alias("max_lateness"),
        )
    )
