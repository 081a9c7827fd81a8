"""Small builders for hand-written test inputs."""

from __future__ import annotations

import duckdb
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

EVENTS_SCHEMA = StructType(
    [
        StructField("ts", IntegerType()),
        StructField("event_id", StringType()),
        StructField("advertiser_id", IntegerType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
    ]
)
IMPRESSIONS_SCHEMA = StructType(
    [
        StructField("ts", IntegerType()),
        StructField("advertiser_id", IntegerType()),
        StructField("creative_id", IntegerType()),
        StructField("user_id", StringType()),
    ]
)
TYPE_CODES = {"c": "click", "v": "visit", "p": "purchase"}


def parse_script(script: str, advertiser: int = 1, user: str = "u"):
    """``"i0 c1 v3"`` -> (events, impressions) rows for one advertiser and user; i is an impression."""
    events, impressions = [], []
    for n, token in enumerate(script.split()):
        code, ts = token[0], int(token[1:])
        if code == "i":
            impressions.append((ts, advertiser, 100 + n, user))
        else:
            events.append((ts, f"e{n:04d}", advertiser, user, TYPE_CODES[code]))
    return events, impressions


def frames(spark, events, impressions):
    return (
        spark.createDataFrame(events, EVENTS_SCHEMA),
        spark.createDataFrame(impressions, IMPRESSIONS_SCHEMA),
    )


def duck(sf_dir: str, tables=("ad_events", "ad_impressions", "feed_lines", "published_daily_counts")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    import datetime as dt
    import decimal
    import math

    if v is None:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        return "%.9g" % v
    if isinstance(v, decimal.Decimal):
        return "%.9g" % float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return "(" + ",".join(_norm_value(x) for x in v.values()) + ")"
    if isinstance(v, tuple):
        return "(" + ",".join(_norm_value(x) for x in v) + ")"
    if isinstance(v, list):
        return "[" + ",".join(_norm_value(x) for x in v) + "]"
    return str(v)


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm_value(v) for v in r) for r in rows)


def compare_with_sql(spark_df, con, sql: str) -> tuple[bool, str]:
    """Exact multiset equality of a Spark result and a DuckDB query over the same tables."""
    cols = spark_df.columns
    got = normalized(tuple(r[c] for c in cols) for r in spark_df.collect())
    rel = con.sql(sql)
    names = rel.columns
    want = normalized(tuple(r[names.index(c)] for c in cols) for r in rel.fetchall())
    if got == want:
        return True, ""
    g, w = set(got), set(want)
    return False, (
        f"spark {len(got)} rows, reference {len(want)} rows; "
        f"only spark: {sorted(g - w)[:5]}; only reference: {sorted(w - g)[:5]}"
    )


def shuffled_rows(df) -> list[int]:
    """Runs ``df`` and returns how many rows each of its shuffles wrote, reused ones once."""
    df.collect()
    rows, open_nodes = [], [df._jdf.queryExecution().executedPlan()]
    while open_nodes:
        node = open_nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "ReusedExchangeExec":
            continue
        if name == "ShuffleExchangeExec":
            rows.append(node.metrics().apply("shuffleRecordsWritten").value())
        inner = node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan() if name.endswith("QueryStageExec") else None
        children = node.children()
        open_nodes += [inner] if inner is not None else [children.apply(i) for i in range(children.size())]
    return rows


def rows_of(df, order=None):
    """Collected rows as sorted tuples (None sorts first)."""
    cols = df.columns
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((x is None, x) if not isinstance(x, (list, dict)) else (False, str(x)) for x in t))
