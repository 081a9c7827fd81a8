"""Writing the two reports as Parquet datasets or as single CSV files.

The reports hold three rows per advertiser, so a single CSV file per report is
produced by coalescing that small result to one partition and renaming the
part file to the requested name. Existing output is never replaced unless the
caller asks for it (``overwrite=True``); even then the old file is renamed
aside rather than removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from adcredit.operators.reports import COUNT_OF_EVENTS, COUNT_OF_USERS
from adcredit.sources import storage

REPORT_NAMES = (COUNT_OF_EVENTS, COUNT_OF_USERS)
REPORT_SCHEMA = StructType(
    [
        StructField("advertiser_id", IntegerType()),
        StructField("event_type", StringType()),
        StructField("count", IntegerType()),
    ]
)


def split_reports(stacked: DataFrame) -> dict[str, DataFrame]:
    """The stacked frame (report, advertiser_id, event_type, count) as one frame per report."""
    return {
        name: stacked.where(F.col("report") == F.lit(name)).select("advertiser_id", "event_type", "count")
        for name in REPORT_NAMES
    }


def write_reports_parquet(stacked: DataFrame, output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Writes count_of_events and count_of_users Parquet datasets under ``output_dir``.

    ``stacked`` should be materialised (e.g. checkpointed) by the caller when it
    is expensive, since each dataset is a separate write. If existing data is an
    error, both places are checked before anything is written.
    """
    paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in REPORT_NAMES}
    if mode in ("error", "errorifexists"):
        taken = [path for path in paths.values() if storage.exists(stacked.sparkSession, path)]
        if taken:
            raise FileExistsError(f"{', '.join(taken)} already exists; nothing was written")
    for name, df in split_reports(stacked).items():
        df.write.mode(mode).parquet(paths[name])
    return paths


def write_single_csv(
    spark: SparkSession, df: DataFrame, path: str, header: bool = False, overwrite: bool = False
) -> str:
    """Write a small frame as exactly one CSV file at ``path``."""
    if storage.exists(spark, path):
        if not overwrite:
            raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    tmp = f"{path}.__writing_{uuid.uuid4().hex}"
    df.coalesce(1).write.mode("errorifexists").option("header", str(header).lower()).csv(tmp)
    part = [n for n in storage.list_names(spark, tmp) if n.startswith("part-")]
    if len(part) != 1:
        storage.delete_own(spark, tmp)
        raise RuntimeError(f"expected one part file under {tmp}, found {part}")
    if storage.exists(spark, path):
        # The caller asked to overwrite: the old file is renamed aside, not removed.
        storage.rename(spark, path, f"{path}.__replaced_{uuid.uuid4().hex}")
    if not storage.rename(spark, f"{tmp}/{part[0]}", path):
        raise RuntimeError(f"could not move CSV into place at {path}")
    storage.delete_own(spark, tmp)
    return path


def write_reports_csv(
    spark: SparkSession, stacked: DataFrame, output_dir: str, header: bool = False, overwrite: bool = False
) -> dict[str, str]:
    """count_of_events.csv and count_of_users.csv: advertiser_id, event_type, count; headerless by default."""
    base = output_dir.rstrip("/")
    targets = {name: f"{base}/{name}.csv" for name in REPORT_NAMES}
    if not overwrite:
        taken = [p for p in targets.values() if storage.exists(spark, p)]
        if taken:
            raise FileExistsError(f"report files exist: {taken}; pass overwrite=True to replace them")
    stacked = storage.materialize(stacked)
    for name, df in split_reports(stacked).items():
        write_single_csv(spark, df.orderBy("advertiser_id", "event_type"), targets[name], header, overwrite)
    return targets


def read_reports_csv(spark: SparkSession, paths: dict[str, str], header: bool = False) -> DataFrame:
    """The report files read back and stacked with a ``report`` column naming each file's base name."""
    out = None
    for name, path in paths.items():
        df = (
            spark.read.schema(REPORT_SCHEMA)
            .option("header", str(header).lower())
            .option("mode", "FAILFAST")
            .csv(path)
            .select(F.lit(name).alias("report"), "advertiser_id", "event_type", "count")
        )
        out = df if out is None else out.unionByName(df)
    return out


def read_reports_parquet(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    out = None
    for name, path in paths.items():
        df = spark.read.parquet(path).select(F.lit(name).alias("report"), "advertiser_id", "event_type", "count")
        out = df if out is None else out.unionByName(df)
    return out
