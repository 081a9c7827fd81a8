"""Command line: run the end-to-end attribution job on two landed feed locations.

    spark-submit --py-files adcredit.zip -m adcredit EVENTS IMPRESSIONS OUTPUT [--overwrite] [--header]
    python -m adcredit EVENTS IMPRESSIONS OUTPUT

The session comes from the environment (spark-submit settings or defaults);
``spark.checkpoint.dir`` should name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from adcredit.plans.job import run_attribution_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adcredit", description=__doc__.splitlines()[0])
    parser.add_argument("events", help="folder (or file) of landed events CSV lines")
    parser.add_argument("impressions", help="folder (or file) of landed impressions CSV lines")
    parser.add_argument("output", help="output folder; each run is published under it")
    parser.add_argument("--overwrite", action="store_true", help="publish over existing reports")
    parser.add_argument("--header", action="store_true", help="write a header line in the CSV reports")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("adcredit-attribution").getOrCreate()
    if spark.sparkContext.getCheckpointDir() is None and spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    run = run_attribution_job(spark, args.events, args.impressions, args.output, args.overwrite, args.header)
    print(f"published run {run.run_id}: {run.csv_paths['count_of_events']}, {run.csv_paths['count_of_users']}")
    if run.superseded:
        print(f"superseded incomplete runs: {', '.join(run.superseded)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
