"""Reading landed feed files (headerless CSV text) into feed-line rows.

A landed feed is a folder tree of text files, one line per record. Each file
is read with Spark's text source (no CSV parser, so a broken line can never
abort the read or shift columns), and each line becomes a row shaped like the
``feed_lines`` table: line_id, feed, file_name, line_no, line. Parsing and
validation then happen in ``adcredit.sources.feed``.

A large file is read in splits by many tasks, none of which knows how many lines
lie before its own. ``numbered`` adds up the lines of each split and joins these
few sums to the rows that need a line number, so no line is shuffled to number
the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_landed_lines(spark: SparkSession, location: str, feed: str) -> DataFrame:
    """Every line of every file under ``location`` as (line_id, feed, file_name, line_no, line).

    line_id is a line's place: where the split of its file starts, and its
    position in what the reading task has read. line_no is null until
    ``numbered`` sets it.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(location)
    # The upper bits number the tasks.
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return lines.select(
        F.struct(F.col("_metadata.file_block_start").alias("split"), position.alias("position")).alias("line_id"),
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def numbered(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` of some of the ``lines`` that read_landed_lines returned, with their line numbers and a long line_id."""
    splits = lines.groupBy("file_name", F.col("line_id.split").alias("split")).agg(
        F.min("line_id.position").alias("first"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1)
    placed = rows.withColumn("split", F.col("line_id.split")).join(splits.select("file_name", "split", "before"), ["file_name", "split"])
    placed = placed.withColumn("line_no", (F.col("before") + F.col("line_id.position")).cast("int"))
    return placed.withColumn("line_id", F.xxhash64("file_name", "line_no")).select(*rows.columns)
