"""Mix sources to target weights, with DataFrame functions only.

Every document gets a hash-random key, which orders the documents of its
source. Prefix sums of sizes, first over ranges of keys and then inside the one
range where the budget ends, find the exact word at which a source is cut.
A source whose target exceeds its size repeats whole epochs first. Only the
cuts, one row per source, go back to the documents: texts are never shuffled
and no source is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.llm.common import WORD, stored

RANGE_BITS = 12
BROADCAST_SOURCES = 100_000


def words_in(text: Column) -> Column:
    """The number of words (runs of non-space characters) of a text; 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key() -> Column:
    """A key that depends on a document's id and text alone, so reruns agree."""
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """The words to take from each source: source, source_size, target.

    ``sizes`` has source and size. Sources sorted by code point, null last,
    take ``weights`` in turn, repeating. All targets together are ``share``
    times all sizes. No target exceeds ``most`` times its source's size; the
    excess goes to the other sources by weight, again and again. Sources reach
    their limit in the order of limit by weight, so one sort settles them all.
    The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
        .withColumn("limit", most * F.col("source_size"))
    )
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(tightest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = totals.withColumns(
        {
            "place": F.row_number().over(tightest),
            "level": (share * F.sum("source_size").over(everything) - before) / weight_left,
        }
    )
    below_limit = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("place", "level"))
    level = F.min(below_limit).over(everything)["level"]
    return levels.select("source", "source_size", F.coalesce(F.least("limit", level * F.col("weight")), "limit").alias("target"))


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source ends: source, source_size, target, epochs, cut_key, cut_part.

    ``sizes`` has source, key and size. Every document is taken ``epochs``
    times, once more if its key is below cut_key, and by the share cut_part of
    its size if it has the cut_key itself (exact copies share that evenly). The
    last two are null for a source without words.
    """
    words, has_words = F.round("target").cast("long"), F.col("source_size") > 0
    rest = F.when(has_words, words % F.col("source_size"))
    budgets = targets.withColumn("rest", rest).withColumn("epochs", F.when(has_words, ((words - F.col("rest")) / F.col("source_size")).cast("long")))
    keys = sizes.where("size > 0").select("source", F.shiftright("key", 64 - RANGE_BITS).alias("range"), "key", "size")
    ranges = keys.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    last_ranges = _with_source(ranges, budgets.select("source", "rest")).where("rest >= before and rest < before + range_size")

    last_ranges = last_ranges.select(F.col("source").alias("of"), F.col("range").alias("last_range"), "before", "rest")
    inside = keys.join(last_ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last_range")))
    by_key = inside.groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"))
    lower = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    part = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(lower), F.lit(0))
    cuts = by_key.withColumn("part", part).where("part >= 0 and part < size")
    return _with_source(budgets.drop("rest"), cuts.select("source", F.col("key").alias("cut_key"), (F.col("part") / F.col("size")).alias("cut_part")))


def _with_source(rows: DataFrame, of_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``of_source``, which has at most one row per source; null is a source too."""
    other = of_source.withColumnRenamed("source", "same_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("same_source")), "left").drop("same_source")


def taken() -> Column:
    """The words that the mix takes of a document, repeats counted."""
    last = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(
        F.col("key") == F.col("cut_key"), F.round(F.col("cut_part") * F.col("size")).cast("long")
    )
    return F.coalesce(F.col("epochs") * F.col("size") + F.coalesce(last, F.lit(0)), F.lit(0)).cast("long")


def mixed_sizes(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sizes`` (source, key, size and any other columns) with source_size, target and taken.

    Null and empty texts have size 0 and give nothing; a null source is a
    source of its own. The cuts are broadcast while there are at most
    BROADCAST_SOURCES of them, and joined by source beyond that.
    """
    cuts = stored(source_cuts(sizes, source_targets(sizes, weights, share, most)), "cuts")
    few = cuts.count() <= BROADCAST_SOURCES
    joined = _with_source(sizes, F.broadcast(cuts) if few else cuts)
    return joined.withColumn("taken", taken()).drop("epochs", "cut_key", "cut_part")


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source, key and size of each document, measured once."""
    return stored(documents.select("doc_id", "source", random_key().alias("key"), words_in(F.col("text")).alias("size")), "sizes")


def mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``documents``.

    The document at a source's cut ends after the last word of the budget, and
    n_chars follows its text. Documents without words add nothing and are left
    out.
    """
    sizes = document_sizes(documents)
    cuts = stored(source_cuts(sizes, source_targets(sizes, weights, share, most)), "cuts")
    few = cuts.count() <= BROADCAST_SOURCES
    rows = documents.select(F.struct("*").alias("row"), "source", random_key().alias("key"), words_in(F.col("text")).alias("size"))
    rows = _with_source(rows, F.broadcast(cuts) if few else cuts).withColumn("taken", taken()).where("taken > 0")
    copies = rows.select("row", "size", "taken", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("copy"))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    pieces = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(words < F.col("size"), F.array_join(F.slice(pieces, 1, words), "")).otherwise(F.col("row.text"))
    columns = {name: F.col("row")[name] for name in documents.columns} | {"text": F.col("new_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("new_text").cast(documents.schema["n_chars"].dataType)
    return copies.withColumn("new_text", text).select(*(column.alias(name) for name, column in columns.items()))
