"""How text filters interact: what each one removes alone, after others, and in every order.

A filter is a table of the rows that fail it, named by one letter. What a filter
removes depends only on which filters ran before it, not on their order. So the
rows that fail anything are taken once for each set of filters: a left-anti join
with the failing rows leaves the set's survivors, and a left-semi join finds
those that the next filter removes. Every figure of every order follows from
these counts. All joins are by row id, so no source or text is a hot key.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcredit.llm.common import stored

SPACE = r"[ \t\n\x0B\f\r]+"


def measured_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A stored row for each of ``documents`` (doc_id, text, source): row, doc_id, part, failed, digest, good and toxic.

    ``failed`` has the letters of the fixed limits that the whole text breaks:
    A under 50 words, B under 65% distinct words, C over 5% capitals A-Z, D any
    of ``#$%&*|``. A null text is empty, a null source an empty part. good and
    toxic come from ``labels`` (doc_id, quality, toxic); without a label both
    are false, and repeated labels count if any of them does.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    sizes = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("chars"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
        F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0].alias("words"),
    )
    limits = {
        "A": F.col("words.all") < 50,
        "B": 100 * F.col("words.distinct") < 65 * F.col("words.all"),
        "C": 100 * F.col("capitals") > 5 * F.col("chars"),
        "D": F.col("symbols"),
    }
    failed = F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in limits.items()))
    rows = stored(sizes.select("row", "doc_id", "part", failed.alias("failed"), "digest"), "measured-rows")
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = rows.join(judged, "doc_id", "left")
    return known.withColumns({name: F.coalesce(name, F.lit(False)) for name in ("good", "toxic")})


def failing_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """For each filter the ids of ``rows`` that fail it; E fails a text that a smaller doc_id has too."""
    failing = {letter: rows.where(F.contains("failed", F.lit(letter))).select("row") for letter in "ABCD"}
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return failing | {"E": rows.where("doc_id is not null").join(firsts, ["digest", "doc_id"], "left_anti").select("row")}


def _each(values: list[str]) -> Column:
    """One row for each of ``values``, letters that may be none."""
    return F.explode(F.split(F.lit(",".join(values)), ","))


def audit(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter does at each step of every order of the ``failing`` filters, for each part of ``rows``.

    ``rows`` has row (unique), part, good and toxic; each failing table has row.
    Returns part, filter_order and step (from 1), and how many rows are left
    (kept), removed at this step, redundant (they fail too but went earlier), fail
    this filter alone (unique_fails), were removed although good (good_lost) or
    as toxic (toxic_lost), and were removed by this filter over all orders
    (shapley). Without rows there is no part and no result.
    """
    letters = sorted(failing)
    fails = reduce(DataFrame.unionByName, (failing[letter].select(F.col("row").alias("failing"), F.lit(letter).alias("filter")) for letter in letters))
    same, among = F.col("row") == F.col("failing"), lambda letters: F.contains(letters, F.col("filter"))
    sets = ["".join(some) for n in range(len(letters)) for some in combinations(letters, n)]
    touched = rows.select("row", "part", "good", "toxic").join(fails, same, "left_semi")
    survivors = touched.select("*", _each(sets).alias("before")).join(fails, same & among(F.col("before")), "left_anti")
    due = survivors.select("*", _each(letters).alias("next")).where(~F.contains("before", "next"))
    removed = due.join(fails, same & among(F.col("next")), "left_semi").groupBy("part", "before", "next")
    removed = removed.agg(F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))

    orders = rows.groupBy("part").agg(F.count("*").alias("rows")).select("*", _each(["".join(order) for order in permutations(letters)]).alias("filter_order"))
    steps = orders.select("*", F.posexplode(F.split("filter_order", "")).alias("step", "next"))
    earlier = F.array_join(F.array_sort(F.split(F.substring("filter_order", F.lit(1), F.col("step")), "")), "")
    steps = steps.withColumn("before", earlier).join(removed, ["part", "before", "next"], "left").na.fill(0, ["removed", "good_lost", "toxic_lost"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    anywhere = Window.partitionBy("part", "next")
    return steps.select(
        "part",
        "filter_order",
        (F.col("step") + 1).alias("step"),
        (F.col("rows") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        # A filter removes most where it runs first, and least after all others.
        (F.max("removed").over(anywhere) - F.col("removed")).alias("redundant"),
        F.min("removed").over(anywhere).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(anywhere).alias("shapley"),
    )
