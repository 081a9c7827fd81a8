"""Connected components of a graph given as an edge table, computed by Spark jobs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcredit.llm.common import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each ``a`` of ``edges`` with the smallest of itself and its ``b``."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge with the smallest node of its component.

    ``edges`` has two columns, the ends of an undirected edge (any order;
    repeats and loops are harmless, rows with a null are ignored). Returns
    columns ``node`` and ``component``. Two steps alternate until nothing
    changes: every node hands its smallest neighbour to its larger neighbours,
    then to its smaller ones. Paths shrink by half or more each time and the
    table never grows beyond one row per edge. Each round is written to the
    shared scratch folder.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a is not null and b is not null and a <> b")
    edges = stored(edges.distinct(), "edges")
    before, now = None, _signature(edges)
    while now[0] and now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _nearest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        edges = stored(small, "edges")
        before, now = now, _signature(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())
