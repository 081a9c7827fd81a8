"""Top-k with ties, without a global sort or a single-partition window over all rows.

``rank`` is 1 plus the number of rows (in the same group) with a larger score.
Instead of ranking every row, the scores are first reduced to a histogram
(distinct score -> how many rows carry it), which is tiny next to the rows:
a count-valued score over n rows has at most about sqrt(2n) distinct values.
Ranks are computed on the histogram, cut at k (so at most k distinct scores
per group survive), and joined back on (group, score). Ties at the cut are all
kept, and no row is dropped to escape skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, score: str, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose rank by descending ``score`` (within ``by``) is at most k, with an int ``rank``."""
    hist = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col(score).desc())
    if by:
        order = Window.partitionBy(*by).orderBy(F.col(score).desc())
    ahead = F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = (
        hist.withColumn("rank", (F.lit(1) + ahead).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select(*by, score, "rank")
    )
    if not by:
        # At most k distinct scores reach rank k or better: a proven bound.
        ranks = F.broadcast(ranks)
    return df.join(ranks, on=[*by, score])
