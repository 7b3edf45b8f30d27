"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored


def _hang_on_least(links: DataFrame, upward: bool) -> DataFrame:
    """Hang the neighbours of every node on the least node among it and them:
    those above the node (``upward``), or the node itself and those below it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.join(least, "a")
    if upward:
        hung = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", F.col("least").alias("b")))
    return hung.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to by any chain,
    for every node of ``links`` (``a``, ``b``) that is not that smallest one.

    Rounds of two steps make every chain shorter until all nodes hang on their
    smallest; the number of rounds grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        links = stored(_hang_on_least(_hang_on_least(links, True), False))
        if _all_hang_on_ends(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _all_hang_on_ends(links: DataFrame) -> bool:
    """Whether every node hangs on one other node, which hangs on none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.hangs").alias("hangs"), F.max("end.holds").alias("holds")).where("hangs + holds > 1 AND hangs > 0").isEmpty()
