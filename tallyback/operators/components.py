"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyback.sources.store import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component), two long columns.

    links has the long columns a and b, in either order; repeated links and loops do no harm.
    Each pass hangs a node's greater neighbours on its smallest one, then its smaller ones,
    until every component is a star. The number of passes grows with the logarithm of the
    graph's size. Each pass is a few joins on nodes, written to the shared folder.
    """
    down = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        mark = down.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()
        if mark == before:
            return down.select("node", F.col("low").alias("component")).union(down.select("low", "low").distinct())
        before = mark
        lowest = down.groupBy("node").agg(F.min("low").alias("least"))
        lowest = lowest.union(down.select("low", "low").distinct()).groupBy("node").agg(F.min("least").alias("least"))
        up = down.join(lowest.withColumnRenamed("node", "low"), "low").select("node", F.col("least").alias("low")).distinct()
        least = up.groupBy("node").agg(F.min("low").alias("least"))
        hung = up.join(least, "node")
        pairs = hung.select("node", F.col("least").alias("low")).union(hung.select(F.col("low").alias("node"), F.col("least").alias("low")))
        down = stored(pairs.where("node != low").distinct())
