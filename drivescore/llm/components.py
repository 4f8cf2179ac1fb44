"""Connected components of a graph given as links, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivescore.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round hangs each node's neighbours on the smallest node it knows,
    first the larger neighbours, then the smaller ones, until only stars
    remain.  A round never holds a node's neighbours together: the smallest is
    an aggregate, stored before the links meet it, so that Spark can split a hot
    node's links in the join.
    Links from a node to itself and repeated links are ignored.
    """
    links = checkpointed(links.filter("a <> b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    before = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b").distinct()))
        before = seen
        both = links.union(links.select("b", "a"))
        least = checkpointed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        large = checkpointed(both.filter("b > a").join(least, "a")
                             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = checkpointed(large.groupBy("a").agg(F.min("b").alias("least")))
        links = checkpointed(
            large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), "least")
            .union(least).distinct().toDF("a", "b"))
