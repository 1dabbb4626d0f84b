"""Connected components of a link table, with one shuffle-sized step at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclimate.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``a``; counted before and after the shuffle, so hubs cost little."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Alternates two star operations until nothing changes: the first ties the larger neighbours of each
    node to its smallest neighbour, the second does so for the node and its smaller neighbours. The
    number of steps grows with the logarithm of the longest chain. Each step is written to the shared
    folder. Self-links, repeated links and links with a null end have no effect; no links, no rows.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _nearest(both).withColumn("low", F.least("a", "low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        low = _nearest(large)
        small = (large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                 .select("col.*").where("a <> b").distinct())
        links = materialize(small, "links")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
