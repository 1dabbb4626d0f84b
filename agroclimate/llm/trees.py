"""Sums over all subtrees of a forest, by parallel tree contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroclimate.session import materialize


def subtree_sums(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return (id, *values) with the sum of every value over each node and all nodes below it.

    ``nodes`` has the columns id, parent (null for a root) and long ``values``; ids are distinct and parents exist.
    Each round rakes all leaves into their parents and takes every node out of a chain whose number, drawn anew
    from its id, is higher than those of its parent and its only child. Leaves go at once, chains by a third a
    round, so the rounds grow with the logarithm of the tree's size, not with its depth. Nodes taken out are put
    back in reverse order. Children are added up before they meet their parent, so a node may have any number.
    No rows, no result.
    """
    live = materialize(nodes.select("id", "parent", *values, *(F.lit(0).cast("long").alias(f"skipped_{v}") for v in values)), "tree")
    raked, compressed = [], []
    while not live.isEmpty():
        children = live.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("id").alias("n"), F.min("id").alias("child"))
        live = materialize(live.join(children, "id", "left"), "tree-children")
        leaves = live.where("n is null")
        raked.append(leaves.select("id", *values))
        gains = leaves.groupBy(F.col("parent").alias("id")).agg(*(F.sum(F.col(v) + F.col(f"skipped_{v}")).alias(f"gain_{v}") for v in values))
        rest = materialize(live.where("n is not null").join(gains, "id", "left").select(
            "id", "parent", *((F.col(v) + F.coalesce(f"gain_{v}", F.lit(0))).alias(v) for v in values), *(f"skipped_{v}" for v in values),
            F.when((F.col("n") == 1) & F.col(f"gain_{values[0]}").isNull(), F.col("child")).alias("child")), "tree-raked")
        drawn = [F.xxhash64(F.lit(len(raked)), c) for c in ("id", "parent", "child")]
        out = rest.where("parent is not null and child is not null").where((drawn[0] > drawn[1]) & (drawn[0] > drawn[2])).select(
            F.col("id").alias("out"), F.col("parent").alias("above"), F.col("child").alias("id"),
            *(F.col(v).alias(f"out_{v}") for v in values), *(F.col(f"skipped_{v}").alias(f"above_{v}") for v in values))
        taken = out.select(F.col("out").alias("id"))
        joined = materialize(rest.drop("child").join(taken, "id", "left_anti").join(out, "id", "left"), "tree-compressed")
        compressed.append(joined.where("out is not null").select(
            F.col("out"), "id", *((F.col(f"out_{v}") + F.col(f"skipped_{v}")).alias(f"out_{v}") for v in values)))
        live = joined.select("id", F.coalesce("above", "parent").alias("parent"), *values, *(
            (F.col(f"skipped_{v}") + F.coalesce(F.col(f"out_{v}") + F.col(f"above_{v}"), F.lit(0))).alias(f"skipped_{v}") for v in values))
    sums = nodes.select("id", *values).limit(0)
    for leaves, chain in zip(reversed(raked), [None, *reversed(compressed[:-1])]):
        if chain is not None and not chain.isEmpty():
            back = chain.join(sums, "id").select(F.col("out").alias("id"), *((F.col(v) + F.col(f"out_{v}")).alias(v) for v in values))
            sums = materialize(sums.union(back), "subtree-sums")
        sums = sums.union(leaves)
    return sums
