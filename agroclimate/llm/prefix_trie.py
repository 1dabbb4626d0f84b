"""Prefix trie of conversations: what the conversations of a corpus share from their first turn on.

A node stands for the first turns of one or more conversations. Training or serving that keeps the state of a
shared beginning needs each node's text once, so the trie tells how many tokens sharing saves, and where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroclimate.llm.trees import subtree_sums
from agroclimate.operators.ordering import range_count
from agroclimate.session import materialize
from agroclimate.sources.tables import read_table

FAMILY = 20
SHARED_TURNS = 4

PIECE_TURNS = 1 << 16
BUSY_PARENTS = 1000
PART_BITS = 33
WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, part, at, role_text, text_role, words) of every turn, in place of its text.

    ``at`` ascends by conversation and turn, nulls first; turns with the same number are ordered by role and text.
    Rows are dealt out by that order, so a long conversation spans several tasks (``part``). The two hashes stand
    for role and text.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turn = F.col("turn").asc_nulls_first()
    ordered = (rows.repartitionByRange(range_count(rows), "conv_id", turn, F.substring("role", 1, 64), F.substring("text", 1, 64))
               .sortWithinPartitions("conv_id", turn, "role", "text"))
    at = F.monotonically_increasing_id()
    return materialize(ordered.select(
        "conv_id", F.shiftright(at, PART_BITS).alias("part"), at.alias("at"), F.xxhash64("role", "text").alias("role_text"),
        F.xxhash64("text", "role").alias("text_role"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")), "turns")


def rebuilt_turns(turns: DataFrame, family: int = FAMILY, shared: int = SHARED_TURNS) -> DataFrame:
    """Let conversations of a family begin alike: (conv_id, depth, role_text, text_role, words, last).

    Conversation c takes its first h turns from the first conversation of its family, c - c % ``family``, or all if
    that has fewer, and keeps its own from turn h + 1 on; h is the crc32 of c's digits modulo ``shared``. Each one also
    has a row of depth 0 without a turn. ``last`` marks the deepest row of a conversation.
    """
    parts = turns.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "conversation-parts")
    own = parts.groupBy("conv_id").agg(F.sum("n").alias("own"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % shared
    convs = own.select("*", taken.alias("taken"), (F.col("conv_id") - F.col("conv_id") % family).alias("source"))
    convs = convs.join(own.select(F.col("conv_id").alias("source"), F.col("own").alias("there")), "source", "left")
    given = F.least("taken", F.coalesce("there", F.lit(0)))
    convs = materialize(convs.select("conv_id", "source", "taken", given.alias("given"),
                                     (given + F.greatest(F.col("own") - F.col("taken"), F.lit(0))).alias("turns")), "conversations")
    what = ["role_text", "text_role", "words"]
    place = F.col("before") + F.col("at") - F.col("first") + 1
    kept = (turns.join(parts.join(convs, "conv_id"), ["conv_id", "part"]).where(place > F.col("taken"))
            .select("conv_id", (place - F.col("taken") + F.col("given")).alias("depth"), *what, "turns"))
    heads = (turns.join(parts.where((F.col("conv_id") % family == 0) & (F.col("before") < shared - 1)), ["conv_id", "part"])
             .where(place < shared).select(F.col("conv_id").alias("source"), place.alias("depth"), *what))
    borrowed = convs.join(heads, "source").where("depth <= given").select("conv_id", "depth", *what, "turns")
    none = convs.select("conv_id", F.lit(0).cast("long").alias("depth"), *(F.lit(0).cast("long").alias(c) for c in what), "turns")
    return kept.union(borrowed).union(none).select("conv_id", "depth", *what, (F.col("depth") == F.col("turns")).alias("last"))


def prefixes(turns: DataFrame) -> DataFrame:
    """Name every beginning of every conversation: (conv_id, depth, words, last, key_a, key_b, above_a, above_b).

    A key combines the hashes of all turns up to this one with their places; ``above`` is the key of one turn less. Two
    different beginnings share both keys with a chance of about 2**-128. Long conversations are combined in pieces.
    """
    turn = [F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(F.lit(0)) for c in ("role_text", "text_role")]
    rows = materialize(turns.select("conv_id", "depth", "words", "last", turn[0].alias("a"), turn[1].alias("b"),
                                    F.floor(F.col("depth") / PIECE_TURNS).alias("piece")), "rebuilt-turns")
    within = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    long_ones = rows.where("piece > 0").select("conv_id").distinct()
    before = (rows.join(long_ones, "conv_id", "left_semi").groupBy("conv_id", "piece").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
              .select("conv_id", "piece", *(F.bit_xor(c).over(earlier).alias(f"before_{c}") for c in "ab")).where("piece > 0"))
    key = {c: F.col(f"within_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in "ab"}
    named = rows.select("*", *(F.bit_xor(c).over(within).alias(f"within_{c}") for c in "ab")).join(before, ["conv_id", "piece"], "left")
    return materialize(named.select("conv_id", "depth", "words", "last", *(key[c].alias(f"key_{c}") for c in "ab"),
                                    *(key[c].bitwiseXOR(F.col(c)).alias(f"above_{c}") for c in "ab")), "prefixes")


def ends(beginnings: DataFrame) -> DataFrame:
    """(key_a, key_b, ends_sha256): a digest of the ascending ids of all conversations that end at a node.

    A digest needs its input in order, so a node's ids pass one task as a sorted stream, of which it holds a batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            a, b, ids = (batch.column(c).to_numpy() for c in ("key_a", "key_b", "conv_id"))
            new = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            done = []
            for start, end in zip([0, *new.tolist()], [*new.tolist(), len(ids)]):
                if start == end:
                    continue
                text = ",".join(map(str, ids[start:end].tolist())).encode()
                if node == (a[start], b[start]):
                    digest.update(b"," + text)
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a[start], b[start]), hashlib.sha256(text)
            if done:
                yield pa.record_batch(list(map(pa.array, zip(*done))), ["key_a", "key_b", "ends_sha256"])
        if node:
            yield pa.record_batch([pa.array([x]) for x in (*node, digest.hexdigest())], ["key_a", "key_b", "ends_sha256"])

    rows = beginnings.where("last").select("key_a", "key_b", "conv_id")
    return (rows.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "conv_id")
            .mapInArrow(run, "key_a long, key_b long, ends_sha256 string"))


def _same(a: tuple[str, str], b: tuple[str, str]) -> Column:
    return (F.col(a[0]) == F.col(b[0])) & (F.col(a[1]) == F.col(b[1]))


def with_parents(chains: DataFrame) -> DataFrame:
    """Add parent, parent_conv_id and n_children to every chain of nodes.

    A parent with more than one in ``BUSY_PARENTS`` of all chains below it is sent to all tasks; there are no more than
    ``BUSY_PARENTS`` of these. Others meet their children in a shuffle.
    """
    children = chains.where("top > 0").groupBy(F.col("above_a").alias("key_a"), F.col("above_b").alias("key_b")).agg(F.count("id").alias("n_children"))
    chains = materialize(chains.join(children, ["key_a", "key_b"], "left").fillna(0, ["n_children"]), "chain-children")
    busy = F.col("n_children") * BUSY_PARENTS > chains.count()
    parents = chains.where("n_children > 0").select(F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("id").alias("parent"),
                                                    F.col("conv_id").alias("parent_conv_id"), busy.alias("busy"))
    below, up = chains.where("top > 0"), _same(("above_a", "above_b"), ("up_a", "up_b"))
    found = below.join(F.broadcast(parents.where("busy")), up, "left")
    rest = found.where("parent is null").select(*chains.columns).join(parents.where("not busy"), up)
    root = chains.where("top = 0").select("*", F.lit(None).cast("long").alias("parent"), F.lit(None).cast("long").alias("parent_conv_id"))
    columns = root.columns
    return found.where("parent is not null").select(columns).union(rest.select(columns)).union(root)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie over ``turns``, as ``rebuilt_turns`` returns them.

    Columns: conv_id, the smallest conversation that begins so; depth; parent_conv_id, null for the root; n_convs; n_children;
    n_leaves, nodes without children in its subtree; saved_tokens, words that the subtree's conversations share beyond
    their first use; ends_sha256, a digest of the conversations that end here. No conversations, no rows.

    Nodes that the same conversations pass form a chain, which is folded into one node before the tree is contracted.
    """
    beginnings = prefixes(turns)
    nodes = beginnings.groupBy("key_a", "key_b").agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), *(
        F.max(c).alias(c) for c in ("depth", "above_a", "above_b", "words")))
    nodes = materialize(nodes.select("*", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
                                     F.floor(F.col("depth") / PIECE_TURNS).alias("piece")), "trie-nodes")
    chain = ["conv_id", "n_convs", "piece"]
    chains = nodes.groupBy(chain).agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum("saved").alias("saved"),
        F.max_by(F.struct("key_a", "key_b"), "depth").alias("key"), F.min_by(F.struct("above_a", "above_b"), "depth").alias("above"))
    chains = materialize(chains.select(F.monotonically_increasing_id().alias("id"), *chain, "top", "bottom", "saved", "key.*", "above.*"), "chains")
    chains = materialize(with_parents(chains), "chain-tree")
    sums = subtree_sums(chains.select("id", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved"), ["n_leaves", "saved"])
    chains = chains.join(sums.withColumnRenamed("saved", "total"), "id").select(
        *chain, "top", "bottom", "parent_conv_id", "n_children", "n_leaves", (F.col("total") - F.col("saved")).alias("below"))
    down = Window.partitionBy(chain).orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.select(*chain, "depth", "key_a", "key_b", F.sum("saved").over(down).alias("here")).join(chains, chain)
    return nodes.join(ends(beginnings), ["key_a", "key_b"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("top"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(F.col("depth") == F.col("bottom"), F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("here") + F.col("below")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, after each family got a common beginning."""
    return prefix_trie(rebuilt_turns(numbered_turns(read_table(spark, data_dir, "conversations"))))
