"""Near-duplicate documents by 64-bit SimHash and the generalised pigeonhole principle.

Two fingerprints that differ in at most ``max_bits`` bits must, for any split of the 64 bits into
parts and any thresholds ``t`` with ``sum(t + 1) = max_bits + 1``, differ in at most ``t`` bits in
some part. So each fingerprint probes an index of part values with the values near its own:

* bits that correlate go to the same part, so that the values of different parts are independent;
* each fingerprint gets its own thresholds, from a dynamic programme that weighs the probes a
  threshold needs against the candidates it is expected to find (-1 leaves a part out);
* every candidate is checked on all 64 bits.

Equal fingerprints are linked once, through their smallest document, before any probing, so a large
group of copies costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.llm.components import connected_components
from agroclimate.session import materialize
from agroclimate.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# A row that is shuffled and sorted takes about as long as this many comparisons in a bucket.
PROBE_COST = 100.0


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: bit k is set if it is set in over half the hashes of its word shingles.

    A-Z count as lower case, white space separates words. A text with fewer words than a shingle is
    one shingle; one without words, or a null, has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    starts = np.append(0, ends[:-1] + 1)[:len(words) - k + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[k - 1:].tolist())),
                         np.uint64, len(starts))
    counts = _bit_counts(hashes)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set: eight byte-wide counters per number, emptied every 255 hashes."""
    rows = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    rows[:len(hashes)] = hashes
    rows = rows.reshape(-1, 255)
    out = np.empty((8, 8), np.int64)
    for bit in range(8):
        counters = ((rows >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(axis=1, dtype=np.uint64)
        out[:, bit] = counters.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return out.ravel()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is the signed form of its 64 bits."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both; one 64 x 64 sum per task."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((64, 64)), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        yield pa.record_batch([pa.array(range(4096), pa.int32()), pa.array(both.ravel().astype(np.int64)),
                               pa.array(np.full(4096, n))], ["at", "both", "n"])

    rows = (prints.select("fingerprint").mapInArrow(sums, "at int, both long, n long")
            .groupBy("at").agg(F.sum("both").alias("both"), F.sum("n").alias("n")).orderBy("at").collect())
    if not rows:
        return 0, np.zeros((64, 64))
    return rows[0].n, np.array([r.both for r in rows], float).reshape(64, 64)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits into parts of nearly equal size, each bit next to those it correlates with most."""
    p = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    linked = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(linked, 0)
    free, out = list(range(64)), []
    for i in range(parts):
        size = (64 - sum(map(len, out))) // (parts - i)
        part = [max(free, key=lambda b: linked[b, free].max())]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: linked[b, part].sum()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def _flips(part: list[int], bits: int) -> np.ndarray:
    """All masks that flip up to ``bits`` bits of a part; none if ``bits`` is -1."""
    return np.array([sum(1 << b for b in c) for k in range(bits + 1) for c in combinations(part, k)], np.uint64)


def allocate(prints: np.ndarray, p: np.ndarray, n: int, parts: list[list[int]],
             max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds (fingerprint, part) of least expected cost that sum to max_bits + 1 - parts, and their cost.

    The candidates of a threshold are estimated from how often each bit is set, bits taken as independent.
    """
    differs = np.where(_bits(prints) == 1, 1 - p, p)
    most = max_bits + 1
    best = np.full((len(prints), most + 1), np.inf)
    best[:, 0] = 0
    chosen = np.zeros((len(parts), len(prints), most + 1), np.int8)
    for i, part in enumerate(parts):
        exactly = np.zeros((len(prints), most))
        exactly[:, 0] = 1
        for b in part:
            d = differs[:, b:b + 1]
            exactly[:, 1:] = exactly[:, 1:] * (1 - d) + exactly[:, :-1] * d
            exactly[:, 0] *= 1 - d[:, 0]
        probes = np.cumsum([len(list(combinations(part, k))) if k < 3 else float(np.prod(
            [(len(part) - j) / (j + 1) for j in range(k)])) for k in range(most)])
        cost = np.hstack([np.zeros((len(prints), 1)), n * np.cumsum(exactly, axis=1) + PROBE_COST * probes])
        new = np.full_like(best, np.inf)
        for used in range(most + 1):
            for take in range(used + 1):
                total = best[:, used - take] + cost[:, take]
                better = total < new[:, used]
                new[better, used] = total[better]
                chosen[i, better, used] = take
        best = new
    thresholds, left = np.empty((len(prints), len(parts)), np.int8), np.full(len(prints), most)
    for i in reversed(range(len(parts))):
        take = chosen[i, np.arange(len(prints)), left]
        thresholds[:, i] = take - 1
        left = left - take
    return thresholds, best[:, most]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of ``node`` values whose distinct fingerprints differ in at most ``max_bits`` bits."""
    n, both = _bit_statistics(prints)
    p = both.diagonal() / max(n, 1)
    typical = np.packbits(p > 0.5, bitorder="little").view(np.uint64)
    options = [correlated_parts(n, both, m) for m in range(2, max_bits + 2)] or [[list(range(64))]]
    parts = min(options, key=lambda o: allocate(typical, p, n, o, max_bits)[1][0] + PROBE_COST * len(o))
    masks = [np.uint64(sum(1 << b for b in part)) for part in parts]

    def rows(part: int, node: np.ndarray, own: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.full(len(own), part, np.int32)), pa.array(value.view(np.int64)),
                                pa.array(node), pa.array(own.view(np.int64))], ["part", "value", "node", "fingerprint"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, own = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for i, mask in enumerate(masks):
                yield rows(i, node, own, own & mask)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, own = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            thresholds = allocate(own, p, n, parts, max_bits)[0]
            for i, mask in enumerate(masks):
                for t in np.unique(thresholds[:, i]):
                    flips, at = _flips(parts[i], int(t)), np.flatnonzero(thresholds[:, i] == t)
                    for some in np.array_split(at, -(-len(at) * len(flips) // 1_000_000)) if len(flips) else ():
                        value = ((own[some] & mask)[:, None] ^ flips).ravel()
                        yield rows(i, np.repeat(node[some], len(flips)), np.repeat(own[some], len(flips)), value)

    schema = "part int, value long, node long, fingerprint long"
    a = prints.select("node", "fingerprint").mapInArrow(probe, schema).alias("a")
    b = prints.select("node", "fingerprint").mapInArrow(index, schema).alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    return a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, any others).

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; a component is what
    links reach, named by its smallest doc_id. Null and empty texts have fingerprint zero and are linked
    like any other. Repeated rows give repeated rows. A row without doc_id joins the component of
    its fingerprint but never names or connects one. No documents, no rows.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-groups")
    found = connected_components(links(groups.where("node is not null"), max_bits))
    named = groups.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest doc_id of every component, and all rows without doc_id.

    Of rows that repeat a doc_id one stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (docs.join(dropped, "doc_id", "left_anti").withColumn("_row", alone)
            .dropDuplicates(["doc_id", "_row"]).select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document, by 4-word shingles and at most 4 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
