"""Toxicity scores from logistic regression on hashed word n-grams, learned with FTRL-proximal.

Features are words, word beginnings (which inflected forms share), pairs of neighbours and skip-grams (pairs
with one word between), hashed into a table of fixed size; a text has a feature or not. FTRL-proximal
gives each weight its own learning rate and sets those without evidence to exactly zero, so the model
that is sent to all tasks is small whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.llm.words import ALPHANUMERIC, distinct, mixed, split_words, text_blocks
from agroclimate.sources.tables import read_table

HASH_BITS = 20
STEM_BYTES = (5, 6, 7)
MAX_TRAINING_ROWS = 12_000
EPOCHS = 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 0.1
TOXIC_FROM = 0.7

BIAS = 0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every n-gram of every text, repeats included."""
    words = split_words(texts, ALPHANUMERIC)
    codes, rows = words.codes(), words.rows()
    kinds = [codes, *(words.prefix_codes(n)[words.end - words.start > n] + np.uint64(n) for n in STEM_BYTES)]
    owners = [rows, *(rows[words.end - words.start > n] for n in STEM_BYTES)]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        kinds.append((codes[:-gap] * np.uint64(2 * gap + 1) + mixed(codes[gap:]))[same])
        owners.append(rows[gap:][same])
    hashed = mixed(np.concatenate(kinds)) >> np.uint64(64 - HASH_BITS)
    return np.concatenate(owners), np.maximum(hashed.astype(np.int64), BIAS + 1)


class Ftrl:
    """Logistic regression with one learning rate per weight and L1 and L2 penalties."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a row whose present features are ``at``."""
        weights = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        squared = self.n[at] + gradient * gradient
        self.z[at] += gradient - (np.sqrt(squared) - np.sqrt(self.n[at])) / ALPHA * weights
        self.n[at] = squared


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights of all features, learned from at most ``max_rows`` rows of ``labels`` (doc_id, toxic).

    The rows are picked by a hash of doc_id and learned from in one task, which holds their features only.
    Rows without a label or a document are ignored; without any rows all weights are zero.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in text_blocks(batches):
            owner, feature = features(batch.column("text"))
            both = distinct((owner << HASH_BITS) | feature)
            edges = np.searchsorted(both, np.arange(batch.num_rows + 1) << HASH_BITS)
            rows += [(np.append(both[a:b] & ((1 << HASH_BITS) - 1), BIAS).astype(np.int32), label, order)
                     for a, b, label, order in zip(edges[:-1], edges[1:], batch.column("toxic").to_pylist(),
                                                   batch.column("pick").to_pylist())]
        rows.sort(key=lambda row: row[2])
        model = Ftrl(1 << HASH_BITS)
        for _ in range(EPOCHS):
            for at, label, _ in rows:
                model.learn(at, label)
        found = model.weights(slice(None))
        kept = np.flatnonzero(found)
        yield pa.record_batch([pa.array(kept), pa.array(found[kept])], ["feature", "weight"])

    picked = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic", F.xxhash64("doc_id").alias("pick"))
              .orderBy("pick", "toxic").limit(max_rows))
    learned = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").repartition(1)
               .mapInArrow(fit, "feature long, weight double").toArrow())
    weights = np.zeros(1 << HASH_BITS)
    weights[learned["feature"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, *carry: str) -> DataFrame:
    """The columns named in ``carry`` and ``score``, the estimated chance that a text is toxic.

    Null and empty texts get the score of a text without features. Repeated rows get equal scores.
    """
    kept = np.flatnonzero(weights)
    sent = docs.sparkSession.sparkContext.broadcast((kept, weights[kept]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << HASH_BITS)
        table[sent.value[0]] = sent.value[1]
        for batch in text_blocks(batches):
            owner, feature = features(batch.column("text"))
            told = table[feature] != 0
            both = distinct((owner[told] << HASH_BITS) | feature[told])
            total = np.bincount(both >> HASH_BITS, table[both & ((1 << HASH_BITS) - 1)], batch.num_rows) + table[BIAS]
            yield pa.record_batch([*(batch.column(c) for c in carry), pa.array(1 / (1 + np.exp(-total)))], [*carry, "score"])

    return docs.select(*carry, *{"text"}.difference(carry)).mapInArrow(run, docs.select(*carry).schema.add("score", "double"))


def held_out(remainder: int = 1, of: int = 3):
    """True for documents whose labels are for testing only."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of)) == remainder


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from two thirds of the labels."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    weights = train(docs, labels.where(~held_out()))
    return score(docs, weights, "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
