"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning needs no bad examples. With a class prior ``p`` the risk of a scorer on bad
texts is what it loses on unlabelled texts beyond the share ``p`` of good ones among them; that estimate
can fall below zero when a model overfits, and is then held at zero (the non-negative risk). The scorer
is a small linear model over the shape of a text: its characters, repeated words and line structure.

Shapes are taken once and stored. The class prior and every step of the learning then cover all documents: tasks add
up what a step needs of their share of the shapes, so the driver sees a few hundred sums whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.llm.toxicity import held_out
from agroclimate.llm.words import distinct, mixed, split_words, text_blocks, text_buffers
from agroclimate.session import materialize
from agroclimate.sources.tables import read_table

MAX_TRUSTED = 20_000
MAX_STEPS, TOLERANCE, DECAY = 40, 1e-2, 1e-3
LEAST_POSITIVES = 0.5
GOOD_FROM = 0.5

# Classes of bytes whose share of a text tells about its kind.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!", b"?", b"|", b"#*$%&", b"<>{}[]=_\\/", b"\n", b"\"'()-:;"]
SHAPE = len(CLASSES) + 6


def _distinct(owner: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """How many different codes each of ``n`` texts has; 40 bits of a code tell those of one text apart."""
    keys = distinct((owner.astype(np.uint64) << np.uint64(40)) | (codes >> np.uint64(24)))
    return np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=n)


def shapes(texts: pa.Array) -> np.ndarray:
    """One row of ``SHAPE`` numbers per text; those of an empty or null text are zero."""
    data, offsets = text_buffers(texts)
    sizes = np.diff(offsets)
    kind = np.zeros(256, np.int64)
    for i, members in enumerate(CLASSES, 1):
        kind[list(members)] = i
    row = np.repeat(np.arange(len(texts)), sizes)
    counts = np.bincount(row * (len(CLASSES) + 1) + kind[data], minlength=len(texts) * (len(CLASSES) + 1))
    words = split_words(texts)
    codes, owner, n = words.codes(), words.rows(), np.diff(words.first)
    same = owner[1:] == owner[:-1]
    follows = np.bincount(owner[1:][same & (codes[1:] == codes[:-1])], minlength=len(texts))
    distinct = _distinct(owner, codes, len(texts))
    new_pairs = _distinct(owner[1:][same], mixed(codes[:-1] * np.uint64(3) + codes[1:])[same], len(texts))
    per_word = counts.reshape(len(texts), -1)[:, 1:] / np.maximum(n, 1)[:, None]
    length = (words.end - words.start).astype(float)
    shape = [np.log1p(n), np.bincount(owner, length, len(texts)) / np.maximum(n, 1), np.log1p(20 * follows / np.maximum(n, 1)),
             distinct / np.maximum(n, 1), np.where(n > 1, 1 - new_pairs / np.maximum(n - 1, 1), 0), n < 20]
    out = np.column_stack([np.log1p(20 * per_word), *shape])
    return out * (n > 0)[:, None]


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, shape) of every row, stored for the passes of the learning."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            column = pa.FixedSizeListArray.from_arrays(pa.array(shapes(batch.column("text")).ravel()), SHAPE).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("doc_id"), column], ["doc_id", "shape"])

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shape array<double>"), "text-shapes")


def _matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.array(pa.chunked_array(batch.column("shape")).combine_chunks().flatten(), float).reshape(-1, SHAPE)


def _total(table: DataFrame, find: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``find(shapes)`` over all rows; every task adds up its own before it sends them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(find(_matrix(batch)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total.astype(float))], ["at", "value"])

    sums = table.select("shape").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return sums["value"].to_numpy()[np.argsort(sums["at"].to_numpy())]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Scorer:
    """A linear model on standardised shapes."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        self.mean, self.spread = mean, spread
        self.weights = np.zeros(len(mean) + 1)

    def inputs(self, shape: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((shape - self.mean) / self.spread, -6, 6), np.ones(len(shape))])

    def losses(self, shape: np.ndarray) -> np.ndarray:
        """Sums over texts: their number, the loss if all are bad, its slope along the weights and its curvature."""
        x = self.inputs(shape)
        at = x @ self.weights
        s = _sigmoid(at)
        return np.concatenate([[len(x), np.logaddexp(0, at).sum()], s @ x, (x.T @ (x * (s * (1 - s))[:, None])).ravel()])

    def fit(self, table: DataFrame, positive: np.ndarray, good: float, bad: float) -> None:
        """Minimise ``good`` times the loss of trusted texts as good ones, plus the risk on bad texts.

        That risk is the loss of all texts as bad ones less ``bad`` times that of the trusted ones. The sum is convex,
        so Newton's steps find its least value. A step that makes the risk on bad texts negative is halved
        until it does not, as is one that leads uphill.
        """
        n, mean = len(self.weights), self.inputs(positive).mean(axis=0)
        risk, step = np.inf, np.zeros(n)
        for _ in range(MAX_STEPS):
            self.weights = self.weights - step
            (_, u, *of_u), (_, p, *of_p) = (sums / sums[0] for sums in (_total(table, self.losses), self.losses(positive)))
            of_u, of_p = np.array(of_u), np.array(of_p)
            now = u + (good - bad) * p - good * mean @ self.weights + DECAY / 2 * self.weights @ self.weights
            if now > risk or u < bad * p:
                self.weights, step = self.weights + step, step / 2
            else:
                both = of_u + (good - bad) * of_p
                risk, slope = now, both[:n] - good * mean + DECAY * self.weights
                step = np.linalg.solve(both[n:].reshape(n, n) + DECAY * np.eye(n), slope)
            if np.abs(step).max() < TOLERANCE:
                break

    def score(self, shape: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(shape) @ self.weights)


def estimate_prior(table: DataFrame, positive: np.ndarray, split: Scorer) -> float:
    """Share of good texts among all.

    In any region the share of all texts is at least the prior times the share of trusted ones, so the least ratio
    over regions that hold most trusted texts bounds the prior from above. Regions are those that ``split``,
    trained to tell trusted texts from all, ranks highest.
    """
    split.fit(table, positive, 1, 0)
    p = np.sort(split.score(positive))
    cuts = np.quantile(p, np.linspace(0, 1 - LEAST_POSITIVES, 50))
    above = lambda scores: len(scores) - np.searchsorted(np.sort(scores), cuts)
    n, *of_all = _total(table, lambda shape: np.append(len(shape), above(split.score(shape))))
    return float(np.clip((np.array(of_all) / n / (above(p) / len(p))).min(), 0.01, 0.99))


def train(table: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> Scorer | None:
    """Learn from all measured documents and from those that ``trusted`` (doc_id) names, at most ``max_trusted`` by a hash.

    Without trusted documents there is nothing to learn from and no scorer.
    """
    picked = trusted.select(F.col("doc_id").cast("long")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    positive = _matrix(table.join(F.broadcast(picked), "doc_id").select("shape").toArrow())
    if not len(positive):
        return None
    n, *sums = _total(table, lambda shape: np.concatenate([[len(shape)], shape.sum(axis=0), (shape ** 2).sum(axis=0)]))
    mean, squares = np.array(sums).reshape(2, SHAPE) / n
    spread = np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-3
    prior = estimate_prior(table, positive, Scorer(mean, spread))
    scorer = Scorer(mean, spread)
    scorer.fit(table, positive, prior, prior)
    return scorer


def score(table: DataFrame, scorer: Scorer | None) -> DataFrame:
    """(doc_id, score) of every measured row: the estimated chance that its text is good; 0.5 for all without a scorer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scorer.score(_matrix(batch)) if scorer else np.full(batch.num_rows, 0.5)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return table.select("doc_id", "shape").mapInArrow(run, "doc_id long, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from two thirds of the good labels and all texts."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    table = measured(docs)
    scorer = train(table, labels.where((F.col("quality") == 1) & ~held_out()))
    return score(table, scorer).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
