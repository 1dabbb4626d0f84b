"""Find benchmark passages in training documents with an FM-index per shard.

A shard is a block of document text inside one task. Its words are numbered by the benchmark's
vocabulary; words no benchmark item has cannot be in a match, so they only separate runs, and runs
shorter than the shortest phrase are left out. Over the rest stands an FM-index: the
Burrows-Wheeler transform in a wavelet matrix, whose ranks narrow all benchmark phrases at once from
their last word to their first, and suffix positions sampled at regular steps, from which each
occurrence is located. The occurrences then merge to spans of words per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.llm.words import ALPHANUMERIC, split_words, text_blocks
from agroclimate.sources.tables import read_table

WINDOW_WORDS = 13
SAMPLE_STEP = 16

# Text of the benchmark that is searched for in one pass; a larger benchmark takes more passes.
BLOCK_CHARS = 32 << 20


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers from 1, filled up on the right with 0, and the items that have them."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    phrase_of: np.ndarray
    item_of: np.ndarray
    items: list[str]


def phrases(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> Phrases:
    """All windows of ``window`` consecutive words of every item; a shorter item is one window."""
    found = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    vocabulary, numbers = np.unique(found.codes(), return_inverse=True)
    rows, owners = [], []
    for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
        own = numbers[a:b] + 1
        if 0 < len(own) < window:
            rows.append(np.pad(own, (0, window - len(own)))[None, :])
        elif len(own):
            rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
        owners.append(np.full(len(rows[-1]) if len(own) else 0, i))
    stacked = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
    distinct, which = np.unique(stacked, axis=0, return_inverse=True)
    return Phrases(vocabulary, distinct, (distinct > 0).sum(axis=1), which.ravel(),
                   np.concatenate(owners) if owners else np.zeros(0, np.int64), [str(i) for i, _ in items])


class WaveletMatrix:
    """Counts of a symbol before any position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.bits = max(1, int(top).bit_length())
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            one = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]))
            self.zeros.append(len(one) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[one == 0], symbols[one == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``at``, for arrays of both."""
        low = np.zeros_like(at)
        for level, bit in enumerate(reversed(range(self.bits))):
            ones, one = self.ones[level], (symbol >> bit) & 1 == 1
            low, at = (np.where(one, self.zeros[level] + ones[x], x - ones[x]) for x in (low, at))
        return at - low


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length; only ties are sorted again."""
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    new = np.concatenate([[True], sorted_symbols[1:] != sorted_symbols[:-1]])
    rank = np.empty(len(symbols), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    length = 1
    while not new.all():
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        at = order[tied]
        after = np.where(at + length < len(symbols), rank[np.minimum(at + length, len(symbols) - 1)] + 1, 0)
        again = np.lexsort((after, rank[at]))
        order[tied], after = at[again], after[again]
        group = rank[order[tied]]
        apart = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        new[tied] |= apart
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(apart, np.arange(len(apart)), 0))]
        length *= 2
    return order


class FMIndex:
    """Full-text index of a sequence of word numbers, in which 0 separates runs."""

    def __init__(self, symbols: np.ndarray, top: int, step: int = SAMPLE_STEP):
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=top + 1))])
        self.ranks = WaveletMatrix(self.last, top)
        sampled = (order % step == 0) | (self.last == 0)  # so that no step back crosses a separator
        self.sampled, self.samples = np.concatenate([[0], np.cumsum(sampled)]), order[sampled]

    def search(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase, searched from its last word to its first."""
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.last))
        for i in reversed(range(words.shape[1])):
            on = np.flatnonzero((lengths > i) & (low < high))
            symbol = words[on, i]
            low[on], high[on] = (self.before[symbol] + self.ranks.rank(symbol, x[on]) for x in (low, high))
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back in the text until a sampled position is met."""
        out, left, steps = np.empty(len(at), np.int64), np.arange(len(at)), 0
        while len(left):
            known = self.sampled[at + 1] > self.sampled[at]
            out[left[known]] = self.samples[self.sampled[at[known]]] + steps
            at, left, steps = at[~known], left[~known], steps + 1
            at = self.before[self.last[at]] + self.ranks.rank(self.last[at], at)
        return out


def _runs(numbers: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of runs of at least ``shortest`` known words, a 0 after each run, and the word each stands for."""
    known = numbers > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    begins[first[:-1][np.diff(first) > 0]] |= known[first[:-1][np.diff(first) > 0]]
    run = np.cumsum(begins) - 1
    kept = known & (np.bincount(run[known], minlength=max(1, int(begins.sum())))[np.maximum(run, 0)] >= shortest)
    at = np.flatnonzero(kept)
    closing = np.flatnonzero(np.diff(run[at], append=-1) != 0) + 1
    return np.insert(numbers[at], closing, 0), np.insert(at, closing, -1)


def hits(texts: pa.Array, wanted: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[int]]]:
    """Per text: the number of words, the spans of words that are phrases, and the numbers of the items found."""
    words = split_words(texts, ALPHANUMERIC)
    spans, items = [[] for _ in texts], [[] for _ in texts]
    codes = words.codes()
    if not len(wanted.words) or not len(codes):
        return np.diff(words.first), spans, items
    numbers = np.minimum(np.searchsorted(wanted.vocabulary, codes), len(wanted.vocabulary) - 1)
    numbers = np.where(wanted.vocabulary[numbers] == codes, numbers + 1, 0)
    symbols, word_at = _runs(numbers, words.first, int(wanted.lengths.min()))
    if not len(symbols):
        return np.diff(words.first), spans, items
    index = FMIndex(symbols, len(wanted.vocabulary))
    low, high = index.search(wanted.words, wanted.lengths)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    suffix = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    start = word_at[index.locate(suffix)]
    row = np.searchsorted(words.first, start, "right") - 1
    for r, a, n in zip(row.tolist(), (start - words.first[row]).tolist(), wanted.lengths[phrase].tolist()):
        spans[r].append((a, a + n))
    for r, p in np.unique(np.stack([row, phrase], axis=1), axis=0).tolist():
        items[r].append(p)
    by_phrase = np.argsort(wanted.phrase_of, kind="stable")
    edges = np.searchsorted(wanted.phrase_of[by_phrase], np.arange(len(wanted.words) + 1))
    owner = wanted.item_of[by_phrase]
    items = [np.unique(np.concatenate([owner[edges[p]:edges[p + 1]] for p in ps])).tolist() if ps else [] for ps in items]
    return np.diff(words.first), spans, items


def _blocks(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Benchmark items (id, text) in blocks of about ``block_chars`` characters; each item is in one block."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    n = -(-int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // block_chars) or 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], b))
        else:
            out.append((a, b))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, *carry: str, window: int = WINDOW_WORDS,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Search every text of ``docs`` for windows of ``benchmark`` (item_id, text).

    Returns the columns named in ``carry``, ``n_words``, ``spans`` (from and to in words, the end excluded)
    and ``items`` (ids as text). Words are runs of digits, letters and characters beyond ASCII; A-Z count as
    lower case. Null texts have no words. Items without an id or text are ignored; repeated items count
    once. A benchmark of more than ``block_chars`` characters is searched block by block, so what each task
    holds of it stays bounded.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    found = docs.select(*carry, "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))

    def search(rows: DataFrame, block: DataFrame, columns: list[str]) -> DataFrame:
        sent = rows.sparkSession.sparkContext.broadcast(phrases([tuple(r) for r in block.collect()], window))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = sent.value
            for batch in text_blocks(batches):
                n, spans, items = hits(batch.column("text"), wanted)
                spans = [_merged(own + [(s["start"], s["end"]) for s in old])
                         for own, old in zip(spans, batch.column("spans").to_pylist())]
                items = [sorted({*old, *(wanted.items[i] for i in own)})
                         for own, old in zip(items, batch.column("items").to_pylist())]
                new = {"n_words": pa.array(n), "items": pa.array(items, pa.list_(pa.string())),
                       "spans": pa.array([[{"start": a, "end": b} for a, b in own] for own in spans], span)}
                yield pa.record_batch([new[c] if c in new else batch.column(c) for c in columns], columns)

        return rows.mapInArrow(scan, rows.select(*columns).schema)

    blocks = _blocks(benchmark, block_chars)
    for i, block in enumerate(blocks, 1):
        found = search(found, block, [*carry, *["text"] * (i < len(blocks)), "n_words", "spans", "items"])
    return found


def judged(found: DataFrame) -> DataFrame:
    """Add ``n_hit``, the words inside any occurrence, and ``contaminated``: they are a twentieth of all words or more."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged. Repeated rows are judged alike."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return judged(find_benchmark(rows, benchmark, "row", window=window)).where("not contaminated").select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark; items are given by number and by a hash of their sorted ids."""
    found = judged(find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), "doc_id"))
    ids = F.array_sort("items")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), "contaminated", "spans")
