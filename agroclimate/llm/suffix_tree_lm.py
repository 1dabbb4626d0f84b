"""Language-model scores from a probabilistic suffix tree over words.

The root holds the frequency of every word. A node is a context of one or more words; it is kept if its
next-word distribution diverges from that of the context one word shorter. Contexts grow for as long as any is
kept, and one word further, as a word that always stands there can hide one that matters. A word is scored in the longest context that the tree has. Words counted at
least ``MIN_COUNT`` times after the context have the probability counted there; the rest of the probability, one
count added, goes to all other words in proportion to their probability in the shorter context.

So a text's score is a sum: the logarithm of every word's frequency, a gain for every kept context in the text and
another for every next word known there. The gains form a table that grows with the corpus and is joined with
what the texts hold. Two tables of fixed size spare most of that work without a say in the result: one has the gains
of the most frequent entries, the other marks the hash buckets of all entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.llm.toxicity import held_out
from agroclimate.llm.words import mixed, power_tables, split_words, summed, text_blocks
from agroclimate.operators.sizing import estimated_bytes
from agroclimate.session import materialize
from agroclimate.sources.tables import read_table

MIN_COUNT = 5
MIN_DIVERGENCE = 0.02

END = np.uint64(0xE0F)
GAP = np.uint64(0)
HELD_KEYS = 1 << 20
TABLE_KEYS = 1 << 20
MARKS = 1 << 27
BITMAP_BYTES = 4096
PART_TOKENS = 1 << 21
LEAST_PARTS = 6
TEXT_BYTES = 32 << 20
BLOCK_BYTES = 2 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of every text with one end after each, and where each text begins."""
    words = split_words(texts)
    return np.insert(words.codes(), words.first[1:], END), words.first + np.arange(len(words.first))


def followed(context: np.ndarray, code: np.ndarray) -> np.ndarray:
    return mixed(context * np.uint64(5) + code)


def phrases(codes: np.ndarray, context: np.ndarray | None) -> np.ndarray:
    """The code of each token together with its context, or of the token alone."""
    return codes if context is None else followed(context, codes)


class Contexts:
    """The contexts of tokens. Running sums give one of any length in the same time."""

    def __init__(self, codes: np.ndarray):
        up, self.down = power_tables(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self.sums[1:])
        # How many tokens of its own text or run stand before each token.
        at = np.arange(len(codes))
        begins = np.zeros(len(codes), np.int64)
        begins[1:] = np.where((codes[:-1] == END) | (codes[:-1] == GAP), at[1:], 0)
        self.room = at - np.maximum.accumulate(begins)

    def before(self, at: np.ndarray, length: int) -> np.ndarray:
        """The code of the ``length`` tokens before each position of ``at``; 0 where a text or run has fewer."""
        start = np.maximum(at - length, 0)
        return np.where(self.room[at] >= length, mixed((self.sums[at] - self.sums[start]) * self.down[start]), np.uint64(0))


def _position(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    # Neighbouring keys are found near each other, which spares most reads of a large table.
    order = np.argsort(keys)
    keys = keys[order]
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    out = np.empty(len(keys), np.int64)
    out[order] = np.where(sorted_keys[at] == keys, at, -1)
    return out


def _count_words(docs: DataFrame) -> DataFrame:
    """(key, n) of all words. Tasks add up before they send anything, and hold a bounded number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, n in _added_up((tokens(batch.column(0))[0],) for batch in text_blocks(batches, max_bytes=BLOCK_BYTES)):
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _added_up(blocks: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Count the keys of all blocks, (key, ...) each, and give (key, n, ...) whenever too many different ones are held."""
    held: list[tuple[np.ndarray, ...]] = []
    for key, *told in blocks:
        held.append(summed(key, np.ones(len(key), np.int64), *told))
        if sum(len(columns[0]) for columns in held) > HELD_KEYS:
            held = [summed(*map(np.concatenate, zip(*held)))]
            if len(held[0][0]) > HELD_KEYS // 2:
                yield held.pop()
    if held:
        yield summed(*map(np.concatenate, zip(*held)))


def _groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])[:len(sorted_keys)])


def _squeezed(values: np.ndarray) -> bytes:
    """The bytes of an array, compressed, after their number."""
    return values.nbytes.to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(values.tobytes(), asbytes=True)


def _restored(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True), kind)


def _squeezed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, whose high bytes are zero; bytes of the same place stand together."""
    return _squeezed(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def _restored_keys(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(_restored(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


PACKED = "part int, contexts binary, shorter binary, sizes binary, codes binary, counts binary"


def _packed(context: np.ndarray, shorter: np.ndarray, code: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part of the contexts, with the words that follow each context."""
    order = np.argsort(context)
    context, shorter, code, n = (x[order] for x in (context, shorter, code, n))
    new = _groups(context)
    sizes = np.diff(np.append(new, len(context)))
    # Contexts in ascending order are cut into parts of equal width.
    part = (context[new] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    words = np.append(new, len(context))[edges]
    cut = lambda values, at, squeezed=_squeezed: pa.array([squeezed(values[a:b]) for a, b in zip(at, at[1:])], pa.binary())
    return pa.record_batch(
        [pa.array(np.arange(parts, dtype=np.int32)), cut(context[new], edges, _squeezed_keys), cut(shorter[new], edges), cut(sizes.astype(np.uint32), edges),
         cut(code, words), cut(n.astype(np.uint32), words)],
        [column.split()[0] for column in PACKED.split(", ")]).filter(pa.array(np.diff(edges) > 0))


FREQUENT = "key long, n long, context long, back long, total long"


def _add_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up packed rows of the same parts and keep the phrases counted at least ``MIN_COUNT`` times."""
    rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if rows is None:
        return
    joined = lambda name, kind: np.concatenate([_restored(data.as_py(), kind) for data in rows[name]])
    sizes = joined("sizes", np.uint32)
    context = np.repeat(np.concatenate([_restored_keys(data.as_py()) for data in rows["contexts"]]), sizes)
    shorter = np.repeat(joined("shorter", np.uint64), sizes)
    code, n = joined("codes", np.uint64), joined("counts", np.uint32).astype(np.int64)
    del rows
    own, total = summed(context, n)
    _, n, context, shorter, code = summed(followed(context, code), n, context, shorter, code)
    kept = (n >= MIN_COUNT) & (code != GAP)
    n, context, shorter, code = n[kept], context[kept], shorter[kept], code[kept]
    back = np.where(shorter == 0, code, followed(shorter, code))
    columns = [followed(context, code), n, context, back, total[np.searchsorted(own, context)]]
    yield pa.record_batch([pa.array(c.view(np.int64)) for c in columns], [column.split()[0] for column in FREQUENT.split(", ")])


def _most_frequent(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """The columns of the keys counted most often, ``TABLE_KEYS`` at most."""
    step = F.floor(F.log2("n") * 8)
    sizes = sorted(((row.step, row.keys) for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("keys")).collect()), reverse=True)
    fitting = [at for (at, _), keys in zip(sizes, accumulate(keys for _, keys in sizes)) if keys <= TABLE_KEYS]
    found = (counts.where(step >= fitting[-1]) if fitting else counts.limit(0)).toArrow()
    columns = [found[name].to_numpy() for name in found.column_names]
    order = np.argsort(columns[0].view(np.uint64))
    return tuple(c[order] if name == "n" else c[order].view(np.uint64) for name, c in zip(found.column_names, columns))


def _marks(keys: DataFrame) -> np.ndarray:
    """One bit for each of ``MARKS`` hash buckets, set if the bucket holds a key."""
    at = F.pmod("key", F.lit(MARKS)) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).toArrow()
    out = np.zeros((MARKS // 8 // BITMAP_BYTES, BITMAP_BYTES), np.uint8)
    for part, bits in zip(maps["part"].to_pylist(), maps["bits"]):
        out[part - 1] = np.frombuffer(bits.as_py(), np.uint8)
    return out.ravel()


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(MARKS - 1)
    return (marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


@dataclass
class SuffixTree:
    """``nodes`` has (key, n, gain) of every kept context and of the words that follow it."""

    n: int
    distinct: int
    common: np.ndarray
    common_count: np.ndarray
    depth: int
    nodes: DataFrame

    def root(self, count: np.ndarray) -> np.ndarray:
        """Probability of words by their count; one count is added for each word and one for all unknown ones."""
        return (count + 1) / (self.n + self.distinct + 1)


def _token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of texts, or of runs stored by ``_runs``."""
    for batch in batches:
        if batch.schema.names == ["tokens"]:
            yield from (_restored(data.as_py(), np.uint64) for data in batch.column(0))
        else:
            yield from (tokens(block.column(0))[0] for block in text_blocks([batch], max_bytes=BLOCK_BYTES))


def _runs(docs: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """The parts of all texts that hold frequent phrases of ``length`` words, each with the word after it.

    Only these can have longer frequent phrases. A gap follows each part.
    """
    sent = docs.sparkSession.sparkContext.broadcast(_marks(frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _token_blocks(batches):
            context = Contexts(codes).before(np.arange(len(codes)), length - 1)
            last = (context != 0) & _marked(sent.value, followed(context, codes))
            edges = np.flatnonzero(np.diff(np.concatenate([[False], last, [False]]).astype(np.int8)))
            start, end = edges[::2] - length + 1, np.minimum(edges[1::2] + 1, len(codes))
            sizes = end - start + 1
            to = np.cumsum(sizes)
            at = np.arange(sizes.sum()) + np.repeat(start - to + sizes, sizes)
            kept = codes[np.minimum(at, len(codes) - 1)]
            kept[to - 1] = GAP
            yield pa.record_batch([pa.array([_squeezed(kept)], pa.binary())], ["tokens"])

    return materialize(docs.select("text").mapInArrow(run, "tokens binary"), "frequent-runs")


def _count_phrases(source: DataFrame, length: int, known: DataFrame, parts: int) -> DataFrame:
    """(key, n, context, back, total) of the frequent phrases of a context of ``length`` words and one after it.

    ``known`` has the contexts that may grow and the words after them. ``back`` is the phrase without its first word,
    ``total`` how often the context occurs. Phrases travel packed, a context once for all words after it.
    """
    sent = source.sparkSession.sparkContext.broadcast(_marks(known))

    def find(codes: np.ndarray) -> tuple[np.ndarray, ...]:
        contexts, at, shorter = Contexts(codes), np.arange(len(codes)), None
        if length > 1:
            shorter = contexts.before(at, length - 1)
        if length > 2:
            on = _marked(sent.value, shorter) & (contexts.room >= length)
            at, shorter = at[on], shorter[on]
        frequent = _marked(sent.value, phrases(codes[at], shorter))
        on = (contexts.room[at] >= length) & (codes[at] != GAP)
        if length == 2:
            on &= _marked(sent.value, shorter)
        if length <= 2:
            # All phrases this short were counted, so a context that is not among them is rare.
            on[1:] &= frequent[:-1]
        at, code = at[on], np.where(frequent[on], codes[at[on]], GAP)
        own = contexts.before(at, length)
        return followed(own, code), own, np.zeros(len(own), np.uint64) if shorter is None else shorter[on], code

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, n, context, shorter, code in _added_up(map(find, _token_blocks(batches))):
            yield _packed(context, shorter, code, n, parts)

    return materialize(source.mapInArrow(run, PACKED).repartitionById(parts, "part").mapInArrow(_add_packed, FREQUENT), "phrase-counts")


def _grown(counts: DataFrame, known: DataFrame) -> DataFrame:
    """(key, n, p, gain, kept) of the contexts that may grow and of the words after them, from the counts of their phrases.

    ``known`` has the same of those one word shorter. ``p`` is null for contexts. A context that is not kept gives
    words the probability of the shorter one, and may grow if that one is kept.
    """
    words = (counts.join(known.where("p IS NOT NULL").select(F.col("key").alias("back"), F.col("p").alias("before"),
                                                             F.col("kept").alias("open")), "back")
             .select("key", "n", "context", "total", "before", "open", (F.col("n") / (F.col("total") + 1)).alias("p")))
    rest = lambda name: F.least(F.lit(1.0), F.greatest(F.lit(1e-9), 1 - F.sum(name)))
    factor = F.col("other") / F.col("other_before")
    nodes = (words.groupBy("context").agg(F.first("total").alias("n"), F.first("open").alias("open"), rest("p").alias("other"),
                                          rest("before").alias("other_before"),
                                          F.sum(F.col("p") * F.log(F.col("p") / F.col("before"))).alias("told"))
             .withColumn("kept", F.col("told") + F.col("other") * F.log(factor) >= MIN_DIVERGENCE).where("kept OR open")
             .select("context", "n", F.when(F.col("kept"), F.log10(factor)).otherwise(0.0).alias("gain"), "kept"))
    p = F.when(F.col("kept"), F.col("p")).otherwise(F.col("before"))
    after = words.join(nodes.drop("n"), "context").select(
        "key", "n", p.alias("p"), (F.log10(p / F.col("before")) - F.col("gain")).alias("gain"), "kept")
    return materialize(after.unionByName(nodes.select(F.col("context").alias("key"), "n", F.lit(None).cast("double").alias("p"), "gain", "kept")),
                       "suffix-tree")


def learn(docs: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """The tree and the table (key, n) of all word counts, from the texts of ``docs``."""
    docs = docs.select("text")
    counts = materialize(_count_words(docs), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    known = counts.where(F.col("n") >= MIN_COUNT).select("key", ((F.col("n") + 1) / F.lit(total.n + total.distinct + 1)).alias("p"),
                                                        F.lit(True).alias("kept"))
    source, levels, reached = docs, [], total.n
    while reached or not levels:
        length, before = len(levels) + 1, levels[-1] if levels else known
        phrase_counts = _count_phrases(source, length, before, max(LEAST_PARTS, 1 + reached // PART_TOKENS))
        levels.append(_grown(phrase_counts, before))
        # Only tokens after a context that may grow are looked at next.
        reached = levels[-1].where("p IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        if length == 2:
            source = _runs(docs, phrase_counts, 3)
    common = _most_frequent(counts)
    nodes = reduce(DataFrame.unionByName, levels).where("kept").select("key", "n", "gain")
    return SuffixTree(total.n, total.distinct, *common, len(levels) - 1, nodes), counts


FOUND = "part int, row long, doc_id long, n_tokens long, n_known long, base double, gain double, keys binary, told binary"
ADDED = "row long, doc_id long, n_tokens long, n_known long, base double, gain double"
WORDS, GAINS = -2, -1


def _dealt(key: np.ndarray, told: np.ndarray, row: int, parts: int) -> pa.RecordBatch:
    """One row for each part of the keys, with what each key tells."""
    order = np.argsort(key)
    key, told = key[order], told[order]
    edges = np.searchsorted((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
    cut = lambda values, squeezed=_squeezed: pa.array([squeezed(values[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())
    return _rows(FOUND, parts, part=pa.array(np.arange(parts, dtype=np.int32)), row=pa.array(np.full(parts, row)),
                 keys=cut(key, _squeezed_keys), told=cut(told)).filter(pa.array(np.diff(edges) > 0))


def _rows(schema: str, n: int, **columns: pa.Array) -> pa.RecordBatch:
    """``n`` rows of a schema, null in all columns but those given."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [column.split() for column in schema.split(", ")]
    return pa.record_batch([columns.get(name, pa.nulls(n, kinds[kind])) for name, kind in fields], [name for name, _ in fields])


def _dealt_table(table: DataFrame, kind: int, parts: int) -> DataFrame:
    """The rows (key, value) of a table, packed for the parts that ask for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
            if sum(len(key) for key, _ in held) > HELD_KEYS:
                yield _dealt(*map(np.concatenate, zip(*held)), kind, parts)
                held.clear()
        if held:
            yield _dealt(*map(np.concatenate, zip(*held)), kind, parts)

    return table.mapInArrow(run, FOUND)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the keys of a part add to each text. The part's tables come first, then texts and their keys in any order."""
    packs: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORDS: [], GAINS: []}
    tables = None
    for batch in batches:
        texts = batch.filter(batch.column("keys").is_null())
        if texts.num_rows:
            yield _rows(ADDED, texts.num_rows, **{name: texts.column(name) for name in texts.schema.names})
        for first, keys, told in zip(*(batch.column(name) for name in ("row", "keys", "told"))):
            if not keys.is_valid:
                continue
            first, key = first.as_py(), _restored_keys(keys.as_py())
            if first < 0:
                packs[first].append((key, _restored(told.as_py(), np.float64)))
                continue
            if tables is None:
                tables = {kind: _table(pairs) for kind, pairs in packs.items()}
                packs.clear()
            row = _restored(told.as_py(), np.uint32)
            new = _groups(key)
            value, known = {}, {}
            for kind, (all_keys, values) in tables.items():
                at = np.minimum(np.searchsorted(all_keys, key[new]), max(len(all_keys) - 1, 0))
                found = all_keys[at] == key[new] if len(all_keys) else np.zeros(len(new), bool)
                sizes = np.diff(np.append(new, len(key)))
                known[kind] = np.repeat(found, sizes)
                value[kind] = np.repeat(values[at[found]], sizes[found])
            # Sums over no keys are integers, whatever is added up.
            add = lambda kind, values=None: np.bincount(row[known[kind]], values, row.max() + 1).astype(np.float64)
            n, word, gain = add(WORDS), add(WORDS, value[WORDS]), add(GAINS, value[GAINS])
            on = np.flatnonzero((n > 0) | (gain != 0))
            yield _rows(ADDED, len(on), row=pa.array(first + on), n_known=pa.array(n[on].astype(np.int64)), base=pa.array(word[on]), gain=pa.array(gain[on]))


def _table(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys in ascending order and their values."""
    if not pairs:
        return np.zeros(0, np.uint64), np.zeros(0)
    key, value = map(np.concatenate, zip(*pairs))
    order = np.argsort(key)
    return key[order], value[order]


def score(docs: DataFrame, tree: SuffixTree, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row: log10 probabilities of its whole text.

    ``base_score`` takes every word alone, ``score`` in its context. The end of a text counts as a word, so an
    empty or null text has one. Repeated rows get equal scores.
    """
    often = _most_frequent(tree.nodes)
    frequent, gains = often[0], often[2].view(np.float64)
    words, p_word, unknown, depth = tree.common, tree.root(tree.common_count), tree.root(0), tree.depth
    sent = docs.sparkSession.sparkContext.broadcast((words, p_word, frequent, gains, _marks(tree.nodes)))
    parts = 1 + max(tree.n // (4 * PART_TOKENS), (estimated_bytes(docs) or 0) // TEXT_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, p_word, frequent, gains, marks), done = sent.value, TaskContext.get().partitionId() << 40
        held, first_held = [], done
        for batch in text_blocks(batches, max_bytes=BLOCK_BYTES):
            codes, first = tokens(batch.column("text"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            at = _position(words, codes)
            common = at >= 0
            p = np.full(len(codes), unknown)
            p[common] = p_word[at[common]]
            gain, others = np.zeros(batch.num_rows), [(codes[~common], owner[~common])]
            contexts, on, kept = Contexts(codes), np.arange(len(codes)), np.ones(len(codes), bool)
            for length in range(1, depth + 1):
                context = contexts.before(on, length)
                inside = (context != 0) & _marked(marks, context)
                context, at = context[inside], on[inside]
                word = followed(context, codes[at])
                known = _marked(marks, word)
                key, row = np.append(context, word[known]), owner[np.append(at, at[known])]
                on, kept = on[inside | kept], inside[inside | kept]
                at = _position(frequent, key)
                gain += np.bincount(row[at >= 0], gains[at[at >= 0]], batch.num_rows)
                others.append((key[at < 0], row[at < 0]))
            add = lambda values: np.bincount(owner, values, batch.num_rows)
            rows = done + np.arange(batch.num_rows)
            yield _rows(FOUND, batch.num_rows, part=pa.array((rows % parts).astype(np.int32)), row=pa.array(rows), doc_id=batch.column("doc_id"),
                        n_tokens=pa.array(np.diff(first)), n_known=pa.array(add(common).astype(np.int64)), base=pa.array(add(np.log10(p))), gain=pa.array(gain))
            held += [(key, (row + (done - first_held)).astype(np.uint32)) for key, row in others]
            done += batch.num_rows
            if sum(len(key) for key, _ in held) > HELD_KEYS:
                yield _dealt(*map(np.concatenate, zip(*held)), first_held, parts)
                held, first_held = [], done
        if held:
            yield _dealt(*map(np.concatenate, zip(*held)), first_held, parts)

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)
    # An unknown word's probability is in the base score already.
    asked = found.unionByName(_dealt_table(counts.select("key", F.log10(F.col("n") + 1).alias("value")), WORDS, parts)).unionByName(
        _dealt_table(tree.nodes.select("key", "gain"), GAINS, parts))
    added = asked.repartitionById(parts, "part").sortWithinPartitions("row").mapInArrow(_look_up, ADDED)
    return materialize(added.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *(F.sum(name).alias(name) for name in ("n_tokens", "n_known")), F.sum("base").alias("base_score"),
        (F.sum("base") + F.sum("gain")).alias("score")).drop("row"), "scored-texts")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a tree learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    tree, counts = learn(docs.where(~held_out(2, 7)))
    return score(docs, tree, counts).select(
        "doc_id", held_out(2, 7).alias("held_out"), "n_tokens", "n_known", F.lit(tree.n).cast("long").alias("train_tokens"),
        "base_score", "score")
