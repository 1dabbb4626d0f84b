"""Alignment of two tokenizers: which token ids of one stand for which ids of the other.

Both tokenizers cut the same bytes, a byte-level one and a SentencePiece model. Two tokens are linked if their
byte ranges overlap, and the offsets where both cut split a text into groups, the smallest parts that both spell
with whole tokens. Groups come from pointer jumping: every token points to the overlapping token that reaches
farthest to the right, and doubling all pointers at once leads each token to the last one of its group.

Counted over a corpus, links tell how often a pair of ids stands for the same text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from agroclimate.llm.files import small_batches
from agroclimate.llm.pieces import MARK, default_model
from agroclimate.llm.words import BLOCK_BYTES, text_blocks
from agroclimate.session import materialize
from agroclimate.sources.tables import read_table

COMMON_PAIRS = 1 << 19
REMEMBERED_BYTES = 80 << 20
WORD_BYTES = 400
WORDS_AT_ONCE = 2000
LINKS_AT_ONCE = 1 << 19

ODD_SPACE = re.compile(r" (?:\s|$)")
WORD_START = re.compile(r"(?<! )(?= \S)")

ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<long>"


def byte_alphabet() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for themselves, the others
    for the letters from code 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + at): b for at, b in enumerate(others)}


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two ways to cut the same bytes, numbered from 0 in order.

    ``a_ends`` and ``b_ends`` are the ascending end offsets of the tokens; the last ones are equal.
    """
    n = len(a_ends)
    last_b = np.searchsorted(b_ends, a_ends)  # the token that holds the last byte reaches farthest
    last_a = np.searchsorted(a_ends, b_ends)
    longer = a_ends[last_a] > b_ends
    farthest = np.concatenate([n + last_b, np.where(longer, last_a, n + np.arange(len(b_ends)))])
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            break
        farthest = doubled
    numbers = np.unique(farthest, return_inverse=True)[1]
    return numbers[:n], numbers[n:]


def links_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token of A, token of B) of all pairs whose bytes overlap."""
    first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
    sizes = np.searchsorted(b_ends, a_ends) + 1 - first
    a = np.repeat(np.arange(len(a_ends)), sizes)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)


class Aligner:
    """Aligns texts word by word and remembers the words; neither tokenizer joins a space to what stands before it."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = byte_alphabet()
        a_bytes = {i: bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode()
                   for token, i in self.a.get_vocab().items()}
        self.a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.sizes = [np.array([len(x) for x in written]) for written in (self.a_bytes, self.b_bytes)]
        # Every id as it is written inside a group and at the end of its side: "7," and "7|", or "7," and "7;".
        self.written = [np.array([f"{i}{sign}" for sign in signs for i in range(len(sizes))], object) for signs, sizes in zip((",|", ",;"), self.sizes)]
        self.lengths = [np.array([len(x) for x in written]) for written in self.written]
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        """Align words, each after one space, and remember them; None stands for words that a tokenizer changes."""
        spaced = [" " + word for word in words]
        a_ids = [found.ids for found in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        b_ids = self.b.encode(words, num_threads=1)
        whole = [text.encode() for text in spaced]
        spelled = lambda written, side: b"".join([written[i] for i in chain.from_iterable(side)])
        if not b"".join(whole) == spelled(self.a_bytes, a_ids) == spelled(self.b_bytes, b_ids):
            same = [text == spelled(self.a_bytes, [a]) == spelled(self.b_bytes, [b]) for text, a, b in zip(whole, a_ids, b_ids)]
            self.known |= {word: None for word, kept in zip(words, same) if not kept}
            words, a_ids, b_ids = (list(compress(x, same)) for x in (words, a_ids, b_ids))
        if not words:
            return
        ids = [np.array(list(chain.from_iterable(side))) for side in (a_ids, b_ids)]
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        groups, links = groups_of(*ends), links_of(*ends)
        first = [np.cumsum([0, *map(len, side)]) for side in (a_ids, b_ids)]
        last = [np.append(group[1:] != group[:-1], True) for group in groups]
        shown = [i + at_end * len(sizes) for i, at_end, sizes in zip(ids, last, self.sizes)]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        text = "".join(np.concatenate([written[x] for written, x in zip(self.written, shown)])[order])
        ends_of = np.cumsum(np.concatenate([lengths[x] for lengths, x in zip(self.lengths, shown)])[order]).tolist()
        pairs = ((ids[0][links[0]] << 32) | ids[1][links[1]]).tobytes()
        n_a, n_b = (np.diff(x).tolist() for x in first)
        n_groups = np.diff(np.append(groups[0][first[0][:-1]], groups[0][-1] + 1)).tolist()
        link_ends = (8 * np.searchsorted(links[0], first[0][1:])).tolist()
        start = link_start = 0
        for word, a, b, n, to, link_end in zip(words, n_a, n_b, n_groups, (first[0] + first[1])[1:].tolist(), link_ends):
            end = ends_of[to - 1]
            self.known[word] = a, b, n, text[start:end - 1], pairs[link_start:link_end]
            self.held += WORD_BYTES + end - start + link_end - link_start
            start, link_start = end, link_end

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """Per text its tokens of A and B, its groups, the groups as text, and the id pairs of all links."""
        cut = [WORD_START.split(" " + text) if ODD_SPACE.search(" " + text) else text.split(" ") for text in texts]
        cut = [[word[1:] for word in words if word] if ODD_SPACE.search(" " + text) else words for text, words in zip(texts, cut)]
        new = list(set().union(*cut).difference(self.known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[at:at + WORDS_AT_ONCE])
        out = []
        for text, words in zip(texts, cut):
            found = [self.known[word] for word in words] if text else [None]
            if None in found:
                out.append((0, 0, 0, "", b""))
            else:
                a, b, groups, written, pairs = zip(*found)
                out.append((sum(a), sum(b), sum(groups), ";".join(written), b"".join(pairs)))
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = dict(list(self.known.items())[len(self.known) // 2:]), self.held // 2
        return out


@lru_cache(maxsize=1)
def _loaded(tokenizer: str, model: bytes) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return Aligner(tokenizer, model)


def align(docs: DataFrame, tokenizer: str, model: bytes, *carry: str, digest: bool = False) -> DataFrame:
    """Return the columns named in ``carry`` and the alignment of every row's whole ``text`` after one space.

    ``tokenizer`` is the text of a byte-level tokenizer file, ``model`` a SentencePiece model that adds a space in
    front. New columns: n_a, n_b, n_groups; groups, the ids of all groups as text, or with ``digest`` the SHA-256 of
    that text, if it has any; links, per pair of overlapping
    tokens the id of the first tokenizer times 2**32 plus that of the second. Null and empty texts, and those that
    either tokenizer does not give back byte by byte, have no tokens. Rows are independent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(tokenizer, model)
        for batch in text_blocks(batches, max_bytes=BLOCK_BYTES):
            n_a, n_b, groups, written, links = zip(*aligner.align([t.as_py() or "" for t in batch.column("text")]))
            if digest:
                written = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in written]
            offsets = np.cumsum([0, *(len(x) // 8 for x in links)]).astype(np.int32)
            links = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(links), np.int64)))
            yield pa.record_batch([*(batch.column(c) for c in carry), *map(pa.array, (n_a, n_b, groups, written)), links],
                                  [*carry, "n_a", "n_b", "n_groups", "groups", "links"])

    schema = StructType(docs.select(*carry).schema.fields + StructType.fromDDL(ALIGNED).fields)
    return docs.select(*carry, *{"text"}.difference(carry)).mapInArrow(run, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n, best) of every id pair in the column ``links``: its links in all rows, and whether its second id has
    no pair with more."""
    counted = links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("pair").alias("n"))
    counted = materialize(counted.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pair-counts")
    return counted.join(counted.groupBy("b").agg(F.max("n").alias("most")), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``LINKS_AT_ONCE`` links, or those of one longer text."""
    for batch in batches:
        sizes = np.cumsum(batch.column("links").value_lengths().to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + LINKS_AT_ONCE, "right")))
            yield batch.slice(at, to - at)
            at = to


def link_totals(rows: DataFrame, pairs: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) of every row of ``rows`` (row, links): its links that are best, and the sum of all counts.

    A pair with at least one in ``common`` of all links is common. There are no more than ``common`` of these, so all
    tasks get them; only links of other pairs are shuffled to join their counts, once per row and pair.
    """
    links = pairs.agg(F.sum("n")).first()[0] or 0
    table = pairs.where(F.col("n") * common >= links).orderBy("pair").toArrow()
    sent = rows.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _loaded.cache_clear()  # a worker that aligned texts before needs its words no more
        pair, n, best = sent.value
        pair, n, best = np.append(pair, -1), np.append(n, 0), np.append(best, False)
        for batch in _link_blocks(batches):
            links, ids = batch.column("links"), batch.column("row").to_numpy()
            found = links.flatten().to_numpy()
            of = np.repeat(np.arange(len(ids)), links.value_lengths().to_numpy(zero_copy_only=False))
            at = np.searchsorted(pair[:-1], found)
            at[pair[at] != found] = len(pair) - 1
            totals = [np.bincount(of, x[at], len(ids)).astype(np.int64) for x in (best, n)]
            rare = at == len(pair) - 1
            rest, times = np.unique(np.stack([of[rare], found[rare]]), axis=1, return_counts=True)
            none = np.zeros(len(times), np.int64)
            yield pa.record_batch([pa.array(np.concatenate([ids, ids[rest[0]]])),
                                   pa.array(np.append(np.zeros(len(ids), np.int64), rest[1]), mask=np.arange(len(ids) + len(times)) < len(ids)),
                                   *(pa.array(np.concatenate(x)) for x in ((totals[0], none), (totals[1], none), (none[:0], np.zeros(len(ids), np.int64), times)))],
                                  ["row", "pair", "n_best", "count_sum", "times"])

    known = materialize(rows.select("row", "links").mapInArrow(run, "row long, pair long, n_best long, count_sum long, times long"), "link-totals")
    rare = known.where("pair is not null").join(pairs, "pair").select(
        "row", (F.col("best").cast("long") * F.col("times")).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    return (known.where("pair is null").select("row", "n_best", "count_sum").union(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def aligned_corpus(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Align every document and rate its links by the counts of their id pairs in all of ``docs``.

    Returns a row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256, a
    digest of the groups. The texts are encoded once; only the links are kept between the steps.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    with small_batches(docs.sparkSession):
        rows = materialize(align(rows, tokenizer, model, "doc_id", "row", digest=True).select(
            "doc_id", "row", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), F.col("groups").alias("groups_sha256"), "links"), "aligned")
        totals = link_totals(rows, materialize(pair_counts(rows), "id-pairs"))
    return rows.drop("links").join(totals, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level tokens of every document with its SentencePiece pieces.

    The folder of tokenizer files defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return aligned_corpus(read_table(spark, data_dir, "documents"), tokenizer, default_model(tokenizer_dir))
