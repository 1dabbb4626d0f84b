"""SentencePiece encoding and decoding of text columns.

All pieces of the model form one Aho-Corasick automaton. A single pass over the text yields every piece
that ends at each position, the longest first, as the automaton follows its output links; each one relaxes the best
score there: Viterbi without a lattice. The model is a list of merges, so its scores do not add up: what counts is
whether a piece may follow the last one of the text before it, which is so if merging the two leaves both as they are.
All other steps are impossible. No piece has a word mark inside, so words are solved one by one and each task
remembers those it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from agroclimate.llm.words import forget, text_blocks
from agroclimate.sources.tables import read_table

MARK = "▁"
REMEMBERED_WORDS = 1 << 19
LONGEST_REMEMBERED = 64
ALONE = -1
IMPOSSIBLE = float("-inf")


class Pieces:
    """A model's vocabulary, ready to encode and decode.

    The text gets a leading space, spaces become word marks, and a character that no piece covers is
    written as the pieces of its UTF-8 bytes, or as the unknown piece if the model has none. A word mark
    that stands in the text itself is also written as bytes, so decoding restores every text.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        special = {i for i in ids if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)}
        self.texts = {i: vocabulary.id_to_piece(i) for i in ids if i not in special}
        self.scores = {text: vocabulary.get_score(i) for i, text in self.texts.items()}
        self.automaton = ahocorasick.Automaton()
        for i, text in self.texts.items():
            self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        self.unknown = vocabulary.unk_id()
        self.bytes = {int(vocabulary.id_to_piece(i)[3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        self.written = [b""] * len(ids)
        for i, text in self.texts.items():
            self.written[i] = text.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        line_end = "" if any("\n" in text for text in self.scores) else "\n"
        self.words = re.compile(f"{MARK}*[^{MARK}{line_end}]+|{MARK}+|\n")
        self.known: dict[str, bytes] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Join neighbours, always the pair with the best score, the first of equals, until no pair is a piece."""
        parts, scores = list(text), self.scores
        joined = [scores.get(a + b, IMPOSSIBLE) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > IMPOSSIBLE:
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            for pair in range(max(at - 1, 0), min(at + 1, len(joined))):
                joined[pair] = scores.get(parts[pair] + parts[pair + 1], IMPOSSIBLE)
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces side by side; after a character that no piece covers, any may stand."""
        if (left, right) not in self.neighbours:
            if len(self.neighbours) > REMEMBERED_WORDS:
                self.neighbours.clear()
            pair = [self.texts[i] for i in (left, right) if i != ALONE]
            self.neighbours[left, right] = self.merged("".join(pair)) == pair
        return self.neighbours[left, right]

    def best(self, text: str) -> list[int]:
        """Ids of the one segmentation whose neighbours may all stand side by side."""
        last = [ALONE]  # the last piece of the text up to each position
        for end, (length, i) in self.automaton.iter(text):
            while len(last) <= end + 1:
                last.append(ALONE)
            if last[end + 1] == ALONE and self.may_follow(last[end + 1 - length], i):
                last[end + 1] = i
        last += [ALONE] * (len(text) + 1 - len(last))
        out, at = [], len(text)
        while at:
            if last[at] == ALONE:
                out += reversed(self.spelled(text[at - 1]))
                at -= 1
            else:
                out.append(last[at])
                at -= len(self.texts[last[at]])
        return out[::-1]

    def spelled(self, character: str) -> list[int]:
        """A character as pieces of its bytes."""
        return [self.bytes.get(b, self.unknown) for b in character.encode()] if self.bytes else [self.unknown]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        if MARK in text:
            parts = text.split(MARK)
            spelled = np.array(self.spelled(MARK), np.int32)
            found = [self._encode(MARK + parts[0].replace(" ", MARK))]
            for part in parts[1:]:
                found += [spelled, self._encode(part.replace(" ", MARK))]
            return np.concatenate(found)
        return self._encode(MARK + text.replace(" ", MARK))

    def _encode(self, marked: str) -> np.ndarray:
        words, known = self.words.findall(marked), self.known
        new = set(words).difference(known)
        for word in new:
            known[word] = array("i", self.best(word)).tobytes()
        out = np.frombuffer(b"".join([known[w] for w in words]), np.int32)
        forget(known, new, REMEMBERED_WORDS, LONGEST_REMEMBERED)
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given; control and unknown pieces have no text."""
        written = self.written
        return b"".join([written[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> Pieces:
    return Pieces(model)


def read_model(path: str) -> bytes:
    """The model file, read where the job starts and sent to its tasks."""
    with open(path, "rb") as file:
        return file.read()


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    """One list of ids per text."""
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))


def encode(docs: DataFrame, model: bytes, *carry: str) -> DataFrame:
    """Return the columns named in ``carry`` and ``ids``, the pieces of every row's whole ``text``.

    Null and empty texts have no pieces. Rows are independent, so repeated rows get equal ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in text_blocks(batches):
            ids = [pieces.encode(t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch([*(batch.column(c) for c in carry), id_lists(ids)], [*carry, "ids"])

    return docs.select(*carry, *{"text"}.difference(carry)).mapInArrow(run, docs.select(*carry).schema.add("ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, model: bytes, *carry: str) -> DataFrame:
    """Return the columns named in ``carry`` and ``decoded``, the text of every row's ``ids``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in batches:
            texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column("ids")]
            yield pa.record_batch([*(batch.column(c) for c in carry), pa.array(texts, pa.string())], [*carry, "decoded"])

    return encoded.select(*carry, "ids").mapInArrow(run, encoded.select(*carry).schema.add("decoded", "string"))


def encoded_corpus(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_pieces, ids, restored) of every row; ``restored`` tells whether decoding gives the text back.

    Null and empty texts have no pieces and are restored as empty ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in text_blocks(batches):
            texts = [t.as_py() or "" for t in batch.column("text")]
            ids = [pieces.encode(text) for text in texts]
            restored = [pieces.decode(x) == text for x, text in zip(ids, texts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), id_lists(ids), pa.array(restored)],
                                  ["doc_id", "n_pieces", "ids", "restored"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def default_model(tokenizer_dir: str | None = None) -> bytes:
    """The 32,000-piece model in the folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again and tell whether its text came back."""
    return encoded_corpus(read_table(spark, data_dir, "documents"), default_model(tokenizer_dir))
