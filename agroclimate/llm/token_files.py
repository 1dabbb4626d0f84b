"""Token ids in Arrow files of equal-length sequences.

A file holds record batches with three fixed-size-list columns: ``ids`` (16 bits wide if the vocabulary
allows it) and, a bit each, ``mask`` (false: padding) and ``ends`` (true: last token of a document).
Sequence k of a batch starts at k times the length, so a reader that maps the file gets any sequence without copying or parsing. Documents
follow one another without gaps; only the last sequence of a file is padded. A second Arrow file
beside it names the documents in the same order.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agroclimate.llm.files import as_uri, one_task_each
from agroclimate.llm.words import forget, text_blocks
from agroclimate.session import materialize, run_dir
from agroclimate.sources.tables import read_table

END_ID = 2
LENGTH = 1024
SEQUENCES_PER_BATCH = 256
REMEMBERED_WORDS = 1 << 19
LONGEST_REMEMBERED = 64
WORDS_AT_ONCE = 512

# How byte-level vocabularies write a space.
SPACE = "\u0120"

ODD_SPACE = re.compile(r" (?:\s|$)")
WORD_START = re.compile(r"(?= \S)")


class Encoder:
    """Byte-level BPE that encodes each distinct word of a task once.

    The tokenizer never joins what stands before a space with the visible character after it, so text can
    be cut there; the ids of the pieces are those of the whole text. For the same reason new words are encoded many
    at a time, as one text: a word's ids begin at the only one that starts with its space. Special tokens written
    out in a text get their own ids, as the library does by default.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.uint16 if len(vocabulary) <= 1 << 16 else np.uint32
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}

    @staticmethod
    def cut(text: str) -> list[str]:
        """The pieces of a text: a word stands for itself after a space, any other piece is marked by one more space."""
        if ODD_SPACE.search(text):
            return [" " + piece for piece in WORD_START.split(text)]
        first, *words = text.split(" ")
        return [" " + first, *words] if first else words

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, self.width) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        pieces = [piece for piece in new if " " in piece]
        for piece, ids in zip(pieces, self._ids([piece[1:] for piece in pieces])):
            self.known[piece] = ids.tobytes()
        words = [word for word in new if " " not in word]
        if words:
            ids = np.concatenate(self._ids([" " + " ".join(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]))
            edges = (np.append(np.flatnonzero(self.after_space[ids]), len(ids)) * ids.itemsize).tolist()
            data = ids.tobytes()
            self.known.update((word, data[start:end]) for word, start, end in zip(words, edges, edges[1:]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.cut(text) for text in texts]
        new = list(set().union(*cut).difference(self.known))
        self._learn(new)
        known = self.known
        ids = [np.frombuffer(b"".join([known[word] for word in words]), self.width) for words in cut]
        forget(known, new, REMEMBERED_WORDS, LONGEST_REMEMBERED)
        return ids


@lru_cache(maxsize=1)
def _loaded(tokenizer: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return Encoder(tokenizer)


class SequenceWriter:
    """Packs documents into sequences and writes a batch whenever one is full."""

    def __init__(self, folder: str, name: str, width: type, length: int):
        self.files, path = fs.FileSystem.from_uri(folder)
        self.files.create_dir(path)
        self.length, self.ids, self.ends, self.held, self.tokens = length, [], [], 0, 0
        self.width = width
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(width), length)), *((name, pa.list_(pa.bool_(), length)) for name in ("mask", "ends"))])
        self.sinks = [self.files.open_output_stream(f"{path}/{name}{kind}") for kind in (".arrow", ".documents.arrow")]
        self.names = pa.schema([("doc_id", pa.int64())])
        self.sequences, self.documents = pa.ipc.new_file(self.sinks[0], self.schema), pa.ipc.new_file(self.sinks[1], self.names)

    def add(self, doc_ids: pa.Array, documents: list[np.ndarray], end_id: int) -> None:
        self.documents.write_batch(pa.record_batch([doc_ids], schema=self.names))
        for own in documents:
            self.ids += [own, np.array([end_id], self.width)]
            self.ends += [np.zeros(len(own), bool), np.ones(1, bool)]
            self.held += len(own) + 1
            self.tokens += len(own) + 1
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.held // self.length)

    def _write(self, sequences: int) -> None:
        ids, ends = np.concatenate(self.ids), np.concatenate(self.ends)
        mask = np.arange(len(ids)) < self.held
        for at in range(0, sequences, SEQUENCES_PER_BATCH):
            cut = slice(at * self.length, min(sequences, at + SEQUENCES_PER_BATCH) * self.length)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[cut]), self.length) for x in (ids, mask, ends)]
            self.sequences.write_batch(pa.record_batch(columns, schema=self.schema))
        self.ids, self.ends = [ids[sequences * self.length:]], [ends[sequences * self.length:]]
        self.held = len(self.ids[0])

    def close(self) -> None:
        if self.held:
            padding = -self.held % self.length
            self.ids.append(np.zeros(padding, self.width))
            self.ends.append(np.zeros(padding, bool))
            self._write((self.held + padding) // self.length)
        for x in (self.sequences, self.documents, *self.sinks):
            x.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, length: int = LENGTH) -> DataFrame:
    """Write the ids of all texts in ascending doc_id order and return one row per file.

    ``tokenizer`` is the text of a tokenizer file. Each document's ids end with ``end_id``; a null or empty
    text has that id only. Returns (file, first_doc_id, n_tokens, before): the file's tokens and those of
    all files before it. A task that runs again writes a new file, and only files that are returned count.
    Rows without doc_id come first; rows that repeat one follow each other. No rows, no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name = _loaded(tokenizer), None, uuid.uuid4().hex
        for batch in text_blocks(batches):
            if writer is None:
                writer, first = SequenceWriter(folder, name, encoder.width, length), batch.column("doc_id")[0].as_py()
            writer.add(batch.column("doc_id"), encoder.encode([t.as_py() or "" for t in batch.column("text")]), end_id)
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([name]), pa.array([first], pa.int64()), pa.array([writer.tokens])],
                                  ["file", "first_doc_id", "n_tokens"])

    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(ranged.mapInArrow(write, "file string, first_doc_id long, n_tokens long"), "token-files")
    earlier = Window.orderBy(F.asc_nulls_first("first_doc_id")).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in ``files``, read from the files alone.

    ``start`` counts the tokens of all documents before; the checksum covers the ids as 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                with store.open_input_file(f"{path}/{name}.documents.arrow") as file:
                    doc_ids = pa.ipc.open_file(file).read_all().column("doc_id").combine_chunks()
                with store.open_input_file(f"{path}/{name}.arrow") as file:
                    found = _documents(pa.ipc.open_file(file))
                    sizes, sums = (np.array(x, np.int64) for x in zip(*found))
                start = before + np.cumsum(sizes) - sizes
                yield pa.record_batch([doc_ids, pa.array(start), pa.array(sizes), pa.array(sums)],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (one_task_each(files.select("file", "before"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _documents(file: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[int, int]]:
    """Length and checksum of each document; one that spans batches is summed up piece by piece."""
    size = checksum = 0
    for i in range(file.num_record_batches):
        ids, mask, ends = (column.values.to_numpy(zero_copy_only=False) for column in file.get_batch(i).columns)
        ids, at = ids.astype("<u4"), 0
        for end in (np.flatnonzero(ends) + 1).tolist():
            yield size + end - at, zlib.crc32(ids[at:end], checksum)
            size, checksum, at = 0, 0, end
        rest = ids[at:][mask[at:]]
        size, checksum = size + len(rest), zlib.crc32(rest, checksum)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in a new folder of the shared one and describe them as read back.

    The folder of tokenizer files defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = as_uri(f"{run_dir(spark, 'tokens')}/files")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer), folder)
