"""Personal data: fixed patterns, and terms that give the protected entities away.

E-mail addresses, IP addresses, card and phone numbers are protected entities. A term beside an entity can
disclose it even after the entity itself is masked. How much a term ``t`` tells about an entity ``c`` is
their pointwise mutual information as a share of all the information in ``c``::

    disclosure = log(p(c, t) / (p(c) p(t))) / -log p(c)        (1: the term occurs with this entity only)

Probabilities come from all different documents: how many have the term, how many have the entity, and in how
many the term stands beside the entity. Copies of a text count as one document. Terms above a first threshold are
generalised to a placeholder, above a second removed.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroclimate.llm.words import ALPHANUMERIC, split_words, summed, text_blocks
from agroclimate.session import materialize
from agroclimate.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "general", "removed"]
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[TERM]", "removed": ""}

CONTEXT_WORDS = 5
MIN_DOCUMENTS = 3
GENERALISE_FROM = 0.9
REMOVE_FROM = 0.99

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

FILTER_BITS = 22
HELD_TERMS = 1 << 18


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from each @ outwards, so that long words without one cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        local = at - free - len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if local else None
        free = found.end() if found else at + 1
        if found:
            yield at - local, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every protected entity, in code points, the end excluded; by kind, then start."""
    out = [(0, a, b) for a, b in _emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text)
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                out.append((2, *m.span()))
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def _code(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _entity_code(text: str, entity: tuple[int, int, int]) -> int:
    kind, a, b = entity
    return _code(f"{kind}:{text[a:b]}")


def find_contexts(text: str, entities: list[tuple[int, int, int]]) -> list[dict]:
    """The terms within ``CONTEXT_WORDS`` words of each entity, outside all entities."""
    if not entities:
        return []
    covered = sorted((a, b) for _, a, b in entities)
    words, i = [], 0
    for m in WORD.finditer(text):
        while i < len(covered) and covered[i][1] <= m.start():
            i += 1
        if i == len(covered) or m.end() <= covered[i][0]:
            words.append(m.span())
    starts = [a for a, _ in words]
    lowered = [text[a:b].encode("utf-8", "surrogatepass").lower() for a, b in words]
    codes = split_words(pa.array(w.decode("utf-8", "replace") for w in lowered), ALPHANUMERIC).codes().view(np.int64).tolist() \
        if words else []
    out = []
    for found in entities:
        at = bisect_left(starts, found[1])
        near = range(max(0, at - CONTEXT_WORDS), min(len(words), at + CONTEXT_WORDS))
        entity = _entity_code(text, found)
        out += [{"entity": entity, "term": codes[j], "start": words[j][0], "end": words[j][1]} for j in near]
    return out


SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
CONTEXT = pa.struct([("entity", pa.int64()), ("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
FOUND = ("doc_id long, key long, copy long, spans array<struct<kind:int,start:long,end:long>>, entities array<long>, "
         "contexts array<struct<entity:long,term:long,start:long,end:long>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches):
        texts = batch.column("text")
        spans, codes, contexts = [[]] * len(texts), [[]] * len(texts), [[]] * len(texts)
        for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False)):
            text = texts[int(i)].as_py()
            entities = find_entities(text)
            spans[i] = [{"kind": k, "start": a, "end": b} for k, a, b in entities]
            codes[i] = sorted({_entity_code(text, entity) for entity in entities})
            contexts[i] = find_contexts(text, entities)
        yield pa.record_batch([batch.column("doc_id"), batch.column("key"), batch.column("copy"), pa.array(spans, pa.list_(SPAN)),
                               pa.array(codes, pa.list_(pa.int64())), pa.array(contexts, pa.list_(CONTEXT))],
                              ["doc_id", "key", "copy", "spans", "entities", "contexts"])


def _marked(codes: DataFrame) -> np.ndarray:
    """Which hash buckets hold one of the codes in the only column of ``codes``; a table of fixed size."""
    bucket = F.pmod(F.col(codes.columns[0]), F.lit(1 << FILTER_BITS)).alias("bucket")
    out = np.zeros(1 << FILTER_BITS, bool)
    out[codes.select(bucket).distinct().toArrow().column(0).to_numpy()] = True
    return out


def _documents_with(docs: DataFrame, terms: DataFrame, repeated: DataFrame) -> DataFrame:
    """(term, documents) for every row of ``terms`` and some more: in how many different documents it occurs.

    Words whose hash bucket holds no wanted term are dropped where they are read; what shares a bucket by
    chance is left for the caller's join. Likewise only texts in a bucket of ``repeated`` ones can have copies
    elsewhere: each sends one row with all its terms, of which one per text counts. Those of all others are added up
    at once.
    """
    sent = docs.sparkSession.sparkContext.broadcast((_marked(terms), _marked(repeated)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (wanted, copied), last = sent.value, (1 << FILTER_BITS) - 1
        lists = lambda values, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        pack = lambda copy, terms, counts, ends: pa.record_batch([copy, lists(terms, ends), lists(counts, ends)], ["copy", "terms", "counts"])
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in text_blocks(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC)
            codes, copy = words.codes().view(np.int64), batch.column("copy").to_numpy()[words.rows()]
            kept = wanted[codes & last]
            once = np.unique(np.stack([copy[kept], codes[kept]], axis=1), axis=0)
            several = copied[once[:, 0] & last]
            copy, term = once[several].T
            copies, starts = np.unique(copy, return_index=True)
            if len(copies):
                yield pack(pa.array(copies), np.ascontiguousarray(term), np.ones(len(term), np.int64), np.append(starts, len(term)))
            term = once[~several, 1]
            held = summed(np.append(held[0], term), np.append(held[1], np.ones(len(term), np.int64)))
            if len(held[0]) > HELD_TERMS:
                yield pack(pa.nulls(1, pa.int64()), *held, [0, len(held[0])])
                held = held[0][:0], held[1][:0]
        yield pack(pa.nulls(1, pa.int64()), *held, [0, len(held[0])])

    counts = materialize(docs.select("text", "copy").mapInArrow(count, "copy long, terms array<long>, counts array<long>"), "term-counts")
    single = counts.where("copy is not null").groupBy("copy").agg(F.first("terms").alias("terms"), F.first("counts").alias("counts"))
    each = F.explode(F.arrays_zip("terms", "counts")).alias("of")
    rows = counts.where("copy is null").select(each).union(single.select(each))
    return rows.groupBy(F.col("of.terms").alias("term")).agg(F.sum("of.counts").alias("documents"))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(entity, term, disclosure) of terms that stand beside an entity in ``MIN_DOCUMENTS`` different documents or more."""
    beside = found.select("copy", F.explode("contexts").alias("c")).select("copy", "c.entity", "c.term")
    pairs = materialize(beside.distinct().groupBy("entity", "term").agg(F.count("*").alias("together"))
                        .where(F.col("together") >= MIN_DOCUMENTS), "term-pairs")
    having = (found.select("copy", F.explode("entities").alias("entity")).distinct().groupBy("entity").agg(F.count("*").alias("having"))
              .join(pairs.select("entity").distinct(), "entity", "left_semi"))
    texts = found.groupBy("copy").agg(F.count("*").alias("n"))
    total = max(2, texts.count())
    share = lambda n: F.least(F.lit(1.0), F.col(n) / F.lit(total))
    information = -F.log(F.least(share("having"), F.lit(1 - 1 / total)))
    documents = _documents_with(docs, pairs.select("term").distinct(), texts.where("n > 1").select("copy"))
    return (pairs.join(documents, "term").join(having, "entity").select(
        "entity", "term", (F.log(share("together") / (share("having") * share("documents"))) / information).alias("disclosure")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, key, spans) for every row of ``docs`` (doc_id, text): entities and the terms that disclose them.

    Spans are (kind, start, end) with kinds numbered as in ``KINDS``, in that order and then by start, in
    code points. ``key`` identifies a row by doc_id and text. Null texts are empty. Repeated rows
    get the same spans.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("key"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("copy"))
    found = materialize(docs.mapInArrow(_scan, FOUND), "personal-data")
    terms = disclosing_terms(docs, found).where(F.col("disclosure") >= GENERALISE_FROM)
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, KINDS.index("removed")).otherwise(KINDS.index("general"))
    beside = found.select("key", F.explode("contexts").alias("c")).select("key", "c.entity", "c.term", "c.start", "c.end")
    more = (beside.join(terms, ["entity", "term"]).groupBy("key", "start", "end").agg(F.max(kind).alias("kind"))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("more")))
    return found.join(more, "key", "left").select(
        "doc_id", "key", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"))


def _masked(text: str, spans: list[dict]) -> str:
    """Put a mask for each span; one that overlaps an earlier span only lengthens it."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            out += [text[at:span["start"]], MASKS[KINDS[span["kind"]]]]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with every entity masked and disclosing terms generalised or removed; other columns unchanged."""
    spans = find_personal_data(docs).where(F.size("spans") > 0).select(F.col("key").alias("_key"), "spans").dropDuplicates(["_key"])

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            texts = [t.as_py() for t in batch.column("text")]
            for i, own in enumerate(batch.column("spans")):
                if own.is_valid:
                    texts[i] = _masked(texts[i], own.as_py())
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.xxhash64("doc_id", "text").alias("_key"))
    rows = rows.join(spans, "_key", "left").select("row", "text", "spans")
    return rows.mapInArrow(mask, rows.select("row", "text").schema).select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.lit(KINDS), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
