"""Operators against plain versions of their rules, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from agroclimate.llm import (components, decontamination, pieces, quality_classifier, quality_rules, sanitisation, simhash,
                             suffix_tree_lm, token_files, toxicity, warc)
from agroclimate.llm.files import as_uri

WORDS = "the of a river stone light under green walks over time bridge slow morning paper".split()


def text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


# Null, empty, blank, repeated, very long and near-equal texts, all made up.
TEXTS = [None, "", " \n\t", text(1, 60), text(1, 60), text(1, 60) + " end", text(2, 30_000), "one", "One", "Ü ß é " * 30,
         "a b c a b c\nx\nx\n \n", *(text(s, 40 + s) for s in range(10, 40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, spans int")


def found(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_near_duplicates_equal_comparing_all_pairs(docs):
    got = found(simhash.near_duplicates(docs))
    prints = {i: simhash.fingerprint(t) for i, t in enumerate(TEXTS)}
    component = {i: i for i in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", component[i]) for i in prints}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_links_of_clustered_fingerprints_are_complete(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 62, 12)
    prints = sorted({int(c) ^ sum(1 << int(b) for b in rng.choice(62, k)) for c in centres for k in (0, 1, 2, 3, 3, 4)})
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "node long, fingerprint long")
    got = {tuple(sorted(r)) for r in simhash.links(frame).collect()}
    assert got == {(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def plain_windows(value: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower())


@pytest.mark.parametrize("block_chars", [1 << 20, 200])
def test_benchmark_search_equals_sliding_windows(spark, docs, block_chars):
    items = [("a", text(2, 30_000)[400:900]), ("b", "One"), ("c", text(12, 20)), ("c2", text(12, 20)), ("d", None), (None, "stone"),
             ("e", ""), ("f", text(1, 60))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = found(decontamination.judged(decontamination.find_benchmark(docs, benchmark, "doc_id", block_chars=block_chars)))
    for i, value in enumerate(TEXTS):
        words, hit, names = plain_windows(value), set(), set()
        for name, item in items:
            own = plain_windows(item)
            k = min(13, len(own))
            windows = {tuple(own[j:j + k]) for j in range(len(own) - k + 1)} if own and name else set()
            for j in range(len(words) - k + 1 if windows else 0):
                if tuple(words[j:j + k]) in windows:
                    hit |= set(range(j, j + k))
                    names.add(name)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(names)), i
        assert got[i].contaminated == (bool(hit) and 20 * len(hit) >= len(words))


def test_quality_statistics_and_learned_rules(spark, docs):
    got = found(quality_rules.statistics(docs, "doc_id"))
    for i, value in enumerate(TEXTS):
        value = value or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", value), [x for x in value.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), i
    rows = [(i, (text(i, 80) if i % 4 else text(i, 80).upper())) for i in range(120)]
    labels = [(i, int(i % 4 != 0)) for i in range(100)] + [(None, 1), (5000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(frame, labels).collect()}
    passed = {r.doc_id for r in quality_rules.rate_documents(frame, labels).where("not base_failed").collect()}
    assert passed and kept == {i for i in passed if i % 4}


def test_personal_data_and_disclosing_terms(spark):
    # All addresses and numbers are invented for the test.
    odd = "x@y mail a.b+c@d-e.example.org. 300.1.1.1 10.0.0.255.7, 4111 1111 1111 1111 +1 (555) 010-2030, @ @a.b"
    assert [(sanitisation.KINDS[k], odd[a:b]) for k, a, b in sanitisation.find_entities(odd)] == [
        ("email", "a.b+c@d-e.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030")]
    told = [f"{text(s, 6)} zanzibar{s} Quixote ann@mail.example {text(s + 50, 6)}" for s in range(8)]
    rows = [(i, t) for i, t in enumerate([None, "", odd, *told, *(text(s, 50) for s in range(100, 200))])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    clean = found(sanitisation.sanitise(frame))
    assert len(clean) == len(rows) and clean[0].text is None and clean[1].text == ""
    assert "[EMAIL]" in clean[3].text and "Quixote" not in clean[3].text and "zanzibar0" in clean[3].text
    assert all(clean[i].text == t for i, t in rows[11:])


def test_disclosing_terms_are_found_however_often_their_text_repeats(spark):
    # All names and addresses are invented for the test.
    footer = "Kindly contact Quixote at ann@mail.example or call the front desk today"
    copied = [f"{text(s, 9)} Panza bob@mail.example {text(s + 50, 9)}" for s in range(3)]
    twice = ["Dulcinea eve@mail.example", "Dulcinea eve@mail.example "]
    rows = [f"{text(s, 30)} {footer}" for s in range(200, 220)] + copied * 40 + twice * 30 + [text(s, 50) for s in range(300, 500)]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = found(sanitisation.sanitise(frame))
    assert not any("Quixote" in clean[i].text for i in range(20))
    assert not any("Panza" in clean[i].text for i in range(20, 140))
    assert all("Dulcinea" in clean[i].text for i in range(140, 200))


def model() -> bytes:
    return pieces.default_model()


def test_pieces_are_those_of_plain_merging_and_restore_every_text(docs):
    tool, library = pieces.Pieces(model()), sentencepiece.SentencePieceProcessor(model_proto=model())
    random = np.random.default_rng(3)
    for word in ["▁the", "▁bridges", "▁unbelievable", "▁▁▁x", "étoile", *("▁" + "".join(random.choice(list("aeinorst"), 12)) for _ in range(300))]:
        assert [tool.texts[i] for i in tool.best(word)] == tool.merged(word)
        if word.startswith("▁"):
            assert tool.best(word) == library.encode(word[1:].replace("▁", " "))
    got = found(pieces.encoded_corpus(docs, model()))
    assert len(got) == len(TEXTS) and all(r.restored for r in got.values())
    for odd in ["▁ ▁▁", "<s>\x00\x01", "日本 😀  ", "<0x41>"]:
        assert tool.decode(tool.encode(odd)) == odd


def test_token_files_hold_all_ids_in_order(docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    folder = as_uri(str(tmp_path / "files"))
    got = found(token_files.read_token_files(token_files.write_token_files(docs, folder, source, length=64), folder))
    start = 0
    for i, value in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(value or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_archives_come_back_from_one_stream_per_file(spark, tmp_path):
    htmls = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n" * 3, "x" * 3_000_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h.example/{i} \n", h) for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string").repartition(2)
    folder = as_uri(str(tmp_path))
    records = warc.write_archives(pages, folder + "/a")
    got = {r.page_id: r for r in warc.read_pages(warc.normalise(warc.revisits(records), folder + "/a", folder + "/b"), folder + "/b").collect()}
    payloads = [(h or "").encode() for h in htmls]
    for i, payload in enumerate(payloads):
        last = max(j for j, other in enumerate(payloads) if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(got[i])[1:5] == (len(payload), digest, "response" if i == last else "revisit", None if i == last else last)
    with pytest.raises(ValueError):
        list(warc.normalise_stream(io.BytesIO(zlib.compress(b"other", wbits=31)), io.BytesIO(), {}))


def test_language_model_base_scores_and_contexts(docs):
    tree, counts = suffix_tree_lm.learn(docs)
    got = found(suffix_tree_lm.score(docs, tree, counts))
    split = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(TEXTS)}
    c = Counter(w for words in split.values() for w in words)
    n = sum(c.values())
    for i, words in split.items():
        base = sum(np.log10((c[w] + 1) / (n + len(c) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), len(words))
        assert got[i].base_score == pytest.approx(base)
    p = tree.root(tree.common_count)
    gains = {np.uint64(r.key & (1 << 64) - 1): r.gain for r in tree.nodes.collect()}
    kept = [c for c in suffix_tree_lm.mixed(tree.common) if c in gains]
    assert kept
    for context in kept:
        after = suffix_tree_lm.followed(np.full(len(p), context), tree.common)
        assert (p * 10 ** np.array([gains[context] + gains.get(key, 0) for key in after])).sum() == pytest.approx(1, abs=0.02)


def test_language_model_knows_long_contexts_at_any_corpus_size(spark):
    # Only the word three before tells what follows "saw kite".
    phrases = ["ann saw kite rise", "bob saw kite fall"] * 12
    for size in (100, 2000):
        rows = list(enumerate([*phrases, *(text(s, 100) for s in range(size)), "ann saw kite rise", "ann saw kite fall"]))
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        tree, counts = suffix_tree_lm.learn(frame.where(frame.doc_id < len(rows) - 2))
        got = found(suffix_tree_lm.score(frame, tree, counts))
        right, wrong = got[len(rows) - 2], got[len(rows) - 1]
        assert right.base_score == pytest.approx(wrong.base_score)
        assert right.score > wrong.score + 1


def test_language_model_scores_do_not_depend_on_the_number_of_parts(docs, monkeypatch):
    tree, counts = suffix_tree_lm.learn(docs)
    # With an empty table of common words, every word is looked up in its part.
    tree.common, tree.common_count = tree.common[:0], tree.common_count[:0]
    want = found(suffix_tree_lm.score(docs, tree, counts))
    monkeypatch.setattr(suffix_tree_lm, "PART_TOKENS", max(1, tree.n // 28))
    got = found(suffix_tree_lm.score(docs, tree, counts))
    assert all(row.n_known == row.n_tokens for row in got.values())
    for i, row in want.items():
        assert (got[i].base_score, got[i].score) == pytest.approx((row.base_score, row.score))


def test_longer_phrases_are_counted_from_the_repeated_parts_alone(spark):
    # Six copies of one passage made up for the test, each with words of its own around it and one after "river".
    passage = "the old bridge over the slow river"
    texts = [f"{' '.join(f'w{i}x{k}' for k in range(200))} {passage} {'ends' if i else 'bends'} y{i}" for i in range(6)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(2)
    known = suffix_tree_lm._count_words(frame).where("n >= 5").selectExpr("key")
    source = frame
    for length in range(1, 5):
        counts = suffix_tree_lm._count_phrases(source, length, known, 3)
        split = [[*t.split(), None] for t in texts]
        want = Counter(tuple(w[i:i + length + 1]) for w in split for i in range(len(w) - length))
        contexts = Counter(p[:-1] for p in want.elements())
        assert sorted((r.n, r.total) for r in counts.collect()) == sorted((n, contexts[p[:-1]]) for p, n in want.items() if n >= 5)
        known = counts.selectExpr("explode(array(key, context)) AS key").distinct()
        if length == 2:
            source = suffix_tree_lm._runs(frame, counts, 3)
            kept = sum(len(suffix_tree_lm._restored(r.tokens, np.uint64)) for r in source.collect())
            assert kept <= 6 * 10


def test_classifiers_find_what_labels_mark(spark):
    # Texts with the made-up word "grumblex" stand for toxic ones, those full of symbols for bad ones.
    rows = [(i, text(i, 60) + (" grumblex" if i % 3 == 0 else ""), text(i, 60) if i % 4 else "### $$$ %% || " * 20) for i in range(400)]
    rows += [(1000, None, None), (1001, "", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, other string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 4 != 0)) for i in range(250)] + [(9999, 1, 1)],
                                   "doc_id long, toxic int, quality int")
    got = found(toxicity.score(frame, toxicity.train(frame, labels), "doc_id"))
    assert len(got) == 402 and all((got[i].score >= 0.7) == (i % 3 == 0) for i in range(250, 400))
    table = quality_classifier.measured(frame.select("doc_id", frame.other.alias("text")))
    got = found(quality_classifier.score(table, quality_classifier.train(table, labels.where("quality = 1"))))
    assert len(got) == 402 and all((got[i].score >= 0.5) == (i % 4 != 0) for i in range(250, 400))


def test_class_prior_comes_from_all_texts(spark):
    # One text in four is full of symbols; trusted are some of the others.
    frame = spark.createDataFrame([(i, text(i, 60) if i % 4 else "### $$$ %% || " * 20) for i in range(400)], "doc_id long, text string")
    table = quality_classifier.measured(frame)
    shapes = np.array([row["shape"] for row in table.collect()])
    trusted = quality_classifier.shapes(pa.array([text(i, 60) for i in range(1, 250) if i % 4]))
    split = quality_classifier.Scorer(shapes.mean(axis=0), shapes.std(axis=0) + 1e-3)
    assert abs(quality_classifier.estimate_prior(table, trusted, split) - 0.75) < 0.1


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    tree, counts = suffix_tree_lm.learn(none)
    shapes = quality_classifier.measured(none)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    folder = as_uri(str(tmp_path))
    results = [
        simhash.near_duplicates(none), quality_rules.rate_documents(none, labels), sanitisation.sanitise(none),
        decontamination.find_benchmark(none, docs.selectExpr("doc_id AS item_id", "text").limit(0), "doc_id"),
        pieces.encoded_corpus(none, model()), toxicity.score(none, toxicity.train(none, labels), "doc_id"),
        quality_classifier.score(shapes, quality_classifier.train(shapes, labels)), suffix_tree_lm.score(none, tree, counts),
        token_files.read_token_files(token_files.write_token_files(none, folder, source), folder)]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_keys_that_no_table_has_add_nothing():
    keys = np.array([3 << 60, 5], np.uint64)
    dealt = lambda key, told, row: suffix_tree_lm._dealt(key, told, row, 1)
    batches = [dealt(keys[:1], np.array([0.5]), suffix_tree_lm.WORDS), dealt(keys[1:], np.array([4], np.uint32), 7),
               dealt(keys, np.array([2, 4], np.uint32), 7)]
    none, one = suffix_tree_lm._look_up(iter(batches))
    assert none.schema == one.schema and none.num_rows == 0
    assert [(r["row"], r["n_known"], r["base"], r["gain"]) for r in one.to_pylist()] == [(9, 1, 0.5, 0.0)]
