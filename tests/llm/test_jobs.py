"""Corpus jobs on a small data folder against plain versions of what they promise. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from agroclimate.llm import (alignment, decontamination, pieces, prefix_trie, quality_classifier, quality_rules, sanitisation,
                             simhash, suffix_tree_lm, token_files, toxicity, trees, url_filter, warc)

SPACE_WORD, ALNUM_WORD = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
VOCABULARY = "the river stone light under green walks over time bridge slow morning paper Zug über 漢字 o'clock".split()


def words(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


PASSAGE = words(99, 30)
TEXTS = [None, "", "  \n", words(1, 70), words(1, 70), words(1, 70) + " end", f"{words(2, 40)} {PASSAGE} {words(3, 9)}", PASSAGE.upper(),
         "Write to jo.doe@example.org or +1 (202) 555-0199.\nHost 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111 now",
         "a <|endoftext|> b  </s>\tc ", "▁ mark \x00 é 😀😀  \n\n x", "same line\nsame line\n\n" + "go on and " * 30, words(4, 4000),
         *(words(s, 60 + s) for s in range(10, 40)), *("BUY NOW!!! $$$ " * (4 + s) for s in range(12))]
ITEMS = [("b2", PASSAGE), ("b1", "over time bridge"), ("b3", None), ("b4", "not in any text at all"), ("b10", PASSAGE + " more")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int("BUY" not in (t or "BUY")), int("BUY" in (t or ""))) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, f"http://a{i}.example.net/de/", h) for i, h in enumerate([None, "", "<p>é</p>", "<p>é</p>", "x" * 9000, "", "<p>é</p>"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows(frame, key="doc_id") -> dict:
    found = frame.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


def remainder(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("job,least", [(toxicity.scored_documents, 0.7), (quality_classifier.scored_documents, 0.5)], ids=["toxicity", "quality"])
def test_scores_and_their_threshold(spark, folder, job, least):
    got = rows(job(spark, folder))
    assert got.keys() == set(range(len(TEXTS)))
    for i, row in got.items():
        assert row.held_out == (remainder(i, 3) == 1) and 0 <= row.score <= 1 and row.predicted == int(row.score >= least)


def test_personal_data_digest(spark, folder):
    text, got = TEXTS[8], rows(sanitisation.personal_data(spark, folder))
    spans = [(kind, text.index(value), len(value)) for kind, value in [
        ("email", "jo.doe@example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0199")]]
    want = ",".join(f"{kind}:{at}:{at + size}" for kind, at, size in spans)
    assert got[8].base_sha256 == hashlib.sha256(want.encode()).hexdigest() and got[8].spans.startswith(want)
    assert [got[8][f"n_{kind}"] for kind, _, _ in spans] == [1] * 4
    assert {got[i].base_sha256 for i in got if i != 8} == {hashlib.sha256(b"").hexdigest()}


def test_archived_pages_revisit_the_last_copy(spark, folder):
    got = rows(warc.archived_pages(spark, folder), "page_id")
    assert [(got[i].record_type, got[i].refers_to, got[i].payload_bytes) for i in range(7)] == [
        ("revisit", 5, 0), ("revisit", 5, 0), ("revisit", 6, 9), ("revisit", 6, 9), ("response", None, 9000), ("response", None, 0), ("response", None, 9)]


def test_base_scores_of_the_language_model(spark, folder):
    tokens = [[*re.findall(SPACE_WORD, lowered(t)), None] for t in TEXTS]
    counts = Counter(w for i, own in enumerate(tokens) if remainder(i, 7) != 2 for w in own)
    total = sum(counts.values())
    for i, row in rows(suffix_tree_lm.scored_documents(spark, folder)).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            remainder(i, 7) == 2, len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_token_files_hold_the_ids_of_the_library(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, got = 0, rows(token_files.tokenized_documents(spark, folder))
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_are_those_of_the_library(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.default_model())
    for i, row in rows(pieces.encoded_documents(spark, folder)).items():
        assert row.restored and row.n_pieces == len(row.ids)
        if "▁" not in (TEXTS[i] or ""):
            assert row.ids == library.encode(TEXTS[i] or "")


def test_benchmark_overlap(spark, folder):
    items = {k: re.findall(ALNUM_WORD, lowered(t)) for k, t in ITEMS}
    for i, row in rows(decontamination.benchmark_overlap(spark, folder)).items():
        own, hit, found = re.findall(ALNUM_WORD, lowered(TEXTS[i])), set(), []
        for item, item_words in items.items():
            windows = {tuple(item_words[a:a + 13]) for a in range(max(1, len(item_words) - 12))} if item_words else set()
            places = [(a, len(w)) for w in windows for a in range(len(own) - len(w) + 1) if tuple(own[a:a + len(w)]) == w]
            hit.update(a + k for a, n in places for k in range(n))
            found += [item] * bool(places)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(own), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(own))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_fingerprints_of_near_duplicates(spark, folder):
    for i, row in rows(simhash.near_duplicate_documents(spark, folder)).items():
        own = re.findall(SPACE_WORD, lowered(TEXTS[i]))
        shingles = [" ".join(own[a:a + 4]) for a in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{want:016x}" and row.component_id <= i


def test_statistics_behind_the_quality_rules(spark, folder):
    for i, row in rows(quality_rules.rated_documents(spark, folder)).items():
        text = TEXTS[i] or ""
        own, lines, covered = re.findall(SPACE_WORD, text), [line for line in text.split("\n") if re.search(SPACE_WORD, line)], set()
        windows = [tuple(own[a:a + 3]) for a in range(len(own) - 2)]
        times = Counter(windows)
        for a, window in enumerate(windows):
            covered.update(range(a, a + 3) if times[window] > 1 else ())
        failed = len(own) < 50 or 100 * len(covered) > 50 * len(own)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)
        assert not (failed and row.kept)


def test_repeated_windows_of_a_very_long_text(spark):
    n = 300_000
    text = " ".join([*(str(i) for i in range(n)), "7", "8", "9"])
    row, = quality_rules.statistics(spark.createDataFrame([(1, text)], "doc_id long, text string"), "doc_id").collect()
    assert (row.n_words, row.n_repeat_words) == (n + 3, 6)


def test_alignment_equals_a_walk_over_both_token_lists(spark, folder):
    a_side = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side, letters = sentencepiece.SentencePieceProcessor(model_proto=pieces.default_model()), alignment.byte_alphabet()
    aligned, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        a = [(k, bytes(letters[c] for c in a_side.id_to_token(k))) for k in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(k, bytes([int(b_side.id_to_piece(k)[3:5], 16)]) if b_side.is_byte(k) else b_side.id_to_piece(k).replace("▁", " ").encode())
             for k in b_side.encode(text or "")]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            aligned[i] = 0, 0, [], []
            continue
        groups, links, at, ends, to = [([], [])], [], [0, 0], [len(a[0][1]), len(b[0][1])], (len(a), len(b))
        groups[0][0].append(str(a[0][0])), groups[0][1].append(str(b[0][0]))
        while True:
            links.append((a[at[0]][0], b[at[1]][0]))
            moved = [side for side in (0, 1) if ends[side] == min(ends)]
            if len(moved) == 2:
                groups.append(([], []))
            for side in moved:
                at[side] += 1
            if at[0] == to[0]:
                break
            for side in moved:
                token = (a, b)[side][at[side]]
                ends[side] += len(token[1])
                groups[-1][side].append(str(token[0]))
        aligned[i] = len(a), len(b), groups[:-1], links
        counts.update(links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert sum(n > 0 for n, *_ in aligned.values()) > 40 and aligned[10][0] == 0
    for i, row in rows(alignment.aligned_documents(spark, folder)).items():
        n_a, n_b, groups, links = aligned[i]
        written = ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups)
        assert tuple(row)[1:] == (n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                                  hashlib.sha256(written.encode()).hexdigest() if n_a else "")


def test_words_that_do_not_fit_are_aligned_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    texts = [words(s, 20) for s in range(6)]
    want = alignment.Aligner(tokenizer, pieces.default_model()).align(texts)
    monkeypatch.setattr(alignment, "REMEMBERED_BYTES", 1)
    small = alignment.Aligner(tokenizer, pieces.default_model())
    assert [small.align([text])[0] for text in texts] == want


def test_rare_pairs_are_joined_with_the_same_result(spark):
    links = spark.createDataFrame([(1, [5, 5, 7]), (2, [5, 9]), (3, [])], "row long, links array<long>")
    pairs = alignment.pair_counts(links)
    for common in (1, 3, 1000):
        got = {r.row: (r.n_best, r.count_sum) for r in alignment.link_totals(links, pairs, common).collect()}
        assert got == {1: (3, 7), 2: (2, 4), 3: (0, 0)}


def test_subtree_sums_of_stars_chains_and_random_trees(spark):
    random = np.random.default_rng(0)
    parents = {0: None} | {i: i - 1 for i in range(1, 40)} | {i: 20 for i in range(40, 80)} | {i: int(random.integers(0, i)) for i in range(80, 160)} | {200: None}
    want = Counter()
    for node in parents:
        at = node
        while at is not None:
            want[at] += node
            at = parents[at]
    nodes = spark.createDataFrame([(i, p, i) for i, p in parents.items()], "id long, parent long, v long")
    assert {r.id: r.v for r in trees.subtree_sums(nodes, ["v"]).collect()} == want
    assert trees.subtree_sums(nodes.limit(0), ["v"]).count() == 0


def plain_trie(turns: list[tuple]) -> list[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(of)] for c, of in own.items()}
    members = defaultdict(list)
    rebuilt = {c: own.get(c - c % 20, [])[:remainder(c, 4)] + own[c][remainder(c, 4):] for c in sorted(own)}
    for c, of in rebuilt.items():
        for depth in range(len(of) + 1):
            members[tuple(of[:depth])].append(c)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, of in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(of) - 1) * len(re.findall(SPACE_WORD, node[-1][1])) if node else 0
    digest = lambda node, of: hashlib.sha256(",".join(str(c) for c in of if len(rebuilt[c]) == len(node)).encode()).hexdigest()
    return [(of[0], len(node), members[node[:-1]][0] if node else None, len(of), children[node], leaves[node], saved[node], digest(node, of))
            for node, of in members.items()]


def test_conversation_trie(spark, tmp_path, monkeypatch):
    random, made = np.random.default_rng(2), []
    for conv in [*range(45), 130]:
        made += [(conv, turn, str(random.choice(["user", "assistant"])), words(int(random.integers(3)), 4)) for turn in range(random.integers(1, 7))]
    made += [(7, None, None, None), (7, 2, "user", "again"), *((60, t, "user", "long") for t in range(90)), *((61, t, "user", "long") for t in range(60))]
    schema = "conv_id long, turn int, role string, text string"
    monkeypatch.setattr(prefix_trie, "PIECE_TURNS", 16)  # long conversations are combined from pieces
    for name, own in (("made", made), ("none", [])):
        spark.createDataFrame(own, schema).write.parquet(str(tmp_path / name / "conversations.parquet"))
        got = prefix_trie.conversation_trie(spark, str(tmp_path / name)).collect()
        assert sorted(map(tuple, got), key=str) == sorted(plain_trie(own), key=str)


def test_url_parts_rules_and_learned_verdicts(spark):
    urls = [("http://Shop.Example.NET/en/a?x=1", "shop.example.net", "/en/a", "example.net/en/", "allow"),
            ("https://example.net/de/#top", "example.net", "/de/", "net/", "block"), ("ftp://a.org/fr/", "a.org", "/fr/", "org/fr/", "allow"),
            ("x://badexample.com/de/", "badexample.com", "/de/", None, None), ("http://net", "net", "", None, None),
            ("http://a.net?q=/", "a.net", "", None, None), ("no url", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None)]
    table = spark.createDataFrame([(i, u[0], "kept", "old") for i, u in enumerate(urls)], "page_id long, url string, html string, verdict string")
    kind = lambda i: ("block", f"http://cheap-pills{i}.biz/buy") if i % 2 else ("allow", f"http://school{i}.edu/class")
    labelled = spark.createDataFrame([kind(i) for i in range(60)], "verdict string, url string")
    got = url_filter.judged(table, labelled)
    assert got.columns == ["page_id", "url", "html", "host", "path", "rule", "score", "verdict"]
    for row in got.collect():
        _, *want, verdict = urls[row.page_id]
        assert [row.host, row.path, row.rule] == want and row.verdict in ([verdict] if verdict else ["allow", "block"])
    unseen = spark.createDataFrame([kind(i) for i in range(100, 160)], "truth string, url string")
    assert url_filter.judged(unseen, labelled).where("truth <> verdict").count() == 0
    assert {r.score for r in url_filter.judged(unseen, labelled.limit(0)).collect()} == {0.5}
