"""Each corpus operation against a plain version, an exact round trip or held-out rows, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from cellflow.llm import decontaminate, hidden_markov, langid, line_dedup, near_dup, neighbours, pieces, quality, secret_scan, warc
from cellflow.llm.batches import fold, written
from cellflow.llm.queries import piece_model_path

ODD = [None, "", " ", "\n\n", "a", "ß é 語 😀", "x" * 30_000]


def test_language_is_found_on_held_out_texts(documents, prose):
    letters = {"xx": "abcdefgh", "yy": "efghijkl", "zz": "åäöabcst"}
    names = [*letters] * 40
    texts = [prose(30, k, alphabet=letters[name]) for k, name in enumerate(names)]
    docs = documents(texts + ODD + ["123 ..."], names + [None] * 8)
    held_out = fold(F.col("doc_id"), 4) == 2
    found = langid.predict(docs, langid.fit(docs.where(~held_out))).join(docs.withColumn("held_out", held_out), "doc_id").collect()
    assert len(found) == docs.count() and all(0 <= row.score <= 1 for row in found)
    tested = [row.lang_pred == row.lang for row in found if row.held_out and row.lang]
    assert len(tested) > 10 and np.mean(tested) > 0.95
    assert all(row.lang_pred == "und" for row in found if not any(map(str.isalpha, row.text or "")))
    unlearned = langid.predict(docs, langid.fit(docs.where("lang = 'none'"))).select("lang_pred", "score").distinct().collect()
    assert [tuple(row) for row in unlearned] == [("und", 0.0)]


def test_quality_rejects_junk_and_keeps_prose(spark, documents, prose):
    good = [prose(60, k, 3) for k in range(80)]
    junk = [" ".join(word + "$$$" for word in prose(60, 900 + k).split()) for k in range(20)] + ["spam " * 80] * 10
    docs = documents(good + junk + ODD)
    judged = spark.createDataFrame([(k, int(k < 80), 0) for k in range(0, 110, 2)], "doc_id long, quality int, toxic int")
    for labels in (judged, judged.limit(0), None):
        model = quality.fit(docs, labels)
        kept = {row.doc_id: row.keep for row in quality.score(docs, model).collect()}
        assert all(kept[k] for k in range(80)) and not any(kept[k] for k in range(80, 110)) and not any(kept[k] for k in range(110, 114))
        assert quality.only_fit(docs, model).count() == sum(kept.values())


def test_repeated_phrases_after_a_normal_start_are_seen(prose):
    start, phrases = prose(1000, 1, 50), " ".join([prose(30, 2)] * 200)
    found = [quality.measures(text, frozenset())[0]["sameness"] for text in (start, f"{start}\n{phrases}", prose(5500, 3, 300))]
    assert found[0] <= quality.LIMITS["sameness"][0] and found[1] >= quality.LIMITS["sameness"][1] and found[2] <= quality.LIMITS["sameness"][0]


def test_vote_patterns_reveal_a_careless_voter():
    draw = random.Random(5)
    patterns = Counter()
    for _ in range(5000):
        unfit = draw.random() < 0.3
        patterns[tuple(int(unfit if draw.random() < right else not unfit) for right in (0.95, 0.9, 0.6)) + (quality.NO_VOTE,)] += 1
    chance, _ = quality.estimate(patterns, trust=0)
    assert chance[:3, 1, quality.UNFIT] == pytest.approx([0.95, 0.9, 0.6], abs=0.06)


def test_likelihoods_match_a_plain_recursion(documents, prose):
    docs = documents([prose(40 + k, k % 7, alphabet="abcd") for k in range(60)] + [prose(700, 3)] + ODD)
    counts = written(hidden_markov.count_words(docs.where("doc_id % 5 <> 1")), "test-counts")
    words = hidden_markov.know_words(counts)
    model = hidden_markov.train(docs.where("doc_id % 5 <> 1"), words, states=3)
    assert model.emits.sum(axis=0) == pytest.approx(1) and model.moves.sum(axis=1) == pytest.approx(1)
    c = Counter(word for row in docs.where("doc_id % 5 <> 1").collect() for word in hidden_markov.tokens_of(row.text or ""))
    total, distinct = sum(c.values()), len(c)
    found = {row.doc_id: row for row in hidden_markov.score(docs, counts, words, model).collect()}
    for row in docs.collect():
        tokens, got = hidden_markov.tokens_of(row.text or ""), found[row.doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(tokens), sum(c[word] > 0 for word in tokens), total)
        assert got.base_score == pytest.approx(sum(math.log10((c[word] + 0.5) / (total + 0.5 * (distinct + 1))) for word in tokens))
        symbols = hidden_markov._numbers(words, [tokens])[1]
        state, score = model.start, 0.0
        for k, (word, symbol) in enumerate(zip(tokens, symbols, strict=True)):
            state = (state @ model.moves if k else state) * model.emits[symbol]
            score += math.log10(state.sum())
            state = state / state.sum()
            if symbol >= words.own:
                score += math.log10((c[word] + 0.5) / words.masses[symbol])
        assert got.score == pytest.approx(score)


def test_repeated_passages_stay_once(documents, prose):
    passage, short = prose(60, 1, 4), prose(8, 2)
    own = [prose(50, 100 + k, 5) for k in range(8)]
    texts = [f"{short}\n{text}\n{passage}\n{prose(20, 500 + k)}" if k % 2 else f"{text}\n{short}" for k, text in enumerate(own)]
    docs = documents(texts + [texts[0]] + ODD)
    found = {row.doc_id: row.text for row in line_dedup.remove_repeats(docs).collect()}
    assert [k for k in range(8) if passage in found[k]] == [1]
    assert all(own[k] in found[k] and short in found[k] for k in range(8))
    assert found[8] == "" and [found[9 + k] for k in range(len(ODD))] == ODD


def test_passages_of_short_lines_are_found_wherever_they_stand(documents, prose):
    texts, own = [], []
    for seed in range(100):
        passage = prose(54, seed, 6).replace("\n", "\n\n" if seed % 2 else "\n")
        for k in range(2):
            around = prose(30, 1000 + 4 * seed + k, 5), prose(30, 1002 + 4 * seed + k, 5)
            texts.append(f"{around[0]}\n{passage}\n{around[1]}")
            own.append("\n".join(around))
    found = {row.doc_id: row.text for row in line_dedup.remove_repeats(documents(texts)).collect()}
    assert [k for k in range(200) if found[k] != (own if k % 2 else texts)[k]] == []


def test_removed_lines_match_a_plain_search(documents, prose):
    draw, pool = random.Random(4), [prose(n, 50 + k) for k, n in enumerate([4, 8, 8, 12, 12, 15, 25, 45])]
    texts = ["\n".join(draw.choices(pool, k=draw.randint(1, 12))) for _ in range(120)]
    texts += ["\n".join(pool[k] for k in (1, 2, 3)), "\n".join(pool[1:6]), "x\n" + "\n".join(pool[1:6])]  # the first place of some lines holds only them
    single = [prose(12, 900 + k) for k in range(5)]
    texts += [f"{prose(30, 950 + k)}\n{line}\n{prose(30, 970 + k)}" for k, line in enumerate(single)] + ["\n".join(single)]
    found = {row.doc_id: row.text for row in line_dedup.remove_repeats(documents(texts)).collect()}
    runs = lambda lines: [(s, e) for s in range(len(lines)) for e in range(s + 1, len(lines) + 1) if sum(len(x.split()) for x in lines[s:e]) >= line_dedup.MIN_WORDS]
    seen = set()
    for k, text in enumerate(texts):
        lines = text.split("\n")
        own, gone = runs(lines), set()
        for s, e in own:
            passage = tuple(lines[s:e])
            if passage in seen or any(tuple(lines[a:b]) == passage for a, b in own if b <= s):
                gone.update(range(s, e))
        seen.update(tuple(lines[s:e]) for s, e in own)
        assert found[k] == "\n".join(line for at, line in enumerate(lines) if at not in gone), k
    assert found[len(texts) - 1] == texts[-1]


def test_secrets_match_plain_patterns():
    draw = random.Random(2)  # the credentials below are made up for this test
    bits = ["password", "Api_Key", "TOKEN", "secret", ": ", "=", "'", "AKIA", "ABCDEFGHIJKLMNOP1234", "deadbeef" * 3, "0123456789abcdef", " ", "é", "x1", "ſecret"]
    for _ in range(500):
        text = "".join(draw.choices(bits, k=12))
        plain = [(kind, *match.span()) for kind in secret_scan.KINDS[:3] for match in secret_scan.PATTERNS[kind].finditer(text)
                 if len(match[1]) >= secret_scan.LEAST[kind]]
        assert [span for span in secret_scan.find_secrets(text) if span[0] != "checked"] == sorted(plain, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # made up
    token = f"ghp_{body}{secret_scan.checksum62(body)}"
    assert ("checked", 2, 42) in secret_scan.find_secrets(f"é {token}")
    assert not [span for span in secret_scan.find_secrets(f"é {token[:-1]}!") if span[0] == "checked"]


def test_near_duplicates_match_all_pairs(documents, prose):
    base = [prose(80, k).split() for k in range(6)]
    texts = []
    for k, words in enumerate(base):
        for copy in range(6):
            changed = [*words]
            for at in range(copy):
                changed[(at * 13 + k) % 80] = f"new{k}{copy}{at}"
            texts.append(" ".join(changed))
    docs = documents(texts + texts[:3] + [prose(3, 77)] * 2 + ODD)
    rows = docs.collect()
    sets = [near_dup.shingles([decontaminate.words_of(row.text or "")])[1:] for row in rows]
    root = [*range(len(rows))]
    for a in range(len(rows)):
        for b in range(a):
            if near_dup.similarity(sets[a], sets[b]) >= near_dup.SIMILARITY or not len(sets[a][0]) and not len(sets[b][0]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert {row.doc_id: row.class_id for row in near_dup.find(docs).collect()} == dict(enumerate(root))
    kept = near_dup.one_of_each(docs.union(docs.limit(2)))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns


def test_edited_copies_without_their_original_match_all_pairs(documents, prose):
    draw, words, texts = random.Random(6), prose(100, 5).split(), []
    for copy in range(300):
        changed = [*words]
        for at in draw.sample(range(100), 2):
            changed[at] = f"new{copy}at{at}"
        texts.append(" ".join(changed))
    sets = [near_dup.shingles([decontaminate.words_of(text)])[1:] for text in texts]
    root = [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and near_dup.similarity(sets[a], sets[b]) >= near_dup.SIMILARITY:
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert {row.doc_id: row.class_id for row in near_dup.find(documents(texts)).collect()} == dict(enumerate(root))


def test_registers_estimate_the_similarity(prose):
    a, b = prose(400, 1).split(), prose(400, 1).split()
    b[:60] = prose(60, 2).split()
    words = [[word.encode() for word in text] for text in (a, b)]
    owner, hashes, weights = near_dup.shingles(words)
    exact = near_dup.similarity((hashes[owner == 0], weights[owner == 0]), (hashes[owner == 1], weights[owner == 1]))
    plain = [{tuple(text[k:k + 5]) for k in range(396)} for text in words]
    assert exact == pytest.approx(len(plain[0] & plain[1]) / len(plain[0] | plain[1]), abs=1e-9)
    kept = near_dup.signatures(2, owner, hashes, weights)
    assert (kept[0] == kept[1]).mean() == pytest.approx(exact, abs=0.15)


def test_pieces_match_the_library(documents):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    draw = random.Random(4)
    texts = ["".join(draw.choices("ab \néthe▁in.<>", k=draw.randint(0, 90))) for _ in range(400)] + ["  a", " " * 37, "<s>", "\x00\t𝔘", *ODD]
    docs = documents(texts)
    for row in pieces.encode(docs, piece_model_path()).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == library.decode(ids)


def test_nearest_vectors_have_high_recall_and_ordered_ties(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    data = (centres[np.arange(1500) % 12] + draw.normal(size=(1500, 16)) * 0.5).astype(np.float32)
    data[100:160] = data[100]
    data /= np.sqrt((data ** 2).sum(axis=1, keepdims=True))
    rows = [(k, x.tolist()) for k, x in enumerate(data)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (2080, [None] * 16), (2100, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 10).collect()
    exact = data.astype(float) @ data.astype(float).T
    hits = 0
    for k in range(0, 1500, 20):
        own = sorted((row for row in found if row.query_id == k), key=lambda row: row.rank)
        assert [row.rank for row in own] == [*range(1, 11)] and all(row.score == pytest.approx(exact[k, row.vec_id]) for row in own)
        best = [j for j in np.lexsort((np.arange(1500), -exact[k].round(9))) if j != k][:10]
        hits += len({*best} & {row.vec_id for row in own})
    assert hits / 750 >= 0.9 and {row.query_id for row in found} == {*range(0, 1500, 20)}
    assert [row.vec_id for row in sorted((r for r in found if r.query_id == 140), key=lambda row: row.rank)] == [*range(100, 110)]
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_benchmark_words_match_a_plain_search(spark, documents, prose, monkeypatch):
    items = [(1, prose(30, 1)), (10, prose(12, 2)), (2, "b c"), (3, "..."), (4, None), (5, "d"), (1, prose(30, 1))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = [f"{prose(20, 5)}, {items[0][1].upper()}! {items[1][1][:30]} B-c.", items[1][1], *(prose(200, k, alphabet="bcd") for k in range(9)), *ODD]
    docs = documents(texts)
    for limit, at_once in ((decontaminate.MAX_BROADCAST_BYTES, 1), (60, 16), (60, 2)):  # in one block, in several, and freed in between
        monkeypatch.setattr(decontaminate, "MAX_BROADCAST_BYTES", limit)
        monkeypatch.setattr(decontaminate, "BLOCKS_AT_ONCE", at_once)
        found = {row.doc_id: row for row in decontaminate.scan(docs, benchmark).collect()}
        for k, text in enumerate(texts):
            words, hit, seen = cut(text), set(), set()
            for item, passage in items:
                own = cut(passage)
                size = min(10, len(own))
                for start in range(len(own) - size + 1 if size else 0):
                    for at in range(len(words) - size + 1):
                        if words[at:at + size] == own[start:start + size]:
                            hit.update(range(at, at + size))
                            seen.add(str(item))
            assert found[k].n_words == len(words) and found[k]["items"] == sorted(seen)
            assert {at for span in found[k].hits for at in range(span.start, span.end)} == hit
    monkeypatch.setattr(decontaminate, "BLOCKS_AT_ONCE", 1)
    own = docs.withColumn("Hits", F.lit("mine")).withColumn("items_", F.col("doc_id"))
    cleaned = decontaminate.remove(own, benchmark.where("item_id in (1, 10)"))
    assert cleaned.columns == own.columns and cleaned.where("Hits = 'mine' and items_ = doc_id").count() == len(texts)
    left = {row.doc_id: row.text for row in cleaned.collect()}
    assert items[0][1].upper() not in left[0] and left[0].startswith(prose(20, 5)) and left[1] == "" and left[11] is None


def test_pages_survive_packing(spark, tmp_path, monkeypatch):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 50_000, "<p>é</p>"]
    pages = spark.createDataFrame([(k + 5, None if k == 2 else f"http://a.example/{k}", text) for k, text in enumerate(html)], "page_id long, url string, html string")
    found = {row.page_id: row for row in warc.read(spark, warc.write(pages.repartition(2), f"{tmp_path}/a")).collect()}
    for k, text in enumerate(html):
        payload, row = (text or "").encode(), found[k + 5]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        first = min(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert (row.record_type, row.refers_to) == (("response", None) if first == k else ("revisit", first + 5))
        assert row.payload == (payload if first == k else None)
    assert {row.record_type for row in warc.read(spark, warc.write(pages, f"{tmp_path}/b", least_bytes=100_000)).collect()} == {"response"}
    assert warc.read(spark, warc.write(pages.limit(0), f"{tmp_path}/c")).count() == 0


def test_directory_with_64_bit_records(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for name in ("a", "b"):
            archive.writestr(name, name * 40)
        archive.comment = b"PK comment"
    file = pa.BufferReader(packed.getvalue())
    for name, member in warc.directory(file).items():
        assert file.read_at(member.size, warc.data_start(file, member)) == name.encode() * 40
    with pytest.raises(ValueError, match="no end record"):
        warc.directory(pa.BufferReader(b"not a ZIP file"))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, documents, prose, tmp_path):
    clean = [prose(90, 300 + k, 3) for k in range(40)]
    leaked = prose(30, 1)
    docs = documents([*clean, clean[0], clean[1] + " end", f"{prose(60, 7)}\n{leaked}", "### $$$ " * 40, *ODD]).withColumn("hits", F.lit("extra"))
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for start in (docs, docs.limit(0)):
        now = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            now = written(stage(spark, now, str(tmp_path)), "test-stage")
            assert {"doc_id", "text", "lang", "source", "n_chars"} <= {*now.columns}, name
        coded = {row.doc_id: row.decoded for row in corpus_pipeline.STAGES[-1][1](spark, now, str(tmp_path)).collect()}
        if start is docs:
            assert all(coded[k] == text for k, text in enumerate(clean)) and 43 not in coded and leaked not in coded[42]
        else:
            assert not coded
    assert os.path.basename(piece_model_path()).endswith(".model")
