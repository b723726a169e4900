"""Tokenizing, languages, toxicity, passages, fingerprints and licenses, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from threadlens.llm import (
    byte_bpe,
    language_id,
    license_scan,
    license_texts,
    phrase_fingerprint,
    repeated_passages,
    toxicity,
)

# "words" clashes with names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, id string, words int"
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "é", "日本語", "x" * 30_000, "word " * 9_000, "a\x1fb\x85c d", "🙂🙂"]


def table(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, None, None, "x", 1) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_those_of_tiktoken(spark, vocabulary):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("abehtn rsé\n'.12") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(vocabulary))}
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = table(spark, texts)
    encoded = byte_bpe.encode_documents(docs, vocabulary)
    assert {r["id"]: r["tokens"] for r in encoded.collect()} == {
        i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)
    }
    decoded = byte_bpe.decode_documents(encoded, vocabulary)
    assert {r["id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}
    for r in byte_bpe.round_trip(docs, vocabulary).collect():
        text = texts[r["id"]] or ""
        ids = plain.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def _sentences(rng, syllables, n):
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 3)))
    return [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(n)]


def test_languages_are_told_apart_on_unseen_texts(spark):
    # Made-up languages for the test.
    rng = random.Random(2)
    made = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "en", "ung", "ö"]}
    rows = [(i * 2 + k, t, lang) for k, (lang, s) in enumerate(made.items()) for i, t in enumerate(_sentences(rng, s, 150))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    net = language_id.learn_languages(docs.where("doc_id < 200"), passes=60, batch=32, steps=32)
    found = language_id.identify_languages(docs.where("doc_id >= 200"), net).collect()
    truth = {i: lang for i, _, lang in rows}
    assert sum(r["lang"] == truth[r["id"]] for r in found) >= 0.97 * len(found) > 0
    assert all(0 <= r["score"] <= 1 for r in found)

    odd = {r["id"]: r for r in language_id.identify_languages(table(spark, ODD_TEXTS), net).collect()}
    assert len(odd) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert (odd[i]["lang"] == "und") == (not any(c.isalpha() for c in text or ""))
    kept = language_id.keep_identified(table(spark, ODD_TEXTS), net)
    assert kept.columns == SCHEMA.replace(" bigint", "").replace(" string", "").replace(" int", "").split(", ")
    assert {r["doc_id"] for r in kept.collect()} == {i for i in odd if odd[i]["lang"] != "und"}


def test_backpropagation_gives_the_slope_of_the_loss():
    import numpy as np

    rng = np.random.default_rng(0)
    net = language_id.train([b"abc", b"xyz"], ["a", "b"], hidden=4, passes=1, batch=2, steps=5)
    for g in net.directions:
        g.tables, g.weights, g.out = (x.astype(np.float64) for x in (g.tables, g.weights, g.out))
    text, label = rng.integers(97, 100, size=(6, 3)).astype(np.uint8), np.array([0, 1, 1])

    def loss():
        scores = language_id.position_probabilities(net, [text[:, i] for i in range(3)])
        return -np.log(scores[:, np.arange(3), label]).mean()

    for p, d in zip(net.parameters()[:6], language_id._gradients(net, text, label)):
        at = np.unravel_index(np.abs(d).argmax(), d.shape)
        p[at] += 1e-2
        up = loss()
        p[at] -= 2e-2
        down = loss()
        p[at] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(d[at], rel=0.05)


def test_no_labels_leave_languages_undetermined(spark):
    docs = table(spark, ["some text", None])
    assert language_id.learn_languages(docs) is None
    assert {r["lang"] for r in language_id.identify_languages(docs, None).collect()} == {"und"}


def test_nearest_examples_are_exact(monkeypatch):
    rng = random.Random(3)
    vectors = []
    for _ in range(700):
        raw = {rng.randrange(40): rng.choice([1.0, 2.0]) for _ in range(rng.randint(1, 6))}
        norm = sum(x * x for x in raw.values()) ** 0.5
        vectors.append({w: x / norm for w, x in raw.items()})
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    words, weights = (np.array([x for v in vectors for x in part(v)]) for part in (dict.keys, dict.values))
    index = toxicity.BlockMaxIndex(np.array([len(v) for v in vectors]), words, weights, 40)
    for query in vectors[:60]:
        cosines = [(sum(x * v.get(w, 0.0) for w, x in query.items()), i) for i, v in enumerate(vectors)]
        best = sorted(((c, i) for c, i in cosines if c > 0), reverse=True)[:15]
        found = index.search(np.array(list(query)), np.array(list(query.values())), 15)
        assert [round(c, 9) for c, _ in found] == [round(c, 9) for c, _ in best]
    assert index.search(np.zeros(0, int), np.zeros(0), 15) == []


def test_nearest_examples_of_many_texts_at_once():
    rng = np.random.default_rng(5)
    dense = rng.random((90, 30)) * (rng.random((90, 30)) < 0.1)
    dense[:, 0] += 0.1
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    owners, words = np.nonzero(dense)
    index = toxicity.BlockMaxIndex(np.bincount(owners), words, dense[owners, words], 30)
    queries = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    cosines = dense @ dense.T
    np.fill_diagonal(cosines, -1)
    for expected, found in zip(cosines, index.search_all(queries, 5, range(90)), strict=True):
        assert [c for c, _ in found] == pytest.approx(np.sort(expected)[:-6:-1])


def test_driver_never_indexes_the_examples(spark, monkeypatch):
    # Texts made up for the test.
    docs = spark.createDataFrame([(i, f"word{i % 7} {'flarn' * (i % 2)} word{i % 5}") for i in range(60)], "doc_id bigint, text string")
    monkeypatch.setattr(toxicity, "BlockMaxIndex", None)
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert all((r["score"] >= 0.5) == r["id"] % 2 for r in toxicity.score_toxicity(docs, model).collect())


def test_toxicity_on_unseen_texts(spark):
    # Insults made up for the test.
    rng = random.Random(4)
    plain = _sentences(rng, ["la", "no", "ti", "re", "su"], 400)
    rows = []
    for i, text in enumerate(plain):
        toxic = int(i % 4 == 0)
        words = text.split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Grumbok", "flarn!", "zwilk"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = docs.where("doc_id < 300").select("doc_id", "toxic").union(spark.createDataFrame([(5, None), (None, 1)], "doc_id bigint, toxic int"))
    model = toxicity.learn_toxicity(docs, labels)
    for r in toxicity.score_toxicity(docs, model).collect():
        assert (r["score"] >= 0.5) == bool(rows[r["id"]][2])
        assert r["evidence"] and all(rows[int(e)][2] == rows[r["id"]][2] for e in r["evidence"])
    odd = toxicity.score_toxicity(table(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] < 0.5 for r in odd)
    without = toxicity.learn_toxicity(docs, labels.where("false"))
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, without).collect())


def _passages_removed(rows, window=13):
    """The plain version: every window against the windows of smaller ids."""
    first = {}
    words = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in words:
        for a in range(len(w) - window + 1) if i is not None else ():
            key = tuple(w[a : a + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for a in range(len(w) - window + 1) if i is not None else ():
            if first[tuple(w[a : a + window])] < i:
                gone.update(range(a, a + window))
        out.append((i, len(w), len(gone), b" ".join(x for n, x in enumerate(w) if n not in gone).decode()))
    return sorted(out, key=str)


def test_repeated_passages_against_every_window(spark):
    rng = random.Random(5)
    pool = [rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(400)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            a = rng.randrange(380)
            parts += pool[a : a + rng.randint(3, 40)]
            parts += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 6))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += texts[:10] + ODD_TEXTS + ["x " * 50, "x " * 13, "x " * 12]
    ids = list(range(len(texts)))
    ids[7], ids[9], ids[30] = 8, None, 31  # repeated and missing ids
    order = list(zip(ids, texts))
    rng.shuffle(order)
    docs = table(spark, [t for _, t in order], [i for i, _ in order]).repartition(5)
    found = repeated_passages.remove_repeated_passages(docs)
    assert sorted([(r["id"], r["n_words"], r["n_removed"], r["kept"]) for r in found.collect()], key=str) == _passages_removed(order)


def test_a_common_phrase_among_other_words_is_spread(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_STRETCHES", 20)
    rng = random.Random(7)
    some = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    # The phrase with the smallest hash names the shard of all windows around it.
    phrase = min((some(5) for _ in range(3_000)), key=lambda p: int(repeated_passages.Words([p.encode()], 5).shard[0]) % (1 << 64))
    texts = [f"{some(12)} {phrase} {some(12)}" for _ in range(150)]
    texts += [f"{some(3)} {t[20:]} {some(3)}" for t in texts[:40]]
    docs = table(spark, texts).repartition(3)
    stretches = repeated_passages.shared_stretches(repeated_passages._rows(docs, "doc_id", "text"))
    assert stretches.groupBy("shard").agg(F.countDistinct("words").alias("n")).agg(F.max("n")).first()[0] <= 20
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted([(r["id"], r["n_words"], r["n_removed"], r["kept"]) for r in found], key=str) == _passages_removed(list(enumerate(texts)))
    assert sum(r["n_removed"] > 0 for r in found) == 40


def test_fingerprints_follow_the_share_of_common_text(spark):
    rng = random.Random(6)
    texts = _sentences(rng, ["la", "no", "ti", "re", "su", "mo", "ek"], 60)
    texts = [" ".join(texts[i : i + 6]) for i in range(0, 60, 6)] + ODD_TEXTS
    alone = [phrase_fingerprint.fingerprints([t or ""])[0] for t in texts]
    assert alone == phrase_fingerprint.fingerprints([t or "" for t in texts])
    long = texts[0]
    moved = phrase_fingerprint.fingerprints(["Z" + long, long[: len(long) // 2] + texts[1], texts[2]])
    near = [phrase_fingerprint.likeness(alone[0], m) for m in moved]
    assert near[0] > 0.8 and 0.15 < near[1] < 0.6 and near[2] < 0.1

    found = {r["id"]: r for r in phrase_fingerprint.edited_likeness(table(spark, texts).repartition(4)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["fingerprint"] == alone[i]
        assert found[i]["edited_fingerprint"] == phrase_fingerprint.fingerprints([edited])[0]


def test_single_and_repeated_ids_have_a_next_document(spark):
    one = phrase_fingerprint.edited_likeness(table(spark, ["abcdefgh"])).collect()
    assert [r["edited_sha256"] for r in one] == [hashlib.sha256(b"abcdefab").hexdigest()]
    docs = table(spark, ["b" * 8, "a" * 8, "c" * 8, "d" * 8], [1, 1, 2, None])
    found = {r["edited_sha256"] for r in phrase_fingerprint.edited_likeness(docs).collect()}
    assert found == {hashlib.sha256(t.encode()).hexdigest() for t in ("d" * 6 + "aa", "a" * 6 + "bb", "b" * 6 + "cc", "c" * 6 + "dd")}


def test_license_notices_by_wording(spark):
    texts = [
        "Some words.\nReleased under the MIT License.\nMore.",
        "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.",
        "this work is LICENSED under the gnu general public license version 2",
        "This work is licensed under the GNU General Public License, version 7.",
        "A driving licence is needed here.",
        "lorem " * 500 + "Licensed under the Apache License, Version 2.0. " + "ipsum " * 500,
        *ODD_TEXTS,
    ]
    found = {}
    for r in license_scan.scan_licenses(table(spark, texts)).collect():
        found.setdefault(r["id"], set()).add((r["license"], texts[r["id"]][r["start"] : r["end"]]))
    assert {i: {name for name, _ in x} for i, x in found.items()} == {
        0: {"MIT"}, 1: {"GPL-3.0", "CC-BY-NC-4.0"}, 2: {"GPL-2.0"}, 5: {"Apache-2.0"}
    }
    assert ("MIT", "Released under the MIT License") in found[0]


def _licenses(text):
    return [n[2] for n in sorted(license_scan.LicenseScanner().scan(text))]


def test_license_texts_and_headers_across_lines():
    for name, text in license_texts.TEXTS:
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(text, 60))
        assert _licenses("lorem ipsum " * 200 + f"\n{wrapped}\n" + "dolor sit " * 200) == [name]
    numbered = dict(license_texts.TEXTS)["BSD-2-Clause"].replace("Redistributions", "\n1. Redistributions")
    assert _licenses(numbered) == ["BSD-2-Clause"]
    assert _licenses("Released under\nthe MIT\nLicense.") == ["MIT"]


def test_short_notices_may_differ_in_words_that_name_no_license():
    # Notices made up for the test.
    assert _licenses("Licensed under the MIT License") == ["MIT"]
    assert _licenses("This code is licensed under the terms of the Apache License v2.0") == ["Apache-2.0"]
    for other in ("Licensed under the MIT Press License", "Licensed under the Elm License", "Unlike the MIT License, it has"):
        assert _licenses(other) == []


def test_a_notice_beside_an_unknown_version_is_found():
    # A version made up for the test.
    text = "This work is licensed under the GNU Lesser General Public License, version 9.1. Released under the MIT License."
    found = list(license_scan.LicenseScanner().scan(text))
    assert [(n[2], text[n[0] : n[1]]) for n in found] == [("MIT", "Released under the MIT License")]


def test_empty_tables(spark, vocabulary):
    docs = table(spark, [None]).where("false")
    for result in (
        byte_bpe.round_trip(docs, vocabulary),
        language_id.identify_languages(docs, language_id.learn_languages(docs)),
        toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic")))),
        repeated_passages.remove_repeated_passages(docs),
        phrase_fingerprint.edited_likeness(docs),
        license_scan.scan_licenses(docs),
    ):
        assert result.count() == 0


def test_two_vocabularies_in_turn(spark, vocabulary):
    """Workers keep a codec from task to task; it must be the one for the vocabulary asked for."""
    other = vocabulary.replace("multi_", "")
    texts = ["Straße nach Köln", "the letters and numbers 123", "niño señor", "x" * 2_000] * 4
    docs = table(spark, texts)
    for path in (vocabulary, other) * 3:
        ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
        plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        found = {r["id"]: r["tokens"] for r in byte_bpe.encode_documents(docs, path).collect()}
        assert found == {i: plain.encode_ordinary(t) for i, t in enumerate(texts)}


def test_memory_of_pre_tokens_is_bounded(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 50_000)
    codec = byte_bpe.Codec(byte_bpe.read_ranks(vocabulary))
    for i in range(40):
        text = " ".join(f"w{i}x{j}" for j in range(100)) + " " + "z" * 5_000
        assert codec.decode(codec.encode([text])[0]) == text.encode()
        assert codec.held < 150_000 and max(map(len, codec.known)) <= byte_bpe.LONGEST_REMEMBERED


def test_tags_short_names_and_titles():
    for text, name in {
        "SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": "GPL-2.0",
        "Licensed under MIT.": "MIT",
        "license: Apache-2.0": "Apache-2.0",
        "You may use it under the terms of the GNU GPL v3": "GPL-3.0",
        "MIT License\n\nCopyright (c) someone": "MIT",
        "  Apache License\n  Version 2.0\n": "Apache-2.0",
    }.items():
        assert _licenses(text) == [name], text
    for text in ("We compared the MIT License with others.", "license: unknown", "Studied under MIT professors", "GPL v7", "license: GPL-4.0"):
        assert _licenses(text) == [], text
