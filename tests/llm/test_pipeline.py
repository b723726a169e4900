"""The stages of the corpus pipeline and the columns that the queries add, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from threadlens.llm import queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {"en": ["the", "ing", "and", "wh"], "fr": ["eau", "é", "que", "oi"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(2)
    texts = [(prose(rng, lang, 60), lang) for _ in range(60) for lang in ("en", "fr")]
    texts += [(texts[0][0], "en")] * 3 + [(texts[2][0].replace(" ", "  "), "en")]  # copies, and one with other white space
    texts += [(None, "en"), ("", None), ("123 456", "en"), (prose(rng, "en", 3_000), None)]
    rows = [(i, t, lang, None if i % 9 == 0 else f"s{i % 3}", 1) for i, (t, lang) in enumerate(texts)]
    return [*rows, rows[5]]


def test_each_stage_does_its_part(spark, documents, tmp_path):
    docs, ids = spark.createDataFrame(documents, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        path = str(tmp_path / name)
        result.write.parquet(path)
        if name != "tokens":
            assert result.columns == docs.columns
        docs = spark.read.parquet(path)
        ids.append(sorted(r["doc_id"] for r in docs.collect()))
    told, distinct, apart, mixed, encoded = ids
    # Without letters there is no language. Of the copies the last one stays; id 5 stands in two equal rows.
    assert told == sorted([*range(124), 127, 5])
    assert set(distinct) == set(told) - {0, 120, 121}
    assert set(apart) == set(distinct) - {123}
    assert set(mixed) == set(apart) and encoded == mixed


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_columns_of_the_queries(spark, documents, tmp_path):
    spark.createDataFrame(documents[:-1], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r[0]: r[1] or "" for r in documents}
    for r in queries.document_languages(spark, str(tmp_path)).collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (r["doc_id"] in (124, 125, 126))
    copies = {r["doc_id"]: r for r in queries.exact_copies(spark, str(tmp_path)).collect()}
    assert {i for i, r in copies.items() if not r["kept"]} == {0, 120, 121, 124}
    assert all(r["text_sha256"] == hashlib.sha256(texts[i].encode()).hexdigest() for i, r in copies.items())
    near = {r["doc_id"]: r for r in queries.near_copies(spark, str(tmp_path)).collect()}
    assert near[124]["fingerprint"] == "0" * 16 and near[123]["component_id"] == 2
    assert all(len(r["fingerprint"]) == 16 for r in near.values())
    kept = {r["doc_id"]: r for r in queries.passages_removed(spark, str(tmp_path)).collect()}
    assert kept[120]["n_removed"] == 60 and kept[120]["kept_sha256"] == hashlib.sha256(b"").hexdigest()
