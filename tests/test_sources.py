"""Delimited files, JSON documents and bucketed catalog tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadlens.operators.clean import clean_answers, clean_questions
from threadlens.operators.threads import good_questions
from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS
from threadlens.plans import jobs
from threadlens.sources import catalog, documents
from threadlens.sources.delimited import export_delimited, import_delimited, read_delimited
from threadlens.sources.documents import export_documents, read_documents

# Made-up rows with every awkward text this format has to carry.
ODD_ROWS = [
    (1, "26", "2008-08-01T12:00:00Z", "NA", 5, "Comma, \"quoted\" title", 'a "b" c,\r\nd\re\nf'),
    (2, None, "NA", None, None, "", "NA"),
    (3, "", "2008-08-01", "NA", -2, "  padded\t", ""),
    (4, " 26", None, "NA", 0, None, None),
    (5, "naïve", "2008-08-01T12:00:00Z", "NA", 1, "Ｐｙｔｈｏｎ 😀 ​", "\n\nlead and trail\n"),
    (5, "naïve", "2008-08-01T12:00:00Z", "NA", 1, "Ｐｙｔｈｏｎ 😀 ​", "\n\nlead and trail\n"),
    (6, "7", "2008-08-01T12:00:00Z", "NA", 3, '"', "\\ and \\\" and \u0001"),
]


def _multiset(df):
    return Counter(map(tuple, df.collect()))


def test_every_text_is_quoted_and_no_null(spark, tmp_path):
    rows = [(1, "8", None, "NA", None, 'say "hi"', ""), (2, " ", "a,b", "x\ny", -3, None, "é")]
    export_delimited(spark.createDataFrame(rows, RAW_QUESTIONS).coalesce(1), str(tmp_path / "csv"))
    (file,) = (tmp_path / "csv").glob("part-*")
    assert file.read_text(encoding="utf-8") == (
        "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n"
        '1,"8",,"NA",,"say ""hi""",""\n'
        '2," ","a,b","x\ny",-3,,"é"\n'
    )


def test_delimited_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, RAW_QUESTIONS).repartition(3)
    export_delimited(df, str(tmp_path / "csv"))
    table = import_delimited(spark, str(tmp_path / "csv"), RAW_QUESTIONS, str(tmp_path / "table"))
    assert _multiset(table) == Counter(ODD_ROWS)


def _quoted(value):
    if value is None:
        return ""
    if isinstance(value, int):
        return str(value)
    return '"' + value.replace('"', '""') + '"'


def test_reads_fully_quoted_files(spark, tmp_path):
    # Every text field quoted, nulls empty and unquoted, as a bulk export writes them.
    lines = [",".join(f.name for f in RAW_QUESTIONS.fields)]
    lines += [",".join(_quoted(v) for v in row) for row in ODD_ROWS]
    path = tmp_path / "questions.csv"
    path.write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    got = read_delimited(spark, str(path), RAW_QUESTIONS)
    assert _multiset(got) == Counter(ODD_ROWS)


def test_documents_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, RAW_QUESTIONS)
    export_documents(df, str(tmp_path / "docs"))
    for part in (tmp_path / "docs").glob("part-*"):
        for line in part.read_text(encoding="utf-8").splitlines():
            doc = json.loads(line)
            assert None not in doc.values()
    got = read_documents(spark, str(tmp_path / "docs"), RAW_QUESTIONS)
    assert _multiset(got) == Counter(ODD_ROWS)


def test_documents_with_missing_keys(spark, tmp_path):
    path = tmp_path / "docs.jsonl"
    path.write_text('{"Id": 1, "Body": "x"}\n{"Id": 2, "OwnerUserId": "NA", "Extra": 1}\n')
    rows = sorted(read_documents(spark, str(path), RAW_QUESTIONS).collect())
    assert rows[0].Body == "x" and rows[0].Title is None
    assert rows[1].OwnerUserId == "NA" and rows[1].Body is None


@pytest.fixture
def saved(spark, tmp_path):
    qs = [(i, "1", "2008-08-01T00:00:00Z", "NA", 1, "t", "") for i in (1, 2, 3, 3)]
    ans = [(100 + i, "2", "2008-08-01T00:00:00Z", 1 + i % 3, 1, "") for i in range(20)]
    q = clean_questions(spark.createDataFrame(qs, RAW_QUESTIONS))
    a = clean_answers(spark.createDataFrame(ans, RAW_ANSWERS))
    db = "test_threads"
    counts = catalog.save_bucketed_threads(spark, q, a, db, 4, str(tmp_path / "db"))
    return db, q, a, counts


def test_bucketed_tables_round_trip(spark, saved):
    db, q, a, counts = saved
    assert {r.table_name: r.rows for r in counts.collect()} == {"questions": 4, "answers": 20}
    sq, sa = catalog.read_bucketed_threads(spark, db)
    assert _multiset(sq) == _multiset(q)
    assert _multiset(sa) == _multiset(a)


def test_resave_replaces(spark, saved, tmp_path):
    db, q, a, _ = saved
    again = catalog.save_bucketed_threads(spark, q, a, db, 4, str(tmp_path / "db"))
    assert {r.table_name: r.rows for r in again.collect()} == {"questions": 4, "answers": 20}


def test_bucketed_good_questions_need_no_hash_shuffle(spark, saved, capsys):
    db, q, a, _ = saved
    sq, sa = catalog.read_bucketed_threads(spark, db)
    result = good_questions(sq, sa)
    assert [tuple(r) for r in result.collect()] == [(1, 7), (2, 7), (3, 12)]
    result.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan


def test_collection_reader_takes_any_source(spark, tmp_path):
    from threadlens.sources.tables import read_collection

    df = spark.createDataFrame(ODD_ROWS, RAW_QUESTIONS)
    export_documents(df, str(tmp_path / "collection"))
    got = read_collection(spark, "json", RAW_QUESTIONS, {"path": str(tmp_path / "collection")})
    assert got.schema == RAW_QUESTIONS
    assert _multiset(got) == Counter(ODD_ROWS)


def test_update_replaces_posts_by_id(spark, saved, tmp_path):
    db, q, a, _ = saved
    batch_q = q.where("id = 3").withColumn("title", F.lit("new")).unionByName(q.where("id = 1").withColumn("id", F.lit(9).cast("bigint")))
    batch_a = a.where("id = 100").withColumn("parent_id", F.lit(9).cast("bigint"))
    for _ in range(2):  # the second time changes nothing
        new_q, new_a = catalog.update_saved_threads(spark, batch_q, batch_a, db, str(tmp_path / "db"))
        assert sorted((r.id, r.title) for r in new_q.collect()) == [(1, "t"), (2, "t"), (3, "new"), (3, "new"), (9, "t")]
        assert new_a.count() == 20 and [r.id for r in new_a.where("parent_id = 9").collect()] == [100]
    assert [catalog.bucket_count(spark, t) for t in catalog.current_tables(spark, db)] == [4, 4]


def test_update_stopped_midway_leaves_the_old_tables(spark, saved, tmp_path, monkeypatch):
    db, q, a, _ = saved
    save, done = catalog.save_bucketed, []

    def stops(df, name, *rest):
        if done:
            raise RuntimeError("stopped")
        done.append(name)
        save(df, name, *rest)

    monkeypatch.setattr(catalog, "save_bucketed", stops)
    with pytest.raises(RuntimeError):
        catalog.update_saved_threads(spark, q.limit(1), a.limit(1), db, str(tmp_path / "db"))
    assert done
    sq, sa = catalog.read_bucketed_threads(spark, db)
    assert _multiset(sq) == _multiset(q) and _multiset(sa) == _multiset(a)


def test_saved_tables_are_used_again(spark, sf001, monkeypatch):
    first = jobs.good_questions_bucketed(spark, sf001, "reused_threads", 3).collect()
    monkeypatch.setattr(catalog, "save_bucketed", None)  # a second save would fail
    assert jobs.good_questions_bucketed(spark, sf001, "reused_threads", 3).collect() == first


def test_damaged_documents_are_set_aside(spark, tmp_path):
    """The documents are made up; three of them are damaged on purpose."""
    lines = ['{"Id": 1, "Score": 2}', '{"Id": 2, "Sco', '{"Id": 3, "Score": "many"}', "", "not json", '{"Id": 4}']
    (tmp_path / "docs.jsonl").write_text("\n".join(lines))
    aside = str(tmp_path / "aside")
    sound = documents.read_sound_documents(spark, str(tmp_path / "docs.jsonl"), RAW_QUESTIONS, aside)
    assert sorted(r.Id for r in sound.select("Id").collect()) == [1, 4]
    assert sorted(r.value for r in documents.read_damaged(spark, aside).collect()) == sorted(lines[1:3] + lines[4:5])
