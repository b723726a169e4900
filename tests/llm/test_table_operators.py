"""Copies, near copies, URL verdicts, components and source mixes, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F
import xxhash

from threadlens.llm import exact_dedup, mixing, simhash, url_filter
from threadlens.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, digest string, id int, content double"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1, 0.5) for r in rows], SCHEMA)


def test_exact_copies(spark):
    rng = random.Random(1)
    texts = ["a", "b", "A", "", None, "x" * 50_000, "é", "é", " a"]
    rows = [(i, rng.choice(texts), f"s{i % 3}") for i in range(300)] + [(900, "only", None)]
    docs = table(spark, rows).repartition(7)
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    found = exact_dedup.mark_copies(docs).collect()
    assert len(found) == len(rows)
    texts_of = {i: t or "" for i, t, _ in rows}
    for r in found:
        same = groups[texts_of[r["id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["id"] == max(same))
        assert r["digest"] == hashlib.sha256(texts_of[r["id"]].encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[:3] for r in kept.collect()) == sorted(r for r in rows if r[0] == max(groups[r[1] or ""]))


def test_repeated_rows_leave_one(spark):
    docs = table(spark, [(1, "t", "s")] * 3 + [(None, "u", "s")] * 2)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in exact_dedup.drop_copies(docs).collect()) == [(0, "u"), (1, "t")]


def _plain_simhash(text, n=3):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    if not words:
        return 0
    runs = [words[i : i + n] for i in range(len(words) - n + 1)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(40):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(1, 120))]
        for _ in range(rng.randint(1, 6)):
            changed = list(words)
            changed[rng.randrange(len(words))] = rng.choice(["Q", "zz"])
            rows.append((len(rows), " ".join(changed), "s"))
    rows += [(len(rows) + i, t, None) for i, t in enumerate([None, "", "\x1f", "ÀB c", "Àb C", "w " * 5_000])]
    prints = {i: _plain_simhash(t) for i, t, _ in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = _components(list(prints), linked)
    assert len(set(groups.values())) < len(rows)
    docs = table(spark, rows).repartition(5)
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r["id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    assert {r["id"]: r["component_id"] for r in found} == groups
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())


def test_fingerprints_at_most_two_bits_apart_are_linked(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for bits in (1, 2, 3):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.linked_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {(r["a"], r["b"]) for r in pairs.collect()} == near


def test_postings_do_not_pass_through_one_machine(spark, capsys):
    # A fingerprint has 28 postings, which Spark's estimate of their size leaves out.
    simhash.linked_pairs(spark.range(9).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(4)
    if shape == "path":
        order = rng.sample(range(60), 60)
        edges = list(zip(order, order[1:]))
    elif shape == "star":
        edges = [(30, i) for i in range(60)]
    else:
        edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]
    frame = spark.createDataFrame([*edges, (5, 5), (None, 1)], "a int, b int")
    nodes = {x for a, b in edges if a != b for x in (a, b)}
    expected = _components(nodes, [e for e in edges if e[0] != e[1]])
    assert {r["node"]: r["component_id"] for r in connected_components(frame).collect()} == expected


def test_url_rules_and_aliases(spark):
    # Addresses and pages made up for the test.
    link = '<html><LINK rel="canonical" type="x" href="{}"><p>'
    refresh = '<meta content="0; URL=\'{}\'" http-equiv=refresh>'
    pages = [
        (1, "http://a.Example.COM/en/x?q=1", None),
        (2, "http://www.example.com/en/x", ""),
        (3, "http://other.org/p#top", link.format("http://b.example.com/en/y")),
        (4, "http://third.org/q", refresh.format("http://other.org/p")),
        (5, "http://x.net/fr/1", link.format("http://lonely.org/")),
        (6, "http://lonely.org/", link.format("http://www.example.com/en/z")),
        (7, "http://alone.org", link.format("relative/path")),
        (8, None, link.format("http://b.example.com/en/y")),
        (9, "no scheme", None),
        (10, "https://net/es/", None),
        (11, "http://notexample.com", None),
        (12, "http://", None),
    ]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id int, url string, html string, host string")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(frame).collect()}
    assert found == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("other.org", "/p", None, "block"),
        4: ("third.org", "/q", None, "block"),
        5: ("x.net", "/fr/1", "net/fr/", "block"),
        6: ("lonely.org", "/", None, "allow"),
        7: ("alone.org", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("net", "/es/", "net/es/", "block"),
        11: ("notexample.com", "", None, "allow"),
        12: ("", "", None, "allow"),
    }


def test_relative_targets_are_resolved(spark):
    # Addresses made up for the test.
    page = "http://shop.net/a/b/c?q=1#top"
    targets = ["/es/", "//Other.org/x", "d", "./d", "../d?u=/../x", "../../../d", "..", "?r=2", "#end", "/in?to=http://z.org/", "ftp://h/e/../f", "/a//b/."]
    frame = spark.createDataFrame([(t, page) for t in targets], "target string, page string")
    found = frame.select("target", url_filter.resolved(frame["target"], frame["page"])).collect()
    assert dict(map(tuple, found)) == {t: urljoin(page, t) for t in targets[:-2]} | {
        "ftp://h/e/../f": "ftp://h/f", "/a//b/.": "http://shop.net/a//b/"
    }


def test_relative_redirects_carry_decisions(spark):
    # Addresses and pages made up for the test.
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "http://shop.net/", refresh.format("/es/")),
        (2, "http://a.org/x", '<base href="//shop.net/fr/"><link rel=canonical href="y">'),
        (3, "http://b.org/x", refresh.format("y")),
        (4, "http://c.org", None),
    ]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string")
    logged = spark.createDataFrame([("http://c.org", "//d.net/es/1")], "a string, b string")
    found = {r["id"]: r["verdict"] for r in url_filter.judge_urls(frame, redirects=logged).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "block"}


def _corpus(spark):
    rng = random.Random(5)
    rows = []
    for source, n in (("big", 400), ("mid", 90), ("small", 30), (None, 20)):
        rows += [(len(rows) + i, "w " * rng.randint(1, 60), source) for i in range(n)]
    return rows + [(9_000, None, "empty"), (9_001, "", "empty")], rng


def test_default_mix_shows_all_and_meets_the_repetition_limit(spark):
    rows, _ = _corpus(spark)
    words = Counter()
    for _, t, s in rows:
        words[s] += len((t or "").split())
    docs = table(spark, rows)
    shown = mixing.mix_sources(docs, max_repeats=2.0).collect()
    size = {i: len((t or "").split()) for i, t, _ in rows}
    assert {r["doc_id"] for r in shown} == set(size)
    drawn = Counter()
    for r in shown:
        drawn[r["source"]] += size[r["doc_id"]]
    exponent = 1 - math.log(2) / math.log(words["big"] / words[None])
    for s in ("big", "mid", "small", None):
        repeats = (words["big"] / words[s]) ** (1 - exponent)
        assert repeats * words[s] - 60 <= drawn[s] <= repeats * words[s] + 1e-3 * words[s]
    per_pass = Counter((r["doc_id"], r["mix_pass"]) for r in shown)
    assert max(per_pass.values()) == 1


def test_budget_and_entropy(spark):
    rows, _ = _corpus(spark)
    size = {i: len(t or "") for i, t, _ in rows}
    docs = table(spark, rows)
    drawn = Counter()
    for r in mixing.mix_sources(docs, budget=4_000, max_repeats=None, target_entropy=0.9).collect():
        drawn[r["source"]] += size[r["doc_id"]]
    total = sum(drawn.values())
    assert 4_000 - 4 * 120 <= total <= 4_000
    entropy = -sum(n / total * math.log(n / total) for n in drawn.values() if n) / math.log(4)
    assert entropy == pytest.approx(0.9, abs=0.03)


def test_empty_tables(spark):
    docs = table(spark, [(1, "x", "s")]).where("false")
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    for result in (
        exact_dedup.mark_copies(docs),
        exact_dedup.drop_copies(docs),
        simhash.near_duplicate_groups(docs),
        mixing.mix_sources(docs),
        url_filter.judge_urls(pages),
    ):
        assert result.count() == 0


def test_hosts_in_other_letter_case_carry_decisions(spark):
    # Addresses and pages made up for the test.
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.org/p", link.format("http://Other.org/p")),
        (2, "http://other.ORG/p", link.format("HTTP://B.Net/es/1")),
        (3, "http://c.org/p", link.format("http://D.org")),
        (4, "http://d.org/", link.format("http://e.net/fr/")),
    ]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string")
    assert {r["id"]: r["verdict"] for r in url_filter.judge_urls(frame).collect()} == dict.fromkeys((1, 2, 3, 4), "block")


def test_mix_by_token_counts_and_clashing_columns(spark):
    rows = [(i, "x" * 10, "a" if i < 50 else "b", 9, "kept" if i else None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, mix_pass int, place string")
    docs = docs.withColumn("tokens", F.when(F.col("source") == "a", 1).otherwise(5))
    shown = mixing.mix_sources(docs, max_repeats=3.0, tokens_column="tokens")
    assert sorted(shown.columns) == sorted({*docs.columns, "mix_block", "mix_place"})
    # Both sources have 50 tokens, so both are shown once; by bytes the small one would be shown more.
    assert shown.count() == 60 and mixing.mix_sources(docs, max_repeats=3.0).count() > 60
