"""The user graph against brute force: union-find and a dense power iteration."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from oracle import compare, duckdb_over
from threadlens.functions.parse import OWNER_SQL, sql
from threadlens.operators import graph
from threadlens.operators.clean import clean_answers, clean_questions
from threadlens.plans import jobs
from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS

OWNER = sql(OWNER_SQL, "OwnerUserId")


def _brute_force(folder):
    con = duckdb_over(folder)
    q = con.execute(f"SELECT Id, {OWNER} FROM questions").fetchall()
    a = con.execute(f"SELECT ParentId, {OWNER} FROM answers").fetchall()
    users = sorted({u for _, u in q + a if u is not None})
    idx = {u: i for i, u in enumerate(users)}
    parent = list(range(len(users)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    askers = defaultdict(list)
    for qid, u in q:
        if u is not None:
            askers[qid].append(u)
    weights = defaultdict(int)
    for pid, v in a:
        if v is None or pid is None:
            continue
        for u in askers.get(pid, []):
            ru, rv = find(idx[u]), find(idx[v])
            if ru != rv:
                parent[max(ru, rv)] = min(ru, rv)
            if u != v:
                weights[(u, v)] += 1
    members = defaultdict(list)
    for u in users:
        members[find(idx[u])].append(u)
    components = {u: min(m) for m in members.values() for u in m}

    n = len(users)
    out = defaultdict(float)
    for (u, _), w in weights.items():
        out[u] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n)
        new += 0.85 * sum(rank[idx[u]] for u in users if out[u] == 0) / n
        for (u, v), w in weights.items():
            new[idx[v]] += 0.85 * rank[idx[u]] * w / out[u]
        done = np.abs(new - rank).max() < 1e-15
        rank = new
        if done:
            break
    return components, {u: rank[idx[u]] for u in users}


@pytest.fixture(scope="module")
def expected(odd):
    return _brute_force(odd)


def test_components_match_union_find(spark, odd, expected):
    got = {r.user_id: r.component_id for r in jobs.user_graph_components(spark, odd).collect()}
    assert got == expected[0]


def test_components_match_reference_sql(spark, sf001):
    ok, msg = compare(
        jobs.user_graph_components(spark, sf001), duckdb_over(sf001), graph.USER_GRAPH_COMPONENTS_SQL
    )
    assert ok, msg


def test_rank_matches_fixed_point(spark, odd, expected):
    ranks = expected[1]
    got = {r.user_id: r.rank for r in jobs.expert_rank(spark, odd).collect()}
    assert set(got) == set(ranks)
    assert max(abs(got[u] - ranks[u]) / ranks[u] for u in ranks) < 0.01


def test_small_graph_by_hand(spark):
    # Made-up posts: users 1-2-3 form a chain through answers, 7 answers 5, 9 posts alone.
    qs = [(1, "1", "2008-08-01T00:00:00Z", "NA", 1, "t", ""),
          (2, "3", "2008-08-01T00:00:00Z", "NA", 1, "t", ""),
          (3, "5", "2008-08-01T00:00:00Z", "NA", 1, "t", ""),
          (4, "9", "2008-08-01T00:00:00Z", "NA", 1, "t", "")]
    ans = [(10, "2", "2008-08-01T00:00:00Z", 1, 1, ""),
           (11, "2", "2008-08-01T00:00:00Z", 2, 1, ""),
           (12, "7", "2008-08-01T00:00:00Z", 3, 1, ""),
           (13, "NA", "2008-08-01T00:00:00Z", 4, 1, ""),
           (14, "9", "2008-08-01T00:00:00Z", 4, 1, "")]
    q = clean_questions(spark.createDataFrame(qs, RAW_QUESTIONS))
    a = clean_answers(spark.createDataFrame(ans, RAW_ANSWERS))
    got = {r.user_id: r.component_id for r in graph.user_graph_components(q, a).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 7: 5, 9: 9}
    ranks = {r.user_id: r.rank for r in graph.expert_rank(q, a).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    assert ranks[2] > ranks[1] and ranks[7] > ranks[5]
