"""The user graph: who answers whose questions.

Vertices are the known owners of any post. An edge joins the owner of a
question to the owner of each answer to it. Edges are formed from per-key
counts (question id and owner on one side, parent id and owner on the
other), never from the raw pairs.

Both algorithms iterate. Each round's result is checkpointed to the shared
checkpoint folder (``DataFrame.checkpoint``), which cuts the lineage so a
lost executor recomputes one round, not the whole history of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.parse import OWNER_SQL, sql
from threadlens.session import ensure_checkpoint_dir

DAMPING = 0.85


def user_vertices(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``user_id``: every known owner of a question or answer, once."""
    return (
        questions.select(F.col("owner_user_id").alias("user_id"))
        .unionByName(answers.select(F.col("owner_user_id").alias("user_id")))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )


def answer_weights(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``src, dst, w``: (question row, answer row) pairs from asker ``src`` to answerer ``dst``.

    Only known owners count, self-answers included (callers drop them where
    needed).
    """
    asked = (
        questions.where(F.col("owner_user_id").isNotNull())
        .groupBy(F.col("id").alias("qid"), F.col("owner_user_id").alias("src"))
        .agg(F.count(F.lit(1)).alias("qn"))
    )
    answered = (
        answers.where(F.col("owner_user_id").isNotNull() & F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("pid"), F.col("owner_user_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("an"))
    )
    pairs = answered.join(asked, F.col("pid") == F.col("qid"))
    return pairs.groupBy("src", "dst").agg(F.sum(F.col("qn") * F.col("an")).alias("w"))


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs without loops or repeats."""
    return (
        edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _min_neighbour(adj: DataFrame) -> DataFrame:
    return adj.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    adj = _both_ways(edges)
    m = _min_neighbour(adj)
    joined = adj.join(m, F.col("u") == F.col("node"))
    out = joined.where(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.least("m", "u").alias("b")
    )
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = _min_neighbour(adj)
    joined = adj.join(m, F.col("u") == F.col("node"))
    to_min = joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
    self_to_min = m.select(F.col("node").alias("a"), F.col("m").alias("b"))
    return _canonical(to_min.unionByName(self_to_min))


def connected_components(
    vertices: DataFrame, edges: DataFrame, max_rounds: int = 100
) -> DataFrame:
    """``user_id, component_id`` (the smallest id of the component).

    Alternates the large-star and small-star steps (Kiveris et al., 2014)
    until a round changes no edge; the edges then form one star per
    component around its smallest vertex. The number of rounds grows with
    the logarithm of the component size, not with its diameter.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current).checkpoint()).checkpoint()
        before = current.withColumn("__old", F.lit(True))
        after = nxt.withColumn("__new", F.lit(True))
        changed = (
            before.join(after, ["a", "b"], "full_outer")
            .where(F.col("__old").isNull() | F.col("__new").isNull())
            .limit(1)
            .count()
        )
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = current.groupBy(F.col("a").alias("user_id")).agg(F.min("b").alias("root"))
    return vertices.join(roots, "user_id", "left").select(
        "user_id", F.least(F.coalesce("root", "user_id"), F.col("user_id")).alias("component_id")
    )


def user_graph_components(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Communities of users linked by answering each other's questions."""
    w = answer_weights(questions, answers)
    edges = w.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return connected_components(user_vertices(questions, answers), edges)


def expert_rank(
    questions: DataFrame,
    answers: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-4,
    max_rounds: int = 200,
) -> DataFrame:
    """``user_id, rank``: a random-walk score from askers to the users who answer them.

    A walker at a user follows one of their questions' answers, chosen in
    proportion to the number of (question, answer) pairs, or jumps to a
    uniform random user with probability ``1 - damping``; users who never
    got an answer from someone else jump uniformly. Iterates until no rank
    changes by more than ``tolerance`` relative; the remaining error to the
    fixed point is then below ``tolerance * damping / (1 - damping)``.
    """
    spark = questions.sparkSession
    ensure_checkpoint_dir(spark)
    w = answer_weights(questions, answers).where(F.col("src") != F.col("dst"))
    out_total = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        w.join(out_total, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    vertices = (
        user_vertices(questions, answers)
        .join(out_total.select(F.col("src").alias("user_id"), F.lit(True).alias("has_out")), "user_id", "left")
        .select("user_id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .checkpoint()
    )
    n = vertices.count()
    if n == 0:
        return vertices.select("user_id", F.lit(0.0).alias("rank"))
    ranks = vertices.select("user_id", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        held = ranks.select(F.col("user_id").alias("from_id"), F.col("rank").alias("r"))
        flow = transitions.join(held, F.col("src") == F.col("from_id"))
        received = flow.groupBy(F.col("dst").alias("user_id")).agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            vertices.join(received, "user_id", "left")
            .select(
                "user_id",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            )
            .checkpoint()
        )
        stats = (
            new.join(ranks.select("user_id", F.col("rank").alias("old")), "user_id")
            .agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("change"),
                F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
            )
            .first()
        )
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
    return ranks.select("user_id", "rank")


_OWNER = sql(OWNER_SQL, "OwnerUserId")

# Every user reaches the labels of its component; the smallest is the id.
USER_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE
vertices AS (
  SELECT DISTINCT owner AS u FROM (
    SELECT {_OWNER} AS owner FROM questions UNION ALL SELECT {_OWNER} FROM answers)
  WHERE owner IS NOT NULL),
pairs AS (
  SELECT DISTINCT q.owner AS a, x.owner AS b
  FROM (SELECT Id, {_OWNER} AS owner FROM questions) q
  JOIN (SELECT ParentId, {_OWNER} AS owner FROM answers) x ON x.ParentId = q.Id
  WHERE q.owner IS NOT NULL AND x.owner IS NOT NULL AND q.owner <> x.owner),
edges AS (SELECT a AS u, b AS v FROM pairs UNION SELECT b, a FROM pairs),
walk(node, label) AS (
  SELECT u, u FROM vertices
  UNION
  SELECT e.v, w.label FROM walk w JOIN edges e ON e.u = w.node)
SELECT node AS user_id, min(label) AS component_id FROM walk GROUP BY node
"""
