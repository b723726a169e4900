"""Connected components of an edge list, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import settled


def _tidy(edges: DataFrame) -> DataFrame:
    """Edges as (larger, smaller) without loops, repeats or nulls."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") > F.col("b"))
        .distinct()
    )


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link ``u, v`` with ``m``, the smallest ``v`` of its ``u``.

    The join has a hashed key beside ``u``, so both sides are shuffled for it
    and adaptive execution can split the links of a hub over several tasks.
    """
    smallest = links.groupBy(F.col("u").alias("hub")).agg(F.min("v").alias("m"))
    on = (F.xxhash64("u") == F.xxhash64("hub")) & (F.col("u") == F.col("hub"))
    return links.join(smallest, on).select("u", "v", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    links = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    far = _to_smallest(links).where(F.col("v") > F.col("u"))
    return _tidy(far.select(F.col("v").alias("a"), F.least("u", "m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    near = _to_smallest(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    return _tidy(
        near.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    )


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to exactly one centre."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component_id`` for the nodes of ``edges`` (columns ``a, b``).

    ``component_id`` is the smallest node reachable. Alternates large-star
    and small-star steps (Kiveris et al., 2014) until the edges form one star
    per component, which takes a number of rounds that grows with the
    logarithm of the component size. Each round is written to the shared
    folder. Loops and edges with a null end link nothing; their nodes are not
    in the result, and callers treat absent nodes as their own component.
    """
    current = settled(_tidy(edges), "edges")
    for _ in range(max_rounds):
        if _all_stars(current):
            break
        large = settled(_large_star(current), "large-star")
        current = settled(_small_star(large), "small-star")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return members.unionByName(centres)
