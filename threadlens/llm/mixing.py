"""Mixing the sources of a corpus to target weights.

A source with the share ``p`` of all tokens gets a weight in proportion to
``p ** exponent``. An exponent of 1 keeps the shares, 0 makes all sources
equal. The smallest exponent is found by bisection that still keeps every
source within a repetition limit, or the largest one that reaches a target
entropy.

The weights are then realised under a budget. A source's tokens are shown
as often as its weight allows: full passes over all its documents, and a part
of one more. For that part the documents are dealt by hash into about sqrt(n)
blocks of about sqrt(n) documents; blocks follow one another in hash order
until the budget is met, and so do the documents of the last block. No step
sorts or sums more than sqrt(n) rows of a source in one task, and the
documents themselves are never shuffled.

Tokens are taken from a column if there is one, else a text counts by its
bytes. Null sources form one source. Null and empty texts have no tokens; a
source without any is shown once. Repeated rows count as documents of their own
and are drawn together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadlens.llm.storage import settled

MAX_REPEATS = 1.5
HALVINGS_A_PASS = 4
PASSES = 8


def text_size(text: Column) -> Column:
    """UTF-8 bytes, which follow a text's tokens more evenly over languages than words or letters do."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def _key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _place(id_column: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_column)


def bisect_exponent(
    sources: DataFrame, max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None
) -> float:
    """The exponent for per-source totals with a column ``size``.

    With ``max_repeats``: the smallest exponent in [0, 1] at which the source
    shown most often is shown at most that many times as often as the one
    shown least. With ``target_entropy`` (a share of the largest possible
    entropy, 0 to 1): the largest exponent in [0, 8] whose weights reach it.
    Each pass over the totals tries 15 exponents at once, which is four
    halvings of the interval.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    total = sources.where("size > 0").agg(F.sum("size"), F.count(F.lit(1))).first()
    if not total[0]:
        return 1.0
    shares = sources.where("size > 0").select((F.col("size") / F.lit(total[0])).alias("p"))
    low, high = 0.0, 1.0 if max_repeats is not None else 8.0
    steps = 2**HALVINGS_A_PASS

    def passes(tried: list[float]) -> list[bool]:
        """For each exponent, whether the flatter side of the interval is ruled out."""
        each = shares.select("p", F.explode(F.array(*map(F.lit, tried))).alias("x"))
        power = F.pow("p", F.col("x"))
        found = each.groupBy("x").agg(
            F.sum(power).alias("z"),
            F.sum(power * F.log("p") * F.col("x")).alias("s"),
            (F.max(power / F.col("p")) / F.min(power / F.col("p"))).alias("repeats"),
        )
        if max_repeats is not None:
            too_flat = F.col("repeats") > max_repeats
        else:
            entropy = F.log("z") - F.col("s") / F.col("z")
            too_flat = entropy >= target_entropy * F.log(F.lit(float(total[1])))
        return [r["flat"] for r in found.select("x", too_flat.alias("flat")).orderBy("x").collect()]

    if not passes([low])[0]:
        return low
    for _ in range(PASSES):
        tried = [low + (high - low) * i / steps for i in range(1, steps)]
        flat = sum(passes(tried))
        edges = [low, *tried, high]
        low, high = edges[flat], edges[flat + 1]
    return high if max_repeats is not None else low


def source_plan(
    docs: DataFrame,
    budget: int | None = None,
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    tokens_column: str | None = None,
) -> DataFrame:
    """How to draw each source: one row per source.

    ``weight`` is its share of the mix, ``full_passes`` how often all its
    documents are shown. One more pass shows the documents of the blocks
    before ``last_block`` (of ``blocks``), and those of that block up to the
    place ``last_place``. Without ``budget`` the budget is the smallest
    one at which no document is left out.
    """
    size = text_size(F.col(text_column).cast("string"))
    if tokens_column:
        size = F.coalesce(F.col(tokens_column).cast("bigint"), F.lit(0))
    sized = settled(
        docs.select(
            _key(F.col(source_column)).alias("key"),
            _place(F.col(id_column), seed).alias("place"),
            size.alias("size"),
        ),
        "mix-sizes",
    )
    totals = settled(sized.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")), "mix-totals")
    exponent = bisect_exponent(totals, max_repeats, target_entropy)
    power = F.pow(F.col("size").cast("double"), F.lit(exponent))
    sums = totals.where("size > 0").agg(F.sum(power), F.max(F.col("size") / power)).first()
    norm, per_power = sums[0] or 1.0, sums[1] or 0.0
    rate = budget / norm if budget is not None else per_power
    passes = F.when(F.col("size") > 0, F.lit(rate) * power / F.col("size")).otherwise(1.0)
    # Rounding must not take a document from a source that is shown exactly n times.
    full = F.floor(passes + 1e-9)
    plan = totals.select(
        "key",
        F.when(F.col("size") > 0, power / norm).otherwise(0.0).alias("weight"),
        full.alias("full_passes"),
        F.greatest((passes - full) * F.col("size"), F.lit(0.0)).alias("part"),
        F.ceil(F.sqrt("docs")).alias("blocks"),
    )

    placed = sized.join(plan, "key").withColumn("block", F.pmod("place", "blocks"))
    blocks = placed.groupBy("key", "block", "part").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        blocks.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .where((F.col("part") > 0) & (F.col("before") <= F.col("part")) & (F.col("before") + F.col("size") > F.col("part")))
        .select("key", F.col("block").alias("last_block"), (F.col("part") - F.col("before")).alias("left"))
    )
    last = settled(last, "mix-last-blocks")
    upto = Window.partitionBy("key").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    places = (
        placed.join(last, "key")
        .where(F.col("block") == F.col("last_block"))
        .withColumn("sum", F.sum("size").over(upto))
        .where(F.col("sum") <= F.col("left"))
        .groupBy("key")
        .agg(F.max("place").alias("last_place"))
    )
    return settled(
        plan.drop("part").join(last.drop("left"), "key", "left").join(places, "key", "left"), "mix-plan"
    )


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    tokens_column: str | None = None,
) -> DataFrame:
    """The rows of ``docs`` as often as the mix shows them, with their place in it.

    Added columns: ``mix_pass`` (0, 1, ...), ``mix_block`` and ``mix_place``,
    which take the place of columns of ``docs`` with these names.
    Reading by these three gives each source's documents in shuffled order.
    """
    plan = source_plan(
        docs, budget, max_repeats, target_entropy, seed, id_column, text_column, source_column, tokens_column
    ).select(*[F.col(c).alias(f"__{c}") for c in ("key", "full_passes", "blocks", "last_block", "last_place")])
    place = _place(F.col(id_column), seed)
    block = F.pmod(place, F.col("__blocks"))
    once_more = (block < F.col("__last_block")) | (
        (block == F.col("__last_block")) & (place <= F.col("__last_place"))
    )
    shown = F.col("__full_passes") + F.when(once_more, 1).otherwise(0)
    drawn = docs.join(plan, _key(F.col(source_column)) == F.col("__key")).where(shown > 0)
    return drawn.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("mix_pass", "mix_block", "mix_place")],
        F.explode(F.sequence(F.lit(0).cast("bigint"), shown - 1)).alias("mix_pass"),
        block.alias("mix_block"),
        place.alias("mix_place"),
    )
