"""Sketch-based estimates and sampling for exploring the whole history cheaply.

Each estimate is a mergeable sketch with a fixed size: HyperLogLog for
distinct counts, KLL for quantiles and a frequent-items sketch for
heavy-hitter hosts. Sketches merge in a two-level tree. Every input split
builds one sketch per group and sends it to one of ``MERGE_FANOUT``
intermediate merges (by split number); a second aggregation merges those.
A plain global aggregate would instead send every split's sketch to a
single final task, which at hundreds of thousands of splits means
gigabytes of sketches merged by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import language_terms, link_hosts
from threadlens.operators.scores import posts
from threadlens.operators.threads import first_answer_delay

# Width of the first merge level.
MERGE_FANOUT = 1024

# HyperLogLog with 2^14 slots: relative standard error about 0.8%, so the
# estimate lies within 5% of the true count with overwhelming probability.
HLL_LG_K = 14

# Per-day counts need 10%: 2^12 slots (about 1.6% error) keep the thousands
# of per-day sketches four times smaller.
HLL_LG_K_DAILY = 12

# KLL sketch size: normalized rank error well under 1% of the group size.
KLL_K = 1000

# Heavy-hitter hosts: every host with at least REPORT_SHARE of all links is
# reported and none under half of it. The sketch tracks at most
# HOSTS_TRACKED items; its count error stays below 0.01% of all links, far
# inside the 5% allowed for a reported host.
REPORT_SHARE = 0.01
HOSTS_TRACKED = 65536


def merge_bucket() -> Column:
    """The first-level merge a row's sketch goes to: its input split, folded."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_FANOUT)).alias("__merge")


def _distinct_estimate(df: DataFrame, value: str, by: list[str], lg_k: int) -> DataFrame:
    partial = df.groupBy(*by, merge_bucket()).agg(
        F.hll_sketch_agg(value, lg_k).alias("__hll")
    )
    merged = partial.groupBy(*by).agg(F.hll_union_agg("__hll").alias("__hll"))
    return merged.select(*by, F.hll_sketch_estimate("__hll").cast("double").alias("estimate"))


def approx_daily_active_users(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``day, users``: estimated distinct posting users per day."""
    known = posts(questions, answers).where(
        F.col("owner_user_id").isNotNull() & F.col("day").isNotNull()
    )
    return _distinct_estimate(known, "owner_user_id", ["day"], HLL_LG_K_DAILY).withColumnRenamed(
        "estimate", "users"
    )


def approx_distinct_answerers(answers: DataFrame) -> DataFrame:
    """One row: ``answerers``, the estimated number of distinct answering users."""
    known = answers.where(F.col("owner_user_id").isNotNull())
    estimate = _distinct_estimate(known, "owner_user_id", [], HLL_LG_K)
    # An empty input has no sketch row; report zero answerers.
    return estimate.agg(F.coalesce(F.max("estimate"), F.lit(0.0)).alias("answerers"))


def approx_score_quantiles(questions: DataFrame) -> DataFrame:
    """``year, p50, p90, p99`` of question score per year of asking."""
    scored = questions.where(F.col("creation_date").isNotNull() & F.col("score").isNotNull())
    partial = scored.groupBy(F.year("creation_date").alias("year"), merge_bucket()).agg(
        F.kll_sketch_agg_bigint("score", KLL_K).alias("__kll")
    )
    merged = partial.groupBy("year").agg(F.kll_merge_agg_bigint("__kll", KLL_K).alias("__kll"))
    q = F.kll_sketch_get_quantile_bigint("__kll", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return merged.select("year", q.alias("q")).select(
        "year",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_hosts(questions: DataFrame, share: float = REPORT_SHARE) -> DataFrame:
    """``host, links``: hosts holding at least ``share`` of all links, with estimated counts.

    The link total is exact and travels with the sketches. Hosts whose
    estimate reaches three quarters of ``share`` are reported: every host at
    ``share`` or above passes, and none below half of it can.
    """
    most = int(2 / share)
    links = questions.select(F.explode(link_hosts("body")).alias("host"))
    partial = links.groupBy(merge_bucket()).agg(
        F.expr(f"approx_top_k_accumulate(host, {HOSTS_TRACKED})").alias("__top"),
        F.count(F.lit(1)).alias("__links"),
    )
    merged = partial.agg(
        F.expr(f"approx_top_k_combine(__top, {HOSTS_TRACKED})").alias("__top"),
        F.sum("__links").alias("total"),
    )
    return (
        merged.select(F.explode(F.expr(f"approx_top_k_estimate(__top, {most})")).alias("t"), "total")
        .where(F.col("t.count") >= F.col("total") * (0.75 * share))
        .select(F.col("t.item").alias("host"), F.col("t.count").cast("double").alias("links"))
    )


def answer_latency_by_language(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """``term, questions, median_seconds, p90_seconds``: time to first answer per language.

    A question counts for every language its body mentions (any of its
    rows); its delay is from its earliest readable creation time to the
    earliest readable answer time. The percentiles come from KLL sketches
    merged in the two-level tree, so the most discussed language never
    gathers its delays in one task.
    """
    delays = first_answer_delay(raw_questions, raw_answers)
    mentioned = raw_questions.select(
        F.col("Id").alias("question_id"),
        F.explode(F.array_distinct(language_terms("Body"))).alias("term"),
    ).distinct()
    timed = mentioned.join(delays, "question_id")
    partial = timed.groupBy("term", merge_bucket()).agg(
        F.kll_sketch_agg_bigint("first_answer_seconds", KLL_K).alias("__kll"),
        F.count(F.lit(1)).alias("__n"),
    )
    merged = partial.groupBy("term").agg(
        F.kll_merge_agg_bigint("__kll", KLL_K).alias("__kll"), F.sum("__n").alias("questions")
    )
    q = F.kll_sketch_get_quantile_bigint("__kll", F.array(F.lit(0.5), F.lit(0.9)))
    return merged.select("term", "questions", q.alias("q")).select(
        "term",
        "questions",
        F.col("q")[0].alias("median_seconds"),
        F.col("q")[1].alias("p90_seconds"),
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``df`` must be read from files. A row is chosen by a hash of the seed, its
    file's name and its number in that file, so the same seed over the same
    files gives the same rows however the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))
