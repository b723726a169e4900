"""Named streaming jobs over folders where post files arrive.

``start(spark, name, inputs, log, checkpoint)`` starts one analysis over the
watched folders in ``inputs`` (``{"questions": path, "answers": path}``,
whichever the analysis reads); ``result(spark, name, log)`` reads its
current result. ``start_import`` appends arriving delimited answer or
question files to a stored table, and ``start_daily_score_watermarked``
writes each day's final score once the watermark closes it.

Every job takes its checkpoint folder from the caller; it must be on shared
storage and belong to that job alone, and restarting with the same folder
resumes exactly after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS
from threadlens.streaming import analyses
from threadlens.streaming.changelog import SNAPSHOT_EVERY, start_changelog
from threadlens.streaming.ingest import start_ingest
from threadlens.streaming.sources import file_stream

SCHEMAS = {"questions": RAW_QUESTIONS, "answers": RAW_ANSWERS}


@dataclass(frozen=True)
class StreamingJob:
    inputs: tuple[str, ...]
    counters: Callable[..., DataFrame]
    keys: list[str]
    result: Callable[[SparkSession, str], DataFrame]


BOTH = ("questions", "answers")

STREAMING_JOBS = {
    "daily_user_score": StreamingJob(
        BOTH, analyses.daily_score_counters, analyses.DAILY_KEYS, analyses.daily_score_result
    ),
    "language_mentions": StreamingJob(
        ("questions",), analyses.term_counters, analyses.TERM_KEYS, analyses.term_result
    ),
    "linked_hosts": StreamingJob(
        ("questions",), analyses.host_counters, analyses.HOST_KEYS, analyses.host_result
    ),
    "prolific_answerers": StreamingJob(
        ("answers",), analyses.answerer_counters, analyses.ANSWERER_KEYS, analyses.prolific_result
    ),
    "good_questions": StreamingJob(
        BOTH, analyses.thread_counters, analyses.THREAD_KEYS, analyses.good_questions_result
    ),
    "overdue_questions": StreamingJob(
        BOTH, analyses.thread_times, analyses.THREAD_KEYS, analyses.overdue_result
    ),
    "same_day_answerers": StreamingJob(
        BOTH, analyses.same_day_counters, analyses.SAME_DAY_KEYS, analyses.same_day_result
    ),
}


def _streams(
    spark: SparkSession, job_inputs, inputs: dict[str, str], fmt: str, files_per_trigger: int | None
):
    missing = [name for name in job_inputs if name not in inputs]
    if missing:
        raise ValueError(f"watched folders missing for {missing}")
    return [file_stream(spark, inputs[name], SCHEMAS[name], fmt, files_per_trigger) for name in job_inputs]


def start(
    spark: SparkSession,
    name: str,
    inputs: dict[str, str],
    log: str,
    checkpoint: str,
    once: bool = False,
    fmt: str = "parquet",
    snapshot_every: int = SNAPSHOT_EVERY,
    state_partitions: int | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming analysis ``name``; its changed counters go to ``log``.

    ``state_partitions`` fixes the number of state partitions when the
    checkpoint is new (default: the session's shuffle partition count).
    ``files_per_trigger`` limits how many new files of each folder a
    micro-batch takes (default: all).
    """
    job = STREAMING_JOBS[name]
    counters = job.counters(*_streams(spark, job.inputs, inputs, fmt, files_per_trigger))
    return start_changelog(
        counters, log, checkpoint, job.keys, once, snapshot_every, state_partitions
    )


def result(spark: SparkSession, name: str, log: str) -> DataFrame:
    """The current result of the streaming analysis ``name``."""
    return STREAMING_JOBS[name].result(spark, log)


def start_import(
    spark: SparkSession,
    incoming: str,
    table: str,
    checkpoint: str,
    schema: StructType = RAW_ANSWERS,
    fmt: str = "csv",
    once: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every file arriving in ``incoming`` to the Parquet table ``table``."""
    return start_ingest(file_stream(spark, incoming, schema, fmt, files_per_trigger), table, checkpoint, once)


def start_daily_score_watermarked(
    spark: SparkSession,
    inputs: dict[str, str],
    table: str,
    checkpoint: str,
    lateness: str = "2 days",
    once: bool = False,
    fmt: str = "parquet",
    state_partitions: int | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each (owner, day) score to ``table`` once the day is closed."""
    q, a = _streams(spark, BOTH, inputs, fmt, files_per_trigger)
    scores = analyses.watermarked_daily_score(q, a, lateness)
    return start_ingest(scores, table, checkpoint, once, state_partitions)


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for a query started with ``once=True``; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
