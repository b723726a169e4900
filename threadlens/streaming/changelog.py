"""Keyed counters kept up to date by a stream, stored as a change log.

A streaming aggregation keeps the running value of every key in Spark's
state store. In update mode each micro-batch emits only the keys it changed;
``start_changelog`` writes those rows to ``<log>/changes/batch_id=<n>``.
Writing a batch replaces that batch's folder, so a micro-batch replayed
after a failure leaves one copy, and the checkpoint makes a restarted
stream resume after the last committed batch. ``latest`` reads the log back
as the current value of every key.

Every ``snapshot_every`` batches the writer also stores the full current
state in a new folder under ``<log>/snapshots`` and, once that is complete,
adds the batch and the folder to ``<log>/snapshot_marks``. Readers start from
the last marked snapshot and add only the later changes. Nothing is
overwritten or deleted: a batch replayed after a failure builds its snapshot
from an earlier one, in a folder of its own, and a mark that was not written
only means reading more changes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"
SNAPSHOT_EVERY = 50


def _last_snapshot(spark: SparkSession, log: str, before: int | None) -> tuple[int | None, str | None]:
    """Batch and folder of the newest marked snapshot, of those before batch ``before`` if given."""
    try:
        marks = spark.read.schema(f"{BATCH} long, folder string").parquet(f"{log}/snapshot_marks")
    except AnalysisException:
        return None, None
    if before is not None:
        marks = marks.where(F.col(BATCH) < before)
    row = marks.orderBy(F.desc(BATCH), "folder").first()
    return (None, None) if row is None else (row[BATCH], row["folder"])


def latest(
    spark: SparkSession,
    log: str,
    schema: StructType,
    keys: list[str],
    upto: int | None = None,
) -> DataFrame:
    """The newest row of every key in the change log (columns of ``schema``).

    Starts from the marked snapshot, adds the changes of later batches (up
    to ``upto`` when given) and keeps, per key, the row of the highest batch
    id; null keys are keys like any other.
    """
    with_batch = StructType([*schema.fields, StructField(BATCH, LongType())])
    mark, folder = _last_snapshot(spark, log, before=upto)
    parts = []
    if mark is not None:
        snapshot = spark.read.schema(schema).parquet(f"{log}/snapshots/{folder}")
        parts.append(snapshot.withColumn(BATCH, F.lit(mark).cast("long")))
    try:
        changes = spark.read.schema(with_batch).parquet(f"{log}/changes")
    except AnalysisException:
        changes = None
    if changes is not None:
        if mark is not None:
            changes = changes.where(F.col(BATCH) > mark)
        if upto is not None:
            changes = changes.where(F.col(BATCH) <= upto)
        parts.append(changes)
    if not parts:
        return spark.createDataFrame([], schema)
    log_rows = parts[0]
    for more in parts[1:]:
        log_rows = log_rows.unionByName(more)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = log_rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields]
    )


def start_with_partitions(spark: SparkSession, state_partitions: int | None, start):
    """Call ``start()`` with the state partition count set for that stream only.

    A streaming aggregation fixes its number of state partitions when its
    checkpoint is created, from ``spark.sql.shuffle.partitions``. The query
    copies the session's settings when it starts, so the caller's value is
    restored right after without touching the running stream.
    """
    if state_partitions is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


def _writer(log: str, keys: list[str], snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/changes/{BATCH}={batch_id}")
        if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            spark = batch.sparkSession
            state = latest(spark, log, batch.schema, keys, upto=batch_id)
            folder = f"{batch_id}-{uuid.uuid4().hex[:12]}"
            state.write.parquet(f"{log}/snapshots/{folder}")
            mark = spark.range(1).select(F.lit(batch_id).cast("long").alias(BATCH), F.lit(folder).alias("folder"))
            mark.write.mode("append").parquet(f"{log}/snapshot_marks")

    return write


def start_changelog(
    aggregated: DataFrame,
    log: str,
    checkpoint: str,
    keys: list[str],
    once: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start writing the changed rows of a streaming aggregation to ``log``.

    ``keys`` are the aggregation's grouping columns. ``once`` processes what
    has arrived and stops (``availableNow``); otherwise the query runs until
    stopped, one micro-batch per trigger. ``state_partitions`` sets the
    state partition count when the checkpoint is new (it is fixed after).
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_writer(log, keys, snapshot_every))
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(aggregated.sparkSession, state_partitions, writer.start)


def run_to_changelog(
    aggregated: DataFrame,
    log: str,
    checkpoint: str,
    keys: list[str],
    snapshot_every: int = SNAPSHOT_EVERY,
    state_partitions: int | None = None,
) -> None:
    """Process everything that has arrived, then return."""
    query = start_changelog(
        aggregated, log, checkpoint, keys, True, snapshot_every, state_partitions
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
