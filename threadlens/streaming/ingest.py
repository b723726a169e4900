"""Ingesting arriving files into a stored table, exactly once.

The Parquet file sink records every committed micro-batch in the table's
``_spark_metadata`` log and the checkpoint records which source files each
batch read. After a stop, the restarted stream skips the committed batches
and re-runs an uncommitted one in full; readers of the table see only
committed files. No row is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadlens.streaming.changelog import start_with_partitions


def start_ingest(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the rows of ``stream`` to the Parquet table at ``table``.

    ``state_partitions`` matters only for streams with state (a windowed
    aggregation); see ``changelog.start_with_partitions``.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return start_with_partitions(stream.sparkSession, state_partitions, writer.start)


def ingest_available(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Ingest every file that has arrived, then return."""
    query = start_ingest(stream, table, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_ingested(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The committed rows of an ingested table."""
    return spark.read.schema(schema).parquet(table)
