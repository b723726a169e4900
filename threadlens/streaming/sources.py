"""File streams of raw posts.

New files dropped into a watched folder are read with the declared raw
schema (a stream cannot infer one), in the order the files arrived. A
micro-batch takes all files that have arrived, or as many as the caller says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.sources.delimited import CSV_OPTIONS, NULL_MARKER


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files arriving in ``path``.

    ``fmt`` is ``parquet``, ``json`` or ``csv``; delimited files are read
    with the same quoting and null rules as ``sources.delimited``.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    if fmt == "csv":
        reader = (
            reader.options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("enforceSchema", "true")
            .option("nullValue", NULL_MARKER)
        )
    return reader.format(fmt).load(path)
