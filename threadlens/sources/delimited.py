"""Delimited text files with a header line: export and import.

Bodies hold commas, double quotes, carriage returns and line feeds, so fields
are quoted with ``"`` and inner quotes doubled; every text is quoted. Null and empty text are kept
apart: a null is an empty unquoted field, an empty text a quoted empty field
(``""``). The text ``NA`` stays text; it is never read as null. White space at
the ends of fields is kept.

Quoted line breaks force the reader to parse each file whole (``multiLine``),
so a file is read by one task; export writes one file per partition so an
import stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Read-side null marker. An unquoted empty field is reported as this marker
# and turned into null; a quoted empty field stays "". No forum text holds a
# lone NUL character, so no real value is mistaken for it.
NULL_MARKER = "\u0000"

# Quoting and white-space rules shared by the batch and stream readers.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def delimited_lines(df: DataFrame) -> DataFrame:
    """``value``: the rows of ``df`` as text, the first of each partition below a header line.

    Spark's own writer quotes either no more than it must or nulls as well.
    """
    fields = []
    for field in df.schema:
        text = F.col(f"`{field.name}`").cast("string")
        if isinstance(field.dataType, StringType):
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(text, F.lit("")))
    # The lower 33 bits count the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.when(first, F.lit(",".join(df.columns) + "\n")).otherwise("")
    return df.select(F.concat(header, F.concat_ws(",", *fields)).alias("value"))


def export_delimited(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as comma-separated files with a header line.

    An existing ``path`` is an error unless ``replace`` is set.
    """
    writer = delimited_lines(df).write.mode("overwrite" if replace else "errorifexists")
    # A second file of the same partition would have no header.
    writer.option("maxRecordsPerFile", 0).text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read delimited files with a header line using a declared schema.

    Nothing is inferred; a header whose names differ from the schema is still
    read by position. A record with missing or surplus fields is an error.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .option("nullValue", NULL_MARKER)
        .csv(path)
    )


def import_delimited(
    spark: SparkSession, path: str, schema: StructType, table_path: str
) -> DataFrame:
    """Load delimited files into a stored Parquet table and return that table.

    The table at ``table_path`` is replaced atomically from a reader's view:
    Spark's commit protocol publishes the files only when the job succeeds.
    """
    read_delimited(spark, path, schema).write.mode("overwrite").parquet(table_path)
    return spark.read.schema(schema).parquet(table_path)
