"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has 64 bits: bit ``i`` is set if it is set in over half
the XXH64 hashes of the text's word shingles. Two texts are linked if their
fingerprints differ in at most ``max_distance`` bits.

Links are found with an inverted index over the bytes of the fingerprint and
their positions. ``d`` differing bits touch at most ``d`` of the eight bytes,
so linked fingerprints share at least ``8 - d`` positional bytes. The index
is keyed by sets of that many positional bytes: fingerprints meet in a
posting only if they reach the minimum, never because they share one frequent
byte. The matches of each pair are then tallied over all eight positions, and
the pairs that reach the minimum are verified by bit distance. Only distinct
fingerprints enter the index, so copies cost nothing there.

Texts without words, null ones included, have fingerprint zero. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.storage import settled

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned 64-bit number.

    A-Z are lower-cased; words are separated by ASCII white space. A text
    with fewer words than a shingle is one shingle.
    """
    # bytes.lower and bytes.split know ASCII letters and white space only.
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), dtype="<u8"
    )
    # Each byte of a sum counts one bit of up to 255 hashes.
    starts = np.arange(0, len(hashes), 255)
    fingerprint = 0
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            fingerprint |= 1 << (8 * int(byte) + bit)
    return fingerprint


def fingerprints(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``id, fingerprint`` of every row; the fingerprint's 64 bits as a BIGINT."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            values = np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], names=["id", "fingerprint"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint")


def linked_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a, b`` of the distinct column ``fingerprint`` at most ``max_distance`` bits apart."""
    masks = []
    for positions in combinations(range(8), 8 - max_distance):
        mask = sum(0xFF << (8 * p) for p in positions)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("bytes")) for i, m in enumerate(masks)])
    postings = distinct.select("fingerprint", F.explode(keys).alias("key")).select(
        "fingerprint", "key.set", "key.bytes"
    )
    # Spark takes the postings for as small as the fingerprints they are made from, and
    # would send them all through the driver.
    pairs = (
        postings.withColumnRenamed("fingerprint", "a")
        .join(postings.withColumnRenamed("fingerprint", "b").hint("merge"), ["set", "bytes"])
        .where(F.col("a") < F.col("b"))
        .withColumn("difference", F.col("a").bitwiseXOR(F.col("b")))
    )
    same_bytes = reduce(
        lambda x, y: x + y,
        [
            (F.shiftrightunsigned("difference", 8 * p).bitwiseAND(F.lit(0xFF)) == 0).cast("int")
            for p in range(8)
        ],
    )
    return (
        pairs.where(same_bytes >= 8 - max_distance)
        .where(F.bit_count("difference") <= max_distance)
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``id, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest id among the rows reachable over links,
    the row itself included; null ids don't count unless there is no other.
    """
    marked = settled(fingerprints(docs, id_column, text_column, shingle_words), "simhash")
    # The smallest id of each fingerprint stands for all its rows.
    classes = settled(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-classes")
    groups = connected_components(linked_pairs(classes.select("fingerprint"), max_distance))
    rooted = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        F.col("fingerprint").alias("class"),
        "first_id",
        F.coalesce("component_id", "fingerprint").alias("root"),
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = settled(rooted.join(smallest, "root").select("class", "component_id"), "simhash-groups")
    return marked.join(named, F.col("fingerprint") == F.col("class")).select(
        "id", "fingerprint", "component_id"
    )


def drop_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the document with the smallest id.

    An id leaves only if none of its rows names a group, so rows that repeat
    the id of a kept document stay with it.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_distance)
    dropped = (
        groups.groupBy(F.col("id").alias("__dropped"))
        .agg(F.max(F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"))
        .where(~F.col("kept"))
        .select("__dropped")
    )
    return docs.join(dropped, F.col(id_column).eqNullSafe(F.col("__dropped")), "left_anti")
