"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into phrases of phrases, and so
on. Where a phrase begins is decided by deterministic coin tossing: a symbol
is compared with its left neighbour and replaced by the place and value of
their lowest differing bit, which after a few rounds leaves small numbers that
still differ between neighbours; phrases begin at their local minima. The
decision depends on a few neighbours only. So equal substrings are parsed
alike wherever they stand, but for a few phrases at their ends, and an edit
changes the phrases around it and no others. A phrase's name is a hash of
what it consists of.

The fingerprint samples the set of all phrase names above the lowest level:
the names are dealt to slots, and each slot keeps eight bits of its smallest
name. The share of slots in which two fingerprints agree, corrected for
chance, estimates the share of phrases that the texts have in common.

Null texts count as empty, and an empty text's fingerprint has no filled
slot. Texts of any length are parsed whole. Repeated rows get equal
fingerprints; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 128
COIN_ROUNDS = 3
#: Characters parsed at once, unless one text has more.
SLICE_CHARS = 250_000

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = x ^ (x >> _U(31))
    x *= _U(0x7FB5D329728EA185)
    x ^= x >> _U(27)
    x *= _U(0x81DADEF4BC2DD44D)
    x ^= x >> _U(33)
    return x


def _toss(symbols: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """One round of coin tossing; neighbours that differ still differ afterwards."""
    one = symbols.dtype.type(1)
    left = np.empty_like(symbols)
    left[1:] = symbols[:-1]
    left[heads] = ~symbols[heads]
    left ^= symbols
    lowest = left & -left
    lowest -= one
    place = np.bitwise_count(lowest)
    value = symbols >> place.astype(symbols.dtype, copy=False)
    value &= one
    return (place << np.uint8(1)) | value.astype(np.uint8, copy=False)


def phrase_starts(symbols: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Marks where phrases begin in texts laid end to end, which begin at ``heads``.

    Neighbours within a text differ. Phrases have at least two symbols, but
    for a text's last one.
    """
    coins = symbols
    for _ in range(COIN_ROUNDS):
        coins = _toss(coins, heads)
    low = np.zeros(len(coins), bool)
    low[1:-1] = (coins[1:-1] < coins[:-2]) & (coins[1:-1] < coins[2:])
    low[heads[1:] - 1] = False
    low[heads[heads + 1 < len(low)] + 1] = False
    low[heads] = True
    return low


def _names(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each phrase from its symbols and their places in it."""
    placed = np.arange(len(symbols), dtype=_U)
    placed -= np.repeat(starts.astype(_U), np.diff(np.append(starts, len(symbols))))
    placed *= _ODD
    placed += symbols
    return _mix(np.add.reduceat(_mix(placed), starts))


def phrase_names(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The names of all phrases from the second level up, and the number of the text of each.

    Runs of one symbol are a single symbol with a length, so that neighbours
    always differ. A text that is parsed to one symbol at once has that one.
    """
    sizes = np.array([len(t) for t in texts])
    owners = np.flatnonzero(sizes)
    sizes = sizes[owners]
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    names, of = [np.empty(0, _U)], [np.empty(0, np.int64)]
    level = 0
    while len(owners):
        single = sizes == 1
        if level > 1 or single.any():
            told = np.ones(len(owners), bool) if level > 1 else single
            names.append(symbols[np.repeat(told, sizes)].astype(_U))
            of.append(np.repeat(owners[told], sizes[told]))
        if single.any():
            symbols = symbols[np.repeat(~single, sizes)]
            owners, sizes = owners[~single], sizes[~single]
            if not len(owners):
                break
        heads = np.cumsum(sizes) - sizes
        new = np.empty(len(symbols), bool)
        new[0] = True
        np.not_equal(symbols[1:], symbols[:-1], out=new[1:])
        new[heads] = True
        if not new.all():
            first = np.flatnonzero(new)
            runs = np.diff(np.append(first, len(symbols)))
            symbols = symbols[first].astype(_U)
            long = runs > 1
            symbols[long] = _mix(symbols[long] + runs[long].astype(_U) * _ODD)
            heads = np.searchsorted(first, heads)
        low = phrase_starts(symbols, heads)
        starts = np.flatnonzero(low)
        sizes = np.add.reduceat(low, heads, dtype=np.int64)
        symbols = _names(symbols, starts)
        level += 1
    return np.concatenate(names), np.concatenate(of)


def fingerprints(texts: list[str], slots: int = SLOTS) -> list[str]:
    """The fingerprint of each text: two hexadecimal digits per slot.

    ``00`` marks an empty slot; a filled one has a value from 1 to 255.
    """
    found, start, chars = [], 0, 0
    for end, text in enumerate(texts, 1):
        chars += len(text)
        if chars >= SLICE_CHARS or end == len(texts):
            names, owners = phrase_names(texts[start:end])
            smallest = np.full((end - start) * slots, np.iinfo(np.uint64).max, _U)
            np.minimum.at(smallest, owners * slots + (names % _U(slots)).astype(np.int64), names >> _U(8))
            filled = smallest < np.iinfo(np.uint64).max
            values = np.where(filled, _mix(smallest) % _U(255) + _U(1), _U(0)).astype(np.uint8)
            found += [row.tobytes().hex() for row in values.reshape(-1, slots)]
            start, chars = end, 0
    return found


def likeness(a: str, b: str) -> float:
    """The estimated share of phrases in common, from 0 to 1; equal fingerprints give 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f), np.uint8) for f in (a, b))
    used = (x > 0) | (y > 0)
    agree = np.count_nonzero((x == y) & used) / np.count_nonzero(used)
    return float(max(0.0, (agree - 1 / 255) / (1 - 1 / 255)))


def fingerprint_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS
) -> DataFrame:
    """``id, fingerprint`` of every row."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints([t.as_py() or "" for t in batch.column(1)], slots)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint string")


def with_next_document(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", parts: int | None = None
) -> DataFrame:
    """``part, borrowed, id, text``: the rows in runs of ascending id, each run followed by the next document.

    The runs are ranges of ids; ``borrowed`` marks the copy of the first
    document of the next run (after the last: of the first one) that ends a
    run. Sorted by part, borrowed, id and text, every document is followed by
    its successor. The texts are shuffled once. The driver receives two
    numbers per run.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    parts = parts or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    bounds = F.array(*[F.lit(int(c)) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    # Null ids come first, in run 0.
    numbered = rows.withColumn("part", F.coalesce(F.size(F.filter(bounds, lambda c: c <= F.col("id"))), F.lit(0)))
    numbered = numbered.withColumn("part", F.when(F.col("id").isNull(), 0).otherwise(F.col("part")))
    heads = numbered.groupBy("part").agg(
        F.min("id").alias("first"), F.max(F.col("id").isNull()).alias("nulls")
    ).orderBy("part").collect()
    if not heads:
        return numbered.select("part", F.lit(False).alias("borrowed"), "id", "text")
    lent = [
        ((F.col("part") == h["part"]) & (F.col("id").isNull() if h["nulls"] else F.col("id") == F.lit(h["first"])), heads[i - 1]["part"])
        for i, h in enumerate(heads)
    ]
    taker = F.coalesce(*[F.when(is_head, F.lit(to)) for is_head, to in lent])
    copies = F.array(
        F.struct(F.col("part"), F.lit(False).alias("borrowed")), F.struct(taker.alias("part"), F.lit(True).alias("borrowed"))
    )
    return (
        numbered.select("id", "text", F.explode(copies).alias("to"))
        .where(F.col("to.part").isNotNull())
        .select("to.part", "to.borrowed", "id", "text")
    )


def edited_likeness(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS
) -> DataFrame:
    """How the fingerprint of each document changes with an edit, and how it differs from the next document's.

    The edit replaces the last quarter of the text (rounded down) by as many
    characters from the start of the next document by ascending id; the first
    follows the last. Documents with one id follow each other by text.
    Returns ``id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    runs = with_next_document(docs, id_column, text_column)
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = runs.repartition(parts, "part").sortWithinPartitions("part", "borrowed", "id", "text")

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part, closed = None, None, False
        for batch in batches:
            heres, lent, ids = (batch.column(i).to_pylist() for i in range(3))
            texts = [t.as_py() for t in batch.column(3)]
            pairs = []
            for here, borrowed, *row in zip(heres, lent, ids, texts, fingerprints(texts, slots)):
                if here == part and closed:
                    continue  # a further row with the id of the next run's first document
                if waiting is not None and here == part:
                    pairs.append((waiting, row))
                waiting, part, closed = row, here, borrowed
            edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for (_, text, _), (_, after, _) in pairs]
            rows = [
                (id_, len(text), hashlib.sha256(new.encode()).hexdigest(), mark, new_mark, likeness(mark, new_mark), likeness(mark, next_mark))
                for ((id_, text, mark), (_, _, next_mark)), new, new_mark in zip(pairs, edited, fingerprints(edited, slots))
            ]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    return ordered.mapInArrow(
        run,
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )
