"""Removing passages that an earlier document has already.

A word is removed if it lies in a run of at least ``window`` words that also
occurs in a document with a smaller id. The runs are found with suffix
automata: an automaton of the earlier documents' words gives, for each
position of a later document, the length of the longest earlier run that ends
there.

The reference is cut into shards by content, so that no document has to be
held against the whole corpus. Each window of words belongs to the shard
named by the smallest hash among its short word sequences. Equal windows
therefore always meet in one shard, and neighbouring windows mostly share
one, so that a shard receives stretches of text and not single windows. The
shards that only one document reaches hold nothing repeated; they are told
from their hashes alone and no text is sent to them. Of equal stretches in
one Arrow batch only that of the smallest id is sent, because it decides
the others: a passage that fills a third of the corpus reaches its shard
once per batch. A shard that many stretches reach, as around a common phrase,
is split by the hashes of whole windows, so that no task has to hold them all.
A document whose whole text an earlier one has sends nothing.

Words are separated by ASCII white space and compared unchanged. Null texts
have no words. Rows with one id are one document: they take nothing from each
other. Rows with a null id neither lose words nor cost others any. Texts of
any length are treated whole; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
SEED_WORDS = 5
SLICE_BYTES = 1_000_000
#: Shards with more stretches are split into single windows.
MOST_STRETCHES = 5_000

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


class SuffixAutomaton:
    """All word sequences that occur in the texts added to it."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``parent`` with no longer sequence in it."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        copy = self._state(self.length[parent] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            parent = last
            while parent >= 0 and word not in self.next[parent]:
                self.next[parent][word] = new
                parent = self.link[parent]
            if parent >= 0:
                self.link[new] = self._split(parent, word)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each position, the length of the longest known sequence that ends there."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            found.append(length)
        return found


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0x7FB5D329728EA185)
    x = (x ^ (x >> _U(27))) * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


class Words:
    """The words of several texts and the shard of each of their windows."""

    def __init__(self, texts: list[bytes], window: int = WINDOW, seed_words: int = SEED_WORDS):
        self.data = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _WHITE[raw]]).astype(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        #: Words of text i are first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, self.text_starts)

        # A word's hash from prefix sums of byte * odd ** place, brought back to place 0.
        powers = np.full(len(raw) + 1, _ODD)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        sums = np.concatenate([[_U(0)], np.cumsum(powers[:-1] * (raw.astype(_U) + _U(1)))])
        back = np.full(len(raw) + 1, _U(pow(int(_ODD), -1, 1 << 64)))
        back[0] = 1
        np.multiply.accumulate(back, out=back)
        words = _mix((sums[self.ends] - sums[self.starts]) * back[self.starts])
        self.hashes, self.window = words, window

        seeds = np.zeros(max(0, len(words) - seed_words + 1), _U)
        for i in range(seed_words):
            seeds = seeds * _ODD + words[i : len(words) - seed_words + 1 + i]
        seeds = _mix(seeds)
        n = max(0, len(words) - window + 1)
        span = window - seed_words + 1
        smallest = seeds[:n].copy()
        for i in range(1, span):
            np.minimum(smallest, seeds[i : i + n], out=smallest)
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        #: Starts of the windows that lie in one text, their shards and their texts.
        self.at = np.flatnonzero(text[:n] == text[window - 1 :]) if n else np.empty(0, np.int64)
        self.shard, self.text = smallest[self.at].view(np.int64), text[self.at]

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of neighbouring windows of one shard: text, shard, first and last window of each."""
        if not len(self.at):
            return (np.empty(0, np.int64),) * 4
        new = (np.diff(self.shard) != 0) | (np.diff(self.at) != 1) | (np.diff(self.text) != 0)
        first = np.flatnonzero(np.concatenate([[True], new]))
        last = np.append(first[1:], len(self.at)) - 1
        return self.text[first], self.shard[first], self.at[first], self.at[last]

    def window_hashes(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the whole windows that start at these words."""
        whole = np.zeros(len(at), _U)
        for i in range(self.window):
            whole = whole * _ODD + self.hashes[at + i]
        return _mix(whole).view(np.int64)

    def between(self, start: int, end: int) -> bytes:
        """The words from number ``start`` up to ``end``, joined by one space."""
        return b" ".join(self.data[self.starts[start] : self.ends[end - 1]].split())


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[bytes]]]:
    """The column's texts as bytes, some at a time, with the row of the first."""
    held, size, start = [], 0, 0
    for row, text in enumerate(batch.column(column)):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield start, held
            held, size, start = [], 0, row + 1
    if held:
        yield start, held


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, shard, n``: the shards that each document reaches, once each, and with how many stretches."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for start, texts in _slices(batch, 1):
            words = Words(texts)
            text, shard = words.stretches()[:2]
            order = np.lexsort((shard, text))
            text, shard = text[order], shard[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (shard[1:] != shard[:-1])
            row = text[new] + start
            n = np.diff(np.append(np.flatnonzero(new), len(text)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(shard[new]), pa.array(n, pa.int64())], names=["id", "shard", "n"]
            )


_STRETCH = pa.schema(
    [("shard", pa.int64()), ("id", pa.int64()), ("hash", pa.int64()), ("start", pa.int64()), ("size", pa.int64()), ("words", pa.binary())]
)
_STRETCH_SQL = "shard bigint, id bigint, hash bigint, start bigint, size bigint, words binary"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of text for the shards that several documents reach.

    A stretch without words is decided: an earlier document of the batch has
    it whole. Its shard number only spreads such rows.
    """
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch.column("shards")))
        batch = batch.take(pc.sort_indices(batch.column("id")))
        ids, hashes = batch.column("id").to_pylist(), batch.column("hash").to_pylist()
        sent: dict[bytes, int] = {}
        for start, texts in _slices(batch, 2):
            words = Words(texts)
            text, shard, first, last = words.stretches()
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
            rows = []
            for i in range(len(texts)):
                id_, hash_ = ids[start + i], hashes[start + i]
                copied = batch.column("copied")[start + i].as_py()
                if copied and hashlib.sha256(texts[i]).digest() in copied:
                    if bounds[i] < bounds[i + 1]:
                        rows.append((hash_, id_, hash_, 0, int(words.first[i + 1] - words.first[i]), None))
                    continue
                part = slice(bounds[i], bounds[i + 1])
                shared = batch.column("shards")[start + i].values.to_numpy()
                wanted = np.flatnonzero(np.isin(shard[part], shared)) + bounds[i]
                large = set(batch.column("large")[start + i].as_py())
                parts = []
                for n in wanted.tolist():
                    if int(shard[n]) in large:
                        at = np.arange(first[n], last[n] + 1)
                        parts += zip(words.window_hashes(at).tolist(), at.tolist(), (at + WINDOW).tolist())
                    else:
                        parts.append((int(shard[n]), int(first[n]), int(last[n]) + WINDOW))
                own = len(rows)
                for key, a, b in parts:
                    content = words.between(a, b)
                    a -= int(words.first[i])
                    b -= int(words.first[i])
                    if sent.setdefault(content, id_) == id_:
                        rows.append((key, id_, hash_, a, b - a, content))
                    elif len(rows) > own and rows[-1][5] is None and a <= rows[-1][3] + rows[-1][4]:
                        rows[-1] = (*rows[-1][:4], b - rows[-1][3], None)
                    else:
                        rows.append((hash_ ^ a, id_, hash_, a, b - a, None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, _STRETCH)], schema=_STRETCH
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, hash, start, end``: the words of each stretch that an earlier document has.

    Stretches come by shard and ascending id. The automaton of a shard is
    built when a second, different stretch arrives.
    """
    shard, current = None, None
    for batch in batches:
        found = []
        for at, id_, hash_, start, size, content in zip(*(c.to_pylist() for c in batch.columns)):
            if content is None:
                found.append((id_, hash_, start, start + size))
                continue
            if at != shard:
                shard, current = at, None
                known: dict[bytes, int] = {}  # stretches and their smallest id
                waiting: list[bytes] = []  # stretches that are not in the automaton yet
                automaton = SuffixAutomaton()
            if id_ != current:
                ready, current = len(waiting), id_  # what earlier documents have brought
            if known.get(content, id_) != id_:
                found.append((id_, hash_, start, start + size))
                continue
            for earlier in waiting[:ready]:
                automaton.add(earlier.split(b" "))
            del waiting[:ready]
            ready = 0
            if len(automaton.link) > 1:
                end = -1
                for i, length in enumerate(automaton.matches(content.split(b" ")), 1):
                    if length >= WINDOW:
                        if i - WINDOW > end:
                            found.append([id_, hash_, start + i - WINDOW, 0])
                        end = i
                        found[-1][3] = start + end
            if content not in known:
                known[content] = id_
                waiting.append(content)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], names=["id", "hash", "start", "end"]
        )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept, ranges = [], [], [], []
        for hash_, text, found in zip(*(batch.column(i) for i in (1, 2, 3))):
            words = (text.as_py() or "").encode().split()
            drop = np.zeros(len(words) + 1, np.int64)
            # Rows with one id have their ranges together.
            spans = [s for s in found.as_py() or [] if s["hash"] == hash_.as_py()]
            ranges.append([{"start": s["start"], "end": s["end"]} for s in spans])
            for span in spans:
                drop[span["start"]] += 1
                drop[span["end"]] -= 1
            stay = np.cumsum(drop[:-1]) == 0
            counts.append(len(words))
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join(w for w, s in zip(words, stay.tolist()) if s).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(ranges, _SPANS), pa.array(kept, pa.string())],
            names=["id", "n_words", "n_removed", "spans", "kept"],
        )


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, spans``: the word ranges of each document that an earlier one has.

    A range has ``hash, start, end``; ``hash`` is the XXH64 of the text, for
    ids with several rows. Ranges may overlap; documents without any are
    absent.
    """
    found = (
        shared_stretches(_rows(docs, id_column, text_column))
        .repartition("shard")
        .sortWithinPartitions("shard", "id")
        .mapInArrow(_repeated, "id bigint, hash bigint, start bigint, end bigint")
    )
    return found.groupBy("id").agg(F.collect_set(F.struct("hash", "start", "end")).alias("spans"))


def shared_stretches(rows: DataFrame) -> DataFrame:
    """The stretches of text to compare, with the shard in which each meets its like."""
    known = rows.where(F.col("id").isNotNull() & F.col("text").isNotNull())
    reached = known.select("id", "text").mapInArrow(_shards, "id bigint, shard bigint, n bigint")
    shared = (
        reached.groupBy(F.col("shard").alias("of"))
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.sum("n").alias("n"))
        .where(F.col("first") < F.col("last"))
        .select("of", (F.col("n") > MOST_STRETCHES).alias("is_large"))
    )
    # The hashed key has both sides shuffled, so that a hot shard's rows can be split.
    on = (F.col("shard") == F.col("of")) & (F.xxhash64("shard") == F.xxhash64("of"))
    digests = known.select("id", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy(F.col("digest").alias("of")).agg(F.min("id").alias("first"))
    same = (F.col("digest") == F.col("of")) & (F.xxhash64("digest") == F.xxhash64("of"))
    copies = digests.join(first, same).where(F.col("first") < F.col("id"))
    wanted = (
        reached.join(shared, on)
        .select("id", "shard", "is_large", F.lit(None).cast("binary").alias("digest"))
        .unionByName(copies.select("id", F.lit(None).cast("bigint").alias("shard"), F.lit(False).alias("is_large"), "digest"))
        .groupBy(F.col("id").alias("in"))
        .agg(
            F.collect_set("shard").alias("shards"),
            F.collect_set(F.when(F.col("is_large"), F.col("shard"))).alias("large"),
            F.collect_set("digest").alias("copied"),
        )
    )
    # A left join, like the one that removes the passages: Spark then shuffles the texts once for both.
    return (
        rows.join(wanted, F.col("id") == F.col("in"), "left")
        .select("id", "hash", "text", "shards", "large", "copied")
        .mapInArrow(_stretches, _STRETCH_SQL)
    )


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(text_column).cast("string")
    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_words, n_removed, spans, kept`` of every row; ``kept`` has the other words joined by one space."""
    spans = repeated_spans(docs, id_column, text_column).withColumnRenamed("id", "in")
    rows = _rows(docs, id_column, text_column)
    return (
        rows.join(spans, F.col("id") == F.col("in"), "left")
        .select("id", "hash", "text", "spans")
        .mapInArrow(_remove, "id bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept string")
    )
