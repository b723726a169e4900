"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens by the vocabulary's split pattern, and each
pre-token is merged on its own, always the leftmost pair of the lowest rank.
The pairs wait in a rank queue: one bucket of positions for each rank, and a
two-level bitmap of the buckets in use, so that the next rank is found by two
find-first-set steps whatever the length of the pre-token. Merged tokens form
a linked list, and an entry whose pair has changed meanwhile is skipped. The
pre-tokens that a batch has not met before are laid end to end, with a
barrier between them, and share one run of the queue.

Null texts are encoded as empty ones. The work for a text grows with its
length, also where the whole text is a single pre-token. Repeated rows are
encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Bytes of pre-tokens and ids that a Python worker remembers before it starts anew.
REMEMBERED_BYTES = 120_000_000
#: Longer pre-tokens are not remembered; they hardly ever come again.
LONGEST_REMEMBERED = 256
#: Characters of text that a worker holds as pre-tokens at once, unless one text has more.
SLICE_CHARS = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line), by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks are not consecutive from 0")
    return [ranked[i] for i in range(len(ranked))]


class Merger:
    """Merges bytes to tokens with a queue of pairs by rank."""

    def __init__(self, tokens: list[bytes]):
        rank = {token: i for i, token in enumerate(tokens)}
        self.first = np.array([rank[bytes([b])] for b in range(256)], dtype=np.int64)
        # The rank that a pair of adjacent tokens merges to.
        self.pairs = {
            (rank[t[:cut]] << 32) | rank[t[cut:]]: i
            for i, t in enumerate(tokens)
            for cut in range(1, len(t))
            if t[:cut] in rank and t[cut:] in rank
        }
        # The same for pairs of bytes, by both bytes.
        self.byte_pairs = np.array(
            [rank.get(bytes([a, b]), -1) for a in range(256) for b in range(256)], dtype=np.int64
        )
        self.buckets: list[list[int]] = [[] for _ in tokens]
        self.groups = [0] * (len(tokens) // 256 + 1)

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The token ids of each piece."""
        get, buckets, groups = self.pairs.get, self.buckets, self.groups
        # Piece i is followed by a barrier, an id of -1 that no pair contains.
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        text = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.int64)
        owners = np.repeat(np.arange(len(pieces)), sizes)
        at = np.arange(len(text)) + owners
        placed = np.full(len(text) + len(pieces), -1, dtype=np.int64)
        placed[at] = self.first[text]
        owner = np.repeat(np.arange(len(pieces)), sizes + 1).tolist()
        ids = placed.tolist()
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))

        same = owners[1:] == owners[:-1]
        ranks = np.where(same, self.byte_pairs[(text[:-1] << 8) | text[1:]], -1) if len(text) else text
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        found, starts = np.unique(ranks[order], return_index=True)
        for r, positions in zip(found.tolist(), np.split(at[order], starts[1:])):
            buckets[r] = positions.tolist()
            groups[r >> 8] |= 1 << (r & 255)
        used = sum(1 << g for g in {r >> 8 for r in found.tolist()})

        def wait(r: int, position: int) -> None:
            nonlocal used
            if not buckets[r]:
                groups[r >> 8] |= 1 << (r & 255)
                used |= 1 << (r >> 8)
            buckets[r].append(position)

        while used:
            group = (used & -used).bit_length() - 1
            bits = groups[group]
            r = group << 8 | (bits & -bits).bit_length() - 1
            groups[group] = bits & (bits - 1)
            if not groups[group]:
                used &= used - 1
            waiting, buckets[r] = buckets[r], []
            waiting.sort()
            held = -1  # the piece in which a lower rank has come up and goes first
            for at in waiting:
                left = ids[at]
                nxt = after[at]
                if left < 0 or (right := ids[nxt]) < 0 or get(left << 32 | right) != r:
                    continue  # stale: one of the two was merged elsewhere
                if owner[at] == held:
                    wait(r, at)
                    continue
                ids[at] = r
                ids[nxt] = -2
                far = after[at] = after[nxt]
                before[far] = at
                if (right := ids[far]) >= 0 and (new := get(r << 32 | right)) is not None:
                    wait(new, at)
                    if new < r:
                        held = owner[at]
                near = before[at]
                if near >= 0 and (left := ids[near]) >= 0 and (new := get(left << 32 | r)) is not None:
                    wait(new, near)
                    if new < r:
                        held = owner[at]

        merged = np.array(ids, dtype=np.int64)
        kept = merged >= 0
        ends = np.cumsum(np.bincount(np.array(owner, dtype=np.int64)[kept], minlength=len(pieces)))
        return np.split(merged[kept].astype(np.uint32), ends[:-1]) if pieces else []


def _gather(table: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table's entries for ``ids``, joined, and the length of each."""
    begin = offsets[ids]
    sizes = offsets[ids + 1] - begin
    ends = np.cumsum(sizes)
    where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + sizes, sizes)
    return table[where], sizes


def _joined(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])])
    return np.frombuffer(b"".join(entries), dtype=np.uint8), offsets


class Codec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.merger = Merger(tokens)
        self.tokens = _joined(tokens)
        self.decimals = _joined([b"%d," % i for i in range(len(tokens))])
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        cut = [self.split(text) for text in texts]
        known = self.known
        if self.held > REMEMBERED_BYTES:
            known.clear()
            self.held = 0
        new = list({piece for pieces in cut for piece in pieces if piece not in known})
        for ids, piece in zip(self.merger.encode([p.encode() for p in new]), new):
            known[piece] = ids.tobytes()
        found = [
            np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype=np.uint32) for pieces in cut
        ]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
            else:
                self.held += 180 + 2 * len(piece) + len(known[piece])
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return _gather(*self.tokens, ids)[0].tobytes()

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers joined by commas."""
        return _gather(*self.decimals, ids)[0].tobytes()[:-1]


_CODECS: dict[str, Codec] = {}


def slices(texts: pa.Array, most_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, some at a time; null ones as empty."""
    held, chars = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= most_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held


def _codec(key: str, tokens, pattern: str) -> Codec:
    """The worker's codec, which lives from one task to the next.

    ``key`` is a digest of the tokens and the pattern, so that no other
    vocabulary is taken for this one.
    """
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(tokens.value, pattern)
    return _CODECS[key]


def encode_documents(
    docs: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """``id, tokens`` of every row: the text's token ids.

    ``vocabulary`` is the path of a rank file on the driver, which reads and
    broadcasts it; its size does not depend on the corpus.
    """
    return _over_texts(
        docs, vocabulary, id_column, text_column, pattern, "tokens array<int>",
        lambda codec, ids: {"tokens": pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))},
    )


def round_trip(
    docs: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256, exact`` of every row.

    The digests are of the decimal ids joined by commas and of the bytes
    decoded from the ids; ``exact`` tells whether those are the text's bytes.
    """

    def digests(codec: Codec, ids: Iterable[np.ndarray]) -> dict[str, pa.Array]:
        return {
            "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(codec.decimal(i)).hexdigest() for i in ids]),
            "decoded_sha256": pa.array([hashlib.sha256(codec.decode(i)).hexdigest() for i in ids]),
        }

    return _over_texts(
        docs, vocabulary, id_column, text_column, pattern,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests,
    )


def _over_texts(docs, vocabulary, id_column, text_column, pattern, returned, columns) -> DataFrame:
    spark: SparkSession = docs.sparkSession
    ranked = read_ranks(vocabulary)
    key = hashlib.sha256(repr((ranked, pattern)).encode()).hexdigest()
    tokens = spark.sparkContext.broadcast(ranked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(key, tokens, pattern)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                made = columns(codec, codec.encode(texts))
                yield pa.RecordBatch.from_pydict({"id": batch.column(0).slice(done, len(texts)), **made})
                done += len(texts)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {returned}")


def decode_documents(
    encoded: DataFrame, vocabulary: str, id_column: str = "id", tokens_column: str = "tokens"
) -> DataFrame:
    """``id, text`` of every row of token ids; bytes that are not UTF-8 become U+FFFD."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _joined(tokens.value)
        for batch in batches:
            texts = [
                None if ids.as_py() is None
                else _gather(*table, ids.values.to_numpy(zero_copy_only=False).astype(np.int64))[0].tobytes().decode(errors="replace")
                for ids in batch.column(1)
            ]
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "text": pa.array(texts, pa.string())})

    rows = encoded.select(F.col(id_column).alias("id"), F.col(tokens_column).alias("tokens"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")
