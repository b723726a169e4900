"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes: those of a space and the text. Where a
token of each ends at the same byte, a group ends. A link joins two tokens
whose bytes overlap; a pair of ids counts as many documents as hold it linked.

The pairs form an inverted index. Documents are numbered within blocks of
bounded size, and a pair has for each block a compressed bitmap of the
documents that link it. Links that occur more than once there are counted by
planes: the plane of weight ``w`` holds the documents whose further links
have that bit. Blocks hold different documents, so the union of a pair's
bitmaps is their sequence and their popcounts add up to its documents. The
counts then go back along the postings: each bitmap hands its pair's count to
the documents in it.

Words repeat, so each worker remembers the tokens and links of the stretches
between spaces that it has met. A stretch starts with a space after a
character that is no white space; neither tokenizer has a token across such a
place, which is checked for the second one when its model is read.

A text is left without tokens if it is null or empty, or if the tokens of
either tokenizer don't spell it exactly. Repeated rows are documents of their
own, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import settled

#: Characters after which a block of documents ends, and the most documents it holds.
BLOCK_CHARS = 12_000_000
BLOCK_DOCS = 1 << 16
#: Characters of text that a worker aligns at once, unless one text has more.
SLICE_CHARS = 1_000_000
#: Bytes of stretches, ids and links that a worker remembers before it starts anew.
REMEMBERED_BYTES = 150_000_000

# From a space to the next one that follows a character other than white space.
_STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")

POSTINGS = "block bigint, a int, b int, weight int, counted boolean, n int, docs binary"
DOCUMENTS = "place int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


class Alignment(NamedTuple):
    """``documents``: a row per text. ``pairs``: ``a, b, documents, links, best`` per pair of ids."""

    documents: DataFrame
    pairs: DataFrame


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: itself where it prints, else from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Stretches:
    """The tokens and links of stretches of text, remembered."""

    def __init__(self, byte_level_json: str, pieces_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_level_json)
        self.first.encode_special_tokens = True
        special = {t["content"] for t in json.loads(byte_level_json)["added_tokens"]}
        vocabulary = self.first.get_vocab(with_added_tokens=True)
        value = byte_values()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = token.encode() if token in special else bytes(map(value.__getitem__, token))

        self.second = second = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        self.second_bytes = []
        for i in range(second.get_piece_size()):
            piece = second.id_to_piece(i).replace("▁", " ")
            self.second_bytes.append(bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.encode())
            if re.search(r"\S ", piece):
                raise ValueError(f"piece {i} goes on after a space, so texts can't be cut at spaces")
        self.lone_space = second.piece_to_id("▁")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.links, self.ends = array("q"), array("q", [0])
        #: Per stretch: tokens of each, groups; -1 if the tokens don't spell it.
        self.counts = array("q")
        self.held = 0

    def learn(self, texts: list[str]) -> None:
        if not texts:
            return
        first = self.first.encode_batch_fast(texts, add_special_tokens=False)
        # The second tokenizer puts a space before the text by itself, but not before an empty one.
        second = self.second.encode([t[1:] for t in texts], num_threads=1)
        for text, one, two in zip(texts, first, second):
            one, two, spelled = one.ids, two or [self.lone_space], text.encode()
            self.number[text] = len(self.groups)
            if all(
                b"".join(map(table.__getitem__, ids)) == spelled
                for table, ids in ((self.first_bytes, one), (self.second_bytes, two))
            ):
                groups, n_groups = self._align(one, two)
                self.counts.extend((len(one), len(two), n_groups))
            else:
                groups = b""
                self.counts.extend((-1, -1, -1))
            self.groups.append(groups)
            self.ends.append(len(self.links))
            self.held += 200 + 4 * len(text) + len(groups) + 8 * (len(one) + len(two))

    def _align(self, one: list[int], two: list[int]) -> tuple[bytes, int]:
        """Adds the links of one stretch; its groups as text, and their number."""
        width, link = len(self.second_bytes), self.links.append
        i = j = from_i = from_j = 0
        end_i, end_j = len(self.first_bytes[one[0]]), len(self.second_bytes[two[0]])
        groups = []
        while True:
            link(one[i] * width + two[j])
            if end_i == end_j:
                i += 1
                j += 1
                groups.append(f"{','.join(map(str, one[from_i:i]))}|{','.join(map(str, two[from_j:j]))}")
                if i == len(one):
                    return ";".join(groups).encode(), len(groups)
                from_i, from_j = i, j
                end_i += len(self.first_bytes[one[i]])
                end_j += len(self.second_bytes[two[j]])
            elif end_i < end_j:
                i += 1
                end_i += len(self.first_bytes[one[i]])
            else:
                j += 1
                end_j += len(self.second_bytes[two[j]])

    def of(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """Per text its numbers and digest; then all links, and the text that each belongs to."""
        if self.held > REMEMBERED_BYTES:
            self.forget()
        cut = [_STRETCH.findall(" " + t) if t else [] for t in texts]
        self.learn(list({s for stretches in cut for s in stretches if s not in self.number}))
        sizes = np.array([len(c) for c in cut])
        found = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        counts = np.array(self.counts, dtype=np.int64).reshape(-1, 3)[found]
        spelled = np.bincount(owner, counts[:, 0] < 0, len(texts)) == 0
        numbers = [np.bincount(owner, c, len(texts)).astype(np.int64) * spelled for c in counts.T]
        ends = np.array(self.ends, dtype=np.int64)
        begin, n_links = ends[found], (ends[found + 1] - ends[found]) * spelled[owner]
        places = np.cumsum(n_links)
        at = np.arange(places[-1] if len(places) else 0) + np.repeat(begin - places + n_links, n_links)
        numbers.append(np.bincount(owner, n_links, len(texts)).astype(np.int64))
        digests, start = [], 0
        for size, good in zip(sizes.tolist(), (spelled & (sizes > 0)).tolist()):
            joined = b";".join(map(self.groups.__getitem__, found[start : start + size].tolist())) if good else b""
            digests.append(hashlib.sha256(joined).hexdigest() if good else "")
            start += size
        return [*numbers, digests], np.array(self.links, dtype=np.int64)[at], np.repeat(owner, n_links)


_STRETCHES: dict[str, Stretches] = {}


def _stretches(key: str, files) -> Stretches:
    """The worker's memory, which lives from one task to the next."""
    if key not in _STRETCHES:
        _STRETCHES.clear()
        _STRETCHES[key] = Stretches(*files.value)
    return _STRETCHES[key]


def _bitmaps(pairs: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """The pairs, their numbers of documents and their bitmaps, for entries sorted by pair and place.

    A bitmap is written as the places themselves (16 bits each) or as one bit
    for each document of the block, whichever is shorter.
    """
    found, starts, n = np.unique(pairs, return_index=True, return_counts=True)
    bits = (size + 7) // 8
    short = 2 * n <= bits
    kept = places[np.repeat(short, n)].astype("<u2")
    offsets = np.concatenate([[0], np.cumsum(2 * n[short])]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(kept.tobytes())]
    yield found[short], n[short], pa.Array.from_buffers(pa.binary(), int(short.sum()), buffers)
    full = []
    for start, count in zip(starts[~short].tolist(), n[~short].tolist()):
        flags = np.zeros(size, np.uint8)
        flags[places[start : start + count]] = 1
        full.append(np.packbits(flags).tobytes())
    yield found[~short], n[~short], pa.array(full, pa.binary())


def _block_postings(block: int, keys: np.ndarray, size: int, width: int) -> Iterator[dict[str, pa.Array]]:
    """The postings of a block whose links are given as ``pair << 16 | place``."""
    entries, times = np.unique(keys, return_counts=True)
    pairs, places, more = entries >> 16, entries & 0xFFFF, times - 1
    planes = [(1, True, slice(None))]
    planes += [(1 << k, False, (more >> k) & 1 == 1) for k in range(int(more.max(initial=0)).bit_length())]
    for weight, counted, held in planes:
        for found, n, docs in _bitmaps(pairs[held], places[held], size):
            for at in range(0, len(found), 50_000):
                part = slice(at, at + 50_000)
                rows = len(found[part])
                yield {
                    "block": pa.array(np.full(rows, block)),
                    "a": pa.array((found[part] // width).astype(np.int32)),
                    "b": pa.array((found[part] % width).astype(np.int32)),
                    "weight": pa.array(np.full(rows, weight, np.int32)),
                    "counted": pa.array(np.full(rows, counted)),
                    "n": pa.array(n[part].astype(np.int32)),
                    "docs": docs[part],
                }


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    held, chars = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= SLICE_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def index_links(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of documents (with ``place``) and postings (with ``a`` and ``b``), stored in the shared folder."""
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as two:
        contents = one.read(), two.read()
    key = hashlib.sha256(contents[0].encode() + contents[1]).hexdigest()
    files = docs.sparkSession.sparkContext.broadcast(contents)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {DOCUMENTS}, {POSTINGS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _stretches(key, files)
        width, names, kinds = len(known.second_bytes), None, None
        block, size, chars, keys = TaskContext.get().partitionId() << 24, 0, 0, []

        def filled(made: dict[str, pa.Array]) -> pa.RecordBatch:
            rows = len(next(iter(made.values())))
            return pa.RecordBatch.from_arrays(
                [made[c] if c in made else pa.nulls(rows, kind) for c, kind in zip(names, kinds)], names=names
            )

        for batch in batches:
            if names is None:
                kinds = [batch.schema.field(0).type, pa.int32(), *[pa.int64()] * 4, pa.string()]
                kinds += [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int32(), pa.binary()]
                names = ["id", *[c.split()[0] for c in f"{DOCUMENTS}, {POSTINGS}".split(", ")]]
            done = 0
            for texts in _slices(batch.column(1)):
                at = 0
                while at < len(texts):
                    part = texts[at : at + BLOCK_DOCS - size]
                    numbers, links, owner = known.of(part)
                    keys.append(links << 16 | (owner + size))
                    made = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), map(pa.array, numbers)))
                    yield filled(made | {
                        "id": batch.column(0).slice(done, len(part)),
                        "place": pa.array(np.arange(size, size + len(part), dtype=np.int32)),
                        "block": pa.array(np.full(len(part), block)),
                    })
                    done += len(part)
                    at += len(part)
                    size += len(part)
                    chars += sum(map(len, part))
                    if chars >= BLOCK_CHARS or size == BLOCK_DOCS:
                        yield from map(filled, _block_postings(block, np.concatenate(keys), size, width))
                        block, size, chars, keys = block + 1, 0, 0, []
        if keys:
            yield from map(filled, _block_postings(block, np.concatenate(keys), size, width))

    return settled(rows.mapInArrow(run, schema), "alignment")


def _hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per document of what its pairs hand out; the rows of a block follow one another."""
    current, sums = None, None

    def result() -> pa.RecordBatch:
        held = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_pydict({
            "block": pa.array(np.full(len(held), current)),
            "place": pa.array(held.astype(np.int32)),
            "n_best": pa.array(sums[1][held].astype(np.int64)),
            "count_sum": pa.array(sums[0][held].astype(np.int64)),
        })

    for batch in batches:
        blocks, weight, n, documents, best = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "weight", "n", "documents", "best")
        )
        docs = batch.column("docs").to_pylist()
        starts = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(docs)]):
            if blocks[start] != current:
                if current is not None:
                    yield result()
                current, sums = blocks[start], np.zeros((2, BLOCK_DOCS))
            places = [
                np.frombuffer(d, "<u2") if len(d) == 2 * count else np.flatnonzero(np.unpackbits(np.frombuffer(d, np.uint8)))
                for d, count in zip(docs[start:end], n[start:end].tolist())
            ]
            at, part = np.concatenate(places), slice(start, end)
            for total, handed in zip(sums, (documents[part] * weight[part], best[part] * weight[part])):
                total += np.bincount(at, np.repeat(handed.astype(float), n[part]), BLOCK_DOCS)
    if current is not None:
        yield result()


def align_tokenizers(
    docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text_column: str = "text"
) -> Alignment:
    """Align a byte-level BPE tokenizer (a JSON file) with a piece tokenizer (a model file).

    ``documents`` has for every row ``id``, the numbers of tokens of each
    (``n_a, n_b``), of groups and links, ``n_best`` (links whose pair has the
    highest count of all pairs with its first id, ties included),
    ``count_sum`` (the counts of all its links) and ``groups_sha256``, the
    digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    """
    index = index_links(docs, byte_level, pieces, id_column, text_column)
    postings = index.where("a is not null")
    counts = postings.groupBy("a", "b").agg(
        F.sum(F.when(F.col("counted"), F.col("n")).otherwise(0)).alias("documents"),
        F.sum(F.col("weight").cast("bigint") * F.col("n")).alias("links"),
    )
    counts = settled(counts, "alignment-pairs")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    pairs = counts.join(highest, "a").select(
        "a", "b", "documents", "links", (F.col("documents") == F.col("highest")).alias("best")
    )
    handed = (
        postings.join(pairs.select("a", "b", "documents", F.col("best").cast("int").alias("best")), ["a", "b"])
        .select("block", "weight", "n", "docs", "documents", "best")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_hand_out, "block bigint, place int, n_best bigint, count_sum bigint")
    )
    found = index.where("place is not null").join(handed, ["block", "place"], "left")
    return Alignment(
        found.select(
            "id", "n_a", "n_b", "n_groups", "n_links",
            F.coalesce("n_best", F.lit(0)).alias("n_best"),
            F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
            "groups_sha256",
        ),
        pairs,
    )
