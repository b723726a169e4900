"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in segments, forwards and backwards,
and gives each position a probability for every language it has learned. A
document's probabilities are the means over all its positions. Its language
is the most likely one; a text without a letter, or a null one, has the
language ``und`` (undetermined) and the score 0.

The network is small and is trained with numpy, by backpropagation through
time, on a sample of labelled documents whose size is a parameter. The sample
is drawn by a hash of the id, evenly over the languages, and takes a piece
from anywhere in each text. Prediction reads every text whole, in Arrow
batches; very long texts are read in several calls.

Rows with a null language are not learned from. If there is none to learn
from, every document is ``und``. Repeated rows are judged alike, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import settled

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1_500
PIECE_CHARS = 128
SEGMENT_BYTES = 256
HIDDEN = 16
#: The share of the probability that a document's language must have for the document to be kept.
LEAST_SCORE = 0.5


@dataclass
class Gates:
    """One direction: byte tables and recurrent weights of the update gate, reset gate and candidate."""

    tables: np.ndarray  # (3, 256, hidden)
    weights: np.ndarray  # (3, hidden, hidden)
    out: np.ndarray  # (hidden, languages)


@dataclass
class Network:
    languages: list[str]
    directions: tuple[Gates, Gates]
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [p for g in self.directions for p in (g.tables, g.weights, g.out)] + [self.bias]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by way of tanh, which numpy has as a vector instruction."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1.0
    x *= 0.5
    return x


def _step(g: Gates, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what backpropagation needs: update, reset, recurrent part, candidate."""
    update = state @ g.weights[0]
    update += g.tables[0].take(symbols, axis=0)
    _sigmoid(update)
    reset = state @ g.weights[1]
    reset += g.tables[1].take(symbols, axis=0)
    _sigmoid(reset)
    recurrent = state @ g.weights[2]
    candidate = reset * recurrent
    candidate += g.tables[2].take(symbols, axis=0)
    np.tanh(candidate, out=candidate)
    new = state - candidate
    new *= update
    new += candidate
    return new, update, reset, recurrent, candidate


def _softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _gradients(net: Network, text: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions of ``text`` (time, batch)."""
    steps, batch = text.shape
    hidden = net.bias.shape[0] and net.directions[0].out.shape[0]
    runs = []
    for g, order in zip(net.directions, (range(steps), range(steps - 1, -1, -1))):
        state, states, kept = np.zeros((batch, hidden), np.float32), np.empty((steps, batch, hidden), np.float32), {}
        for t in order:
            new, *rest = _step(g, text[t], state)
            kept[t] = (state, *rest)
            states[t] = state = new
        runs.append((g, order, states, kept))
    error = _softmax(sum(states @ g.out for g, _, states, _ in runs) + net.bias)
    error[:, np.arange(batch), label] -= 1.0
    error /= steps * batch

    found = []
    by_byte = np.argsort(text, axis=None, kind="stable")
    present, starts = np.unique(text.ravel()[by_byte], return_index=True)
    for g, order, states, kept in runs:
        flat = error.reshape(-1, error.shape[-1])
        d_out = states.reshape(-1, hidden).T @ flat
        d_states = error @ g.out.T
        d_weights = np.zeros_like(g.weights)
        d_inputs = np.empty((3, steps, batch, hidden), np.float32)
        carried = np.zeros((batch, hidden), np.float32)
        for t in reversed(order):
            state, update, reset, recurrent, candidate = kept[t]
            d_new = d_states[t] + carried
            d_update = d_new * (state - candidate) * update * (1 - update)
            d_candidate = d_new * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_recurrent = d_candidate * reset
            carried = d_new * update
            for i, d in enumerate((d_update, d_reset, d_recurrent)):
                d_weights[i] += state.T @ d
                carried += d @ g.weights[i].T
            d_inputs[:, t] = d_update, d_reset, d_candidate
        d_tables = np.zeros_like(g.tables)
        d_tables[:, present] = np.add.reduceat(d_inputs.reshape(3, -1, hidden)[:, by_byte], starts, axis=1)
        found += [d_tables, d_weights, d_out]
    return [*found, error.sum(axis=(0, 1))]


def train(
    texts: list[bytes],
    labels: list[str],
    hidden: int = HIDDEN,
    passes: int = 400,
    batch: int = 128,
    steps: int = 64,
    rate: float = 0.01,
    seed: int = 0,
) -> Network:
    """Fit a network with Adam on random stretches of ``steps`` bytes of the texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    number = {lang: i for i, lang in enumerate(languages)}
    label = np.array([number[x] for x in labels])
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    directions = tuple(
        Gates(draw(3, 256, hidden, scale=0.3), draw(3, hidden, hidden, scale=hidden**-0.5), draw(hidden, len(languages), scale=0.1))
        for _ in range(2)
    )
    net = Network(languages, directions, np.zeros(len(languages), np.float32))
    # Short texts are repeated, so that every stretch is full.
    data = [np.frombuffer(t * (steps // len(t) + 1), dtype=np.uint8) for t in texts]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for n in range(1, passes + 1):
        chosen = rng.integers(len(data), size=batch)
        starts = [rng.integers(len(data[i]) - steps + 1) for i in chosen]
        text = np.stack([data[i][s : s + steps] for i, s in zip(chosen, starts)], axis=1)
        now = rate * (1 - n / (passes + 1))
        for p, d, (mean, square) in zip(net.parameters(), _gradients(net, text, label[chosen]), moments):
            mean += 0.1 * (d - mean)
            square += 0.01 * (d * d - square)
            p -= (now * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)).astype(np.float32)
    return net


def position_probabilities(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Probabilities (time, text, language) of byte arrays sorted from long to short.

    Only the first rows of a time step belong to texts that reach it; the
    others are left at zero.
    """
    sizes = np.array([len(t) for t in texts])
    reach = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    symbols = np.zeros((sizes[0], len(texts)), np.uint8)
    for i, t in enumerate(texts):
        symbols[: len(t), i] = t
    scores = np.zeros((*symbols.shape, len(net.languages)), np.float32)
    hidden = net.directions[0].out.shape[0]
    for g, order in zip(net.directions, (range(sizes[0]), range(sizes[0] - 1, -1, -1))):
        state = np.zeros((len(texts), hidden), np.float32)
        for t in order:
            n = reach[t]
            state[:n] = new = _step(g, symbols[t, :n], state[:n])[0]
            scores[t, :n] += new @ g.out
    for t, n in enumerate(reach):
        scores[t, :n] = _softmax(scores[t, :n] + net.bias)
    return scores


def _document_sums(net: Network, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the summed probabilities of its positions, and how many each language is likeliest for."""
    segments = [
        (np.frombuffer(text, np.uint8)[at : at + SEGMENT_BYTES], i)
        for i, text in enumerate(texts)
        for at in range(0, len(text), SEGMENT_BYTES)
    ]
    segments.sort(key=lambda s: -len(s[0]))
    sums = np.zeros((len(texts), len(net.languages)))
    counts = np.zeros_like(sums)
    at_once = max(64, 32_768 // max(8, len(net.languages)))
    for start in range(0, len(segments), at_once):
        part = segments[start : start + at_once]
        owners = [i for _, i in part]
        found = position_probabilities(net, [s for s, _ in part])
        np.add.at(sums, owners, found.sum(axis=0))
        likeliest = (found == found.max(axis=2, keepdims=True)) & (found > 0)
        np.add.at(counts, owners, likeliest.sum(axis=0))
    return sums, counts


def learn_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    id_column: str = "doc_id",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    piece_chars: int = PIECE_CHARS,
    **training,
) -> Network | None:
    """Train on about ``sample_per_language`` documents of each language of ``labelled``.

    The driver receives one piece of at most ``piece_chars`` characters per
    sampled document, whatever the size of the table.
    """
    text, language = F.col(text_column).cast("string"), F.col(language_column).cast("string")
    rows = labelled.where(language.isNotNull() & F.rlike(text, F.lit(r"\p{L}")))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy(language.alias("lang")).count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64(F.lit(7), F.col(id_column)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(sample_per_language / n))])
    start = F.pmod(F.xxhash64(F.lit(8), F.col(id_column)), F.greatest(F.length(text) - piece_chars, F.lit(0)) + 1)
    pieces = (
        rows.where(draw < F.element_at(share, language))
        .select(language.alias("lang"), F.substring(text, (start + 1).cast("int"), F.lit(piece_chars)).alias("piece"))
        .where(F.length("piece") > 0)
        .orderBy("lang", "piece")
        .collect()
    )
    if not pieces:
        return None
    return train([r["piece"].encode() for r in pieces], [r["lang"] for r in pieces], **training)


def identify_languages(
    docs: DataFrame, net: Network | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, lang, score, shares`` of every row.

    ``score`` is the pooled probability of ``lang``. ``shares`` tells for each
    language which share of the text's positions it is the likeliest for.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.when(F.rlike(text, F.lit(r"\p{L}")), text).alias("text"),
    )
    if net is None:
        return rows.select(
            "id", F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("map<string,double>").alias("shares")
        )
    shares_type = pa.map_(pa.string(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1)):
                sums, counts = _document_sums(net, texts)
                best = sums.argmax(axis=1)
                sizes = np.array([len(t) for t in texts])
                pooled = sums[np.arange(len(texts)), best] / np.maximum(sizes, 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.array([net.languages[b] if n else UNDETERMINED for b, n in zip(best, sizes)]),
                        pa.array(np.clip(pooled, 0.0, 1.0)),
                        pa.array(
                            [
                                [(lang, c / n) for lang, c in zip(net.languages, row) if c] if n else None
                                for row, n in zip(counts, sizes)
                            ],
                            shares_type,
                        ),
                    ],
                    names=["id", "lang", "score", "shares"],
                )
                done += len(texts)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang string, score double, shares map<string,double>")


def _slices(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= most_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def keep_identified(
    docs: DataFrame,
    net: Network | None,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """The rows of ``docs`` whose language can be told.

    Those judged ``und`` go, and those of which no language has ``least_score``
    of the probability: mostly texts of a word or two and mere codes. Rows
    that share an id stay if any of them does. Without a network only texts
    without letters go.
    """
    if net is None:
        return docs.where(F.rlike(F.col(text_column).cast("string"), F.lit(r"\p{L}")))
    untold = F.col("lang") == UNDETERMINED
    judged = identify_languages(docs, net, id_column, text_column)
    rejected = (
        judged.groupBy(F.col("id").alias("__id"))
        .agg(F.min(untold | (F.col("score") < least_score)).alias("all"))
        .where("all")
        .select("__id")
    )
    # Few ids are rejected; once they are stored, the planner knows their size and need not shuffle the texts.
    rejected = settled(rejected, "languages-rejected")
    return docs.join(rejected, F.col(id_column).eqNullSafe(F.col("__id")), "left_anti")
