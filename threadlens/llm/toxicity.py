"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over all words of the examples. Each word's weight is
raised by the log-likelihood ratio of its counts in toxic and other examples,
where texts that are equal count once: a word that tells the two apart weighs
most, and no word is left out. The nearest examples by cosine are found
exactly. Many texts are compared with all examples at once: the words that many
examples have go through one matrix product, the others through an inverted
index, and the few examples that can be among the nearest are compared again in
double precision. The examples vote by similarity, together with the share of
toxic texts among the examples without words, and the vote is calibrated on up
to 1,000 of the examples, each scored without itself.

The examples are a sample of the labelled rows of a stated size, drawn by a
hash of the id; they are all that the driver and the tasks hold. The driver
only passes them on: they are indexed and calibrated in tasks. Every text is
scored whole. Null and empty texts have no known word and take the score of
such examples, as do all texts if there are no labels. Repeated rows are
scored alike; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.storage import settled

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
#: Examples per row when similarities are laid out in rows; the best of each column bound the nearest.
BLOCK = 1024
#: A word is common if more than one in so many examples has it.
COMMON = 16
#: Texts that are compared with the examples at once.
TOGETHER = 256
#: Room for rounding where similarities in single precision are compared.
SLACK = 1e-4
#: Examples that the vote is calibrated on.
MAX_CALIBRATED = 1_000

words_of = re.compile(r"\w+").findall


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse unit vectors.

    The vectors are laid end to end: example ``i`` has the next ``sizes[i]``
    of ``words`` with their ``weights``. Words that many examples have keep a
    weight for every example, the others a list of the examples that have them.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray, weights: np.ndarray, n_words: int):
        n = len(sizes)
        owners = np.repeat(np.arange(n, dtype=np.min_scalar_type(n)), sizes)
        by_word = np.argsort(words, kind="stable")
        having = np.bincount(words, minlength=n_words)
        common = np.flatnonzero(having * COMMON > n)
        self.row = np.full(n_words, -1, np.int32)
        self.row[common] = np.arange(len(common))
        rows = self.row[words]
        self.dense = np.zeros((len(common), -(-n // BLOCK) * BLOCK), np.float32)
        self.dense[rows[rows >= 0], owners[rows >= 0]] = weights[rows >= 0]

        rare = by_word[rows[by_word] < 0]
        self.places, self.values = owners[rare].astype(np.int32), weights[rare].astype(np.float32)
        self.postings = np.append(0, np.cumsum(np.where(self.row < 0, having, 0)))

        in_place = by_word[np.argsort(owners[by_word], kind="stable")]
        self.words, self.weights = words[in_place].astype(np.int32), weights[in_place]
        self.starts = np.append(0, np.cumsum(sizes))
        self.query = np.zeros(n_words)

    def search(self, words: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> list[tuple[float, int]]:
        """The ``k`` most similar examples as (similarity, number), without ``skip`` and those of similarity 0.

        Equally similar examples come in the order of their numbers.
        """
        return next(self.search_all([(words, weights)], k, [skip]))

    def search_all(
        self, queries: Sequence[tuple[np.ndarray, np.ndarray]], k: int, skips: Sequence[int]
    ) -> Iterator[list[tuple[float, int]]]:
        """What ``search`` finds for each query, given as its words and their weights."""
        common = np.zeros((len(queries), len(self.dense)), np.float32)
        for one, (words, weights) in zip(common, queries):
            rows = self.row[words]
            one[rows[rows >= 0]] = weights[rows >= 0]
        for (words, weights), skip, sums in zip(queries, skips, common @ self.dense):
            if not len(words) or not len(sums):
                yield []
                continue
            rare = self.row[words] < 0
            starts, ends = self.postings[words[rare]], self.postings[words[rare] + 1]
            at, _ = _ranges(starts, ends)
            added = self.values[at] * np.repeat(weights[rare].astype(np.float32), ends - starts)
            sums += np.bincount(self.places[at], added, minlength=len(sums))
            if skip >= 0:
                sums[skip] = 0.0
            # The best of k columns are k examples, so the nearest k are no less similar.
            best = sums.reshape(-1, BLOCK).max(axis=0)
            least = np.partition(best, -k)[-k] - SLACK if k <= BLOCK else 0.0
            near = np.flatnonzero(sums > max(least, 0.0))
            found = self._similarities(words, weights, near)
            order = np.lexsort((near, -found))[:k]
            yield list(zip(found[order].tolist(), near[order].tolist()))

    def _similarities(self, words: np.ndarray, weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
        """The similarity of a query to ``examples``, which have words."""
        if not len(examples):
            return np.zeros(0)
        self.query[words] = weights
        at, heads = _ranges(self.starts[examples], self.starts[examples + 1])
        found = np.add.reduceat(self.query[self.words[at]] * self.weights[at], heads)
        self.query[words] = 0.0
        return found


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, one range after the other, and where each begins among them."""
    sizes = ends - starts
    heads = np.cumsum(sizes) - sizes
    return np.repeat(starts - heads, sizes) + np.arange(sizes.sum()), heads


class ToxicityModel:
    """The words with their weights, the examples and the calibration.

    The examples are laid end to end like those of the index, with ``times``
    saying how often a text has each of its words. The index is many times as
    large as what it is built from, so it is built where texts are scored.
    """

    def __init__(
        self,
        known: pa.Array,
        word_weights: np.ndarray,
        sizes: np.ndarray,
        words: np.ndarray,
        times: np.ndarray,
        toxic: np.ndarray,
        ids: list,
        k: int = NEIGHBOURS,
    ):
        self.known, self.word_weights = known, word_weights
        self.k = k
        told = np.flatnonzero(sizes)
        without = toxic[sizes == 0]
        self.rest = float((without.sum() + 0.1) / (len(without) + 1.0))
        self.toxic, self.ids = toxic[told].tolist(), [ids[i] for i in told]
        self.sizes, self.words = sizes[told], words
        self.times = times.astype(np.min_scalar_type(int(times.max(initial=1))))
        self.slope, self.offset = 1.0, 0.0

    @cached_property
    def number(self) -> dict[str, int]:
        # Frequent words come first, so that those looked up most lie close together in memory.
        order = np.argsort(-np.bincount(self.words, minlength=len(self.known)), kind="stable")
        return dict(zip(self.known.take(pa.array(order)).to_pylist(), order.tolist()))

    @cached_property
    def index(self) -> BlockMaxIndex:
        weights = (1 + np.log(self.times, dtype=np.float64)) * self.word_weights[self.words]
        if len(weights):
            starts = np.cumsum(self.sizes) - self.sizes
            weights /= np.repeat(np.sqrt(np.add.reduceat(weights * weights, starts)), self.sizes)
        return BlockMaxIndex(self.sizes, self.words, weights, len(self.word_weights))

    def __getstate__(self) -> bytes:
        # Every executor stores what it is sent.
        state = {name: value for name, value in vars(self).items() if name not in ("index", "number")}
        return zlib.compress(pickle.dumps(state), 1)

    def __setstate__(self, sent: bytes) -> None:
        vars(self).update(pickle.loads(zlib.decompress(sent)))

    def _nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], skips: Sequence[int]) -> Iterator[list[tuple[float, int]]]:
        """The nearest examples of each text, given as its words and how often it has them."""
        for first in range(0, len(texts), TOGETHER):
            queries = []
            for words, times in texts[first : first + TOGETHER]:
                weights = (1 + np.log(times, dtype=np.float64)) * self.word_weights[words]
                queries.append((words, weights / np.sqrt(weights @ weights)))
            yield from self.index.search_all(queries, self.k, skips[first : first + TOGETHER])

    def vote(self, nearest: list[tuple[float, int]]) -> float:
        """Log-odds of the weighted vote; the texts without words have one vote of weight 0.1."""
        weight = 0.1 + sum(s for s, _ in nearest)
        share = (0.1 * self.rest + sum(s * self.toxic[i] for s, i in nearest)) / weight
        share = min(max(share, 1e-3), 1 - 1e-3)
        return float(np.log(share / (1 - share)))

    def example_votes(self, numbers: list[int]) -> list[float]:
        """The votes on some of the examples, each without itself."""
        ends = np.cumsum(self.sizes)
        parts = [slice(ends[n] - self.sizes[n], ends[n]) for n in numbers]
        return [self.vote(near) for near in self._nearest([(self.words[p], self.times[p]) for p in parts], numbers)]

    def scores(self, texts: pa.Array) -> Iterator[tuple[float, list[tuple[float, int]]]]:
        """The score of each text, and its nearest examples."""
        for first in range(0, len(texts), TOGETHER):
            counted = [numbered_words(text or "", self.number) for text in texts[first : first + TOGETHER].to_pylist()]
            told = [(np.array(words), np.array(times)) for words, times in counted if words]
            found = self._nearest(told, [-1] * len(told))
            for words, _ in counted:
                nearest = next(found) if words else []
                score = float(1 / (1 + np.exp(-self.slope * self.vote(nearest) - self.offset))) if words else self.rest
                yield score, nearest


def numbered_words(text: str, number: dict[str, int]) -> tuple[list[int], list[int]]:
    """The numbers of the known words of a text, and how often it has each."""
    found = Counter(map(number.get, words_of(text.lower())))
    found.pop(None, None)
    return list(found), list(found.values())


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, held near (1, 0) by a weak penalty."""
    beta, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    design = np.column_stack([x, np.ones_like(x)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (p - y) + (beta - prior)
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        beta = beta - np.linalg.solve(curve, slope)
    return max(float(beta[0]), 1e-3), float(beta[1])


def _calibrate(spark: SparkSession, model: ToxicityModel) -> None:
    """Fit the slope and offset of the model to the votes on its own examples."""
    n = len(model.toxic)
    if len(set(model.toxic)) < 2:
        return
    held = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = held.value.example_votes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.float64())], names=["example", "vote"])

    # Every task builds the index first, which takes longer than the votes.
    chosen = spark.range(0, n, -(-n // MAX_CALIBRATED), numPartitions=2)
    votes = dict(sorted(map(tuple, chosen.mapInArrow(run, "example bigint, vote double").collect())))
    held.destroy()
    answers = [model.toxic[i] for i in votes]
    if len(set(answers)) == 2:
        model.slope, model.offset = _logistic_fit(np.array(list(votes.values())), np.array(answers, float))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """A model of about ``max_examples`` labelled documents, or all if there are fewer.

    ``labels`` has an id and a label of 0 or 1; rows without either are left
    out. Equal texts are one example; of contradicting labels the higher counts.
    """
    known = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label_column).cast("int").alias("toxic"))
    )
    share = min(1.0, max_examples / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    texts = docs.select(F.col(id_column).alias("doc"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    # The sample has a bounded number of rows of two numbers each.
    sample = texts.join(F.broadcast(drawn), F.col("doc") == F.col("id"))
    examples = settled(
        sample.groupBy(F.sha2("text", 256).alias("digest"))
        .agg(F.min("id").alias("id"), F.max("toxic").alias("toxic"), F.first("text").alias("text"))
        .drop("digest"),
        "toxicity-examples",
    )
    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    if not n0 or not n1:
        none = np.zeros(0, np.int32)
        known, sizes = pa.array([], pa.string()), np.zeros(n0 + n1, np.int64)
        return ToxicityModel(known, np.zeros(0), sizes, none, none, np.full(n0 + n1, int(n1 > 0)), [None] * (n0 + n1), neighbours)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = list(set(words_of(text.as_py().lower())))
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32())})

    n, a, b = F.lit(float(n0 + n1)), F.col("a"), F.col("b")

    def surprise(seen: Column, words: Column, texts: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen * n / (words * texts))).otherwise(0.0)

    likelihood_ratio = 2 * (
        surprise(a, a + b, n1) + surprise(b, a + b, n0) + surprise(n1 - a, n - a - b, n1) + surprise(n0 - b, n - a - b, n0)
    )
    # The driver holds the words of the sampled examples, not those of the corpus.
    weighed = (
        examples.select("toxic", "text")
        .mapInArrow(distinct_words, "word string, toxic int")
        .groupBy("word")
        .agg(F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b"))
        .select("word", (F.log(n / (a + b)) * (1 + F.greatest(likelihood_ratio, F.lit(0.0)))).alias("weight"))
        .where("weight > 0")  # a word of every example tells nothing
        .orderBy("word")
        .toArrow()
    )
    known = weighed["word"].combine_chunks()
    held = docs.sparkSession.sparkContext.broadcast(known)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {word: i for i, word in enumerate(held.value.to_pylist())}
        for batch in batches:
            found = [numbered_words(text.as_py(), number) for text in batch.column(2)]
            words, times = (pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in range(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), words, times], names=["id", "toxic", "words", "times"])

    kind = examples.schema["id"].dataType.simpleString()
    # Sorted before the words are counted: sorting reads its input twice.
    rows = examples.select("id", "toxic", "text").orderBy("id").mapInArrow(count_words, f"id {kind}, toxic int, words array<int>, times array<int>").toArrow()
    held.destroy()
    words, times = (rows[c].combine_chunks() for c in ("words", "times"))
    model = ToxicityModel(
        known,
        weighed["weight"].to_numpy(),
        words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
        words.flatten().to_numpy(),
        times.flatten().to_numpy(),
        rows["toxic"].to_numpy(),
        rows["id"].to_pylist(),
        neighbours,
    )
    del rows, words, times
    _calibrate(docs.sparkSession, model)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, score, evidence`` of every row.

    ``evidence`` lists the ids of the nearest examples that share the
    verdict, the most similar first.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            scores, evidence = [], []
            for score, nearest in model.scores(batch.column(1)):
                scores.append(score)
                evidence.append([str(model.ids[i]) for _, i in nearest if model.toxic[i] == (score >= 0.5)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))],
                names=["id", "score", "evidence"],
            )

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double, evidence array<string>")
