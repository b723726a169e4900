"""Grouping the spelling variants of words.

Two words are near if one edit turns one into the other: a letter put in,
left out or replaced. Letters are dealt into groups, and a word's vector tells
how many letters of each group it has. One edit adds at most one to one count
and takes at most one from another, so a near word is found by walking a trie
of vectors with a budget of one surplus and one deficit. The words in the
leaves reached are then compared letter by letter.

The vocabulary grows with the corpus, so the top of the trie is dealt over
tasks. Its levels are chosen deep enough that no part holds more than a
bounded number of words. A word goes to the part of its own counts and to
those with one letter less; a pair meets in the part of the smaller counts of
both, and only there it is taken.

Rare and short words have no variants of their own. Null words count nowhere;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import settled

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: How many times as frequent a word's form must be.
FORM_RATIO = 5
LETTER_GROUPS = 16
#: Words that a part of the trie may hold before the next level is dealt out too.
PART_WORDS = 20_000

WORD = r"[A-Za-zÀ-ÿ]"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(
    docs: DataFrame, least_length: int = LEAST_LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, word`` for every run of Latin letters of at least that length, repeats included."""
    runs = F.regexp_extract_all(
        lower_ascii(F.col(text_column).cast("string")), F.lit(f"{WORD}{{{least_length},}}"), F.lit(0)
    )
    return docs.select(F.col(id_column).alias("id"), F.explode(runs).alias("word"))


def letter_counts(word: Column) -> Column:
    """How many letters of each group the word has; a letter's group is its code point modulo the groups."""
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    groups = ["".join(c for c in letters if ord(c) % LETTER_GROUPS == i) for i in range(LETTER_GROUPS)]
    return F.array(*[(F.length(word) - F.length(F.translate(word, g, ""))).cast("int") for g in groups])


def _dealt(words: DataFrame, levels: int) -> DataFrame:
    """The words by part of the trie; ``less`` is the level that gave up a letter, or -1."""
    top = [F.col("vector")[i].cast("string") for i in range(levels)]
    own = F.struct(F.lit(-1).alias("less"), F.concat_ws(",", *top).alias("part"))
    fewer = [
        F.when(
            F.col("vector")[i] > 0,
            F.struct(
                F.lit(i).alias("less"),
                F.concat_ws(",", *top[:i], (F.col("vector")[i] - 1).cast("string"), *top[i + 1 :]).alias("part"),
            ),
        )
        for i in range(levels)
    ]
    return words.select("word", "n", "vector", F.explode(F.array_compact(F.array(own, *fewer))).alias("to")).select(
        "to.part", "to.less", "word", "n", F.concat(F.array(F.lit(0)), F.slice("vector", levels + 1, LETTER_GROUPS)).alias("rest")
    )


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one letter put in, left out or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _reached(trie: dict, rest: tuple[int, ...], surplus: int, deficit: int) -> Iterator[list]:
    """The leaves whose counts exceed and fall short of ``rest`` by no more than the budget."""
    last = len(rest)
    waiting = [(trie, 0, surplus, deficit)]
    while waiting:
        node, level, more, fewer = waiting.pop()
        if level == last:
            yield node
            continue
        count = rest[level]
        if (below := node.get(count)) is not None:
            waiting.append((below, level + 1, more, fewer))
        if more and (below := node.get(count + 1)) is not None:
            waiting.append((below, level + 1, 0, fewer))
        if fewer and (below := node.get(count - 1)) is not None:
            waiting.append((below, level + 1, more, 0))


def _near_in_part(table: pa.Table) -> pa.Table:
    """The near pairs that belong to one part of the trie."""
    # One trie for the words that gave up no letter on the way here, one for the others.
    tries: tuple[dict, dict] = ({}, {})
    found: dict[str, list] = {"a": [], "a_n": [], "b": [], "b_n": []}
    for less, word, n, rest in zip(*(table.column(c).to_pylist() for c in ("less", "word", "n", "rest"))):
        # Each word meets those before it. A letter given up is one more than a word has that gave up none.
        gave = less >= 0
        for other_gave, trie in enumerate(tries):
            for leaf in _reached(trie, rest, 1 - other_gave, 1 - gave):
                for other_less, other, other_n in leaf:
                    if (less != other_less or not gave) and one_edit_apart(word, other):
                        for column, value in zip(found.values(), (word, n, other, other_n)):
                            column.append(value)
        node = tries[gave]
        for count in rest[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(rest[-1], []).append((less, word, n))
    return pa.table(found, pa.schema([("a", pa.string()), ("a_n", pa.int64()), ("b", pa.string()), ("b_n", pa.int64())]))


def near_pairs(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``a, a_n, b, b_n``: the pairs of near words among distinct ``word, n``, each pair once."""
    counted = settled(words.select("word", "n", letter_counts(F.col("word")).alias("vector")), "spelling-words")
    for levels in range(4, LETTER_GROUPS + 1, 2):
        dealt = _dealt(counted, levels)
        if dealt.groupBy("part").count().where(F.col("count") > part_words).isEmpty():
            break
    return dealt.groupBy("part").applyInArrow(_near_in_part, "a string, a_n bigint, b string, b_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the last word that one reaches by going from form to form."""
    current = settled(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = current.join(ahead, "root", "left").select("word", "root", "further")
        if longer.where("further is not null").isEmpty():
            return current
        # Each round doubles the way that a root is ahead of its word.
        current = settled(longer.select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")


def group_variants(
    words: DataFrame,
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    form_ratio: float = FORM_RATIO,
) -> DataFrame:
    """The variants among the words of a column ``word`` with a row per occurrence.

    One row per word of at least ``least_length`` letters and ``least_count``
    occurrences: ``word, form, root, n, n_near, form_n``. ``n`` is its number
    of occurrences and ``n_near`` that of its near words. Its ``form`` is the
    most frequent near word (the first in code-point order among equals), if
    that is at least ``form_ratio`` times as frequent. ``root`` is the form
    of the form and so on, or the word itself.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = settled(counted.where(F.col("n") >= least_count), "spelling-counts")
    pairs = near_pairs(counted)
    sides = F.explode(
        F.array(
            F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word")).alias("near")),
            F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("word")).alias("near")),
        )
    )
    near = (
        pairs.select(sides.alias("side"))
        .groupBy("side.word", "side.n")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min("side.near").alias("best"))
        .withColumn("taken", -F.col("best.less") >= form_ratio * F.col("n"))
        .select(
            "word", "n_near",
            F.when(F.col("taken"), F.col("best.word")).alias("form"),
            F.when(F.col("taken"), -F.col("best.less")).alias("form_n"),
        )
    )
    near = settled(near, "spelling-near")
    roots = _roots(near.where("form is not null"))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
