"""Full-text search over questions with a stored inverted index.

The index is a table of postings: how often each word occurs in each version of
a question. It is sorted by word and split over files by word and question, so
a search reads only the parts of the files that hold its words, and a word that
occurs in every question fills many files. Results are ranked by BM25.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.text import lower_words
from threadlens.session import stored

SEARCHES = ("Python 2.7", "SQL Server C#", "jQuery HTML5 café")
MOST_FOUND = 10
#: BM25: how soon further occurrences of a word stop to count, and how much long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

POSTINGS = "word string, question_id bigint, version bigint, length int, occurrences bigint"
TOTALS = "documents bigint, words bigint"


def counted_words(questions: DataFrame) -> DataFrame:
    """``question_id, version, length, postings`` of each version of the raw questions.

    ``postings`` has each distinct word with its ``occurrences``, and the empty
    word, under which all versions are found and counted. Words are counted in
    place, so no task holds those of many questions: sorted, each word begins
    where the one before it ends.
    """
    none = F.array().cast("array<string>")
    words = F.concat(F.coalesce(lower_words("Title"), none), F.coalesce(lower_words("Body"), none))
    documents = questions.select("Id", "Title", "Body").distinct().select(
        F.col("Id").alias("question_id"),
        F.xxhash64("Title", F.isnull("Title"), "Body", F.isnull("Body")).alias("version"),
        words.alias("words"),
    )
    ordered = documents.select(
        "question_id", "version", F.size("words").alias("length"), F.array_sort(F.concat(F.array(F.lit("")), "words")).alias("words")
    )
    begins = F.filter(
        F.sequence(F.lit(0), F.col("length")), lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1))
    )
    postings = F.transform(
        "begins",
        lambda begin, i: F.struct(
            F.get("words", begin).alias("word"),
            (F.coalesce(F.get("begins", i + 1), F.col("length") + 1) - begin).cast("bigint").alias("occurrences"),
        ),
    )
    return ordered.withColumn("begins", begins).select("question_id", "version", "length", postings.alias("postings"))


def build_index(questions: DataFrame, path: str) -> None:
    """Write the index of the raw questions to the folder ``path``, which must not exist yet.

    Repeated rows count once. Edited versions of a question are documents of
    their own, told apart by a 64-bit hash.
    """
    # Sorting by ranges reads its input twice, so the texts are taken apart before.
    postings = (
        stored(counted_words(questions), "question-words")
        .select("question_id", "version", "length", F.explode("postings").alias("posting"))
        .select("posting.word", "question_id", "version", "length", "posting.occurrences")
    )
    postings.repartitionByRange("word", "question_id").sortWithinPartitions("word", "question_id").write.parquet(f"{path}/postings")
    _postings(questions.sparkSession, path).where(F.col("word") == "").agg(
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")
    ).write.parquet(f"{path}/totals")


def _postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSTINGS).parquet(f"{path}/postings")


def search_index(spark: SparkSession, path: str, searches=SEARCHES, most: int = MOST_FOUND) -> DataFrame:
    """``search, place, question_id, score`` of the best questions for each search, from a stored index.

    A question scores as its best version does. Equal scores, rounded to six
    decimals, are ordered by question id. Questions with none of the words
    aren't found.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(lower_words("search"))).alias("word")
    )
    found = _postings(spark, path).where(F.col("word").isin([r.word for r in asked.select("word").distinct().collect()]))
    totals = spark.read.schema(TOTALS).parquet(f"{path}/totals").first()
    mean_length = max(totals.words, 1) / max(totals.documents, 1)

    n, f = F.col("n"), F.col("occurrences")
    rarity = F.log(1 + (totals.documents - n + 0.5) / (n + 0.5))
    longer = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    # One row for each word of the searches.
    words = asked.join(found.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word").withColumn("rarity", rarity)
    scored = (
        found.join(F.broadcast(words), "word")
        .groupBy("search", "question_id", "version")
        .agg(F.sum(F.col("rarity") * (SATURATION + 1) * f / (f + longer)).alias("score"))
        .groupBy("search", "question_id")
        .agg(F.round(F.max("score"), 6).alias("score"))
    )
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "question_id"))
    return (
        scored.withColumn("place", place.cast("bigint"))
        .where(F.col("place") <= most)
        .select("search", "place", "question_id", "score")
    )


_WORDS_SQL = r"coalesce(regexp_extract_all(lower({c}), '[\p{{L}}\p{{N}}+#]+'), [])"
QUESTION_SEARCH_SQL = f"""
WITH d AS (
  SELECT row_number() OVER () AS d, Id, {_WORDS_SQL.format(c="Title")} || {_WORDS_SQL.format(c="Body")} AS words
  FROM (SELECT DISTINCT Id, Title, Body FROM questions)
),
totals AS (SELECT count(*) AS documents, avg(len(words)) AS mean_length FROM d),
f AS (SELECT d, Id, len(words) AS l, word, count(*) AS f FROM (SELECT *, unnest(words) AS word FROM d) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
s AS (
  SELECT DISTINCT search, unnest({_WORDS_SQL.format(c="search")}) AS word
  FROM (SELECT unnest(['Python 2.7', 'SQL Server C#', 'jQuery HTML5 café']) AS search)
),
scored AS (
  SELECT search, Id, d, sum(ln(1 + (documents - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean_length)) AS score
  FROM s JOIN f USING (word) JOIN n USING (word), totals GROUP BY search, Id, d
),
best AS (SELECT search, Id, round(max(score), 6) AS score FROM scored GROUP BY search, Id)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, Id) AS place, Id AS question_id, score
FROM best QUALIFY place <= 10
"""
