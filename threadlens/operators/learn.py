"""Models over question text: closure, score and topics.

All three use Spark ML pipelines, which fit and score distributed in the
JVM. Text is the title and the body with HTML tags removed, split into
lower-case word tokens. Questions are split into training and held-out
sets by a hash of their id, so the split is the same on every run and
every recomputation, and repeated rows of one question fall on one side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import language_terms, link_hosts

HELD_OUT_PERCENT = 20
TEXT_FEATURES = 1 << 16
SCORE_TEXT_FEATURES = 1 << 12
#: Holds the weights of rare words near zero, so that they cannot learn single scores by heart.
WORD_PENALTY = 0.3


def question_text(questions: DataFrame) -> DataFrame:
    """Adds ``text``: the title and the tag-free body."""
    body = F.regexp_replace(F.coalesce("body", F.lit("")), "<[^>]*>", " ")
    return questions.withColumn("text", F.concat_ws(" ", F.coalesce("title", F.lit("")), body))


def held_out(id_col: str = "id"):
    """True for the questions kept out of training."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < HELD_OUT_PERCENT


def _text_stages(features: str = "text_features", size: int = TEXT_FEATURES):
    """TF-IDF over hashed words: every word counts, one-letter names such as C and R too."""
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^\\p{L}\\p{N}+#]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=size),
        IDF(inputCol="tf", outputCol=features),
    ]


# Closure


def closure_training_set(questions: DataFrame) -> DataFrame:
    """Question rows with text and ``closed`` (1.0 when a close date was read)."""
    return question_text(questions).withColumn(
        "closed", F.col("closed_date").isNotNull().cast("double")
    )


def fit_closure_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on TF-IDF text, classes weighted to equal total weight."""
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.sum("closed").alias("pos")).first()
    n, pos = counts["n"], counts["pos"] or 0.0
    pos_weight = (n - pos) / pos if pos else 1.0
    weighted = train.withColumn(
        "weight", F.when(F.col("closed") == 1.0, F.lit(pos_weight)).otherwise(F.lit(1.0))
    )
    model = LogisticRegression(
        featuresCol="text_features", labelCol="closed", weightCol="weight",
        maxIter=50, regParam=0.01,
    )
    return Pipeline(stages=[*_text_stages(), model]).fit(weighted)


def closure_classifier(questions: DataFrame) -> DataFrame:
    """``id, closed, p_closed, predicted, held_out`` for every question row.

    The model trains on the questions outside the held-out set and scores
    all of them; ``p_closed`` is its probability that the question gets
    closed, and ``held_out`` marks the rows it never saw, on which its
    accuracy is measured.
    """
    data = closure_training_set(questions).withColumn("held_out", held_out())
    model = fit_closure_model(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "id",
        "closed",
        vector_to_array("probability")[1].alias("p_closed"),
        F.col("prediction").alias("predicted"),
        "held_out",
    )


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve over the held-out rows of ``closure_classifier`` output."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="p_closed", labelCol="closed", metricName="areaUnderROC"
    ).evaluate(scored.where(F.col("held_out")))


# Score


def asker_history(train: DataFrame, answers: DataFrame) -> DataFrame:
    """Per known user: number and total score of their training questions and of their answers."""
    posts = (
        train.select("owner_user_id", "score", F.lit(1).alias("asked"))
        .unionByName(answers.select("owner_user_id", "score", F.lit(0).alias("asked")))
        .where(F.col("owner_user_id").isNotNull() & F.col("score").isNotNull())
    )
    answered = 1 - F.col("asked")
    return posts.groupBy("owner_user_id").agg(
        F.sum("asked").alias("asker_questions"),
        F.sum(F.col("asked") * F.col("score")).alias("asker_total_score"),
        F.sum(answered).alias("asker_answers"),
        F.sum(answered * F.col("score")).alias("asker_answer_score"),
    )


TEXT_STATISTICS = ("body_length", "title_length", "code_blocks", "links", "language_mentions")
ASKER_FEATURES = ("asker_mean_score", "asker_log_questions", "asker_mean_answer_score", "asker_log_answers")


def text_statistics(questions: DataFrame) -> DataFrame:
    """Adds log-scaled text statistics of each question."""
    body = F.coalesce("body", F.lit(""))
    return (
        questions.withColumn("body_length", F.log1p(F.length(body)))
        .withColumn("title_length", F.log1p(F.length(F.coalesce("title", F.lit("")))))
        .withColumn("code_blocks", F.log1p(F.size(F.split(body, "<code>")) - 1))
        .withColumn("links", F.log1p(F.size(link_hosts(body))))
        .withColumn("language_mentions", F.log1p(F.size(language_terms(body))))
    )


def _with_asker(df: DataFrame, history: DataFrame, overall: float) -> DataFrame:
    """Adds the asker's question count and mean score over the *other* training questions.

    A training question's own score is left out, so that the model cannot
    read the answer from its features. Questions without a known asker skip
    the join.
    """
    known = df.where(F.col("owner_user_id").isNotNull()).join(history, "owner_user_id", "left")
    unknown = df.where(F.col("owner_user_id").isNull())
    own = F.when(F.col("held_out"), 0).otherwise(1)
    answers = F.coalesce("asker_answers", F.lit(0))
    others = F.coalesce(F.col("asker_questions") - own, F.lit(0))
    mean = (F.col("asker_total_score") - own * F.col("score")) / others
    return (
        known.unionByName(unknown, allowMissingColumns=True)
        .withColumn("asker_mean_score", F.when(others > 0, mean).otherwise(F.lit(overall)))
        .withColumn("asker_log_questions", F.log1p(others))
        .withColumn("asker_mean_answer_score", F.when(answers > 0, F.col("asker_answer_score") / answers).otherwise(0.0))
        .withColumn("asker_log_answers", F.log1p(answers))
    )


def score_regressor(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``id, score, predicted_score, held_out`` for every question with a score.

    The model trains on the questions outside the held-out set and predicts
    all of them; ``held_out`` marks the rows it never saw.

    Features: what the words of title and body suggest, log-scaled statistics
    of the text (length, title length, code blocks, links, language mentions),
    the asker's question count and mean score over the other training questions
    (the overall mean for askers without any), and the number and mean score of
    the asker's answers. Half of the training questions teach the words, the
    other half how far to trust each feature, so words that fit single scores
    by chance get no weight. Scores are heavy-tailed: the words predict their
    inverse hyperbolic sine, and the final fit uses a Huber loss.
    """
    data = text_statistics(question_text(questions.where(F.col("score").isNotNull()))).withColumn(
        "held_out", held_out()
    )
    train = data.where(~F.col("held_out"))
    teaches_words = F.pmod(F.xxhash64(F.lit("words"), "id"), F.lit(2)) == 0
    words = LinearRegression(
        featuresCol="text_features", labelCol="log_score", predictionCol="word_score",
        solver="l-bfgs", maxIter=20, regParam=WORD_PENALTY,
    )
    word_model = Pipeline(stages=[*_text_stages(size=SCORE_TEXT_FEATURES), words]).fit(
        train.where(teaches_words).select("text", F.asinh("score").alias("log_score"))
    )
    history = asker_history(train, answers)
    overall = train.agg(F.avg("score")).first()[0] or 0.0
    assembler = VectorAssembler(
        inputCols=["word_score", *TEXT_STATISTICS, *ASKER_FEATURES], outputCol="features"
    )
    model = LinearRegression(
        featuresCol="features", labelCol="score_label", loss="huber", maxIter=50, regParam=0.01
    )
    scored = word_model.transform(_with_asker(data, history, overall))
    fitted = Pipeline(stages=[assembler, model]).fit(
        scored.where(~F.col("held_out") & ~teaches_words).withColumn("score_label", F.col("score").cast("double"))
    )
    return fitted.transform(scored).select(
        "id", "score", F.col("prediction").alias("predicted_score"), "held_out"
    )


# Topics


def question_topic_clusters(questions: DataFrame, topics: int = 8, seed: int = 7) -> DataFrame:
    """``id, topic``: each question row's cluster by the words of its body.

    Words are hashed to a fixed number of features, so every word counts and
    the model's size doesn't grow with the data.
    k-means runs on unit-length TF-IDF vectors (spherical k-means); a body
    without words is a zero vector and joins the nearest topic.
    """
    body = F.regexp_replace(F.coalesce("body", F.lit("")), "<[^>]*>", " ")
    docs = questions.select("id", body.alias("text"))
    stages = [
        *_text_stages("tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(featuresCol="features", predictionCol="topic", k=topics, seed=seed, maxIter=30),
    ]
    model = Pipeline(stages=stages).fit(docs)
    return model.transform(docs).select("id", F.col("topic").cast("int").alias("topic"))
