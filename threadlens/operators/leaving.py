"""Which active users will stop posting, learnt from those who stopped before.

The past is seen from several days, each one horizon apart. From each such day,
what a user had posted up to then tells how active they were, and the posts of
the next horizon tell whether they left. The model for a day learns only from
days that lie at least one horizon earlier, so it never sees that day's future.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.scores import posts
from threadlens.session import stored

HORIZON_DAYS = 180
#: Earlier days that the model for a day learns from.
PAST_VIEWS = 4

FEATURES = ("idle", "known", "posts", "days", "posts_lately", "posts_this_horizon", "days_missed")


def activity_views(days: DataFrame, last: _dt.date | None, horizon: int, views: int) -> DataFrame:
    """``view, as_of, user_id, left`` and features per user active in the horizon up to ``as_of``.

    ``days`` has ``user_id, day, n``. View 0 is as of ``last``, each further
    one a horizon earlier. ``left`` is null in view 0, whose future is unknown.
    """
    as_of = F.date_sub(F.lit(last).cast("date"), F.col("view") * horizon)
    seen = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(views - 1))).alias("view")).withColumn(
        "age", F.date_diff(as_of, "day")
    )
    past = F.col("age") >= 0
    posted = lambda within: F.coalesce(F.sum(F.when(past & (F.col("age") < within), F.col("n"))), F.lit(0))
    idle, known = F.min(F.when(past, F.col("age"))), F.max("age")
    active_days = F.count(F.when(past, 1))
    return (
        seen.where(F.col("age") >= -horizon)
        .groupBy("view", "user_id")
        .agg(
            F.max(~past).alias("stayed"),
            idle.alias("latest"),
            F.log1p(idle).alias("idle"),
            F.log1p(F.greatest(known, F.lit(0))).alias("known"),
            F.log1p(F.sum(F.when(past, F.col("n")))).alias("posts"),
            F.log1p(active_days).alias("days"),
            F.log1p(posted(max(horizon // 6, 1))).alias("posts_lately"),
            F.log1p(posted(horizon)).alias("posts_this_horizon"),
            # How many days with a post the user's own pace would have brought since the latest one.
            F.log1p(idle * active_days / (F.greatest(known, F.lit(0)) + 1)).alias("days_missed"),
        )
        .where(F.col("latest") < horizon)
        .select("view", as_of.alias("as_of"), "user_id", F.when(F.col("view") > 0, ~F.col("stayed")).alias("left"), *FEATURES)
    )


def _with_probability(views: DataFrame, view: int) -> DataFrame:
    """One view with ``leave_probability``, learnt from the views before it."""
    train = views.where(F.col("view").between(view + 1, view + PAST_VIEWS)).withColumn("label", F.col("left").cast("double"))
    rows = views.where(F.col("view") == view)
    outcomes = train.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("leavers")).first()
    if outcomes.leavers in (0, outcomes.n):
        # Without examples of both kinds there is only their share to go by.
        return rows.withColumn("leave_probability", F.lit((outcomes.leavers + 1) / (outcomes.n + 2)))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001),
        ]
    ).fit(train)
    return model.transform(rows).withColumn("leave_probability", vector_to_array("probability")[1])


def predict_leaving_users(questions: DataFrame, answers: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``as_of, user_id, left, leave_probability`` of the users active in the last ``horizon`` days.

    There are two days ``as_of``: that of the latest post, and one a horizon
    earlier, where ``left`` tells who did leave and so how good the
    probabilities are. Posts without a known owner or a readable date don't
    count.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least one day")
    known = F.col("user_id").isNotNull() & F.col("day").isNotNull()
    days = stored(
        posts(questions, answers)
        .withColumnRenamed("owner_user_id", "user_id")
        .where(known)
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("n")),
        "posting-days",
    )
    last = days.agg(F.max("day")).first()[0]
    views = stored(activity_views(days, last, horizon, PAST_VIEWS + 2), "activity-views")
    columns = ["as_of", "user_id", "left", "leave_probability"]
    return _with_probability(views, 1).select(columns).unionByName(_with_probability(views, 0).select(columns))
