"""Typing of the raw question and answer tables.

Cleaning parses the owner id and the dates and renames columns to snake case.
It drops no row: repeated rows stay repeated, and unreadable values become
null. It is a single projection, so Spark fuses it into the scan's
generated code and prunes any column a later step does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.parse import DAY_SQL, OWNER_SQL, owner_id, post_day, sql


def clean_questions(raw: DataFrame) -> DataFrame:
    """Raw questions to ``id, owner_user_id, creation_date, closed_date, score, title, body``."""
    return raw.select(
        F.col("Id").alias("id"),
        owner_id("OwnerUserId").alias("owner_user_id"),
        post_day("CreationDate").alias("creation_date"),
        post_day("ClosedDate").alias("closed_date"),
        F.col("Score").alias("score"),
        F.col("Title").alias("title"),
        F.col("Body").alias("body"),
    )


def clean_answers(raw: DataFrame) -> DataFrame:
    """Raw answers to ``id, owner_user_id, creation_date, parent_id, score, body``."""
    return raw.select(
        F.col("Id").alias("id"),
        owner_id("OwnerUserId").alias("owner_user_id"),
        post_day("CreationDate").alias("creation_date"),
        F.col("ParentId").alias("parent_id"),
        F.col("Score").alias("score"),
        F.col("Body").alias("body"),
    )


CLEAN_QUESTIONS_SQL = f"""
SELECT Id AS id,
       {sql(OWNER_SQL, 'OwnerUserId')} AS owner_user_id,
       {sql(DAY_SQL, 'CreationDate')} AS creation_date,
       {sql(DAY_SQL, 'ClosedDate')} AS closed_date,
       Score AS score, Title AS title, Body AS body
FROM questions
"""

CLEAN_ANSWERS_SQL = f"""
SELECT Id AS id,
       {sql(OWNER_SQL, 'OwnerUserId')} AS owner_user_id,
       {sql(DAY_SQL, 'CreationDate')} AS creation_date,
       ParentId AS parent_id, Score AS score, Body AS body
FROM answers
"""

# Cleaned tables as DuckDB common table expressions, shared by the reference
# SQL of the analyses.
CLEAN_CTES_SQL = f"""
cq AS ({CLEAN_QUESTIONS_SQL}),
ca AS ({CLEAN_ANSWERS_SQL})
"""
