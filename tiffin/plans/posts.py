"""Batch jobs over the ``posts`` table (post_id, created_at, author, lang, text, received_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.tables import read_table


def post_volume_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author and UTC day of writing, each post counted once however often it was delivered.

    Redeliveries are collapsed to their earliest delivery first; a NULL author
    or unknown writing time is its own group. Both steps combine on the map
    side, so a prolific author does not overload one reducer.
    """
    first = F.min(F.struct("received_at", "created_at", "author")).alias("first")
    posts = read_table(spark, data_dir, "posts").groupBy("post_id").agg(first).select("first.*")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    return (posts.groupBy("author", utc_day.alias("day"))
                 .agg(F.count("*").alias("posts")))


POST_VOLUME_BY_AUTHOR_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, created_at NULLS FIRST,
                                             author NULLS FIRST, text NULLS FIRST) AS rn FROM posts),
first AS (SELECT post_id, author, created_at FROM ranked WHERE rn = 1)
SELECT author, CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS posts
FROM first GROUP BY 1, 2"""
