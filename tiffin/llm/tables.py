"""Lineage cuts, size-checked broadcasts and bounded batches shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.staging import Scratch, settled

__all__ = ["Scratch", "bound_batches", "broadcast_up_to", "free_name", "likely_among", "settled"]

BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
KEY_GROUPS = 1_000_000


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand rows to Python in batches of about ``BATCH_BYTES``, unless the session has a limit of its own.

    With Spark's default of 64 MB, every task holds a batch of that size several times over, in Java
    and in Python. The limit stays in the session, since what an operator returns is computed later.
    """
    if spark.conf.get(BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(BATCH_LIMIT_KEY, str(BATCH_BYTES))


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``max_rows`` rows; beyond that Spark joins by key."""
    return F.broadcast(df) if df.count() <= max_rows else df


def likely_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key``, a hash, may be one of ``keys``: all that are, and few others.

    Taken before a join, it keeps wide rows without a partner out of the shuffle. Hashes fall into
    ``KEY_GROUPS`` groups, and only the numbers of groups with a key are broadcast, so their table has a
    bounded size. With n keys, about n in ``KEY_GROUPS`` of the other rows stay.
    """
    group = free_name(df, "key_group")
    number = F.pmod(F.col(key), F.lit(KEY_GROUPS)).alias(group)
    return df.select("*", number).join(F.broadcast(keys.select(number).distinct()), group, "left_semi").drop(group)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
