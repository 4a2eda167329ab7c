"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def hash_share(*columns: str) -> Column:
    """A number from 0 to 1 that depends only on the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(STEPS)) / STEPS


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id's text falls into the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(rows: DataFrame, per_label: int, max_chars: int) -> DataFrame:
    """About ``per_label`` rows of ``text`` and ``label`` for each label, with their ``place`` in the table.

    ``rows`` has ``doc_id``, ``text`` and ``label``. Texts of more than ``max_chars`` characters and
    null texts or labels are left out, so the sample has the same size for any table.
    """
    usable = rows.where(F.length("text").between(1, max_chars) & F.col("label").isNotNull())
    counts = usable.groupBy("label").count().collect()
    share = F.create_map(*(F.lit(x) for row in counts for x in (row["label"], per_label / row["count"])))
    chosen = usable.where(hash_share("doc_id") < share[F.col("label")]) if counts else usable.limit(0)
    return chosen.select("text", "label", F.monotonically_increasing_id().alias("place"))


def sampled_labels(labels: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows of ``doc_id`` and ``label`` for each label that is not null, chosen by the id alone."""
    usable = labels.where(F.col("label").isNotNull())
    counts = usable.groupBy("label").count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("label") == row["label"], per_label / row["count"]).otherwise(share)
    return usable.where(hash_share("doc_id") < share)


def fitted_in_task(sample: DataFrame, order: list[str], fit: Callable[[list[tuple[str, object]]], object]) -> object | None:
    """What ``fit`` makes of the pairs of ``text`` and ``label`` of a bounded sample; None if it is empty.

    One task sorts the sample by ``order`` and fits, so the driver holds neither texts nor counts of
    words, only the result.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [pair for batch in batches for pair in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True)]
        if pairs:
            yield pa.RecordBatch.from_pydict({"fitted": pa.array([cloudpickle.dumps(fit(pairs))], pa.binary())})

    found = sample.repartition(1).sortWithinPartitions(*order).mapInArrow(work, "fitted binary").collect()
    return pickle.loads(found[0]["fitted"]) if found else None
