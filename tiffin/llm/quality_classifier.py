"""Score the quality of texts with random-indexing vectors and a small network.

Every name has a fixed sparse random vector. A word's vector is its own one plus the mean of its
neighbours', learned from a sample. Each text has two pools: the mean vector of its lower-cased words,
and that of their written forms, in which letters and digits are one sign each. A network of two layers
turns both into a probability, whose temperature is calibrated on texts held back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.samples import fitted_in_task, held_out, sampled_labels
from tiffin.llm.tables import bound_batches
from tiffin.llm.text_batches import sums_per_text, text_slices, word_codes

DIMENSIONS = 64
NONZERO = 8
HIDDEN = 32
STEPS = 600
LEARNING_RATE = 0.01
# Words seen less often in the sample have no neighbours' part in their vector.
MIN_SEEN = 20
SLICE_BYTES = 2 << 20
SAMPLE_PER_LABEL = 3000
SAMPLE_MAX_CHARS = 20_000
GOOD_SCORE = 0.7

LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")
REPEATS = re.compile(r"(.)\1+", re.DOTALL)


@lru_cache(maxsize=1 << 17)
def written_form(word: str) -> str:
    """Form of a word: letters, capitals and digits as one sign each, other signs as they are."""

    def letters(found: re.Match) -> str:
        own = found[0]
        return "a" if own.islower() or not own.isupper() and own[1:].islower() else "A" if len(own) > 1 else "a"

    return REPEATS.sub(r"\1", DIGITS.sub("9", LETTERS.sub(letters, word)))


NAMINGS: tuple[Callable[[str], str], ...] = (written_form, str.lower)


class NeighbourVectors(NamedTuple):
    """Mean vector of the neighbours of each known name: ``table[places[name]]``."""

    places: dict[str, int]
    table: np.ndarray


def pooled(owners: np.ndarray, hashes: np.ndarray, times: np.ndarray, n_owners: int) -> np.ndarray:
    """Sum of the fixed vectors of names, given by their hashes, for each owner.

    Seven bits of the hash give the place and the sign of each of the ``NONZERO`` entries.
    """
    total = np.zeros(n_owners * DIMENSIONS)
    for k in range(NONZERO):
        bits = (hashes >> np.uint64(7 * k)).astype(np.int64)
        total += np.bincount(owners * DIMENSIONS + bits % DIMENSIONS, times * (1 - 2 * (bits // DIMENSIONS % 2)), len(total))
    return total.reshape(n_owners, DIMENSIONS)


def named(words: pa.Array, naming: Callable[[str], str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct names of the words, their hashes, and the number of each word's name."""
    places: dict[str, int] = {}
    of_word = np.fromiter((places.setdefault(naming(w), len(places)) for w in words.to_pylist()), np.int64, len(words))
    digest = xxhash.xxh3_64_intdigest
    return list(places), np.fromiter((digest(n.encode("utf-8", "surrogatepass")) for n in places), np.uint64, len(places)), of_word


def sample_slices(texts: pa.Array) -> Iterator[pa.Array]:
    for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], limit=SLICE_BYTES):
        yield part["text"]


def counted(owners: np.ndarray, names: np.ndarray, n_names: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of owner and name, in order, and how often it occurs."""
    pairs, times = np.unique(owners * max(n_names, 1) + names, return_counts=True)
    return *np.divmod(pairs, max(n_names, 1)), times


def neighbour_vectors(texts: pa.Array, naming: Callable[[str], str]) -> NeighbourVectors:
    """Neighbours of the names that a sample has often enough. Only one slice of the sample is taken apart at a time."""
    seen: Counter[str] = Counter()
    for part in sample_slices(texts):
        words, codes, _ = word_codes(part, lower=False)
        names, _, of_word = named(words, naming)
        seen.update(dict(zip(names, np.bincount(of_word[codes], minlength=len(names)).tolist(), strict=True)))
    places = {name: n for n, name in enumerate(name for name, times in seen.items() if times >= MIN_SEEN)}
    total, pairs = np.zeros((len(places), DIMENSIONS)), np.zeros(len(places))
    for part in sample_slices(texts):
        words, codes, bounds = word_codes(part, lower=False)
        names, hashes, of_word = named(words, naming)
        place = np.fromiter((places.get(name, -1) for name in names), np.int64, len(names))
        stream = of_word[codes]
        inside = np.ones(max(len(stream) - 1, 0), bool)
        inside[[b - 1 for b in bounds[1:-1] if 0 < b < len(stream)]] = False
        for own, other in ((stream[:-1], stream[1:]), (stream[1:], stream[:-1])):
            known = inside & (place[own] >= 0)
            owners = place[own[known]]
            total += pooled(owners, hashes[other[known]], np.ones(len(owners)), len(places))
            pairs += np.bincount(owners, minlength=len(places))
    return NeighbourVectors(places, (total / np.maximum(pairs, 1)[:, None]).astype(np.float32))


def text_vectors(texts: pa.Array, neighbours: tuple[NeighbourVectors, ...]) -> np.ndarray:
    """Mean vectors of each text, its share of words that repeat the one before, and its length's logarithm."""
    words, codes, bounds = word_codes(texts, lower=False)
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    sums = []
    for naming, known in zip(NAMINGS, neighbours, strict=True):
        names, hashes, of_word = named(words, naming)
        owners, own, times = counted(owner, of_word[codes], len(names))
        place = np.fromiter((known.places.get(n, -1) for n in names), np.int64, len(names))[own]
        has = place >= 0
        around = sums_per_text(known.table[place[has]] * times[has, None], np.searchsorted(owners[has], np.arange(len(n_words) + 1)))
        sums.append(pooled(owners, hashes[own], times, len(n_words)) + around)
    again = np.zeros(len(codes))
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    means = np.column_stack([*sums, sums_per_text(again, bounds)]) / np.maximum(n_words, 1)[:, None]
    return np.column_stack([means, np.log1p(n_words) / 10])


def logits(network: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = network
    return np.tanh(x @ w1 + b1) @ w2 + b2


def chances(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Two layers fitted by Adam on all rows at once, with little weight decay."""
    random = np.random.default_rng(0)
    network = [random.normal(0, 0.3, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.3, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in network], [np.zeros_like(p) for p in network]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(x @ network[0] + network[1])
        error = (chances(hidden @ network[2] + network[3]) - y) / len(y)
        back = np.outer(error, network[2]) * (1 - hidden**2)
        slopes = [x.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            slope = slope + 1e-5 * network[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            network[k] = network[k] - LEARNING_RATE * (mean[k] / (1 - 0.9**step)) / (
                np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(network)


def fit_quality(sample: list[tuple[str, int]]) -> dict:
    """Word vectors, network and temperature; every fifth text is held back for the temperature."""
    texts, y = pa.array([t for t, _ in sample], pa.string()), np.array([float(label) for _, label in sample])
    vectors = tuple(neighbour_vectors(texts, naming) for naming in NAMINGS)
    x = np.vstack([text_vectors(part, vectors) for part in sample_slices(texts)])
    back = np.arange(len(y)) % 5 == 0
    network = fit_network(x[~back], y[~back]) if (~back).any() else fit_network(x, y)
    raw = logits(network, x[back])

    def loss(temperature: float) -> float:
        p = np.clip(chances(raw / temperature), 1e-6, 1 - 1e-6)
        return -(y[back] * np.log(p) + (1 - y[back]) * np.log(1 - p)).mean()

    return {"vectors": vectors, "network": network, "temperature": min((0.5, 0.7, 1, 1.4, 2, 3, 4, 6), key=loss)}


def quality_scores(fitted: dict | None, texts: pa.Array) -> np.ndarray:
    """Calibrated chance of label 1 for each text; 0.5 without anything to learn from."""
    if not fitted:
        return np.full(len(texts), 0.5)
    return chances(logits(fitted["network"], text_vectors(texts, fitted["vectors"])) / fitted["temperature"])


def score_quality(docs: DataFrame, fitted: dict | None) -> DataFrame:
    """Quality score of each document from 0 to 1, and 1 as ``predicted`` from ``GOOD_SCORE`` up.

    Null and empty texts are scored as texts without words. Repeated rows are scored alike, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            score = quality_scores(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score), pa.array((score >= GOOD_SCORE).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, fitted: dict | None) -> DataFrame:
    """Rows of ``docs`` with a good score, with all columns; all rows if there was nothing to learn from."""
    if not fitted:
        return docs
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            yield batch.filter(pa.array(quality_scores(shared.value, batch["text"]) >= GOOD_SCORE))

    return docs.mapInArrow(keep, docs.schema)


def learn_quality(docs: DataFrame, labels: DataFrame) -> dict | None:
    """Fit on about 3,000 texts of each label outside the held-out fold; None if there are none."""
    known = labels.where(~held_out("doc_id", 4, 2)).select("doc_id", F.col("quality").alias("label"))
    chosen = F.broadcast(sampled_labels(known, SAMPLE_PER_LABEL))
    usable = docs.where(F.length("text").between(1, SAMPLE_MAX_CHARS)).select("doc_id", "text").join(chosen, "doc_id")
    return fitted_in_task(usable.select("text", "label"), ["text", "label"], fit_quality)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted"
    )
