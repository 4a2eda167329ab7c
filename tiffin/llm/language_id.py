"""Predict the language of texts with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of the characters of its
words, fitted on a bounded sample. All models share one sorted array of n-gram
hashes for each order, with a column for each language. A text's language is
the one whose model needs the fewest nats a character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.samples import fitted_in_task, held_out, labelled_sample
from tiffin.llm.tables import bound_batches
from tiffin.llm.text_batches import sums_per_text, text_slices, word_codes

ORDER = 4
DISCOUNT = 0.75
SAMPLE_PER_LANGUAGE = 1500
SAMPLE_MAX_CHARS = 20_000
REJECTION_MARGIN = 0.5
UNDETERMINED = "und"
MIXER = np.uint64(0x9E3779B97F4A7C15)
SPACE = 32
# Every character of a slice's distinct words has a number for each language in memory.
SLICE_BYTES = 2 << 20


def word_characters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words with spaces between, positions to predict, and the word each belongs to.

    A word is predicted with its closing space, and starts from spaces alone.
    """
    pad = " " * (ORDER - 1)
    joined = pad + pad.join(w.lower() for w in words) + pad
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    inside = points != SPACE
    predicted = inside.copy()
    predicted[1:] |= inside[:-1]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    return points, np.flatnonzero(predicted), np.cumsum(starts)[predicted] - 1


def ngram_hashes(points: np.ndarray, at: np.ndarray, length: int, end: int = 0) -> np.ndarray:
    """Hash of the ``length`` characters that end ``end`` places before each position."""
    value = np.zeros(len(at), np.uint64)
    for back in range(end + length - 1, end - 1, -1):
        value = (value ^ points[at - back]) * MIXER
        value ^= value >> np.uint64(29)
    return value


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """Rows of ``values`` for ``wanted`` in the sorted ``keys``; ``default`` where there is none."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = values[place]
    found[keys[place] != wanted] = default
    return found


def fit_language(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: n-gram hashes with discounted probabilities, and context hashes with what they leave over."""
    words, codes, _ = word_codes(pa.array(texts, pa.large_string()).cast(pa.string()), lower=False)
    weight = np.bincount(codes, minlength=len(words))
    points, at, owner = word_characters(words.to_pylist())
    model = []
    for length in range(1, ORDER + 1):
        grams, first, inverse = np.unique(ngram_hashes(points, at, length), return_index=True, return_inverse=True)
        if length == ORDER:
            counts = np.bincount(inverse, weights=weight[owner])
        else:  # in how many different contexts the n-gram was seen
            longer = np.unique(ngram_hashes(points, at, length + 1), return_index=True)[1]
            counts = np.bincount(inverse[longer], minlength=len(grams)).astype(float)
        contexts, group = np.unique(ngram_hashes(points, at[first], length - 1, 1), return_inverse=True)
        totals = np.bincount(group, weights=counts)
        left_over = np.bincount(group, weights=np.minimum(counts, DISCOUNT)) / totals
        model.append((grams, np.maximum(counts - DISCOUNT, 0) / totals[group], contexts, left_over))
    return model


def merge_languages(models: list[list[tuple]]) -> list[tuple[np.ndarray, ...]]:
    """One sorted hash array for each order, with a column of values for each language."""

    def merged(tables: list[tuple[np.ndarray, np.ndarray]], default: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([k for k, _ in tables]))
        return keys, np.stack([lookup(k, v, keys, default) for k, v in tables], axis=1).astype(np.float32)

    return [
        (*merged([m[n][:2] for m in models], 0.0), *merged([m[n][2:] for m in models], 1.0)) for n in range(ORDER)
    ]


def word_costs(model: list[tuple[np.ndarray, ...]], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Nats that each language's model needs for each word, and the characters predicted."""
    n_languages = model[0][1].shape[1]
    if not words:
        return np.zeros((0, n_languages)), np.zeros(0)
    points, at, owner = word_characters(words)
    chance = np.full((len(at), n_languages), 1 / 0x110000, np.float32)
    for length, (grams, seen, contexts, left_over) in enumerate(model, 1):
        chance *= lookup(contexts, left_over, ngram_hashes(points, at, length - 1, 1), 1.0)
        chance += lookup(grams, seen, ngram_hashes(points, at, length), 0.0)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return -np.add.reduceat(np.log(chance), starts, axis=0, dtype=np.float64), np.diff(starts, append=len(at))


def text_costs(model: list[tuple[np.ndarray, ...]], texts: pa.Array) -> np.ndarray:
    """Nats a character of each text under each language's model."""
    words, codes, bounds = word_codes(texts, lower=False)
    costs, lengths = word_costs(model, words.to_pylist())
    both = sums_per_text(np.column_stack([costs, lengths])[codes], bounds)
    return both[:, :-1] / np.maximum(both[:, -1:], 1)


def probabilities(costs: np.ndarray, sharpness: float) -> np.ndarray:
    scaled = np.exp(-sharpness * (costs - costs.min(axis=1, keepdims=True)))
    return scaled / scaled.sum(axis=1, keepdims=True)


def fit_languages(sample: list[tuple[str, str]]) -> dict:
    """Models for all languages of the sample, with a calibrated sharpness and rejection limit.

    Every fifth text is held back from the models. The sharpness makes the probabilities of these
    texts fit their labels best; the limit lies a margin above the dearest of them.
    """
    languages = sorted({label for _, label in sample})
    kept = [pair for i, pair in enumerate(sample) if i % 5] if len(sample) >= 10 * len(languages) else sample
    back = sample[::5]
    model = merge_languages([fit_language([t for t, own in kept if own == x] or [" ".join(languages)]) for x in languages])
    costs = text_costs(model, pa.array([t for t, _ in back], pa.string()))
    right = np.array([languages.index(label) for _, label in back])
    rows = np.arange(len(back))
    loss = {s: -np.log(probabilities(costs, s)[rows, right] + 1e-9).mean() for s in (1, 2, 4, 8, 16, 32, 64)}
    return {
        "languages": languages, "model": model, "sharpness": min(loss, key=loss.get),
        "limit": float(costs.min(axis=1).max()) + REJECTION_MARGIN,
    }


def judge_languages(fitted: dict | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and rejection of each text."""
    texts = pc.fill_null(texts, "")
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False).copy()
    if fitted is None:
        lettered[:] = False
    names, score, rejected = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), ~lettered
    if lettered.any():
        costs = text_costs(fitted["model"], texts)
        names[lettered] = np.array(fitted["languages"], object)[costs.argmin(axis=1)[lettered]]
        score[lettered] = probabilities(costs, fitted["sharpness"]).max(axis=1)[lettered]
        rejected |= costs.min(axis=1) > fitted["limit"]
    return names, score, rejected


def identify_languages(docs: DataFrame, fitted: dict | None) -> DataFrame:
    """Language of each document: ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    Texts that are null or have no letter get ``und`` with score 0 and are rejected, as is every text
    when there was nothing to learn from. Other texts always get the likeliest language; ``rejected``
    marks those that no model explains about as well as the texts it was calibrated on. Repeated
    rows are predicted alike, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            names, score, rejected = judge_languages(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, fitted: dict | None) -> DataFrame:
    """Rows of ``docs`` whose language is recognised, with all columns; no row leaves its task."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            yield batch.filter(pa.array(~judge_languages(shared.value, batch["text"])[2]))

    return docs.mapInArrow(keep, docs.schema)


def learn_languages(docs: DataFrame) -> dict | None:
    """Fit on about 1,500 texts for each language outside the held-out fold; None if there are none."""
    rows = docs.where(~held_out("doc_id", 3, 1)).select("doc_id", "text", F.col("lang").alias("label"))
    return fitted_in_task(labelled_sample(rows, SAMPLE_PER_LANGUAGE, SAMPLE_MAX_CHARS), ["place"], fit_languages)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(docs, learn_languages(docs)).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "rejected"
    )
