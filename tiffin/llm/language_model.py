"""Score texts by prediction by partial matching, learned from the corpus.

The model predicts a text byte by byte from the bytes before it, across words.
Each context gives the bytes that followed it in the training texts their share
(escape method D) and passes the rest to the context one byte shorter, with the
bytes already seen excluded. While a text is scored, the model also learns from
the part of it already read. A text's score is the sum over all its bytes.

What the corpus says of a byte depends only on itself and its context. So texts
are dealt into blocks, each block asks once for every context it holds, and the
answers are joined back to it. All contexts of all training texts are kept, in
Spark tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.samples import held_out
from tiffin.llm.tables import Scratch, settled
from tiffin.llm.text_batches import sums_per_text, text_slices, word_codes

CONTEXT_BYTES = 5
FOLDS, HELD_OUT_FOLD = 7, 2
BLOCK_BYTES = 24 << 20
SLICE_BYTES = 2 << 20
MAX_BATCH_ROWS = 1 << 16
# Texts are numbered with 16 bits within a slice.
MAX_TEXTS = 1 << 16
# What a byte seen once or more gives up to the unseen ones, and how many own uses of a context weigh as much as the corpus.
DISCOUNT = 0.3
CORPUS_WEIGHT = 12.0
# Each block's keys are in order, so their differences are small.
SORTED_KEYS = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false", "compression": "zstd"}


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte of the texts with its context as one number, and the bounds of each text's numbers.

    A zero byte ends each text, and zero bytes stand before it as its first context. Bounds alternate
    between the start and the end of a text. Only a text that is longer than a slice, and so stands
    alone, is cut into pieces.
    """
    if not len(texts):
        return
    before, after, nothing = (pa.scalar("\0" * n, pa.large_string()) for n in (CONTEXT_BYTES, 1, 0))
    whole = pc.binary_join_element_wise(before, texts.cast(pa.large_string()), after, nothing)
    data = np.frombuffer(whole.buffers()[2], np.uint8)
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[:len(whole) + 1]
    bounds = np.column_stack([offsets[:-1] + CONTEXT_BYTES, offsets[1:]]).ravel()
    limit = SLICE_BYTES + len(texts) * (CONTEXT_BYTES + 1)
    for start in range(CONTEXT_BYTES, int(offsets[-1]), limit):
        end = min(start + limit, int(offsets[-1]))
        value = np.zeros(end - start, np.int64)
        for back in range(CONTEXT_BYTES, -1, -1):
            value <<= 8
            value |= data[start - back:end - back]
        yield value, np.clip(bounds, start, end) - start


def own_scores(piece: np.ndarray, bounds: np.ndarray, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logarithm of each text's chance, from the corpus' chances and what the text showed after the same contexts before.

    ``weights`` are the chances of ``keys``, times ``CORPUS_WEIGHT``. Uses of one context in a text count up
    from zero, wherever they stand, so they can be summed in any order. A sorted number holds the context,
    the text and the byte, which puts equal uses side by side.
    """
    sizes = np.diff(bounds)
    inside = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    uses = piece[int(bounds[0]):][:len(inside)][inside].view(np.uint64)
    text = np.repeat(np.arange((len(sizes) + 1) // 2, dtype=np.uint64), sizes[::2])
    uses = (uses >> np.uint64(8) << np.uint64(24)) | (text << np.uint64(8)) | (uses & np.uint64(255))
    uses.sort()
    starts = np.flatnonzero(np.concatenate([[True], uses[1:] != uses[:-1]])) if len(uses) else np.zeros(0, np.int64)
    times = np.diff(starts, append=len(uses))
    known = uses[starts]
    context = known >> np.uint64(8)
    wanted = ((context >> np.uint64(16) << np.uint64(8)) | (known & np.uint64(255))).view(np.int64)
    place = np.arange(len(uses), dtype=np.int64)
    first = np.ones(len(starts), bool)
    first[1:] = context[1:] != context[:-1]
    begun = np.maximum.accumulate(np.where(first, starts, 0))
    shown = np.repeat(weights[np.searchsorted(keys, wanted)], times)
    shown += place - np.repeat(starts, times)
    shown /= place - np.repeat(begun, times) + CORPUS_WEIGHT
    owner = ((uses >> np.uint64(8)) & np.uint64(MAX_TEXTS - 1)).view(np.int64)
    return np.bincount(owner, np.log(shown), (len(sizes) + 1) // 2) / math.log(10)


def word_keys(words: pa.Array) -> np.ndarray:
    """A negative number for each word, so that words and byte contexts share a table."""
    if not len(words):
        return np.zeros(0, np.int64)
    _, offsets, data = words.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[:len(words) + 1].tolist()
    data, digest = data.to_pybytes() if data else b"", xxhash.xxh3_64_intdigest
    keys = np.fromiter((digest(data[start:end]) for start, end in pairwise(bounds)), np.uint64, len(words))
    return (keys | np.uint64(1 << 63)).view(np.int64)


def count_words(texts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a block: its words' keys, their count in its training texts, each word's code and each text's bounds."""
    for batch in text_slices(texts.to_batches(), limit=SLICE_BYTES):
        words, codes, bounds = word_codes(batch["text"])
        learned = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(bounds))
        yield word_keys(words), np.bincount(codes[learned], minlength=len(words)), codes, bounds


def added_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    keys = np.concatenate([k for k, _ in found])
    order = np.argsort(keys)
    keys = keys[order]
    times = np.concatenate([n for _, n in found])[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(times, first) if len(keys) else times


def count_block(block: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
    """Words and byte contexts of a block's texts, and how often its training texts hold them."""
    found = [added_up([(keys, times) for keys, times, *_ in count_words(texts)])]
    for batch in text_slices(texts.to_batches(), limit=SLICE_BYTES):
        for learned in (True, False):
            for values, bounds in grams(batch["text"].filter(pc.not_equal(batch["held_out"], learned))):
                inside = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
                keys, times = np.unique(values[inside], return_counts=True)
                found.append((keys, times * learned))
        found = [added_up(found)]
    keys, times = found[0]
    counts = pa.table({"block": pa.array(np.full(len(keys), block[0].as_py(), np.int64)), "key": keys, "times": times})
    # Spark takes in one batch at a time, so small ones spare its memory.
    return pa.Table.from_batches(counts.to_batches(max_chunksize=MAX_BATCH_ROWS), counts.schema)


def context_chances(counted: DataFrame, scratch: Scratch) -> DataFrame:
    """Decimal logarithm of each byte's chance after its context.

    ``counted`` has a ``key`` for each context with the byte that follows, and ``times`` in the
    training texts, which is 0 for those that only need a chance. A context has at most 256
    followers, so no group grows with the corpus. Counts of shorter contexts are sums of those of
    longer ones, each kept so that none is added up twice.
    """
    times = F.col("times")
    followers = Window.partitionBy(F.shiftright("key", 8))
    seen = F.count_if(times > 0).over(followers)
    total = F.sum("times").over(followers)
    left = 1 - F.coalesce(F.sum(F.when(times > 0, F.pow(F.lit(10.0), "below"))).over(followers), F.lit(0.0))
    chance = (F.when(times > 0, F.log10((times - DISCOUNT) / total))
              .when(seen > 0, F.log10(DISCOUNT * seen / total / F.greatest(left, F.lit(1e-15))) + F.col("below"))
              .otherwise(F.col("below")))
    counts = {CONTEXT_BYTES + 1: scratch.keep(counted.sortWithinPartitions("key"), **SORTED_KEYS)}
    for length in range(CONTEXT_BYTES, 0, -1):
        cut = F.col("key").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("key")
        counts[length] = scratch.keep(
            counts[length + 1].groupBy(cut).agg(F.sum("times").alias("times")).sortWithinPartitions("key"), **SORTED_KEYS)
    shorter = None
    for length in range(1, CONTEXT_BYTES + 2):
        nodes = counts[length]
        if shorter is None:
            nodes = nodes.withColumn("below", F.lit(-math.log10(256)))
        else:
            nodes = nodes.withColumn("suffix", F.col("key").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))).join(
                shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("below")), "suffix")
        shorter = nodes.select("key", chance.alias("chance"))
    return shorter


def score_texts(docs: DataFrame) -> DataFrame:
    """Log chance of every text, and that of a model that adds one to each token's count.

    ``score`` covers all bytes of a text and its end. The tokens of ``base_score`` are the words
    between ASCII white space, with A to Z in lower case, and one end token. A text above
    ``SLICE_BYTES`` starts to learn from itself anew in each slice. Documents of the
    held-out fold are scored but not learned from. Null text is empty and has the end only.
    Repeated rows give a row each; an empty table gives none.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), held_out("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    size, ends = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    with Scratch(docs.sparkSession, "language_model") as scratch:
        uses = scratch.keep(
            blocks.groupBy("block").applyInArrow(count_block, "block long, key long, times long"), **SORTED_KEYS)
        words = scratch.keep(
            uses.where("key < 0").groupBy("key").agg(F.sum("times").alias("total"), F.count("*").alias("n_blocks")))
        tokens, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
        tokens, distinct = tokens + ends, distinct + (ends > 0)
        smoothed = math.log10(tokens + distinct + 1)
        end = math.log10(ends + 1) - smoothed

        def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
            keys = answers["key"].to_numpy()
            order = np.argsort(keys)
            keys, values = keys[order], answers["value"].to_numpy()[order]
            n_words = int(np.searchsorted(keys, 0))
            slices = list(count_words(texts))
            own, totals = added_up([(words, times) for words, times, *_ in slices])
            totals[np.searchsorted(own, keys[:n_words])] = values[:n_words]
            sums = []
            for words, _, codes, bounds in slices:
                times = totals[np.searchsorted(own, words)]
                sums.append(np.column_stack([
                    sums_per_text(np.column_stack([times > 0, np.log10(times + 1) - smoothed])[codes], bounds), np.diff(bounds)]))
            known, base, n_tokens = np.concatenate(sums).T
            del slices, sums, own, totals
            keys, weights = keys[n_words:], CORPUS_WEIGHT * 10.0 ** values[n_words:]
            scores = []
            for batch in text_slices(texts.to_batches(max_chunksize=MAX_TEXTS), limit=SLICE_BYTES // 4):
                scores.append(sum(own_scores(piece, bounds, keys, weights) for piece, bounds in grams(batch["text"])))
            return pa.table({
                "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": n_tokens.astype(np.int64) + 1,
                "n_known": known.astype(np.int64) + (ends > 0), "train_tokens": np.full(len(known), tokens),
                "base_score": base + end, "score": np.concatenate(scores)})

        counted = uses.where("key >= 0").groupBy("key").agg(F.sum("times").alias("times"))
        # Chances of single precision end in zero bytes, which a shuffle compresses.
        chances = context_chances(counted, scratch).select("key", F.col("chance").cast("float").cast("double").alias("value"))
        # A word that no other block holds is answered by the block itself.
        shared = words.where("n_blocks > 1").select("key", F.col("total").cast("double").alias("value"))
        answers = uses.where("key >= 0").join(chances, "key").select("block", "key", "value").union(
            uses.where("key < 0").join(shared, "key").select("block", "key", "value"))
        return settled(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                         "base_score double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
