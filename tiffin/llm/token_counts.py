"""Count the tokens of whole texts, with huge documents spread over many tasks.

The tokenizer drops white space, so it treats the words between white space
apart from each other: a text has as many tokens as its words have together,
and each distinct word is encoded once for a slice of texts.

A huge document is encoded in chunks. Around each cut, two overlapping windows
are encoded with offsets. The cut moves to the first token start that both
encodings share and that follows white space, so no token or word can cross it.
If there is none, the overlap is doubled until one is found or the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm.text_batches import sums_per_text, text_slices, word_codes

TOKEN_LIMIT = 2048
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
REMEMBERED_WORDS = 300_000
WORDS_AT_ONCE = 10_000


def load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """Tokenizer on one thread, as each Spark task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(tokenizer_file)


def token_starts(tokenizer: Tokenizer, text: str, first: int, last: int) -> set[int]:
    """Positions in ``text`` where a token of ``text[first:last]`` starts."""
    return {first + start for start, _ in tokenizer.encode(text[first:last], add_special_tokens=False).offsets}


def stable_cut(tokenizer: Tokenizer, text: str, near: int, overlap: int) -> int:
    """First position from ``near`` on where ``text`` can be cut without changing its tokens."""
    while near + overlap < len(text):
        last = near + overlap
        shared = token_starts(tokenizer, text, max(0, near - overlap), last) & token_starts(tokenizer, text, near, last)
        stable = [at for at in shared if at > near and text[at - 1] in " \t\n\v\f\r"]
        if stable:
            return min(stable)
        overlap *= 2
    return len(text)


def chunks(tokenizer: Tokenizer, text: str, size: int, overlap: int) -> Iterator[str]:
    """Parts of ``text`` of about ``size`` characters whose tokens together are those of ``text``."""
    start = 0
    while len(text) - start > size:
        end = stable_cut(tokenizer, text, start + size, overlap)
        yield text[start:end]
        start = end
    yield text[start:]


def _cut_documents(tokenizer_file: str, size: int, overlap: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in text_slices(batches):
            for row, text in enumerate(batch["text"]):
                for part in chunks(tokenizer, text.as_py(), size, overlap):
                    yield pa.RecordBatch.from_arrays([batch["_row"].slice(row, 1), pa.array([part])], ["_row", "text"])

    return cut


def _count_words(tokenizer_file: str):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        known: dict[str, int] = {}
        for batch in text_slices(batches):
            words, codes, bounds = word_codes(batch["text"], lower=False)
            words = words.to_pylist()
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = [w for w in words if w not in known]
            for first in range(0, len(new), WORDS_AT_ONCE):
                some = new[first : first + WORDS_AT_ONCE]
                known.update(zip(some, map(len, tokenizer.encode_batch(some, add_special_tokens=False)), strict=True))
            lengths = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            totals = sums_per_text(lengths[codes], bounds).astype(np.int64)
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), pa.array(totals)], [*kept, "n_tokens"])

    return count


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    token_limit: int = TOKEN_LIMIT,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``token_limit`` tokens.

    Needs ``doc_id`` and ``text`` and ignores other columns. Null text counts as empty and has no
    tokens. Repeated rows and repeated ids give a row each; an empty table gives none.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    huge = F.col("n_bytes") > chunk_chars
    whole = texts.where(~huge).mapInArrow(
        _count_words(tokenizer_file), "doc_id long, n_bytes long, n_tokens long"
    )
    row = F.struct("doc_id", "n_bytes", F.monotonically_increasing_id().alias("copy"))
    parts = (
        texts.where(huge)
        .select(row.alias("_row"), "text")
        .mapInArrow(
            _cut_documents(tokenizer_file, chunk_chars, overlap_chars),
            "_row struct<doc_id: long, n_bytes: long, copy: long>, text string",
        )
        .repartition(F.xxhash64("text"))
        .mapInArrow(_count_words(tokenizer_file), "_row struct<doc_id: long, n_bytes: long, copy: long>, n_tokens long")
        .groupBy("_row")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("_row.doc_id", "_row.n_bytes", "n_tokens")
    )
    return whole.unionByName(parts).withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document by the lower-casing word tokenizer."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
