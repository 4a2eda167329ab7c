"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised where they lie. Only one small row for each piece is
shuffled, into partitions of about 250,000 documents, and every partition packs
its own pieces, longest first, by best fit over a fixed number of open sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.tables import bound_batches, free_name
from tiffin.llm.text_batches import text_slices

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1 << 17
DOCUMENTS_PER_PARTITION = 250_000
END_OF_DOCUMENT = 0
SLICE_BYTES = 2 << 20
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_pair_encoding(rank_file: str) -> tiktoken.Encoding:
    """Byte-level tokenizer from a rank file (a base64 token and its id on each line)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


def piece_bounds(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: one if the document fits, else full pieces after a shorter first one."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def token_pieces(
    docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenise ``text`` and cut it into pieces of at most ``capacity`` tokens, the end token included.

    Null text counts as empty and gives one piece that holds the end token only. Repeated rows are
    kept, each with pieces of its own. Columns other than ``doc_id`` and ``text`` are ignored.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers; ``with_ids``
    adds the ids themselves.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(rank_file)
        for batch in text_slices(batches, limit=SLICE_BYTES):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array(
                    [*encoding.encode(text or "", allowed_special="all"), END_OF_DOCUMENT], dtype="<u4"
                )
                for piece, (start, length) in enumerate(piece_bounds(len(ids), capacity)):
                    own = ids[start : start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), own))
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=False)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array([c.astype(np.int32) for c in columns[5]], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    )


class OpenBins:
    """Best fit over a fixed number of open bins.

    Bit ``f`` of ``spaces`` is set while an open bin has exactly ``f`` free places, so the
    best fit for ``n`` is the lowest set bit from ``n`` up.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.n_open, self.n_bins = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.n_open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for an item; when too many bins are open, the fullest closes first."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(space)
        else:
            space, chosen = self.capacity, self.n_bins
            self.n_bins += 1
        left = space - length
        if left:
            if self.n_open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(chosen)
            self.spaces |= 1 << left
            self.n_open += 1
        return chosen, self.capacity - space


def best_fit_pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_SEQUENCES,
    partitions: int = 1,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and a ``length`` up to ``capacity``.

    Each partition takes its rows longest first, in an order that their values fix, so a task that
    runs again after a lost executor places them alike. Offsets within a sequence start at 0 without gaps.
    """

    partition = free_name(pieces, "partition")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            placed = [bins.place(n) for n in batch["length"].to_pylist()]
            sequence, offset = np.array(placed, dtype=np.int64).reshape(-1, 2).T
            first = batch[partition].to_numpy().astype(np.int64) << 40
            kept = [n for n in batch.schema.names if n != partition]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in kept), pa.array(first + sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"],
            )

    spread = (
        pieces.repartition(partitions, "doc_id", "piece")
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
        .withColumn(partition, F.spark_partition_id())
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return spread.mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_SEQUENCES,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise, cut and pack all documents: one row for each piece with its place in a sequence.

    An empty table gives an empty result. See `token_pieces` for null texts and repeated rows.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    partitions = docs.count() // DOCUMENTS_PER_PARTITION + 1
    return best_fit_pack(token_pieces(docs, rank_file, capacity, with_ids), capacity, open_bins, partitions)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Token ids of each whole sequence, from pieces packed with their ids."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(placed.alias("placed")).select(
        "sequence_id", F.col("placed.doc_id").alias("doc_ids"), F.flatten("placed.ids").alias("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
