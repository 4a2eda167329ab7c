"""Link documents whose sets of word shingles are nearly the same.

A shingle's hash puts it into one of many groups, and a document's counts in
these groups are a point. Two documents can share no more shingles than the sum
of the smaller counts, group by group, so an R-tree over the points finds the
few pairs worth a comparison of the sets.

To spread that search without losing a pair, each set first shows its smallest
hashes: so many that two linked sets must have a known number of these in
common. Hashes that nobody else shows are set aside, and a document left with
fewer than that number has no partner. The others are ordered from the rarest
hash to the most frequent one, and two linked documents must agree in one of
their rarest, so a passage that many documents quote brings few of them
together. Documents that agree in such a key, directly or over others, form a
cluster, and only clusters are searched. In a large corpus chance agreements
chain most documents into one cluster. So a wide cluster is split by a stricter
sign: linked sets differ in few shingles, and if all hashes are dealt into more
parts than that, they hold the same in one part at least. What is still large is
dealt out in tiles, and every pair of tiles is a search of its own. Within a
search, a pair that other links have already joined is not compared again.

Counts and least values of a group are settled before they are joined back to
its rows, since adaptive execution splits a hot group only between two shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.tables import Scratch, bound_batches, broadcast_up_to, free_name, settled
from tiffin.llm.text_batches import text_slices, word_codes

SHINGLE_WORDS = 3
PERCENT = 90
GROUPS = 64
NODE_SIZE = 16
SLICE_BYTES = 2 << 20
COMPARED_AT_ONCE = 256
TILE_SHINGLES = 250_000
# Clusters of more tiles are split first, since every set is copied once for each tile of its cluster.
MAX_TILES = 2
MAX_BROADCAST_TEXTS = 1_000_000
MIXER = np.uint64(0x9E3779B97F4A7C15)
# Hashes keep 48 bits: two sets of 10,000 shingles then take different ones for equal once in a million pairs.
HASH_BYTES = 6
SPARE_BITS = np.uint64(64 - 8 * HASH_BYTES)
MAX_RANK = (1 << (63 - 8 * HASH_BYTES)) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIXER
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    words, codes, bounds = word_codes(texts)
    digest = xxhash.xxh3_64_intdigest
    own = np.fromiter((digest(w.encode("utf-8", "surrogatepass")) for w in words.to_pylist()), np.uint64, len(words))
    tokens = own[codes]
    hashed = mixed(tokens)
    for k in range(1, shingle_words):
        hashed[:-k or None] = mixed(hashed[:-k or None] * MIXER + tokens[k:])
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if 0 < end - start < shingle_words:
            value = np.uint64(digest(tokens[start:end].tobytes()))
            sets.append(np.array([value]) >> SPARE_BITS)
        else:
            sets.append(np.unique(hashed[start : max(start, end - shingle_words + 1)] >> SPARE_BITS))
    return sets


def packed_set(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpacked_set(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<u8").ravel()


def least_common(size: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Least number of shingles that a set of this size has in common with one it links with."""
    return -((-percent * size) // 100) if isinstance(size, np.ndarray) else F.ceil(size * percent / 100)


def describe_texts(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Size of each document's set and its smallest hashes, which hold part of what it shares with any partner.

    A set of ``n`` shingles has at most ``n - least_common(n)`` that a partner lacks. It shows as many
    and a further ``spare_share`` percent of ``n``. Repeated texts of one slice show theirs once.
    """
    spare = spare_share(percent)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            names = batch["text_key"].to_numpy()
            sets = shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(s) for s in sets], np.int64)
            shown = np.minimum(sizes, sizes - least_common(sizes, percent) + np.maximum(1, sizes * spare // 100))
            new = np.zeros(len(names), bool)
            new[np.unique(names, return_index=True)[1]] = True
            shown[~new] = 0
            flat = np.concatenate([s[:n] for s, n in zip(sets, shown, strict=True)])
            bounds = np.concatenate([[0], np.cumsum(shown)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.astype(np.int64)))],
                ["doc_id", "text_key", "n_shingles", "shown"])

    return docs.mapInArrow(describe, "doc_id long, text_key long, n_shingles long, shown array<long>")


def spare_share(percent: int) -> int:
    """Percentage of a set that it shows beyond what a partner may lack."""
    return min(percent, 100 - percent)


def rarest_keys(described: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """For each text that may have a partner, the keys of which it shares one at least with every partner.

    Of the hashes that two linked sets show, they have ``common`` or more in common, so one of these is
    among all but the ``common - 1`` most frequent hashes of either.
    """
    shown = described.select("text_key", F.explode("shown").alias("shingle"))
    # A shingle's number of holders stands before its hash in one number. From MAX_RANK holders on the
    # hash alone decides, which is still one order for all texts.
    rank = F.shiftleft(F.least("holders", F.lit(MAX_RANK)), 8 * HASH_BYTES).bitwiseOR(F.col("shingle"))
    shared = settled(
        shown.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1").select("shingle", rank.alias("key")))
    held = shown.join(shared, "shingle").groupBy("text_key").agg(F.collect_set("key").alias("held"))
    common = F.greatest(F.lit(1), F.floor(least_common(F.col("n_shingles"), percent) * spare_share(percent) / 100))
    return (
        held.join(sizes, "text_key").withColumn("rarest", (F.size("held") - common + 1).cast("int")).where("rarest > 0")
        .select("text_key", F.explode(F.slice(F.array_sort("held"), F.lit(1), F.col("rarest"))).alias("key"))
    )


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, of which it has one in common at least with every set it links with.

    Sizes are dealt into bands, so that linked sets are of the same band or of neighbours, and a set has
    keys for its own band and the next. A band fixes the number of parts, and a key stands for all that
    a set holds in one of them. Empty parts only count for a set with too few others to be sure of a match.
    """
    size, low, keys = len(shingles), 1, []
    if not size:
        return np.zeros(0, np.int64)
    while 100 * low // percent < size:
        low = 100 * low // percent + 1
    hashed = mixed(shingles)
    for _ in range(2):
        high = 100 * low // percent
        differing = high * (100 - percent) // percent
        spare = math.ceil(10 * differing * math.exp(-percent / (100 - percent))) if differing else 0
        n_parts = differing + 1 + spare
        part = ((shingles >> np.uint64(8 * HASH_BYTES - 32)) * np.uint64(n_parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        held = np.zeros(n_parts, np.uint64)
        held[part[starts]] = np.add.reduceat(hashed, starts)
        own = mixed(held + mixed(np.arange(n_parts, dtype=np.uint64) + np.uint64(low << 32)))
        keys.append(own[part[starts]] if len(starts) > size * (100 - percent) // percent else own)
        low = high + 1
    return np.concatenate(keys).astype(np.int64)


def split_clusters(texts: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Smaller clusters (``text_key``, ``cluster``) of those ``members`` that may still have a partner."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            keys = [part_keys(s, percent) for s in shingle_sets(batch["text"], shingle_words)]
            bounds = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(keys)))],
                ["doc_id", "text_key", "keys"])

    keys = (
        texts.mapInArrow(describe, "doc_id long, text_key long, keys array<long>")
        .join(broadcast_up_to(members.select("text_key", "doc_id"), MAX_BROADCAST_TEXTS), ["text_key", "doc_id"])
        .select(F.explode("keys").alias("key"), F.col("text_key").alias("b")).repartition("key"))
    # Both sides of the join read the same shuffle.
    heads = keys.groupBy("key").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a != last").select("key", "a")
    near = keys.join(heads, "key").where("a != b").select("a", "b").distinct()
    return connected_components(settled(near)).toDF("text_key", "cluster")


class CountTree:
    """R-tree over count vectors, of which a search only needs the upper corner of each box."""

    def __init__(self, points: np.ndarray):
        self.levels = [points]
        while len(self.levels[-1]) > NODE_SIZE:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), NODE_SIZE), axis=0))

    def search(self, point: np.ndarray, least: float) -> np.ndarray:
        """Points whose summed coordinate minima with ``point`` reach ``least``."""
        inside = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            inside = inside[np.minimum(level[inside], point).sum(axis=1) >= least]
            if depth:
                inside = (inside[:, None] * NODE_SIZE + np.arange(NODE_SIZE)).ravel()
                inside = inside[inside < len(self.levels[depth - 1])]
        return inside


def find_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of one that stands for all those that links connect with it.

    Sets of the same tile are compared only when all are of one; otherwise another search does so.
    """
    sizes = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets], np.int32)
    order = np.lexsort([*points.T[:4], sizes])
    two_tiles = len(np.unique(sides)) > 1
    tree, joined = CountTree(points[order]), np.arange(len(sets))
    for place, own in enumerate(order):
        others = tree.search(points[own], sizes[own] * percent / 100)
        others = order[others[others < place]]
        if two_tiles:
            others = others[sides[others] != sides[own]]
        while len(others := others[joined[others] != joined[own]]):
            some, others = others[-COMPARED_AT_ONCE:], others[:-COMPARED_AT_ONCE]
            theirs = np.concatenate([sets[k] for k in some])
            at = np.minimum(np.searchsorted(sets[own], theirs), sizes[own] - 1)
            starts = np.cumsum(sizes[some]) - sizes[some]
            common = np.add.reduceat((sets[own][at] == theirs).astype(np.int64), starts)
            linked = some[100 * common >= percent * (sizes[own] + sizes[some] - common)]
            if len(linked):
                joined[np.isin(joined, joined[linked])] = joined[own]
    return joined


def search_clusters(texts: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the texts of each cluster; a large one is searched by pairs of tiles."""

    def read_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            sets = pa.array(map(packed_set, shingle_sets(batch["text"], shingle_words)), pa.binary())
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in kept), sets], [*kept, "shingles"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sets, sides = None, {}, {}

        def links() -> pa.RecordBatch:
            names = np.array(list(sets), np.int64)
            joined = find_links(list(sets.values()), np.array(list(sides.values())), percent) if len(sets) > 1 else names[:0]
            moved = np.flatnonzero(joined != np.arange(len(joined)))
            return pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[joined[moved]])], ["a", "b"])

        for batch in batches:
            columns = (batch[n].to_pylist() for n in ("cluster", "low", "high", "own", "text_key", "shingles"))
            for *own, side, name, shingles in zip(*columns, strict=True):
                if own != group:
                    yield links()
                    group, sets, sides = own, {}, {}
                sets[name], sides[name] = unpacked_set(shingles), side
        yield links()

    tile = F.pmod(F.xxhash64("text_key"), "tiles").cast("int")
    members = (
        texts.join(broadcast_up_to(clusters, MAX_BROADCAST_TEXTS), ["text_key", "doc_id"])
        .select("text_key", "cluster", "tiles", "text")
        .mapInArrow(read_sets, "text_key long, cluster long, tiles int, shingles binary")
        .withColumn("own", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "own", "text_key", "shingles")
    )
    return members.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "text_key").mapInArrow(
        search, "a long, b long")


def cluster_tiles(members: DataFrame) -> DataFrame:
    """Into how many tiles each ``cluster`` is dealt."""
    return members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("tiles"))


def link_similar(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Set size and component of each document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``.

    Words lie between ASCII white space, with A to Z in lower case. Two documents link when their
    sets share at least ``percent`` of the shingles of either. ``component_id`` is the smallest
    ``doc_id`` that links reach. Null texts and texts without words have no shingles and link with
    nothing. Repeated rows are kept and link with each other; an empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    # What texts show is large and only needed to find their keys, so it doesn't outlast them.
    with Scratch(docs.sparkSession, "shown-shingles") as scratch:
        showing = scratch.keep(describe_texts(texts, shingle_words, percent))
        described = settled(showing.drop("shown"))
        sizes = described.where("n_shingles > 0").groupBy("text_key").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
        keys = settled(rarest_keys(showing, sizes, percent))
    heads = settled(keys.groupBy("key").agg(F.min("text_key").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n"))
    near = keys.withColumnRenamed("text_key", "b").join(heads, "key").where("a != b").select("a", "b").distinct()
    clusters = connected_components(settled(near))
    members = settled(sizes.join(clusters.toDF("text_key", "cluster"), "text_key"))
    tiles = settled(cluster_tiles(members))
    wide = tiles.where(F.col("tiles") > MAX_TILES).select("cluster")
    if not wide.isEmpty():
        chained = settled(members.join(wide, "cluster", "left_semi"))
        parts = chained.drop("cluster").join(split_clusters(texts, chained, shingle_words, percent), "text_key")
        members = settled(members.join(wide, "cluster", "left_anti").unionByName(parts))
        tiles = settled(cluster_tiles(members))
    links = settled(search_clusters(
        texts, settled(members.join(tiles, "cluster").select("text_key", "doc_id", "cluster", "tiles")), shingle_words, percent))
    joined = connected_components(links).toDF("text_key", "component")
    named = settled(
        described.join(joined, "text_key", "left")
        .withColumn("component", F.coalesce("component", "text_key")))
    smallest = settled(named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return named.join(smallest, "component", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row for each component: that of the smallest ``doc_id``, once if it is repeated.

    Rows without words have no component and all stay. Only the keys of rows to drop are joined back.
    """
    row = F.struct("doc_id", "text_key")
    found = settled(link_similar(docs, shingle_words, percent)).where("n_shingles > 0").select(row.alias("row"), "component_id")
    chosen = settled(found.groupBy("component_id").agg(F.min("row").alias("chosen")))
    others = found.join(chosen, "component_id").where("row != chosen").select("row").distinct()
    repeated = settled(found.groupBy("row").count().where("count > 1").select("row"))
    own = F.struct(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    name = free_name(docs, "row")
    kept = docs.withColumn(name, own).join(others.toDF(name), name, "left_anti")
    if not repeated.isEmpty():
        again = repeated.toDF(name)
        kept = kept.join(again, name, "left_anti").unionByName(
            kept.join(again, name, "left_semi").dropDuplicates([name]))
    return kept.select(docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links of at least 90 % shared three-word shingles."""
    return link_similar(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_key")
