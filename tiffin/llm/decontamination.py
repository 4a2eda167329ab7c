"""Find passages of benchmark items inside documents.

Every word position of every document is tried against the items' five-word
shingles. A shared shingle places a window as long as its item over the text;
windows without any have similarity 0 and need no look. Each window gets a
64-bit SimHash of its words. If two fingerprints differ in at most 15 bits, one
of their 4 blocks differs in at most 3. Items are listed under every such
variant of their blocks, so a join on blocks finds every item within that
radius, and the share of common shingles decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.tables import broadcast_up_to, likely_among, settled

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 16
MAX_BROADCAST_SHINGLES = 1_000_000


def text_words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def shingle_hashes(words: str) -> Column:
    """Hash of the five words from each position on; a shorter text is one shingle, an empty one has none."""
    return F.expr(f"""
        CASE WHEN size({words}) = 0 THEN array() WHEN size({words}) < {SHINGLE_WORDS} THEN array(xxhash64({words})) ELSE
        transform(sequence(0, size({words}) - {SHINGLE_WORDS}), i ->
            xxhash64({", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))})) END""")


def short_runs(words: str, length: int) -> Column:
    """Hash of the ``length`` words from each position on, as an item of so few words has it."""
    return F.expr(f"""
        CASE WHEN size({words}) < {length} THEN array() ELSE
        transform(sequence(0, size({words}) - {length}), i -> xxhash64(slice({words}, i + 1, {length}))) END""")


def simhash(words: str) -> Column:
    """64-bit fingerprint: each bit is what most of the words' hashes have there."""
    return F.expr(f"""
        aggregate(sequence(0, 63), 0L, (bits, b) -> bits | CASE WHEN
            2 * aggregate(transform({words}, w -> xxhash64(w)), 0, (n, h) -> n + int(shiftright(h, b) & 1))
            > size({words}) THEN shiftleft(1L, b) ELSE 0L END)""")


def blocks(fingerprint: str) -> Column:
    """Blocks of a fingerprint, each with its number above its bits."""
    return F.expr(f"""
        transform(sequence(0, {BLOCKS - 1}), k ->
            (k << {BLOCK_BITS}) | int(shiftright({fingerprint}, k * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1}))""")


def near_blocks(fingerprint: str) -> Column:
    """Blocks of all fingerprints within the radius that such a fingerprint must share one of."""
    changes = [sum(1 << bit for bit in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
    return F.flatten(F.transform(blocks(fingerprint), lambda block: F.transform(F.lit(changes), block.bitwiseXOR)))


def counted(shingles: str) -> Column:
    """Shingles numbered by occurrence, so that repeated ones weigh as often as they occur."""
    return F.expr(f"""
        transform({shingles}, (s, i) -> named_struct(
            's', s, 'n', size(filter(slice({shingles}, 1, i), t -> t = s))))""")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row for each place where a document holds a benchmark item.

    Returns ``doc_id``, ``doc_key`` (a hash of id and text), ``item_id``, ``word_position`` and
    ``similarity``, the shingles that window and item share divided by those of either, repeated
    ones counted. An item of fewer than five words is found where all its words stand in order. Null
    texts, and texts or items without words, match nothing. Repeated rows of a document are reported
    once.
    """
    items = benchmark.select("item_id", text_words("text").alias("item_words")).where(
        F.size("item_words") > 0
    ).withColumn("item_shingles", shingle_hashes("item_words")).withColumn("n_words", F.size("item_words"))
    short = [row[0] for row in items.where(F.col("n_words") < SHINGLE_WORDS).select("n_words").distinct().collect()]
    wanted = items.select("n_words", F.posexplode("item_shingles").alias("item_position", "shingle")).distinct()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc_key"), "text"
    )
    starts = (
        texts.select("doc_key", text_words("text").alias("words"))
        .select("doc_key", F.explode(F.array(shingle_hashes("words"), *(short_runs("words", n) for n in short))).alias("runs"))
        .select("doc_key", F.posexplode("runs").alias("position", "shingle"))
        .join(broadcast_up_to(wanted, MAX_BROADCAST_SHINGLES), "shingle")
        .select("doc_key", "n_words", "position", F.greatest(F.lit(0), F.col("position") - F.col("item_position")).alias("start"))
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("starts"), F.size(F.collect_set("position")).alias("n_known"))
    )
    # A window shares no more shingles with its item than its text has in common with all items. Texts
    # with too few of them for any item, which hold common phrases only, need no closer look.
    enough = F.filter("starts", lambda p: F.col("n_known") / F.greatest(F.lit(1), p["n_words"] - SHINGLE_WORDS + 1) >= min_similarity)
    places = settled(starts.select("doc_key", enough.alias("places")).where(F.size("places") > 0))

    windows = (
        likely_among(texts, places, "doc_key").join(places, "doc_key")
        .select("doc_id", "doc_key", text_words("text").alias("words"), "places")
        .select("doc_id", "doc_key", F.expr("""
            inline(transform(places, p -> named_struct(
                'start', p.start, 'n_words', p.n_words, 'window', slice(words, p.start + 1, p.n_words))))"""))
        .withColumn("shingles", shingle_hashes("window"))
        .select("doc_id", "doc_key", "start", "n_words",
                counted("shingles").alias("shingles"), simhash("window").alias("fingerprint"))
    )
    indexed = items.select("item_id", "n_words", F.xxhash64("item_id", "item_words").alias("item_key"),
                           counted("item_shingles").alias("item_shingles"), simhash("item_words").alias("item_fingerprint"))
    # An item has thousands of entries in the index, so they hold no shingles.
    index = indexed.select("n_words", "item_key", "item_fingerprint", F.explode(near_blocks("item_fingerprint")).alias("block"))
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    return (
        windows.withColumn("block", F.explode(blocks("fingerprint")))
        .join(index, ["n_words", "block"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
        .join(indexed.select("item_key", "item_id", "item_shingles"), "item_key")
        .withColumn("similarity", shared / (F.size("shingles") + F.size("item_shingles") - shared))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "doc_key", "item_id", F.col("start").alias("word_position"))
        .agg(F.max("similarity").alias("similarity"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with their columns unchanged."""
    leaked = find_leaks(docs, benchmark).select("doc_key").distinct()
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["doc_key"], "left_anti")


def leaked_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark).select("doc_id", "item_id", "word_position", "similarity")
