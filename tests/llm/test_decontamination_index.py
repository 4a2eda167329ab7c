"""The block index of benchmark items: no fingerprint within the radius is lost, and few others meet."""

import random

from pyspark.sql import functions as F

from tests.test_plans import plan_of
from tiffin.llm.decontamination import RADIUS, blocks, find_leaks, near_blocks
from tiffin.llm.tables import likely_among


def test_near_fingerprints_share_a_block_and_few_others_do(spark):
    pick = random.Random(8)
    pairs = []
    for k in range(600):
        one = pick.getrandbits(64)
        other = one
        for bit in pick.sample(range(64), RADIUS):
            other ^= 1 << bit
        pairs.append((k < 300, one - (1 << 63), (other if k < 300 else pick.getrandbits(64)) - (1 << 63)))
    met = spark.createDataFrame(pairs, "near boolean, one long, other long").select(
        "near", F.arrays_overlap(blocks("one"), near_blocks("other")).alias("met"))
    counts = {r.near: r.n for r in met.groupBy("near").agg(F.count_if("met").alias("n")).collect()}
    assert counts[True] == 300 and counts[False] < 30


def test_altered_passages_among_many_items_of_equal_length(spark):
    # Made-up items of 60 words each; every document holds one with its last word changed.
    pick = random.Random(9)
    items = [(k, " ".join(f"w{pick.randrange(5000)}" for _ in range(60))) for k in range(1000)]
    docs = [(k, f"before it {text.rsplit(' ', 1)[0]} changed and after") for k, text in items[::20]]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted({(r.doc_id, r.item_id) for r in found.collect()}) == [(k, k) for k, _ in docs]


def test_only_texts_with_most_of_an_item_are_joined_with_its_places(spark):
    # Made-up items of 60 words. A word is added in the middle of some copies; other texts hold one phrase.
    pick = random.Random(10)
    items = [(k, [f"w{pick.randrange(5000)}" for _ in range(60)]) for k in range(20)]
    docs = [(k, " ".join(["so", *words[:30], "added", *words[30:]])) for k, words in items[:5]]
    docs += [(None, " ".join(items[5][1])), docs[0], (100, None), (101, "")]
    docs += [(200 + k, " ".join(["only", *words[10:20], "of", "it"])) for k, words in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(k, " ".join(words)) for k, words in items], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(None, 5), *((k, k) for k in range(5))}
    assert "LeftSemi" in plan_of(found)


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    rows = spark.range(20000).select(F.xxhash64("id").alias("key"), F.col("id").alias("key_group"))
    rows = rows.unionAll(rows.limit(10)).unionAll(spark.sql("SELECT CAST(NULL AS bigint), -1L"))
    keys = rows.where("key_group % 100 = 0").select("key")
    kept = likely_among(rows, keys, "key")
    assert kept.columns == ["key", "key_group"]
    assert kept.where("key_group % 100 = 0").count() == rows.where("key_group % 100 = 0").count()
    assert kept.count() < 300 and kept.where("key IS NULL").count() == 0
