"""Texts reach Python in bounded batches. All texts are made up."""

from pyspark.sql import functions as F

from tiffin.llm import similarity_join
from tiffin.llm.tables import BATCH_BYTES, BATCH_LIMIT_KEY, bound_batches


def refusing_large(batches):
    for batch in batches:
        assert batch.nbytes < 2 * 8 * 2**20, "a batch is too large"
        yield batch


def test_near_duplicates_are_found_in_bounded_batches(spark, monkeypatch):
    # 2,000 texts of 18 KB in one partition; the second of each pair has one word more.
    words = F.expr("concat_ws(' ', transform(sequence(1, 60), k -> repeat(concat(id div 2, '_', k), 50)))")
    docs = spark.range(0, 2000, 1, 1).select(
        F.col("id").alias("doc_id"), F.concat(words, F.when(F.col("id") % 2 == 1, " end").otherwise("")).alias("text"))
    for name in ("describe_texts", "search_clusters"):
        def checked(texts, *rest, step=getattr(similarity_join, name)):
            return step(texts.mapInArrow(refusing_large, texts.schema), *rest)

        monkeypatch.setattr(similarity_join, name, checked)
    spark.conf.unset(BATCH_LIMIT_KEY)
    found = similarity_join.link_similar(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(k, k - k % 2) for k in range(2000)]


def test_a_limit_of_the_session_stays(spark):
    spark.conf.set(BATCH_LIMIT_KEY, "1m")
    bound_batches(spark)
    assert spark.conf.get(BATCH_LIMIT_KEY) == "1m"
    spark.conf.unset(BATCH_LIMIT_KEY)
    bound_batches(spark)
    assert int(spark.conf.get(BATCH_LIMIT_KEY).removesuffix("b")) == BATCH_BYTES
