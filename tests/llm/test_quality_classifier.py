"""Quality scores learnt from words. All texts are made up for the tests."""

import random

from tiffin.llm import quality_classifier

SCHEMA = "doc_id long, text string, label string, score double"
NEWS = ("government minister council report election budget court city river school teacher study health police "
        "weather bridge railway hospital museum harvest treaty senate village captain").split()
SPAM = ("cheap discount buy now offer deal free shipping bonus coupon casino winner prize click order pills replica "
        "watches lowest price guaranteed instant cash earn").split()


def texts(n, seed):
    pick = random.Random(seed)
    common = "the a of in to and for with on by".split()
    return [(k, " ".join(pick.choice((NEWS if k % 2 else SPAM) if pick.random() < 0.5 else common) for _ in range(60)) + ".", None, None)
            for k in range(n)]


def test_labels_that_differ_only_in_words_are_learnt(spark):
    known = spark.createDataFrame(texts(530, 1), SCHEMA)
    labels = spark.createDataFrame([(k, k % 2) for k in range(530)] + [(9999, None), (None, 1)], "doc_id long, quality int")
    fitted = quality_classifier.learn_quality(known, labels)
    others = quality_classifier.score_quality(spark.createDataFrame(texts(200, 2), SCHEMA), fitted).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in others) >= 195


def test_odd_rows_are_scored(spark):
    known = texts(120, 3)
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)], "doc_id long, quality int")
    fitted = quality_classifier.learn_quality(spark.createDataFrame(known, SCHEMA), labels)
    long = " ".join(NEWS * 40_000)
    odd = [(1, None, "x", 1.0), (2, "", None, None), (3, " \t\n", None, None), (4, long, None, None), (5, known[7][1], None, None),
           (5, known[7][1], None, None), (None, "x" * 500_000, None, None)]
    table = spark.createDataFrame(odd, SCHEMA)
    found = quality_classifier.score_quality(table, fitted).collect()
    assert len(found) == len(odd) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id == 5}) == 1
    kept = quality_classifier.keep_good(table, fitted)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} >= {4, 5}
    assert quality_classifier.learn_quality(table.limit(0), labels) is None
