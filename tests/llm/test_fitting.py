"""Models are fitted in a task, so that the driver holds no sample. All texts are made up for the tests."""

import os

from tiffin.llm import language_id, quality_classifier


def test_samples_are_fitted_outside_the_driver(spark, monkeypatch):
    texts = [(k, f"text {k % 40:02d}", "ab"[k % 2]) for k in range(90)] + [(90, None, "a"), (91, "no label", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string").repartition(5, "doc_id")
    labels = spark.createDataFrame([(k, k % 2) for k in range(90)], "doc_id long, quality int")

    def seen(pairs):
        return {"process": os.getpid(), "pairs": pairs}

    monkeypatch.setattr(language_id, "fit_languages", seen)
    monkeypatch.setattr(quality_classifier, "fit_quality", seen)

    languages, quality = language_id.learn_languages(docs), quality_classifier.learn_quality(docs, labels)
    assert os.getpid() not in (languages["process"], quality["process"])
    learnt = docs.where(~language_id.held_out("doc_id", 3, 1)).where("text is not null and lang is not null")
    assert languages["pairs"] == [(r.text, r.lang) for r in learnt.collect()]
    own = docs.where(~language_id.held_out("doc_id", 4, 2)).where("doc_id < 90").collect()
    assert quality["pairs"] == sorted((r.text, r.doc_id % 2) for r in own)
    assert language_id.learn_languages(docs.limit(0)) is None
