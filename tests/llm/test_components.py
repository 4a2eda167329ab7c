"""Connected components against a plain search, and rows with clashing column names. All rows are made up."""

import random

from tiffin.llm import similarity_join
from tiffin.llm.components import connected_components


def test_random_graphs_and_long_chains(spark):
    pick = random.Random(4)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)]
    edges = [(a, b) for a, b in edges if a != b] + [(1000 + k, 1001 + k) for k in range(150)]
    own = {node: node for edge in edges for node in edge}
    for _ in own:
        for a, b in edges:
            own[a] = own[b] = min(own[a], own[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(own)
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(own[r.node])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(own.values()))


def test_columns_named_like_our_own_are_kept(spark):
    text = "one two three four five six seven"
    rows = [(k, text, f"r{k}", k) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, _row long")
    kept = similarity_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and list(map(tuple, kept.collect())) == rows[:1]


def test_packed_sets_are_unpacked_alike(spark):
    import numpy as np

    values = np.array([0, 1, 255, 1 << 47, (1 << 48) - 1], np.uint64)
    assert (similarity_join.unpacked_set(similarity_join.packed_set(values)) == values).all()
    assert len(similarity_join.unpacked_set(b"")) == 0


def test_wide_clusters_are_split_without_losing_links(spark, monkeypatch):
    """A chain of made-up texts, each sharing a passage with the next, is searched in parts and not as a whole."""
    pick = random.Random(8)
    words = [f"w{k}" for k in range(5000)]
    texts = [pick.choices(words, k=60) for _ in range(60)]
    for k in range(1, 60):
        texts[k][:12] = texts[k - 1][-12:]
    near = [[*t[:30], "changed", *t[31:]] for t in texts[::3]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts + near)], "doc_id long, text string")
    searched, search = [], similarity_join.search_clusters

    def watched(texts, clusters, *settings):
        searched.append(clusters.groupBy("cluster").count().agg({"count": "max"}).first()[0])
        return search(texts, clusters, *settings)

    monkeypatch.setattr(similarity_join, "TILE_SHINGLES", 150)
    monkeypatch.setattr(similarity_join, "search_clusters", watched)
    found = {r.doc_id: r.component_id for r in similarity_join.link_similar(docs, 3, 90).collect()}
    assert found == {k: k if k < 60 else 3 * (k - 60) for k in range(80)}
    assert searched[0] < 10
