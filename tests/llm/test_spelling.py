"""Spelling groups against comparison of all pairs. All words are made up for the tests."""

import collections
import itertools
import random
import re
import zlib

from tiffin.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        rows[word] = (n, len(near), counts[forms[word]] if forms[word] else None)
    result = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        result.add((word, forms[word], root, *rows[word]))
    return result


def made_up_texts():
    pick = random.Random(4)
    stems = ["".join(pick.choices("aabé", k=pick.randint(5, 9))) for _ in range(60)]
    texts = [" ".join(pick.choices(stems, weights=[k * k + 1 for k in range(60)], k=400)) for _ in range(40)]
    long = "x" * 3000
    return [*texts, None, "", "short one", f"{long} {long}y-{long}z " * 6, "Straße×STRASSE9strasse " * 5,
            texts[0], "İstanbul istanbul " * 7]


def test_documents_match_all_pairs(spark):
    rows = [(k, text, "clash", 1) for k, text in enumerate(made_up_texts())]
    rows += rows[:2]
    counts = collections.Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = spelling.group_spellings(spelling.vocabulary(spelling.with_typos(spelling.words_of(docs))))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(found.collect(), key=str) == sorted(expected(counts), key=str)
    assert spelling.group_spellings(spelling.vocabulary(spelling.words_of(docs.limit(0)))).count() == 0


def test_chains_of_forms_lead_to_the_root(spark):
    chain = {"a" * k + "b" * (20 - k): 5 ** k for k in range(14)}
    table = spark.createDataFrame(list(chain.items()), "word string, n long")
    assert {r.root for r in spelling.group_spellings(table).collect()} == {"a" * 13 + "b" * 7}


def test_acceptor_finds_every_near_pair_once():
    words = sorted({"".join(w) for k in range(5) for w in itertools.product("ab", repeat=k)} - {"abab"})
    pairs = [tuple(sorted((words[i], words[j]))) for i, j in spelling.Acceptor(words).near_pairs()]
    assert sorted(pairs) == [(a, b) for a, b in itertools.combinations(words, 2) if one_edit_apart(a, b)]
