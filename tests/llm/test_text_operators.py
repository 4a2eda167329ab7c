"""Text operators against brute force, libraries and held-out rows. All texts are made up for the tests."""

import collections
import itertools
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tiffin.llm import (
    decontamination, language_id, language_model, main_text, packing, quality_classifier, quality_rules,
    similarity_join, token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, score double"
LETTERS = {"aa": "aeiou bcd", "bb": "xyz uvw"}


def sentence(seed, lang="aa", words=80):
    pick = random.Random(seed)
    pool = ["".join(pick.choices(LETTERS[lang].replace(" ", ""), k=pick.randint(2, 7))) for _ in range(words)]
    return " ".join(pool) + "."


@pytest.fixture(scope="module")
def rows():
    texts = [sentence(k, "aa" if k % 2 else "bb") for k in range(60)]
    near = texts[4].rsplit(" ", 1)[0] + " changed."
    odd = [None, "", "   ", "one", "TWO words", "  ", "a  b\n\nc <|endoftext|> d", "x" * 5000, texts[3], texts[3], near,
           "tab\tand\x1cseparator", "é İ ß 漢字 🙂"]
    return [(k, t, ("aa" if k % 2 else "bb") if k < 60 else None, "s", None, None, None) for k, t in enumerate(texts + odd)] + [
        (3, texts[3], "aa", "s", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_packing_round_trip(docs, rows, none):
    packed = packing.pack_documents(docs, capacity=64, with_ids=True)
    encode = tokenizer("byte_bpe_50k.json").encode
    want = collections.Counter((r[0], *encode(r[1] or "", add_special_tokens=False).ids, 0) for r in rows)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed.collect():
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        pieces[r.doc_id].append((r.start, tuple(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    single = {key: n for key, n in want.items() if n == 1}
    for doc_id, *ids in single:
        if doc_id != 3:
            assert [t for _, own in sorted(pieces[doc_id]) for t in own] == ids
    for own in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == list(ends[:-1]) and ends[-1] <= 64
    assert packing.pack_documents(none).count() == 0


def test_open_bins_close_the_fullest_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 2, 4)] == [(0, 0), (1, 0), (2, 0), (2, 8), (0, 6)]


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 256), (40, 3)])
def test_token_counts_match_the_library(docs, rows, none, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = tokenizer("word_bpe_49k.json").encode
    found = token_counts.count_tokens(docs, path, 50, chunk, overlap).collect()
    want = [(r[0], len((r[1] or "").encode()), n := len(encode(r[1] or "", add_special_tokens=False).ids), n > 50) for r in rows]
    assert sorted(map(tuple, found)) == sorted(want)
    assert token_counts.count_tokens(none, path).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similarity_join_matches_brute_force(docs, rows, none, size, percent):
    sets = []
    for r in rows:
        w = words(r[1])
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    component = [r[0] for r in rows]
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = similarity_join.link_similar(docs, size, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, component))
    kept = similarity_join.keep_one_of_each(docs, size, percent)
    full = {c for s, c in zip(sets, component) if s}
    assert kept.count() == len(full) + sum(not s for s in sets) and kept.columns == docs.columns
    assert similarity_join.link_similar(none).count() == 0


def test_language_model_base_and_own_scores(docs, rows, none):
    tokens = [[*words(r[1]), None] for r in rows]
    held = [zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows]
    count = collections.Counter(t for own, h in zip(tokens, held) if not h for t in own)
    total, distinct = sum(count.values()), len(count)
    want = sorted((r[0], h, len(own), sum(count[t] > 0 for t in own), total,
                   round(sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in own), 6))
                  for r, h, own in zip(rows, held, tokens))
    found = language_model.score_texts(docs).collect()
    assert sorted((*r[:5], round(r.base_score, 6)) for r in found) == want
    assert all(-math.inf < r.score < 0 for r in found)
    assert language_model.score_texts(none).count() == 0


def test_language_model_predicts_each_byte_from_those_before_it(spark):
    learned = [k for k in range(60) if zlib.crc32(str(k).encode()) % 7 != 2]
    other = next(k for k in range(60) if k not in learned)
    unspaced = "".join(random.Random(1).choices("漢字仮名交文章", k=400))
    texts = {k: sentence(k, "aa" if k % 2 else "bb", 30) for k in learned} | {other: unspaced}
    followers = collections.defaultdict(collections.Counter)
    for k in learned:
        data = bytes(5) + texts[k].encode() + b"\0"
        for at in range(5, len(data)):
            for size in range(6):
                followers[data[at - size:at]][data[at]] += 1

    def chance(context, byte):
        shorter = (lambda b: chance(context[1:], b)) if context else lambda b: 1 / 256
        seen = followers.get(context)
        if not seen:
            return shorter(byte)
        total, given = sum(seen.values()), language_model.DISCOUNT
        if byte in seen:
            return (seen[byte] - given) / total
        return given * len(seen) / total * shorter(byte) / (1 - sum(map(shorter, seen)))

    def score(text):
        data, own, weight, total = bytes(5) + text.encode() + b"\0", collections.Counter(), language_model.CORPUS_WEIGHT, 0
        for at in range(5, len(data)):
            context, byte = data[at - 5:at], data[at]
            total += math.log10((own[context, byte] + weight * chance(context, byte)) / (own[context] + weight))
            own.update([(context, byte), context])
        return total

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    assert found == pytest.approx({k: score(t) for k, t in texts.items()}) and found[other] < -300


def test_language_model_scores_a_text_of_several_slices(spark, monkeypatch):
    text = sentence(5, words=400)
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short"), (3, text + "!")], "doc_id long, text string")
    whole = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    monkeypatch.setattr(language_model, "SLICE_BYTES", 500)
    cut = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    assert cut[2] == pytest.approx(whole[2]) and cut[1] == pytest.approx(whole[1], rel=0.05)


def test_language_model_sums_own_uses_of_all_texts_of_a_slice():
    # Made-up texts that repeat themselves and each other.
    texts = ["abcabcabcabc", "", "abcabc", "x" * 50, sentence(1), sentence(1)]
    (piece, bounds), = language_model.grams(pa.array(texts))
    keys = np.unique(piece)
    weights = language_model.CORPUS_WEIGHT * np.linspace(0.01, 0.9, len(keys))
    weight_of, want = dict(zip(keys.tolist(), weights, strict=True)), []
    for start, end in bounds.reshape(-1, 2):
        own, total = collections.Counter(), 0
        for gram in piece[start:end].tolist():
            total += math.log10((own[gram] + weight_of[gram]) / (own["context", gram >> 8] + language_model.CORPUS_WEIGHT))
            own.update([gram, ("context", gram >> 8)])
        want.append(total)
    assert language_model.own_scores(piece, bounds, keys, weights) == pytest.approx(want)


def test_stages_take_texts_apart_in_small_slices(spark):
    class Batches:
        """Stands in for a table, to call what Spark would call with its batches."""
        sparkSession, schema = spark, None

        def select(self, *columns):
            return self

        def mapInArrow(self, function, schema):
            return function

    # Made-up texts of 8 MB in one batch.
    batch = pa.RecordBatch.from_pydict({
        "doc_id": list(range(800)), "text_key": list(range(800)), "text": [f"{k} made up " * 800 for k in range(1000, 1800)]})
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for work in (language_id.identify_languages(Batches(), None), language_id.keep_identified(Batches(), None),
                 similarity_join.describe_texts(Batches(), 5, 80), packing.token_pieces(Batches(), rank_file)):
        assert len(list(work([batch]))) >= 4


def test_languages_of_held_out_texts(docs, none):
    found = language_id.identify_languages(docs, language_id.learn_languages(docs)).collect()
    known = [r for r in found if r.doc_id < 60]
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") and not r.rejected for r in known)
    assert {r.lang_pred for r in found if r.doc_id in (60, 61, 62, 65)} == {"und"}
    assert language_id.identify_languages(none, language_id.learn_languages(none)).count() == 0


def test_quality_of_held_out_texts(spark, none):
    texts = [(k, sentence(k) if k % 2 else sentence(k).replace(" ", "%%% ")) for k in range(200)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    found = quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, labels)).collect()
    assert all(r.predicted == r.doc_id % 2 for r in found if r.doc_id < 200) and len(found) == 202
    assert quality_classifier.score_quality(none, quality_classifier.learn_quality(none, labels)).count() == 0


def test_quality_measures_match_brute_force(docs, rows, none):
    def measures(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(own, own[1:], own[2:]))
        seen, lines = collections.Counter(windows), [x for x in (text or "").split("\n") if words(x)]
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
                len(own) < 50 or 100 * len(covered) > 50 * len(own))

    found = quality_rules.apply_quality_rules(docs).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted((r[0], *measures(r[1])) for r in rows)
    assert all(r.kept for r in found if r.doc_id < 60) and not any(r.kept and r.base_failed for r in found)
    assert quality_rules.apply_quality_rules(none).count() == 0


def test_one_more_document_changes_limits_only_a_little(spark):
    def limits(n):
        texts = [(k, "word " * 60 + "#" * (k % 7), "aa", "small") for k in range(n)]
        texts += [(k, "longer " * 60 + "#" * (k % 40), "aa", "large") for k in range(1000, 1400)]
        measured = quality_rules.measure_texts(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
        own = quality_rules.adaptive_limits(measured).where("source = 'small'").first()
        return np.array([x for rule in quality_rules.RULES for x in own[f"{rule}_limits"]])

    below, at = limits(99), limits(100)
    assert np.abs(below - at).max() < 0.02 and np.abs(limits(5) - at).max() > 0.02


def test_short_benchmark_items_are_found_word_by_word(spark):
    benchmark = spark.createDataFrame([(1, "Blue whale sings"), (2, ""), (3, "zebra"), (4, "one two three four")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "A blue, whale sings; the blue whale sings."), (2, "blue whale"), (3, "Zebra"), (4, "whale sings blue"),
        (5, "zero one two three four five"), (6, None), (7, "")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.word_position) for r in found) == [(1, 1, 1), (1, 1, 5), (3, 3, 0), (5, 4, 1)]


def test_benchmark_passages_are_found(spark, docs, none):
    item = sentence(901, words=30)
    benchmark = spark.createDataFrame([(1, item), (2, sentence(902, words=30)), (3, "too short"), (4, None)], "item_id long, text string")
    leaked = [(500, f"{sentence(7)} {item.upper()} {sentence(8)}"), (501, item), (502, item[:60]), (503, None)]
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaked, "doc_id long, text string"))
    found = decontamination.find_leaks(both, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(500, 1, 1.0), (501, 1, 1.0)]
    assert decontamination.without_leaks(both, benchmark).count() == both.count() - 2
    assert decontamination.find_leaks(none, benchmark).count() == 0


def test_main_text_leaves_boilerplate_out(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
        <div class="cookie-notice">We use cookies.</div><article><h1>A title</h1><p>Fish &amp; chips,<br>for  all.<p>Short.</article>
        <div id="comments"><p>I liked this very much, thank you all.</p></div><footer>&copy; Us</footer></body>"""
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "<p>cut <b")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "A title Fish & chips, for all. Short.", 2: "", 3: "cut"}


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body><p>{}",
    "<head><meta charset=utf-8><title>T</title><p>{}</p>",
    "<head><title>T</title>{}",
    "<head><title>T</title></head><body><form action=x><label>Name</label><select><option>One</select><div><p>{}</p></div></form></body>",
])
def test_main_text_survives_an_open_head_and_a_form_around_the_page(page):
    text = "The council opened the new bridge on Monday, and hundreds of people walked across it."
    assert main_text.main_text(page.format(text)) == text


@pytest.mark.parametrize("page", [
    '<body class="single-post has-sidebar"><article><p>{}</p></article></body>',
    '<div class="right-sidebar"><p>{}</p><div class="sidebar"><p>Read more here.</p></div></div>',
    "<article><p>{}</p><form><p>Your address, please.</p><input name=a></form></article>",
    '<p title="a>{}</p><p class="ad">Buy.</p>',
    "<p data-x=it's>{}</p>",
    '<p title="1 > 0">{}</p>',
])
def test_main_text_survives_layout_names_forms_and_broken_quotes(page):
    text = "The council opened the new bridge on Monday, and hundreds of people walked across it."
    assert main_text.main_text(page.format(text)) == text


def test_main_text_of_a_very_long_page_takes_seconds():
    part = "<p>Weak words</p><div class=menu><a href=x>Home</a></div><ul><li>one, two<li><a href=y>three</a></ul><p>A sentence stands here.</p>"
    start = time.process_time()
    assert main_text.main_text(part * 40_000).count("A sentence stands here.") == 40_000
    assert time.process_time() - start < 60


def test_minimum_cut_costs_no_more_than_any_labelling():
    pick = random.Random(3)
    for size in [1, 2, 5, 8] * 10:
        costs = [pick.uniform(-2, 2) for _ in range(size)]
        edges = [(a, b, pick.random()) for b in range(size) for a in range(b) if pick.random() < 0.5]

        def price(kept):
            return (sum(abs(c) for c, k in zip(costs, kept) if (c > 0) != k)
                    + sum(c for a, b, c in edges if kept[a] != kept[b]))

        best = min(map(price, itertools.product([False, True], repeat=size)))
        assert price(main_text.minimum_cut(costs, edges)) == pytest.approx(best)


def test_minimum_cut_joins_weak_blocks_to_their_neighbours():
    assert main_text.minimum_cut([3.0, -0.5, 2.0, -4.0], [(0, 1, 0.6), (1, 2, 0.6), (2, 3, 0.6)]) == [True, True, True, False]
