"""Group words of a corpus with their more frequent spelling.

Two words are near if one inserted, deleted or replaced character turns one into the other. Such
words agree in their first or in their second half, so words are dealt out by halves, and each task
searches the words that share one. There the vocabulary becomes a minimised acceptor. Composed with
a machine that makes one edit, and with the acceptor again, it accepts just the near pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.tables import settled

WORD_SEPARATOR = "[^A-Za-zÀ-ÿ]+"
CAPITALS, SMALL_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 6
MIN_COUNT = 5
# How many times as frequent a near word must be to count as the form of a word.
FORM_RATIO = 5
TYPO_RATE = 199


def words_of(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """``doc_id`` and each run of at least ``min_length`` letters in its text, in ASCII lower case. A null text has none."""
    lower = F.translate("text", CAPITALS, SMALL_LETTERS)
    return (docs.select("doc_id", F.explode(F.split(lower, WORD_SEPARATOR)).alias("word"))
                .where(F.length("word") >= min_length))


def with_typos(words: DataFrame) -> DataFrame:
    """The words, one in ``TYPO_RATE`` with one letter missing, as the checksum of document and word says."""
    checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
    at = (F.col("checksum") % F.length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return words.withColumn("checksum", checksum).select(
        "doc_id", F.when(F.col("checksum") % TYPO_RATE == 0, shorter).otherwise(F.col("word")).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words of enough characters and occurrences, with their number ``n``."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= min_count))


class Acceptor:
    """Minimised acceptor of sorted distinct words.

    State ``s`` has the transitions ``arcs[s]``: character to next state. ``sizes[s]`` counts the
    words accepted from there, which gives every word its rank without keeping it.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        open_states: list[tuple[dict[str, int], bool]] = [({}, False)]
        before = ""
        for word in words:
            shared = 0
            while shared < len(before) and before[shared] == word[shared:shared + 1]:
                shared += 1
            self._close(open_states, before, shared)
            open_states.extend(({}, False) for _ in word[shared:])
            open_states[-1] = (open_states[-1][0], True)
            before = word
        self._close(open_states, before, 0)
        self.start = self._state(*open_states[0])

    def _close(self, open_states: list[tuple[dict[str, int], bool]], word: str, depth: int) -> None:
        for k in range(len(word), depth, -1):
            state = self._state(*open_states.pop())
            open_states[-1][0][word[k - 1]] = state

    def _state(self, arcs: dict[str, int], final: bool) -> int:
        """The one state with these transitions: states that accept the same are merged."""
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
            self.sizes.append(final + sum(self.sizes[s] for s in arcs.values()))
        return self._known[key]

    def ranked_arcs(self, state: int) -> list[tuple[str, int, int]]:
        """Transitions with the number of accepted words that come before their own."""
        ranked, rank = [], int(self.final[state])
        for character, to in self.arcs[state].items():
            ranked.append((character, to, rank))
            rank += self.sizes[to]
        return ranked

    def shared(self, one: int, other: int, not_first: str = "") -> list[tuple[int, int]]:
        """Ranks, in either state, of the words that both accept and that don't start with ``not_first``."""
        found, open_pairs = [], [(one, other, 0, 0, not_first)]
        while open_pairs:
            p, q, i, j, barred = open_pairs.pop()
            if self.final[p] and self.final[q]:
                found.append((i, j))
            second = {character: (to, rank) for character, to, rank in self.ranked_arcs(q)}
            for character, to, rank in self.ranked_arcs(p):
                if character != barred and character in second:
                    to_other, rank_other = second[character]
                    open_pairs.append((to, to_other, i + rank, j + rank_other, ""))
        return found

    def edited_here(self, state: int) -> list[tuple[int, int]]:
        """Ranks of the pairs accepted from here whose first difference is an edit at this very place."""
        pairs, arcs = [], self.ranked_arcs(state)
        for k, (character, to, rank) in enumerate(arcs):
            for _, other, other_rank in arcs[k + 1:]:
                pairs += [(rank + i, other_rank + j) for i, j in self.shared(to, other)]
            # The character is missing in the other word. In a run of equal ones, the last counts as missing.
            pairs += [(rank + i, j) for i, j in self.shared(to, state, character)]
        return pairs

    def near_pairs(self) -> Iterator[tuple[int, int]]:
        """Ranks of all pairs of words that are one edit apart, each pair once."""
        edited: dict[int, list[tuple[int, int]]] = {}
        open_states = [(self.start, 0)]
        while open_states:
            state, first = open_states.pop()
            if self.sizes[state] < 2:
                continue
            if state not in edited:
                edited[state] = self.edited_here(state)
            for i, j in edited[state]:
                yield first + i, first + j
            open_states.extend((to, first + rank) for _, to, rank in self.ranked_arcs(state))


def _halves(word: Column) -> Column:
    """The groups of a word: by its first or second half, for near words as long as it, or one longer or shorter.

    ``short`` is the length of the shorter word of a pair, of which the first ``short / 2``
    characters and the rest are its halves. The longer word has the same first or last characters.
    """
    length = F.length(word)

    def group(short: Column, first: bool) -> Column:
        head = F.floor(short / 2).cast("int")
        half = F.substring(word, F.lit(1), head) if first else F.substring(word, length - (short - head) + 1, short - head)
        return F.struct(short.alias("short"), F.lit(first).alias("is_first"), half.alias("half"))

    return F.array(*(group(short, first) for short in (length, length - 1) for first in (True, False)))


NEAR_SCHEMA = "word string, n_near long, near_n long, near string"


def _near_in_group(short: int, is_first: bool, counts: dict[str, int]) -> dict[str, tuple[int, int, str]]:
    """Per word its near words in this group: how many, and the count and text of the most frequent.

    Pairs that share both halves are left to the group of the first half.
    """
    head, best = short // 2, {}
    words = sorted(counts) if is_first else sorted(counts, key=lambda word: word[::-1])
    machine = Acceptor([word[head:] for word in words] if is_first else [word[::-1][short - head:] for word in words])
    for i, j in machine.near_pairs():
        one, other = words[i], words[j]
        if min(len(one), len(other)) != short or (not is_first and one[:head] == other[:head]):
            continue
        for word, near in ((one, other), (other, one)):
            times, n, text = best.get(word, (0, 0, ""))
            better = (-counts[near], near) < (-n, text)
            best[word] = (times + 1, counts[near], near) if better else (times + 1, n, text)
    return best


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, counts = None, {}

    def found() -> Iterator[pa.RecordBatch]:
        if len(counts) > 1 and (best := _near_in_group(*current[:2], counts)):
            times, n, text = zip(*best.values(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(best, pa.string()), pa.array(times, pa.int64()), pa.array(n, pa.int64()),
                 pa.array(text, pa.string())], names=["word", "n_near", "near_n", "near"])

    for batch in batches:
        for *group, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if group != current:
                yield from found()
                current, counts = group, {}
            counts[word] = n
    yield from found()


def near_words(words: DataFrame) -> DataFrame:
    """For each word of a vocabulary that has near words: their number, and the most frequent one with its count."""
    dealt = words.select(F.explode(_halves(F.col("word"))).alias("group"), "word", "n").select("group.*", "word", "n")
    keys = ["short", "is_first", "half"]
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_near_words, NEAR_SCHEMA)
    most = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("most")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), most).select(
        "word", "n_near", (-F.col("most.rank")).alias("near_n"), F.col("most.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms. Every step doubles the part of the chain that is known."""
    roots = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = settled(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a vocabulary of distinct words with counts ``n``.

    A word's form is its most frequent near word, the first in code-point order of several, if it is
    at least ``FORM_RATIO`` times as frequent. Following forms leads to the root. Words have two
    characters or more. An empty vocabulary gives an empty result.
    """
    words = settled(words.select("word", "n"))
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    formed = settled(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(is_form, F.col("near")).alias("form"),
                                 F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of all words in ``documents``, after reproducible typing errors."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_spellings(vocabulary(with_typos(words_of(docs, MIN_LENGTH))))
