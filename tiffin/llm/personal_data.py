"""Find e-mail addresses, network addresses, card and phone numbers in texts.

Fixed patterns find the plainly written ones. Others are written in ways that patterns alone can't
settle: ``jo (at) example dot org``, ``020 7946 0958``. For them, simple labellers vote, each from one
piece of evidence: the written form, a plausibility rule, a list of known values, the words before,
the characters around. Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeller is, and its labels train the classifier that decides.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.text_batches import text_slices

KINDS = ("email", "ip", "card", "phone")

# ---------------------------------------------------------------- plainly written ones
# Possessive repeats and bounded starts find the same spans as plain patterns, in time
# proportional to the text. Patterns for numbers take their first character before they look at
# the one in front of it: Python then skips quickly to the next such character.

LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

Span = tuple[int, int]


def _local_part(text: str, first: int, end: int) -> int:
    start = end
    while start > first and text[start - 1] in LOCAL_CHARACTERS:
        start -= 1
    return start


def _emails(text: str) -> Iterator[Span]:
    first, at = 0, text.find("@")
    while at >= 0:
        start, host = _local_part(text, first, at), HOST.match(text, at + 1)
        first = at + 1
        if start < at and host:
            yield start, host.end()
            first = host.end()
        at = text.find("@", first)


def _small_parts(parts: list[str]) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts)


def passes_check_digit(digits: str) -> bool:
    """Luhn's check of a card number."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind that are written in the common form, in code points."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    found["ip"] = [m.span() for m in DOTTED.finditer(text) if _small_parts(m[0].split("."))]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and passes_check_digit(digits):
            found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in PLUS_NUMBER.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return found


# ---------------------------------------------------------------- candidates in other forms

OPEN, CLOSE = r" ?[(\[{<] ?", r" ?[)\]}>] ?"
HIDDEN_MARK = re.compile(r" @|@ |[(\[{<] ?(?:[Aa][Tt]|@|[Dd][Oo][Tt]|\.) ?[)\]}>]| [Dd][Oo][Tt] ")
AT = re.compile(rf"{OPEN}(?:[Aa][Tt]|@){CLOSE}| ?@ ?| [Aa][Tt] ")
SPELT_DOT = rf"(?:\.|{OPEN}(?:[Dd][Oo][Tt]|\.){CLOSE}| [Dd][Oo][Tt] )"
SPELT_HOST = re.compile(rf"[A-Za-z0-9-]++(?:{SPELT_DOT}[A-Za-z0-9-]++)++")
SPELT_DOTTED = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:{SPELT_DOT}[0-9]{{1,3}}){{3}}(?![0-9])")
TWO_COLONS = re.compile(":[0-9A-Fa-f]{0,4}:")
COLON_GROUPS = re.compile(r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![0-9A-Za-z:])")
LOOSE_DIGITS = re.compile(r"[0-9](?<![0-9].)(?:[  ._/-]{0,2}[0-9]){12,18}(?![0-9])")
NUMBER_GROUPS = re.compile(
    r"[(0-9](?<![0-9A-Za-z].)(?:"
    r"(?<!\+.)(?:(?<=\()[0-9]{2,5}|(?<=[0-9])[0-9]{1,4})\)?(?:[  ./-]{1,2}\(?[0-9]{2,5}\)?){1,5}"
    r"|(?<=0)[0-9]{8,13})(?![0-9A-Za-z])")

# Each candidate of any kind holds one of these traces.
TRACES = "|".join([
    "@", HIDDEN_MARK.pattern, TWO_COLONS.pattern, r"[0-9]\.[0-9]+\.[0-9]", r"\+[0-9]", r"[0-9](?:[  ()._/-]{0,4}[0-9]){6}"])


def _spelt_emails(text: str) -> Iterator[Span]:
    first = 0
    for m in AT.finditer(text):
        if m.start() >= first and (start := _local_part(text, first, m.start())) < m.start():
            if host := SPELT_HOST.match(text, m.end()):
                yield start, host.end()
                first = host.end()


def _is_address(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def other_spans(text: str) -> Iterator[tuple[str, Span]]:
    """Candidates of each kind in any form; plainly written ones may be among them."""
    hidden = HIDDEN_MARK.search(text)
    if hidden:
        for span in _spelt_emails(text):
            yield "email", span
        for m in SPELT_DOTTED.finditer(text):
            if _small_parts(re.findall("[0-9]+", m[0])):
                yield "ip", m.span()
    if TWO_COLONS.search(text):
        for m in COLON_GROUPS.finditer(text):
            if _is_address(m[0]):
                yield "ip", m.span()
    for m in LOOSE_DIGITS.finditer(text):
        if passes_check_digit(NOT_DIGITS.sub("", m[0])):
            yield "card", m.span()
    for m in NUMBER_GROUPS.finditer(text):
        if 7 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            yield "phone", m.span()


# ---------------------------------------------------------------- labellers

YES, UNSURE, NO = 1, 0, -1
CONTEXT = 40

# Generic top-level domains in common use; those of countries have two letters.
TOP_LEVEL_DOMAINS = frozenset("com org net edu gov mil int info biz name io app dev example".split())
# First digits of the large card issuers.
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "27", "34", "37", "36", "38", "30",
                 "35", "60", "62", "64", "65")
# Words that announce a value of the kind, in the languages of the corpus.
CUES = {
    "email": "e-mail email mail correo courriel contact contacto kontakt write escribe",
    "ip": "ip host server address adresse client router gateway",
    "card": "card visa mastercard amex credit carte tarjeta karte kreditkarte payment",
    "phone": "phone tel telephone call mobile fax cell teléfono telefono llamar téléphone appelez telefon anruf handy",
}
# Words that announce some other number.
OTHER_CUES = ("version release chapter section order invoice isbn issn doi serial ticket build figure table page "
              "between from years rev token hash")
CUE_PATTERNS = {kind: re.compile(rf"\b(?:{'|'.join(words.split())})\b", re.I) for kind, words in CUES.items()}
OTHER_CUE_PATTERN = re.compile(rf"\b(?:{'|'.join(OTHER_CUES.split())})\b", re.I)
DATE_OR_RANGE = re.compile(r"(?:1[5-9]|20)[0-9]{2}\W{1,2}[0-9]{1,4}(?:\W{1,2}[0-9]{2,4})*|[0-9]{1,2}\W[0-9]{1,2}\W(?:19|20)[0-9]{2}")
THOUSANDS = re.compile(r"[0-9]{1,3}(?:[ . ][0-9]{3})+")
CLEAR_FORMS = {
    "email": re.compile(r"[^ ]+(?:@| ?[(\[{<] ?(?:at|@) ?[)\]}>] ?).+", re.I),
    "ip": re.compile(r"[0-9.]+|.*::.*|(?:[^:]+:){7}[^:]+"),
    "card": re.compile(r"[0-9]+|[0-9]{4}(?:[^0-9]{1,2}[0-9]{4}){3}|[0-9]{4}[^0-9]{1,2}[0-9]{6}[^0-9]{1,2}[0-9]{5}"),
    "phone": re.compile(r"\+.*|\(0?[0-9]{2,4}\)[ -]?[0-9].*|0[0-9]{1,4}[ /-][0-9 -]{5,}|[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}"),
}


def _form(kind: str, value: str, text: str, span: Span) -> int:
    return YES if CLEAR_FORMS[kind].fullmatch(value) else UNSURE


def _plausible(kind: str, value: str, text: str, span: Span) -> int:
    if kind == "email":
        return YES if re.search(r"[A-Za-z]{2,}$", value) else NO
    if kind == "ip":
        return NO if re.match(r"0+\D", value) else YES
    digits = len(NOT_DIGITS.sub("", value))
    if kind == "card":
        return YES if digits in (15, 16) else UNSURE
    return NO if DATE_OR_RANGE.fullmatch(value) or THOUSANDS.fullmatch(value) else YES if digits >= 9 else UNSURE


def _known(kind: str, value: str, text: str, span: Span) -> int:
    if kind == "email":
        last = re.split("[^A-Za-z]+", value)[-1].lower()
        return YES if last in TOP_LEVEL_DOMAINS or len(last) == 2 else NO
    if kind == "ip":
        # No host has an address that starts with 0 or lies above 223.
        return YES if ":" in value or 0 < int(re.match("[0-9]+", value)[0][-3:]) < 224 else NO
    digits = NOT_DIGITS.sub("", value)
    if kind == "card":
        return YES if digits.startswith(CARD_PREFIXES) else NO
    return YES if value.startswith(("+", "0", "(")) else UNSURE


def _announced(kind: str, value: str, text: str, span: Span) -> int:
    before = text[max(0, span[0] - CONTEXT):span[0]]
    if CUE_PATTERNS[kind].search(before):
        return YES
    return NO if OTHER_CUE_PATTERN.search(before) else UNSURE


def _stands_alone(kind: str, value: str, text: str, span: Span) -> int:
    around = text[span[0] - 1:span[0]] + text[span[1]:span[1] + 1]
    return NO if re.search(r"[0-9A-Za-z_/=#$€£%-]", around) else YES


LABELLERS: tuple[Callable[[str, str, str, Span], int], ...] = (_form, _plausible, _known, _announced, _stands_alone)


def votes(kind: str, text: str, span: Span) -> tuple[int, ...]:
    value = text[span[0]:span[1]]
    return tuple(label(kind, value, text, span) for label in LABELLERS)


# ---------------------------------------------------------------- learning

# Chance of a yes, an unsure and a no for a true and a false candidate before any text is seen, and how
# many candidates this belief weighs.
PRIOR = np.array([[0.6, 0.3, 0.1], [0.15, 0.4, 0.45]])
PRIOR_WEIGHT = 50.0
MIN_CHANCE = 0.9
ALL_VOTES = np.array(list(product((YES, UNSURE, NO), repeat=len(LABELLERS))))


class SpanModel(NamedTuple):
    """Weights of the final classifier for each kind: one per labeller and vote, and a constant."""

    weights: dict[str, np.ndarray]

    def accepts(self, kind: str, cast: tuple[int, ...]) -> bool:
        return float(_features(np.array([cast]))[0] @ self.weights[kind]) >= np.log(MIN_CHANCE / (1 - MIN_CHANCE))


def _features(cast: np.ndarray) -> np.ndarray:
    return np.hstack([cast == YES, cast == NO, np.ones((len(cast), 1))]).astype(float)


def labeller_reliabilities(cast: np.ndarray, times: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Reliabilities of the labellers, and the chance that each row of votes belongs to a true candidate.

    Expectation-maximisation for votes that are independent given the truth. True and false
    candidates weigh the same, so that a kind with few false ones doesn't accept everything.
    ``reliabilities[labeller, truth, vote]`` is the chance of a vote, with the truths and votes of ``PRIOR``.
    """
    chances = np.repeat(PRIOR[None], cast.shape[1], axis=0)
    outcome = 1 - cast
    one_hot = outcome[:, :, None] == np.arange(3)
    truth = np.full(len(cast), 0.5)
    for _ in range(rounds):
        logs = np.einsum("nlv,ltv->nt", one_hot, np.log(chances))
        truth = 1 / (1 + np.exp(logs[:, 1] - logs[:, 0]))
        weight = np.stack([truth, 1 - truth], axis=1) * times[:, None]
        chances = np.einsum("nt,nlv->ltv", weight, one_hot) + PRIOR_WEIGHT * PRIOR
        chances /= chances.sum(axis=2, keepdims=True)
    return chances, truth


def fit_classifier(cast: np.ndarray, times: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression on the labels of the labeller model, by Newton's method.

    Every possible row of votes takes part with a small weight, so unseen ones are judged as well.
    """
    every = np.vstack([cast, ALL_VOTES])
    counts = np.concatenate([times, np.zeros(len(ALL_VOTES))])
    _, truth = labeller_reliabilities(every, counts)
    x, weight = _features(every), counts / max(counts.sum(), 1) + 1 / len(ALL_VOTES)
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weight * (truth - chance)) - 1e-3 * beta
        curvature = (x.T * (weight * chance * (1 - chance))) @ x + 1e-3 * np.eye(len(beta))
        beta += np.linalg.solve(curvature, gradient)
    return beta


def _candidates(text: str) -> tuple[dict[str, list[Span]], list[tuple[str, Span]]]:
    """Plain spans, and the candidates in other forms that overlap none of them."""
    plain = plain_spans(text)
    taken: list[Span] = []
    for start, end in sorted(span for spans in plain.values() for span in spans):
        if taken and start < taken[-1][1]:
            first, last = taken.pop()
            start, end = first, max(last, end)
        taken.append((start, end))
    others, k = [], 0
    for kind, (start, end) in sorted(other_spans(text), key=lambda found: found[1]):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            others.append((kind, (start, end)))
    return plain, others


def _texts_to_search(texts: pa.Array) -> Iterator[str]:
    """Each text, or an empty one in its place if it holds no trace of a candidate.

    Arrow looks for all traces at once, many times faster than the patterns for each kind.
    """
    for text, has_trace in zip(texts, pc.match_substring_regex(texts, TRACES).to_pylist(), strict=True):
        yield text.as_py() if has_trace else ""


def _vote_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple] = Counter()
    for part in text_slices(batches):
        for text in _texts_to_search(part["text"]):
            plain, others = _candidates(text)
            for kind, span in [*((kind, span) for kind, spans in plain.items() for span in spans), *others]:
                counts[kind, *votes(kind, text, span)] += 1
    if counts:
        columns = [*zip(*counts, strict=True), list(counts.values())]
        names = ["kind", *(f"vote{k}" for k in range(len(LABELLERS))), "times"]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)


def learn_span_model(docs: DataFrame) -> SpanModel:
    """Estimate the labellers from all candidates of the corpus and train the classifier.

    Only the number of times that each row of votes occurs reaches the driver: at most 3 to the
    power of the labellers for each kind.
    """
    names = [f"vote{k}" for k in range(len(LABELLERS))]
    schema = ", ".join(["kind string", *(f"{name} long" for name in names), "times long"])
    counted = docs.select("text").mapInArrow(_vote_counts, schema).groupBy("kind", *names).agg(F.sum("times"))
    rows = sorted(map(tuple, counted.collect()))
    weights = {}
    for kind in KINDS:
        own = np.array([row[1:] for row in rows if row[0] == kind], dtype=float).reshape(-1, len(names) + 1)
        weights[kind] = fit_classifier(own[:, :-1], own[:, -1])
    return SpanModel(weights)


# ---------------------------------------------------------------- result

def _listed(spans: list[tuple[str, Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, (start, end) in spans)


def find_in_text(text: str, model: SpanModel) -> tuple[dict[str, list[Span]], list[tuple[str, Span]]]:
    """Plain spans by kind, and all spans: by kind, then start. Added spans overlap no other of their kind."""
    plain, others = _candidates(text)
    every = [(kind, span) for kind in KINDS for span in plain[kind]]
    end = 0
    for kind, span in others:
        if span[0] >= end and model.accepts(kind, votes(kind, text, span)):
            every.append((kind, span))
            end = span[1]
    return plain, sorted(every, key=lambda found: (KINDS.index(found[0]), found[1]))


RESULT_SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Personal data in each document.

    Per row of ``docs``: the number of plainly written spans of each kind, the SHA-256 of their list,
    and the list of all spans, ``kind:start:end`` in code points. A null text is empty. Repeated rows
    give repeated results, an empty table none; further columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text in _texts_to_search(part["text"]):
                plain, every = find_in_text(text, model)
                base = _listed([(kind, span) for kind in KINDS for span in plain[kind]])
                rows.append((*(len(plain[kind]) for kind in KINDS), hashlib.sha256(base.encode()).hexdigest(), _listed(every)))
            names = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(c) for c in zip(*rows, strict=True))], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, RESULT_SCHEMA)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by a model of the same corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(docs, learn_span_model(docs))
