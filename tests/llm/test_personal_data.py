"""Personal data search. All names, addresses and numbers are made up for the tests."""

import hashlib
import random
import re
import time

import pyarrow as pa
import pytest

from tiffin.llm import personal_data

SCHEMA = "doc_id long, text string, spans string, kind string"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4539 1488 0343 6467"

# Sentences with one value each that no fixed pattern finds, and sentences with none.
HIDDEN = [
    ("email", "Please write to {} soon.", ["jo.doe (at) mail.example.org", "ann[at]example[dot]com", "kim at example dot net"]),
    ("phone", "Call our phone line {} today.", ["(020) 7946 0958", "020 7946 0123", "555-010-4477"]),
    ("card", "Paid with my visa card {} there.", [CARD.replace(" ", "."), "4539  1488  0343  6467"]),
    ("ip", "The server address is {} now.", ["2001:db8::8a2e:370:7334", "192[.]168[.]10[.]7"]),
]
CLEAN = ["In the years 2010-2015 we met at noon.", "It cost 12 000 000 then.", "See section 4.2.1 of version 3.0.1.",
         "On 2024-01-15 10:30 it rained at home.", "Order 12345-67890 has left.", "std::vector at 5 :: 3 and a @ b",
         "The token was 4929348385146307.", "Look at example 12."]


def brute_force(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(part) > 255 for part in m[0].split(".")):
                continue
            if kind == "card":
                double = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
                if not 16 <= len(digits) <= 19 or sum(d - 9 * (d > 9) for d in double) % 10:
                    continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(1)
    texts = [template.format(pick.choice(values)) for _, template, values in HIDDEN for _ in range(30)] + CLEAN * 10
    texts += [f"Mail to user{k}@example.com or call +1 (555) 010-{k:04}, {CARD}, 10.0.0.{k}." for k in range(100)]
    rows = [(k, text, None, None) for k, text in enumerate(texts)]
    return personal_data.learn_span_model(spark.createDataFrame(rows, SCHEMA))


def test_plain_spans_match_the_patterns(spark, model):
    pick = random.Random(2)
    pieces = ["a", "é", "x.y", "@", "@b.c", "a@b-c.de", "1", "25", "256", ".", "1.2.3.4", "+", "+1 (", ")", "-", " ", "  ",
              CARD, CARD.replace(" ", ""), "555 0100", "\n", "🙂", "000", "%", "_"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 25))) for _ in range(3000)] + [None, "", " ", "a@b.c_d@e.f"]
    rows = [(k, text, "x", None) for k, text in enumerate(texts)] + [(0, texts[0], None, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(found) == len(rows)
    for r in found:
        want = brute_force(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(kind) for s in want) for kind in PATTERNS]
        assert set(want) <= set(r.spans.split(",")) | {""}


def test_only_texts_that_can_hold_a_value_are_searched():
    pick = random.Random(3)
    pieces = [*"0123456789", *"0123456789 .-/()+_:@[]\n", "\u00a0", "::", "fe8", " at ", "(at)", " dot ", "[.]", "x", "\u00e9"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 40))) for _ in range(20000)]
    texts += [template.format(value) for _, template, values in HIDDEN for value in values]
    for text, searched in zip(texts, personal_data._texts_to_search(pa.array(texts)), strict=True):
        assert searched == text or searched == "" and personal_data._candidates(text) == personal_data._candidates(""), text
    plain = ["It rained in 2024, at home.", "Look at example 12: it has 3 dots.", "", None]
    assert list(personal_data._texts_to_search(pa.array(plain))) == [""] * 4


def test_rows_without_id_or_text_and_repeated_rows(spark, model):
    rows = [(None, "Mail a@b.example now.", None, None), (1, None, None, None), (1, "", None, None), *[(2, "At 10.0.0.1.", None, None)] * 2]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.n_ip, r.spans) for r in found) == [
        (0, 1, 0, "email:5:16"), (1, 0, 0, ""), (1, 0, 0, ""), (2, 0, 1, "ip:3:11"), (2, 0, 1, "ip:3:11")]


def test_other_forms_are_found_and_clean_texts_left_alone(model):
    for kind, template, values in HIDDEN:
        for value in values:
            text = f"Well. {template.format(value)}"
            _, found = personal_data.find_in_text(text, model)
            start = text.index(value)
            assert found == [(kind, (start, start + len(value)))], text
    for text in CLEAN:
        assert personal_data.find_in_text(text, model)[1] == [], text


def test_without_any_candidates(spark):
    model = personal_data.learn_span_model(spark.createDataFrame([], SCHEMA))
    assert personal_data.find_in_text("Mail jo (at) example.org, please.", model)[1] == [("email", (5, 24))]
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_unreliable_labellers_are_noticed():
    # The last labeller always says yes; the others agree with each other.
    rows = [(v, v, v, v, 1) for v in (1, -1)]
    chances, truth = personal_data.labeller_reliabilities(personal_data.np.array(rows), personal_data.np.array([500.0, 500.0]))
    assert truth[0] > 0.99 and truth[1] < 0.01
    assert abs(chances[4, 0, 0] - chances[4, 1, 0]) < 0.1 < 0.8 < chances[0, 0, 0] - chances[0, 1, 0]


@pytest.mark.parametrize("text", ["x" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "@" * 500_000, "a@" * 500_000,
                                  "+1" * 500_000, "1 " * 500_000, "(at)" * 200_000, " at " * 200_000, ":" * 1_000_000,
                                  "1:" * 300_000, "(1) " * 300_000])
def test_time_grows_with_the_text(model, text):
    start = time.monotonic()
    personal_data.find_in_text(text, model)
    assert time.monotonic() - start < 20
