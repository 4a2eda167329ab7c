"""Conversation repair against exhaustive search. All chat turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re
import zlib

from tiffin.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest long"
ACCEPTED = re.compile("(s?(ua)+)?")


def brute_force(rows):
    """Cheapest edits of ``(role, text, fault)`` rows, the first in ASCII order, by uniform-cost search."""
    queue = [(0, "", 0, "", ())]
    seen = set()
    while queue:
        cost, audit, i, roles, made = heapq.heappop(queue)
        if i == len(rows) and ACCEPTED.fullmatch(roles):
            return cost, audit, made
        if (i, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((i, roles))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", i, roles + role[0], (*made, f"{role}:")))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        heapq.heappush(queue, (cost + 3, audit + "D", i + 1, roles, made))
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            heapq.heappush(queue, (cost + extra, audit + "K", i + 1, roles + (role[:1] or "?"), (*made, f"{role}:{text}")))
            for new in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, roles + new[0], (*made, f"{new}:{text}")))


def damage(conv_id, turn, role, text):
    role, text = (" " if x is None else x for x in (role, text))
    kind = zlib.crc32(f"{' ' if conv_id is None else conv_id}:{' ' if turn is None else turn}".encode()) % 20
    if kind == 0:
        return []
    text = "" if kind == 1 else re.sub("[.!?]", "", text) if kind == 2 else text
    return [(turn, "user" if kind == 4 else role, text)] * (2 if kind == 3 else 1)


def expected(rows):
    """Report of one conversation from its messages ``(turn, role, text)``."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    faulty, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen else
                 "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        faulty.append((role, text, fault))
    turns = {r[0] for r in rows} - {None}
    cost, audit, made = brute_force(faulty)
    pairs = itertools.pairwise(role[:1] for role, _, _ in faulty)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(sum(r[2] == fault for r in faulty) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in pairs), cost, audit,
            hashlib.sha256("\n".join(made).encode()).hexdigest())


def made_up_rows():
    pick = random.Random(5)
    texts = ["Hello there.", "What now?", "no end", "", " \t", "Fine!", "a\nb.", "漢字。", None, "Yes. "]
    roles = ["user"] * 6 + ["assistant"] * 6 + ["system", "system", None, "", "tool"]
    rows = [(conv, pick.choice([turn, turn, turn, turn + 1, None]), pick.choice(roles), pick.choice(texts), "x", 1)
            for conv in [*range(150), None] for turn in range(pick.randint(1, 7))]
    # Every message of this one is dropped by the damage.
    gone = next(c for c in itertools.count(1000) if zlib.crc32(f"{c}:0".encode()) % 20 == 0)
    return [*rows, *rows[:9], (gone, 0, "user", "Hello.", None, None)]


def test_damaged_conversations_match_exhaustive_search(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r[0]: tuple(r[1:]) for r in conversations.repair_report(conversations.damaged(table)).collect()}
    want = {conv: expected([m for r in rows if r[0] == conv for m in damage(*r[:4])]) for conv in {r[0] for r in rows}}
    assert found == want
    empty = hashlib.sha256(b"").hexdigest()
    assert found[rows[-1][0]] == (0, 0, 0, 0, 0, 0, "", empty)


def test_repaired_messages_alternate(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA)
    repaired = {}
    for r in conversations.repair_conversations(table).collect():
        repaired.setdefault(r.conv_id, {})[r.position] = f"{r.role}:{r.text}"
    for conv in {r[0] for r in rows}:
        given = [(turn, *(" " if x is None else x for x in (role, text))) for c, turn, role, text, *_ in rows if c == conv]
        own = repaired.get(conv, {})
        assert hashlib.sha256("\n".join(own[k] for k in range(len(own))).encode()).hexdigest() == expected(given)[-1]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_conversations(none).count() == 0
    assert conversations.repair_report(conversations.damaged(none)).count() == 0


def test_very_long_conversations_are_searched_in_pieces(monkeypatch):
    pick = random.Random(8)
    for n in (0, 1, 3, 9, 14):
        for _ in range(40):
            initials = "".join(pick.choices("uuuaaas?", k=n))
            faults = "".join(pick.choices("-----TXB", k=n))
            whole = conversations.cheapest_edits.__wrapped__(initials, faults)
            with monkeypatch.context() as patch:
                patch.setattr(conversations, "PIECE", 3)
                assert conversations.cheapest_edits.__wrapped__(initials, faults) == whole
    cost, audit = conversations.cheapest_edits("uuaas" * 4_000, "-T--B" * 4_000)
    assert len(audit.replace("I", "")) == 20_000 and cost > 0
