"""Repair the turn structure of chat conversations with the cheapest edits.

Each message first gets its fault: blank, repeated or cut off. A search then keeps, re-roles,
deletes and inserts messages until user and assistant alternate. The search only needs a few bytes
of each message. The texts are read once more, in order, to digest the repaired conversation, so
neither step holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE_SPACE = " \t\n\x0b\f\r"
LEGAL_PAIRS = ("su", "ua", "au")
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in ASCII order, which settles ties
INSERT_COST, REROLE_COST, DELETE_COST, CUT_OFF_COST = 2, 2, 3, 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "BXT-"
FAULT_COSTS = {BLANK: DELETE_COST, DUPLICATE: DELETE_COST, TRUNCATED: CUT_OFF_COST, SOUND: 0}
ROLES = {"u": "user", "a": "assistant"}

# What may follow in a repaired conversation: an optional system message, then pairs of user and assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT_ROLE = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
NEXT_STATE = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
COMPLETE = (START, AFTER_ASSISTANT)
# Messages that one search covers. Longer conversations are searched from their end, piece by piece.
PIECE = 16


@lru_cache(maxsize=1 << 16)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Least cost and edits that repair messages with these role initials and faults.

    Iterative-deepening A*: a depth-first search tries edits in ASCII order and gives up where the
    cost so far and the least cost of the rest exceed a bound, which rises until a path is accepted.
    The first accepted path is so the cheapest, and of several the first in ASCII order. What a
    failed state proved about its least cost is remembered for all later bounds.
    """
    n = len(initials)
    # What each message costs at least, with all after it; filled from the end.
    forced = [0] * (n + 1)
    proven: dict[tuple[int, int], int] = {}

    def least(i: int, state: int) -> int:
        return proven.get((i, state), forced[i])

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < n:
            yield DELETE, DELETE_COST, i + 1, state
        yield INSERT, INSERT_COST, i, NEXT_STATE[state]
        if i < n and faults[i] not in (BLANK, DUPLICATE):
            cut_off = CUT_OFF_COST * (faults[i] == TRUNCATED)
            if initials[i] == NEXT_ROLE[state]:
                yield KEEP, cut_off, i + 1, NEXT_STATE[state]
            elif initials[i] == "s" and state == START:
                yield KEEP, cut_off, i + 1, AFTER_SYSTEM
            yield REROLE, REROLE_COST + cut_off, i + 1, NEXT_STATE[state]

    def search(i: int, state: int, bound: int, end: int) -> tuple[str, int] | None:
        """Edits up to message ``end`` and the state there, if the whole rest fits into the bound."""
        if i == end and (end < n or state in COMPLETE):
            return "", state
        best = None
        for edit, cost, at, then in edits(i, state):
            if cost + least(at, then) <= bound and (found := search(at, then, bound - cost, end)):
                return edit + found[0], found[1]
            best = cost + least(at, then) if best is None else min(best, cost + least(at, then))
        proven[i, state] = best
        return None

    def deepen(i: int, state: int, end: int) -> tuple[str, int]:
        while not (found := search(i, state, least(i, state), end)):
            pass
        proven[i, state] = least(i, state)
        return found

    for i in range((n - 1) // PIECE * PIECE, -1, -PIECE):
        end = min(i + PIECE, n)
        rest = min(least(end, state) for state in NEXT_ROLE)
        for k in range(end - 1, i - 1, -1):
            rest = forced[k] = rest + FAULT_COSTS[faults[k]]
        for state in NEXT_ROLE if i else ():
            deepen(i, state, end)
    path, state = [], START
    for i in range(0, max(n, 1), PIECE):
        part, state = deepen(i, state, min(i + PIECE, n))
        path.append(part)
    return least(0, START), "".join(path)


def _or_space(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


def messages(rows: DataFrame) -> DataFrame:
    """The messages of ``conv_id, turn, role, text`` rows; a null role or text is one space."""
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                       _or_space("role").alias("role"), _or_space("text").alias("text"))


def damaged(rows: DataFrame) -> DataFrame:
    """Messages with reproducible damage, to measure a repair against.

    The checksum of ``conv_id:turn`` chooses one message in twenty each to be dropped, emptied,
    stripped of its sentence ends, repeated, or given to the user. A dropped message stays as a row
    without role and text, so that no conversation is lost.
    """
    kind = F.crc32(F.concat(_or_space("conv_id"), F.lit(":"), _or_space("turn"))) % 20
    text = F.when(kind == 1, "").when(kind == 2, F.translate("text", ".!?", "")).otherwise(F.col("text"))
    marked = messages(rows).select(
        "conv_id", "turn", F.when(kind == 4, "user").otherwise(F.col("role")).alias("role"), text.alias("text"),
        kind.alias("kind"))
    return marked.select(
        "conv_id", "turn",
        F.when(F.col("kind") != 0, F.col("role")).alias("role"), F.when(F.col("kind") != 0, F.col("text")).alias("text"),
        F.explode(F.when(F.col("kind") == 3, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("copy"),
    ).drop("copy")


def _with_faults(rows: DataFrame) -> DataFrame:
    """``initial``, ``fault`` and ``digest`` of each message, without its text."""
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    light = rows.select("conv_id", "turn", "role", F.unhex(F.md5("text")).alias("digest"),
                        F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    return light.withColumn("seen", earlier).select(
        "conv_id", "turn", "role", "digest", "seen", "initial",
        F.when(F.col("last").isNull(), None).when(F.col("last") == "", BLANK).when(F.col("seen") > 1, DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"))


PLAN_COLUMNS = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
PLAN_SCHEMA = ", ".join(f"{name} {'string' if name == 'audit' else 'long'}" for name in PLAN_COLUMNS)
REPORT_SCHEMA = f"{PLAN_SCHEMA}, repaired_sha256 string"
ROWS_PER_BATCH = 10_000


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64() if kind == "long" else pa.string())
         for column, (_, kind) in zip(columns, fields, strict=True)],
        names=[name for name, _ in fields])


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    current, initials, faults, turns = None, [], [], (None, None, 0)

    def finish() -> None:
        roles, marks = "".join(initials), "".join(faults)
        low, high, distinct = turns
        illegal = sum(roles[i:i + 2] not in LEGAL_PAIRS for i in range(len(roles) - 1))
        done.append((current[0], high - low + 1 - distinct if distinct else 0, marks.count(BLANK),
                     marks.count(DUPLICATE), marks.count(TRUNCATED), illegal, *cheapest_edits(roles, marks)))

    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("conv_id", "turn", "initial", "fault"))
        for conv_id, turn, initial, fault in zip(*columns, strict=True):
            if current != (conv_id,):
                if current:
                    finish()
                current, initials, faults, turns = (conv_id,), [], [], (None, None, 0)
            if fault is None:
                continue
            initials.append(initial or "?")
            faults.append(fault)
            if turn is not None and turn != turns[1]:
                turns = (turn if turns[0] is None else turns[0], turn, turns[2] + 1)
        if done:
            yield _batch(done, PLAN_SCHEMA)
            done.clear()
    if current:
        finish()
        yield _batch(done, PLAN_SCHEMA)


def plan_repairs(texts: DataFrame) -> DataFrame:
    """Faults, least cost and edits (``audit``) of each conversation."""
    in_order = _with_faults(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "digest", "seen")
    return in_order.select("conv_id", "turn", "initial", "fault").mapInArrow(_plan, PLAN_SCHEMA)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, str, str]]:
    """Plan, position, role and text of each repaired message.

    Every conversation starts with a row that holds its plan, given back with position -1.
    """
    plan, state, place = None, START, 0
    edits: Iterator[str] = iter("")

    def inserted() -> Iterator[tuple[tuple, int, str, str]]:
        """The messages to insert here. The edit of the next given message is left in ``waiting``."""
        nonlocal state, place, waiting
        waiting = None
        for edit in edits:
            if edit != INSERT:
                waiting = edit
                return
            yield plan, place, ROLES[NEXT_ROLE[state]], ""
            place, state = place + 1, NEXT_STATE[state]

    waiting = None
    for batch in batches:
        columns = (batch[name].to_pylist() for name in (*PLAN_COLUMNS, "role", "text"))
        for *lead, role, text in zip(*columns, strict=True):
            yield from inserted()
            if lead[-1] is not None:
                plan, state, place, edits = tuple(lead), START, 0, iter(lead[-1])
                yield plan, -1, "", ""
            elif waiting != DELETE:
                yield plan, place, role if waiting == KEEP else ROLES[NEXT_ROLE[state]], text
                kept_system = waiting == KEEP and role[:1] == "s"
                place, state = place + 1, AFTER_SYSTEM if kept_system else NEXT_STATE[state]
    yield from inserted()


REPAIRED_SCHEMA = "conv_id long, position long, role string, text string"


def _repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for plan, place, role, text in _repaired(batches):
        if place >= 0:
            rows.append((plan[0], place, role, text))
            size += len(text)
        if size > 1 << 22 or len(rows) >= ROWS_PER_BATCH:
            yield _batch(rows, REPAIRED_SCHEMA)
            rows, size = [], 0
    if rows:
        yield _batch(rows, REPAIRED_SCHEMA)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, last, digest = [], None, None
    for plan, place, role, text in _repaired(batches):
        if place >= 0:
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            continue
        if last:
            rows.append((*last, digest.hexdigest()))
        if len(rows) >= ROWS_PER_BATCH:
            yield _batch(rows, REPORT_SCHEMA)
            rows = []
        last, digest = plan, hashlib.sha256()
    if last:
        yield _batch([*rows, (*last, digest.hexdigest())], REPORT_SCHEMA)


def _with_plans(texts: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of each conversation in order, after a row that holds its plan."""
    given = texts.where("text IS NOT NULL").withColumn("digest", F.unhex(F.md5("text")))
    return plans.unionByName(given, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.isnull("audit"), F.asc_nulls_first("turn"), "role", "digest",
    ).select(*PLAN_COLUMNS, "role", "text")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired messages of all conversations: ``conv_id, position, role, text``.

    Messages are taken by turn, null turns first, then by role and a digest of the text. Null roles
    and texts count as one space; a null ``conv_id`` is a conversation of its own. A repeated row is
    a repeated message and goes. A conversation without sound messages has no rows in the result,
    and neither has an empty table. Further columns are ignored.
    """
    texts = messages(rows)
    return _with_plans(texts, plan_repairs(texts)).mapInArrow(_repaired_rows, REPAIRED_SCHEMA)


def repair_report(texts: DataFrame) -> DataFrame:
    """Faults, least cost, edits and the digest of the repaired text of every conversation.

    ``texts`` come from ``messages`` or ``damaged``.
    """
    return _with_plans(texts, plan_repairs(texts)).mapInArrow(_reports, REPORT_SCHEMA)


def damaged_conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every conversation is repaired after reproducible damage."""
    return repair_report(damaged(spark.read.parquet(f"{data_dir}/conversations.parquet")))
