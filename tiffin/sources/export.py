"""Distributed repair of the raw multi-line CSV export.

The export arrives as physical lines (``export_lines``: file_name, line_no,
value). A CSV record ends at a line break outside a quoted field, so whether
a line starts a record depends on everything before it in its file - a prefix
computation. Each line is scanned (two anchored regexes) for the state it
ends in when it starts outside and when it starts inside a quoted field: it
then either keeps the state, flips it, or resets it to a fixed state, and
such steps compose with running sums and "last reset" windows. Sorting a
whole file in one window would put a large file into one task, so the
prefix is computed in two levels:

1. Lines are cut into fixed-size chunks of their file (``line_no div
   chunk_lines``) and shuffled once by (file, chunk). One window per chunk
   gives each line its state and the last record start *within* the chunk,
   for both possible states at the chunk's first line.
2. From the same shuffle, each chunk is folded into one summary row (its exit
   state and last record start for either entry state). The summaries - far
   fewer than the lines - are composed per file to find each chunk's true
   entry state and the last record start before it, then joined back.

Records are then assembled with one ``groupBy(file_name, first line)``; each
group holds only the lines of one record. For parsing, a record that never
closes its quote (it runs to the end of its file) is kept line by line, so no
group can grow with the size of a file. Records are parsed with Spark's own
CSV parser (``from_csv``), which also flags records whose field count differs
from the header.

Quotes follow CSV rules: a quote opens a quoted field only at the start of a
field, ``""`` inside one is a literal quote, and a quote in the middle of an
unquoted field is a literal character. Line 1 of every file is its header,
with the fields of ``EXPORT_HEADER`` in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.text import commas_to_hash, line_breaks_to_space, literal_newlines_to_pipe

# Header fields of an export file, in file order.
EXPORT_HEADER = (
    "url", "address", "name", "online_order", "book_table", "rate", "votes", "phone", "location",
    "rest_type", "dish_liked", "cuisines", "approx_cost(for two people)", "reviews_list", "menu_item",
    "listed_in(type)", "listed_in(city)",
)
# Staged names of the header fields that hold parentheses.
RENAMED_FIELDS = {
    "approx_cost(for two people)": "approx_cost_for_two_people",
    "listed_in(type)": "listed_in_type",
    "listed_in(city)": "listed_in_city",
}
REVIEW_FIELD = "reviews_list"
LISTING_FIELDS = tuple(RENAMED_FIELDS.get(h, h) for h in EXPORT_HEADER if h != REVIEW_FIELD)

# Quarantine reasons, in the order they are tested.
UNCLOSED_QUOTE = "unclosed_quote"
FIELD_COUNT = "field_count"
REVIEW_PAYLOAD = "review_payload"

DEFAULT_CHUNK_LINES = 1 << 16

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(
    [T.StructField(f"f{i}", T.StringType()) for i in range(len(EXPORT_HEADER))]
    + [T.StructField(_CORRUPT, T.StringType())])
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}


def _is_blank(value):
    return (value == "") | (value == "\r")


# A line is scanned from one of two states: at the start of a field, or inside
# a quoted field. Inside quotes, `""` is a literal quote and a lone `"` closes
# the field; anything after a closing quote up to the next comma belongs to the
# same field; a quote that does not open a field is literal.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_AFTER_CLOSE = r'(?:[^",][^,]*+)?'
_FIELD = rf'(?:"{_IN_QUOTES}"{_AFTER_CLOSE}|[^",][^,]*+)?'
# More fields than the header has: Spark's CSV parser stops on very wide records, so they never reach it.
_TOO_MANY_FIELDS = rf'^(?:{_FIELD},){{{len(EXPORT_HEADER)}}}+'
# Whole lines that end inside a quoted field, scanned from a field start ...
_OPEN_FROM_FIELD_START = rf'^(?:{_FIELD},)*+"{_IN_QUOTES}\z'
# ... and scanned from inside a quoted field.
_OPEN_FROM_INSIDE = rf'^{_IN_QUOTES}(?:"{_AFTER_CLOSE},(?:{_FIELD},)*+"{_IN_QUOTES})?\z'


def _compose(step_flip, step_reset, incl_frame, excl_frame):
    """Prefix composition of per-row state steps along a window.

    Each row's step is a flip (``step_flip`` = 1), a reset to a fixed state
    (``step_reset`` = that state) or the identity. Returns a function giving,
    for an entry state, the state *before* each row: the last reset before it
    (if any) fixes the state, and the flips since then toggle it.
    """
    flips_incl = F.sum(step_flip).over(incl_frame)
    flips_before = flips_incl - step_flip
    last_reset = F.last(F.when(step_reset.isNotNull(), F.struct(step_reset.alias("v"), flips_incl.alias("p"))),
                        ignorenulls=True).over(excl_frame)

    def before(entry):
        from_reset = (last_reset["v"] + flips_before - last_reset["p"]) % 2
        return F.when(last_reset.isNotNull(), from_reset).otherwise((F.lit(entry) + flips_before) % 2)

    return before


def placed_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every physical line that belongs to a record, with the first line of its record.

    Returns file_name, line_no, value, first_line and ``unclosed`` - true for
    the lines of a record that the end of its file leaves inside a quoted
    field. The header (line 1) and blank lines between records are left out.
    """
    nonblank = ~_is_blank(F.col("value"))
    # State after the line (0 outside quotes, 1 inside) from either start state.
    exit_from_out = F.col("value").rlike(_OPEN_FROM_FIELD_START).cast("int")
    exit_from_in = F.col("value").rlike(_OPEN_FROM_INSIDE).cast("int")
    # One shuffle by (file, chunk); the window and the chunk summary both reuse it.
    body = (lines.filter(F.col("line_no") > 1)
                 .select("file_name", "line_no", "value", nonblank.alias("nonblank"),
                         exit_from_out.alias("e0"), exit_from_in.alias("e1"),
                         F.expr(f"line_no div {int(chunk_lines)}").alias("chunk"))
                 .repartition("file_name", "chunk"))
    flip = ((F.col("e0") == 1) & (F.col("e1") == 0)).cast("int")
    reset = F.when(F.col("e0") == F.col("e1"), F.col("e0"))

    # Level 1: state before each line within its chunk, for both entry states.
    w = (Window.partitionBy("file_name", "chunk").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    before = _compose(flip, reset, w, w_before)
    within = body.withColumns({"state0": before(0), "state1": before(1)})
    start_if_0 = F.when((F.col("state0") == 0) & F.col("nonblank"), F.col("line_no"))
    start_if_1 = F.when((F.col("state1") == 0) & F.col("nonblank"), F.col("line_no"))
    within = within.withColumns({"last0": F.max(start_if_0).over(w), "last1": F.max(start_if_1).over(w)})

    # Level 2: one row per chunk - its exit state and last record start for
    # either entry state - folded over the chunk's small (line_no, e0, e1,
    # nonblank) tuples, then composed per file.
    def fold(acc, x):
        def step(s):
            return F.when(s == 0, x["e0"]).otherwise(x["e1"])
        return F.struct(
            step(acc["s0"]).alias("s0"), step(acc["s1"]).alias("s1"),
            F.when(x["nonblank"] & (acc["s0"] == 0), x["line_no"]).otherwise(acc["m0"]).alias("m0"),
            F.when(x["nonblank"] & (acc["s1"] == 0), x["line_no"]).otherwise(acc["m1"]).alias("m1"))

    zero = F.struct(F.lit(0).alias("s0"), F.lit(1).alias("s1"),
                    F.lit(None).cast("bigint").alias("m0"), F.lit(None).cast("bigint").alias("m1"))
    chunks = (body.groupBy("file_name", "chunk")
                  .agg(F.array_sort(F.collect_list(F.struct("line_no", "e0", "e1", "nonblank"))).alias("_lines"))
                  .select("file_name", "chunk", F.aggregate("_lines", zero, fold).alias("s"))
                  .select("file_name", "chunk", F.col("s.s0").alias("x0"), F.col("s.s1").alias("x1"),
                          F.col("s.m0").alias("max0"), F.col("s.m1").alias("max1")))
    wc = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wc_before = wc.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chunk_flip = ((F.col("x0") == 1) & (F.col("x1") == 0)).cast("int")
    chunk_reset = F.when(F.col("x0") == F.col("x1"), F.col("x0"))
    chunks = chunks.withColumn("entry", _compose(chunk_flip, chunk_reset, wc, wc_before)(0))
    chunks = chunks.withColumns({
        "last_start": F.when(F.col("entry") == 0, F.col("max0")).otherwise(F.col("max1")),
        "exit": F.when(F.col("entry") == 0, F.col("x0")).otherwise(F.col("x1"))})
    chunks = (chunks.withColumns({
                  "carry": F.max("last_start").over(wc_before),
                  # A file whose last chunk ends inside quotes ends inside its last record.
                  "open_start": F.when(F.last("exit").over(whole_file) == 1, F.max("last_start").over(whole_file))})
                    .select("file_name", "chunk", "entry", "carry", "open_start"))

    placed = within.join(chunks, ["file_name", "chunk"])
    entry0 = F.col("entry") == 0
    inside = F.when(entry0, F.col("state0")).otherwise(F.col("state1")) == 1
    first_line = F.coalesce(F.when(entry0, F.col("last0")).otherwise(F.col("last1")), F.col("carry"))
    return (placed.filter((inside | F.col("nonblank")) & first_line.isNotNull())
                  .select("file_name", "line_no", "value", first_line.alias("first_line"),
                          F.coalesce(first_line == F.col("open_start"), F.lit(False)).alias("unclosed")))


def _assemble(placed: DataFrame, split_unclosed: bool) -> DataFrame:
    """Group placed lines into record texts (line_no, part_line, line_count, record, unclosed).

    With ``split_unclosed`` the lines of an unclosed record stay one row each
    (``part_line`` is the physical line), so a quote that never closes cannot
    gather the rest of a large file into one group.
    """
    part = F.col("first_line")
    if split_unclosed:
        part = F.when(F.col("unclosed"), F.col("line_no")).otherwise(F.col("first_line"))
    grouped = (placed.groupBy("file_name", "first_line", part.alias("part_line"), "unclosed")
                     .agg(F.count("*").alias("line_count"),
                          F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("lines")))
    return grouped.select(
        "file_name",
        F.col("first_line").alias("line_no"),
        "part_line",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.concat_ws("\n", F.transform("lines", lambda x: x["value"])).alias("record"),
        "unclosed")


def export_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Reassemble physical lines into whole CSV records.

    Returns one row per record (the header line 1 and blank lines between
    records excluded): file_name, line_no of its first line, line_count,
    record (its lines joined by LF, byte for byte) and ``unclosed`` - true when
    the file ends inside the record's quoted field (the record then runs to
    the end of its file).
    """
    return _assemble(placed_lines(lines, chunk_lines), split_unclosed=False).drop("part_line")


def record_parts(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records for parsing: whole closed records, and unclosed records line by line."""
    return _assemble(placed_lines(lines, chunk_lines), split_unclosed=True)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse record texts into export fields and a quarantine reason.

    ``records`` comes from ``record_parts`` (or ``export_records``). Field
    values get two rewrites: backslash-n becomes ``|`` and a line break inside
    a quoted field becomes one space. Empty fields are NULL. ``reason`` is NULL
    for a clean record, else the first fault found: an unclosed quote, a field
    count other than the header's, or a malformed review payload. ``record``
    keeps the raw text of faulty records only. Unclosed records are not
    parsed; each of their parts keeps its raw text.
    """
    if "part_line" not in records.columns:
        records = records.withColumn("part_line", F.col("line_no"))
    text = literal_newlines_to_pipe(line_breaks_to_space(F.col("record")))
    few = F.when(text.rlike(_TOO_MANY_FIELDS), F.lit("too many fields")).otherwise(text)  # one field: a wrong count as well
    csv = F.when(~F.col("unclosed"), F.from_csv(few, _PARSE_SCHEMA.simpleString(), _CSV_OPTIONS))
    # Expand the parsed struct with a generator: filters on the fields then stay
    # above the parse instead of being inlined into it, so each record is parsed once.
    parsed = records.select("file_name", "line_no", "part_line", "unclosed", "record", F.inline(F.array(csv)))
    fields = {}
    for i, header in enumerate(EXPORT_HEADER):
        fields[RENAMED_FIELDS.get(header, header)] = F.nullif(F.col(f"f{i}"), F.lit(""))
    payload = fields[REVIEW_FIELD]
    framed = payload.startswith("[(") & payload.endswith(")]")
    payload_bad = payload.isNotNull() & (payload != "[]") & ~framed
    reason = (F.when(F.col("unclosed"), F.lit(UNCLOSED_QUOTE))
               .when(F.col(_CORRUPT).isNotNull(), F.lit(FIELD_COUNT))
               .when(payload_bad, F.lit(REVIEW_PAYLOAD)))
    review = F.when(framed, commas_to_hash(payload.substr(F.lit(3), F.length(payload) - F.lit(4))))
    return (parsed.select("file_name", "line_no", "part_line", "record",
                          *[v.alias(k) for k, v in fields.items()],
                          review.alias("review"), reason.alias("reason"))
                  # Raw text is only needed for quarantine; clean records drop it.
                  .withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record"))))


def _well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull() | (F.col("reason") == REVIEW_PAYLOAD))


def listing_rows(parsed: DataFrame) -> DataFrame:
    """One listing row per well-formed record, without the review payload."""
    return _well_formed(parsed).select("file_name", "line_no", *LISTING_FIELDS)


def review_rows(parsed: DataFrame) -> DataFrame:
    """One (url, review) row per well-formed record; review is NULL when there is none."""
    return _well_formed(parsed).select("file_name", "line_no", "url", "review")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """One row per record that could not be repaired cleanly, with the reason."""
    return (parsed.filter(F.col("reason").isNotNull() & (F.col("part_line") == F.col("line_no")))
                  .select("file_name", "line_no", "reason"))


def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """The raw text of faulty records: whole closed records, unclosed ones line by line.

    ``part_line`` is the first physical line of each text; ordering a record's
    texts by it and joining them with LF gives the record back.
    """
    return (parsed.filter(F.col("reason").isNotNull())
                  .select("file_name", "line_no", "part_line", "reason", "record"))


def export_counts(parsed: DataFrame) -> DataFrame:
    """Listing, review and quarantined record counts of a parse, in one aggregation pass."""
    well_formed = (F.col("reason").isNull() | (F.col("reason") == REVIEW_PAYLOAD)).cast("bigint")
    faulty_record = (F.col("reason").isNotNull() & (F.col("part_line") == F.col("line_no"))).cast("bigint")
    return parsed.agg(F.coalesce(F.sum(well_formed), F.lit(0)).alias("listing_count"),
                      F.coalesce(F.sum(well_formed), F.lit(0)).alias("review_count"),
                      F.coalesce(F.sum(faulty_record), F.lit(0)).alias("quarantined_count"))
