"""Access-log parsing as a DataFrame operator (batch or streaming input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.access_log import (
    ACCESS_LOG_FIELDS, ACCESS_LOG_PATTERN, access_log_time, is_access_log_line, packed_access_log_fields,
)


def parse_access_log(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ("log_id",)) -> DataFrame:
    """The nine fields, UTC ``ts`` and ``is_valid`` of each line; invalid lines get NULL fields.

    The line is matched twice at most (validity, then one replacement that
    packs all nine groups), instead of once per field. Stateless and
    row-local, so it runs unchanged on a stream.
    """
    line = F.col(line_col)
    staged = lines.select(*keep, line.alias("_line"), is_access_log_line(line).alias("is_valid"),
                          packed_access_log_fields(line).alias("_fields"))
    fields = [F.coalesce(F.get(F.col("_fields"), i),
                         F.when(F.col("is_valid"), F.regexp_extract("_line", ACCESS_LOG_PATTERN, i + 1))).alias(name)
              for i, name in enumerate(ACCESS_LOG_FIELDS)]
    parsed = staged.select(*keep, *fields, "is_valid").withColumn("ts", access_log_time(F.col("date_time")))
    # A generator keeps later filters on these columns above the parse, so no line is parsed twice.
    return parsed.select(*keep, F.inline(F.array(F.struct(*ACCESS_LOG_FIELDS, "ts", "is_valid"))))


def access_log_rejects(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Lines that are not combined-format access-log lines, unchanged."""
    return lines.filter(~is_access_log_line(F.col(line_col)))


def utc_hour(ts):
    """The instant starting the UTC hour of ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hourly_traffic(parsed: DataFrame) -> DataFrame:
    """Per UTC hour of valid lines: requests, 4xx and 5xx counts, bytes sent, distinct client addresses.

    Lines whose time does not parse are left out; ``-`` bytes count as zero, and sums stop at the largest long.
    """
    status = F.col("status").cast("int")
    sent = F.when(F.col("bytes").rlike("^[0-9]+$"), F.coalesce(F.col("bytes").try_cast("bigint"), F.lit(2**63 - 1))).otherwise(F.lit(0))
    return (parsed.filter(F.col("is_valid") & F.col("ts").isNotNull())
                  .groupBy(utc_hour(F.col("ts")).alias("hour"))
                  .agg(F.count("*").alias("requests"),
                       F.count(F.when((status >= 400) & (status < 500), 1)).alias("client_errors"),
                       F.count(F.when(status >= 500, 1)).alias("server_errors"),
                       F.least(F.sum(sent.cast("decimal(20,0)")), F.lit(2**63 - 1)).cast("bigint").alias("bytes_sent"),
                       F.countDistinct("ip").alias("addresses")))


def daily_client_shares(parsed: DataFrame) -> DataFrame:
    """Requests per UTC day and client address, and their share of the day's requests.

    Lines without an address count under the empty one. Both sides of the join
    use the same per-address counts, so lines are parsed and shuffled once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    counts = (parsed.filter(F.col("is_valid") & F.col("ts").isNotNull())
                    .groupBy(day.alias("day"), F.coalesce("ip", F.lit("")).alias("ip"))
                    .agg(F.count("*").alias("requests")))
    totals = counts.groupBy("day").agg(F.sum("requests").alias("_total"))
    return counts.join(totals, "day").select("day", "ip", "requests", (F.col("requests") / F.col("_total")).alias("share"))


# Slices of a visitor's time, in gaps: long enough that few sessions touch a border.
SLICE_GAPS = 8


def visitor_sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: requests of one address and agent that follow each other within ``gap_minutes``.

    A crawler may send a large part of all requests, so each visitor's time is cut into slices, and
    every slice gets its sessions on its own. Only sessions within one gap of a slice's border can
    continue beyond it; just those are then merged in order of time, whatever their length.
    """
    gap = gap_minutes * 60_000_000
    length = gap * SLICE_GAPS
    visitor = ["ip", "agent"]
    requests = parsed.where("is_valid AND ts IS NOT NULL AND ip != ''").select(
        *visitor, F.unix_micros("ts").alias("first"), F.unix_micros("ts").alias("last"), F.lit(1).alias("requests"),
        F.col("status").cast("int").between(400, 599).cast("int").alias("errors")
    ).withColumn("slice", F.floor(F.col("first") / length))

    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("first", "last")
        starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True)).cast("int")
        numbered = parts.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
        return numbered.groupBy(*keys, "session").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"))

    in_slices = joined(requests, *visitor, "slice").withColumn(
        "at_border", (F.col("first") - F.col("slice") * length <= gap) | ((F.col("slice") + 1) * length - F.col("last") <= gap))
    columns = [*visitor, F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
               "requests", "errors"]
    return in_slices.where("NOT at_border").select(*columns).unionByName(
        joined(in_slices.where("at_border"), *visitor).select(*columns))


def page_flow(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Moves between pages within visits: ``from_page, to_page, moves, share`` of all moves from that page.

    Visits are those of ``visitor_sessions``. Each begins with a move from NULL and ends with one to
    NULL; requests without a page only hold a visit together. As there, a visitor's time is cut into
    slices. A slice counts its own moves and leaves one row for each part of a visit, with the part's
    first and last page, so joining the parts takes few rows even for a crawler.
    """
    gap = gap_minutes * 60_000_000
    visitor = ["ip", "agent"]
    page = F.nullif(F.regexp_extract("request", r"^[^ ]* ([^ ?]*)", 1), F.lit(""))
    requests = parsed.where("is_valid AND ts IS NOT NULL AND ip != ''").select(
        *visitor, F.unix_micros("ts").alias("at"), "log_id", page.alias("page")
    ).withColumn("slice", F.floor(F.col("at") / (gap * SLICE_GAPS)))

    in_slice = Window.partitionBy(*visitor, "slice").orderBy("at", "log_id")
    starts = F.coalesce(F.col("at") - F.lag("at").over(in_slice) > gap, F.lit(True)).cast("int")
    placed = requests.withColumn("starts", starts).withColumn("part", F.sum("starts").over(in_slice))
    before = F.when(F.lag("part").over(in_slice) == F.col("part"), F.lag("page").over(in_slice))
    inside = placed.where("page IS NOT NULL").select(before.alias("from_page"), F.col("page").alias("to_page")).where(
        "from_page IS NOT NULL")

    viewed = F.when(F.col("page").isNotNull(), F.struct("at", "log_id", "page"))
    parts = placed.groupBy(*visitor, "slice", "part").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min(viewed)["page"].alias("first_page"),
        F.max(viewed)["page"].alias("last_page"))
    in_order = Window.partitionBy(*visitor).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True)).cast("int")
    visits = parts.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(in_order))
    in_visit = Window.partitionBy(*visitor, "visit").orderBy("first")
    into = F.struct(F.lag("last_page").over(in_visit).alias("from_page"), F.col("first_page").alias("to_page"))
    out = F.struct(F.col("last_page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    is_last = F.lead("first").over(in_visit).isNull()
    between = visits.where("first_page IS NOT NULL").select(F.when(is_last, F.array(into, out)).otherwise(F.array(into)).alias("m"))

    moves = inside.unionByName(between.select(F.inline("m"))).groupBy("from_page", "to_page").agg(F.count("*").alias("moves"))
    totals = moves.groupBy(F.col("from_page").alias("page")).agg(F.sum("moves").alias("total"))
    return moves.join(totals, F.col("from_page").eqNullSafe(F.col("page"))).select(
        "from_page", "to_page", "moves", (F.col("moves") / F.col("total")).alias("share"))
