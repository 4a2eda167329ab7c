"""Access-log jobs over ``access_log`` (log_id, received_at, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import logs
from tiffin.sources.tables import read_table


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its nine fields, UTC timestamp and validity flag."""
    return logs.parse_access_log(read_table(spark, data_dir, "access_log"))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse as combined-format access-log lines."""
    return logs.access_log_rejects(read_table(spark, data_dir, "access_log")).select(
        "log_id", "received_at", "value")


def access_log_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors, bytes and distinct addresses per UTC hour of the access log."""
    return logs.hourly_traffic(access_log_parse(spark, data_dir))


def crawler_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's requests per client address, to flag crawlers."""
    return logs.daily_client_shares(access_log_parse(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each address and agent, with their requests and errors."""
    return logs.visitor_sessions(access_log_parse(spark, data_dir), gap_minutes)


def page_flow(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How visitors move from page to page, where they enter and where they leave."""
    return logs.page_flow(access_log_parse(spark, data_dir), gap_minutes)


_PATTERN_RE2 = (r'^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"$')
_FIELDS = ("ip", "client", "user", "date_time", "request", "status", "bytes", "referer", "agent")
ACCESS_LOG_PARSE_SQL = (
    "SELECT log_id, "
    + ", ".join(f"CASE WHEN ok THEN regexp_extract(value, '{_PATTERN_RE2}', {i + 1}) END AS {f}"
                for i, f in enumerate(_FIELDS))
    + ", CASE WHEN ok THEN try_strptime(regexp_extract(value, '" + _PATTERN_RE2
    + "', 4), '[%d/%b/%Y:%H:%M:%S %z]') END AS ts, ok AS is_valid FROM ("
    + f"SELECT log_id, value, regexp_full_match(value, '{_PATTERN_RE2}') AS ok FROM access_log)")
ACCESS_LOG_REJECTS_SQL = (f"SELECT log_id, received_at, value FROM access_log "
                          f"WHERE NOT regexp_full_match(value, '{_PATTERN_RE2}')")
ACCESS_LOG_HOURLY_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE CAST(status AS INT) BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE CAST(status AS INT) >= 500) AS BIGINT) AS server_errors,
       CAST(sum(CASE WHEN regexp_full_match(bytes, '[0-9]{{1,18}}') THEN CAST(bytes AS BIGINT) ELSE 0 END) AS BIGINT)
         AS bytes_sent,
       CAST(count(DISTINCT ip) AS BIGINT) AS addresses
FROM ({ACCESS_LOG_PARSE_SQL}) WHERE is_valid AND ts IS NOT NULL GROUP BY 1"""
CRAWLER_SHARE_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, coalesce(ip, '') AS ip, CAST(count(*) AS BIGINT) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(timezone('UTC', ts) AS DATE)) AS share
FROM ({ACCESS_LOG_PARSE_SQL}) WHERE is_valid AND ts IS NOT NULL GROUP BY 1, 2"""

VISITOR_SESSIONS_SQL = f"""
WITH requests AS (
  SELECT ip, agent, ts, CAST(status AS INT) BETWEEN 400 AND 599 AS failed,
         lag(ts) OVER (PARTITION BY ip, agent ORDER BY ts) AS before
  FROM ({ACCESS_LOG_PARSE_SQL}) WHERE is_valid AND ts IS NOT NULL AND ip != ''),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip, agent ORDER BY ts) AS session FROM requests)
SELECT ip, agent, min(ts) AS started_at, max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS errors
FROM numbered GROUP BY ip, agent, session"""

PAGE_FLOW_SQL = f"""
WITH requests AS (
  SELECT log_id, ip, agent, ts, nullif(regexp_extract(request, '^[^ ]* ([^ ?]*)', 1), '') AS page,
         lag(ts) OVER (PARTITION BY ip, agent ORDER BY ts, log_id) AS before
  FROM ({ACCESS_LOG_PARSE_SQL}) WHERE is_valid AND ts IS NOT NULL AND ip != ''),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip, agent ORDER BY ts, log_id) AS session FROM requests),
steps AS (
  SELECT page, lag(page) OVER visit AS previous, lead(page) OVER visit AS next FROM numbered WHERE page IS NOT NULL
  WINDOW visit AS (PARTITION BY ip, agent, session ORDER BY ts, log_id)),
moves AS (
  SELECT previous AS from_page, page AS to_page FROM steps UNION ALL SELECT page, NULL FROM steps WHERE next IS NULL)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share FROM moves GROUP BY from_page, to_page"""
