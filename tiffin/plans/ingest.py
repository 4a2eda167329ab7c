"""Repair and staging of the raw restaurant export.

``run_restaurant_ingest`` is the production job: it reassembles the export's
physical lines into records, parses them once and writes the parse to a staged
table (cutting the lineage, so the three outputs below do not re-run the
repair), then writes the listing, review and quarantine tables from it.

The other functions here are the single-output jobs, each returning a
DataFrame for ``(spark, data_dir)`` where ``data_dir`` holds
``export_lines.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import job_folder
from tiffin.sources import export
from tiffin.sources.tables import read_table


def parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.parse_records(export.record_parts(read_table(spark, data_dir, "export_lines")))


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CSV records reassembled from the export's physical lines, raw text kept."""
    return (export.export_records(read_table(spark, data_dir, "export_lines"))
                  .select("file_name", "line_no", "line_count", "record"))


def run_restaurant_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Repair ``lines`` and stage listings, reviews and quarantine under ``out_dir``.

    Every output is replaced. Returns the paths written: ``listings``,
    ``reviews``, ``quarantine`` (file_name, line_no, reason),
    ``quarantine_lines`` (the faulty records' raw text, see ``export.quarantine_lines``)
    and ``counts`` (one row, see ``ingest_counts_of``).
    """
    paths = {name: f"{out_dir}/{name}" for name in ("parsed", "listings", "reviews", "quarantine",
                                                     "quarantine_lines", "counts")}
    export.parse_records(export.record_parts(lines)).write.mode("overwrite").parquet(paths["parsed"])
    parsed = spark.read.parquet(paths["parsed"])
    export.listing_rows(parsed).write.mode("overwrite").parquet(paths["listings"])
    export.review_rows(parsed).write.mode("overwrite").parquet(paths["reviews"])
    export.quarantine_rows(parsed).write.mode("overwrite").parquet(paths["quarantine"])
    export.quarantine_lines(parsed).write.mode("overwrite").parquet(paths["quarantine_lines"])
    ingest_counts_of(spark, paths).write.mode("overwrite").parquet(paths["counts"])
    return paths


def ingest_export_files(spark: SparkSession, raw_path: str, out_dir: str) -> dict[str, str]:
    """Run the ingest straight from raw CSV export files (a folder or glob) instead of a lines table."""
    from tiffin.sources.csv_files import text_file_lines

    return run_restaurant_ingest(spark, text_file_lines(spark, raw_path), out_dir)


def ingest_counts_of(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row of listing, review and quarantined record counts of a staged ingest."""
    names = ("listings", "reviews", "quarantine")
    flags = None
    for name in names:
        marked = spark.read.parquet(paths[name]).select(
            *[F.lit(1 if other == name else 0).alias(other) for other in names])
        flags = marked if flags is None else flags.unionByName(marked)
    return flags.agg(F.sum("listings").cast("bigint").alias("listing_count"),
                     F.sum("reviews").cast("bigint").alias("review_count"),
                     F.sum("quarantine").cast("bigint").alias("quarantined_count")).na.fill(0)


def _staged(spark: SparkSession, data_dir: str) -> dict[str, str]:
    lines = read_table(spark, data_dir, "export_lines")
    return run_restaurant_ingest(spark, lines, job_folder(spark, "restaurant_ingest"))


def restaurant_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, print its record counts and return the staged listing rows."""
    paths = _staged(spark, data_dir)
    spark.read.parquet(paths["counts"]).show()
    return spark.read.parquet(paths["listings"]).select("file_name", "line_no", *export.LISTING_FIELDS)


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the (url, review) rows of the repaired export and return them."""
    out = f"{job_folder(spark, 'ingest_reviews')}/reviews"
    export.review_rows(parsed_export(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("file_name", "line_no", "url", "review")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write faulty records (with raw text) to a quarantine folder; return their reasons."""
    out = f"{job_folder(spark, 'ingest_quarantine')}/quarantine"
    parsed = parsed_export(spark, data_dir)
    export.quarantine_lines(parsed).write.mode("overwrite").parquet(out)
    staged = spark.read.parquet(out)
    return staged.filter(staged.part_line == staged.line_no).select("file_name", "line_no", "reason")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of listing, review and quarantined records the export repair produces.

    Counted straight from the parse in one pass; ``run_restaurant_ingest``
    callers get the same figures for what they staged from ``ingest_counts_of``.
    """
    return export.export_counts(parsed_export(spark, data_dir))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired listings and reviews as headed CSV and read them back.

    Values are quoted and escaped by doubling quotes, so commas, quotes and
    line breaks survive; the read uses ``multiLine`` and infers types. Returns
    the rows of both tables as read back, named by ``source_table``; columns
    that only the other table has are NULL.
    """
    from tiffin.sources.csv_files import read_headed_csv, write_headed_csv

    out = job_folder(spark, "csv_roundtrip")
    parsed_export(spark, data_dir).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_headed_csv(export.listing_rows(parsed), f"{out}/listings")
    write_headed_csv(export.review_rows(parsed), f"{out}/reviews")
    listings, reviews = (
        read_headed_csv(spark, f"{out}/{name}", infer_schema=True).withColumn("source_table", F.lit(name))
        for name in ("listings", "reviews"))
    return listings.unionByName(reviews, allowMissingColumns=True)


# Reference SQL (DuckDB): the same record boundaries from a plain per-file
# composition of line steps (RE2 patterns without possessive quantifiers; the
# text after a closing quote never starts with a quote, so they accept the same lines).
_Q = '(?:[^"]|"")*'
_AFTER = '(?:[^",][^,]*)?'
_FIELD = f'(?:"{_Q}"{_AFTER}|[^",][^,]*)?'
_OPEN_FROM_START = f'(?:{_FIELD},)*"{_Q}'
_OPEN_FROM_INSIDE = f'{_Q}(?:"{_AFTER},(?:{_FIELD},)*"{_Q})?'
EXPORT_RECORDS_SQL = f"""
WITH body AS (
  SELECT file_name, line_no, value, value NOT IN ('', chr(13)) AS nonblank,
         CAST(regexp_full_match(value, '{_OPEN_FROM_START}', 's') AS INT) AS e0,
         CAST(regexp_full_match(value, '{_OPEN_FROM_INSIDE}', 's') AS INT) AS e1
  FROM export_lines WHERE line_no > 1),
steps AS (
  SELECT *, CASE WHEN e0 = 1 AND e1 = 0 THEN 1 ELSE 0 END AS flip, CASE WHEN e0 = e1 THEN e0 END AS reset
  FROM body),
prefix AS (
  SELECT *, sum(flip) OVER (PARTITION BY file_name ORDER BY line_no) AS flips_incl
  FROM steps),
marked AS (
  SELECT *, flips_incl - flip AS flips_before,
         last_value(CASE WHEN reset IS NOT NULL THEN reset END IGNORE NULLS) OVER before_me AS reset_v,
         last_value(CASE WHEN reset IS NOT NULL THEN flips_incl END IGNORE NULLS) OVER before_me AS reset_p
  FROM prefix
  WINDOW before_me AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
state AS (
  SELECT *, CASE WHEN reset_v IS NOT NULL THEN (reset_v + flips_before - reset_p) % 2
                 ELSE flips_before % 2 END AS inside
  FROM marked),
placed AS (
  SELECT *, max(CASE WHEN inside = 0 AND nonblank THEN line_no END)
              OVER (PARTITION BY file_name ORDER BY line_no) AS first_line
  FROM state WHERE inside = 1 OR nonblank)
SELECT file_name, first_line AS line_no, CAST(count(*) AS BIGINT) AS line_count,
       string_agg(value, chr(10) ORDER BY line_no) AS record
FROM placed WHERE first_line IS NOT NULL GROUP BY file_name, first_line"""
