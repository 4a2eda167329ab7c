"""CSV and text files: headed CSV that round-trips commas, quotes and line breaks, and numbered raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Quote every field that needs it and escape quotes by doubling them (RFC 4180).
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": '""',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_headed_csv(spark: SparkSession, path: str, infer_schema: bool = False, schema=None) -> DataFrame:
    """Read headed CSV files; declare ``schema`` or let Spark infer types. White space around column names goes."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return trim_column_names(reader.csv(path))


def trim_column_names(df: DataFrame) -> DataFrame:
    """Rename every column, by position, to its name with surrounding white space removed."""
    return df.toDF(*[c.strip() for c in df.columns])


def text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of text files as (file_name, line_no, value), lines split at LF only.

    A carriage return stays in the line's value, so CR LF line breaks inside
    quoted CSV fields survive for the export repair. Line numbers are 1-based
    per file and computed without sorting a whole file in one task: each line
    gets its position inside its file split (splits are read in order, so the
    monotonically increasing id orders them), and each split is offset by the
    line counts of the file's earlier splits - a small per-file table.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = (spark.read.option("lineSep", "\n").text(path)
                .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_seq"), "value"))
    in_block = Window.partitionBy("_path", "_block").orderBy("_seq")
    raw = raw.withColumn("_pos", F.row_number().over(in_block))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (raw.groupBy("_path", "_block").agg(F.count("*").alias("_lines"))
                  .withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
                  .select("_path", "_block", "_offset"))
    return (raw.join(offsets, ["_path", "_block"])
               .select("file_name", (F.col("_offset") + F.col("_pos")).cast("bigint").alias("line_no"), "value"))
