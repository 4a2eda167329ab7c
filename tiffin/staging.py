"""Intermediate tables in the shared folder, so that no later step or lost executor computes them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.session import checkpoint_root, run_folder


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


class Scratch:
    """Tables of a loop, written below the shared folder and read back as plain files.

    A checkpoint keeps what Spark knows of its plan, which grows from round to round; a file does
    not. The folder is new for each use and removed at the end.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, job), 0

    def __enter__(self) -> Scratch:
        return self

    def keep(self, df: DataFrame, **options: str) -> DataFrame:
        """``df`` written once, with Parquet ``options``, and read back."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *error: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
