"""Session settings and the shared folder for checkpoints and staged outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
OUTPUT_ROOT_KEY = "spark.tiffin.output.root"
SETTINGS_PREFIX = "spark.tiffin."

# Settings every job in this package relies on: adaptive execution (runtime
# coalescing to ~128 MB partitions, skew-join splitting, broadcast choice by
# measured size) and UTC session time, so parsed timestamps and printed values
# agree everywhere. On a large cluster also set spark.sql.shuffle.partitions
# high (about input bytes / 128 MB): adaptive execution only ever coalesces.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tiffin", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, staged tables and lineage cuts all live below it, so
    they survive the loss of any executor. On a cluster the setting must be
    present. Only a local-mode session (one machine, as in tests) without the
    setting gets a fresh scratch folder, which is then recorded in the session.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running jobs")
        root = tempfile.mkdtemp(prefix="tiffin-local-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tiffin/{job}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps its output and progress.

    With ``spark.tiffin.output.root`` set, always the same folder below it, so a
    batch job replaces its earlier output and a stream resumes. Otherwise a fresh one.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    return f"{root.rstrip('/')}/{job}" if root else run_folder(spark, job)


def kafka_settings(spark: SparkSession) -> dict[str, str]:
    """Kafka sink options of the session: ``spark.tiffin.kafka.*`` without ``spark.tiffin.``."""
    return {key.removeprefix(SETTINGS_PREFIX): value for key, value in spark.conf.getAll.items()
            if key.startswith(f"{SETTINGS_PREFIX}kafka.")}
