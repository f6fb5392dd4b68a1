"""Session helpers: building a session for scripts and tests, and locating shared output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.resale.work.dir"


def build_session(master: str = "local[*]", app: str = "resale-analytics",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for: UTC, AQE with skew handling, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and stream checkpoints.

    Uses ``spark.resale.work.dir`` when set, else the cluster's ``spark.checkpoint.dir``,
    else the SQL warehouse folder.  All three are cluster-visible locations.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/resale_jobs/{job}/{uuid.uuid4().hex}"


def checkpoint_frame(spark: SparkSession, df):
    """Cut lineage with a reliable checkpoint in the cluster's checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/resale_checkpoints")
    return df.checkpoint(eager=True)


def latest_version(spark: SparkSession, folder: str, column: str) -> int | None:
    """Highest value of a ``column=N`` partition folder under ``folder``, None if there is
    none yet.  Versioned tables never overwrite: each write adds the next version."""
    from pyspark.errors import AnalysisException
    try:
        row = spark.read.parquet(folder).agg({column: "max"}).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists, whatever the format of the files in it."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.text(folder).schema
    except AnalysisException:
        return False
    return True
