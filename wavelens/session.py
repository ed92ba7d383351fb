"""Session helpers: a tuned local session and shared scratch folders.

Jobs that materialise intermediate tables (the respondent table, streaming
state, report staging) write them under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent and Spark runs in
local mode does the library create a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    app_name: str = "wavelens",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ANSI mode stays on (Spark 4 default); all divisions in the library use
    ``try_divide`` so an empty denominator gives NULL instead of an error.
    Timestamps are handled in UTC.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a private folder is created once per process
    and registered as the session's checkpoint folder.  On a cluster an unset
    setting is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running wavelens jobs"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        folder = tempfile.mkdtemp(prefix="wavelens-")
        _LOCAL_ROOT[key] = folder
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(folder, "rdd"))
    return _LOCAL_ROOT[key]


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder; one that cannot be read is an error, not an absent one."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def output_folder(spark: SparkSession, archive: str) -> str:
    """The folder for an archive's finished files; the same at every run, so that they replace earlier ones."""
    name = hashlib.sha256(archive.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/output-{name}"


def metadata_session(spark: SparkSession) -> SparkSession:
    """A session on the same cluster with settings fit for tables of a few thousand rows.

    Adaptive execution plans a query stage by stage, whole-stage code
    generation compiles every stage, and many shuffle partitions mean many
    tiny tasks; for metadata tables these fixed costs dominate the work.  The
    caller's session keeps its own settings.
    """
    small = spark.newSession()
    small.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    small.conf.set("spark.sql.adaptive.enabled", "false")
    small.conf.set("spark.sql.codegen.wholeStage", "false")
    small.conf.set("spark.sql.shuffle.partitions", "1")
    return small
