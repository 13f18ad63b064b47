"""Session settings and shared storage locations.

The library never creates or stops a session for its callers. ``local_session``
is a convenience for tests, notebooks and single-machine runs; on a cluster,
pass the session the platform gives you.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hexlore") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    It is the folder the session names in ``spark.checkpoint.dir``. A local
    session may leave it unset; a fresh folder is then made and registered as
    the checkpoint folder. On a cluster that is an error, as its machines do
    not share their temporary folders.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        # Spark keeps checkpoints in a random child of the folder it was given.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="hexlore-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, stable across reruns of the same job."""
    return "/".join([shared_root(spark).rstrip("/"), "hexlore", *parts])


def source_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which a job keeps its progress over one source from run to run."""
    return job_folder(spark, job, hashlib.sha256(source.encode()).hexdigest()[:16])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared root for one run."""
    return job_folder(spark, *parts, uuid.uuid4().hex)


def fit_long_texts(spark: SparkSession, *columns: str) -> None:
    """Lets this session write texts of hundreds of megabytes, found in ``columns``, and hand them to Python in parts.

    By default a Parquet writer looks at its memory after 100 rows at the
    earliest. It also copies each text for a dictionary and twice for statistics,
    and Snappy needs two more buffers as long as the text; Zstandard needs none.
    """
    for key in ("parquet.page.size.row.check.min", "parquet.page.size.row.check.max"):
        spark.conf.set(key, "1")
    for column in columns:
        spark.conf.set(f"parquet.enable.dictionary#{column}", "false")
        spark.conf.set(f"parquet.column.statistics.enabled#{column}", "false")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes a table once to the shared folder and reads it back.

    Later steps and retries then do not repeat its work, and it survives the
    loss of the executors that made it.
    """
    path = fresh_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
