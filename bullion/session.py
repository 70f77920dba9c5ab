"""Session-level helpers: where jobs keep their durable intermediate output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The folder chosen for each application that names none, so that every call returns the same one.
_own_folders: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). A local session without one gets a fresh folder of its own;
    a cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    application = spark.sparkContext.applicationId
    path = path or _own_folders.get(application) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs that write"
            )
        path = tempfile.mkdtemp(prefix="bullion-")
        spark.sparkContext.setCheckpointDir(path)
    _own_folders[application] = path
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder path unique to one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/bullion/{job}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    For short lists that large tables are matched with: read back, a list's size is known, and
    while it is small Spark sends it to every task instead of shuffling the large table.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever written there.

    Any other failure to read is raised: taking it for an empty table would let
    the next write replace what is stored.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the caller wrote itself in this run.

    Goes through the Hadoop file system of ``path``, so it works on any
    shared store the session can write to. Callers pass only folders they
    created under a fresh unique name, never a path from an argument or the data.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
