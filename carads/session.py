"""Session settings and the shared work folder.

Jobs that write tables (stores, frontiers, stream sinks and checkpoints) write below
the folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage that survives the loss of an executor. On a local session without that
setting, a fresh folder is created and registered, as tests and single-machine
runs need; a cluster session without it is an error rather than a silent write to
machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs are written for. Time zone UTC keeps timestamps and their
#: text forms stable; AQE re-plans joins and coalesces small shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "carads") -> SparkSession:
    """A local session with :data:`RECOMMENDED_CONF`, for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally when missing."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="carads-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that its path names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which must exist, is a folder on its file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "carads", name, uuid.uuid4().hex)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it, unlike a
    local one, so later stages never recompute (or lose) it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
