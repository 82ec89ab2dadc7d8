"""Session-level helpers: materialization and scan parallelism.

Intermediate tables are cut from their lineage with ``DataFrame.checkpoint``,
which writes to the shared folder the cluster names in ``spark.checkpoint.dir``;
a lost executor then recomputes from that folder instead of from the sources.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.startswith("local"):
        # In local mode every executor thread shares this machine's disk, so a
        # local folder is a valid shared checkpoint folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="refrain-checkpoint-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) "
                           "before running jobs that materialize intermediate tables")
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[None]:
    """Everything that is materialized inside goes to a new folder, which is removed at the end.

    Results that are still wanted then must be written elsewhere.  The folder lies under the
    session's checkpoint folder and applies to the whole session, so run one at a time.
    """
    context, before = spark.sparkContext, checkpoint_dir(spark)
    own = scratch_path(spark, "working")
    context.setCheckpointDir(own)
    try:
        yield
    finally:
        context.setCheckpointDir(before.rstrip("/").rpartition("/")[0])  # Spark adds a folder of its own there
        path = context._jvm.org.apache.hadoop.fs.Path(own)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read that table.

    For loops: unlike a checkpoint, the table brings no constraints of earlier
    steps into the next plan, and its size is known to the planner.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    A source stored as one large row group scans in one task; tokenizing it
    there would leave every other core idle.  Large inputs already scan in
    many splits and are left alone, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
