"""Where jobs put the folders they write.

Jobs that write intermediate or output folders place them under the cluster's shared checkpoint
folder, which every executor can reach. The folder comes from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). Only a local-mode session, where
driver and executors share one machine, gets a temporary folder when none is set; on a cluster
an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/cohortkit/{job}/{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    """A path and its file system, whichever of those that Spark writes to it is on."""
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()), where


@contextmanager
def staged(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` written to a fresh run folder and read back; the folder goes when the block ends."""
    spark = df.sparkSession
    folder = new_run_folder(spark, job)
    try:
        df.write.parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        files, where = _located(spark, folder)
        files.delete(where, True)
