"""Shared-folder helpers: where jobs cut lineage and write their stage files.

Jobs never use a machine-local temporary folder. Every folder they write to is
either given by the caller or made fresh under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which must be visible to all executors.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder named by the session, as a URI without a trailing slash."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint folder, for one run of a job."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` if nothing exists there yet, or a fresh folder if it is None.

    An existing folder is refused before any work starts, so a run never adds
    files to what another one left.
    """
    if out_dir is None:
        return fresh_folder(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        raise FileExistsError(f"the output folder {out_dir} already exists")
    return out_dir


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and return a frame reading it.

    Later jobs (size checks, reuse in several branches, recovery after a lost
    executor) then read the written table instead of re-running the upstream
    scan and shuffle, and the optimizer sees the table's real size.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
