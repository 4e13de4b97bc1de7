"""Keyed tables and batch logs stored as write-once Parquet folders.

Without a transactional table format, every write goes to a new
``attempt=<time>-<id>`` folder and is complete once Spark's ``_SUCCESS``
marker is there; readers take the newest complete attempt. Nothing is ever
overwritten or deleted, so a crashed or repeated write cannot damage what an
earlier run produced.

A keyed table is a sequence of snapshots ``v=<n>``: a merge reads the newest
one, combines it with the new rows, keeps one row per key (the latest by an
order column) and writes the next snapshot. A batch log holds one folder per
micro-batch ``batch=<id>``; a replayed batch writes a new attempt with the
same content.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path, JVM) for ``path``, through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def new_attempt(folder: str) -> str:
    """A path under ``folder`` for one attempt at writing it; later attempts sort after it."""
    return f"{folder}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new attempt under ``folder`` and return its path."""
    path = new_attempt(folder)
    df.write.parquet(path)
    return path


def newest_complete(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete attempt directly under ``folder``, or None."""
    fs, root, jvm = file_system(spark, folder)
    if not fs.exists(root):
        return None
    attempts = sorted(
        a.getPath().getName() for a in fs.listStatus(root)
        if a.getPath().getName().startswith("attempt=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
    )
    return f"{folder}/{attempts[-1]}" if attempts else None


def _complete_attempts(spark: SparkSession, folder: str, prefix: str) -> dict[str, str]:
    """For each ``prefix=<name>`` child of ``folder``, the path of its newest complete attempt."""
    fs, root, _ = file_system(spark, folder)
    if not fs.exists(root):
        return {}
    found = {}
    for child in fs.listStatus(root):
        name = child.getPath().getName()
        if child.isDirectory() and name.startswith(prefix + "="):
            newest = newest_complete(spark, f"{folder}/{name}")
            if newest is not None:
                found[name[len(prefix) + 1:]] = newest
    return found


def read_keyed_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete snapshot, or an empty frame of ``schema`` when there is none."""
    snapshots = _complete_attempts(spark, path, "v")
    if not snapshots:
        return spark.createDataFrame([], schema)
    newest = max(snapshots, key=int)
    return spark.read.schema(schema).parquet(snapshots[newest])


def latest_per_key(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``, ties broken by the other columns.

    Taking the maximum of a struct that starts with ``order_col`` is
    deterministic and partially aggregated, so re-delivered copies of a hot
    key collapse before the shuffle.
    """
    others = [c for c in rows.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *others]]
    ).select(*rows.columns)


def merge_into_keyed_table(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], order_col: str,
                           version: int | None = None) -> DataFrame:
    """Merge ``rows`` into the keyed table at ``path`` and return the new snapshot.

    ``version`` names the snapshot to write (for example a stream's batch
    id); when a complete snapshot of that number exists the merge was done
    before and is not repeated.
    """
    snapshots = _complete_attempts(spark, path, "v")
    schema = rows.schema
    if version is not None and str(version) in snapshots:
        return spark.read.schema(schema).parquet(snapshots[str(version)])
    base = [int(v) for v in snapshots if version is None or int(v) < version]
    merged = rows
    if base:
        merged = spark.read.schema(schema).parquet(snapshots[str(max(base))]).unionByName(rows)
    if version is None:
        version = max((int(v) for v in snapshots), default=-1) + 1
    out = new_attempt(f"{path}/v={version}")
    latest_per_key(merged, keys, order_col).write.parquet(out)
    return spark.read.schema(schema).parquet(out)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of ``path/batch=<id>``."""
    df.write.parquet(new_attempt(f"{path}/batch={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: str, after: int | None = None) -> DataFrame:
    """Every batch's newest complete attempt (only batches numbered above ``after``), with its ``batch``."""
    attempts = _complete_attempts(spark, path, "batch")
    if after is not None:
        attempts = {b: p for b, p in attempts.items() if int(b) > after}
    if not attempts:
        return spark.createDataFrame([], f"{schema}, batch INT")
    rows = spark.read.schema(schema).parquet(*attempts.values())
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)/", 1).cast("int")
    return rows.withColumn("batch", batch)


def _log_rows(spark: SparkSession, path: str, schema: str, upto: int | None, with_batch: bool) -> DataFrame:
    """The newest compaction of a batch log (at most ``upto``) and the batches after it."""
    snapshots = {int(v): p for v, p in _complete_attempts(spark, f"{path}/compacted", "v").items()
                 if upto is None or int(v) <= upto}
    base = max(snapshots) if snapshots else None
    rows = read_batches(spark, f"{path}/batches", schema, after=base)
    if upto is not None:
        rows = rows.where(F.col("batch") <= upto)
    if not with_batch:
        rows = rows.drop("batch")
    if base is None:
        return rows
    return spark.read.schema(f"{schema}, batch INT" if with_batch else schema).parquet(snapshots[base]).unionByName(rows)


def summed_log(spark: SparkSession, path: str, schema: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """A batch log of additions under ``path``, with all other columns added up for each key."""
    rows = _log_rows(spark, path, schema, upto, with_batch=False)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def compacted_log(spark: SparkSession, path: str, schema: str, keys: list[str], order_col: str = "batch",
                  upto: int | None = None) -> DataFrame:
    """A batch log under ``path/batches`` folded to the latest row per key.

    Reads the newest complete compaction under ``path/compacted`` (numbered
    by the last batch it holds, at most ``upto``) plus only the batches after
    it. With ``order_col="batch"`` the newest batch wins and the result keeps
    its ``batch`` column; otherwise the data column decides.
    """
    return latest_per_key(_log_rows(spark, path, schema, upto, with_batch=order_col == "batch"), keys, order_col)


def newest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Only the newest batch of a log (for outputs that restate a whole result each batch)."""
    attempts = _complete_attempts(spark, path, "batch")
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(attempts[max(attempts, key=int)])
