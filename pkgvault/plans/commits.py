"""Committed outputs that survive a stopped run.

Each output is written to a new attempt folder under its location; only
after the write succeeds is an empty marker file created under
``_committed``. Readers use committed attempts only, so an attempt left
half-written by a stopped run is never read, and a rerun that finds a
committed attempt reuses it instead of writing the same rows again. Nothing
is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_attempts(spark: SparkSession, location: str, tag: str = "") -> list[str]:
    """Paths of the committed attempts under ``location`` whose name starts
    with ``tag``, in the order they were committed (then by name)."""
    fs, jvm = _fs(spark, location)
    markers = jvm.org.apache.hadoop.fs.Path(os.path.join(location, MARKERS))
    if not fs.exists(markers):
        return []
    names = [name for _, name in sorted((status.getModificationTime(), status.getPath().getName())
                                        for status in fs.listStatus(markers))]
    return [os.path.join(location, f"attempt={name}") for name in names
            if name.startswith(tag)]


def write_committed(df: DataFrame, location: str,
                    write: Callable[[DataFrame, str], None] | None = None,
                    reuse: bool = True, tag: str = "") -> str:
    """Write ``df`` once under ``location`` and return the attempt path.

    With ``reuse`` a committed attempt with the same ``tag`` (from an earlier
    run, or an earlier try of the same stream batch) is returned unchanged;
    otherwise (append-style outputs) a new attempt is added.
    """
    spark = df.sparkSession
    if reuse:
        done = committed_attempts(spark, location, tag)
        if done:
            return done[0]
    attempt = tag + uuid.uuid4().hex
    path = os.path.join(location, f"attempt={attempt}")
    if write is None:
        df.write.mode("errorifexists").parquet(path)
    else:
        write(df, path)
    fs, jvm = _fs(spark, location)
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(location, MARKERS, attempt))
    fs.create(marker, False).close()
    return path


def read_committed(spark: SparkSession, location: str, schema,
                   read: Callable[[SparkSession, list[str]], DataFrame] | None = None
                   ) -> DataFrame:
    """Union of every committed attempt under ``location`` (empty if none)."""
    paths = committed_attempts(spark, location)
    if not paths:
        return spark.createDataFrame([], schema)
    if read is not None:
        return read(spark, paths)
    return spark.read.schema(schema).parquet(*paths)
