"""Session settings and the shared work folder.

Jobs that write tables (new catalogs, journals, manifests, stream checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``, which
on a cluster is shared storage every executor can reach. Only when no such
folder is configured (a local session, a test) do we make one ourselves.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a session should carry for these jobs: UTC timestamps, adaptive
#: execution (coalescing, skew-join splitting, runtime broadcast decisions),
#: and streaming state kept in RocksDB rather than on the JVM heap, since the
#: de-duplication state of the change-list streams grows with every file seen.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pkgvault") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads the session's checkpoint directory. When none is set, a local
    session (a test, a laptop) gets a private folder of its own; any other
    session must name shared storage, since a folder on one machine is
    unreachable from the other executors and lost with that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage "
                             "(for example a distributed file system path)")
        configured = tempfile.mkdtemp(prefix="pkgvault-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one written table."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex}")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame that reads it back, so iterative plans stay short and lost
    executors do not force recomputation from the start."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` written to the shared folder as Parquet and read back.

    Like :func:`cut_lineage` it keeps plans short. The files are compressed, and Spark
    knows their size, so that it can broadcast small tables. Nor does the result carry
    constraints of the plan behind it, which multiply over many joins."""
    path = fresh_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a local session.

    Operators that run Python code in tasks (header and manifest parsers)
    call this once per Spark context. In a local session the package is
    zipped and added with ``addPyFile``. A cluster deploys it the usual way
    (``spark-submit --py-files`` or installed on the executors), so nothing
    is written to a machine-local folder there.
    """
    import importlib
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_pkgvault_shipped", False) or not sc.master.startswith("local"):
        return
    pkg = importlib.import_module(__name__.split(".")[0])
    pkg_dir = os.path.dirname(os.path.abspath(pkg.__file__))
    out_dir = tempfile.mkdtemp(prefix="pkgvault-pyfiles-")
    archive = os.path.join(out_dir, "pkgvault.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._pkgvault_shipped = True
