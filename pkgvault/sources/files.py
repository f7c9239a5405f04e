"""File sources and sinks: build artifacts on disk and the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgvault import schemas

#: Layout of build outputs: ``<build_id>/<stage>/<file name>``, at any depth under the root.
ARTIFACT_PATH_PATTERN = r"/([0-9]+)/(src-rpm|rpm)/([^/]+)$"
#: Build outputs are many small files, of which Spark would put a few dozen in a task.
SCAN_TASKS_PER_CORE = 16


def scan_artifacts(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Read build output files as ``build_id, stage, file_name, content``.

    Files are read as binary; the glob filter is applied while listing, so
    non-matching files are never opened. Nor are those that a later filter on
    build, stage or file name leaves out. Names starting with ``.`` or ``_``
    are skipped by Spark's file listing.
    """
    raw = (spark.read.format("binaryFile")
           .option("pathGlobFilter", glob)
           .option("recursiveFileLookup", True)
           .load(root))
    # Spark picks files by their metadata before it opens any. The path there is
    # percent-encoded, but its plus signs are literal.
    part = lambda i: F.regexp_extract("_metadata.file_path", ARTIFACT_PATH_PATTERN, i)
    return raw.select(
        part(1).cast("long").alias("build_id"),
        part(2).alias("stage"),
        F.url_decode(F.replace(part(3), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("content"),
    ).where(F.col("stage") != "").coalesce(SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Store a catalog partitioned by architecture and channel.

    Always write to a new path: overwriting partitions in place would keep a
    partition whose last row was removed.
    """
    (catalog.select(*schemas.CATALOG_COLUMNS)
     .write.mode("errorifexists")
     .partitionBy("arch", "channel")
     .parquet(path))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored catalog with its explicit schema (no type inference from
    directory names), columns in catalog order."""
    return (spark.read.schema(schemas.CATALOG).parquet(path)
            .select(*schemas.CATALOG_COLUMNS))
