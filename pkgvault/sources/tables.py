"""Reading the catalog system's tables with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pkgvault import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``) with its declared schema."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    return spark.read.schema(schemas.RAW[name]).parquet(path)


class Tables:
    """Lazy access to every table of one folder: ``Tables(spark, d).repo_catalog``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.RAW:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
