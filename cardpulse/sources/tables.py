"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardpulse.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema when one is known.

    Parquet keeps column pruning and predicate pushdown: later ``select`` and
    ``filter`` calls reach the scan as ``ReadSchema`` / ``PushedFilters``.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def path_status(spark: SparkSession, location: str) -> str | None:
    """'folder' or 'file' at ``location`` in whichever file system it is on; None if nothing is there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(path):
        return None
    return "folder" if files.getFileStatus(path).isDirectory() else "file"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, empty if it was never written; a table that can't be read is an error."""
    if path_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
