"""Stored tables that a stopped or failed write leaves as they were.

A table's files are written beside those in use. One small file then names
the folders that make up the table, and its renaming into place is the only
step that readers see. A run that stops before it changes nothing; the next
run writes and publishes anew. Files of earlier versions stay for readers
that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    """The file system of a path, and a maker of its path objects."""
    context = spark.sparkContext
    make = context._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(context._jsc.hadoopConfiguration()), make


def _published(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number and parts of the newest published version; 0 and none before the first."""
    files, make = _files(spark, path)
    folder = make(f"{path}/published")
    if not files.exists(folder):
        return 0, {}
    numbers = [int(f.getPath().getName()) for f in files.listStatus(folder) if f.getPath().getName().isdigit()]
    if not numbers:
        return 0, {}
    stream = files.open(make(f"{path}/published/{max(numbers):012d}"))
    try:
        return max(numbers), json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(df: DataFrame, path: str, partition: str | None = None, append: bool = False) -> None:
    """Store ``df`` as the new version of the table at ``path``.

    With ``partition``, only the partitions that occur in ``df`` are
    replaced; with ``append``, its rows are added to the table. ``df`` may
    read the table itself.
    """
    spark = df.sparkSession
    run = f"run={uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition) if partition else df.write
    writer.parquet(f"{path}/data/{run}")
    files, make = _files(spark, path)
    number, parts = _published(spark, path)
    if partition:
        folders = [f.getPath().getName() for f in files.listStatus(make(f"{path}/data/{run}")) if f.isDirectory()]
        parts |= {name: f"{run}/{name}" for name in folders if name.startswith(f"{partition}=")}
    else:
        parts = (parts if append else {}) | {run: run}
    draft = make(f"{path}/published/draft-{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(parts).encode()))
    stream.close()
    if not files.rename(draft, make(f"{path}/published/{number + 1:012d}")):
        raise RuntimeError(f"another run published a version of {path} at the same time")


def read_published(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest published version, or an empty table with ``schema``."""
    empty = spark.createDataFrame([], schema)
    _, parts = _published(spark, path)
    if not parts:
        return empty
    base = f"{path}/data"
    return spark.read.schema(empty.schema).option("basePath", base).parquet(*[f"{base}/{p}" for p in parts.values()]).select(*empty.columns)
