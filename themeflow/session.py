"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "themeflow") -> SparkSession:
    """A session tuned for the rotation jobs; on a cluster pass the cluster master."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local session
    without the setting gets a fresh private temporary folder, which Spark
    itself then remembers as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running themeflow jobs")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="themeflow-"))
    return context.getCheckpointDir()


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh, empty output folder for one job run under the shared folder."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/themeflow-store/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run pandas functions on executors call this; it zips the
    installed package and adds it with ``addPyFile``, as ``--py-files`` would.
    """
    import zipfile

    import themeflow

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(themeflow.__file__))
    out_dir = tempfile.mkdtemp(prefix="themeflow-pkg-")
    archive = os.path.join(out_dir, "themeflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df, spark: SparkSession | None = None, observe: dict | None = None, distinct: bool = False):
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Iterative jobs use this to cut lineage between rounds: the reloaded
    table is a plain Parquet relation, so neither the plan nor the lineage
    grows with the number of rounds, and a lost executor only recomputes
    the current round. ``observe`` maps names to aggregate expressions that
    are computed during the write and replaced by their values. Give the
    result to ``release`` once nothing reads it any more. Shuffle files of
    the write are deleted when it ends, as nothing needs them again.
    ``distinct`` says that long values hardly repeat, so that none are looked up in a dictionary.
    """
    spark = spark or df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/themeflow-work/{uuid.uuid4().hex}"
    schema = df.schema
    if observe:
        from pyspark.sql import Observation

        obs = Observation()
        df = df.observe(obs, *[expr.alias(name) for name, expr in observe.items()])
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        df.write.option("parquet.enable.dictionary", str(not distinct).lower()).parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    if observe:
        observe.clear()
        observe.update(obs.get)
    stored = spark.read.schema(schema).parquet(path)
    stored.stored_at = path
    return stored


def release(*stored) -> None:
    """Delete the files behind tables that ``materialize`` returned."""
    for df in stored:
        context = df.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(df.stored_at)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def spread(df, groups: int, *keys: str):
    """Deal ``df`` by ``keys`` to as many tasks as there are groups, within the session's shuffle width.

    Groups that take long to compute can be small in bytes, by which Spark would put many in one task.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(1, min(2 * groups, width)) if groups > 1 else 1, *keys)


class shuffle_partitions:
    """Run a block with ``spark.sql.shuffle.partitions`` set for its data size, then restore it.

    Iterative jobs over small tables (a few thousand rows per round) would
    otherwise pay for the session's default width, tuned for large scans,
    in every round.
    """

    def __init__(self, spark: SparkSession, rows: int, rows_per_partition: int = 200_000):
        self.spark = spark
        self.width = max(1, -(-rows // rows_per_partition))
        self.saved = None

    def __enter__(self):
        self.saved = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.width))
        return self.width

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.saved)
        return False
