"""Session helpers: where jobs keep their written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read, never
    replaced. Only a local session without the setting gets a fresh temporary
    folder, so tests and single-machine runs work out of the box.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running foldlab jobs")
    root = tempfile.mkdtemp(prefix="foldlab-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root.

    Every run writes into its own folder, so replacing an output inside a run
    never touches tables of another run.
    """
    return f"{checkpoint_root(spark)}/foldlab-runs/{job}-{uuid.uuid4().hex[:12]}"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def local_session(app: str = "foldlab", cores: str = "*") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, Arrow).

    Stream state lives in RocksDB: the feed jobs keep every event id (nothing
    is dropped for lateness), which outgrows a heap-backed state store.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``foldlab`` importable by Python workers of a local session.

    Workers of a local session start in the JVM's working folder, which need not
    hold the package. The package is zipped once per process into a fresh
    temporary folder and added with ``addPyFile``. Cluster deployments install
    the package on executors (or pass it with ``--py-files``) instead.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="foldlab-py-"), "foldlab.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("foldlab", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)


class Steps:
    """Tables that one run writes under its own folder in ``spark.checkpoint.dir``.

    A stored table cuts the lineage: when an executor is lost, later steps read
    the table again instead of repeating everything before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        ship_package(spark)
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
