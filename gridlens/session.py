"""Spark session setup and the shared work folder that jobs write into.

Jobs in this package write their outputs (fact tables, fitted models, quarantined rows,
streaming checkpoints) under one shared folder.  On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; it must be visible to every executor.  Only
when that setting is absent and Spark runs in local mode do we fall back to a fresh
temporary folder, which is what tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import time
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.errors import AnalysisException

_lock = threading.Lock()
_built: dict[tuple[str, str], str] = {}
_local_workspaces: dict[str, str] = {}
_shipped: set[str] = set()
_building: dict[tuple[str, str], threading.Lock] = {}


def build_session(app_name: str = "gridlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, Arrow, no UI.

    Streaming state is kept in RocksDB, on local disk with checkpointed changes, so the
    running per-customer totals do not have to fit in executor memory.  Python workers
    run NumPy single-threaded: Spark already runs one task per core, and per-task BLAS
    thread pools would only compete for the same cores.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder jobs write into, taken from ``spark.checkpoint.dir``.

    If the setting is missing, a checkpoint folder set on the SparkContext is used.
    Failing both, in local mode a new temporary folder is created once per
    application and registered as the checkpoint folder.  On a cluster a missing
    setting is an error, because a machine-local folder would not be seen by executors.
    """
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(folder)
            return folder.rstrip("/")
        folder = _local_workspaces.get(sc.applicationId) or sc.getCheckpointDir()
        if folder:
            return folder.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="gridlens-")
        sc.setCheckpointDir(folder)
        _local_workspaces[sc.applicationId] = folder
        return folder


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Functions run by ``applyInPandas`` are looked up by module on the workers, so the
    package must be on their path.  Where it is not installed on the executors, a zip
    of it is added with ``addPyFile``, which Spark copies to every executor.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped:
            return
        root = Path(__file__).resolve().parent
        archive = os.path.join(tempfile.mkdtemp(prefix="gridlens-pyfiles-"), "gridlens.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for f in sorted(root.rglob("*")):
                if f.suffix in (".py", ".sql"):
                    z.write(f, f.relative_to(root.parent).as_posix())
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's outputs, below the workspace."""
    app = spark.sparkContext.applicationId
    return "/".join([workspace(spark), app, *parts])


def source_tag(path: str) -> str:
    """A short stable tag naming an input folder, used to key derived tables."""
    return hashlib.sha1(os.path.abspath(path).encode("utf-8")).hexdigest()[:12]


def source_version(spark: SparkSession, source_dir: str, *tables: str) -> str:
    """A tag of an input folder and of the named tables' files: their names, sizes and times.

    What is derived from the tables is keyed by it, so that a new upload is never answered
    from the results of the one before, and other tables may change without any effect.
    Spark lists the files without reading them.
    """
    paths = [f"{source_dir}/{name}.parquet" for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
    return f"{source_tag(source_dir)}-{state & (1 << 64) - 1:016x}"


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def named_folder(spark: SparkSession, name: str) -> str:
    """The folder of a named run below the workspace, the same in every application."""
    return f"{workspace(spark)}/runs/{name}"


def saved_run(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest complete run saved under ``name``, None if there is none."""
    entries = read_parquet_or_none(spark, f"{named_folder(spark, name)}/published", "version string, number long")
    newest = entries and entries.orderBy(F.col("number").desc(), "version").first()
    return newest and f"{named_folder(spark, name)}/{newest['version']}"


def save_run(spark: SparkSession, name: str, build: Callable[[str], None]) -> str:
    """Let ``build(path)`` write a new run, then publish it under ``name`` and return its folder.

    The entry that names the run is written last, so a run that was stopped half way is
    never served.  Older runs stay as they are for jobs that still read them.
    """
    version, number = uuid.uuid4().hex, time.time_ns()
    path = f"{named_folder(spark, name)}/{version}"
    build(path)
    entry = spark.createDataFrame([(version, number)], "version string, number long")
    entry.coalesce(1).write.mode("append").parquet(f"{named_folder(spark, name)}/published")
    return path


def materialize(spark: SparkSession, key: str, build: Callable[[str], None], keep: bool = False) -> str:
    """Build a derived table once per application and return its folder.

    ``build(path)`` must write the table to ``path``.  Later calls with the same key in
    the same application reuse the written table instead of recomputing it, which is
    how several serving queries share one imported fact table or one trained model.
    With ``keep`` the result is saved as a run named ``key``, and later applications that
    share the workspace load it instead of building it again.
    Calls from several threads at once wait for the first build rather than writing
    the same folder side by side.
    """
    app = spark.sparkContext.applicationId
    with _lock:
        key_lock = _building.setdefault((app, key), threading.Lock())
    with key_lock:
        with _lock:
            hit = _built.get((app, key))
        if hit:
            return hit
        if keep:
            path = saved_run(spark, key) or save_run(spark, key, build)
        else:
            path = run_folder(spark, "tables", key)
            build(path)
        with _lock:
            _built[(app, key)] = path
        return path
