"""Session helpers shared by jobs and command-line entry points."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "profilelab") -> SparkSession:
    """Start (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution re-plans joins and coalesces shuffle
    partitions at run time, and splits skewed join partitions; the Spark UI
    stays off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; it is
    read from the session and never replaced.  Where it is unset, a local
    session gets a private temporary folder, and a cluster session an error,
    since its machines could not read each other's files.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or _PRIVATE_ROOTS.get(context.applicationId)
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        root = _PRIVATE_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="profilelab-")
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(root)
    return root


_PRIVATE_ROOTS: dict[str, str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder (a path or URI) under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``profilelab`` importable by Python workers (once per application).

    Pandas UDFs defined in the package are pickled by reference, so the
    workers must import it.  Where the package is installed on every node
    this costs one small zip; it is the programmatic form of ``--py-files``.
    Spark hands the zip from the driver to the executors itself, so it may
    lie in a temporary folder of the driver.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="profilelab-ship-"), "profilelab.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("profilelab", os.path.relpath(full, pkg_dir)))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used at stage boundaries that several later branches read (so they do
    not re-plan and re-scan the inputs) and to keep iterative plans short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
