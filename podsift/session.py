"""Session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "podsift") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def use_utc(spark: SparkSession) -> None:
    """The catalogue stores UTC instants; months, hours and days are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written snapshots.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private folder, so tests and single-machine
    runs work; a cluster without the setting is an error, because a
    machine-local folder would vanish with its executor.
    """
    conf = spark.sparkContext.getConf()
    path = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if not path:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="podsift-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique, not yet existing path under the shared folder for one run."""
    import uuid

    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``podsift`` importable in Python workers, once per application.

    Jobs with a Python stage (decoding, frame energies, recognition, fetching)
    call this; the package is zipped and distributed with ``addPyFile``, so
    workers import it whatever their working directory.
    """
    import zipfile
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="podsift-pkg-")) / "podsift.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in root.rglob("*.py"):
            zf.write(path, Path("podsift") / path.relative_to(root))
        for path in root.rglob("*.sql"):
            zf.write(path, Path("podsift") / path.relative_to(root))
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(app)
