"""Session helpers: the shared work folder and a default session for the CLI.

Streaming jobs keep checkpoints and output tables under the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is unset
(a local run) is a folder under the session's warehouse folder chosen and
set for the rest of the session.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise the
    SparkContext's checkpoint folder if one was set.  With neither, a local
    session gets a folder under its warehouse folder, which then becomes the
    checkpoint folder, and a cluster is refused.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sigwatch_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the work folder and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_model(spark: SparkSession, model):
    """``model`` saved to the work folder and read back.

    A freshly trained model holds its training summary and through it the
    session, which cannot be sent to executors once a job was observed.
    """
    path = new_run_dir(spark, "model")
    model.write().save(path)
    return type(model).load(path)


_SHARED: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Sends this package to the executors' Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _SHARED:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        folder = os.path.realpath(tempfile.mkdtemp(prefix="sigwatch-package-"))
        context.addPyFile(shutil.make_archive(os.path.join(folder, "sigwatch"), "zip", root, "sigwatch"))
        _SHARED.add(context.applicationId)


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions of this package, wherever the package is installed."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def local_session(cores: int = 8, app: str = "sigwatch") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
