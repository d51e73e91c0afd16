"""Where jobs keep what they write between steps.

Jobs that must store intermediate tables, merge state or stream checkpoints
put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_PACKAGE = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local session without one gets a new temporary folder, set as its
    checkpoint folder; a cluster session without one is an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tidelog-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidelog-work/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Give this package to the session's Python workers, once for each application.

    Workers of a cluster need not have it installed, and those of a local session
    need not run where it lies.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        archive = os.path.join(tempfile.mkdtemp(prefix="tidelog-package-"), "tidelog")
        root, name = os.path.split(_PACKAGE)
        context.addPyFile(shutil.make_archive(archive, "zip", root, name))
        _shipped.add(context.applicationId)
