"""Session helpers: where durable intermediate data lives.

Jobs that cut lineage or store tables write under the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared storage on a
cluster, so a lost executor never takes a written table with it.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zipfile

from pyspark.sql import SparkSession

STORE_DIR_CONF = "spark.panelcast.store.dir"

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Arrow-batched steps run package functions on the executors. The package's
    ``.py`` files are zipped on the driver once per application and handed to
    ``addPyFile``, which distributes them; executors that already have the
    package installed are unaffected.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="panelcast-pkg-"), "panelcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def prepare_session(spark: SparkSession) -> None:
    """Checkpoint folder and package shipping, before a job reads its tables."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has somewhere to write.

    A folder the cluster names in ``spark.checkpoint.dir`` is always used
    as it is. Without one, a session in one process uses a folder under its
    warehouse; any other fails, as its executors need shared storage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that jobs can cut lineage and store tables"
            )
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_panelcast_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in the session, or the one that ``ensure_checkpoint_dir`` finds."""
    return spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)


def store_root(spark: SparkSession) -> str:
    """Root folder for tables and models that jobs write.

    ``spark.panelcast.store.dir`` wins when set; otherwise a ``panelcast``
    folder under the checkpoint folder is used.
    """
    path = spark.conf.get(STORE_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/panelcast"


def store_for(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A store folder private to one input folder and one job.

    Inputs never mix, and jobs running side by side in one application never
    write the same table; a job run again replaces its own earlier tables.
    """
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{store_root(spark)}/{key}/{job}"
