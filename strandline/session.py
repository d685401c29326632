"""Session helpers: the shared checkpoint folder and table loading."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

LOG = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables that cut lineage are written below it,
    so they survive the loss of any executor.  On a cluster it must be set;
    a ``local[...]`` session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session may keep its checkpoints in a fresh local folder.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strandline-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/strandline-{name}-{uuid.uuid4().hex}"


def file_system(path: str) -> tuple:
    """The file system of a path or URI, and the path in it, for use from Python."""
    import pyarrow.fs as pafs

    uri = path if "://" in path else "file://" + path.removeprefix("file:")
    return pafs.FileSystem.from_uri(uri)


def remove_scratch(path: str) -> None:
    """Delete a folder that this run named with :func:`scratch_path` and wrote itself.

    Where Python cannot reach the checkpoint file system, the folder stays for its own clean-up.
    """
    import pyarrow as pa

    try:
        fs, inner = file_system(path)
        fs.delete_dir(inner)
    except (OSError, ValueError, pa.lib.ArrowException):
        LOG.info("left %s in the checkpoint folder", path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``strandline`` importable in executor Python workers.

    Jobs that run Python on executors (Arrow batch functions, pandas UDFs)
    call this first.  The package is zipped once per application into the
    checkpoint folder and added with ``addPyFile``; when that folder cannot be
    written from Python, Spark serves the archive from the Spark driver
    instead.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED_TO:
        return
    import io
    import os
    import zipfile

    import pyarrow as pa

    import strandline

    package_dir = os.path.dirname(os.path.abspath(strandline.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{checkpoint_root(spark)}/strandline-package-{uuid.uuid4().hex}/strandline.zip"
    try:
        fs, path = file_system(target)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(buffer.getvalue())
    except (OSError, ValueError, pa.lib.ArrowException):
        # The checkpoint file system is not reachable from Python here: let
        # Spark serve the archive to the executors from the Spark driver.
        import tempfile

        target = os.path.join(tempfile.mkdtemp(prefix="strandline-package-"), "strandline.zip")
        with open(target, "wb") as fh:
            fh.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED_TO.add(app)
