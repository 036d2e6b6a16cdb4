"""Working folders on the shared storage that ``spark.checkpoint.dir`` names."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

from lastleg.session import is_local


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Set the checkpoint directory if needed, and return the shared folder.

    Only a local session falls back to a temporary folder: on a cluster, other nodes could not read it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if active_dir:
        return configured_dir or active_dir
    if not configured_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = configured_dir or _get_run_temp_folder()
    sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job that has no output location."""
    return f"{ensure_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_run_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="lastleg-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
