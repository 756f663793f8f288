"""Session-level helpers: where jobs write their intermediate and output tables.

Every job that writes (text exports, saved rank state, stream checkpoints,
lineage cuts) writes below one shared folder. That folder is the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster names a
shared file system every executor can reach. A local session without one gets a
private temporary folder; any other session is refused.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def ship_by_value(module_name: str) -> None:
    """Send a module's task-side Python functions to executors by value.

    Executors then need only pyspark, numpy and pandas, not this package on
    their Python path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering one if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/linkrank/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """``df`` written once below the checkpoint root and read back.

    Unlike a checkpoint, the table read back has the size of its files, so plans of long loops keep right estimates.
    With ``by``, rows lie apart by that column, and a filter on it reads no others.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
