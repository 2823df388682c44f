"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tonewire.config import validate_location
from tonewire.session import configured
from tonewire.sources.storage import TemporaryDirectory, join_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory set in ``spark.checkpoint.dir`` or on the SparkContext.

    The setting is optional only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory that is deleted when Spark exits."""
    return join_path(TemporaryDirectory(spark, get_checkpoint_dir(spark)).path, name)


def output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return the validated output directory, or a scratch path if none is given."""
    return (
        scratch_path(spark, "output")
        if output_dir is None
        else validate_location(output_dir)
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size
    statistics. Upstream shuffle files are no longer needed, so they are cleaned up eagerly.
    """
    return _store(df, scratch_path(df.sparkSession, name))


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest iteration's result."""

    def __init__(self, name: str):
        self._name = name
        self._folder: TemporaryDirectory | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` as :func:`materialize` does, then delete the previous checkpoint."""
        temp_dir = TemporaryDirectory(
            df.sparkSession, get_checkpoint_dir(df.sparkSession)
        )
        materialized = _store(df, join_path(temp_dir.path, self._name))
        if self._folder is not None:
            self._folder.remove()
        self._folder = temp_dir
        return materialized


def _store(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with configured(spark, {SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
