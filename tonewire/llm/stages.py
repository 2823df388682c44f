"""Checkpointing of pipeline stages, so that an interrupted run can resume."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tonewire.config import validate_location
from tonewire.sources.storage import (
    join_path,
    read_text_file,
    write_text_file_atomically,
)

log = logging.getLogger(__name__)


class StageStore:
    """Checkpoint store for sequential stages that start from the tables at ``input_paths``.

    Each stage attempt writes to a new directory under ``checkpoint_dir``, so data is never moved
    or deleted. On success, a commit marker links the output to its upstream: the input files for
    the first stage, and the previous checkpoint for later ones. Changing a stage's code does not
    invalidate its checkpoint.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, input_paths: Sequence[str]
    ):
        self._spark = spark
        self._folder = validate_location(checkpoint_dir)
        self._origin = _fingerprint_files(spark, input_paths)

    def advance(self, stage_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the next stage's checkpoint, calling ``compute`` only if none exists."""
        marker_path = join_path(self._folder, stage_name, f"_from-{self._origin}")
        attempt_id = read_text_file(self._spark, marker_path)
        if attempt_id is None:
            attempt_id = uuid.uuid4().hex
            compute().write.parquet(join_path(self._folder, stage_name, attempt_id))
            write_text_file_atomically(self._spark, marker_path, attempt_id)
        self._origin = attempt_id
        output_path = join_path(self._folder, stage_name, attempt_id)
        log.info("The result of %s is in %s.", stage_name, output_path)
        return self._spark.read.parquet(output_path)


def _fingerprint_files(spark: SparkSession, table_paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    files_df = spark.read.load(
        list(table_paths), "binaryFile", recursiveFileLookup=True
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    file_count, combined_hash = files_df.agg(count("*"), bit_xor(file_hash)).first()
    return hashlib.sha256(f"{file_count} {combined_hash}".encode()).hexdigest()[:32]
