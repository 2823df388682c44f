"""Helpers to read tokenizer files and to save, load and broadcast size-limited models."""

import io
import os
import pickle
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tonewire.operators.shipping import register_pickle_by_value
from tonewire.sources.storage import join_path, read_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_MODEL_BYTES = 256 << 20

Model = TypeVar("Model")


def read_tokenizer(spark: SparkSession, path: str | None, default_name: str) -> str:
    """Read tokenizer JSON from ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None:
        directory = os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if not directory:
            raise ValueError(f"Give a tokenizer's path or set {TOKENIZER_DIR_ENV_VAR}.")
        base_uri = (
            directory if "://" in directory else f"file://{os.path.abspath(directory)}"
        )
        path = join_path(base_uri, default_name)
    return read_bytes(spark, path, MAX_MODEL_BYTES).decode()


def write_arrays(spark: SparkSession, path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write a model's arrays to a new path as a (name, npy) Parquet table, without pickling."""

    def to_npy_bytes(values: np.ndarray) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, values, allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {"name": list(arrays), "npy": list(map(to_npy_bytes, arrays.values()))}
    )
    spark.createDataFrame(table).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by :func:`write_arrays`, checking their total size first."""
    arrays_df = spark.read.parquet(path).select("name", "npy")
    if (arrays_df.agg(F.sum(octet_length("npy"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError(f"The model at {path} is larger than {MAX_MODEL_BYTES} bytes.")
    return {
        name: np.load(io.BytesIO(npy), allow_pickle=False)
        for name, npy in arrays_df.collect()
    }


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Check a model's size, broadcast it, and return a getter for the worker's cached copy.

    Unlike a plain broadcast, this serializes the model's class definition along with the instance.
    """
    pickled = cloudpickle.dumps(model)
    if len(pickled) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(pickled)} bytes is too large to send to every worker."
        )
    broadcast = spark.sparkContext.broadcast({"pickled": pickled})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["pickled"])
        return cache["model"]

    return get_model


register_pickle_by_value(__name__)
