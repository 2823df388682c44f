"""Test that executors can deserialize task code without this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tonewire.models.context_projection import moment_rows, project
from tonewire.models.phrase_search import choose_batch, search_batch
from tonewire.models.tag_decoding import tag_batch
from tonewire.models.transformers import Network
from tonewire.models.word_features import training_examples
from tonewire.operators.union_find import flatten_links

EXECUTOR_CALLABLES = [
    moment_rows,
    project,
    search_batch,
    choose_batch,
    tag_batch,
    Network,
    training_examples,
    flatten_links,
]
UNPICKLE_WITHOUT_PACKAGE = """
import pickle, sys
sys.modules["tonewire"] = None
pickle.load(sys.stdin.buffer)
"""


def test_executor_callables_are_pickled_by_value():
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE]
    subprocess.run(
        command, input=cloudpickle.dumps(EXECUTOR_CALLABLES), check=True, timeout=120
    )
