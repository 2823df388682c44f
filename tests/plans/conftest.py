"""Fixture for running a job on a small input and comparing it with hand-computed results."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.inspection import tuples
from tests.support.tables import GAZETTEER, LEXICON
from tonewire.plans.catalog import discover_jobs


@pytest.fixture
def check(spark, make_data):
    """Return ``check(job, expected, options, **tables)``, with a default gazetteer and lexicon."""

    def run_and_compare(
        job: str, expected: list[tuple], options: dict | None = None, **tables
    ):
        data_dir = make_data(**{"gazetteer": GAZETTEER, "lexicon": LEXICON} | tables)
        result = discover_jobs()[job](spark, data_dir, **options or {})
        assert_same_rows(tuples(result), expected)

    return run_and_compare
