"""Test that approximate reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support.inspection import collect_records, tuples
from tonewire.functions.entries import ARCHIVE_ENTRIES
from tonewire.plans.brands.reach import approx_brand_reach, estimate_reach
from tonewire.plans.entities.rankings import approx_frequent_entities
from tonewire.plans.outlets.profiles import SCORE_QUANTILES, approx_score_quantiles
from tonewire.sources.tables import get_table_path


@pytest.fixture(params=["large_sample_data", "odd_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def archive(data_dir) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, "result_archive")).to_pylist()


def named_entries(row: dict) -> list[list]:
    return [entry for entry in row[ARCHIVE_ENTRIES] if entry and entry[0] is not None]


def test_brand_reach_is_within_tolerance_and_matches_saved_sketches(
    spark, data_dir, archive, output
):
    rows_by_brand = defaultdict(list)
    for row in archive:
        for brand in {
            entry[0] for entry in named_entries(row) if entry[1:2] == ["ORG"]
        }:
            rows_by_brand[brand].append(row)

    reach = approx_brand_reach(spark, data_dir, output=output)
    assert tuples(reach) == tuples(estimate_reach(spark.read.parquet(output)))
    assert reach.count() == len(rows_by_brand)
    for brand, n_months, n_outlets, n_headlines in tuples(reach):
        rows = rows_by_brand[brand]
        outlets = {row["source_domain"] for row in rows} - {None}
        assert n_months == len({row["date_publish"].timetuple()[:2] for row in rows})
        assert n_outlets == pytest.approx(len(outlets), rel=0.05)
        assert n_headlines == pytest.approx(
            len({row["text"] for row in rows}), rel=0.05
        )


def test_score_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, archive
):
    scores_by_outlet = defaultdict(list)
    for row in archive:
        if row["score"] is not None and -1 <= row["score"] <= 1:
            scores_by_outlet[row["source_domain"]].append(row["score"])

    outlets = collect_records(approx_score_quantiles(spark, data_dir))
    assert len(outlets) == len(scores_by_outlet)
    for outlet in outlets:
        scores = sorted(scores_by_outlet[outlet["source_domain"]])
        tolerance = 0.01 * len(scores) + 1
        assert outlet["n_rows"] == len(scores)
        for name, quantile in SCORE_QUANTILES.items():
            min_rank = bisect_left(scores, outlet[name]) + 1
            max_rank = bisect_right(scores, outlet[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(scores) <= max_rank + tolerance
            )


def test_frequent_entities_include_all_heavy_hitters_and_no_rare_names(
    spark, data_dir, archive
):
    exact_counts = Counter(entry[0] for row in archive for entry in named_entries(row))
    total = exact_counts.total()
    reported = tuples(approx_frequent_entities(spark, data_dir))

    frequent_names = {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_names <= {name for name, _, _ in reported}
    for name, n_mentions, total_mentions in reported:
        assert total_mentions == total
        assert exact_counts[name] >= 0.001 * total
        assert n_mentions == pytest.approx(exact_counts[name], abs=0.001 * total)
