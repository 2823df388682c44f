"""Tests of near-duplicate detection against a brute-force all-pairs reference."""

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.inspection import tuples
from tonewire.llm import near_duplicates
from tonewire.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tonewire.llm.weighted_minhash import ConsistentSampler


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(1)
    sampler = ConsistentSampler(bands=400, rows=5)
    hashes = rng.integers(0, 2**64, 1_200, np.uint64)
    weights_a = rng.uniform(0.5, 4, len(hashes)).astype(np.float32)
    for noise_std in (0.1, 0.4, 1.5):
        weights_b = weights_a * np.exp(rng.normal(0, noise_std, len(hashes))).astype(
            np.float32
        )
        collision_rate = np.mean(
            sampler.sample(hashes, weights_a) == sampler.sample(hashes, weights_b)
        )
        jaccard = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert collision_rate == pytest.approx(jaccard, abs=0.035)


@pytest.mark.parametrize("tile_shingles", [200_000, 1_500])
def test_clusters_match_all_pairs_reference(spark, tile_shingles):
    base = generate_text(150, "base")
    footer = generate_text(60, "footer")
    texts = [
        replace_words(base, *range(i, 150, 150 // (1 + i % 6)), word=f"w{i % 9}")
        for i in range(40)
    ]
    # Add isolated near-duplicate pairs and a chain of progressively diverging texts.
    texts += [f"{text} end" for text in texts[3::4]]
    texts += [
        replace_words(generate_text(120, "chain"), *range(5, 5 + 10 * steps, 10))
        for steps in range(10)
    ]
    texts += [f"{generate_text(40, i)} {footer}" for i in range(30)] + [
        base.upper()
    ] * 50
    rows = list(enumerate(texts))

    result = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(tile_shingles=tile_shingles)
    )
    expected = [(*row, row[0] == row[1]) for row in plain.near_duplicate_clusters(rows)]
    assert tuples(result) == plain.sort_rows(expected)


def test_pages_sharing_only_boilerplate_are_not_compared(spark, monkeypatch):
    template = generate_text(200, "template")
    duplicates = [(i, f"{template} {generate_text(10, i)}") for i in range(2)]
    pages = [(i, f"{template} {generate_text(22, i)}") for i in range(2, 150)]
    compared_docs = set()
    original_verified_links = near_duplicates.verified_links

    def spy_verified_links(members, *args):
        compared_docs.update(tuples(members, "document"))
        return original_verified_links(members, *args)

    monkeypatch.setattr(near_duplicates, "verified_links", spy_verified_links)
    actual = tuples(
        find_near_duplicates(documents(spark, duplicates + pages)), "doc_id", "class_id"
    )
    assert actual == plain.sort_rows(plain.near_duplicate_clusters(duplicates + pages))
    assert [row for row in actual if row[0] != row[1]] == [(1, 0)]
    assert len(compared_docs) < 20


def test_keeps_one_row_per_cluster_on_edge_cases(spark, as_if_huge):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    actual = tuples(find_near_duplicates(docs))
    expected = plain.near_duplicate_clusters(edge_case_rows())
    assert plain.sort_rows(row[:2] for row in actual) == plain.sort_rows(expected)

    expected_ids = plain.sort_rows(
        [doc_id] for doc_id in (-(2**63), 1, 2, 4, 5, 6, 7, 7, 8, 9, 10, None)
    )
    assert plain.sort_rows(row[:1] for row in actual if row[2]) == expected_ids
    deduplicated_df = drop_near_duplicates(docs)
    rows = tuples(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and set(rows) <= set(tuples(docs))
    assert plain.sort_rows(row[:1] for row in rows) == expected_ids


def test_empty_input(spark):
    result = find_near_duplicates(documents(spark, []))
    assert (result.columns, result.count()) == (["doc_id", "class_id", "kept"], 0)


@pytest.mark.parametrize("options", [{"threshold": 0}, {"idf_floor": 2}, {"bands": 0}])
def test_invalid_config_is_rejected(options):
    with pytest.raises(ValueError):
        SimilarityConfig(**options)
