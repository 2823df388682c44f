"""Tests that shards are balanced by byte size and have contiguous slot numbers."""

from collections import Counter, defaultdict

import pytest

from tests.llm import plain
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.inspection import get_physical_plan, tuples
from tonewire.llm.sharding import shard_documents, write_shards
from tonewire.session import configured


def check_shard_positions(sharded_df, num_shards: int) -> list[tuple]:
    assignments = tuples(sharded_df, "doc_id", "text", "size", "shard", "slot")
    sizes, slots = Counter(), defaultdict(list)
    for _, text, size, shard, slot in assignments:
        assert size == len((text or "").encode()) + 1 and 0 <= shard < num_shards
        sizes[shard] += size
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )

    target_size = sizes.total() / num_shards
    tolerance = max(0.01 * target_size, max(row[2] for row in assignments) / 2) + 1
    for boundary in range(num_shards):
        assert (
            abs(sum(sizes[shard] for shard in range(boundary)) - boundary * target_size)
            <= tolerance
        )
    return assignments


def test_only_large_duplicate_groups_are_split_across_shards(spark):
    rows = [(i, generate_text(3 + i // 2 % 20, i // 2)) for i in range(4_000)]
    rows += [(i, "a third of all rows " * 5) for i in range(4_000, 6_000)]
    docs = documents(spark, rows)
    assignments = check_shard_positions(shard_documents(docs, 16), 16)

    shards_per_text = Counter(
        text for text, _ in {(row[1], row[3]) for row in assignments}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        rows[-1][1]
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "50"}):
        assert (
            check_shard_positions(shard_documents(docs.coalesce(1), 16), 16)
            == assignments
        )


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_edge_cases_and_conflicting_columns(spark, shards):
    sharded_df = shard_documents(
        with_conflicting_columns(documents(spark, edge_case_rows())), shards
    )
    assignments = check_shard_positions(sharded_df, shards)
    assert [row[:2] for row in assignments] == plain.sort_rows(
        row[:2] for row in edge_case_rows()
    )
    assert set(tuples(sharded_df, "key", "part", "`a.b`")) == {("mine",) * 3}


def test_documents_are_shuffled_once_and_written_by_shard(spark, sample_data, output):
    sharded_df = shard_documents(
        spark.read.parquet(f"{sample_data}/documents.parquet"), 4
    )
    plan = get_physical_plan(sharded_df)
    assert plan.count(") Exchange") == 1 and "Python" not in plan
    write_shards(sharded_df, output)
    assert check_shard_positions(
        spark.read.parquet(output), 4
    ) == check_shard_positions(sharded_df, 4)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(documents(spark, []), 16).collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        shard_documents(documents(spark, []), 0)
