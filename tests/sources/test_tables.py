"""Tests for schema validation of tables written by external systems."""

import pytest

from tests.support.tables import create_df
from tonewire.sources.tables import SchemaError, validate_schema

CHUNK_FIELDS = "result: string, metadata: map<string, string>"


def test_allows_extra_columns_and_struct_fields(spark):
    df = create_df(
        spark, [], f"note string, NER_CHUNK array<struct<begin: int, {CHUNK_FIELDS}>>"
    )
    assert validate_schema(df, "entity_annotations", ["ner_chunk"]) is df


@pytest.mark.parametrize(
    "chunks",
    [
        "array<string>",
        f"struct<{CHUNK_FIELDS}>",
        "array<struct<result: string>>",
        "array<struct<result: string, metadata: map<string, double>>>",
    ],
)
def test_rejects_mismatched_nested_type(spark, chunks):
    with pytest.raises(SchemaError, match="ner_chunk should be array<struct<result"):
        validate_schema(
            create_df(spark, [], f"ner_chunk {chunks}"),
            "entity_annotations",
            ["ner_chunk"],
        )


def test_reports_all_schema_errors_at_once(spark):
    with pytest.raises(
        SchemaError, match="term should be string but is int; weight .* missing"
    ):
        validate_schema(create_df(spark, [], "term int"), "lexicon")
