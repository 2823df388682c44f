"""Tests for parsing raw annotations from external models."""

from tests.support.inspection import collect_column_by_id
from tests.support.tables import annotation, create_df
from tonewire.functions.annotations import (
    chunk_entities,
    class_probability,
    first_class,
    first_label,
)

SCHEMA = "id int, found array<struct<result: string, metadata: map<string, string>>>"


def test_class_probability_accepts_only_decimals_from_zero_to_one(spark):
    valid = {"0.98915": 0.98915, "3.39E-4": 3.39e-4, "1": 1.0, ".5": 0.5, "+0": 0.0}
    invalid = [
        "NaN",
        "Infinity",
        "n/a",
        "0,41",
        "-1",
        "1.01",
        "0.5f",
        "0x1p-1",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    annotations = ([annotation("positive", positive=text)] for text in expected)
    df = create_df(spark, list(enumerate(annotations)), SCHEMA)

    probability = class_probability(first_class("found"), "positive")
    assert collect_column_by_id(df, probability) == list(expected.values())


def test_first_label_uses_first_sentence(spark):
    annotations = [annotation("negative"), annotation("positive")]
    df = create_df(
        spark, list(enumerate([annotations, [None, *annotations], [], None])), SCHEMA
    )
    assert collect_column_by_id(df, first_label("found")) == [
        "negative",
        None,
        None,
        None,
    ]


def test_chunk_entities_preserves_positions_of_malformed_chunks(spark):
    chunks = [annotation("Acme", entity="ORG"), annotation("Borl"), None]
    df = create_df(spark, [(0, chunks)], SCHEMA)
    assert collect_column_by_id(df, chunk_entities("found")) == [
        [["Acme", "ORG"], ["Borl", None], [None, None]]
    ]
