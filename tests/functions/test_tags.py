"""Tests for converting between BIO tags and entity chunks."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size

from tests.support import brute_force
from tests.support.inspection import collect_column_by_id
from tests.support.tables import create_df, parse_tagged_tokens
from tonewire.functions.tags import chunk_spans, span_tags, tagged_entities

SCHEMA = "id int, tokens array<struct<word: string, tag: string>>"
TAG_STRATEGY = st.sampled_from(
    ["O", "B-ORG", "I-ORG", "B-LOC", "I-LOC", "B-", "I-", "i-ORG", "", None]
)
TAG_LISTS = st.lists(st.lists(TAG_STRATEGY, max_size=10), min_size=40, max_size=60)


def create_token_df(spark, tag_lists):
    token_lists = ([{"word": "word", "tag": tag} for tag in tags] for tags in tag_lists)
    return create_df(spark, list(enumerate(token_lists)), SCHEMA)


@given(TAG_LISTS)
def test_chunk_spans_match_reference_decoder(spark, tag_lists):
    span_lists = collect_column_by_id(
        create_token_df(spark, tag_lists), chunk_spans("tokens")
    )
    chunks = [[tuple(span.values()) for span in spans] for spans in span_lists]
    assert chunks == [brute_force.extract_tag_chunks(tags) for tags in tag_lists]


@given(TAG_LISTS)
def test_chunks_round_trip_through_span_tags(spark, tag_lists):
    spans_df = create_token_df(spark, tag_lists).withColumn(
        "spans", chunk_spans("tokens")
    )
    for tags, rebuilt_tags in zip(
        tag_lists, collect_column_by_id(spans_df, span_tags("spans", size("tokens")))
    ):
        assert len(rebuilt_tags) == len(tags)
        assert brute_force.extract_tag_chunks(
            rebuilt_tags
        ) == brute_force.extract_tag_chunks(tags)


def test_tagged_entities_joins_non_null_words(spark):
    adjacent_entities = parse_tagged_tokens(
        "New/B-LOC Vask/I-LOC and Acme/B-ORG Corp/I-ORG Acme/B-ORG"
    )
    tokens_with_nulls = [
        {"word": None, "tag": "I-PER"},
        {"word": "Drun", "tag": "I-PER"},
        None,
    ]
    df = create_df(
        spark, list(enumerate([adjacent_entities, tokens_with_nulls, []])), SCHEMA
    )

    assert collect_column_by_id(df, tagged_entities("tokens")) == [
        [["New Vask", "LOC"], ["Acme Corp", "ORG"], ["Acme", "ORG"]],
        [["Drun", "PER"]],
        [],
    ]


def test_tagged_entities_does_not_truncate_long_text(spark):
    df = create_df(
        spark,
        [(0, parse_tagged_tokens("Acme/B-ORG Corp/I-ORG wins " * 20_000))],
        SCHEMA,
    )
    assert collect_column_by_id(df, tagged_entities("tokens")) == [
        [["Acme Corp", "ORG"]] * 20_000
    ]
