"""Conversion between BIO (begin/inside/outside) token tags and entity chunks.

``B-X`` starts a chunk of type X. ``I-X`` extends an X chunk that ends at the previous token and
otherwise starts one. Any other tag, including null, is treated as outside. Both conversions run
in time linear in the number of tokens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    octet_length,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tonewire.functions.arrays import bind, join_range

OUTSIDE_TAG = "O"
ENTITY_TYPES = ("ORG", "PER", "LOC", "MISC")
TAGS = (
    OUTSIDE_TAG,
    *(f"{prefix}-{entity_type}" for entity_type in ENTITY_TYPES for prefix in "BI"),
)


def _is_entity_tag(tag: Column) -> Column:
    return (octet_length(tag) > 2) & (tag.startswith("B-") | tag.startswith("I-"))


def _tag_entity_type(tag: Column) -> Column:
    return substr(tag, lit(3))


def chunk_spans(tokens_col: str) -> Column:
    """Return a (first_token, last_token, entity_type) span for each chunk of tagged tokens."""

    def tag_at(position: Column) -> Column:
        return get(tokens_col, position)["tag"]

    def extends_previous(position: Column) -> Column:
        prev_tag = tag_at(position - 1)
        continuation = concat(lit("I-"), _tag_entity_type(prev_tag))
        return coalesce(
            _is_entity_tag(prev_tag) & (tag_at(position) == continuation), lit(False)
        )

    def build_span(first: Column, last: Column) -> Column:
        return struct(
            first.alias("first_token"),
            last.alias("last_token"),
            _tag_entity_type(tag_at(first)).alias("entity_type"),
        )

    def positions_to_spans(positions: Column) -> Column:
        starts = F.filter(positions, lambda position: ~extends_previous(position))
        ends = F.filter(positions, lambda position: ~extends_previous(position + 1))
        return zip_with(starts, ends, build_span)

    entity_positions = transform(
        tokens_col, lambda token, i: when(_is_entity_tag(token["tag"]), i)
    )
    return bind(array_compact(entity_positions), positions_to_spans)


def chunk_name(tokens_col: str, span: Column) -> Column:
    """Join the non-null words of a span with single spaces."""
    first = span["first_token"]
    last = span["last_token"]
    return join_range(first, last, lambda i: get(tokens_col, i)["word"], " ")


def tagged_entities(tokens_col: str) -> Column:
    """Return [name, type] for each chunk in a column of (word, tag) tokens, in order."""
    return transform(
        chunk_spans(tokens_col),
        lambda span: array(chunk_name(tokens_col, span), span["entity_type"]),
    )


def span_tags(spans_col: str, n_tokens: Column) -> Column:
    """Convert a column of ordered, non-overlapping spans to one BIO tag per token."""

    def outside_tags_before(index: Column, stop: Column) -> Column:
        start = coalesce(get(spans_col, index - 1)["last_token"] + 1, lit(0))
        return array_repeat(lit(OUTSIDE_TAG), stop - start)

    def tag_gap_and_span(span: Column, index: Column) -> Column:
        return concat(
            outside_tags_before(index, span["first_token"]),
            array(concat(lit("B-"), span["entity_type"])),
            array_repeat(
                concat(lit("I-"), span["entity_type"]),
                span["last_token"] - span["first_token"],
            ),
        )

    tags = flatten(transform(spans_col, tag_gap_and_span))
    return concat(tags, outside_tags_before(size(spans_col), n_tokens))
