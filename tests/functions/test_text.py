"""Tests for tokenization and sentence splitting."""

from hypothesis import given
from hypothesis import strategies as st

from tests.support import brute_force
from tests.support.inspection import collect_column_by_id
from tests.support.tables import create_text_df
from tonewire.functions.text import (
    exceeds_token_limit,
    lower_tokens,
    split_sentences,
    tokens,
    tokens_with_separators,
)

TEXTS = st.lists(
    st.none() | st.text("aZ9é\u0301İΣß東½𝒵🙂 _-.'\n\u00a0"), min_size=40, max_size=60
)


@given(TEXTS)
def test_tokens_are_alphanumeric_runs(spark, texts):
    df = create_text_df(spark, texts)
    expected = [brute_force.tokens(text) for text in texts]

    assert collect_column_by_id(df, tokens("text")) == expected
    assert collect_column_by_id(df, lower_tokens("text")) == [
        list(map(str.lower, token_list)) for token_list in expected
    ]


@given(TEXTS)
def test_tokens_with_separators_reconstruct_text_through_last_token(spark, texts):
    for text, segments in zip(
        texts,
        collect_column_by_id(
            create_text_df(spark, texts), tokens_with_separators("text")
        ),
    ):
        spans = brute_force.token_spans(text)
        assert len(segments) == len(spans)
        assert "".join(segments) == (text[: spans[-1][1]] if spans else "")


def test_exceeds_token_limit_is_true_only_above_limit(spark):
    df = create_text_df(
        spark, ["a b c", "a b c d", "lengthy words only", "- - - - - -", None]
    )
    assert collect_column_by_id(df, exceeds_token_limit("text", 3)) == [
        False,
        True,
        False,
        False,
        False,
    ]


def test_sentence_boundary_requires_following_space_or_newline(spark):
    df = create_text_df(spark, ["Up 2.5%. Why?\nWow!\tYes"])
    assert collect_column_by_id(df, split_sentences("text")) == [
        ["Up 2.5%", "Why", "Wow!\tYes"]
    ]
