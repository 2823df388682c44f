"""Tests of sentiment scoring with inlined, broadcast and joined lexicons."""

import math
from itertools import permutations

import pytest

from tests.support.inspection import (
    collect_column_by_id,
    get_physical_plan,
    collect_records,
)
from tests.support.tables import LEXICON, create_df, create_text_df
from tonewire.functions.text import tokens
from tonewire.functions.tone import CLASSES
from tonewire.models.lexicon import MAX_INLINE_TERMS, Lexicon
from tonewire.models.weighted_lexicon import MAX_BROADCAST_TERMS, load_weighted_lexicon

# None of these terms should affect scores. The SQL-injection-like term is synthetic test data.
IGNORED_TERMS = [
    ("flat", 0.0),
    ("deal", None),
    ("Soars", 3.0),
    ("so so", -1.0),
    ("x') OR ('1", 1.0),
]


def assert_scores_match(
    scored_df, expected: list[tuple[str, tuple[float, float, float]]]
) -> None:
    """Assert that each row matches its label and three unnormalised class weights in ``expected``."""
    for row, (label, weights) in zip(
        collect_records(scored_df, "id"), expected, strict=True
    ):
        assert row["sentiment"] == label
        assert [row[name] for name in CLASSES] == pytest.approx(
            [weight / sum(weights) for weight in weights]
        )
        assert row["score"] == row["positive"] - row["negative"]


@pytest.mark.parametrize("max_terms", [MAX_INLINE_TERMS, 0], ids=["inline", "joined"])
def test_counts_every_occurrence_of_a_sentiment_term(spark, max_terms):
    expected = {
        "WINS, wins; loses": ("positive", (3, 1, 2)),
        "best loses": ("neutral", (2, 1, 2)),
        "Acme loses_out": ("negative", (1, 1, 2)),
        "Soars on flat deal, so so winsome": ("neutral", (1, 1, 1)),
        "": ("neutral", (1, 1, 1)),
        None: ("neutral", (1, 1, 1)),
    }
    lexicon = Lexicon(create_df(spark, LEXICON + IGNORED_TERMS, "lexicon"), max_terms)
    assert_scores_match(
        lexicon.add_sentiment(create_text_df(spark, list(expected))), expected.values()
    )


@pytest.mark.parametrize(
    "max_terms", [MAX_BROADCAST_TERMS, 0], ids=["broadcast", "joined"]
)
def test_summed_weights_give_finite_probabilities(spark, make_data, max_terms):
    expected = {
        "Wins best": ("positive", (math.exp(2.5), math.e, math.exp(-2.5))),
        "best best": ("neutral", (math.e, math.e, 1 / math.e)),
        "loses " * 5000: ("negative", (0, 0, 1)),
        None: ("neutral", (1, math.e, 1)),
    }
    model = load_weighted_lexicon(
        spark, make_data(lexicon=LEXICON + IGNORED_TERMS), max_terms
    )
    assert_scores_match(
        model.add_sentiment(create_text_df(spark, list(expected))), expected.values()
    )


@pytest.mark.parametrize(
    "max_terms", [MAX_BROADCAST_TERMS, 0], ids=["broadcast", "joined"]
)
def test_fractional_weights_summing_to_threshold_are_neutral_in_any_order(
    spark, make_data, max_terms
):
    scaled_weights = {f"w{i}": i - 30 for i in range(0, 61, 2)}
    triples = (
        words
        for words in permutations(scaled_weights, 3)
        if abs(sum(map(scaled_weights.get, words))) == 10
    )
    text_df = create_text_df(spark, [" ".join(words) for words in triples])
    data_dir = make_data(
        lexicon=[(term, weight / 10) for term, weight in scaled_weights.items()]
    )
    scored_df = load_weighted_lexicon(spark, data_dir, max_terms).add_sentiment(text_df)
    assert set(collect_column_by_id(scored_df, "sentiment")) == {"neutral"}


@pytest.mark.parametrize(
    "max_terms", [MAX_BROADCAST_TERMS, 0], ids=["broadcast", "joined"]
)
def test_weighted_lexicon_matches_tokenizer_on_recent_unicode_letters(
    spark, make_data, max_terms
):
    text_df = create_text_df(
        spark, ["wins\ua7c0", "\U00031350wins", "wins𝒵", "éwins", "wins"]
    )
    model = load_weighted_lexicon(spark, make_data(lexicon=LEXICON), max_terms)
    expected = [
        "positive" if "wins" in words else "neutral"
        for words in collect_column_by_id(text_df, tokens("text"))
    ]
    assert collect_column_by_id(model.add_sentiment(text_df), "sentiment") == expected


def test_small_lexicon_avoids_python_udfs_and_shuffles(spark):
    lexicon = Lexicon(create_df(spark, LEXICON, "lexicon"))
    plan = get_physical_plan(
        lexicon.add_sentiment(create_text_df(spark, ["wins"]).coalesce(1))
    )
    assert "Python" not in plan and "Exchange" not in plan
