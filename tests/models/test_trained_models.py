"""Tests of the trainable models on a small set of unambiguous headlines."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression

from tests.support.inspection import collect_column_by_id, collect_records, tuples
from tests.support.tables import create_df, parse_tagged_tokens, create_text_df
from tonewire.functions.tags import TAGS
from tonewire.models import embedding_tagger
from tonewire.models.classifier import SentimentClassifier
from tonewire.models.embedding_tagger import EmbeddingTagger
from tonewire.models.embeddings import learn_embeddings
from tonewire.models.feature_tagger import FeatureTagger
from tonewire.models.registry import ENTITY_MODELS, SENTIMENT_MODELS
from tonewire.models.tag_decoding import viterbi_decode
from tonewire.models.word_features import hash_word_features
from tonewire.operators import sizing

LABELLED = [
    ("Acme wins", "positive"),
    ("Borl never loses", "positive"),
    ("Borl loses", "negative"),
    ("Acme never wins", "negative"),
    ("Acme meets Borl", "neutral"),
    ("wins", "unsure"),
    (None, None),
]
TAGGED = [
    "Acme/B-ORG Corp/I-ORG wins in Vask/B-LOC",
    "traders back Borl/B-ORG",
    "an acme of folly/B-?",
    "",
]


@pytest.fixture(scope="module")
def tagged_headlines(spark):
    rows = [(key, parse_tagged_tokens(text), 1) for key, text in enumerate(TAGGED * 10)]
    return create_df(spark, [*rows, (-1, None, 1), (-2, [None], 1)], "tagged_headlines")


def test_classifier_learns_sentiment_terms_and_negation(spark, output):
    model = SentimentClassifier.fit(
        create_df(spark, LABELLED * 5, "text string, label string")
    )
    text_df = create_text_df(spark, ["WINS!", "loses", "hardly wins", "meets"])
    assert collect_column_by_id(model.add_sentiment(text_df), "sentiment") == [
        "positive",
        "negative",
        "negative",
        "neutral",
    ]

    model.save(output)
    loaded_model = SENTIMENT_MODELS.load(spark, SentimentClassifier.NAME, output)
    assert tuples(loaded_model.add_sentiment(text_df)) == tuples(
        model.add_sentiment(text_df)
    )


def test_feature_tagger_distinguishes_entities_by_case(spark, tagged_headlines, output):
    model = FeatureTagger.fit(tagged_headlines)
    text_df = create_text_df(
        spark, ["Acme Corp wins in Vask", "an acme of folly", None]
    )
    expected = [[["Acme Corp", "ORG"], ["Vask", "LOC"]], [], []]
    assert collect_column_by_id(model.add_entities(text_df), "entities") == expected

    model.save(output)
    loaded_model = ENTITY_MODELS.load(spark, FeatureTagger.NAME, output)
    assert (
        collect_column_by_id(loaded_model.add_entities(text_df), "entities") == expected
    )


def test_embedding_tagger_uses_only_embedding_features(spark, tagged_headlines, output):
    token_axes = {
        "Acme": 0,
        "Newco": 0,
        "Corp": 1,
        "Vask": 2,
        "wins": 3,
        "in": 3,
        "back": 3,
        "acme": 3,
    }
    vectors = [(token, np.eye(4)[axis].tolist()) for token, axis in token_axes.items()]
    model = EmbeddingTagger.fit(
        tagged_headlines, create_df(spark, vectors, "token_vectors")
    )
    text_df = create_text_df(
        spark, ["Newco Corp wins in Vask", "Borl back traders", None]
    )
    expected = [[["Newco Corp", "ORG"], ["Vask", "LOC"]], [["traders", "ORG"]], []]
    assert collect_column_by_id(model.add_entities(text_df), "entities") == expected

    model.save(output)
    loaded_model = ENTITY_MODELS.load(spark, EmbeddingTagger.NAME, output)
    assert (
        collect_column_by_id(loaded_model.add_entities(text_df), "entities") == expected
    )


@pytest.mark.parametrize(
    "max_bytes", [sizing.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"]
)
@pytest.mark.parametrize(("n_headlines", "size"), [(500, 2), (2000, 2), (1000, 6)])
def test_training_partition_size_stays_bounded_as_token_count_and_vector_size_grow(
    spark, monkeypatch, n_headlines, size, max_bytes
):
    task_bytes = 128 << 10
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def measure_and_fit(estimator, training_df):
        for rows in training_df.rdd.glom().collect():
            partition_sizes.append(sum(row.features.toArray().nbytes for row in rows))
        return original_fit(estimator, training_df)

    monkeypatch.setattr(LogisticRegression, "fit", measure_and_fit)
    monkeypatch.setattr(embedding_tagger, "TASK_FEATURE_BYTES", task_bytes)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", max_bytes)
    tokens = parse_tagged_tokens(TAGGED[0])
    headlines = create_df(
        spark, [(key, tokens, 1) for key in range(n_headlines)], "tagged_headlines"
    )
    vectors = create_df(spark, [("Acme", [1.0] * size)], "token_vectors")
    model = EmbeddingTagger.fit(headlines, vectors, iterations=1).model

    assert (
        sum(partition_sizes)
        == (n_headlines * len(tokens) + len(TAGS)) * model.numFeatures * 8
    )
    assert max(partition_sizes) < 1.5 * task_bytes


def test_word_features_do_not_depend_on_other_headlines_in_the_batch():
    word_lists = pa.array(
        [["Acme", "wins"], None, ["Borl"], [], [None, "in", "New", "Vask"]]
    )
    per_row_features = [
        hash_word_features(word_lists.slice(i, 1), 64) for i in range(len(word_lists))
    ]
    np.testing.assert_array_equal(
        hash_word_features(word_lists, 64), np.vstack(per_row_features)
    )


def test_viterbi_finds_highest_scoring_well_formed_tag_sequence():
    def is_well_formed(path: tuple[int, ...]) -> bool:
        tags = ["O", *(TAGS[tag_id] for tag_id in path)]
        return all(
            tag[0] != "I" or tag[2:] == prev_tag[2:]
            for prev_tag, tag in zip(tags, tags[1:])
        )

    offsets = np.array([0, 4, 4, 5, 8, 12])
    scores = np.random.default_rng(0).normal(size=(offsets[-1], len(TAGS)))
    decoded = viterbi_decode(scores, offsets)

    for start, stop in zip(offsets, offsets[1:]):
        paths = filter(is_well_formed, product(range(len(TAGS)), repeat=stop - start))
        best_path = max(
            paths,
            key=lambda path: sum(row[tag] for row, tag in zip(scores[start:], path)),
        )
        assert tuple(decoded[start:stop]) == best_path


def test_tokens_in_similar_contexts_have_similar_embeddings(spark):
    texts = [
        "shares rise today",
        "shares climb today",
        "rain falls slowly",
        "Alone",
        None,
    ] * 3
    embeddings_df = learn_embeddings(
        create_text_df(spark, [*texts, "rare shares"]), 4, min_count=3
    )
    rows_by_token = {row["token"]: row for row in collect_records(embeddings_df)}
    vectors = {token: np.array(row["vector"]) for token, row in rows_by_token.items()}

    assert "rare" not in rows_by_token and rows_by_token["shares"]["n_occurrences"] == 7
    assert (
        vectors["rise"] @ vectors["climb"] > 0.99 > vectors["rise"] @ vectors["falls"]
    )
    assert np.linalg.norm(vectors["Alone"]) == pytest.approx(1)
