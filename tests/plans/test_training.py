"""Tests for the training jobs: model quality on held-out data and saved outputs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.support import brute_force
from tests.support.inspection import collect_column_by_id, collect_records, tuples
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import article, create_text_df
from tonewire.functions.entries import RESULT_ENTRIES
from tonewire.functions.tags import ENTITY_TYPES, OUTSIDE_TAG, TAGS
from tonewire.functions.tone import CLASSES
from tonewire.models.fitting import HELD_OUT_FOLD, held_out_rows
from tonewire.models.lexicon import Lexicon
from tonewire.plans.text.headlines import embed_headlines
from tonewire.plans.training.sentiment import (
    learn_tone_lexicon,
    train_sentiment_classifier,
)
from tonewire.plans.training.taggers import (
    train_embedding_tagger,
    train_entity_tagger,
    trained_entity_sentiment,
)
from tonewire.plans.training.themes import (
    assign_topics,
    headline_topics,
    train_token_embeddings,
)
from tonewire.sources.crawl import read_english_articles
from tonewire.sources.tables import read_table


def assert_valid_probabilities(row: dict, label: str) -> None:
    assert sum(row[name] for name in CLASSES) == pytest.approx(1)
    assert row[label] == max(row[name] for name in CLASSES)
    assert row["score"] == row["positive"] - row["negative"]


def test_sentiment_classifier_predicts_held_out_labels(spark, large_sample_data):
    rows = collect_records(train_sentiment_classifier(spark, large_sample_data))
    for row in rows:
        assert_valid_probabilities(row, row["predicted"])
    assert np.mean([row["predicted"] == row["label"] for row in rows]) >= 0.75


def test_training_logs_invalid_labels_and_excludes_held_out_fold(
    spark, make_data, caplog
):
    base_rows = [
        (1, "wins", "positive", 1),
        (2, "wins", "mixed", 2),
        (3, "wins", None, 0),
    ]
    held_out = [(key, "wins", "negative", HELD_OUT_FOLD) for key in range(10, 30)]
    with caplog.at_level("INFO", "tonewire"):
        result_df = train_sentiment_classifier(
            spark, make_data(labeled_headlines=base_rows + held_out)
        )

    assert tuples(result_df, "predicted") == [("positive",)] * len(held_out)
    assert "Skipped 2 headlines" in caplog.text


@pytest.mark.parametrize(
    ("job", "min_f1"), [(train_entity_tagger, 0.8), (train_embedding_tagger, 0.7)]
)
def test_taggers_predict_held_out_tags(spark, sample_data, job, min_f1):
    pairs = tuples(job(spark, sample_data), "tag", "predicted")
    n_true = sum(tag in TAGS and tag != OUTSIDE_TAG for tag, _ in pairs)
    matches = [tag == predicted for tag, predicted in pairs if predicted != OUTSIDE_TAG]
    assert 2 * sum(matches) / (n_true + len(matches)) >= min_f1


@pytest.mark.parametrize("job", [train_entity_tagger, train_embedding_tagger])
def test_taggers_assign_valid_tag_to_every_held_out_token(spark, odd_data, job):
    expected = [
        (key, position, *(token.values() if token else (None, None)))
        for key, tokens, fold in generate_edge_case_tables()["tagged_headlines"]
        if fold == HELD_OUT_FOLD
        for position, token in enumerate(tokens or [])
    ]
    tagged_rows = tuples(job(spark, odd_data))
    assert Counter(row[:-1] for row in tagged_rows) == Counter(expected)
    assert {row[-1] for row in tagged_rows} <= set(TAGS)


def test_entity_sentiment_runs_end_to_end_with_trained_models(
    spark, sample_data, output
):
    result_df = trained_entity_sentiment(spark, sample_data, output=output)
    rows_by_id = {row["article_id"]: row for row in collect_records(result_df)}
    assert (
        len(rows_by_id)
        == result_df.count()
        == read_english_articles(spark, sample_data).distinct().count()
    )
    for row in rows_by_id.values():
        assert_valid_probabilities(row, row["sentiment"])
        remaining_text = row["text"]
        for name, entity_type, label in row[RESULT_ENTRIES]:
            _, found, remaining_text = remaining_text.partition(name)
            assert found and entity_type in ENTITY_TYPES and label == row["sentiment"]

    labeled_rows = collect_records(
        held_out_rows(read_table(spark, sample_data, "labeled_headlines"))
    )
    label_matches = [
        rows_by_id[r["article_id"]]["sentiment"] == r["label"] for r in labeled_rows
    ]
    tagged_df = held_out_rows(read_table(spark, sample_data, "tagged_headlines"))
    n_entities = size(F.filter("tokens.tag", lambda tag: tag.startswith("B-")))
    expected_counts = tuples(tagged_df, "article_id", n_entities)
    count_matches = [
        len(rows_by_id[key][RESULT_ENTRIES]) == count for key, count in expected_counts
    ]
    assert np.mean(label_matches) >= 0.6 and np.mean(count_matches) >= 0.7

    stored_ids = tuples(spark.read.parquet(f"{output}/results"), "article_id")
    assert sorted(stored_ids) == sorted(
        (key,) for key, row in rows_by_id.items() if row[RESULT_ENTRIES]
    )


def test_learned_lexicon_can_be_loaded_for_sentiment_scoring(spark, make_data, output):
    examples = [("Acme thrives", "positive"), ("Acme flounders", "negative")] * 5
    labeled_rows = [(key, *example, 1) for key, example in enumerate(examples)]
    learn_tone_lexicon(spark, make_data(labeled_headlines=labeled_rows), output=output)

    texts_df = create_text_df(spark, ["Borl thrives", "Acme", "flounders"])
    assert collect_column_by_id(
        Lexicon.load(spark, output).add_sentiment(texts_df), "sentiment"
    ) == list(CLASSES)


def test_embedding_vocabulary_equals_tokens_meeting_min_count(spark, odd_data, output):
    articles = collect_records(read_english_articles(spark, odd_data).distinct())
    texts = (
        article[column] for article in articles for column in ("title", "maintext")
    )
    counts = Counter(token for text in texts for token in brute_force.tokens(text))

    embeddings_df = train_token_embeddings(spark, odd_data, output=output)
    expected_counts = {token: count for token, count in counts.items() if count >= 5}
    assert dict(tuples(embeddings_df, "token", "n_occurrences")) == expected_counts

    vectors_df = read_table(spark, output, "token_vectors")
    vectors = np.array([row["vector"] for row in collect_records(vectors_df)])
    assert vectors.shape == (len(expected_counts), 32)
    assert np.isfinite(vectors).all() and vectors.any(axis=1).all()


def test_same_polarity_tokens_have_more_similar_embeddings(spark, large_sample_data):
    embeddings_df = train_token_embeddings(spark, large_sample_data)
    rows = collect_records(
        embeddings_df.filter((col("polarity") != 0) & (col("n_occurrences") >= 100))
    )
    vectors, polarities = (
        np.array([row[name] for row in rows]) for name in ("vector", "polarity")
    )

    similarity = vectors @ vectors.T
    agreement = np.triu(np.outer(polarities, polarities), 1)
    assert similarity[agreement == 1].mean() > similarity[agreement == -1].mean()


def test_topics_have_low_inertia_and_saved_centroids_reproduce_assignments(
    spark, sample_data, output
):
    embeddings_df = embed_headlines(spark, sample_data).dropna()
    topics_df = headline_topics(spark, sample_data, output=output)
    rows = collect_records(
        topics_df.join(embeddings_df, "article_id", "full"), "article_id"
    )
    points, topic_ids, distances = (
        np.array([row[name] for row in rows])
        for name in ("embedding", "topic", "distance")
    )

    assert set(topic_ids) == set(range(12))
    centroids = np.array(
        [points[topic_ids == topic_id].mean(axis=0) for topic_id in range(12)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        distances, squared_distances[np.arange(len(rows)), topic_ids], atol=1e-9
    )
    assert distances.sum() <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()

    nearest_topics = squared_distances.argmin(axis=1)
    assignments = collect_records(
        assign_topics(embeddings_df, spark.read.parquet(output)), "article_id"
    )
    assert [row["topic"] for row in assignments] == nearest_topics.tolist()
    assert np.mean(nearest_topics == topic_ids) >= 0.9


def test_distinct_headlines_get_separate_topics_when_fewer_than_topic_count(
    spark, make_data
):
    titles = ["ships", "banks", "ships!", "unknown", None]
    data_dir = make_data(
        articles=[article(key, title) for key, title in enumerate(titles)],
        token_vectors=[("ships", [1.0, 2.0]), ("banks", [3.0, 1.0])],
    )
    ships, banks, ships_duplicate = collect_records(
        headline_topics(spark, data_dir), "article_id"
    )
    assert ships["topic"] == ships_duplicate["topic"] != banks["topic"]
    assert ships["distance"] == banks["distance"] == 0


@pytest.mark.parametrize(
    "job",
    [
        train_sentiment_classifier,
        train_embedding_tagger,
        trained_entity_sentiment,
        train_token_embeddings,
        headline_topics,
    ],
)
def test_training_on_empty_tables_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()
