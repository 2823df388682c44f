"""Tests that the analysis steps keep scores aligned with their articles."""

import pytest
from pyspark.sql.functions import col

from tests.support.inspection import collect_column_by_id, get_physical_plan
from tests.support.tables import GAZETTEER, LEXICON, create_df, create_text_df
from tonewire.models.gazetteer import Gazetteer
from tonewire.models.lexicon import Lexicon
from tonewire.models.plugin import PluginEntityModel, PluginSentimentModel
from tonewire.operators.annotate import analyse_articles
from tonewire.sources.crawl import read_english_articles, prepare_articles


@pytest.mark.parametrize("partitions", [1, 7, 32])
@pytest.mark.parametrize("max_dictionary_rows", [100, 0], ids=["in_row", "joined"])
def test_scores_stay_aligned_with_articles(spark, partitions, max_dictionary_rows):
    gazetteer = Gazetteer(create_df(spark, GAZETTEER, "gazetteer"), max_dictionary_rows)
    lexicon = Lexicon(create_df(spark, LEXICON, "lexicon"), max_dictionary_rows)
    texts = [
        ("Acme" if n_wins % 3 else "Nobody") + " wins" * n_wins for n_wins in range(100)
    ]
    articles = create_text_df(spark, texts).repartition(partitions)

    scores = collect_column_by_id(
        analyse_articles(articles, gazetteer, lexicon, ["id"]), "score"
    )
    assert scores == pytest.approx(
        [n_wins / (n_wins + 3) for n_wins in range(100) if n_wins % 3]
    )


def test_models_run_once_per_text_and_sentiment_skips_texts_without_entities(spark):
    tagged_count = spark.sparkContext.accumulator(0)
    scored_count = spark.sparkContext.accumulator(0)

    def extract_entities(texts):
        tagged_count.add(len(texts))
        return [[(text, "ORG")] if text.endswith("0") else [] for text in texts]

    def score_sentiment(texts):
        scored_count.add(len(texts))
        return [(1.0, 0.0, 0.0)] * len(texts)

    articles = spark.range(100).withColumn("text", col("id").cast("string"))
    models = PluginEntityModel(lambda: extract_entities), PluginSentimentModel(
        lambda: score_sentiment
    )
    analyse_articles(articles, *models, ["id"]).collect()
    assert (tagged_count.value, scored_count.value) == (100, 10)


def test_dictionary_models_avoid_shuffles_and_prune_maintext_column(spark, sample_data):
    models = Gazetteer.load(spark, sample_data), Lexicon.load(spark, sample_data)
    articles = prepare_articles(read_english_articles(spark, sample_data))

    plan = get_physical_plan(analyse_articles(articles, *models))
    assert "Exchange" not in plan and "maintext" not in plan
