"""Train entity taggers and run the full pipeline with trained models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode, size

from tonewire.functions.entries import RESULT_ENTRIES
from tonewire.models.classifier import SentimentClassifier
from tonewire.models.embedding_tagger import EmbeddingTagger, explode_tokens
from tonewire.models.feature_tagger import FeatureTagger
from tonewire.models.fitting import held_out_rows, training_rows
from tonewire.models.registry import ENTITY_MODELS, SENTIMENT_MODELS
from tonewire.operators.annotate import (
    ARTICLE_COLUMNS,
    predict_entities,
    predict_sentiment,
)
from tonewire.operators.sizing import repartition_small_scan
from tonewire.sources.crawl import read_english_articles, prepare_articles
from tonewire.sources.scratch import materialize, output_path
from tonewire.sources.sinks import append_to_sink
from tonewire.sources.storage import join_path
from tonewire.sources.tables import read_table


def _read_training_examples(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return repartition_small_scan(training_rows(read_table(spark, data_dir, table)))


def train_entity_tagger(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a token tagger, save it to the model store ``output`` and tag held-out headlines.

    Returns one row per held-out token, with its ground-truth ``tag`` and ``predicted`` tag.
    """
    model_store = output_path(spark, output)
    tagged = read_table(spark, data_dir, "tagged_headlines")
    FeatureTagger.fit(
        _read_training_examples(spark, data_dir, "tagged_headlines")
    ).save(model_store)

    held_out = held_out_rows(tagged).withColumn("words", col("tokens.word"))
    predictions = FeatureTagger.load(spark, model_store).with_tags(held_out)
    pairs = arrays_zip(col("tokens").alias("token"), col("tags").alias("predicted"))
    token_rows = predictions.select(
        "article_id", posexplode(pairs).alias("position", "pair")
    )
    return token_rows.select("article_id", "position", "pair.token.*", "pair.predicted")


def train_embedding_tagger(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train an embedding tagger, save it to the model store ``output`` and tag held-out headlines.

    The output format matches :func:`train_entity_tagger`, but the only features are token vectors.
    """
    model_store = output_path(spark, output)
    tagged = read_table(spark, data_dir, "tagged_headlines")
    vectors = read_table(spark, data_dir, "token_vectors")
    EmbeddingTagger.fit(training_rows(tagged), vectors).save(model_store)
    token_rows = explode_tokens(held_out_rows(tagged))
    return EmbeddingTagger.load(spark, model_store).tag_words(token_rows, "article_id")


def trained_entity_sentiment(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train entity and sentiment models on user labels and apply them to all English articles.

    Models are saved to ``<output>/models``, and articles with at least one entity are appended
    to ``<output>/results``. All articles are returned.
    """
    output_dir = output_path(spark, output)
    model_store = join_path(output_dir, "models")
    FeatureTagger.fit(
        _read_training_examples(spark, data_dir, "tagged_headlines")
    ).save(model_store)
    SentimentClassifier.fit(
        _read_training_examples(spark, data_dir, "labeled_headlines")
    ).save(model_store)
    tagger = ENTITY_MODELS.load(spark, FeatureTagger.NAME, model_store)
    classifier = SENTIMENT_MODELS.load(spark, SentimentClassifier.NAME, model_store)

    columns = ["article_id", *ARTICLE_COLUMNS]
    articles = (
        prepare_articles(read_english_articles(spark, data_dir))
        .select(*columns)
        .distinct()
    )
    tagged = predict_entities(articles, tagger)
    results = materialize(
        predict_sentiment(tagged, classifier, [*columns, "sentiment"]), "results"
    )
    append_to_sink(
        results.filter(size(RESULT_ENTRIES) > 0), join_path(output_dir, "results")
    )
    return results.drop("source_domain", "date_publish", "language")
