"""Analysis steps: extract entities, drop articles without any, then score and label sentiment.

Each step appends columns to its input rows, so scores cannot be assigned to the wrong article.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tonewire.functions.entries import label_entities
from tonewire.functions.tone import SCORE_COLUMNS
from tonewire.models.base import EntityModel, SentimentModel
from tonewire.operators.barrier import with_optimizer_barrier

# Article columns included in the output. Date-partitioned sinks also keep the id and crawl date.
ARTICLE_COLUMNS = ("text", "source_domain", "date_publish", "language")
DATED_ARTICLE_COLUMNS = ("article_id", "date_crawled", *ARTICLE_COLUMNS)


def dated_columns(articles: DataFrame) -> list[str]:
    """Return the columns to keep for a date-partitioned sink. A crawl may lack ``article_id``."""
    return [column for column in DATED_ARTICLE_COLUMNS if column in articles.columns]


def drop_without_entities(articles: DataFrame) -> DataFrame:
    """Keep the articles whose ``entities`` array is not empty."""
    return with_optimizer_barrier(articles, "entities").filter(size("entities") > 0)


def predict_entities(
    articles: DataFrame, model: EntityModel, drop_empty: bool = False
) -> DataFrame:
    """Add ``entities``: [name, type] for each entity in ``text``, in order."""
    tagged = model.add_entities(articles)
    return drop_without_entities(tagged) if drop_empty else tagged


def to_result_rows(
    annotated: DataFrame, keep_columns: Sequence[str] = ARTICLE_COLUMNS
) -> DataFrame:
    """Select ``keep_columns``, the four scores and [name, type, label] per entity for the sink."""
    return annotated.select(*keep_columns, *SCORE_COLUMNS, label_entities())


def predict_sentiment(
    tagged: DataFrame,
    model: SentimentModel,
    keep_columns: Sequence[str] = ARTICLE_COLUMNS,
) -> DataFrame:
    """Score each ``text`` and apply its label to all its ``entities``; one row per input row."""
    return to_result_rows(model.add_sentiment(tagged), keep_columns)


def analyse_articles(
    articles: DataFrame,
    entity_model: EntityModel,
    sentiment_model: SentimentModel,
    keep_columns: Sequence[str] = ARTICLE_COLUMNS,
) -> DataFrame:
    """Return results for articles with entities. The rest are dropped before sentiment scoring."""
    tagged = predict_entities(articles, entity_model, drop_empty=True)
    return predict_sentiment(tagged, sentiment_model, keep_columns)
