"""Builders for test rows and data directories. All names, outlets and headlines are synthetic."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewire.sources.tables import SCHEMAS, get_table_path

DAY = dt.date(2022, 4, 26)
MIDNIGHT = dt.datetime(2022, 4, 26, tzinfo=dt.UTC)

GAZETTEER = [
    {"phrase": "Acme", "entity_type": "ORG", "brand_id": 1},
    {"phrase": "Acme Corp", "entity_type": "ORG", "brand_id": 1},
    {"phrase": "Borl", "entity_type": "ORG", "brand_id": 2},
    {"phrase": "New Vask", "entity_type": "LOC"},
]
LEXICON = [
    {"term": "wins", "weight": 2.0},
    {"term": "best", "weight": 0.5},
    {"term": "loses", "weight": -2.0},
]


def hours(offset: float) -> dt.datetime:
    """Return the timestamp ``offset`` hours after midnight UTC on :data:`DAY`."""
    return MIDNIGHT + dt.timedelta(hours=offset)


def days(offset: int) -> dt.date:
    """Return the date ``offset`` days after :data:`DAY`."""
    return DAY + dt.timedelta(days=offset)


def article(article_id: int, title: str | None, **overrides: object) -> dict:
    """Build an ``articles`` row, by default in English and crawled on :data:`DAY`."""
    defaults = {
        "article_id": article_id,
        "url": f"https://news.example/{article_id}",
        "title": title,
        "maintext": None,
        "source_domain": "news.example",
        "date_publish": hours(8),
        "date_crawled": DAY,
        "language": "en",
    }
    return defaults | overrides


def stored_result(text: str, *brands: str, **overrides: object) -> dict:
    """Build a valid ``result_archive`` row with positive sentiment that mentions ``brands``."""
    defaults = {
        "text": text,
        "source_domain": "news.example",
        "date_publish": hours(8),
        "language": "en",
        "positive": 0.625,
        "neutral": 0.25,
        "negative": 0.125,
        "score": 0.5,
        "predicted_entity_and_sentiment": [
            [brand, "ORG", "positive"] for brand in brands
        ],
    }
    return defaults | overrides


def scored_result(
    day_offset: int,
    score: float | None,
    *brands: str,
    text: str = "News",
    **overrides: object,
) -> dict:
    """Build a :func:`stored_result` ``day_offset`` days after :data:`DAY` (default brand: Acme)."""
    return stored_result(
        text,
        *brands or ["Acme"],
        score=score,
        date_publish=hours(24 * day_offset),
        **overrides,
    )


def annotation(result: str | None, **metadata: str | None) -> dict:
    """Build an element of the ``ner_chunk`` or ``class`` array."""
    return {"result": result, "metadata": metadata}


def model_output(article_id: int, **fields: object) -> dict:
    """Build a row for any of the three annotation tables."""
    return {"article_id": article_id, "annotated_at": hours(26)} | fields


def entity_annotation_row(article_id: int, entity_spec: str) -> dict:
    """Build an ``entity_annotations`` row from a string such as ``"Acme/ORG Untyped"``."""
    parts = (name.partition("/") for name in entity_spec.split())
    chunks = [
        annotation(name, entity=entity_type or None) for name, _, entity_type in parts
    ]
    return model_output(article_id, ner_chunk=chunks)


def sentiment_annotation_row(article_id: int, *sentence_annotations: dict) -> dict:
    """Build a ``sentiment_annotations`` row."""
    return model_output(article_id) | {"class": list(sentence_annotations)}


def parse_tagged_tokens(text: str) -> list[dict]:
    """Parse a string such as ``"Acme/B-ORG wins"`` into tokens; the tag defaults to ``O``."""
    parts = (token.partition("/") for token in text.split())
    return [{"word": word, "tag": tag or "O"} for word, _, tag in parts]


def to_arrow_table(rows: list, schema: str) -> pa.Table:
    """Convert tuples or dicts to an Arrow table. ``schema`` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def create_text_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create an (id, text) DataFrame, where ``id`` is the index in ``texts``."""
    return create_df(spark, list(enumerate(texts)), "id int, text string")


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(tables.get(name, []), name),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)
