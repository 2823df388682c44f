"""Schemas, readers and schema validation for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tonewire.config import validate_location
from tonewire.sources.storage import exists, join_path

_ANNOTATIONS_TYPE = "array<struct<result: string, metadata: map<string, string>>>"
_TAGGED_TOKENS_TYPE = "array<struct<word: string, tag: string>>"

SCHEMAS = {
    "articles": (
        "article_id bigint, url string, title string, maintext string, source_domain string,"
        " date_publish timestamp, date_crawled date, language string"
    ),
    "entity_annotations": f"article_id bigint, annotated_at timestamp, ner_chunk {_ANNOTATIONS_TYPE}",
    "token_annotations": f"article_id bigint, annotated_at timestamp, tokens {_TAGGED_TOKENS_TYPE}",
    "sentiment_annotations": f"article_id bigint, annotated_at timestamp, class {_ANNOTATIONS_TYPE}",
    "result_archive": (
        "text string, source_domain string, date_publish timestamp, language string,"
        " positive double, neutral double, negative double, score double,"
        " predicted_entity_and_sentiment array<array<string>>"
    ),
    "labeled_headlines": "article_id bigint, text string, label string, fold int",
    "tagged_headlines": f"article_id bigint, tokens {_TAGGED_TOKENS_TYPE}, fold int",
    "gazetteer": "phrase string, entity_type string, brand_id bigint, added_on date",
    "brands": "brand_id bigint, brand_name string, sector string, parent_id bigint",
    "lexicon": "term string, weight double",
    "token_vectors": "token string, vector array<float>",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's ``<table_name>.parquet`` file or directory in ``data_dir``."""
    return join_path(validate_location(data_dir), f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from file footers.

    The table may be partitioned; only the declared columns are returned.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(data_dir, table_name))
        .select(*schema.names)
    )


def read_validated_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read an externally written table, failing fast if ``columns`` do not match its schema."""
    return validate_schema(
        read_with_inferred_schema(spark, get_table_path(data_dir, table_name)),
        table_name,
        columns,
    )


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data, inferring the schema from its files."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no data at {path}.")
    return spark.read.parquet(path)


def validate_schema(
    df: DataFrame, table_name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Validate ``columns`` (all by default) against the table's declared schema; return ``df``.

    Extra columns and extra struct fields are allowed.
    """
    expected = _get_field_types(StructType.fromDDL(SCHEMAS[table_name]))
    actual = _get_field_types(df.schema)
    mismatches = [
        f"{column} should be {expected[column].simpleString()} but is "
        + (actual[column].simpleString() if column in actual else "missing")
        for column in columns or expected
        if not _is_compatible_type(actual.get(column), expected[column])
    ]
    if mismatches:
        raise SchemaError(
            f"Unexpected schema of {table_name}: {'; '.join(mismatches)}."
        )
    return df


def _get_field_types(struct: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in struct}


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(expected, StructType):
        actual_fields = _get_field_types(actual)
        expected_fields = _get_field_types(expected)
        return all(
            _is_compatible_type(actual_fields.get(name), dtype)
            for name, dtype in expected_fields.items()
        )
    return actual.simpleString() == expected.simpleString()
