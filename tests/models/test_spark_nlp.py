"""Tests of Spark NLP annotation pipelines with mocked pretrained annotators."""

import sys
from unittest.mock import Mock

import pytest
from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer

from tests.support.inspection import tuples
from tests.support.tables import create_text_df
from tonewire.models.registry import ENTITY_MODELS, SENTIMENT_MODELS
from tonewire.models.spark_nlp import (
    ENTITY_CHAINS,
    FINANCE_SENTIMENT,
    AnnotationPipeline,
)
from tonewire.operators.annotate import analyse_articles

ANNOTATOR_SQL = """
    SELECT *,
        transform(regexp_extract_all(text, '[A-Z][a-z]+', 0),
                  name -> struct(name AS result, map('entity', 'ORG') AS metadata)) AS ner_chunk,
        transform(regexp_extract_all(text, '0[.][0-9]+', 0),
                  share -> struct('positive' AS result,
                                  map('positive', share, 'negative', '0') AS metadata)) AS class
    FROM __THIS__
"""


def test_returns_one_row_per_article_regardless_of_class_annotation_count(spark):
    model = AnnotationPipeline(SQLTransformer(statement=ANNOTATOR_SQL))
    articles = create_text_df(
        spark, ["Acme", "Borl 0.5 Acme 0.75", "no names 0.5", None]
    )

    assert tuples(analyse_articles(articles, model, model, ["id"])) == [
        (0, None, None, None, None, [["Acme", "ORG", None]]),
        (
            1,
            0.5,
            None,
            0.0,
            0.5,
            [["Borl", "ORG", "positive"], ["Acme", "ORG", "positive"]],
        ),
    ]


def test_long_text_is_fully_annotated_when_model_truncates_input(spark):
    model = AnnotationPipeline(
        SQLTransformer(statement=ANNOTATOR_SQL.replace("(text", "(left(text, 512)"))
    )
    text = f"Acme 0.25 {'word ' * 97}Borlington 0.75 {'x' * 2_000} Vask"
    [row] = tuples(
        analyse_articles(create_text_df(spark, [text]), model, model, ["id"])
    )
    assert [name for name, _, _ in row[-1]] == ["Acme", "Borlington", "Vask"]
    assert row[1] == 0.5


def stand_in_stage(*_: str) -> Mock:
    """Return a mock pipeline stage with chainable setters that record their arguments."""
    stage = Mock(Transformer)
    for param_name in (
        "InputCol",
        "InputCols",
        "OutputCol",
        "CaseSensitive",
        "MaxSentenceLength",
    ):
        setattr(stage, f"set{param_name}", Mock(return_value=stage))
    return stage


@pytest.mark.parametrize("name", ENTITY_CHAINS)
def test_stage_inputs_match_upstream_output_columns(spark, monkeypatch, name):
    mock_package = Mock()
    for class_name in ("DocumentAssembler", "Tokenizer", "NerConverter"):
        getattr(mock_package, class_name).side_effect = stand_in_stage
    for class_name, _, _ in ENTITY_CHAINS[name]:
        getattr(mock_package, class_name).pretrained.side_effect = stand_in_stage
    for module in ("sparknlp.base", "sparknlp.annotator"):
        monkeypatch.setitem(sys.modules, module, mock_package)

    stages = ENTITY_MODELS.load(spark, name).pipeline.stages
    outputs = [stage.setOutputCol.call_args.args[0] for stage in stages]
    assert outputs[-1] == "ner_chunk"
    for i, stage in enumerate(stages[1:], start=1):
        inputs = stage.setInputCols.call_args.args[0]
        assert outputs[i - 1] in inputs and set(inputs) <= set(outputs[:i])


@pytest.mark.parametrize("name", [*ENTITY_CHAINS, FINANCE_SENTIMENT])
def test_import_error_names_missing_optional_dependency(spark, monkeypatch, name):
    monkeypatch.setitem(sys.modules, "sparknlp", None)
    registry = ENTITY_MODELS if name in ENTITY_CHAINS else SENTIMENT_MODELS
    with pytest.raises(ImportError, match="needs the spark-nlp package"):
        registry.load(spark, name)
