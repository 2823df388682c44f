"""Tests of distributed inference with user-supplied Python models."""

import os
import uuid

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.support.inspection import collect_column_by_id, tuples
from tests.support.tables import create_text_df
from tonewire.models.plugin import (
    PluginEntityModel,
    PluginSentimentModel,
    PluginWordTagger,
)


@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_probabilities_align_with_rows_at_any_batch_size(spark, batch_size):
    def predict(texts):
        assert len(texts) <= batch_size
        positive_probs = np.array([len(text or "") / 64 for text in texts])
        return np.column_stack(
            [positive_probs, np.zeros(len(texts)), 1 - positive_probs]
        )

    text_df = create_text_df(
        spark, [None, *("x" * length for length in range(1, 65))]
    ).repartition(3)
    scored_df = PluginSentimentModel(lambda: predict, batch_size).add_sentiment(text_df)

    assert collect_column_by_id(scored_df, "positive") == [
        length / 64 for length in range(65)
    ]
    assert (
        collect_column_by_id(scored_df, "sentiment")
        == ["negative"] * 32 + ["positive"] * 33
    )


@pytest.mark.parametrize(
    ("answers", "message"),
    [
        ([], "returned 0 results for 1 texts"),
        ([(1, 0, 0), (1, 0, 0)], "returned 2 results for 1 texts"),
        ([(0.5, 0.5)], "three probabilities per text"),
    ],
)
def test_invalid_output_shape_raises_descriptive_error(spark, answers, message):
    model = PluginSentimentModel(lambda: lambda texts: answers)
    with pytest.raises(PythonException, match=message):
        model.add_sentiment(create_text_df(spark, ["Acme wins"])).collect()


def test_model_is_loaded_once_per_worker(spark):
    def load_model():
        load_id = (str(os.getpid()), uuid.uuid4().hex)
        return lambda texts: [[load_id]] * len(texts)

    text_df = create_text_df(spark, ["Acme"] * 200).repartition(40)
    entity_lists = collect_column_by_id(
        PluginEntityModel(load_model, batch_size=2).add_entities(text_df), "entities"
    )
    load_ids = {tuple(entities[0]) for entities in entity_lists}
    assert len(load_ids) == len({worker_pid for worker_pid, _ in load_ids})


def test_null_prediction_becomes_empty_entity_list(spark):
    model = PluginEntityModel(lambda: lambda texts: [None] * len(texts))
    assert tuples(model.add_entities(create_text_df(spark, [None]))) == [(0, None, [])]


def test_word_tags_map_to_spans_of_original_text(spark):
    def tag_capitalised_words(word_lists):
        return [
            ["I-ORG" if word[0].isupper() else "O" for word in words]
            for words in word_lists
        ]

    long_text = "Acme Corp up, " * 50_000
    text_df = create_text_df(
        spark, [" Acme\u00a0 Corp, says K. O'Drun.", "no names", None, long_text]
    )
    assert collect_column_by_id(
        PluginWordTagger(lambda: tag_capitalised_words).add_entities(text_df),
        "entities",
    ) == [
        [["Acme\u00a0 Corp", "ORG"], ["K. O'Drun", "ORG"]],
        [],
        [],
        [["Acme Corp", "ORG"]] * 50_000,
    ]


def test_tagger_must_return_one_tag_per_word(spark):
    model = PluginWordTagger(lambda: lambda word_lists: [["O"]] * len(word_lists))
    with pytest.raises(PythonException, match="one tag per word"):
        model.add_entities(create_text_df(spark, ["Acme wins"])).collect()
