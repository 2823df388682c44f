"""Tests for language identification and its conditional random field (CRF)."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.inspection import collect_records, tuples
from tonewire.llm import resources
from tonewire.llm.crf import LanguageCrf, forward_backward
from tonewire.llm.language_id import (
    drop_unidentified,
    identify_languages,
    load_language_id,
    save_language_id,
    train_language_id,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(80, i, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 15)
    ]
    return train_language_id(
        documents(spark, rows + [(98, "12 34", "xx"), (99, None, "yy")])
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    word_ids = rng.integers(4, size=9)
    offsets = np.array([0, 1, 6, 6, 9])

    posteriors = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        weights = np.exp(
            [
                scores[word_ids[start:end], p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            posteriors[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, word_ids, offsets, transitions)
    assert np.allclose(actual[0], posteriors) and np.allclose(
        actual[1], transition_counts
    )


def test_self_transitions_score_higher_than_language_switches(model):
    assert model.languages == ["de", "en", "ru"]
    assert (
        model.transitions.diagonal().min()
        > model.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_labels_every_word_of_code_switched_text(spark, model):
    text = f"{generate_text(600, 'a')} {generate_text(100, 'b', 'ru')}, {generate_text(1_300, 'c', 'de').upper()}"
    [row] = collect_records(
        identify_languages(
            documents(spark, [(1, text.replace("SS", "ß"), "en")]), model
        )
    )
    assert [tuple(segment.values()) for segment in row["segments"]] == [
        ("en", 600),
        ("ru", 100),
        ("de", 1300),
    ]
    assert (row["lang_pred"], row["score"]) == ("de", pytest.approx(0.65, abs=0.01))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    mixed_text = f"{generate_text(40, 20)} {generate_text(41, 20, 'de')}"
    rows = edge_case_rows() + [(20, mixed_text, "de"), (21, "12 😀 … 3.4", "en")]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = collect_records(identify_languages(docs, model))
    assert len(predictions) == len(rows)
    for row in predictions:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"], row["segments"]) == ("und", 0, [])
        else:
            assert row["lang_pred"] == row["lang"] or " " not in row["text"]
            assert 1 / 3 <= row["score"] <= 1

    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    ids = [row["doc_id"] for row in collect_records(identified_df)]
    assert (
        not {2, 3, 4, 20, 21} & set(ids)
        and {1, 7, 8, None} <= set(ids)
        and ids.count(6) == 2
    )


def test_handles_single_label_no_labels_and_empty_input(spark, model):
    docs = documents(spark, [(1, "some words", "en"), (2, "?")])
    labelled_df = identify_languages(docs, train_language_id(docs))
    assert tuples(labelled_df, "doc_id", "lang_pred", "score") == [
        (1, "en", 1.0),
        (2, "und", 0.0),
    ]

    empty_model = train_language_id(documents(spark, []))
    assert (
        tuples(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert tuples(drop_unidentified(docs, empty_model), "doc_id") == [(1,)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_save_and_load_preserves_predictions(spark, model, output):
    save_language_id(spark, model, output)
    docs = documents(spark, edge_case_rows())
    loaded_model = load_language_id(spark, output)
    assert tuples(identify_languages(docs, loaded_model)) == tuples(
        identify_languages(docs, model)
    )


def test_save_rejects_existing_path_and_load_rejects_oversized_model(
    spark, model, output, monkeypatch
):
    save_language_id(spark, LanguageCrf([]), output)
    with pytest.raises(AnalysisException, match="already exists"):
        save_language_id(spark, model, output)
    assert load_language_id(spark, output).languages == []
    monkeypatch.setattr(resources, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="larger than"):
        load_language_id(spark, output)
