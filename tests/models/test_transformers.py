"""Tests of windowing, padding and subword alignment, using a stub function as the network."""

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tonewire.functions.text import MODEL_TOKEN_LIMIT
from tonewire.models.registry import ENTITY_MODELS
from tonewire.models.transformers import TOKEN_CLASSIFIER, Network

WORDPIECE_VOCAB = [
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "Ac",
    "##me",
    "acme",
    "wins",
    "loses",
]
TOKEN_IDS = {token: token_id for token_id, token in enumerate(WORDPIECE_VOCAB)}


@pytest.fixture(params=["right", "left"])
def tokenizer(request) -> Tokenizer:
    wordpiece_tokenizer = Tokenizer(models.WordPiece(TOKEN_IDS, unk_token="[UNK]"))
    wordpiece_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    wordpiece_tokenizer.post_processor = processors.BertProcessing(
        ("[SEP]", 3), ("[CLS]", 2)
    )
    wordpiece_tokenizer.enable_padding(direction=request.param)
    return wordpiece_tokenizer


def mark_acme(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    assert ids.shape[1] <= MODEL_TOKEN_LIMIT
    assert ((ids == TOKEN_IDS["[PAD]"]) == (mask == 0)).all()
    return np.eye(2)[(ids == TOKEN_IDS["Ac"]).astype(int)]


def count_tone_words(ids: np.ndarray, _: np.ndarray) -> np.ndarray:
    positive_logits, negative_logits = (
        20.0 * (ids == TOKEN_IDS[word]).sum(axis=1) for word in ("wins", "loses")
    )
    return np.column_stack([negative_logits, positive_logits, np.full(len(ids), 10.0)])


def test_word_label_comes_from_first_subword_and_is_case_sensitive(tokenizer):
    network = Network(tokenizer, mark_acme, ["O", "B-ORG"])
    word_lists = [["wins", "Acme", "acme", "???"], ["Acme"], []]
    assert network.tag_words(word_lists) == [["O", "B-ORG", "O", "O"], ["B-ORG"], []]


def test_tags_words_beyond_token_limit(tokenizer):
    network = Network(tokenizer, mark_acme, ["O", "B-ORG"])
    words = ["wins", *["Acme", "wins"] * 900]
    assert network.tag_words([words]) == [["O", *["B-ORG", "O"] * 900]]


def test_class_probabilities_are_mapped_by_label_and_averaged_over_windows(tokenizer):
    network = Network(tokenizer, count_tone_words, ["NEGATIVE", "POSITIVE", "NEUTRAL"])
    window_size = MODEL_TOKEN_LIMIT - 2
    probabilities = network.classify(
        ["wins", "loses", None, "wins " * window_size + "loses " * window_size]
    )
    expected = [[1, 0, 0], [0, 0, 1], [0, 1, 0], [0.5, 0, 0.5]]
    np.testing.assert_allclose(probabilities, expected, atol=1e-3)


def test_missing_weights_error_includes_path(spark, empty_data):
    with pytest.raises(FileNotFoundError, match=f"{TOKEN_CLASSIFIER}/model.onnx"):
        ENTITY_MODELS.load(spark, TOKEN_CLASSIFIER, empty_data)
