"""Pretrained ONNX transformer models for inference on the executors.

Each model is a directory in the model store, in the layout produced by standard export tools:

- ``model.onnx`` takes ``input_ids`` (and optionally ``attention_mask`` and ``token_type_ids``)
  and returns logits;
- ``tokenizer.json`` defines the tokenizer;
- ``config.json`` maps logit indices to labels in ``id2label``.

An embedding tagger also has ``encoder.onnx``, which takes the token ids and produces the
contextual embeddings used as the first input of ``model.onnx``.

The maximum sequence length is 512 tokens. Longer texts are split into consecutive windows rather
than truncated. ``onnxruntime`` and ``tokenizers`` must be installed on the executors.
"""

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import SparkSession

from tonewire.functions.tags import OUTSIDE_TAG
from tonewire.functions.text import MODEL_TOKEN_LIMIT
from tonewire.functions.tone import CLASSES
from tonewire.models.plugin import PluginSentimentModel, PluginWordTagger
from tonewire.operators.shipping import register_pickle_by_value
from tonewire.sources.storage import join_path, read_bytes

TOKEN_CLASSIFIER = "onnx_token_classifier"
EMBEDDING_TAGGER = "onnx_embedding_tagger"
SENTIMENT_CLASSIFIER = "onnx_sentiment"

MAX_FILE_BYTES = 1 << 30
TOKENS_PER_CALL = 8192


class Network:
    """A tokenizer and a forward function mapping padded ids and an attention mask to logits."""

    def __init__(self, tokenizer, forward: Callable, labels: Sequence[str]):
        self.tokenizer = tokenizer
        self.forward = forward
        self.labels = list(labels)
        padding = tokenizer.padding or {}
        self._pad_id = padding.get("pad_id", 0)
        self._pad_left = padding.get("direction") == "left"
        tokenizer.no_padding()
        tokenizer.no_truncation()

    def tag_words(self, word_lists: list[list[str]]) -> list[list[str]]:
        """Tag each word with the label of its first subword token."""
        word_tags = [{} for _ in word_lists]
        for input_idx, window, logits in self._run(word_lists, is_pretokenized=True):
            for word_id, label_id in zip(
                window.word_ids, logits.argmax(axis=-1).tolist()
            ):
                word_tags[input_idx].setdefault(word_id, self.labels[label_id])
        return [
            [tags.get(i, OUTSIDE_TAG) for i in range(len(words))]
            for words, tags in zip(word_lists, word_tags)
        ]

    def classify(self, texts: list[str | None]) -> list[list[float]]:
        """Return [positive, neutral, negative] probabilities, averaged over each text's windows."""
        class_ids = [
            [label.lower() for label in self.labels].index(name) for name in CLASSES
        ]
        totals = np.zeros((len(texts), len(CLASSES)))
        for input_idx, window, logits in self._run([text or "" for text in texts]):
            exp_logits = np.exp(logits[class_ids] - logits[class_ids].max())
            totals[input_idx] += max(len(window), 1) * exp_logits / exp_logits.sum()
        return (totals / totals.sum(axis=1, keepdims=True)).tolist()

    def _windows(self, inputs: list, is_pretokenized: bool) -> Iterator[tuple]:
        max_length = MODEL_TOKEN_LIMIT - self.tokenizer.num_special_tokens_to_add(False)
        for input_idx, item in enumerate(inputs):
            encoding = self.tokenizer.encode(
                item, None, is_pretokenized, add_special_tokens=False
            )
            encoding.truncate(max_length)
            first = self.tokenizer.post_process(encoding)
            yield from ((input_idx, window) for window in (first, *first.overflowing))

    def _run(self, inputs: list, is_pretokenized: bool = False) -> list[tuple]:
        """Run inference and return (input index, window, logits) for every window, in order.

        Windows of similar length are batched together to minimise padding.
        """
        windows = list(self._windows(inputs, is_pretokenized))
        pending = sorted(range(len(windows)), key=lambda i: len(windows[i][1]))
        logits = {}
        while pending:
            seq_len = max(len(windows[pending[-1]][1]), 1)
            batch = [
                pending.pop()
                for _ in range(min(TOKENS_PER_CALL // seq_len, len(pending)))
            ]
            logits.update(
                zip(batch, self._call([windows[i][1].ids for i in batch], seq_len))
            )
        return [(*window, logits[i]) for i, window in enumerate(windows)]

    def _call(self, id_lists: list[list[int]], seq_len: int) -> list[np.ndarray]:
        input_ids = np.full((len(id_lists), seq_len), self._pad_id, np.int64)
        mask = np.zeros_like(input_ids)
        for row, ids in enumerate(id_lists):
            span = (
                slice(seq_len - len(ids), seq_len)
                if self._pad_left
                else slice(len(ids))
            )
            input_ids[row, span], mask[row, span] = ids, 1
        logits = self.forward(input_ids, mask)
        return [
            row if row.ndim == 1 else row[row_mask == 1]
            for row, row_mask in zip(logits, mask)
        ]


def _load_network(files: dict[str, bytes], graphs: Sequence[str]) -> Network:
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    sessions = [onnxruntime.InferenceSession(files[graph], options) for graph in graphs]

    def forward(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        tensor, aux_inputs = ids, {
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        for session in sessions:
            feed = {
                arg.name: aux_inputs.get(arg.name, tensor)
                for arg in session.get_inputs()
            }
            tensor = session.run(None, feed)[0]
        return tensor

    id2label = json.loads(files["config.json"])["id2label"]
    tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
    return Network(tokenizer, forward, [id2label[str(i)] for i in range(len(id2label))])


def _make_network_loader(
    spark: SparkSession, path: str, *graphs: str
) -> Callable[[], Network]:
    filenames = (*graphs, "tokenizer.json", "config.json")
    files = {
        name: read_bytes(spark, join_path(path, name), MAX_FILE_BYTES)
        for name in filenames
    }
    broadcast_files = spark.sparkContext.broadcast(files)
    return lambda: _load_network(broadcast_files.value, graphs)


def load_token_classifier(spark: SparkSession, store: str) -> PluginWordTagger:
    """Load the token classification transformer."""
    loader = _make_network_loader(
        spark, join_path(store, TOKEN_CLASSIFIER), "model.onnx"
    )
    return PluginWordTagger(lambda: loader().tag_words)


def load_embedding_tagger(spark: SparkSession, store: str) -> PluginWordTagger:
    """Load the tagger that runs on an encoder's contextual embeddings."""
    path = join_path(store, EMBEDDING_TAGGER)
    loader = _make_network_loader(spark, path, "encoder.onnx", "model.onnx")
    return PluginWordTagger(lambda: loader().tag_words)


def load_sentiment_classifier(spark: SparkSession, store: str) -> PluginSentimentModel:
    """Load the transformer that classifies a whole text as positive, neutral or negative."""
    loader = _make_network_loader(
        spark, join_path(store, SENTIMENT_CLASSIFIER), "model.onnx"
    )
    return PluginSentimentModel(lambda: loader().classify)


register_pickle_by_value(__name__)
