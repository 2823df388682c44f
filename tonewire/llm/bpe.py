"""Encoding and decoding with a byte-level BPE vocabulary, without a shuffle.

The normalizer and the word splitter are those that the tokenizer file defines. The words are
encoded by :class:`~tonewire.llm.merges.Merges`. A worker does both only once for each distinct
stretch of text between white space, of which it keeps a cache of bounded size.
"""

import json
import re
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from tonewire.llm.buffers import (
    Texts,
    to_list_array,
    sizes_to_offsets,
    map_in_slices,
    is_space,
    run_offsets,
    iter_row_slices,
)
from tonewire.llm.merges import MergeRules
from tonewire.llm.resources import broadcast_model, read_tokenizer
from tonewire.operators.shipping import register_pickle_by_value

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CACHE_BYTES = 24 << 20

_SLICE_BYTES = 8 << 20

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = np.array(
    [*range(256), *sorted(set(range(256)) - set(_PRINTABLE))], np.uint8
)


class BytePairCodec:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    It gives the library's ids and decoded strings, without added markers, truncation or padding.
    The tokenizer's words must not reach across the white space in front of the next word.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"] | self._added
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        vocab_size = max(id_to_token) + 1

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], vocab_size
        )
        alphabet = [chr(code_point) for code_point in range(len(_BYTE_OF_CHARACTER))]
        self._inner_ids, self._final_ids = (
            np.array([vocab.get(character + suffix, -1) for character in alphabet])
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )

        self._restores_bytes = spec["decoder"] is not None
        to_bytes = _token_bytes if self._restores_bytes else str.encode
        self._spellings = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(vocab_size)]
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter_json = json.dumps(spec | empty_model)
        self._known_chunks = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return map_in_slices(self._encode_slice, texts, _SLICE_BYTES)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string, skipping nulls and unknown ids."""
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pa.concat_arrays(
            [self._decode_slice(ids[rows]) for rows in iter_row_slices(offsets)]
        )

    def decode_one(self, ids: np.ndarray) -> str:
        """Decode a single list of ids like :meth:`decode`, without the per-batch overhead."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        separator = b"" if self._restores_bytes else b" "
        return separator.join(self._spelling_objects.take(valid_ids).tolist()).decode(
            errors="replace"
        )

    @cached_property
    def _spelling_objects(self) -> np.ndarray:
        return self._spellings.to_numpy(zero_copy_only=False)

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self._splitter_json)

    def _encode_slice(self, texts: Texts) -> pa.ListArray:
        offsets = _find_chunk_offsets(texts, self._added)
        n_cached = len(self._known_chunks)
        chunks = pa.concat_arrays(
            [self._known_chunks, Texts(texts.data, offsets).to_arrow()]
        )
        dict_array = chunks.dictionary_encode()
        new_ids = map_in_slices(self._encode_chunks, dict_array.dictionary[n_cached:])
        ids = pa.concat_arrays([self._known_ids, new_ids])
        if dict_array.dictionary.nbytes + ids.nbytes <= CACHE_BYTES:
            self._known_chunks, self._known_ids = dict_array.dictionary, ids
        return _concat_lists(
            ids.take(dict_array.indices[n_cached:]),
            np.searchsorted(offsets, texts.bounds),
        )

    def _encode_chunks(self, chunks: Texts) -> pa.ListArray:
        normalizer = self._splitter.normalizer
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        normalize = str if normalizer is None else normalizer.normalize_str
        longest_first = sorted(self._added, key=len, reverse=True)
        split_on_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        words, offsets, added_ids = [], [0], {}
        for chunk in chunks.to_arrow().cast(pa.string()).to_numpy(zero_copy_only=False):
            for segment in split_on_added(chunk):
                if segment in self._added:
                    added_ids[len(words)] = [self._added[segment]]
                    words.append("")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(segment))]
            offsets.append(len(words))

        dict_array = pa.array(words, pa.string()).dictionary_encode()
        indices = dict_array.indices.to_numpy().copy()
        indices[list(added_ids)] = len(dict_array.dictionary) + np.arange(
            len(added_ids)
        )
        ids = self._encode_words(dict_array.dictionary)
        ids = pa.concat_arrays([ids, pa.array(added_ids.values(), ids.type)])
        return _concat_lists(ids.take(indices), np.array(offsets))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        joined = Texts.of(words).data.tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols = self._inner_ids[code_points]
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        # Drop out-of-vocabulary bytes, as the tokenizers library does.
        in_vocab = symbols >= 0
        tokens, token_offsets = self.merges.encode(
            symbols[in_vocab], sizes_to_offsets(in_vocab)[offsets]
        )
        return to_list_array(tokens.astype(np.int32), token_offsets)

    def _decode_slice(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._spellings))
        offsets = sizes_to_offsets(in_vocab)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_bytes = to_list_array(self._spellings.take(flat_ids[in_vocab]), offsets)
        if not self._restores_bytes:
            return pc.binary_join(token_bytes, b" ").view(pa.string())
        texts = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def load_codec(spark: SparkSession, path: str | None = None) -> BytePairCodec:
    """Load a codec from a tokenizer file, by default the end-of-word BPE in ``$TOKENIZER_DIR``."""
    return BytePairCodec(read_tokenizer(spark, path, DEFAULT_TOKENIZER))


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or overwrite ``token_ids`` with the encoded text, passing other columns through.

    A null or empty text has no tokens, and texts and words are never truncated. A special token's
    string in a text is encoded as that token. Rows are encoded independently, so duplicate rows,
    null ids and empty tables need no special handling.
    """
    get_codec = broadcast_model(docs.sparkSession, codec)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return get_codec().encode(texts)

    return docs.withColumn("token_ids", encode(make_valid_utf8("text")))


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or overwrite ``decoded`` with the string decoded from ``token_ids``.

    If the tokenizer file has no decoder, the raw vocabulary tokens are joined with spaces.
    """
    get_codec = broadcast_model(encoded_docs.sparkSession, codec)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return encoded_docs.withColumn("decoded", decode("token_ids"))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        or any(re.search(r"\s", token["content"]) for token in spec["added_tokens"])
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _token_bytes(token: str) -> bytes:
    code_points = [ord(character) for character in token]
    if max(code_points, default=0) >= len(_BYTE_OF_CHARACTER):
        return token.encode()
    return _BYTE_OF_CHARACTER[code_points].tobytes()


def _find_chunk_offsets(texts: Texts, added_tokens: Iterable[str]) -> np.ndarray:
    """Return chunk offsets at the last whitespace character before a word, so no word is split."""
    next_bytes = texts.data[1:]
    # Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    starts_word = (
        (next_bytes > ord(" ")) & (next_bytes != 0xC2) & (next_bytes - 0xE1 > 2)
    )
    for first_byte in {token.encode()[0] for token in added_tokens}:
        starts_word &= next_bytes != first_byte
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[: len(next_bytes)] = is_space(texts.data[:-1]) & starts_word
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    return run_offsets(is_boundary[:-1])


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


register_pickle_by_value(__name__)
