"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.inspection import tuples
from tonewire.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tonewire.llm.buffers import sizes_to_offsets
from tonewire.llm.merges import NO_MERGE, MergeRules
from tonewire.llm.resources import read_tokenizer

TEXT_FRAGMENTS = [
    *"ab e1.'sİΣß́😀漢\xa0 \x1c\x00\n\t",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "a" * 99,
]
edge_case_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)

# Tokens 0 and 1 are bytes. Token 7 is unreachable because rule 0 merges its middle byte first.
MERGE_RULES = [
    (1, 0, 2),
    (0, 0, 3),
    (0, 1, 4),
    (3, 3, 5),
    (2, 1, 6),
    (4, 0, 7),
    (3, 0, 8),
    (0, 6, 9),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(spark, request):
    spec = read_tokenizer(spark, None, request.param)
    return BytePairCodec(spec), Tokenizer.from_str(spec)


def apply_merges_naively(word: tuple) -> list[int]:
    tokens = list(word)
    for left, right, merged in MERGE_RULES:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


def test_proposed_tokens_pass_compatibility_check_iff_correct():
    merges = MergeRules(MERGE_RULES, 10)
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    words += [word * 40 for word in words[100:140]]
    symbols = np.concatenate(words)
    offsets = sizes_to_offsets([len(word) for word in words])
    tokens, token_offsets = merges.encode(symbols, offsets)
    proposed_tokens, word_indices = merges.propose(symbols, offsets)

    passed = []
    for i, word in enumerate(words):
        assert tokens[
            token_offsets[i] : token_offsets[i + 1]
        ].tolist() == apply_merges_naively(word)
        candidate = proposed_tokens[word_indices == i]
        passed.append(
            merges.compatible(
                candidate[:-1], candidate[1:], np.full(len(candidate) - 1, NO_MERGE)
            ).all()
        )
        assert passed[-1] == (candidate.tolist() == apply_merges_naively(word))
    assert any(passed) and not all(passed)


@settings(max_examples=150)
@given(texts=st.lists(edge_case_text | st.text(max_size=40) | st.none(), max_size=6))
def test_encode_and_decode_match_reference_tokenizer(pair, texts):
    codec, reference = pair
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


def test_decoding_edge_case_ids_matches_reference_tokenizer(pair):
    codec, reference = pair
    ids = pa.array([None, [], [127, None, -1, 10**6, 400]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [
        "",
        "",
        reference.decode([127, 10**6, 400], False),
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, pair):
    codec, reference = pair
    rows = edge_case_rows() + [(20, generate_text(2_000, 20).replace(" ", ""))]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS token_ids"
    )
    result = decode_documents(encode_documents(docs, codec), codec)
    assert result.columns == [*docs.columns, "decoded"]
    actual = tuples(result, "text", "token_ids", "decoded")
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_rejects_unsupported_tokenizers(spark):
    spec = json.loads(read_tokenizer(spark, None, "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairCodec(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}))
    with pytest.raises(ValueError, match="after both its parts"):
        MergeRules([(2, 0, 3), (0, 1, 2)], 4)
