"""Tests that chat formatting round-trips losslessly. All conversations are synthetic."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.inspection import get_physical_plan, tuples
from tonewire.llm.chat import (
    DEFAULT_TOKENIZER,
    TURN_END,
    TURN_START,
    ChatTemplate,
    format_conversations,
    load_template,
)
from tonewire.llm.documents import SCHEMAS
from tonewire.llm.merges import MergeRules
from tonewire.llm.queries import conversation_digests
from tonewire.llm.resources import read_tokenizer

TEXT_FRAGMENTS = [
    TURN_START,
    TURN_END,
    "<|endoftext|>",
    "<",
    "\\",
    "|im_end|>",
    "\n",
    "n",
    " ",
    "é😀",
    "a",
]
edge_case_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
conversation = st.lists(
    st.tuples(st.just("assistant") | edge_case_text, edge_case_text), max_size=4
)


@pytest.fixture(scope="module")
def template(spark):
    return load_template(spark)


def assemble_conversations(template, conversations) -> list[dict]:
    arrow_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return template.assemble(pa.array(conversations, arrow_type)).to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=200)
@given(conversations=st.lists(conversation, max_size=3))
def test_turns_and_training_targets_round_trip(template, conversations):
    for turns, result in zip(
        conversations, assemble_conversations(template, conversations), strict=True
    ):
        ids = np.array(result["input_ids"], int)
        mask = np.array(result["loss_mask"], bool)
        assert template.read_turns(ids) == turns
        assert template.read_trained(ids, mask) == [
            t for r, t in turns if r == "assistant" and t
        ]
        assert (
            result["text"].count(TURN_START)
            == result["text"].count(TURN_END)
            == len(turns)
        )
        assert np.count_nonzero(ids >= 50_256) == 2 * len(turns)


@pytest.mark.parametrize(
    "splitting",
    [{}, {"use_regex": False}, {"add_prefix_space": True}],
    ids=["standard", "unsplit", "prefixed"],
)
def test_segment_token_ids_match_reference_tokenizer(spark, splitting):
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, None, DEFAULT_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        **{"add_prefix_space": False} | splitting
    )
    template = ChatTemplate(tokenizer.to_str())
    rng = random.Random(0)
    fragments = [
        *TEXT_FRAGMENTS,
        *"\0\t\r\v\x1c\x85\xa0\u2028\u3000語7.",
        "\n\n",
        "  ",
        "'s",
        "ab" * 60,
    ]
    texts = ["".join(rng.choices(fragments, k=i % 12)) for i in range(2_000)]

    header_ids, newline_ids = (tokenizer.encode(text).ids for text in ("user\n", "\n"))
    results = assemble_conversations(template, [[("user", text)] for text in texts])
    for text, result in zip(texts, results, strict=True):
        ids = [
            template.start_id,
            *header_ids,
            *tokenizer.encode(template.escape(text)).ids,
        ]
        assert result["input_ids"] == [*ids, template.end_id, *newline_ids]
        [(role, decoded_text)] = template.read_turns(np.array(result["input_ids"]))
        assert f"{role}\n{template.escape(decoded_text)}" == tokenizer.decode(ids[1:])


def test_word_encodings_are_cached_across_turns(spark, monkeypatch):
    original_encode = MergeRules.encode
    word_counts = []

    def encode_spy(merges, symbols, offsets):
        word_counts.append(len(offsets) - 1)
        return original_encode(merges, symbols, offsets)

    monkeypatch.setattr(MergeRules, "encode", encode_spy)
    template = load_template(spark)
    for n_repeats in range(1, 4):
        assemble_conversations(template, [[("user", " hello again" * n_repeats)]])
    assert sum(word_counts) == len(["user", "\n", " hello", " again"])


def test_turn_format_and_loss_mask_with_train_on_end(spark):
    template = load_template(spark, trained_roles=["bot"], train_on_end=True)
    [result] = assemble_conversations(template, [[("user", TURN_END), ("bot", "ok")]])
    assert result["text"] == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>bot\nok<|im_end|>\n"
    )
    ids = np.array(result["input_ids"])
    mask = np.array(result["loss_mask"])
    assert template.read_trained(ids, mask) == ["ok<|im_end|>"]


@pytest.mark.parametrize("max_turns", [1024, 2])
def test_edge_case_digests_are_independent_of_max_turns(spark, max_turns):
    long_text = generate_text(20_000, "long")
    rows = [
        (1, None, "user", "last"),
        (1, 10, "assistant", "b"),
        (1, 10, "assistant", "a"),
        (1, 10, "assistant", "a"),
        (1, 9, None, None),
        (2, 0, "assistant", long_text),
        (None, 0, "user", TURN_END),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    )
    result = conversation_digests(turns_df, max_turns=max_turns)
    first_transcript = "\n\n" + "assistant\na\n" * 2 + "assistant\nb\nuser\nlast\n"
    assert tuples(result, *result.columns[:5]) == [
        (1, 5, sha256(first_transcript), 3, sha256("aab")),
        (2, 1, sha256(f"assistant\n{long_text}\n"), len(long_text), sha256(long_text)),
        (None, 1, sha256(f"user\n{TURN_END}\n"), 0, sha256("")),
    ]


def test_long_conversation_is_split_into_parts(spark, template):
    turns_df = spark.createDataFrame(
        [(1, 7 * i, "u", str(i)) for i in range(3)], SCHEMAS["conversations"]
    )
    formatted_turns = [f"{TURN_START}u\n{i}{TURN_END}\n" for i in range(3)]
    result = format_conversations(turns_df, template, max_turns=2)
    expected = [
        (0, 2, formatted_turns[0] + formatted_turns[1]),
        (1, 2, formatted_turns[2]),
    ]
    assert tuples(result, "part", "n_parts", "text") == expected


def test_short_conversations_are_shuffled_once(spark):
    turns_df = spark.createDataFrame([(1, 0, "user", "a")], SCHEMAS["conversations"])
    assert (
        get_physical_plan(conversation_digests(turns_df)).count("hashpartitioning") == 1
    )


def test_handles_empty_input(spark):
    assert (
        conversation_digests(
            spark.createDataFrame([], SCHEMAS["conversations"])
        ).count()
        == 0
    )
