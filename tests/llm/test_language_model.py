"""Tests that the language model is normalized, learns word order and counts tokens exactly."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.inspection import collect_records, tuples
from tonewire.llm.language_model import (
    load_language_model,
    save_language_model,
    score_documents,
    train_language_model,
)
from tonewire.llm.maxent import SLOTS, Tokens
from tonewire.llm.parcels import unpack_field
from tonewire.session import configured


def generate_sentences(count: int, seed: int, agree: bool = True) -> str:
    """Generate trigrams where the first word determines the third and the second is random."""
    rng = random.Random(seed)
    first_word_ids = [rng.randrange(8) for _ in range(count)]
    return " ".join(
        f"a{n} b{rng.randrange(8)} c{n if agree else (n + 1) % 8}"
        for n in first_word_ids
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [(i, generate_sentences(100, i)) for i in range(300)])
    )


def tokens(text: str | None) -> list:
    return [*plain.words(plain.ascii_lower(text)), None]


def total_probability(model) -> float:
    """Sum probabilities over all known tokens and one unseen per slot, given three known tokens."""
    vocabulary = model.vocabulary.toArrow()
    keys = np.append(
        unpack_field(vocabulary, "key", np.uint64), np.arange(SLOTS, dtype=np.uint64)
    )
    leaves = np.append(
        unpack_field(vocabulary, "leaf", np.int64), np.zeros(SLOTS, np.int64)
    )
    indices = np.column_stack(
        [np.tile([2, 8, 18], (len(keys), 1)), np.arange(len(keys))]
    ).ravel()
    offsets = 4 * np.arange(len(keys) + 1)
    log_probs = model.maxent.log_probabilities(
        Tokens(keys[indices], offsets), leaves[indices]
    )
    return np.exp(log_probs[3::4]).sum()


def test_next_token_probabilities_sum_to_one(model):
    assert np.abs(model.maxent.weights).max() > 1
    assert total_probability(model) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("gap", [" ", " of the "], ids=["adjacent", "skipping"])
def test_learns_order_of_rare_words_with_shared_prefix(spark, gap):
    def generate_pairs(seed: int, shift: int = 0) -> str:
        first_word_ids = random.Random(seed).sample(range(600), 600)
        return " ".join(
            f"rare{n}a{gap}rare{(n + shift) % 600}b" for n in first_word_ids
        )

    frequent_words = " ".join(f"{n}common" for n in range(600))
    rows = [
        (i, f"{frequent_words} {generate_pairs(i)} {frequent_words}")
        for i in range(100)
    ]
    model = train_language_model(documents(spark, rows))
    held_out_df = documents(
        spark, [(1, generate_pairs(1_000)), (2, generate_pairs(1_000, shift=1))]
    )
    matched, mismatched = collect_records(score_documents(held_out_df, model), "doc_id")
    assert matched["base_score"] == pytest.approx(mismatched["base_score"])
    # On average, a matched pair is at least ten times as likely as a mismatched pair.
    assert matched["score"] > mismatched["score"] + 600
    assert total_probability(model) == pytest.approx(1, abs=1e-4)


def test_training_includes_duplicate_rows(spark):
    rows = [(1, "x a y b")] * 50 + [(2, "x b y a")]
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        model = train_language_model(documents(spark, rows), mixings=1)
    frequent, rare = collect_records(
        score_documents(documents(spark, rows[-2:]), model), "doc_id"
    )
    assert frequent["score"] > rare["score"] + 1


def test_held_out_text_scores_higher_with_learned_word_order(spark, model):
    rows = [
        (1, generate_sentences(100, 1_000)),
        (2, generate_sentences(100, 1_000, agree=False)),
    ]
    matched, mismatched = collect_records(
        score_documents(documents(spark, rows), model), "doc_id"
    )
    assert matched["base_score"] == pytest.approx(mismatched["base_score"], rel=0.01)
    assert matched["score"] == pytest.approx(-200 * math.log10(8), rel=0.15)
    assert mismatched["score"] < matched["score"] - 100


def test_edge_case_counts_and_unigram_scores_match_reference(spark, as_if_huge):
    training_rows = edge_case_rows()
    rows = edge_case_rows() + [(30, "Unseen ONE " + generate_text(9, 30, "ru"))]
    counts = Counter(token for _, text, *_ in training_rows for token in tokens(text))
    model = train_language_model(
        with_conflicting_columns(documents(spark, training_rows))
    )
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))

    def compute_expected(doc_id, text, *_):
        doc_tokens = tokens(text)
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        return (
            doc_id,
            len(doc_tokens),
            sum(counts[token] > 0 for token in doc_tokens),
            base_score,
        )

    # Use more blocks than vocabulary buckets to simulate scoring a larger corpus.
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        actual = tuples(
            score_documents(with_conflicting_columns(documents(spark, rows)), model)
        )
    assert_same_rows(
        [row[:4] for row in actual], [compute_expected(*row) for row in rows]
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_save_and_load_preserves_scores(spark, model, output):
    save_language_model(model, output)
    docs = documents(
        spark, [(1, generate_sentences(50, 1_000)), (2, "unseen a1 b2 c1"), (3, None)]
    )
    loaded_model = load_language_model(spark, output)
    assert tuples(score_documents(docs, loaded_model)) == tuples(
        score_documents(docs, model)
    )


def test_handles_empty_scoring_and_training_input(spark, model):
    assert score_documents(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, []))
    [row] = collect_records(
        score_documents(documents(spark, [(1, "a b")]), empty_model)
    )
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
